"""Operators that prepare text and embeddings for training language models.

They extract, scan, sanitise, deduplicate, mix, search, whiten and tokenise. Nothing else in the library
depends on this subpackage. Intermediate tables are written to ``spark.checkpoint.dir``, so losing an
executor only requires retrying its running tasks.
"""
