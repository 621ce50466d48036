import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, spark_partition_id, when

from cardsift.llm import exact_dedup, queries
from cardsift.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from cardsift.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm.support import collect_multiset
from tests.support import assert_same_table


def reference_duplicate_groups(rows, select_canonical_id):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    canonical_ids = {
        text: select_canonical_id(set(ids) - {None}, default=None)
        for text, ids in groups.items()
    }
    return Counter(
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark, tables):
    assert_same_table(
        queries.exact_duplicates(spark, tables.folder),
        tables.query(EXACT_DUPLICATES_SQL),
    )


def test_heavily_duplicated_text_spans_partitions_but_forms_one_group(
    spark, many_partitions
):
    text = when(col("id") % 10 > 0, lit("The Same")).otherwise(
        concat(lit("the same "), col("id") % 4000)
    )
    documents = spark.range(0, 200_000, 1, 16).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    assert collect_multiset(
        exact_duplicate_groups(documents, "largest")
    ) == reference_duplicate_groups(documents.collect(), max)
    texts_df = documents.selectExpr("doc_id AS id", "CAST(text AS BINARY) AS text")
    chunks_df = exact_dedup._sorted_id_chunks(texts_df, bytes.lower, "long").withColumn(
        "range", spark_partition_id()
    )
    assert (
        len({row.range for row in chunks_df.collect() if row.content == b"the same"})
        > 2
    )


def test_distinguishes_texts_with_same_hash_and_prefix(
    make_documents, many_partitions, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda content: length(content).cast("long") * 0)
    rng = random.Random(1)
    rows = [
        (doc_id, f"{'a long common opening, ' * 3}{rng.randrange(30)}")
        for doc_id in range(500)
    ]
    assert collect_multiset(
        exact_duplicate_groups(make_documents(rows))
    ) == reference_duplicate_groups(rows, min)


def test_supports_custom_columns_and_normaliser(spark):
    pages = spark.createDataFrame(
        [("b", "x  y"), ("a", "x y"), ("c", "X y")], "url string, body string"
    )
    deduplicated_df = drop_exact_duplicates(
        pages, "smallest", lambda text: b" ".join(text.split()), "url", "body"
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [("a", "x y"), ("c", "X y")]
    with pytest.raises(ValueError, match="largest"):
        exact_duplicate_groups(pages, "first")


def test_handles_edge_case_rows(make_documents):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "É"),
        (5, "é"),
        (6, "Ab"),
        (6, "Ab"),
        (7, "aB"),
        (None, "ab"),
    ]
    rows += [(8, long_text + "x"), (9, long_text + "y"), (10, long_text.upper() + "X")]
    documents = make_documents(rows)
    assert collect_multiset(
        exact_duplicate_groups(documents)
    ) == reference_duplicate_groups(rows, min)
    assert collect_multiset(
        exact_duplicate_groups(documents.filter("doc_id IS NULL"))
    ) == reference_duplicate_groups([(None, "ab")], min)
    assert collect_multiset(drop_exact_duplicates(documents)) == collect_multiset(
        documents.filter("doc_id IN (1, 3, 4, 5, 6, 8, 9)").distinct()
    )
    assert drop_exact_duplicates(documents.limit(0)).count() == 0
