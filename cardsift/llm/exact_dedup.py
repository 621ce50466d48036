"""Sort-based exact text deduplication.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent, and
a single pass compares each full text with its neighbour. Hash collisions cannot affect the result.

The partition key is (text prefix, full-text hash, source task). This keeps the sample small regardless of text
length and avoids skew from common prefixes or heavily duplicated texts. A run of equal texts at a partition
boundary may continue in the next partition; only potentially split runs are compared a second time.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.frames import materialize
from cardsift.llm.texts import utf8

_PREFIX_BYTES = 24
# Duplicates are shuffled as one text with a list of ids. Range partitioning balances row counts, so cap ids per row.
_IDS_PER_CHUNK = 32
_IDS_PER_RUN = 8_192
_RUNS_PER_BATCH = 512
_KEEP_STRATEGIES = {"smallest": (min, F.min), "largest": (max, F.max)}


class _Run(NamedTuple):
    hash: int
    content: bytes
    ids: list


def _sorted_id_chunks(
    texts: DataFrame, normalise: Callable[[bytes], bytes], id_type: str
) -> DataFrame:
    schema = StructType.fromDDL(f"content binary, ids array<{id_type}>")
    arrow_schema = to_arrow_schema(schema)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids_by_content: dict[bytes, list] = {}
            for text, row_id in zip(batch["text"], batch["id"].to_pylist()):
                ids_by_content.setdefault(normalise(text.as_py()), []).append(row_id)
            chunks = (
                {"content": content, "ids": ids[start : start + _IDS_PER_CHUNK]}
                for content, ids in ids_by_content.items()
                for start in range(0, len(ids), _IDS_PER_CHUNK)
            )
            yield from _to_record_batches(chunks, arrow_schema)

    partition_keys = {
        "head": substring("content", 1, _PREFIX_BYTES),
        "hash": xxhash64("content"),
        "source_task": spark_partition_id(),
    }
    partitioned = (
        texts.mapInArrow(pre_aggregate, schema)
        .withColumns(partition_keys)
        .repartitionByRange(*partition_keys)
    )
    return partitioned.sortWithinPartitions("head", "hash", "content").select(
        "hash", "content", "ids"
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _RUNS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _iter_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    """Yield runs of equal texts from a sorted partition. Very long runs are split into several parts."""
    run = None
    for batch in batches:
        for text_hash, text, ids in zip(
            batch["hash"].to_pylist(), batch["content"], batch["ids"].to_pylist()
        ):
            content = text.as_py()
            if run and run.content == content and len(run.ids) < _IDS_PER_RUN:
                run.ids.extend(ids)
                continue
            if run:
                yield run
            run = _Run(text_hash, content, ids)
    if run:
        yield run


def _aggregate_runs(chunks: DataFrame, select_id: Callable, id_type: str) -> DataFrame:
    """Return one row per run. ``content`` is null unless another run may contain the same text."""
    schema_ddl = f"ids array<{id_type}>, keep_id {id_type}, group_size long, text_sha256 string, content binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def summarise(runs: Iterator[_Run]) -> Iterator[dict]:
        prev_run = None
        for run, next_run in pairwise(chain(runs, [None])):
            is_complete = (
                prev_run and next_run and run.hash not in (prev_run.hash, next_run.hash)
            )
            yield {
                "ids": run.ids,
                "keep_id": select_id(
                    (row_id for row_id in run.ids if row_id is not None), default=None
                ),
                "group_size": len(run.ids),
                "text_sha256": hashlib.sha256(run.content).hexdigest(),
                "content": None if is_complete else run.content,
            }
            prev_run = run

    runs = chunks.mapInArrow(
        lambda batches: _to_record_batches(
            summarise(_iter_duplicate_runs(batches)), arrow_schema
        ),
        schema_ddl,
    )
    return materialize(
        runs.withColumn("run_no", monotonically_increasing_id()), "equal-texts"
    )


def exact_duplicate_groups(
    documents: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[bytes], bytes] = bytes.lower,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group exact duplicates and return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if their UTF-8 bytes match after ``normalise``, which defaults to ASCII lowercasing. Each
    group keeps its ``smallest`` or ``largest`` id, according to ``keep``. The digest covers the normalised text.
    Null texts are treated as empty, and long texts are compared in full. Duplicate rows each produce an output
    row, count toward ``group_size`` and share the same ``kept`` flag. A null id is kept only if its group has no
    non-null id. Other columns are ignored, and empty input produces an empty result.
    """
    if keep not in _KEEP_STRATEGIES:
        raise ValueError(f"keep is one of {sorted(_KEEP_STRATEGIES)}, not {keep}")
    select_id, select_id_agg = _KEEP_STRATEGIES[keep]
    texts = documents.select(
        documents[id_column].alias("id"), utf8(documents[text_column]).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    runs = _aggregate_runs(
        _sorted_id_chunks(texts, normalise, id_type), select_id, id_type
    )

    partial_runs = runs.where(col("content").isNotNull())
    merged_runs = partial_runs.groupBy("content").agg(
        select_id_agg("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        explode(collect_list("run_no")).alias("run_no"),
    )
    joined = partial_runs.select("run_no", "ids", "text_sha256").join(
        merged_runs.drop("content"), "run_no"
    )
    resolved_runs = (
        runs.where(col("content").isNull()).drop("content").unionByName(joined)
    )
    return resolved_runs.withColumn("id", explode("ids")).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[bytes], bytes] = bytes.lower,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id kept by ``exact_duplicate_groups``, preserving all columns regardless of their names.

    Each id, including null, is assumed to identify one document, so rows are also deduplicated by id.
    """
    groups = exact_duplicate_groups(documents, keep, normalise, id_column, text_column)
    keys_to_keep = groups.where("kept").select(
        struct(col("keep_id").alias("id")).alias("key")
    )
    keyed_rows = documents.select(
        struct(documents[id_column].alias("id")).alias("key"), struct("*").alias("row")
    )
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(keys_to_keep.distinct(), "key", "left_semi")
        .select("row.*")
    )
