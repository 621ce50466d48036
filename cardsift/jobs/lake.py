"""Lake maintenance jobs. All except label correction write to a location separate from their input.

Output is plain Parquet, partitioned by hour. A run overwrites only the partitions in its range, each
as a whole, so every job can be safely interrupted and rerun. Partitions may have different extra
columns: each job preserves the name and type of every column it finds.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, nullif, struct

from cardsift.frames import broadcast_if_small, collect_small, materialize
from cardsift.functions.columns import content_hash
from cardsift.functions.lines import parse_legacy_lake_lines
from cardsift.functions.numbers import is_labelled
from cardsift.operators.lake_reports import row_hash
from cardsift.operators.scoring import is_flagged, with_probability
from cardsift.operators.transactions import deduplicate
from cardsift.schema import TRANSACTION_KEY_COLUMNS, TRANSACTION_COLUMNS
from cardsift.sources.folders import recover_interrupted_swap
from cardsift.sources.lake import (
    ALL_HOURS,
    ROWS_PER_FILE,
    TRANSACTIONS_FOLDER,
    Hours,
    rebalance_by_hour,
    file_name,
    list_files_by_hour,
    count_rows_by_hour,
    repartition_by_file_size,
    read_lake,
    read_old_lake_lines,
    read_lake_merged_schema,
    replace_hours,
)
from cardsift.sources.models import ModelSource
from cardsift.sources.storage import Path, require, validate_disjoint_paths

log = logging.getLogger(__name__)

_COPY_SALTS = 256


def _verify_checksums(expected: Mapping, actual: Mapping, target: str) -> None:
    mismatched_hours = sorted(
        hour for hour in {*expected, *actual} if expected.get(hour) != actual.get(hour)
    )
    if mismatched_hours:
        raise RuntimeError(
            f"{len(mismatched_hours)} hours of {target} differ from their source, first {mismatched_hours[0]}"
        )


def _checksum(rows: DataFrame) -> Column:
    """Build an aggregate checksum over all columns that is independent of row order."""
    return F.sum(content_hash(rows).cast("decimal(38, 0)")).alias("checksum")


def _hourly_checksums(rows: DataFrame) -> dict[str, tuple]:
    """Return the row count and checksum of each hourly partition."""
    checksums = collect_small(
        rows.groupBy("ingest_hour").agg(count("*"), _checksum(rows)), "hours"
    )
    return {hour: (row_count, checksum) for hour, row_count, checksum in checksums}


def copy_lake(
    spark: SparkSession, lake: str, bucket: str, hours: Hours = ALL_HOURS
) -> str:
    """Copy the lake to ``raw/transactions`` under a bucket or directory, and return that location.

    For an ``s3a://`` bucket, the endpoint and credentials come from the environment (see ``object_store``).
    Only partitions that differ are written, without a shuffle. They are read back and verified
    against the source, across all columns, before being committed.
    """
    target = f"{bucket.rstrip('/')}/{TRANSACTIONS_FOLDER}"
    validate_disjoint_paths(spark, lake, target)
    rows = read_lake_merged_schema(spark, lake, hours)
    source_checksums = _hourly_checksums(rows)
    target_checksums = (
        _hourly_checksums(read_lake_merged_schema(spark, target, hours))
        if Path(spark, target).exists()
        else {}
    )
    unchanged = {
        hour
        for hour, checksum in source_checksums.items()
        if target_checksums.get(hour) == checksum
    }
    changed = {
        hour: checksum
        for hour, checksum in source_checksums.items()
        if hour not in unchanged
    }
    replace_hours(
        rows.filter(col("ingest_hour").isin(list(changed))) if unchanged else rows,
        target,
        replaces=lambda hour: hours.covers(hour) and hour not in unchanged,
        audit=lambda written_df: _verify_checksums(
            changed, _hourly_checksums(written_df), target
        ),
    )
    log.info(
        "copied %d hours to %s; %d were there already",
        len(changed),
        target,
        len(unchanged),
    )
    return target


def compact_lake(
    spark: SparkSession,
    lake: str,
    target: str,
    hours: Hours = ALL_HOURS,
    rows_per_file: int = ROWS_PER_FILE,
) -> dict[str, int]:
    """Compact each hourly partition, verifying checksums before commit; return the original file count per hour."""
    validate_disjoint_paths(spark, lake, target)
    rows = read_lake_merged_schema(spark, lake, hours)
    file_stats = rows.groupBy("ingest_hour", file_name(rows)).agg(
        count("*").alias("rows"), _checksum(rows)
    )
    hourly_stats = collect_small(
        file_stats.groupBy("ingest_hour").agg(
            F.sum("rows"), F.sum("checksum"), count("*")
        ),
        "hours",
    )
    source_checksums = {
        hour: (row_count, checksum) for hour, row_count, checksum, _ in hourly_stats
    }
    replace_hours(
        repartition_by_file_size(
            rows,
            {hour: row_count for hour, row_count, _, _ in hourly_stats},
            rows_per_file,
        ),
        target,
        hours.covers,
        audit=lambda written_df: _verify_checksums(
            source_checksums, _hourly_checksums(written_df), target
        ),
    )
    return {hour: file_count for hour, _, _, file_count in hourly_stats}


def deduplicate_lake(spark: SparkSession, lake: str, target: str) -> None:
    """Write a lake with one row per transaction and its ``copy_count``, overwriting any previous output."""
    validate_disjoint_paths(spark, lake, target)
    replace_hours(
        rebalance_by_hour(deduplicate(read_lake_merged_schema(spark, lake))), target
    )


def migrate_text_lake(
    spark: SparkSession,
    old_lake: str,
    target: str,
    rejects: str,
    hours: Hours = ALL_HOURS,
) -> None:
    """Convert a legacy lake whose ``.parquet`` files contain ``+I[...]`` text to actual Parquet.

    Both converted rows and rejected lines keep their original ``file_name`` and ``line_no``.
    """
    lines = parse_legacy_lake_lines(hours.select(read_old_lake_lines(spark, old_lake)))
    is_valid = col("tx_class").isNotNull()
    for location, rows in {
        rejects: lines.filter(~is_valid).drop(*TRANSACTION_COLUMNS),
        target: lines.filter(is_valid).drop("line"),
    }.items():
        validate_disjoint_paths(spark, old_lake, location)
        replace_hours(rebalance_by_hour(rows), location, hours.covers)


def backfill_alerts(
    spark: SparkSession,
    lake: str,
    model: ModelSource,
    target: str,
    hours: Hours = ALL_HOURS,
) -> None:
    """Write the alerts that the model would have raised in ``hours``, each with its ``fraud_probability``.

    All existing alerts in that range are replaced, including in hours where the model now raises none.
    """
    validate_disjoint_paths(spark, lake, target)
    rows = read_lake_merged_schema(spark, lake, hours)
    scored_df = with_probability(
        rows.withColumn("file_name", file_name(rows)), model.load(spark)
    )
    replace_hours(
        rebalance_by_hour(scored_df.filter(is_flagged())), target, hours.covers
    )


def _join_keys() -> list[Column]:
    """Return a transaction's join keys: a 64-bit ``hash`` and a struct in which null equals null and NaN equals NaN."""
    return [
        row_hash(TRANSACTION_KEY_COLUMNS).alias("hash"),
        struct(*TRANSACTION_KEY_COLUMNS).alias("transaction"),
    ]


def _with_join_keys(rows: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct with its join keys and a ``salt`` to reduce skew from duplicate transactions."""
    salt = (col("_metadata.row_index") % _COPY_SALTS).alias("salt")
    return rows.select(
        struct("*").alias("row"), "ingest_hour", "tx_class", *_join_keys(), salt
    )


def correct_labels(
    spark: SparkSession, lake: str, labels: str, hours: Hours = ALL_HOURS
) -> dict[str, int]:
    """Apply confirmed labels in place to all matching rows, including duplicates; return the update count per hour.

    ``labels`` is a Parquet table of transactions. Only classes 0 and 1 are used, and 1 takes precedence.
    Corrected rows keep their originally archived class in ``previous_class``. Partitions without label changes
    are not rewritten: a join on hashes finds candidate partitions, and only those are joined on the full key.
    If rows are concurrently appended to an affected partition, the job fails before overwriting it.
    """
    recover_interrupted_swap(require(spark, lake, "lake"))
    confirmed_labels = (
        read_lake(spark, labels).filter(is_labelled()).groupBy(*_join_keys())
    )
    confirmed_labels = confirmed_labels.agg(F.max("tx_class").alias("confirmed"))
    needs_update = col("confirmed").isNotNull() & ~col("confirmed").eqNullSafe(
        col("tx_class")
    )
    current_labels = (
        _with_join_keys(read_lake(spark, lake, hours))
        .select("hash", "salt", "ingest_hour", "tx_class")
        .distinct()
    )
    candidates_df = materialize(
        current_labels.join(confirmed_labels, "hash").filter(needs_update),
        "label-changes",
    )
    candidate_hours = sorted(count_rows_by_hour(candidates_df))
    if not candidate_hours:
        return {}

    files_by_hour = list_files_by_hour(spark, lake, candidate_hours)
    rows = read_lake_merged_schema(
        spark, lake, Hours(candidate_hours[0], candidate_hours[-1])
    )
    corrections_df = broadcast_if_small(
        candidates_df.drop("ingest_hour", "tx_class").distinct()
    )
    labelled_df = _with_join_keys(rows.filter(col("ingest_hour").isin(candidate_hours)))
    labelled_df = labelled_df.join(
        corrections_df, ["hash", "salt", "transaction"], "left"
    )
    update_counts = count_rows_by_hour(labelled_df.filter(needs_update))
    in_affected_hour = col("ingest_hour").isin(list(update_counts))
    new_class = coalesce("confirmed", "tx_class")
    original_class = (
        coalesce("row.previous_class", "tx_class")
        if "previous_class" in rows.columns
        else "tx_class"
    )
    row = (
        col("row")
        .withField("tx_class", new_class)
        .withField("previous_class", nullif(original_class, new_class))
    )

    def non_label_checksums(df: DataFrame) -> dict[str, tuple]:
        return _hourly_checksums(
            df.filter(in_affected_hour).drop("tx_class", "previous_class")
        )

    replace_hours(
        rebalance_by_hour(
            labelled_df.filter(in_affected_hour)
            .select(row.alias("row"))
            .select("row.*")
        ),
        lake,
        update_counts.__contains__,
        audit=lambda written_df: _verify_checksums(
            non_label_checksums(rows), non_label_checksums(written_df), lake
        ),
        files_read=files_by_hour,
    )
    log.info(
        "corrected %d classes in %d hours of %s",
        sum(update_counts.values()),
        len(update_counts),
        lake,
    )
    return update_counts
