"""Test lake schema evolution across and within hourly partitions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row

from cardsift.functions.fields import Field
from cardsift.jobs.lake import compact_lake, copy_lake, correct_labels, deduplicate_lake
from cardsift.jobs.recovery import recover_rejects, unquote_numbers
from cardsift.schema import TRANSACTION_COLUMNS
from cardsift.sources.lake import append_hours, read_lake_merged_schema
from cardsift.sources.storage import Path
from cardsift.sources.tables import MicroBatch
from cardsift.streaming.archive import Archive, start_archive
from tests.support import NAN, record, make_transaction_df, send_messages

# Extra column name -> (earlier SQL expression, later SQL expression, expected values after widening).
TYPE_WIDENING_CASES = {
    "tries": ("7", "5000000000L", [7, 5_000_000_000]),
    "rate": ("16777217", "0.5F", [16_777_217.0, 0.5]),
    "fee": ("12345.67BD", "0.1234BD", [Decimal("12345.67"), Decimal("0.1234")]),
    "tip": ("3", "0.25BD", [Decimal(3), Decimal("0.25")]),
    "due": (
        "DATE'2025-03-01'",
        "TIMESTAMP_NTZ'2025-03-02 05:00'",
        [datetime(2025, 3, 1), datetime(2025, 3, 2, 5)],
    ),
    "tags": ("array(1)", "array(5000000000L)", [[1], [5_000_000_000]]),
    "device": (
        "named_struct('build', 1)",
        "named_struct('os', 'x', 'build', 5000000000L)",
        [Row(build=1, os=None), Row(build=5_000_000_000, os="x")],
    ),
}


def append(spark, lake, batch_id, hour, *extra_columns):
    df = make_transaction_df(
        spark, [{"v1": float(batch_id), "ingest_hour": f"2025-03-07--{hour:02}"}]
    )
    append_hours(
        df.selectExpr(*TRANSACTION_COLUMNS, *extra_columns, "ingest_hour"),
        lake,
        MicroBatch("test", batch_id),
    )


def test_maintenance_preserves_values_when_types_widen_within_partition(spark, work):
    lake, deduplicated_path, compacted_path, labels_path = map(
        work.location, ("lake", "distinct", "compacted", "labels")
    )
    for batch_id in (0, 1):
        append(
            spark,
            lake,
            batch_id,
            1,
            *(
                f"{values[batch_id]} AS {name}"
                for name, values in TYPE_WIDENING_CASES.items()
            ),
        )
    append(spark, lake, 2, 0)
    make_transaction_df(spark, [{"v1": 1.0, "tx_class": 1}]).write.parquet(labels_path)
    assert correct_labels(spark, lake, labels_path) == {"2025-03-07--01": 1}
    deduplicate_lake(spark, lake, deduplicated_path)
    compact_lake(spark, deduplicated_path, compacted_path)
    rows = (
        read_lake_merged_schema(spark, copy_lake(spark, compacted_path, work.output))
        .sort("v1")
        .collect()
    )
    assert {name: [row[name] for row in rows] for name in TYPE_WIDENING_CASES} == {
        name: [*values, None] for name, (_, _, values) in TYPE_WIDENING_CASES.items()
    }


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_merged_struct_field_order_is_independent_of_file_names(spark, work, names):
    hour_dir = Path(spark, work.output) / "ingest_hour=2025-03-07--01"
    for batch_id, name in enumerate(names):
        append(
            spark,
            work.output,
            batch_id,
            1,
            f"{TYPE_WIDENING_CASES['device'][batch_id]} AS device",
        )
        [written_file] = hour_dir.glob("tx-*")
        (hour_dir / written_file).move_to(hour_dir / f"{name}.parquet")
    assert (
        dict(read_lake_merged_schema(spark, work.output).dtypes)["device"]
        == "struct<build:bigint,os:string>"
    )


@pytest.mark.parametrize(
    "earlier, later", [("1L", "0.5D"), ("1", "'1'"), ("array(1)", "1")]
)
def test_incompatible_type_error_includes_column_name(spark, work, earlier, later):
    for batch_id, value in enumerate((earlier, later)):
        append(
            spark, work.output, batch_id, 0, f"named_struct('build', {value}) AS device"
        )
    with pytest.raises(ValueError, match=r"device\.build is .*2025-03-07--00"):
        read_lake_merged_schema(spark, work.output)


def test_archive_adds_column_on_restart_and_populates_it_for_recovered_rows(
    spark, work
):
    archive = work.archive
    extra_columns = {"device.os": Field("device", "os").text}
    send_messages(work.transactions, [record(device={"os": "early"})])
    start_archive(spark, work.transactions, archive, work.settings).wait()
    new_payloads = [
        record(device={"os": "x"}, V1=NAN),
        record(device=3),
        record(device={"os": "y"}, Amount="5"),
        None,
        "{",
    ]
    send_messages(work.transactions, new_payloads, first_offset=1)
    start_archive(
        spark, work.transactions, archive, work.settings, further=extra_columns
    ).wait()
    recover_rejects(
        spark,
        archive.rejects_location,
        archive.lake_location,
        unquote_numbers,
        further=extra_columns,
    )
    lake_df = read_lake_merged_schema(spark, archive.lake_location).select(
        "offset_no", "`device.os`"
    )
    assert sorted(lake_df.collect()) == [(0, None), (1, "x"), (2, None), (3, "y")]

    error_cases = {
        "device.os is double": "device.os",
        "own use for the column names amount": "Amount",
    }
    for message, name in error_cases.items():
        with pytest.raises(ValueError, match=message):
            start_archive(
                spark,
                work.transactions,
                archive,
                work.settings,
                further={name: Field("os").number},
            )
    with pytest.raises(ValueError, match="only a Parquet lake"):
        start_archive(
            spark,
            work.transactions,
            Archive(work.output, "csv"),
            work.settings,
            further=extra_columns,
        )
