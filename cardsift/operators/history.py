"""From the lines of CSV exports to typed rows, and what the exports' columns look like."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, posexplode, size, when

from cardsift.functions.lines import (
    infer_csv_field_type,
    parse_csv_lines,
    with_csv_fields,
)
from cardsift.functions.numbers import is_fraud_label, is_usable, label_at
from cardsift.schema import MESSAGE_KEYS, TRANSACTION_COLUMNS

LINE_ID = ("file_name", "line_no")


def good_rows(lines: DataFrame) -> DataFrame:
    """The lines that hold 31 numbers or empty fields, as doubles beside file and line number."""
    return (
        parse_csv_lines(lines)
        .filter(col("status") == "ok")
        .select(*LINE_ID, *TRANSACTION_COLUMNS)
    )


def filter_usable_rows(rows: DataFrame) -> DataFrame:
    """The rows from which a model can learn, with an integer class."""
    # A later filter on the class may be evaluated first, when NaN has not been ruled out yet.
    return rows.filter(is_usable()).withColumn(
        "tx_class", col("tx_class").try_cast("int")
    )


def count_rows(lines: DataFrame) -> DataFrame:
    """One row with the numbers of good lines, of usable ones, and of the frauds among those."""
    return good_rows(lines).agg(
        count("*").alias("row_count"),
        count_if(is_usable()).alias("usable_rows"),
        count_if(is_usable() & is_fraud_label()).alias("fraud_rows"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per file and column: its kinds of field, and the type that a reader would infer from them.

    Every line with 31 fields counts, so one stray word shows as the ``string`` that it would cause.
    """
    kinds = ("empty", "integer", "decimal", "text")
    counts = (
        with_csv_fields(lines)
        .filter(size("fields") == len(MESSAGE_KEYS))
        .select("file_name", posexplode("fields").alias("column_no", "field"))
        .select(
            "file_name", "column_no", infer_csv_field_type(col("field")).alias("kind")
        )
        .groupBy("file_name", "column_no")
        .agg(*(count_if(col("kind") == kind).alias(f"{kind}_count") for kind in kinds))
    )
    inferred = (
        when(expr("text_count > 0 OR integer_count + decimal_count = 0"), "string")
        .when(col("decimal_count") > 0, "double")
        .otherwise("integer")
    )
    return counts.select(
        "file_name",
        label_at(MESSAGE_KEYS, "column_no").alias("column_name"),
        *counts.columns[2:],
        inferred.alias("inferred_type"),
    )
