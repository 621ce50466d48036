"""Jobs that load, train on and score CSV exports, resolving columns by header name."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.frames import cached, create_local_df
from cardsift.functions.numbers import is_finite, is_labelled
from cardsift.jobs.train import TrainingResult, save_fitted_model
from cardsift.operators.exports import Exports
from cardsift.operators.history import LINE_ID
from cardsift.operators.scoring import fraud_probability, is_flagged
from cardsift.operators.training import FULL_CONFIG, TrainingConfig, fit_forest
from cardsift.schema import KEY_TO_COLUMN, MESSAGE_KEYS
from cardsift.sources.csv_tables import open_csv_table
from cardsift.sources.lines import LINE_SCHEMA, numbered_lines
from cardsift.sources.models import SavedModel
from cardsift.sources.storage import Path, require, validate_disjoint_paths
from cardsift.sources.tables import replace_partitions, replace_table

log = logging.getLogger(__name__)


def read_exports(spark: SparkSession, location: str) -> Exports:
    with numbered_lines(spark, require(spark, location, "CSV export")) as (
        lines,
        header_lines,
    ):
        return Exports.of(lines, header_lines)


def _numeric_column_exprs(columns: list[str]) -> list[str]:
    return [f"numbers[{index}] AS `{column}`" for index, column in enumerate(columns)]


@dataclass(frozen=True)
class LoadedExports:
    """Two plain Parquet tables under ``location``: ``lines``, partitioned by status, and ``files``.

    Extra columns are stored under the name given in ``renamed``, defaulting to the lowercased header name.
    """

    location: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.location}/lines/status=ok").drop("line")

    def bad_lines(self, spark: SparkSession) -> DataFrame:
        lines = spark.read.schema(f"{LINE_SCHEMA}, status string").parquet(
            f"{self.location}/lines"
        )
        return lines.filter("status != 'ok'").select(*LINE_ID, "status", "line")

    def files(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.location}/files")

    def column_names(self, field_names: tuple[str, ...]) -> dict[str, str]:
        """Map each field to a column name, adding a numeric suffix to resolve collisions."""
        column_mapping = dict(KEY_TO_COLUMN)
        for name in field_names:
            if name not in column_mapping:
                column = (
                    self.renamed.get(name)
                    or re.sub(r"\W", "_", name.lower())
                    or "unnamed"
                )
                while column in (*LINE_ID, "line", "status", *column_mapping.values()):
                    column = f"{column}_{len(column_mapping)}"
                column_mapping[name] = column
        return column_mapping


def load_exports(spark: SparkSession, source_dir: str, target: LoadedExports) -> None:
    """Load files with varying column order and count into one table of doubles, overwriting any previous load.

    Invalid lines are stored with their raw text and reason, and each file is listed with its missing and extra columns.
    The input is scanned twice: once for headers and line numbers, and once for parsing.
    """
    validate_disjoint_paths(spark, source_dir, target.location)
    exports = read_exports(spark, source_dir)
    column_mapping = target.column_names(exports.names)
    lines = exports.parse(list(column_mapping))
    root = Path(spark, target.location)
    value_exprs = _numeric_column_exprs(list(column_mapping.values()))
    output_df = lines.selectExpr(
        *LINE_ID, *value_exprs, "if(status = 'ok', NULL, line) AS line", "status"
    )
    replace_partitions(output_df, (root / "lines").location, "status")
    if not (root / "lines/status=ok").exists():
        replace_table(
            create_local_df(spark, [], output_df.drop("status").schema),
            root / "lines",
            "status=ok",
        )
    replace_table(exports.differences(MESSAGE_KEYS), root, "files")


def load_inferred(
    spark: SparkSession, source_dir: str, target: str, multi_line: bool = True
) -> DataFrame:
    """Load files with string and numeric columns into the ``rows`` table under ``target``, and return that table.

    Each column gets the narrowest type that fits its values across all files (see ``open_csv_table``). Rows with
    the wrong field count go to ``bad_lines``. Both tables are overwritten on each load.
    """
    validate_disjoint_paths(spark, source_dir, target)
    table = open_csv_table(spark, source_dir, multi_line)
    root = Path(spark, target)
    replace_table(table.bad_rows(), root, "bad_lines")
    return replace_table(table.typed_rows(), root, "rows")


def train_on_export(
    spark: SparkSession,
    location: str,
    model: SavedModel,
    config: TrainingConfig = FULL_CONFIG,
) -> TrainingResult:
    """Fit a model on all export columns except ``Time`` and ``Class``, and save it with the feature names.

    Lines that are invalid, have a non-finite feature or have a class other than 0 or 1 are excluded and counted.
    """
    exports = read_exports(spark, location)
    exports.require(["Class"])
    features = {
        name: f"feature_{index}"
        for index, name in enumerate(exports.names)
        if name not in ("Time", "Class")
    }
    if not features:
        raise ValueError(f"{location} has no column to learn from")
    parsed_df = exports.parse([*features, "Class"]).selectExpr(
        *_numeric_column_exprs([*features.values(), "tx_class"])
    )
    line_count = exports.lines.filter(col("line_no") > 1).count()
    # Cache the parsed rows: fitting reads many of them more than once, and parsing dominates the read cost.
    with cached(
        parsed_df.filter(is_labelled() & is_finite(*features.values()))
    ) as valid_df:
        fit_result = fit_forest(valid_df, config, features, line_count)
    return save_fitted_model(spark, fit_result, line_count, fit_result.rows, model)


def score_export(
    spark: SparkSession, location: str, model: SavedModel, id_column: str | None = None
) -> DataFrame:
    """Return ``fraud_probability`` and ``prediction`` for each line whose model features, matched by name, are finite.

    Lines are identified by file name and line number. If ``id_column`` is given, its text is included as ``id``.
    """
    forest = model.load(spark, any_features=True)
    exports = read_exports(spark, location)
    features = forest.scaler.feature_names
    id_cols = [id_column] if id_column else []
    exports.require([*features, *id_cols])
    columns = [f"feature_{index}" for index in range(len(features))]
    id_exprs = [*LINE_ID, *(f"fields[{len(features)}] AS id" for _ in id_cols)]
    df = (
        exports.parse([*features, *id_cols])
        .selectExpr(*id_exprs, *_numeric_column_exprs(columns))
        .filter(is_finite(*columns))
    )
    scored_df = df.withColumn(
        "fraud_probability", fraud_probability(forest, columns)
    ).drop(*columns)
    return scored_df.withColumn("prediction", is_flagged().cast("int"))
