"""Save and load models. Models are validated on load, so an invalid model fails the job at startup."""

from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cardsift.frames import collect_small, create_local_df
from cardsift.operators.forest import (
    InvalidModelError,
    Forest,
    Scaler,
    Tree,
    check_node_limit,
)
from cardsift.operators.training import export_trees
from cardsift.schema import FEATURE_KEYS
from cardsift.sources.folders import new_staging_path, remove_atomically
from cardsift.sources.storage import Path, require

SCALER_SCHEMA = "model_name string, feature_names array<string>, centers array<double>, scales array<double>"
TREE_SCHEMA = (
    "tree_id bigint, split_features array<int>, thresholds array<double>, "
    "left_nodes array<int>, right_nodes array<int>, fraud_shares array<double>"
)
_MODEL_SCHEMA = f"{SCALER_SCHEMA}, {TREE_SCHEMA}"
_TREE_ARRAYS = (
    "split_features",
    "thresholds",
    "left_nodes",
    "right_nodes",
    "fraud_shares",
)
_MAX_CATALOG_BYTES = 256 * 2**20
# Trees are serialized into the task that writes them, and tasks are limited to 128 MiB (``spark.rpc.message.maxSize``).
_NODES_PER_TASK = 500_000


class ModelSource(Protocol):
    def load(self, spark: SparkSession) -> Forest:
        """Load the currently stored model."""


@dataclass(frozen=True)
class SavedModel:
    """A versioned model stored as Parquet under ``version=<n>``, with one row per tree and the scaler on every row.

    A new version is committed atomically before the old one is removed, so a complete model is always available.
    """

    location: str

    def save(self, spark: SparkSession, forest: Forest) -> None:
        scaler_values = (
            forest.name,
            forest.scaler.feature_names,
            forest.scaler.centers,
            forest.scaler.scales,
        )
        tree_rows = [
            (
                *scaler_values,
                tree_id,
                *(getattr(tree, array_name) for array_name in _TREE_ARRAYS),
            )
            for tree_id, tree in enumerate(forest.trees)
        ]
        cumulative_node_counts = accumulate(
            len(tree.thresholds) for tree in forest.trees
        )
        chunks = groupby(
            zip(cumulative_node_counts, tree_rows),
            lambda pair: pair[0] // _NODES_PER_TASK,
        )
        chunk_dfs = [
            create_local_df(spark, [row for _, row in chunk], _MODEL_SCHEMA)
            for _, chunk in chunks
        ]
        root = Path(spark, self.location)
        staging_path = new_staging_path(root)
        old_versions = root.glob("version=*")
        for chunk_df in chunk_dfs:
            chunk_df.coalesce(1).write.mode("append").parquet(staging_path.location)
        staging_path.move_to(root / f"version={self.version(spark) + 1}")
        for folder in old_versions:
            remove_atomically(root, folder)

    def version(self, spark: SparkSession) -> int:
        """Return the latest version number, or 0 if no model has been saved."""
        return max(
            (
                int(name.partition("=")[2])
                for name in Path(spark, self.location).glob("version=*")
            ),
            default=0,
        )

    def load(self, spark: SparkSession, any_features: bool = False) -> Forest:
        """Load the latest model. It may use only transaction features unless ``any_features`` is set."""
        return self.load_with_version(spark, any_features)[1]

    def load_with_version(
        self, spark: SparkSession, any_features: bool = False
    ) -> tuple[int, Forest]:
        """Return the latest version number and model, retrying if the model is replaced during the read."""
        while version := self.version(spark):
            try:
                model_df = spark.read.schema(_MODEL_SCHEMA).parquet(
                    f"{self.location}/version={version}"
                )
                check_node_limit(
                    model_df.agg(F.sum(size("split_features"))).first()[0] or 0,
                    self.location,
                )
                trees = model_df.toArrow()
                [scaler] = (
                    trees.drop_columns(list(_TREE_ARRAYS)).slice(0, 1).to_pylist()
                )
            except (Py4JError, PySparkException, ValueError):
                if self.version(spark) == version:
                    raise
            else:
                return version, Forest(
                    scaler["model_name"], _scaler(scaler, any_features), _trees(trees)
                )
        raise FileNotFoundError(f"no model at {self.location}")


@dataclass(frozen=True)
class ModelCatalog:
    """Externally trained models stored in two Parquet tables, with one row per scaler and one row per tree."""

    scalers: str
    trees: str

    def __getitem__(self, name: str) -> "CatalogModel":
        return CatalogModel(self, name)

    def load_all(self, spark: SparkSession, name: str | None = None) -> list[Forest]:
        """Load all models sorted by name, or only the model called ``name``."""
        schema = f"model_name string, {TREE_SCHEMA}"
        trees = _read_catalog_table(spark, self.trees, schema, name).toArrow()
        return [
            Forest(
                model_name,
                scaler,
                _trees(trees.filter(pc.field("model_name") == model_name)),
            )
            for model_name, scaler in sorted(self.load_scalers(spark, name).items())
        ]

    def load_scalers(
        self, spark: SparkSession, name: str | None = None
    ) -> dict[str, Scaler]:
        rows = collect_small(
            _read_catalog_table(spark, self.scalers, SCALER_SCHEMA, name), "models"
        )
        if not rows:
            raise FileNotFoundError(f"no model {name or 'at all'} in {self.scalers}")
        return {row.model_name: _scaler(row.asDict()) for row in rows}


@dataclass(frozen=True)
class CatalogModel:
    """A reference to a named model in a catalog."""

    catalog: ModelCatalog
    name: str

    def load(self, spark: SparkSession) -> Forest:
        return self.catalog.load_all(spark, self.name)[0]

    def load_scaler(self, spark: SparkSession) -> Scaler:
        return self.catalog.load_scalers(spark, self.name)[self.name]


@dataclass(frozen=True)
class MllibPipeline:
    """A ``PipelineModel`` saved by MLlib: a vector assembler, a standard scaler and a random forest."""

    location: str

    def load(self, spark: SparkSession) -> Forest:
        stages = PipelineModel.load(
            require(spark, self.location, "MLlib pipeline").location
        ).stages
        if list(map(type, stages)) != [
            VectorAssembler,
            StandardScalerModel,
            RandomForestClassificationModel,
        ]:
            raise InvalidModelError(
                f"{self.location} is not an assembler, a standard scaler and a forest"
            )
        assembler, scaler, forest = stages
        if forest.numClasses != 2:
            raise InvalidModelError(
                f"{self.location} tells {forest.numClasses} classes apart, not two"
            )
        stddevs = scaler.std.toArray() * scaler.getWithStd()
        scaler_params = {
            "feature_names": assembler.getInputCols(),
            "centers": scaler.mean.toArray() * scaler.getWithMean(),
            "scales": np.where(stddevs > 0, stddevs, 1.0),
        }
        return Forest(
            self.location.rstrip("/").rpartition("/")[2],
            _scaler(scaler_params),
            export_trees(spark, forest),
        )


def _read_catalog_table(
    spark: SparkSession, location: str, schema: str, name: str | None
) -> DataFrame:
    if require(spark, location, "model table").size() > _MAX_CATALOG_BYTES:
        raise InvalidModelError(
            f"{location} is too large to hold models that tasks can receive"
        )
    df = spark.read.schema(schema).parquet(location)
    return df if name is None else df.filter(col("model_name") == name)


def _scaler(params: dict, any_features: bool = False) -> Scaler:
    feature_names = tuple(params["feature_names"])
    if not any_features and (
        unknown_features := set(feature_names) - set(FEATURE_KEYS)
    ):
        raise InvalidModelError(
            f"the model needs features that transactions lack: {sorted(unknown_features)}"
        )
    return Scaler(
        feature_names,
        np.array(params["centers"], float),
        np.array(params["scales"], float),
    )


def _trees(table: pa.Table) -> tuple[Tree, ...]:
    columns = [
        table.sort_by("tree_id")[array_name].combine_chunks()
        for array_name in _TREE_ARRAYS
    ]
    if any(column.null_count or column.flatten().null_count for column in columns):
        raise InvalidModelError("a tree holds nulls")
    return tuple(
        Tree(*(cell.values.to_numpy() for cell in row)) for row in zip(*columns)
    )
