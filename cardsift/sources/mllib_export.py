"""Export a model as an MLlib ``PipelineModel``, which any Spark application can load without this library.

MLlib has no API to build a fitted stage from learned parameters, so this writes its persistence format directly.
"""

import json
import time
import uuid

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from cardsift.frames import create_local_df
from cardsift.operators.forest import LEAF, Forest, Tree
from cardsift.sources.folders import new_staging_path
from cardsift.sources.pipelines import commit_pipeline
from cardsift.sources.storage import Path

_FOREST_PARAMS = {"featuresCol": "features", "impurity": "gini"}


def _build_metadata(
    spark: SparkSession, kind: str, uid: str, settings: dict, **extra_metadata
) -> str:
    base_metadata = {
        "class": f"org.apache.spark.ml.{kind}",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {
            **base_metadata,
            "uid": uid,
            "paramMap": settings,
            "defaultParamMap": {},
            **extra_metadata,
        }
    )


def _to_mllib_thresholds(thresholds: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Adjust split thresholds for MLlib's floating-point rounding.

    MLlib multiplies by the reciprocal of the scale, which rounds differently from dividing by it. Each threshold
    is therefore set to the largest centred value that takes the left branch, scaled as MLlib would scale it.
    """
    with np.errstate(over="ignore"):
        max_left = thresholds * scales
        for _ in range(4):
            upper = np.nextafter(max_left, np.inf)
            lower = np.where(
                max_left / scales > thresholds,
                np.nextafter(max_left, -np.inf),
                max_left,
            )
            max_left = np.where(upper / scales <= thresholds, upper, lower)
        return max_left * (1 / scales)


def _build_node_table(tree_id: int, tree: Tree, scales: np.ndarray) -> pa.Table:
    """Build a tree's node table in level order, because MLlib requires child IDs to exceed their parent's."""
    levels = [np.zeros(1, int)]
    while len(internal_nodes := levels[-1][tree.split_features[levels[-1]] != LEAF]):
        levels.append(
            np.concatenate(
                [tree.left_nodes[internal_nodes], tree.right_nodes[internal_nodes]]
            )
        )
    order = np.concatenate(levels)
    node_ids = np.zeros(len(tree.thresholds), np.int32)
    node_ids[order] = np.arange(len(order))
    features = tree.split_features[order].astype(np.int32)
    left, right = (
        np.where(features == LEAF, LEAF, node_ids[children[order]])
        for children in (tree.left_nodes, tree.right_nodes)
    )
    return pa.table(
        {
            "treeID": np.full(len(order), tree_id, np.int32),
            "id": node_ids[order],
            "feature": features,
            "threshold": _to_mllib_thresholds(tree.thresholds[order], scales[features]),
            "left_node": left,
            "right_node": right,
            "share": tree.fraud_shares[order].astype(float),
        }
    )


def _write_forest(spark: SparkSession, forest: Forest, stage_path: Path) -> None:
    nodes = pa.concat_tables(
        _build_node_table(i, tree, forest.scaler.scales)
        for i, tree in enumerate(forest.trees)
    )
    node_data = """named_struct('id', id, 'prediction', double(share > 0.5), 'impurity', 2 * share * (1 - share),
        'impurityStats', array(1 - share, share), 'rawCount', 1L, 'gain', if(feature < 0, -1D, 0D),
        'leftChild', left_node, 'rightChild', right_node, 'split', named_struct('featureIndex', feature,
            'leftCategoriesOrThreshold', if(feature < 0, array(), array(threshold)),
            'numCategories', -1)) AS nodeData"""
    spark.createDataFrame(nodes).selectExpr("treeID", node_data).coalesce(
        1
    ).write.parquet(f"{stage_path.location}/data")
    class_name = "classification.DecisionTreeClassificationModel"
    tree_metadata = [
        (i, _build_metadata(spark, class_name, f"tree_{i}", _FOREST_PARAMS), 1.0)
        for i in range(len(forest.trees))
    ]
    metadata_df = create_local_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    metadata_df.coalesce(1).write.parquet(f"{stage_path.location}/treesMetadata")


def _write_scaler(spark: SparkSession, forest: Forest, stage_path: Path) -> None:
    scaler_stats = [(forest.scaler.scales.tolist(), forest.scaler.centers.tolist())]
    stats_df = create_local_df(
        spark, scaler_stats, "std array<double>, mean array<double>"
    )
    stats_df.select(
        *(array_to_vector(col(name)).alias(name) for name in stats_df.columns)
    ).write.parquet(f"{stage_path.location}/data")


def export_pipeline(spark: SparkSession, forest: Forest, location: str) -> None:
    """Write the assembler, scaler and forest stages to ``location``, replacing any previous export.

    The pipeline reads unscaled features by the model's feature names and adds ``probability`` and ``prediction``.
    These match the original model's output, unless a value lies within one rounding step above a threshold.
    """
    root = Path(spark, location)
    feature_names = list(forest.scaler.feature_names)
    tree_count = len(forest.trees)
    staging_path = new_staging_path(root)
    run_id = uuid.uuid4().hex[:12]
    scaler_params = {
        "inputCol": "unscaled_features",
        "outputCol": "features",
        "withMean": True,
        "withStd": True,
    }
    forest_metadata = {
        "numFeatures": len(feature_names),
        "numClasses": 2,
        "numTrees": tree_count,
    }
    stages = {
        f"assembler_{run_id}": (
            "feature.VectorAssembler",
            {"inputCols": feature_names, "outputCol": "unscaled_features"},
            {},
        ),
        f"scaler_{run_id}": ("feature.StandardScalerModel", scaler_params, {}),
        f"forest_{run_id}": (
            "classification.RandomForestClassificationModel",
            {**_FOREST_PARAMS, "numTrees": tree_count},
            forest_metadata,
        ),
    }
    stage_paths = [staging_path / f"stages/{i}_{uid}" for i, uid in enumerate(stages)]
    for path, (uid, (class_name, params, extra_metadata)) in zip(
        stage_paths, stages.items()
    ):
        (path / "metadata/part-00000").create_text(
            _build_metadata(spark, class_name, uid, params, **extra_metadata)
        )
    _write_scaler(spark, forest, stage_paths[1])
    _write_forest(spark, forest, stage_paths[2])
    pipeline_metadata = _build_metadata(
        spark, "PipelineModel", f"pipeline_{run_id}", {"stageUids": list(stages)}
    )
    (staging_path / "metadata/part-00000").create_text(pipeline_metadata)
    commit_pipeline(root, staging_path)
