"""Model scoring for batch and streaming DataFrames. Scoring is map-only and never shuffles."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    pandas_udf,
    posexplode,
    struct,
)

from cardsift.functions.numbers import array_of, double_literal, is_scorable, label_at
from cardsift.operators.forest import Forest, PackedForest, Scaler, check_node_limit
from cardsift.schema import KEY_TO_COLUMN, FEATURE_KEYS, FRAUD_THRESHOLD

MAX_RESOURCE_BYTES = 256 * 2**20

Scorer = Callable[[pd.DataFrame, Any], pd.DataFrame]

_broadcasts: WeakKeyDictionary[Forest, tuple[SparkContext, Broadcast]] = (
    WeakKeyDictionary()
)


def feature_columns(scaler: Scaler) -> list[str]:
    """Return the model's input column names in feature order."""
    return [KEY_TO_COLUMN[name] for name in scaler.feature_names]


def scaled_features(scaler: Scaler, columns: Sequence[str] | None = None) -> Column:
    """Return the scaled features as an array column. ``columns`` defaults to the typed transaction columns."""
    terms = zip(columns or feature_columns(scaler), scaler.centers, scaler.scales)
    return array_of(
        [
            f"({column} - {double_literal(center)}) / {double_literal(scale)}"
            for column, center, scale in terms
        ]
    )


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, mapping nulls to NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _broadcast_forest(forest: Forest) -> Callable[[], PackedForest]:
    """Broadcast the forest and return a loader for tasks. The broadcast is reused across batches and plans."""
    context = SparkContext.getOrCreate()
    if _broadcasts.get(forest, (None,))[0] is not context:
        _broadcasts[forest] = context, context.broadcast(
            cloudpickle.dumps(forest.packed)
        )
    broadcast, cache = _broadcasts[forest][1], []

    def load() -> PackedForest:
        if not cache:
            cache.append(pickle.loads(broadcast.value))
        return cache[0]

    return load


def fraud_probability(forest: Forest, columns: Sequence[str] | None = None) -> Column:
    """Return each row's fraud probability, or null if any of its features is not finite.

    ``columns`` names the model's feature columns and defaults to the typed transaction columns.
    """
    columns, load_model = columns or feature_columns(forest.scaler), _broadcast_forest(
        forest
    )

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        values = as_matrix(features, len(columns))
        scorable = np.isfinite(values).all(axis=1)
        probabilities = np.zeros(len(values))
        probabilities[scorable] = load_model().probabilities(values[scorable])
        return pa.array(probabilities, mask=~scorable)

    # Mark the UDF nondeterministic, or Catalyst evaluates it once for a filter and again for the projection.
    return score.asNondeterministic()(array_of(columns))


def _check_total_node_limit(forests: Sequence[Forest]) -> None:
    check_node_limit(
        sum(forest.node_count for forest in forests), "these models together"
    )


def fraud_probability_by(model_index_column: str, forests: Sequence[Forest]) -> Column:
    """Return each scorable row's fraud probability, using the forest indexed by ``model_index_column``."""
    _check_total_node_limit(forests)
    columns = feature_columns(forests[0].scaler)
    model_loaders = list(map(_broadcast_forest, forests))

    @arrow_udf("double")
    def score(model_indices: pa.Array, features: pa.Array) -> pa.Array:
        values = as_matrix(features, len(columns))
        probabilities = np.zeros(len(values))
        for index, load_model in enumerate(model_loaders):
            mask = model_indices.to_numpy() == index
            probabilities[mask] = load_model().probabilities(values[mask])
        return pa.array(probabilities)

    return score.asNondeterministic()(model_index_column, array_of(columns))


def is_flagged(probability_column: str = "fraud_probability") -> Column:
    """Return whether the probability is strictly above the fraud threshold. Nulls propagate."""
    return col(probability_column) > FRAUD_THRESHOLD


def with_probability(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``fraud_probability``."""
    return df.withColumn("fraud_probability", fraud_probability(forest))


def with_prediction(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``fraud_probability`` and ``prediction`` (1 for fraud, 0 otherwise)."""
    return with_probability(df, forest).withColumn(
        "prediction", is_flagged().cast("int")
    )


def score_with_models(
    df: DataFrame,
    forests: Sequence[Forest],
    *keep_columns: str,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``model_name`` and ``fraud_probability`` for each input row and model, in a single scan.

    ``also`` maps names to additional score columns to include alongside the model scores.
    """
    _check_total_node_limit(forests)
    scores = [
        *((forest.name, fraud_probability(forest)) for forest in forests),
        *(also or {}).items(),
    ]
    scored_df = df.select(
        *keep_columns,
        *(score.alias(f"score_{i}") for i, (_, score) in enumerate(scores)),
    )
    score_structs = [
        struct(
            lit(name).alias("model_name"), col(f"score_{i}").alias("fraud_probability")
        )
        for i, (name, _) in enumerate(scores)
    ]
    return scored_df.select(*keep_columns, inline(array(*score_structs)))


def broadcast_resource(spark: SparkSession, resource: Any) -> Callable[[], Any]:
    """Broadcast a scorer's resource and return a loader for tasks. Raise if it exceeds the size limit."""
    payload = cloudpickle.dumps(resource)
    if len(payload) > MAX_RESOURCE_BYTES:
        raise ValueError(
            f"a scorer's resource may have at most {MAX_RESOURCE_BYTES} bytes"
        )
    broadcast = spark.sparkContext.broadcast(payload)
    return lambda: pickle.loads(broadcast.value)


def score_with_custom(
    df: DataFrame, scorer: Scorer, resource: Any, schema: str
) -> DataFrame:
    """Filter to scorable rows and add a custom scorer's output columns, as declared in ``schema``.

    ``scorer(features, resource)`` receives a batch with the columns ``V1`` .. ``V28`` and ``Amount`` and
    returns one row per input row. The resource is broadcast and loaded once at the start of each task.
    """
    load_resource = broadcast_resource(df.sparkSession, resource)

    @pandas_udf(schema)
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded_resource = load_resource()
        for features in batches:
            yield scorer(features, loaded_resource)

    features = expr(
        f"struct({', '.join(f'{KEY_TO_COLUMN[k]} AS {k}' for k in FEATURE_KEYS)})"
    )
    scored_df = df.where(is_scorable()).withColumn(
        "scores", score.asNondeterministic()(features)
    )
    return scored_df.select(*df.columns, "scores.*")


def explain_alerts(
    df: DataFrame, forest: Forest, *keep_columns: str, reasons: int = 3
) -> DataFrame:
    """Return the features contributing most to each flagged row's fraud score, one row per reason.

    Each split on the decision path attributes its change in fraud rate to the split feature.
    Contributions are computed only for flagged rows, and ties go to the lower feature index.
    """
    feature_names = forest.scaler.feature_names

    @arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        contributions = forest.contributions(as_matrix(features, len(feature_names)))
        offsets = np.arange(len(contributions) + 1, dtype=np.int32) * len(feature_names)
        return pa.ListArray.from_arrays(offsets, contributions.ravel())

    ranked_expr = "array_sort(transform(credits, (credit, at) -> named_struct('debit', 0 - credit, 'at', at)))"
    return (
        with_probability(df, forest)
        .where(is_flagged())
        .withColumn("features", array_of(feature_columns(forest.scaler)))
        .withColumn("credits", compute_contributions("features"))
        .select(
            "*",
            posexplode(F.slice(expr(ranked_expr), 1, reasons)).alias("place", "reason"),
        )
        .select(
            *keep_columns,
            (col("place") + 1).alias("reason_rank"),
            label_at(feature_names, "reason.at").alias("feature_name"),
            expr("features[reason.at]").alias("feature_value"),
            expr("credits[reason.at]").alias("contribution"),
            "fraud_probability",
        )
    )
