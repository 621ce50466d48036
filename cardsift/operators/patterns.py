"""Interpretable models for fraud analysis: a logistic regression baseline and k-means clustering."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, lit

from cardsift.frames import cached, concurrently, create_local_df
from cardsift.functions.numbers import (
    array_of,
    double_literal,
    is_fraud_label,
    is_scorable,
    is_usable,
)
from cardsift.operators.features import Moments
from cardsift.operators.training import BINARY_LABEL, cache_for_training
from cardsift.schema import COMPONENT_COLUMNS, FEATURE_KEYS, FEATURE_COLUMNS, SEED

_MAX_ITERATIONS = 500
_RESTARTS = 3
_STEPS_PER_RESTART = 20
# Clustering has converged when at most this fraction of points is closer to another cluster's centroid.
_CONVERGENCE_TOLERANCE = 0.005


def logistic_baseline(df: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression on the usable rows and return odds ratios per standard deviation.

    The objective is the mean loss plus ``penalty`` times the squared L2 norm of the weights. It has
    no minimum if either class is missing, in which case the result is empty.
    """
    terms = []
    with cache_for_training(df.filter(is_usable())) as usable_df:
        moments = Moments(usable_df, (*FEATURE_COLUMNS, "tx_class"))
        if moments.population_stds[-1] > 0:
            train_df = usable_df.select(
                array_to_vector(array_of(moments.scaled(centred=True)[:-1])).alias(
                    "features"
                ),
                col("tx_class").cast("double").alias("label", metadata=BINARY_LABEL),
            )
            # MLlib halves the L2 penalty, and its built-in standardization would use sample standard deviations.
            regression = LogisticRegression(
                regParam=2 * penalty,
                standardization=False,
                tol=1e-15,
                maxIter=_MAX_ITERATIONS,
            )
            model = regression.fit(train_df)
            if model.summary.totalIterations >= _MAX_ITERATIONS:
                raise RuntimeError(
                    f"the regression did not converge within {_MAX_ITERATIONS} steps"
                )
            terms = zip(
                (*FEATURE_KEYS, "intercept"), (*model.coefficients, model.intercept)
            )
    return create_local_df(
        df.sparkSession,
        [(name, math.exp(weight), moments.row_count) for name, weight in terms],
        "term_name string, odds_ratio double, row_count bigint",
    )


def fraud_clusters(df: DataFrame, num_clusters: int = 4, seed: int = SEED) -> DataFrame:
    """Cluster scorable fraud rows by their components and return each row's squared distance to its centroid.

    Uses the lowest-cost of several k-means runs. Clusters are numbered in order of their minimum ``row_id``.
    """
    point = array_of(COMPONENT_COLUMNS).alias("point")
    fraud_df = df.filter(is_fraud_label() & is_scorable()).select(
        "row_id", "amount", point
    )
    centers = [np.zeros(len(COMPONENT_COLUMNS))]
    summaries = []
    with cached(fraud_df):
        if not fraud_df.isEmpty():
            features_df = fraud_df.select(array_to_vector("point").alias("features"))

            def fit_k_means(restart: int) -> tuple[float, list[np.ndarray]]:
                # The block solver fails if there are fewer distinct points than clusters.
                k_means = KMeans(
                    k=num_clusters,
                    maxIter=_STEPS_PER_RESTART,
                    solver="row",
                    seed=seed + restart,
                )
                model = k_means.fit(features_df)
                return model.summary.trainingCost, model.clusterCenters()

            _, centers = min(
                concurrently(df.sparkSession, fit_k_means, range(_RESTARTS)),
                key=lambda result: result[0],
            )
            centers, summaries = _refine_centers(fraud_df, centers, num_clusters)

    sorted_summaries = sorted(summaries, key=lambda cluster: cluster.least_id)
    clusters_df = create_local_df(
        df.sparkSession,
        [
            (cluster.nearest, cluster_no, cluster.mean)
            for cluster_no, cluster in enumerate(sorted_summaries)
        ],
        "nearest int, cluster_no int, mean array<double>",
    )
    distance_sql = _squared_distance(
        [f"mean[{i}]" for i in range(len(COMPONENT_COLUMNS))]
    )
    return (
        fraud_df.withColumn("nearest", _nearest_center(centers))
        .join(broadcast(clusters_df), "nearest")
        .select(
            "row_id",
            "amount",
            "cluster_no",
            expr(distance_sql).alias("squared_distance"),
        )
    )


def _squared_distance(center: Sequence[str]) -> str:
    return " + ".join(f"pow(point[{i}] - {value}, 2)" for i, value in enumerate(center))


def _nearest_center(centers: Sequence[Sequence[float]]) -> Column:
    distances = (
        _squared_distance([double_literal(value) for value in center])
        for center in centers
    )
    candidates = ", ".join(
        f"named_struct('distance', {sql}, 'no', {i})" for i, sql in enumerate(distances)
    )
    return expr(f"array_min(array({candidates})).no")


def _refine_centers(
    points_df: DataFrame, centers: list, num_clusters: int
) -> tuple[list, list[Row]]:
    """Refine the centers until cluster assignments converge, and return them with a summary of each cluster.

    MLlib's result has usually converged already, but small datasets can leave empty clusters. In that
    case, a cluster with distinct points is split and the centroids are updated until convergence.
    """
    centroid = array_of([f"avg(point[{i}])" for i in range(len(COMPONENT_COLUMNS))])
    for _ in range(_MAX_ITERATIONS):
        summaries = sorted(
            points_df.groupBy(_nearest_center(centers).alias("nearest"))
            .agg(
                F.min("row_id").alias("least_id"),
                centroid.alias("mean"),
                F.min("point").alias("low"),
                F.max("point").alias("high"),
            )
            .collect()
        )
        to_split = next(
            (cluster for cluster in summaries if cluster.low != cluster.high), None
        )
        if len(summaries) < num_clusters and to_split:
            centers = [c.mean for c in summaries if c is not to_split] + [
                to_split.low,
                to_split.high,
            ]
            continue
        new_centers = [cluster.mean for cluster in summaries]
        is_unchanged = lit([cluster.nearest for cluster in summaries])[
            _nearest_center(new_centers)
        ] == _nearest_center(centers)
        if (
            points_df.agg(avg((~is_unchanged).cast("int"))).first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return centers, summaries
        centers = new_centers
    raise RuntimeError(f"the clusters did not settle within {_MAX_ITERATIONS} steps")
