import logging
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from cardsift.llm import queries
from cardsift.llm.hilbert import hilbert_index
from cardsift.llm.neighbours import nearest_neighbours
from tests.llm.support import read_rows

SCHEMA = "vec_id long, embedding array<float>"


def measure_recall(neighbours_df, vectors):
    """Return recall@20, asserting that each query has 20 correctly ranked results with exact scores."""
    rankings = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        rankings[row.query_id].append(row)
    assert sorted(rankings) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rankings.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        expected_ids = [
            vec_id
            for vec_id in np.lexsort((np.arange(len(scores)), -scores))[:21]
            if vec_id != query_id
        ][:20]
        assert [row.rank for row in rows] == list(range(1, 21)) and query_id not in {
            row.vec_id for row in rows
        }
        assert [(-row.score, row.vec_id) for row in rows] == sorted(
            {(-scores[row.vec_id], row.vec_id) for row in rows}
        )
        hits += len({row.vec_id for row in rows} & set(expected_ids))
    return hits / (20 * len(rankings))


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_unstructured_vectors(spark, data_root):
    rows = sorted(
        read_rows(data_root / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    neighbours_df = queries.embedding_neighbours(spark, data_root / "sf0.1")
    assert (
        measure_recall(neighbours_df, np.array([row["embedding"] for row in rows]))
        >= 0.9
    )


def run_search(spark, vectors, caplog):
    """Query with every 20th vector and return the recall, window size and candidates per query."""
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA).cache()
    with caplog.at_level(logging.INFO, "cardsift.llm.neighbours"):
        recall = measure_recall(
            nearest_neighbours(df.filter("vec_id % 20 = 0"), df), vectors
        )
    return recall, *caplog.records[-1].args[1:3]


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_search_avoids_full_scan_when_norms_vary(spark, caplog, count):
    rng = np.random.default_rng(2)
    vectors = (
        (rng.normal(size=(count, 32)) * rng.lognormal(0, 0.5, (count, 1)))
        .astype(np.float32)
        .astype(float)
    )
    recall, _, candidates_per_query = run_search(spark, vectors, caplog)
    assert recall >= 0.9 and candidates_per_query < count


def test_rejects_vectors_above_max_dimension(spark):
    df = spark.createDataFrame([(1, [1.0] * 8193)], SCHEMA)
    with pytest.raises(ValueError, match="at most 8192"):
        nearest_neighbours(df, df)


def test_clustered_vectors_use_small_window_despite_duplicates(spark, caplog):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 32))[
        rng.integers(0, 200, 12_000)
    ] + 0.1 * rng.normal(size=(12_000, 32))
    vectors[rng.random(len(vectors)) < 1 / 3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    recall, window_size, _ = run_search(spark, vectors, caplog)
    assert recall >= 0.9 and window_size < 200


def test_handles_queries_skewed_to_one_page(spark):
    angles = np.linspace(0, 6, 400)
    candidates_df = spark.createDataFrame(
        [(n, [float(np.cos(a)), float(np.sin(a))]) for n, a in enumerate(angles)],
        SCHEMA,
    )
    skewed_queries_df = spark.range(1000, 4000).select(
        col("id").alias("vec_id"), expr("array(float(id), 0F)").alias("embedding")
    )
    assert nearest_neighbours(skewed_queries_df, candidates_df, k=1).groupBy(
        "vec_id"
    ).count().collect() == [(0, 3000)]


def test_handles_mixed_vector_dimensions(spark):
    vectors = [[1.0, 0.0], [2.0, 1.0], [0.0, 3.0], [1.0, 0.0, 2.0], [1.0, 5.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    assert sorted(map(tuple, nearest_neighbours(df, df, k=1).collect())) == [
        (0, 1, 1, 2.0),
        (1, 1, 2, 3.0),
        (2, 1, 1, 3.0),
        (3, 1, 4, 5.0),
        (4, 1, 3, 5.0),
    ]


def test_handles_edge_case_rows(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [
        *enumerate(unmatched_vectors),
        (None, [9.0, 9.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [2.0, 5.0]),
        (11, [2.0, -1.0]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS score"
    )
    assert sorted(map(tuple, nearest_neighbours(df, df).collect())) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (11, 1, 10, 2.0),
        (11, 2, 12, -1.0),
        (12, 1, 10, 2.0),
        (12, 2, 11, -1.0),
    ]
    assert (
        nearest_neighbours(df.limit(0), df).count()
        == nearest_neighbours(df, df.limit(0)).count()
        == 0
    )
