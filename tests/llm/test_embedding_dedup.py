from collections import Counter

import numpy as np
import pytest

from cardsift.llm import queries
from cardsift.llm.embedding_dedup import find_near_duplicate_vectors
from cardsift.llm.quantisation import Quantiser, learn_rotation
from cardsift.llm.vectors import l2_normalise
from tests.llm.support import collect_multiset, read_rows, find_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_duplicate_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = l2_normalise(rng.normal(size=(400, 64)))
    neighbours = make_vector_at_cosine(base[:100], 0.985, rng)
    dense_cluster = make_vector_at_cosine(np.repeat(base[:1], 300, axis=0), 0.99, rng)
    vectors = np.vstack(
        [
            base,
            neighbours,
            make_vector_at_cosine(neighbours, 0.985, rng) * 7,
            make_vector_at_cosine(base[100:200], 0.979, rng),
            dense_cluster,
            neighbours[:5],
            neighbours[:5],
        ]
    )
    vectors, labels = vectors.astype(np.float32), (
        rng.random(len(vectors)) < 0.2
    ).astype(int)
    unit_vectors = l2_normalise(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = spark.createDataFrame(
        list(zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual_df = find_near_duplicate_vectors(df, miss_rate=1e-7, block_rows=60)
    assert collect_multiset(actual_df) == Counter(
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in roots
    )


def test_query_matches_brute_force_with_injected_near_duplicates(
    spark, data_root, tmp_path
):
    rows = sorted(
        read_rows(data_root / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    base = np.array([row["embedding"] for row in rows])
    rng = np.random.default_rng(3)
    neighbours = [
        make_vector_at_cosine(l2_normalise(base[:200]), cosine, rng)
        for cosine in (0.975, 0.981, 0.999)
    ]
    vectors = np.vstack([base, *neighbours, *[base[:1]] * 1200]).astype(np.float32)
    labels = np.array(
        [row["label"] for row in [*rows, *rows[:200] * 3, *rows[:1] * 1200]]
    )
    df = spark.createDataFrame(
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    unit_vectors = l2_normalise(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = Counter((i, adjacency[i].sum(), roots[i], roots[i] == i) for i in roots)
    assert collect_multiset(queries.embedding_duplicates(spark, tmp_path)) == expected


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="at most 8192"):
        find_near_duplicate_vectors(
            spark.createDataFrame([(1, [1.0] * 8193, 0)], SCHEMA)
        )


@pytest.mark.parametrize(
    "dimensions, offset", [(64, 0), (64, 1), (3, 0), (16, 0.3), (200, 0)]
)
def test_quantiser_has_high_recall_at_similarity_threshold(dimensions, offset):
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalise(rng.normal(size=(6000, dimensions)) + offset)
    quantiser = Quantiser.fit(unit_vectors[:1000], 0.98, 16, 1e-4, 10, 0)
    (keys, sketch), (other_keys, other_sketch) = quantiser.encode(
        unit_vectors
    ), quantiser.encode(make_vector_at_cosine(unit_vectors, 0.98, rng))
    within_radius = (
        np.bitwise_count((sketch ^ other_sketch).view(np.uint64)).sum(axis=1)
        <= quantiser.sketch_radius
    )
    assert ((keys == other_keys).any(axis=1) & within_radius).mean() > 0.998


def test_rotation_reduces_quantisation_error_and_balances_bits():
    data = np.random.default_rng(3).normal(size=(2000, 16)) * np.linspace(0.1, 2, 16)
    rotation = learn_rotation(data, np.eye(16), 40)
    assert (
        np.allclose(rotation.T @ rotation, np.eye(16))
        and np.abs(data @ rotation).sum() > 1.05 * np.abs(data).sum()
    )
    assert np.abs((data @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


def test_vectors_are_compared_within_each_dimensionality(spark):
    vectors = [
        [1.0, 0.0],
        [1.0, 0.01],
        [0.0, 1.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [1.0, 0.0, 0.0],
        [1.0, 0.01, 0.0],
    ]
    df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)], SCHEMA
    )
    assert sorted(map(tuple, find_near_duplicate_vectors(df).collect())) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 2, 4, True),
        (5, 2, 4, False),
        (6, 2, 4, False),
    ]


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    unmatched_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 1.0], 0)]
    collinear_rows = [
        (31, [1.0, 1.0], 0),
        (31, [1.0, 1.0], 0),
        (30, [3e38, 3e38], 0),
        (None, [1e-40, 1e-40], 0),
        (32, [1.0, 1.0], 1),
    ]
    df = spark.createDataFrame(unmatched_rows + collinear_rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS n_links"
    )
    expected = [
        (row[0], 0, row[0], True) for row in unmatched_rows + collinear_rows[4:]
    ] + [(row[0], 3, 30, row[0] == 30) for row in collinear_rows[:4]]
    assert collect_multiset(find_near_duplicate_vectors(df)) == Counter(expected)
    assert find_near_duplicate_vectors(df.limit(0)).count() == 0
