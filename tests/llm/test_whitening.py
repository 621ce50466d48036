import math

import numpy as np
import pytest

from cardsift.llm import row_blocks
from cardsift.llm.whitening import fit_whitening, whiten
from cardsift.llm.whitening_report import whitening_report
from tests.llm.support import read_rows


def assert_report_matches_reference(report, vectors_by_id):
    """Assert that a 16-component report matches NumPy whitening of the vectors, given as tuples keyed by ID."""
    distinct_vectors = np.array(sorted(set(vectors_by_id.values())))
    count = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = (count * distinct_vectors - sums) / count
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    num_components = min(16, np.linalg.matrix_rank(centred))
    scaled_deviations = (
        count * np.array([vectors_by_id[vec_id] for vec_id in sorted(vectors_by_id)])
        - sums
    )
    expected = (
        scaled_deviations
        / count
        @ eigenvectors[:, ::-1][:, :num_components]
        / np.sqrt(variances[::-1][:num_components])
    )

    columns = report.sort("vec_id", "component").toArrow().to_pydict()
    actual = {
        name: np.reshape(values, (-1, num_components))
        for name, values in columns.items()
    }
    assert (
        actual["vec_id"][:, 0].tolist() == sorted(vectors_by_id)
        and (actual["component"] == np.arange(1, num_components + 1)).all()
    )
    assert (actual["n"] == count).all() and (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all()
    assert actual["whitened"] * np.sign(
        (actual["whitened"] * expected).sum(axis=0)
    ) == pytest.approx(expected, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        variances[::-1][:num_components] / variances.sum()
    )
    assert 0 <= actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_report_matches_numpy_reference(spark, data_root):
    rows = read_rows(data_root / "sf0.1", "embeddings")
    vectors_by_id = {
        row["vec_id"]: tuple(round(127 * value) for value in row["embedding"])
        for row in rows
    }
    quantised_df = spark.createDataFrame(
        list(vectors_by_id.items()), "vec_id long, embedding array<tinyint>"
    )
    assert_report_matches_reference(whitening_report(quantised_df, 16), vectors_by_id)


def test_report_fits_distinct_vectors_per_embedding_size(spark):
    rng = np.random.default_rng(2)
    high_dim, low_dim = (
        [*map(tuple, rng.integers(10**6, 10**6 + 50, shape).tolist())]
        for shape in ((4, 20), (30, 3))
    )
    high_dim_by_id = dict(enumerate(high_dim + high_dim[:1] * 50))
    low_dim_by_id = dict(enumerate(low_dim, 100))
    rows = [
        *high_dim_by_id.items(),
        (97, None),
        (98, []),
        (99, [1, None, 0]),
        *low_dim_by_id.items(),
    ]
    report = whitening_report(
        spark.createDataFrame(rows, "vec_id long, embedding array<long>"), 16
    )
    assert_report_matches_reference(report.filter("vec_id < 100"), high_dim_by_id)
    assert_report_matches_reference(report.filter("vec_id >= 100"), low_dim_by_id)


def test_covariance_is_identity_with_many_blocks_and_large_mean(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1003, 6)) @ rng.normal(size=(6, 6)) + 1e9
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    model = fit_whitening(df, 6, rows_per_block=50)
    whitened = np.array(
        [
            row.whitened
            for row in whiten(df, model, rows_per_block=37).sort("vec_id").collect()
        ]
    )
    centred = vectors - vectors[0] - (vectors - vectors[0]).mean(axis=0)
    assert whitened == pytest.approx(
        centred @ model.components / np.sqrt(model.variances), abs=1e-9
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-9)
    assert model.explained.sum() == pytest.approx(1)


def test_batching_limits_blocks_per_multiplication_without_changing_results(
    spark, monkeypatch
):
    grids = []
    original_block_matrix = row_blocks._block_matrix

    def block_matrix_spy(blocks, shape, grid):
        grids.append(grid)
        return original_block_matrix(blocks, shape, grid)

    monkeypatch.setattr(row_blocks, "BLOCKS_PER_SLAB", 4)
    monkeypatch.setattr(row_blocks, "_block_matrix", block_matrix_spy)
    vectors = np.random.default_rng(3).normal(size=(91, 3)) * [1, 2, 3]
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    model = fit_whitening(df, 3, rows_per_block=10)
    whitened = np.array(
        [
            row.whitened
            for row in whiten(df, model, rows_per_block=10).sort("vec_id").collect()
        ]
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    )
    assert whitened == pytest.approx(
        (vectors - vectors.mean(axis=0)) @ model.components / np.sqrt(model.variances)
    )
    assert max(map(math.prod, grids)) == 4


def test_handles_edge_case_rows(spark):
    vectors = [
        [0.0, 0.0],
        [2.0, 0.0],
        [2.0, 0.0],
        [0.0, 0.0],
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.inf, 0.0],
    ]
    schema = "vec_id long, embedding array<double>, row string, index string, `a.b` string, whitened string"
    df = spark.createDataFrame(
        [(None, vector, "r", "i", "d", "w") for vector in vectors], schema
    )
    model = fit_whitening(df, 2)
    assert (model.count, model.components.tolist(), model.variances.tolist()) == (
        4,
        [[1.0], [0.0]],
        [1.0],
    )
    expected = [
        (None, vector, "r", "i", "d", [vector[0] - 1] if n < 4 else None)
        for n, vector in enumerate(vectors)
    ]
    assert sorted(map(tuple, whiten(df, model).collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert (
        whitening_report(df.limit(0)).count()
        == whitening_report(df.limit(1)).count()
        == 0
    )
    with pytest.raises(ValueError, match="8192"):
        fit_whitening(df, 8193)
