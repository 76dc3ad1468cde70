"""Tests for whitening against NumPy's eigensolver and covariance."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabinsight.llm import eigenpairs
from tabinsight.llm.queries import whitened_embeddings
from tabinsight.llm.whitening import WhiteningModel
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import COLLIDING_COLUMNS, with_colliding_columns
from tests.support.compare import as_pandas, get_physical_plan

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, None, 2.0, 3.0],
    [math.nan] * 4,
    [0.0, math.inf, 0.0, 0.0],
    [0.5] * 3_000,
]


def make_matrix_with_eigenvalues(values, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(values), len(values)))
    )[0]
    matrix = basis * values @ basis.T
    return (matrix + matrix.T) / 2


def make_wilkinson_matrix(half):
    """Build a tridiagonal matrix whose largest eigenvalues come in nearly identical pairs."""
    return (
        np.diag(np.abs(np.arange(-half, half + 1.0)))
        + np.eye(2 * half + 1, k=1)
        + np.eye(2 * half + 1, k=-1)
    )


def assert_eigenpairs(matrix, count):
    values, vectors = eigenpairs.leading_eigenpairs(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-13 * np.abs(expected).max()
    assert np.abs(values - expected[:count]).max() <= tolerance
    assert np.abs(matrix @ vectors - vectors * values).max() <= tolerance
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def make_vectors_df(spark, rows):
    df = create_literal_df(
        spark, enumerate(rows), "vec_id bigint, embedding array<double>"
    )
    return with_colliding_columns(df).repartition(3)


MATRICES = {
    "distinct": make_matrix_with_eigenvalues(np.arange(1.0, 65)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 12 + [2.0] * 12 + [1.0] * 8),
    "nearly repeated": make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(30)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(20)),
    "low rank": make_matrix_with_eigenvalues([3.0, 1.0] + [0.0] * 20),
    "huge": make_matrix_with_eigenvalues(np.arange(1.0, 20)) * 1e200,
    "tiny": make_matrix_with_eigenvalues(np.arange(1.0, 20)) * 1e-200,
    "paired": make_wilkinson_matrix(10),
    "separate blocks": np.kron(np.eye(3), make_wilkinson_matrix(4)),
    "identity": np.eye(20),
    "zero": np.zeros((3, 3)),
    "single entry": np.array([[4.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_leading_eigenpairs_of_edge_case_matrices(name):
    assert_eigenpairs(MATRICES[name], 16)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.integers(1, 9).flatmap(
        lambda d: st.lists(
            st.tuples(*[st.integers(-2, 2)] * d), min_size=1, max_size=12
        )
    )
)
def test_leading_eigenpairs_of_small_integer_gram_matrices(rows):
    assert_eigenpairs(np.array(rows, float).T @ np.array(rows, float), 16)


def test_sturm_counts_match_number_of_eigenvalues_below_each_shift():
    tridiagonal, _ = eigenpairs.tridiagonalise(
        make_matrix_with_eigenvalues(np.arange(1.0, 11))
    )
    assert eigenpairs.count_eigenvalues_below(
        tridiagonal, np.arange(0.5, 11)
    ).tolist() == list(range(11))


def test_large_offset_preserves_precision_and_invalid_vectors_yield_null(spark):
    points = np.random.default_rng(1).integers(-9, 9, (300, 4)) @ np.triu(
        np.ones((4, 4))
    )
    points = np.vstack([points, points[:1].repeat(150, axis=0)])
    df = make_vectors_df(spark, (points + 1e12).tolist() + INVALID_VECTORS)
    model = WhiteningModel.fit(df, components=3)
    expected = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert model.rows == len(points)
    assert model.explained == pytest.approx(expected[:3] / expected.sum(), rel=1e-12)
    assert model.identity_error(df) < 1e-12

    whitened_df = model.transform(df)
    assert whitened_df.columns == [*df.columns, "whitened"]
    actual = as_pandas(whitened_df, "vec_id")
    assert (actual[COLLIDING_COLUMNS] == "mine").all(axis=None) and actual.whitened[
        len(points) :
    ].isna().all()
    assert np.cov(
        np.stack(actual.whitened[: len(points)]).T, bias=True
    ) == pytest.approx(np.eye(3), abs=1e-12)


def test_whitens_tied_variances_and_drops_zero_variance_components(spark):
    corners = [[x, y, x + y, x - y, 7.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    model = WhiteningModel.fit(make_vectors_df(spark, corners))
    assert model.variances == pytest.approx([3, 3])
    assert model.identity_error(make_vectors_df(spark, corners)) < 1e-12
    assert model.identity_error(
        make_vectors_df(spark, (2 * np.array(corners)).tolist())
    ) == pytest.approx(3)


def write_embeddings(data_dir, rows):
    columns = {
        "vec_id": pa.array(range(len(rows)), pa.int64()),
        "embedding": pa.array(rows, pa.list_(pa.float32())),
    }
    pq.write_table(
        pa.table({**columns, "x": columns["vec_id"]}), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("rows", [[], [None], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    assert whitened_embeddings(spark, write_embeddings(tmp_path, rows)).collect() == []


def assert_equals_brute_force(df, ids, vectors):
    x = (
        np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
        + 1_000_000
    )
    unique_x = np.unique(x, axis=0)
    values, components = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(unique_x.T, bias=True))
    )
    count = min(16, x.shape[1])
    expected = (
        (x - unique_x.mean(axis=0)) @ components[:, :count] / np.sqrt(values[:count])
    )

    actual = as_pandas(df, "vec_id", "component")
    wide = {
        name: column.to_numpy().reshape(len(x), count)
        for name, column in actual.items()
    }
    assert (wide["vec_id"].T == ids).all() and (
        wide["component"] == np.arange(1, count + 1)
    ).all()
    assert (wide["n"] == len(unique_x)).all()
    assert (
        wide["deviation"].T
        == ((len(unique_x) * x - unique_x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        wide["whitened"] * np.sign((wide["whitened"] * expected).sum(axis=0)),
        expected,
        0,
        1e-9,
    )
    assert np.allclose(wide["explained"], values[:count] / values.sum(), 1e-11, 0)
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-11


def test_query_matches_brute_force_and_projects_without_shuffle(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    df = whitened_embeddings(spark, medium_dir)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert (
        "Exchange" not in get_physical_plan(df)
        and get_physical_plan(df).count("ArrowEvalPython") == 1
    )
    assert_equals_brute_force(
        df, table["vec_id"].to_numpy(), table["embedding"].to_pylist()
    )


def test_query_deduplicates_before_fitting_and_drops_invalid_vectors(spark, tmp_path):
    points = np.random.default_rng(2).standard_normal((40, 4)).tolist()
    points += [points[0]] * 30
    df = whitened_embeddings(
        spark, write_embeddings(tmp_path, [*points, *INVALID_VECTORS, [-3e38] * 4])
    )
    assert_equals_brute_force(df, np.arange(len(points)), points)


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    actual = (
        whitened_embeddings(spark, write_embeddings(tmp_path, [[-1e9], [0.0], [1e9]]))
        .orderBy("vec_id")
        .collect()
    )
    assert [row.deviation for row in actual] == [None, 0, None]
    assert [row.whitened for row in actual] == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
