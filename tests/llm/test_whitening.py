"""Test whitening against the eigendecomposition of a reference covariance computed with exact rational arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm import queries
from deedflow.llm.embeddings.whitening import (
    QuantizationGrid,
    fit_whitening,
    pairwise_square_sums,
    covariance_from_square_sums,
    whiten,
)
from tests.support import make_df, collect_rows, stored_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_covariance(points):
    centred = np.array(points, object) * len(points) - np.array(points, object).sum(
        axis=0
    )
    return np.vectorize(lambda total: float(Fraction(total, len(points) ** 3)))(
        centred.T @ centred
    )


def test_whitened_coordinates_match_reference(spark, corpus_dir):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in stored_rows(corpus_dir, "embeddings")
    ]
    finite_vectors = [
        (vec_id, v)
        for vec_id, v in vectors
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    result_rows = collect_rows(queries.whitened_embeddings(spark, corpus_dir))
    if not finite_vectors:
        assert not result_rows
        return
    dim = max(len(vector) for _, vector in finite_vectors)
    points = [
        tuple(math.floor(64 * c) + 1_000_000 for c in v + [0] * (dim - len(v)))
        for _, v in finite_vectors
    ]
    distinct_points = sorted(set(points))
    count = len(distinct_points)
    sums = np.sum(distinct_points, axis=0)
    covariance = reference_covariance(distinct_points)
    eigenvalues, eigenvectors = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    deviations = np.square(count * np.array(points) - sums).sum(axis=1)

    assert len(result_rows) == len(points) * min(16, dim)
    assert {row["n"] for row in result_rows} == {count}
    (error,) = {row["identity_error"] for row in result_rows}
    assert 0 <= error < 1e-12
    for i in range(min(16, dim)):
        component_rows = [row for row in result_rows if row["component"] == i + 1]
        eigenvector = eigenvectors[:, i] * np.sign(
            eigenvectors[np.abs(eigenvectors[:, i]).argmax(), i]
        )
        whitened = (
            (count * np.array(points) - sums)
            / count
            @ eigenvector
            / math.sqrt(eigenvalues[i])
        )
        expected = sorted(
            zip((repr(vec_id) for vec_id, _ in finite_vectors), deviations, whitened)
        )
        actual = sorted(
            (repr(row["vec_id"]), row["deviation"], row["whitened"])
            for row in component_rows
        )
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert [row[2] for row in actual] == pytest.approx(
            [row[2] for row in expected], abs=1e-9
        )
        assert component_rows[0]["explained"] == pytest.approx(
            eigenvalues[i] / np.trace(covariance), rel=1e-12
        )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[st.integers(-(2**61), 2**61)] * 3), min_size=1, max_size=8))
def test_covariance_from_square_sums_is_correctly_rounded(points):
    sums = np.array(points, object).sum(axis=0)
    square_sums = pairwise_square_sums(
        np.array(points) - (sums // len(points)).astype(np.int64)
    ).astype(object)
    assert (
        covariance_from_square_sums(square_sums, sums % len(points), len(points))
        == reference_covariance(points)
    ).all()


def test_fit_is_invariant_to_duplicates_partitioning_and_mean_shift(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = (
        np.rint(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 64) / 64
    )
    model = fit_whitening(
        make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), 6
    )
    shifted_df = make_df(
        spark,
        enumerate((np.vstack([vectors, *[vectors[:1]] * 200]) + 1e12).tolist()),
        EMBEDDINGS_SCHEMA,
    )
    shifted_model = fit_whitening(shifted_df.repartition(7), 6)
    assert (
        shifted_model.count == 300
        and (shifted_model.covariance == model.covariance).all()
    )

    rows = collect_rows(whiten(shifted_df.filter("vec_id < 300"), shifted_model))
    assert np.cov(
        np.array([row["whitened"] for row in rows]).T, bias=True
    ) == pytest.approx(np.eye(6), abs=1e-9)
    assert float(sum(row["deviation"] for row in rows)) == pytest.approx(
        300**3 * np.trace(model.covariance)
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([[]], 0),
        ([[1, 2]] * 3, 0),
        ([[0, 0, 0], [1, 2, 3], [2, 4, 6]], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    embeddings = make_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    model = fit_whitening(embeddings, 16)
    assert [
        len(row["whitened"]) for row in collect_rows(whiten(embeddings, model))
    ] == [components] * len(vectors)
    assert model.identity_error < 1e-12


def test_large_deviations_are_exact_or_null_on_overflow(spark):
    def compute_deviations(values):
        embeddings = make_df(
            spark, enumerate([value] for value in values), EMBEDDINGS_SCHEMA
        )
        whitened_df = whiten(
            embeddings, fit_whitening(embeddings, 1, QuantizationGrid(scale=1))
        )
        return [row["deviation"] for row in collect_rows(whitened_df.orderBy("vec_id"))]

    assert compute_deviations([0, 2.0**50]) == [2**100] * 2
    assert compute_deviations([*range(9), 1e300])[-1] is None
