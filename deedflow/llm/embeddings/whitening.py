"""PCA whitening of embeddings, using a covariance matrix that is computed exactly up to the final division.

Vectors are quantized to an integer grid. Tasks then accumulate only sums of squares: of each centred dimension, and of
the sum of each pair of centred dimensions. The polarisation identity recovers all covariances from these variances::

    Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2

In floating point this would suffer from catastrophic cancellation. In integer arithmetic it is exact, and the result
is independent of partitioning. Only one total per pair of dimensions is collected to the driver, for ``eigh``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedflow.functions.sql import double
from deedflow.llm.embeddings.vectors import (
    IS_FINITE,
    BIG_INTEGER_TYPE,
    as_matrix,
    exact_sum,
)
from deedflow.llm.tasks import map_column, prepare_workers
from deedflow.scaling.checkpoints import store_with_metrics

_GRID_BOUND = 2**61


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes an element ``c`` to the integer ``floor(scale * c) + offset``, clamping the product to [-2^61, 2^61]."""

    scale: float = 2.0**16
    offset: int = 0

    def points(self, embeddings: DataFrame) -> DataFrame:
        """Return quantized ``(vec_id, point)`` rows for the vectors that are non-null and have only finite elements."""
        scaled_expr = f"least(greatest({double(self.scale)} * entry, {double(-_GRID_BOUND)}), {double(_GRID_BOUND)})"
        point_expr = f"transform(embedding, entry -> floor({scaled_expr}) + {self.offset}) AS point"
        return (
            embeddings.select("vec_id", "embedding")
            .filter(IS_FINITE)
            .selectExpr("vec_id", point_expr)
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``count`` distinct grid points with per-dimension totals ``sums``.

    The columns of ``axes`` are unit eigenvectors of ``covariance``, in descending order of ``eigenvalues``, each signed
    so that its largest-magnitude element is positive. ``identity_error`` is the maximum absolute difference between
    the identity matrix and the covariance of the whitened points, measured over all points.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    covariance: np.ndarray
    eigenvalues: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.covariance)

    def project(self, points: np.ndarray) -> np.ndarray:
        """Whiten the points. The integer part of the mean is subtracted first, so a large offset loses no precision."""
        centred = points - (self.sums // self.count).astype(np.int64)
        return (centred - (self.sums % self.count / self.count).astype(float)) @ (
            self.axes / np.sqrt(self.eigenvalues)
        )

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return each point's exact sum of ``(count * x - sums) ** 2``, its scaled squared distance from the mean."""
        remainders = self.sums % self.count
        centred = points - (self.sums // self.count).astype(np.int64)
        centred = _widen_if_needed(
            centred,
            lambda max_abs: max_abs * max(max_abs, self.count) * len(remainders),
        )
        squared_norms = (centred * centred).sum(axis=1)
        cross_terms = centred @ remainders.astype(centred.dtype)
        return (
            self.count**2 * squared_norms.astype(object)
            - 2 * self.count * cross_terms.astype(object)
            + sum(remainders * remainders)
        )


def fit_whitening(
    embeddings: DataFrame,
    num_components: int,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components to all ``(vec_id, embedding)`` rows, ignoring other columns.

    Grid points are deduplicated so that duplicates do not bias the axes, and the population covariance (divisor n) is
    used. Vectors that are null or contain a null or non-finite element are skipped. Shorter vectors, including empty
    ones, are zero-padded. Zero-variance directions cannot be whitened, so rank-deficient data yields fewer components,
    and a single point or empty input yields none. The order of equal eigenvalues is determined by ``eigh``.
    """
    prepare_workers(embeddings.sparkSession)
    points, count, width = _deduplicate_points(
        grid.points(embeddings).select("point"), grid.offset
    )
    if not width:
        return WhiteningModel(
            grid,
            count,
            np.zeros(0, object),
            np.zeros((0, 0)),
            np.zeros(0),
            np.zeros((0, 0)),
        )

    def sum_over_points(chunk_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return exact_sum(points, lambda column: chunk_fn(as_matrix(column, width)))

    sums = sum_over_points(
        lambda x: _widen_if_needed(x, lambda max_abs: max_abs * len(x)).sum(axis=0)
    )
    floor_mean = (sums // count).astype(np.int64)
    covariance = covariance_from_square_sums(
        sum_over_points(lambda x: pairwise_square_sums(x - floor_mean)),
        sums % count,
        count,
    )
    model = WhiteningModel(
        grid, count, sums, covariance, *_top_eigenpairs(covariance, num_components)
    )
    return (
        replace(model, identity_error=_identity_error(model, sum_over_points))
        if len(model.eigenvalues)
        else model
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``(vec_id, deviation, whitened)`` for each row with a finite vector.

    Vectors must not exceed the model's input dimension. Null ids and duplicate rows are allowed. ``whitened`` has one
    coordinate per component. ``deviation`` comes from ``WhiteningModel.deviations``, and is null if over 38 digits.
    """
    broadcast_model = embeddings.sparkSession.sparkContext.broadcast(model)

    def whiten_batch(column: pa.Array) -> list[pa.Array]:
        local_model = broadcast_model.value
        points = as_matrix(column, len(local_model.sums), local_model.grid.offset)
        deviations = local_model.deviations(points)
        whitened = local_model.project(points)
        offsets = np.arange(len(points) + 1, dtype=np.int32) * whitened.shape[1]
        decimal_deviations = pa.array(
            np.where(deviations < 10**38, deviations, None), BIG_INTEGER_TYPE
        )
        return [decimal_deviations, pa.ListArray.from_arrays(offsets, whitened.ravel())]

    return map_column(
        model.grid.points(embeddings),
        whiten_batch,
        "deviation decimal(38,0), whitened array<double>",
    )


def pairwise_square_sums(centred: np.ndarray) -> np.ndarray:
    """Sum ``(a + b) ** 2`` over all rows for each pair of dimensions ``a <= b``, in row-major order."""
    dimensions = np.ascontiguousarray(
        _widen_if_needed(centred, lambda max_abs: (2 * max_abs) ** 2 * len(centred)).T
    )
    return np.concatenate(
        [
            np.square(dimensions[a:] + dimensions[a]).sum(axis=1)
            for a in range(len(dimensions))
        ]
    )


def covariance_from_square_sums(
    square_sums: np.ndarray, remainders: np.ndarray, count: int
) -> np.ndarray:
    """Compute the covariance from the ``pairwise_square_sums`` of ``count`` points that sum to ``remainders``."""
    a, b = np.triu_indices(len(remainders))
    # Variances are scaled by count ** 2 to keep them integers. On the diagonal, Var(a + a) = 4 * Var(a).
    pair_variances = count * square_sums - (remainders[a] + remainders[b]) ** 2
    variances = pair_variances[a == b] // 4
    covariance = np.empty((len(remainders), len(remainders)))
    covariance[a, b] = covariance[b, a] = (
        pair_variances - variances[a] - variances[b]
    ) / (2 * count**2)
    return covariance


def _deduplicate_points(
    points: DataFrame, zero_point: int
) -> tuple[DataFrame, int, int]:
    """Return the materialized distinct points, their count and their width. Padding can introduce new duplicates."""
    width_exprs = {
        "width": "coalesce(max(size(point)), 0)",
        "narrowest": "coalesce(min(size(point)), 0)",
    }
    points, metrics = store_with_metrics(
        points.distinct(), free_shuffles=True, count="count(*)", **width_exprs
    )
    if metrics["narrowest"] == metrics["width"]:
        return points, metrics["count"], metrics["width"]
    padded_expr = f"concat(point, array_repeat({zero_point}L, {metrics['width']} - size(point))) AS point"
    return _deduplicate_points(points.selectExpr(padded_expr), zero_point)


def _top_eigenpairs(
    covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = (
        values[..., ::-1] for values in np.linalg.eigh(covariance)
    )
    tolerance = eigenvalues[0] * len(eigenvalues) * np.finfo(float).eps
    top_indices = np.flatnonzero(eigenvalues > 4 * tolerance)[:num_components]
    eigenvectors = eigenvectors[:, top_indices]
    return eigenvalues[top_indices], eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), top_indices]
    )


def _identity_error(
    model: WhiteningModel, sum_over_points: Callable[[Callable], np.ndarray]
) -> float:
    """Return the whitened covariance's maximum deviation from the identity. Moments are summed in fixed point."""
    scale = 2.0**60
    num_components = len(model.eigenvalues)

    def sum_moments(points: np.ndarray) -> np.ndarray:
        whitened = model.project(points)
        moments = np.append(whitened.sum(axis=0), whitened.T @ whitened)
        return np.array([int(moment * scale) for moment in moments], object)

    mean, second_moments = np.split(
        sum_over_points(sum_moments).astype(float) / scale / model.count,
        [num_components],
    )
    return float(
        np.abs(
            second_moments.reshape(num_components, num_components)
            - np.outer(mean, mean)
            - np.eye(num_components)
        ).max()
    )


def _widen_if_needed(
    integers: np.ndarray, bound_fn: Callable[[int], int]
) -> np.ndarray:
    """Cast to Python integers if a result could overflow int64. ``bound_fn`` bounds it given the largest magnitude."""
    return (
        integers
        if bound_fn(int(np.abs(integers).max(initial=0))) < 2**63
        else integers.astype(object)
    )
