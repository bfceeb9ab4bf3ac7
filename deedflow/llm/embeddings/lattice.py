"""Locality-sensitive hashing of unit vectors to cells of the E8 lattice.

E8 consists of the 8-dimensional points whose coordinates are all integers or all half-integers and have an even sum.
It is the densest sphere packing in eight dimensions, so its cells separate fewer close pairs than cubes of the same
volume. Finding the nearest lattice point only requires rounding (Conway and Sloane, "Fast Quantizing and Decoding
Algorithms for Lattice Quantizers and Codes", 1982).
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

RANK = 8


def _shortest_vectors() -> np.ndarray:
    candidates = np.array(
        [*product((-1, 0, 1), repeat=RANK), *product((-0.5, 0.5), repeat=RANK)]
    )
    return candidates[
        (np.square(candidates).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


# The 240 offsets from a lattice point to the neighbours whose Voronoi cells share a face with its own.
E8_ROOTS = _shortest_vectors()

# Only a projection's direction matters. Scaled to this norm, projections spread evenly over the cells of the roots.
_RADIUS = 1.2
_NUM_TRIAL_PAIRS = 2_000


def nearest_points(targets: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row."""
    integer_points = _nearest_with_even_sum(targets)
    half_integer_points = _nearest_with_even_sum(targets - 0.5) + 0.5
    is_integer_nearer = np.square(targets - integer_points).sum(axis=1) <= np.square(
        targets - half_integer_points
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integer_points, half_integer_points)


def _nearest_with_even_sum(targets: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    points = np.rint(targets)
    odd_rows = np.flatnonzero(points.sum(axis=1) % 2)
    worst_dims = np.abs(targets[odd_rows] - points[odd_rows]).argmax(axis=1)
    points[odd_rows, worst_dims] += np.where(
        targets[odd_rows, worst_dims] >= points[odd_rows, worst_dims], 1, -1
    )
    return points


def probe(targets: np.ndarray, num_probes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest lattice point and closest neighbouring points, with their extra squared distances."""
    nearest = nearest_points(targets)
    row_indices = np.arange(len(targets))
    root_scores = (targets - nearest) @ E8_ROOTS.T
    points = [nearest]
    extra_distances = [np.zeros(len(targets))]
    for _ in range(num_probes - 1):
        best_roots = root_scores.argmax(axis=1)
        points.append(nearest + E8_ROOTS[best_roots])
        extra_distances.append(2 - 2 * root_scores[row_indices, best_roots])
        root_scores[row_indices, best_roots] = -np.inf
    return np.stack(points, axis=1), np.stack(extra_distances, axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow and underflow. Rows must be nonzero."""
    scaled = np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Table:
    """An LSH table. Each cell combines one lattice point from each of several 8-dimensional projections.

    ``projections`` has shape ``(num_projections, width, 8)``. ``mixers`` holds the odd multipliers that hash the points
    to a 64-bit cell id.
    """

    projections: np.ndarray
    mixers: np.ndarray

    @staticmethod
    def draw(width: int, num_projections: int, rng: np.random.Generator) -> "Table":
        """Sample a table of random integer-valued projections, orthogonal where ``width`` allows."""
        basis = np.linalg.qr(
            rng.standard_normal(
                (max(width, num_projections * RANK), num_projections * RANK)
            )
        )[0][:width]
        projections = (
            np.rint(basis * 2**15)
            .reshape(width, num_projections, RANK)
            .transpose(1, 0, 2)
        )
        return Table(
            projections, rng.integers(-(2**63), 2**63, (num_projections, RANK)) | 1
        )

    def cells(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells for each unit vector, starting with its own.

        All matrix products use short fixed-point values and are exact, so the cells are the same on every machine.
        """
        quantized = np.rint(unit_vectors * 2**15)
        cells = np.zeros((len(unit_vectors), 1), np.int64)
        extra_distances = np.zeros((len(unit_vectors), 1))
        for projection, multipliers in zip(self.projections, self.mixers):
            projected = quantized @ projection
            norms = np.sqrt(np.square(projected).sum(axis=1, keepdims=True)).clip(min=1)
            points, probe_distances = probe(
                np.rint(projected / norms * _RADIUS * 2**20) / 2**20, num_probes
            )
            hashes = (2 * points).astype(np.int64) @ multipliers
            cells = (cells[:, :, None] + hashes[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            extra_distances = (
                extra_distances[:, :, None] + probe_distances[:, None, :]
            ).reshape(len(unit_vectors), -1)
            top_k = np.argsort(extra_distances, axis=1, kind="stable")[:, :num_probes]
            cells = np.take_along_axis(cells, top_k, 1)
            extra_distances = np.take_along_axis(extra_distances, top_k, 1)
        return cells


def sample_hash_tables(
    width: int,
    num_projections: int,
    num_probes: int,
    cosine: float,
    recall: float,
    seed: int,
) -> list[Table]:
    """Sample tables until random pairs at exactly ``cosine`` reach the target ``recall``. Closer pairs collide more."""
    rng = np.random.default_rng(seed)
    left, orthogonal = (
        rng.standard_normal((_NUM_TRIAL_PAIRS, width)) for _ in range(2)
    )
    left = l2_normalize(left)
    orthogonal = l2_normalize(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    tables = []
    collided = np.zeros(_NUM_TRIAL_PAIRS, bool)
    while collided.mean() < recall:
        tables.append(Table.draw(width, num_projections, rng))
        collided |= shared_cell_mask(
            tables[-1].cells(left, num_probes), tables[-1].cells(right, num_probes)
        ).any(axis=1)
    return tables


def shared_cell_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the cells in each row of ``left`` that also appear in the same row of ``right``."""
    return np.logical_or.reduce([left == cells[:, None] for cells in right.T])
