"""Tests for the lattice index, checked against a brute-force all-pairs comparison."""

import math
from collections import defaultdict

import numpy as np
import pytest

from deedflow.llm import queries
from deedflow.llm.embeddings import index, lattice
from deedflow.llm.embeddings.dedup import find_near_duplicate_vectors
from deedflow.llm.embeddings.index import SearchConfig
from tests.brute_force.jobs import components
from tests.support import assert_same_rows, make_df, collect_rows, stored_rows


def make_embeddings(spark, vectors):
    return make_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )


def similarity_adjacency(vectors, threshold=0.9):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    return (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )


def expected_groups(ids, adjacency):
    component_by_row = components(np.argwhere(adjacency).tolist())
    members = defaultdict(list)
    for row, vec_id in enumerate(ids):
        members[component_by_row.get(row, row)] += [vec_id] * (vec_id is not None)
    canonical_ids = [
        min(members[component_by_row.get(row, row)], default=None)
        for row in range(len(ids))
    ]
    return list(zip(ids, adjacency.sum(axis=1).tolist(), canonical_ids))


def make_vectors_at_cosine(vectors, cosine, rng):
    unit_vectors = lattice.l2_normalize(vectors)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = lattice.l2_normalize(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_cluster(rng, size, noise):
    return rng.standard_normal(64) + noise * rng.standard_normal((size, 64))


def test_groups_match_brute_force(spark, corpus_dir):
    rows = stored_rows(corpus_dir, "embeddings")
    vectors = np.zeros((len(rows), 64))
    for vector, row in zip(vectors, rows):
        embedding = np.array(row["embedding"] or [], float)
        vector[: len(embedding)] = embedding if np.isfinite(embedding).all() else 0
    expected = [
        (*row, row[0] == row[2])
        for row in expected_groups(
            [row["vec_id"] for row in rows], similarity_adjacency(vectors)
        )
    ]
    assert_same_rows(queries.embedding_groups(spark, corpus_dir), expected)


def test_probe_returns_nearest_lattice_points_in_order():
    targets = np.random.default_rng(1).standard_normal((2000, 8)) * 3
    points, probe_costs = lattice.probe(targets, 4)
    nearest = points[:, 0]
    assert len(lattice.E8_ROOTS) == 240
    assert (points.sum(axis=2) % 2 == 0).all() and (
        (points - points[..., :1]) % 1 == 0
    ).all()
    # An E8 Voronoi cell is bounded only by the cells of its 240 neighbours, so checking those is sufficient.
    neighbour_sq_distances = np.square(
        targets[:, None] - nearest[:, None] - lattice.E8_ROOTS
    ).sum(axis=2)
    extra_sq_distances = np.sort(neighbour_sq_distances, axis=1) - np.square(
        targets - nearest
    ).sum(axis=1, keepdims=True)
    assert (extra_sq_distances >= 0).all() and probe_costs[:, 1:] == pytest.approx(
        extra_sq_distances[:, :3]
    )


@pytest.mark.parametrize(
    ("width", "block_rows"), [(64, 1024), (64, 8), (384, 1024), (20, 8)]
)
def test_recall_at_threshold_is_at_least_90_percent_with_no_false_positives(
    spark, width, block_rows
):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((1000, width))
    vectors = np.vstack(
        [
            base_vectors,
            5 * make_vectors_at_cosine(base_vectors[:700], 0.900001, rng),
            make_vectors_at_cosine(base_vectors[700:], 0.899999, rng),
        ]
    )
    rows = collect_rows(
        find_near_duplicate_vectors(
            make_embeddings(spark, vectors), search=SearchConfig(block_rows=block_rows)
        )
    )
    expected_degrees = similarity_adjacency(vectors).sum(axis=1)
    assert all(row["n_links"] <= expected_degrees[row["vec_id"]] for row in rows)
    assert sum(row["n_links"] for row in rows) >= 0.9 * expected_degrees.sum()


def test_pairs_sharing_a_cell_are_counted_exactly_once(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(index, "_MOST_CENTRES", 0)
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            make_cluster(rng, 500, 0.33),
            make_cluster(rng, 100, 0.1),
            rng.standard_normal((400, 64)),
        ]
    )
    shares_cell = np.zeros((1000, 1000), bool)
    for table in lattice.sample_hash_tables(64, 1, 3, 0.9, 0.95, 0):
        cells = table.cells(lattice.l2_normalize(vectors), 3)
        shares_cell |= (cells[:, None, :, None] == cells[None, :, None, :]).any(
            axis=(2, 3)
        )
    for block_rows in (1024, 20):
        result_df = find_near_duplicate_vectors(
            make_embeddings(spark, vectors).repartition(5),
            search=SearchConfig(block_rows=block_rows),
        )
        assert_same_rows(
            result_df,
            expected_groups(range(1000), similarity_adjacency(vectors) & shares_cell),
        )


def test_large_exact_and_near_duplicate_clusters_avoid_pairwise_comparison(
    spark, as_on_a_cluster, monkeypatch
):
    shuffled_dfs = []
    original_compare = index._links_within_tiles
    monkeypatch.setattr(
        index,
        "_links_within_tiles",
        lambda df, *args: shuffled_dfs.append(df) or original_compare(df, *args),
    )
    rng = np.random.default_rng(4)
    near_duplicates = make_cluster(rng, 2000, 0.1)
    border_vectors = make_vectors_at_cosine(near_duplicates[:5], 0.96, rng)
    vectors = np.vstack(
        [
            near_duplicates,
            near_duplicates[:50],
            border_vectors,
            make_cluster(rng, 2000, 0),
            rng.standard_normal((2000, 64)),
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, vectors), search=SearchConfig(recall=1, block_rows=64)
    )
    assert_same_rows(
        result_df, expected_groups(range(len(vectors)), similarity_adjacency(vectors))
    )
    assert shuffled_dfs[0].count() < 8 * len(vectors)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        find_near_duplicate_vectors(
            make_embeddings(spark, np.ones((1, 2))), threshold=1.5
        )
