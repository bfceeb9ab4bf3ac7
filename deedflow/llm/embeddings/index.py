"""Count links between distinct vectors using multi-probe locality-sensitive hashing (LSH) on a lattice.

Each vector is shuffled to its own cell and the nearest neighbouring cells, where matrix products verify the cosine
similarities. A pair is counted only in the first cell where it collides, so counts are additive and pairs are never
shuffled: a task emits one count and one spanning forest edge per linked vector. Hash tables are searched sequentially
and each result is materialized, so only one table's shuffle data is on disk at a time, however many tables are needed.

Skewed cells are split into blocks, and each pair of blocks is one unit of work. On its own, this would still be
quadratic for a large cluster of near duplicates. However, by the triangle inequality, all vectors within half the
threshold angle of a centroid are linked to each other. Centroids are taken from the largest cells, and links within
the *clique* around each centroid are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.llm.embeddings.lattice import (
    RANK,
    E8_ROOTS,
    Table,
    l2_normalize,
    sample_hash_tables,
    shared_cell_mask,
)
from deedflow.llm.embeddings.vectors import as_matrix, exact_sum, iter_vector_chunks
from deedflow.llm.tasks import (
    map_column,
    prepare_workers,
    release_memory,
    iter_complete_groups,
)
from deedflow.scaling.checkpoints import checkpoint_and_count, store
from deedflow.scaling.components import make_contraction_task
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all

Batches = Iterator[pa.RecordBatch]

_NO_CLIQUE = -1
# Clusters outside the largest cells fall back to blockwise comparison, which gives the same result.
_MOST_CENTRES = 512
_ROWS_PER_CHUNK = 128
_MAX_PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SearchConfig:
    """Recall and block size settings for the similarity search.

    Hash tables are added until a ``recall`` fraction of the pairs at exactly the threshold collide. Each vector probes
    ``probes`` cells per table. Cells are sized to hold at most ``block_rows`` vectors on average, and a cell with more
    than twice that number is split into blocks of ``block_rows``.
    """

    recall: float = 0.95
    probes: int = 3
    block_rows: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class _Index:
    """Index state broadcast to every task. Its size scales with the vector dimension, not the number of vectors."""

    threshold: float
    probes: int
    tables: list[Table]
    centres: np.ndarray

    def units(self, vectors: pa.Array) -> np.ndarray:
        return l2_normalize(as_matrix(vectors, self.centres.shape[1]))

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first centroid within half the threshold angle of each vector, or ``_NO_CLIQUE``.

        Rounding to 24 fractional bits makes the products exact, so all tasks agree. A margin covers the rounding error.
        """
        cosines = (
            np.rint(unit_vectors * 2**24) @ np.rint(self.centres.T * 2**24) / 2**48
        )
        is_near = (
            cosines
            >= math.sqrt((1 + self.threshold) / 2)
            + math.sqrt(unit_vectors.shape[1]) * 2**-23
        )
        return (
            np.pad(is_near, ((0, 0), (1, 0))).argmax(axis=1).astype(np.int32)
            + _NO_CLIQUE
        )


def count_links(
    vectors: DataFrame, count: int, width: int, threshold: float, search: SearchConfig
) -> DataFrame:
    """Return ``(node, links, partner)`` for ``count`` distinct ``(node, copies, embedding)`` rows.

    ``width`` is the maximum vector length. A node's ``links`` sum to the total ``copies`` of all other nodes linked to
    it. The ``(node, partner)`` edges have the same connected components as the full similarity graph.
    """
    sc = vectors.sparkSession.sparkContext
    prepare_workers(vectors.sparkSession)
    num_projections = math.ceil(
        math.log(max(2, count * search.probes / search.block_rows), len(E8_ROOTS))
    )
    width = max(width, RANK)
    tables = sample_hash_tables(
        width, num_projections, search.probes, threshold, search.recall, search.seed
    )
    index = sc.broadcast(_Index(threshold, search.probes, tables, np.zeros((0, width))))

    link_dfs = []
    skewed_cells, num_skewed = checkpoint_and_count(
        _find_skewed_cells(vectors, index, search.block_rows)
    )
    if num_skewed:
        index = sc.broadcast(
            replace(
                index.value,
                centres=_find_clique_centroids(vectors, index, skewed_cells),
            )
        )
        skewed_cells = materialize_lookup(
            _find_skewed_cells(vectors, index, search.block_rows)
        )
        link_dfs.append(_links_within_cliques(vectors, index))
    for table in range(len(tables)):
        probes_df = _probe_cells(vectors, index, table)
        tiled = (
            _replicate_to_tiles(probes_df, skewed_cells)
            if num_skewed
            else with_columns(probes_df, tile="0L", side="0")
        )
        link_dfs.append(
            store(_links_within_tiles(tiled, index, table), free_shuffles=True)
        )
    return union_all(link_dfs)


def _probe_cells(vectors: DataFrame, shared: Broadcast, table: int) -> DataFrame:
    """Return one row per vector and probed ``cell`` of the given hash table, along with the vector's ``clique``."""

    def assign_cells(batches: Batches) -> Batches:
        index = shared.value
        for batch in iter_vector_chunks(batches, "embedding"):
            unit_vectors = index.units(batch["embedding"])
            batch = batch.append_column("clique", pa.array(index.cliques(unit_vectors)))
            for cells in index.tables[table].cells(unit_vectors, index.probes).T:
                yield batch.append_column("cell", pa.array(cells))

    input_df = vectors.select("node", "copies", "embedding")
    return input_df.mapInArrow(
        assign_cells,
        with_columns(input_df, clique="int(NULL)", cell="bigint(NULL)").schema,
    )


def _find_skewed_cells(
    vectors: DataFrame, shared: Broadcast, block_rows: int
) -> DataFrame:
    """Return ``(cell, table, rows, main, loose, blocks)`` for each skewed cell.

    ``main`` is the cell's largest clique. The first ``loose`` blocks hold the vectors outside that clique.
    """

    def emit_probes(batches: Batches) -> Batches:
        index = shared.value
        for batch in iter_vector_chunks(batches, "embedding"):
            unit_vectors = index.units(batch["embedding"])
            cliques = index.cliques(unit_vectors).repeat(index.probes)
            for table_id, table in enumerate(index.tables):
                cells = table.cells(unit_vectors, index.probes).ravel()
                yield pa.record_batch(
                    {
                        "table": np.full_like(cliques, table_id),
                        "cell": cells,
                        "clique": cliques,
                    }
                )

    probes_df = vectors.select("embedding").mapInArrow(
        emit_probes, "table int, cell long, clique int"
    )
    counts_by_cell = (
        probes_df.groupBy(probes_df.columns).count().groupBy("table", "cell")
    )
    cell_sizes = counts_by_cell.agg(
        *aliased_columns(
            rows="sum(count)",
            main=f"max(if(clique = {_NO_CLIQUE}, NULL, struct(count, clique)))",
        )
    )
    skewed_cells = with_columns(
        cell_sizes.filter(f"rows > {2 * block_rows}"), within="coalesce(main.count, 0)"
    )
    non_main_blocks = f"ceil((rows - within) / {block_rows})"
    total_blocks = f"{non_main_blocks} + ceil(within / {block_rows})"
    return skewed_cells.select(
        "cell",
        "table",
        "rows",
        *aliased_columns(
            main="main.clique", loose=non_main_blocks, blocks=total_blocks
        ),
    )


def _find_clique_centroids(
    vectors: DataFrame, shared: Broadcast, skewed_cells: DataFrame
) -> np.ndarray:
    """Return unit centroids of the first table's largest cells, dropping near duplicates of a larger cell's centroid."""
    largest_cells = (
        skewed_cells.filter("table = 0")
        .orderBy(F.desc("rows"), "cell")
        .limit(_MOST_CENTRES)
    )
    cells = np.array([row["cell"] for row in largest_cells.collect()], np.int64)

    def sum_by_cell(embeddings: pa.Array) -> np.ndarray:
        index = shared.value
        unit_vectors = index.units(embeddings)
        is_member = shared_cell_mask(
            cells[None], index.tables[0].cells(unit_vectors, index.probes)
        )
        return (is_member.T @ np.rint(unit_vectors * 2**24)).astype(np.int64).ravel()

    sums = exact_sum(vectors.select("embedding"), sum_by_cell).astype(float)
    sums = sums.reshape(len(cells), shared.value.centres.shape[1])
    centroids = l2_normalize(sums[sums.any(axis=1)])
    is_duplicate = np.triu(
        centroids @ centroids.T > math.cos(math.acos(shared.value.threshold) / 4), 1
    )
    return centroids[~is_duplicate.any(axis=0)]


def _links_within_cliques(vectors: DataFrame, shared: Broadcast) -> DataFrame:
    def assign_cliques(embeddings: pa.Array) -> list[np.ndarray]:
        return [shared.value.cliques(shared.value.units(embeddings))]

    assignments = map_column(
        vectors.select("node", "copies", "embedding"), assign_cliques, "clique int"
    )
    members = store(assignments.filter(f"clique != {_NO_CLIQUE}"))
    cliques = F.broadcast(
        members.groupBy("clique").agg(
            *aliased_columns(size="sum(copies)", partner="min(node)")
        )
    )
    return members.join(cliques, "clique").selectExpr(
        "node", "size - copies AS links", "partner"
    )


def _replicate_to_tiles(probes_df: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    """Replicate each row to every ``tile`` (pair of blocks) it belongs to. ``side`` is 0 for a single-block tile."""
    with_blocks = (
        join_skewed(probes_df, skewed_cells, ["cell"], "left")
        .fillna(1, ["loose", "blocks"])
        .filter("loose > 0")
    )
    block_id = "if(clique = main, loose + pmod(xxhash64(node), blocks - loose), pmod(xxhash64(node), loose))"
    replicated = with_columns(
        with_columns(with_blocks, own=block_id),
        other="explode(sequence(0, if(own < loose, blocks, loose) - 1))",
    )
    tile = "least(own, other) * blocks + greatest(own, other)"
    side = "int(sign(own - other))"
    return replicated.select(*probes_df.columns, *aliased_columns(tile=tile, side=side))


def _links_within_tiles(tiled: DataFrame, shared: Broadcast, table: int) -> DataFrame:
    def count_partition_links(batches: Batches) -> Batches:
        index = shared.value
        for batch, boundaries in iter_complete_groups(batches, ["cell", "tile"]):
            node, copies, clique, cell = (
                batch[name].to_numpy() for name in ("node", "copies", "clique", "cell")
            )
            unit_vectors, link_counts, forests = (
                index.units(batch["embedding"]),
                np.zeros(len(batch), np.int64),
                [],
            )
            for pairs in _similar_pairs(
                unit_vectors, batch["side"].to_numpy(), boundaries, index.threshold
            ):
                not_same_clique = (clique[pairs[0]] != clique[pairs[1]]) | (
                    clique[pairs[0]] == _NO_CLIQUE
                )
                a, b = _filter_first_collisions(
                    pairs[:, not_same_clique], unit_vectors, cell, index, table
                )
                if len(a):
                    np.add.at(link_counts, np.append(a, b), copies[np.append(b, a)])
                    forests.append(
                        _spanning_forest([pa.record_batch({"a": a, "b": b})])
                    )
            if forests:
                linked, roots = (
                    column.to_numpy() for column in _spanning_forest(forests).columns
                )
                yield pa.record_batch(
                    {
                        "node": node[linked],
                        "links": link_counts[linked],
                        "partner": node[roots],
                    }
                )
        release_memory()

    partitioned = tiled.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile", "side"
    )
    return partitioned.mapInArrow(
        count_partition_links, "node long, links long, partner long"
    )


def _similar_pairs(
    unit_vectors: np.ndarray, sides: np.ndarray, boundaries: list[int], threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of row index pairs that meet the threshold, within one block or across two."""
    buffer, num_buffered = [], 0
    for start, stop in pairwise(boundaries):
        is_single_block = sides[start] == 0
        left_stop = (
            stop - 1
            if is_single_block
            else start + int(np.searchsorted(sides[start:stop], 0))
        )
        for chunk_start in range(start, left_stop, _ROWS_PER_CHUNK):
            right_start = chunk_start + 1 if is_single_block else left_stop
            is_similar = (
                unit_vectors[
                    chunk_start : min(chunk_start + _ROWS_PER_CHUNK, left_stop)
                ]
                @ unit_vectors[right_start:stop].T
                >= threshold
            )
            pairs = np.array(
                np.divmod(np.flatnonzero(is_similar), max(stop - right_start, 1))
            ) + [[chunk_start], [right_start]]
            buffer.append(pairs[:, pairs[0] < pairs[1]])
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= _MAX_PAIRS_PER_BATCH:
                yield np.hstack(buffer)
                buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _filter_first_collisions(
    pairs: np.ndarray,
    unit_vectors: np.ndarray,
    cell: np.ndarray,
    index: _Index,
    table: int,
) -> np.ndarray:
    """Drop pairs that also collide in an earlier table, or in a cell of this table with a lower id than ``cell``."""
    for table_id in range(table + 1):
        if not pairs.size:
            break
        row_indices = np.flatnonzero(np.bincount(pairs.ravel()))
        cells = np.empty((len(unit_vectors), index.probes), np.int64)
        cells[row_indices] = index.tables[table_id].cells(
            unit_vectors[row_indices], index.probes
        )
        collides_earlier = shared_cell_mask(cells[pairs[0]], cells[pairs[1]])
        if table_id == table:
            collides_earlier &= (cells < cell[:, None])[pairs[0]]
        pairs = pairs[:, ~collides_earlier.any(axis=1)]
    return pairs


def _spanning_forest(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one edge ``(a, b)`` from each node in ``edges`` to the smallest node in its connected component."""
    return next(make_contraction_task()(iter(edges))).rename_columns(["a", "b"])
