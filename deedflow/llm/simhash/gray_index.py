"""Hamming-distance similarity join on 64-bit fingerprints, using a tree index in Gray code order.

Fingerprints that are adjacent in Gray code order share many bits, which the tree factors out: each node stores a
``mask`` of the bits common to all fingerprints below it, and their values as a ``pattern``. A search accumulates
Hamming distance as it descends and prunes a subtree once the distance exceeds the threshold (Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

If the bits are split into blocks, fingerprints within distance k differ in at most k blocks. Each fingerprint is
therefore indexed once per combination of blocks, in a ``bucket`` keyed by its bits in those blocks, and searches only
compare entries within a bucket.

The sorted entries are split into fixed-size cells, so a skewed bucket simply spans more cells. Tree levels above the
cells are DataFrames traversed with joins; levels below are arrays in the task that processes a pair of cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedflow.functions.sql import array, with_columns, aliased_columns
from deedflow.llm.tasks import prepare_workers
from deedflow.scaling.checkpoints import checkpoint, store_with_metrics
from deedflow.scaling.components import make_contraction_task
from deedflow.scaling.joins import join_skewed
from deedflow.scaling.ordering import number_rows

_CELL_FANOUT = 4
_SEARCH_BATCH_SIZE = 1 << 16
# Estimated cost of sorting and storing one entry, relative to traversing one branch of the tree.
_ENTRY_COST = 128
_MAX_MATCHING_BLOCKS = 4


@dataclass(frozen=True)
class IndexConfig:
    """Tuning options that control how the work is partitioned. They do not affect the result.

    Increasing ``agreeing_blocks`` produces more entries per fingerprint but much smaller buckets. By default it is
    chosen from the number of fingerprints.
    """

    agreeing_blocks: int | None = None
    cell_size: int = 16_384
    children_above_cells: int = 64


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    index_config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    matching_blocks = index_config.agreeing_blocks or choose_matching_blocks(
        fingerprints.count(), max_distance
    )
    bucket_keys = (
        f"xxhash64({mask}L, fingerprint & {mask}L)"
        for mask in _block_masks(max_distance, matching_blocks)
    )
    entries_df = fingerprints.selectExpr(
        f"explode({array(bucket_keys)}) AS bucket",
        "fingerprint",
        "fingerprint AS gray_rank",
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries_df = with_columns(
            entries_df, gray_rank=f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})"
        )
    numbered_df = with_columns(
        number_rows(entries_df, ["bucket", "gray_rank"], "place"),
        node=f"place div {index_config.cell_size}",
    )
    grouped_df = numbered_df.groupBy("node").agg(
        *_node_summary("bucket", "bucket", "fingerprint", "fingerprint"),
        *aliased_columns(
            entries="sort_array(collect_list(struct(place, bucket, fingerprint)))"
        ),
    )
    cells_df, metrics = store_with_metrics(
        with_columns(
            grouped_df, buckets="entries.bucket", fingerprints="entries.fingerprint"
        ).drop("entries"),
        nodes="count(*)",
    )

    pairs_df = _candidate_node_pairs(
        cells_df, metrics["nodes"], max_distance, index_config.children_above_cells
    )
    cell_pairs_df = _join_pair_nodes(
        pairs_df, cells_df.select("node", "buckets", "fingerprints")
    )
    prepare_workers(fingerprints.sparkSession)

    def search_cell_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_cell, index_cell in zip(batch["one"], batch["other"]):
                yield from _spanning_edges(query_cell, index_cell, max_distance)

    return cell_pairs_df.select("one", "other").mapInArrow(
        search_cell_pairs, "a long, b long"
    )


def choose_matching_blocks(fingerprints: int, max_distance: int) -> int:
    """Return the number of matching blocks that minimizes the expected cost for this many random fingerprints.

    The cost model assumes that a bucket's tree distinguishes its n entries by about log2(n) bits, and that a search
    visits every branch that differs in at most ``max_distance`` of those bits.
    """

    def estimate_cost(matching_blocks: int) -> int:
        num_blocks = max_distance + matching_blocks
        depth = max(0, fingerprints.bit_length() - 64 * matching_blocks // num_blocks)
        num_branches = sum(
            math.comb(depth, distance) for distance in range(max_distance + 1)
        )
        return math.comb(num_blocks, matching_blocks) * (_ENTRY_COST + num_branches)

    return min(range(1, _MAX_MATCHING_BLOCKS + 1), key=estimate_cost)


def _block_masks(max_distance: int, matching_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``matching_blocks`` blocks."""
    num_blocks = max_distance + matching_blocks
    blocks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        int.from_bytes(sum(combination).to_bytes(8), signed=True)
        for combination in combinations(blocks, matching_blocks)
    ]


def _node_summary(min_col: str, max_col: str, and_col: str, or_col: str) -> list:
    """Return aggregates for a node's bucket range and the bitwise AND and OR of its fingerprints."""
    return aliased_columns(
        first=f"min({min_col})",
        last=f"max({max_col})",
        in_all=f"bit_and({and_col})",
        in_any=f"bit_or({or_col})",
    )


def _candidate_node_pairs(
    nodes_df: DataFrame, num_nodes: int, max_distance: int, fanout: int
) -> DataFrame:
    """Return the node pairs ``a <= b`` at one tree level that may contain a match.

    Only the children of candidate parent pairs are compared.
    """
    if num_nodes <= 1:
        return nodes_df.selectExpr("node AS a", "node AS b")
    summary_cols = ("first", "last", "in_all", "in_any")
    nodes_df = nodes_df.selectExpr(
        "node", *summary_cols, f"node div {fanout} AS parent"
    )
    parents_df = checkpoint(
        nodes_df.groupBy("parent")
        .agg(*_node_summary(*summary_cols))
        .withColumnRenamed("parent", "node")
    )
    parent_pairs_df = _candidate_node_pairs(
        parents_df, -(-num_nodes // fanout), max_distance, fanout
    )
    common_mask = "~(one.in_all ^ one.in_any) & ~(other.in_all ^ other.in_any)"
    candidates_df = _join_pair_nodes(parent_pairs_df, nodes_df, key="parent").filter(
        "one.node <= other.node AND one.last >= other.first"
        f" AND bit_count((one.in_all ^ other.in_all) & {common_mask}) <= {max_distance}"
    )
    return candidates_df.selectExpr("one.node AS a", "other.node AS b")


def _join_pair_nodes(
    pairs_df: DataFrame, nodes_df: DataFrame, key: str = "node"
) -> DataFrame:
    joined_df = join_skewed(
        pairs_df, nodes_df.selectExpr(f"{key} AS a", "struct(*) AS one"), ["a"]
    )
    return join_skewed(
        joined_df, nodes_df.selectExpr(f"{key} AS b", "struct(*) AS other"), ["b"]
    )


def _spanning_edges(
    query_cell: pa.StructScalar, index_cell: pa.StructScalar, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search ``index_cell``'s tree for the entries of ``query_cell``, yielding at most one edge per fingerprint."""
    queries, indexed = (
        cell["fingerprints"].values.to_numpy() for cell in (query_cell, index_cell)
    )
    query_buckets, index_buckets = (
        cell["buckets"].values.to_numpy() for cell in (query_cell, index_cell)
    )
    starts = (
        np.arange(1, len(queries) + 1)
        if query_cell["node"] == index_cell["node"]
        else np.searchsorted(index_buckets, query_buckets)
    )
    ends = np.searchsorted(index_buckets, query_buckets, side="right")
    spanning_forest: list[pa.RecordBatch] = []
    for query_indices, match_indices in GrayTree(indexed).search(
        queries, starts, ends, max_distance
    ):
        edges = pa.record_batch(
            {"a": queries[query_indices], "b": indexed[match_indices]}
        )
        spanning_forest = [
            labels.rename_columns(["a", "b"])
            for labels in make_contraction_task()([*spanning_forest, edges])
        ]
    yield from spanning_forest


class GrayTree:
    """In-memory search tree over one cell's fingerprints. A node's mask excludes the bits covered by its ancestors."""

    def __init__(self, fingerprints: np.ndarray):
        and_bits = or_bits = fingerprints.view(np.uint64)
        self.masks = [~(and_bits ^ or_bits)]
        self.patterns = [and_bits]
        while len(and_bits) > 1:
            group_starts = np.arange(0, len(and_bits), _CELL_FANOUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            common_mask = ~(and_bits ^ or_bits)
            self.masks[-1] &= ~np.repeat(common_mask, _CELL_FANOUT)[
                : len(self.masks[-1])
            ]
            self.masks.append(common_mask)
            self.patterns.append(and_bits)

    def search(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_distance: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``(query_indices, match_indices)`` for the fingerprints within ``max_distance``.

        Query ``i`` is only matched against the index range ``[starts[i], ends[i])``.
        """
        queries = queries.view(np.uint64)
        query_indices = np.flatnonzero(starts < ends)
        stack = [
            (
                len(self.masks) - 1,
                query_indices,
                np.zeros_like(query_indices),
                np.zeros(len(query_indices), np.uint8),
            )
        ]
        while stack:
            level, query_indices, nodes, distances = stack.pop()
            diff_bits = (
                queries[query_indices] ^ self.patterns[level][nodes]
            ) & self.masks[level][nodes]
            distances = distances + np.bitwise_count(diff_bits)
            within_distance = distances <= max_distance
            query_indices = query_indices[within_distance]
            nodes = nodes[within_distance]
            distances = distances[within_distance]
            if level == 0:
                yield query_indices, nodes
                continue
            leaves_per_child = _CELL_FANOUT ** (level - 1)
            children = nodes[:, None] * _CELL_FANOUT + np.arange(_CELL_FANOUT)
            in_range = (children * leaves_per_child < ends[query_indices, None]) & (
                (children + 1) * leaves_per_child > starts[query_indices, None]
            )
            parents = np.nonzero(in_range)[0]
            children = children[in_range]
            for offset in range(0, len(children), _SEARCH_BATCH_SIZE):
                batch = slice(offset, offset + _SEARCH_BATCH_SIZE)
                stack.append(
                    (
                        level - 1,
                        query_indices[parents[batch]],
                        children[batch],
                        distances[parents[batch]],
                    )
                )
