"""Build a trie over conversation turns to find shared prefixes and the storage saved by deduplicating them.

Each turn gets a fixed-width id, and a conversation's *key* is its concatenated turn ids. The keys are range-partitioned
and sorted, so a common first turn or a heavily duplicated conversation simply spans several partitions. Each task
builds an adaptive radix tree per bounded chunk of its partition (the ``portion`` column). The tree can branch at any
byte, but only depths aligned to the end of a turn become trie nodes.

Because keys are sorted, only prefixes of a chunk's first or last key can have conversations in other chunks. Only these
*boundary* nodes are merged afterwards; all other nodes are fully aggregated within their task.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.llm.conversations import radix
from deedflow.llm.tasks import chunk_slices, prepare_workers
from deedflow.scaling.checkpoints import store
from deedflow.scaling.joins import broadcast_if_small, checkpoint_with_size, join_skewed

# A turn id is big-endian: a 96-bit digest of the role and text, followed by the text's byte length in 32 bits.
TURN_BYTES = 16
_SIZE_BYTES = 4
TURNS_PER_TREE = 1 << 16

_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_PARTIAL_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long,"
    " ends array<long>, size long, portion long, prefix binary, parent_prefix binary"
)


class Trie(NamedTuple):
    """A prefix trie whose nodes are keyed by ``depth`` in turns and the smallest ``conv_id`` sharing the prefix.

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs`` (conversations sharing the prefix),
    ``n_children``, ``n_leaves`` (leaves in the subtree, counting the node itself if childless) and ``saved_bytes``
    (text saved by storing each turn in the subtree once). ``ends`` lists the conversations that terminate at each
    node, as sorted ``conv_ids`` runs of bounded length.
    """

    nodes: DataFrame
    ends: DataFrame


def conversation_keys(turns_df: DataFrame) -> DataFrame:
    """Return one ``(conv_id, key)`` row per conversation in ``(conv_id, turn, role, text)``, ignoring other columns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A null role or text is treated
    as empty, text is not truncated, and a duplicate row counts as another turn. Rows with a null ``conv_id`` are
    dropped. Text is shuffled only for tied turns; any other turn takes ``TURN_BYTES`` in its conversation's task.
    """
    cleaned_df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    ties_df, ties_size = checkpoint_with_size(
        cleaned_df.groupBy("conv_id", "turn").count().where("count > 1")
    )
    sort_key = "turn"
    if ties_size:
        cleaned_df = join_skewed(
            cleaned_df,
            broadcast_if_small(ties_df, ties_size),
            ["conv_id", "turn"],
            "left",
        )
        sort_key = "turn, if(count > 1, struct(role, text), NULL)"
    digest = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * (TURN_BYTES - _SIZE_BYTES)})"
    turn_id = f"unhex(concat({digest}, lpad(hex(octet_length(text)), {2 * _SIZE_BYTES}, '0')))"
    sorted_turn_ids = (
        f"sort_array(collect_list(struct({sort_key}, {turn_id} AS id))).id"
    )
    return cleaned_df.groupBy("conv_id").agg(
        *aliased_columns(
            key=f"unhex(array_join(transform({sorted_turn_ids}, id -> hex(id)), ''))"
        )
    )


def build_prefix_trie(keys_df: DataFrame, turns_per_tree: int = TURNS_PER_TREE) -> Trie:
    """Build the trie from the output of ``conversation_keys``.

    The root covers all conversations, including those with no turns; an empty input produces no root.
    The result does not depend on the partitioning or on ``turns_per_tree``, which bounds task memory.
    """
    partial_nodes_df = store(_parts(keys_df, turns_per_tree))
    boundary_df, boundary_size = checkpoint_with_size(
        _merge_boundary_nodes(partial_nodes_df.where("prefix IS NOT NULL"))
    )
    id_lookup_df = broadcast_if_small(
        boundary_df.selectExpr("prefix AS known", "conv_id AS least"), boundary_size
    )

    def resolve_boundary_ids(df: DataFrame, prefix_col: str, id_col: str) -> DataFrame:
        """Where ``prefix_col`` references a boundary node, set ``id_col`` to its minimum id across all chunks."""
        matched_df = join_skewed(
            with_columns(df.where(f"{prefix_col} IS NOT NULL"), known=prefix_col),
            id_lookup_df,
            ["known"],
        )
        return df.where(f"{prefix_col} IS NULL").union(
            with_columns(matched_df, **{id_col: "least"}).select(df.columns)
        )

    columns = ("conv_id", "depth", "parent_conv_id", *_METRIC_COLUMNS, "parent_prefix")
    nodes_df = (
        partial_nodes_df.where("prefix IS NULL")
        .select(*columns)
        .union(boundary_df.select(*columns))
    )
    ends_df = partial_nodes_df.where("ends IS NOT NULL").selectExpr(
        "conv_id", "depth", "ends AS conv_ids", "prefix"
    )
    return Trie(
        resolve_boundary_ids(nodes_df, "parent_prefix", "parent_conv_id").drop(
            "parent_prefix"
        ),
        resolve_boundary_ids(ends_df, "prefix", "conv_id").drop("prefix"),
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids terminating at each node.

    Partial SHA-256 digests cannot be merged, so each node's runs of ids are streamed through one hasher in order.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_node, hasher, pending = None, None, []
        for batch in batches:
            for conv_id, depth, encoded_ids in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if (conv_id, depth) == current_node:
                    hasher.update(b"," + encoded_ids)
                else:
                    current_node = (conv_id, depth)
                    hasher = hashlib.sha256(encoded_ids)
                    pending.append((*current_node, hasher))
            yield from _digest_batch(pending[:-1])
            pending = pending[-1:]
        yield from _digest_batch(pending)

    runs_df = trie.ends.selectExpr(
        "conv_id",
        "depth",
        "conv_ids[0] AS first",
        "binary(array_join(cast(conv_ids AS array<string>), ',')) AS listed",
    )
    sorted_df = (
        runs_df.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "first")
        .drop("first")
    )
    digests_df = sorted_df.mapInArrow(
        hash_partition, "conv_id long, depth long, digest binary"
    )
    joined_df = trie.nodes.join(digests_df, ["conv_id", "depth"], "left")
    return with_columns(
        joined_df, ends_sha256="coalesce(lower(hex(digest)), sha2('', 256))"
    ).drop("digest")


def _digest_batch(node_hashers: list[tuple]) -> Iterator[pa.RecordBatch]:
    if node_hashers:
        conv_ids, depths, hashers = zip(*node_hashers)
        yield pa.record_batch(
            {
                "conv_id": conv_ids,
                "depth": depths,
                "digest": [hasher.digest() for hasher in hashers],
            }
        )


def _parts(keys_df: DataFrame, turns_per_tree: int) -> DataFrame:
    """Build a local trie for each chunk and return its nodes. Chunk ids increase in key order."""
    prepare_workers(keys_df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_NODE_SCHEMA))

    def build_partial_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["key"], turns_per_tree * TURN_BYTES)
        )
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            nodes = _turn_aligned_nodes(
                chunk["key"].to_pylist(), chunk["conv_id"].to_pylist(), chunk_id
            )
            yield pa.record_batch(list(zip(*nodes)), schema=schema)

    sorted_df = (
        keys_df.select("key", "conv_id")
        .repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
    )
    return sorted_df.mapInArrow(build_partial_nodes, _PARTIAL_NODE_SCHEMA)


def _turn_aligned_nodes(
    keys: list[bytes], conv_ids: list[int], chunk_id: int
) -> Iterator[tuple]:
    """Yield a ``_PARTIAL_NODE_SCHEMA`` row for each turn-aligned prefix in the radix tree of the sorted keys."""
    boundary_digests = {key: _prefix_digests(key) for key in (keys[0], keys[-1])}
    # Top-down pass: record where each node's compressed path starts and the minimum id of the trie node above it.
    # Bottom-up pass: add each node's conversations, topmost trie nodes, leaves and saved bytes to its parent's totals.
    bfs_order = [
        (radix.build_radix_tree(zip(keys, conv_ids)), -1, None, [0] * 4, [0] * 4)
    ]
    for node, parent_depth, parent_id, totals, _ in bfs_order:
        inherited_id = (
            node.least
            if node.depth // TURN_BYTES > parent_depth // TURN_BYTES
            else parent_id
        )
        bfs_order += [
            (child, node.depth, inherited_id, [0] * 4, totals)
            for child in node.children()
        ]

    for (
        node,
        parent_depth,
        parent_id,
        (n_convs, n_children, n_leaves, saved_bytes),
        totals,
    ) in reversed(bfs_order):
        n_convs = n_convs + len(node.ends)
        terminal_ids = node.ends or None
        min_depth = parent_depth // TURN_BYTES + 1
        path = node.key[: node.depth]
        digests = next(
            (
                key_digests
                for key, key_digests in boundary_digests.items()
                if key.startswith(path)
            ),
            None,
        )
        for depth in range(node.depth // TURN_BYTES, min_depth - 1, -1):
            end_offset = depth * TURN_BYTES
            text_size = int.from_bytes(path[end_offset - _SIZE_BYTES : end_offset])
            n_leaves = n_leaves or 1
            saved_bytes = saved_bytes + (n_convs - 1) * text_size
            parent_conv_id = node.least
            parent_digests = digests
            if depth == min_depth:
                parent_path = path[: end_offset - TURN_BYTES]
                parent_conv_id = parent_id
                parent_digests = next(
                    (
                        key_digests
                        for key, key_digests in boundary_digests.items()
                        if key.startswith(parent_path)
                    ),
                    None,
                )
            prefixes = digests and digests[depth], (
                parent_digests[depth - 1] if parent_digests and depth else None
            )
            yield node.least, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, terminal_ids, text_size, chunk_id, *prefixes
            n_children, terminal_ids = 1, None
        totals[:] = (
            totals[0] + n_convs,
            totals[1] + n_children,
            totals[2] + n_leaves,
            totals[3] + saved_bytes,
        )


def _prefix_digests(key: bytes) -> list[bytes]:
    """Return a digest for each prefix of a key, indexed by number of turns and consistent across chunks."""
    digests = [b""]
    for start in range(0, len(key), TURN_BYTES):
        digests.append(
            hashlib.blake2b(
                digests[-1] + key[start : start + TURN_BYTES], digest_size=16
            ).digest()
        )
    return digests


def _merge_boundary_nodes(partial_nodes_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each boundary node, correcting for chunks being counted independently.

    A partial node that ``resumes`` one from an earlier chunk is not a new child, and its first conversation's turn
    also counts as saved. One that is ``continued`` in a later chunk is not a leaf. Within a chunk, the partial nodes
    of either kind form a path from the root.
    """
    chunk_ranges_df = partial_nodes_df.groupBy("prefix").agg(
        *aliased_columns(first="min(portion)", last="max(portion)")
    )
    flagged_df = with_columns(
        join_skewed(partial_nodes_df, chunk_ranges_df, ["prefix"]),
        resumes="portion > first",
        continued="portion < last",
    )
    subtree_window = "OVER (PARTITION BY portion ORDER BY depth DESC)"
    corrected_df = with_columns(
        flagged_df,
        n_children=f"n_children - int(resumes AND count_if(resumes) {subtree_window} > 1)",
        n_leaves=f"n_leaves - if(continued, count_if(continued AND n_children = 0) {subtree_window}, 0)",
        saved_bytes=f"saved_bytes + if(resumes, sum(if(resumes, size, 0)) {subtree_window}, 0)",
    )
    aggregations = aliased_columns(
        conv_id="min(conv_id)",
        parent_conv_id="bigint(NULL)",
        **{name: f"sum({name})" for name in _METRIC_COLUMNS},
    )
    return corrected_df.groupBy("prefix", "parent_prefix", "depth").agg(*aggregations)
