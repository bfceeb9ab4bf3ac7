"""Assign documents to byte-balanced shards with Karmarkar-Karp differencing, co-locating identical texts.

Each group of identical texts starts as a partial partition with one non-empty part. The two partial partitions with
the largest spread are repeatedly merged, pairing the heaviest part of one with the lightest of the other, until only
one remains.

Each task reduces a bounded batch of groups to one partial partition, and the results are merged recursively. Groups
large enough to skew a batch are assigned first, using the same procedure. Each batch then starts from its
proportional share of the resulting shard loads, so it balances those too.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.llm.corpus import TEXT_KEY
from deedflow.llm.tasks import prepare_workers
from deedflow.scaling.checkpoints import checkpoint, checkpoint_with_metrics, store
from deedflow.scaling.joins import join_skewed, materialize_lookup
from deedflow.scaling.ordering import number_rows

ROW_OVERHEAD = 16
GROUPS_PER_TASK = 50_000

# A group is assigned first if fewer than this many groups of its size would fill one batch's share of a shard.
_GRANULARITY = 16


def assign_shards(
    docs_df: DataFrame, num_shards: int, groups_per_task: int = GROUPS_PER_TASK
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for every input row, including duplicates.

    ``size`` is the text's UTF-8 byte length plus ``ROW_OVERHEAD``; null text is treated as empty. Identical texts
    always share a shard, so a group or single text larger than the average shard gets a shard to itself. Slots are
    numbered from 0 within each shard, with duplicates adjacent and ordered by ``doc_id``, nulls first. The result is
    independent of input order and partitioning. Some shards stay empty if there are fewer groups than shards. Other
    columns are ignored, and an empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    rows_df = store(
        docs_df.selectExpr(
            "doc_id",
            f"bigint(coalesce(octet_length(text), 0)) + {ROW_OVERHEAD} AS size",
            "crc32(coalesce(text, '')) AS text_crc32",
            f"{TEXT_KEY} AS text_key",
            "monotonically_increasing_id() AS copy",
        )
    )
    prepare_workers(docs_df.sparkSession)
    groups_df = rows_df.groupBy(*aliased_columns(partial="text_key")).agg(
        *aliased_columns(part="0", load="sum(size)")
    )
    assignments_df = _assign_groups_to_shards(
        groups_df, num_shards, groups_per_task
    ).selectExpr("partial AS text_key", "shard")
    sharded_df = checkpoint(join_skewed(rows_df, assignments_df, ["text_key"]))
    numbered_df = number_rows(
        sharded_df, ["shard", "text_key", "doc_id", "copy"], "number"
    )
    offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(*aliased_columns(first="min(number)"))
    )
    slotted_df = with_columns(
        numbered_df.join(offsets_df, "shard"), slot="number - first"
    )
    return slotted_df.select("doc_id", "size", "text_crc32", "shard", "slot")


def _assign_groups_to_shards(
    groups_df: DataFrame, num_shards: int, groups_per_task: int
) -> DataFrame:
    """Add a ``shard`` column to the groups, each of which is a ``partial`` partition with a single ``part``.

    Heavy groups are assigned first, recursively. They always make up fewer than half of the groups.
    """
    groups_df, totals = checkpoint_with_metrics(
        groups_df, groups="count(*)", load="coalesce(sum(load), 0)"
    )
    num_batches = math.ceil(totals["groups"] / groups_per_task)
    if num_batches <= 1:
        return _combine(groups_df, 1, groups_per_task, np.zeros(num_shards))

    heavy_threshold = totals["load"] / min(
        totals["groups"] / 2, num_batches * num_shards * _GRANULARITY
    )
    heavy_df = checkpoint(
        _assign_groups_to_shards(
            groups_df.filter(F.col("load") > heavy_threshold),
            num_shards,
            groups_per_task,
        )
    )
    load_by_shard = dict(heavy_df.groupBy("shard").sum("load").collect())
    initial_loads = np.array(
        [load_by_shard.get(shard, 0) for shard in range(num_shards)]
    )
    light_df = groups_df.filter(F.col("load") <= heavy_threshold)
    return heavy_df.union(
        _combine(
            light_df,
            num_batches,
            groups_per_task,
            initial_loads / (totals["load"] - initial_loads.sum()),
        )
    )


def _combine(
    parts_df: DataFrame,
    num_batches: int,
    parts_per_task: int,
    initial_loads_per_byte: np.ndarray,
) -> DataFrame:
    """Add a ``shard`` to each ``(partial, part, load)`` row by differencing each batch, then merging recursively."""

    def assign_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("partial", "ascending"), ("part", "ascending")])
        rows = zip(batch["partial"].to_pylist(), batch["load"].to_pylist())
        partials = [
            [load for _, load in partial_rows]
            for _, partial_rows in groupby(rows, lambda row: row[0])
        ]
        initial_loads = (
            np.rint(initial_loads_per_byte * sum(map(sum, partials)))
            .astype(int)
            .tolist()
        )
        return batch.append_column(
            "shard",
            pa.array(partition_by_differencing(partials, initial_loads), pa.int32()),
        )

    batched_df = with_columns(
        parts_df, portion=f"pmod(xxhash64(partial), {num_batches})"
    )
    assigned_df = batched_df.groupBy("portion").applyInArrow(
        assign_batch, with_columns(batched_df, shard="int(NULL)").schema
    )
    if num_batches == 1:
        return assigned_df.drop("portion")
    assigned_df = store(assigned_df)
    totals_df = (
        assigned_df.groupBy("portion", "shard")
        .sum("load")
        .toDF("partial", "part", "load")
    )
    next_num_batches = math.ceil(
        num_batches / max(2, parts_per_task // len(initial_loads_per_byte))
    )
    shard_map_df = (
        _combine(totals_df, next_num_batches, parts_per_task, initial_loads_per_byte)
        .drop("load")
        .toDF("portion", "shard", "final")
    )
    return join_skewed(
        assigned_df, materialize_lookup(shard_map_df), ["portion", "shard"]
    ).selectExpr(*parts_df.columns, "final AS shard")


def partition_by_differencing(
    partials: Sequence[Sequence[int]], initial_loads: Sequence[int]
) -> list[int]:
    """Return the shard index of each load in the partial partitions, given each shard's initial load.

    Each heap entry lists a partial partition's non-empty parts, heaviest first, as ``(load, member_id)`` pairs.
    Merged parts are tracked with union-find, where the lowest member IDs represent the shards themselves.
    """
    num_shards = len(initial_loads)
    member_ids = count()

    def make_heap_entry(
        parts: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        parts.sort(reverse=True)
        return (parts[-1][0] if len(parts) == num_shards else 0) - parts[0][0], parts

    heap = [
        make_heap_entry(list(zip(loads, member_ids)))
        for loads in (initial_loads, *partials)
    ]
    parents = list(range(next(member_ids)))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Each side's heaviest parts pair with the other side's empty parts; the rest are paired in reverse order.
        left_unpaired = num_shards - len(right)
        right_unpaired = num_shards - len(left)
        merged = left[:left_unpaired] + right[:right_unpaired]
        for (left_load, left_id), (right_load, right_id) in zip(
            left[left_unpaired:], reversed(right[right_unpaired:])
        ):
            root, child = sorted((left_id, right_id))
            parents[child] = root
            merged.append((left_load + right_load, root))
        heapq.heappush(heap, make_heap_entry(merged))

    for member_id, parent in enumerate(parents):
        parents[member_id] = parents[parent]
    return parents[num_shards:]
