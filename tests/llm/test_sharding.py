"""Test shard assignment invariants and the load balance achieved by Karmarkar-Karp differencing."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from deedflow.llm import queries
from deedflow.llm.sharding import assign_shards, partition_by_differencing
from tests.llm.corpora import make_documents, read_texts
from tests.support import assert_same_rows, collect_rows


def partition_sizes(sizes, initial_loads):
    return partition_by_differencing([[size] for size in sizes], initial_loads)


def reference_differencing(sizes, num_shards):
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: max(loads) - min(loads))
        partitions.append(
            [
                a + b
                for a, b in zip(
                    sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
                )
            ]
        )
    return sorted(filter(None, partitions[0]))


def compute_shard_loads(sizes, assignments):
    loads = Counter()
    for size, shard in zip(sizes, assignments, strict=True):
        loads[shard] += size
    return sorted(loads.values())


def validate_shard_loads(rows, num_shards):
    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_content[row["text_crc32"], row["size"]].add(row["shard"])
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    return compute_shard_loads(
        [row["size"] for row in rows], [row["shard"] for row in rows]
    )


def test_every_row_gets_one_slot_and_duplicates_share_a_shard(spark, corpus_dir):
    result = queries.balanced_shards(spark, corpus_dir)
    encoded = [(doc_id, text.encode()) for doc_id, text in read_texts(corpus_dir)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    validate_shard_loads(collect_rows(result), 40)


def test_realistic_corpus_is_balanced_within_a_few_bytes(spark, corpus_folders):
    loads = validate_shard_loads(
        collect_rows(queries.balanced_shards(spark, corpus_folders["large"])), 40
    )
    assert len(loads) == 40 and loads[-1] - loads[0] < 50


def test_differencing_matches_textbook_examples():
    assert compute_shard_loads(
        [8, 7, 6, 5, 4], partition_sizes([8, 7, 6, 5, 4], [0, 0])
    ) == [14, 16]
    assert compute_shard_loads(
        [8, 7, 6, 5, 4], partition_sizes([8, 7, 6, 5, 4], [0, 0, 0])
    ) == [8, 11, 11]
    assert partition_sizes([3, 2], [9, 0, 9]) == [1, 1]
    assert partition_sizes([3, 2], [0]) == [0, 0]


@pytest.mark.parametrize(("groups", "shards"), [(3, 7), (60, 2), (200, 7), (300, 40)])
def test_differencing_matches_reference(groups, shards):
    sizes = random.Random(groups).sample(range(1, 10**15), groups)
    assert compute_shard_loads(
        sizes, partition_sizes(sizes, [0] * shards)
    ) == reference_differencing(sizes, shards)


def test_multi_level_merge_cancels_per_task_imbalance(spark):
    result = assign_shards(
        make_documents(spark, [f"{i:04}" for i in range(2000)]), 8, groups_per_task=60
    )
    assert validate_shard_loads(collect_rows(result), 8) == [250 * 20] * 8


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(1).sample(range(10**6, 10**7), 800)
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, partition_sizes(sizes, [0] * 8))
    assert 100 * (loads[-1] - loads[0]) < max(greedy_loads) - min(greedy_loads)


def test_compensates_for_skewed_groups_regardless_of_input_partitioning(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    texts = [f"{i}{'x' * rng.randint(0, 200)}" for i in range(4000)]
    docs = make_documents(
        spark, texts + ["a third" * 20] * 2000 + ["heavy" * 100] * 100 + ["long" * 9000]
    )
    result = assign_shards(docs, 8, groups_per_task=500)
    *other_loads, max_load = validate_shard_loads(collect_rows(result), 8)
    assert (
        max_load == 2000 * 156
        and len(other_loads) == 7
        and other_loads[-1] - other_loads[0] < 0.002 * other_loads[0]
    )
    assert_same_rows(
        assign_shards(docs.repartition(3), 8, groups_per_task=500), collect_rows(result)
    )


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents(spark, []), 0)
