"""Test SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from deedflow.llm import queries
from deedflow.llm.simhash.dedup import drop_near_duplicates
from deedflow.llm.simhash.gray_index import (
    GrayTree,
    IndexConfig,
    choose_matching_blocks,
    find_near_duplicate_edges,
)
from tests.brute_force.jobs import components
from tests.llm.corpora import random_text, read_texts
from tests.support import assert_same_rows, make_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, reference_simhash(text)) for doc_id, text in read_texts(corpus_dir)
    ]
    group_by_fingerprint = components(find_near_pairs({fp for _, fp in rows}, 3))
    min_id_by_group = {
        group_by_fingerprint[fp]: doc_id
        for doc_id, fp in sorted(
            (row for row in rows if row[0] is not None), reverse=True
        )
    }
    expected = [
        (doc_id, f"{fp:016x}", min_id_by_group.get(group_by_fingerprint[fp]))
        for doc_id, fp in rows
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("distance", "shape"),
    [
        (3, IndexConfig()),
        (3, IndexConfig(1, 37, 4)),
        (3, IndexConfig(3)),
        (2, IndexConfig(2, 100, 8)),
        (0, IndexConfig(1, 200, 2)),
    ],
)
def test_index_preserves_connected_components_with_skewed_fingerprints(
    spark, as_on_a_cluster, distance, shape
):
    rng = random.Random(1)

    def flip_random_bits(fp, max_bits):
        return fp ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
        )

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints += [flip_random_bits(fp, 5) for fp in fingerprints] + [
        flip_random_bits(fingerprints[5], 6) for _ in range(400)
    ]
    signed = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    edges_df = find_near_duplicate_edges(
        make_df(spark, [(fp,) for fp in signed], "fingerprint long"), distance, shape
    )
    actual = components([*map(tuple, edges_df.collect()), *zip(signed, signed)])
    assert actual == components(find_near_pairs(signed, distance))


def test_matching_blocks_increase_with_corpus_size():
    assert [
        choose_matching_blocks(count, 3) for count in (0, 10**7, 10**9, 10**11)
    ] == [1, 1, 2, 3]
    assert choose_matching_blocks(10**11, 0) == 1


def test_each_bit_is_stored_once_per_root_to_leaf_path():
    tree = GrayTree(np.array([0b1000, 0b1001, 0b1011, 0b1010, 0b1110], np.int64))
    assert [(masks & 0b1111).tolist() for masks in tree.masks] == [
        [0b11] * 4 + [0],
        [0b0100, 0b0111],
        [0b1000],
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_on_a_cluster):
    long_text = random_text(1, 3000)
    second_text = random_text(2, 60)
    third_text = random_text(3, 60)
    rows = [
        (5, long_text, "a"),
        (3, f"{long_text} more", "b"),
        (None, long_text, "c"),
        (5, second_text, "d"),
        (5, second_text, "d"),
    ]
    rows += [
        (None, third_text, "e"),
        (None, third_text, "e"),
        (8, None, "f"),
        (9, "", "g"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id long, text string, identity string")
    )
    assert_same_rows(
        deduplicated_df,
        [
            (3, f"{long_text} more", "b"),
            (5, second_text, "d"),
            (None, third_text, "e"),
            (8, None, "f"),
        ],
    )
