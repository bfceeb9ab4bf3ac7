"""Compute SimHash fingerprints, group near-duplicate documents, and deduplicate to one document per group."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.llm.corpus import (
    TEXT_KEY,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from deedflow.llm.simhash.gray_index import IndexConfig, find_near_duplicate_edges
from deedflow.llm.tasks import apply_text_udf
from deedflow.scaling.checkpoints import checkpoint, checkpoint_and_count, store
from deedflow.scaling.components import connected_components
from deedflow.scaling.joins import join_sparse, join_skewed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def simhash_fingerprint(
    spark: SparkSession, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of the ``text`` column: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size`` words
    forms a single shingle. A null or blank text has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist())),
            np.int64,
        )

    return apply_text_udf(spark, hash_batch, "long")


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    index_config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    Documents are connected if their full-text fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all of its IDs are.
    Null and empty texts share fingerprint 0, which is matched like any other. Other columns are ignored, and an
    empty input returns no rows.
    """
    fingerprints_df = docs_df.select(
        "doc_id",
        simhash_fingerprint(docs_df.sparkSession, shingle_size).alias("fingerprint"),
    )
    return _with_group_representatives(
        store(fingerprints_df), "doc_id", max_distance, index_config
    ).withColumnRenamed("leader", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    index_config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Keep exactly one row from each group in ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by the text hash, then the row hash.
    """
    row_key = F.expr(
        f"struct(doc_id IS NULL AS anonymous, doc_id, {TEXT_KEY} AS text_key) AS identity"
    )
    fingerprints_df = store(
        docs_df.select(
            row_key,
            simhash_fingerprint(docs_df.sparkSession, shingle_size).alias(
                "fingerprint"
            ),
        )
    )
    counts_df = (
        _with_group_representatives(
            fingerprints_df, "identity", max_distance, index_config
        )
        .groupBy("identity", "leader")
        .count()
    )
    duplicates_df, num_ties = checkpoint_and_count(
        counts_df.filter("NOT identity <=> leader OR count > 1").selectExpr(
            "identity", "identity <=> leader AS leads"
        ),
        "leads",
    )
    keyed_df = docs_df.select(row_key, *alias_passthrough_columns(docs_df))
    deduped_df = join_sparse(
        keyed_df, duplicates_df.select("identity"), "identity", "left_anti"
    )
    if num_ties:
        tied_df = join_sparse(
            keyed_df,
            duplicates_df.filter("leads").select("identity"),
            "identity",
            "left_semi",
        )
        tied_groups = tied_df.selectExpr("identity", "struct(*) AS row").groupBy(
            "identity"
        )
        deduped_df = deduped_df.union(
            tied_groups.agg(
                *aliased_columns(row="min_by(row, xxhash64(to_json(row)))")
            ).select("row.*")
        )
    return restore_passthrough_columns(deduped_df, docs_df)


def _with_group_representatives(
    fingerprints_df: DataFrame,
    order_col: str,
    max_distance: int,
    index_config: IndexConfig,
) -> DataFrame:
    """Add ``leader``, the minimum ``order_col`` in each row's group. Fingerprints are deduplicated before indexing."""
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            *aliased_columns(least=f"min({order_col})")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance, index_config
        )
    )
    joined_df = checkpoint(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
    )
    labeled_df = with_columns(joined_df, component="coalesce(component, fingerprint)")
    representatives_df = join_skewed(
        labeled_df,
        labeled_df.groupBy("component").agg(*aliased_columns(leader="min(least)")),
        ["component"],
    )
    return join_skewed(
        fingerprints_df,
        representatives_df.select("fingerprint", "leader"),
        ["fingerprint"],
    )
