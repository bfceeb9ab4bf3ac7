"""Skew-tolerant joins, size-aware broadcasts and Bloom filter prefiltering."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from deedflow.scaling.checkpoints import checkpoint, checkpoint_with_metrics

BROADCAST_SETTING = "spark.deedflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_REPEATED_BROADCAST_BYTES = 4 << 20
_FIELD_BYTES = 16
_BLOOM_INDEX_BITS = 21
_BLOOM_NUM_HASHES = 5
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(_BLOOM_NUM_HASHES)
)
_BLOOM_MIGHT_CONTAIN = f"({_BLOOM_MASK}) & ~_bits = 0"


def join_skewed(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a table with few rows per key, using null-safe equality.

    Adaptive query execution only splits a skewed partition when both sides of the join read directly
    from a shuffle, which is not true of a side just aggregated by the join key. Null-safe equality hashes
    differently from grouping, so it forces a shuffle on both sides and keeps skew handling available.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return df.join(other.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size for a single join, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_repeated_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes for joins in a loop, where each iteration sends data through the driver."""
    return min(get_broadcast_limit(spark), _REPEATED_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the broadcast limit, and a sort-merge join otherwise."""
    return df.hint(
        "broadcast" if size_bytes <= get_broadcast_limit(df.sparkSession) else "merge"
    )


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with a conservative (high) estimate of its in-memory size in bytes."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, size=build_size_aggregate(df)
    )
    return checkpointed_df, metrics["size"]


def build_size_aggregate(df: DataFrame) -> str:
    """Build the SQL aggregate that ``checkpoint_with_size`` uses to estimate a table's size."""
    row_size_expr = " + ".join(
        _build_value_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return f"coalesce(sum({_FIELD_BYTES} + {row_size_expr}), 0)"


def _build_value_size_expr(value_expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        size_expr = f"octet_length({value_expr})"
    elif isinstance(dtype, StructType):
        size_expr = " + ".join(
            _build_value_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
            for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        size_expr = f"aggregate({value_expr}, 0L, (_sum, _element) -> _sum + {_build_value_size_expr('_element', dtype.elementType)})"
    else:
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + coalesce({size_expr}, 0)"


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a join hint based on its size, for use as the smaller side of joins."""
    return broadcast_if_small(*checkpoint_with_size(df))


def bloom_prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may occur in ``other``, without shuffling ``df``. Use ahead of an exact join.

    The Bloom filter is stored as a table of at most 2^21 64-bit words, so it can be broadcast regardless of the
    size of ``other``. There are no false negatives; with ten million keys the false positive rate is about 1%.
    """
    return (
        _join_bloom_filter(df, _build_bloom_filter(other, key), key, "inner")
        .filter(_BLOOM_MIGHT_CONTAIN)
        .select(df.columns)
    )


def join_sparse(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Like ``join_skewed``, for wide rows of which few match; ``how`` is ``left``, ``left_anti`` or ``left_semi``.

    If ``lookup_df`` is too large to broadcast, a Bloom filter is built from it, as in ``bloom_prefilter``. ``df`` is
    then read twice, and only the rows that pass the filter are shuffled.
    """
    lookup_df, size_bytes = checkpoint_with_size(lookup_df)
    if size_bytes <= get_broadcast_limit(df.sparkSession):
        return join_skewed(df, F.broadcast(lookup_df), [key], how)
    probed_df = _join_bloom_filter(
        df, checkpoint(_build_bloom_filter(lookup_df, key)), key, "left"
    )
    candidates_df = probed_df.filter(_BLOOM_MIGHT_CONTAIN).select(df.columns)
    if how == "left":
        joined_df = join_skewed(candidates_df, lookup_df.hint("merge"), [key], how)
    else:
        # Use a left join, because Spark would push a semi or anti join down below the Bloom filter.
        keys_df = (
            lookup_df.select(key)
            .distinct()
            .withColumn("_found", F.lit(True))
            .hint("merge")
        )
        joined_df = (
            join_skewed(candidates_df, keys_df, [key], "left")
            .filter(f"isnull(_found) = {how == 'left_anti'}")
            .drop("_found")
        )
    unmatched_df = probed_df.filter(
        f"NOT coalesce({_BLOOM_MIGHT_CONTAIN}, false)"
    ).select(df.columns)
    return joined_df if how == "left_semi" else union_all([joined_df, unmatched_df])


def build_bloom_index_expr(hash_expr: str) -> str:
    """Build SQL for the Bloom filter word index of a 64-bit hash. One row per index always fits in a broadcast."""
    return f"shiftrightunsigned({hash_expr}, {64 - _BLOOM_INDEX_BITS})"


def _build_bloom_filter(keys_df: DataFrame, key: str) -> DataFrame:
    return (
        _add_bloom_index(keys_df, key)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({_BLOOM_MASK}) AS _bits"))
    )


def _join_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key: str, how: str
) -> DataFrame:
    return _add_bloom_index(df, key).join(F.broadcast(bloom_filter), "_word", how)


def _add_bloom_index(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_hash", F.xxhash64(key)).withColumn(
        "_word", F.expr(build_bloom_index_expr("_hash"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; leave a large one unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )
