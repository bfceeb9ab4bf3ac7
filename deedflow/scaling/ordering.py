"""Distributed row numbering and lead values, without sorting a whole table or a hot key in one task.

Rows are range-partitioned evenly, so a hot key spans several partitions. Each partition is processed
independently, and a summary of one or two rows per partition supplies offsets and boundary values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.scaling.checkpoints import checkpoint, store
from deedflow.scaling.joins import (
    get_broadcast_limit,
    checkpoint_with_size,
    join_skewed,
)

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def materialize_row_positions(df: DataFrame) -> DataFrame:
    """Materialize rows in columnar form with their partition ID and row index, so both are stable downstream."""
    return store(
        with_columns(df, _slice="spark_partition_id()", _row=_ROW_IN_PARTITION)
    )


def number_materialized_rows(
    materialized_df: DataFrame, output_col: str, start: int = 0, reused: bool = False
) -> DataFrame:
    """Add ``output_col``, numbering rows from ``start`` by materialized position; filtered-out rows leave gaps.

    Set ``reused`` if the result is used more than once, to compute the partition offsets eagerly and only once.
    """
    return _apply_partition_offsets(
        materialized_df, "max(_row) + 1", output_col, start, reused
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add ``output_col``, numbering the rows consecutively from ``start``.

    If ``order_by`` uniquely identifies each row, the numbers do not depend on input order or partitioning.
    """
    return number_materialized_rows(
        materialize_row_positions(
            df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        ),
        output_col,
        start,
    )


def number_grouped_rows(
    df: DataFrame, key: str, ordinal_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Like ``number_rows`` ordered by ``key`` and ``ordinal_col``, an existing zero-based index within each key.

    Only the per-key counts are sorted; rows are then joined to their key's offset. If the counts fit in a broadcast,
    their cumulative sum runs in a single task. Otherwise it runs per partition and is joined with a shuffle hash join.
    """
    counts_df, size_bytes = checkpoint_with_size(
        df.groupBy(key).agg(*aliased_columns(_size="count(*)"))
    )
    if size_bytes <= get_broadcast_limit(df.sparkSession):
        offsets_df = F.broadcast(
            with_columns(
                counts_df.coalesce(1),
                _offset=f"{start} + sum(_size) OVER (ORDER BY {key}) - _size",
            )
        )
    else:
        partitioned_df = with_columns(
            counts_df.repartitionByRange(key), _slice="spark_partition_id()"
        )
        local_offsets_df = checkpoint(
            with_columns(
                partitioned_df,
                _row=f"sum(_size) OVER (PARTITION BY _slice ORDER BY {key}) - _size",
            )
        )
        offsets_df = _apply_partition_offsets(
            local_offsets_df, "sum(_size)", "_offset", start, reused=True
        ).hint("shuffle_hash")
    return with_columns(
        df.join(offsets_df.drop("_size"), key),
        **{output_col: f"_offset + {ordinal_col}"},
    ).drop("_offset")


def _apply_partition_offsets(
    df: DataFrame, size_expr: str, output_col: str, start: int, reused: bool = False
) -> DataFrame:
    """Convert the per-partition index ``_row`` to a global ``output_col``. Broadcasts one row per partition."""
    sizes_df = df.groupBy("_slice").agg(*aliased_columns(size=size_expr))
    offsets_df = sizes_df.selectExpr(
        "_slice", f"{start} + sum(size) OVER (ORDER BY _slice) - size AS _first"
    )
    joined_df = df.join(
        F.broadcast(checkpoint(offsets_df) if reused else offsets_df), "_slice"
    )
    return with_columns(joined_df, **{output_col: "_first + _row"}).drop(
        "_slice", "_row", "_first"
    )


def add_position_and_lead(
    df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add each row's one-based ``position`` within its key, and the next row's ``carry`` columns.

    The lead values are returned in the struct ``next``, which is null on a key's last row. ``order_by`` must
    uniquely identify each row within a key.
    """
    sort_cols = ", ".join(order_by)
    carry_struct = f"struct({', '.join(carry)})"
    partitioned_df = checkpoint(
        with_columns(
            df.repartitionByRange(key, *order_by), _slice="spark_partition_id()"
        )
    )

    # A key can only span partitions if it comes first in one, so both broadcasts hold at most two rows per partition.
    first_keys_df = (
        partitioned_df.groupBy("_slice").agg(F.min(key).alias(key)).drop("_slice")
    )
    boundary_window = f"PARTITION BY {key} ORDER BY _slice"
    boundaries_df = (
        join_skewed(partitioned_df, F.broadcast(first_keys_df), [key], "left_semi")
        .groupBy(key, "_slice")
        .agg(
            *aliased_columns(
                size="count(*)", head=f"min_by({carry_struct}, struct({sort_cols}))"
            )
        )
        .selectExpr(
            key,
            "_slice",
            f"sum(size) OVER ({boundary_window}) - size AS _before",
            f"lead(head) OVER ({boundary_window}) AS _after",
        )
    )

    local_window = f"PARTITION BY {key}, _slice ORDER BY {sort_cols}"
    windowed_df = with_columns(
        partitioned_df,
        position=f"row_number() OVER ({local_window})",
        next=f"lead({carry_struct}) OVER ({local_window})",
    )
    adjusted_df = with_columns(
        join_skewed(windowed_df, F.broadcast(boundaries_df), [key, "_slice"], "left"),
        position="position + coalesce(_before, 0)",
        next="coalesce(next, _after)",
    )
    return adjusted_df.drop("_slice", "_before", "_after")
