"""Exact quantiles per group, without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, double, aliased_columns
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.joins import join_skewed

# Adjacent histogram buckets differ by about 0.4%, so prices up to 10^13 need fewer than 8,000 buckets.
_BUCKETS_PER_E = 256
# Cent precision limits the distinct amounts per bucket. Floating-point values need a second, finer histogram.
_PARTS_PER_BUCKET = 2**18

Totals = Mapping[str, tuple[str, str]]


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    totals: Totals | None = None,
) -> DataFrame:
    """Return one row per group with its ``size`` and one exact quantile of the non-null ``value_col`` per fraction.

    Quantiles are interpolated linearly at position ``fraction * (size - 1)``; decimal and integer inputs
    give exact decimals. ``totals`` maps additional output columns to ``(function, column)``, where the function is
    ``sum``, ``min`` or ``max``.

    Spark's ``percentile`` holds all of a group's values in one buffer. This instead uses a logarithmic histogram
    to find the few buckets that contain the target ranks, and sorts only their distinct values.
    """
    totals = totals or {}
    positions = {
        name: f"({double(fraction)} * (size - 1))"
        for name, fraction in fractions.items()
    }
    columns = dict.fromkeys(
        [*keys, value_col, *(column for _, column in totals.values())]
    )
    is_floating = dict(df.dtypes)[value_col] in ("float", "double")
    scales = {"_bucket": _BUCKETS_PER_E} | (
        {"_part": _BUCKETS_PER_E * _PARTS_PER_BUCKET} if is_floating else {}
    )
    bucket_exprs = {
        name: f"floor(signum({value_col}) * ln(1 + abs({value_col})) * {scale})"
        for name, scale in scales.items()
    }
    bucketed_df = checkpoint(
        with_columns(
            df.filter(f"{value_col} IS NOT NULL").select(*columns), **bucket_exprs
        )
    )

    has_target_rank = " OR ".join(
        _contains_rank(f"{round_fn}({pos})")
        for pos in positions.values()
        for round_fn in ("floor", "ceil")
    )
    ranked_df = _build_histogram(bucketed_df, keys, totals)
    for coarse_col, fine_col in pairwise([*bucket_exprs, value_col]):
        target_buckets_df = ranked_df.filter(has_target_rank).drop("_rows")
        candidates_df = join_skewed(
            bucketed_df.select(*keys, coarse_col, fine_col),
            target_buckets_df,
            [*keys, coarse_col],
        )
        # A group has at most two target buckets per fraction, so sorting and interpolation can share one shuffle.
        counts_df = (
            candidates_df.groupBy(*target_buckets_df.columns, fine_col)
            .agg(*aliased_columns(_rows="count(*)"))
            .repartition(*keys)
        )
        bucket_window = (
            f"PARTITION BY {', '.join(keys)}, {coarse_col} ORDER BY {fine_col}"
        )
        ranked_df = with_columns(
            counts_df, _before=f"_before + sum(_rows) OVER ({bucket_window}) - _rows"
        )
    quantile_exprs = {
        name: _interpolate(value_col, position) for name, position in positions.items()
    }
    return ranked_df.groupBy(*keys, "size", *totals).agg(
        *aliased_columns(**quantile_exprs)
    )


def _build_histogram(
    bucketed_df: DataFrame, keys: Sequence[str], totals: Totals
) -> DataFrame:
    """Return each bucket's count (``_rows``), preceding row count (``_before``), and group ``size`` and totals."""
    bucket_aggs = {
        name: f"{function}({column})" for name, (function, column) in totals.items()
    }
    group_window = f"PARTITION BY {', '.join(keys)}"
    return with_columns(
        bucketed_df.groupBy(*keys, "_bucket").agg(
            *aliased_columns(_rows="count(*)", **bucket_aggs)
        ),
        size=f"sum(_rows) OVER ({group_window})",
        _before=f"sum(_rows) OVER ({group_window} ORDER BY _bucket) - _rows",
        **{
            name: f"{function}({name}) OVER ({group_window})"
            for name, (function, _) in totals.items()
        },
    )


def _contains_rank(rank: str) -> str:
    """Build a SQL predicate for whether a zero-based rank falls within the ``_rows`` of a bucket or value."""
    return f"(_before <= {rank} AND {rank} < _before + _rows)"


def _interpolate(value_col: str, position: str) -> str:
    low, high = (
        f"max(if({_contains_rank(f'{round_fn}({position})')}, {value_col}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * cast({position} - floor({position}) AS decimal(16, 15))"
