"""Approximate reports with documented error bounds, built on Spark's mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedflow.analytics.sales import IS_PRICED, filter_not_null
from deedflow.functions.sql import (
    array,
    with_columns,
    double,
    aliased_columns,
    named_struct,
    text,
)
from deedflow.functions.values import department

# 2^14 HyperLogLog registers give a standard error of 0.8% and near-exact results at low cardinality.
_HLL_PRECISION = 14

# Map-side sketches are first merged into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def price_percentiles(
    mutations: DataFrame,
    percents: Sequence[int] = (10, 50, 90, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate deal price percentiles per department and nationwide (department ``ALL``).

    Each result is an actual deal price whose rank error is at most ``relative_error`` times the group size.
    """
    deals = (
        filter_not_null(mutations, "idmutation", "idpar")
        .filter(IS_PRICED)
        .selectExpr(
            f"{department()} AS department",
            "idmutation",
            "bigint(valeur_fonciere * 100) AS cents",
        )
        .distinct()
    )
    probabilities = array(double(percent / 100) for percent in percents)
    group_stats = deals.rollup("department").agg(
        *aliased_columns(
            deals="count(*)",
            cents=f"percentile_approx(cents, {probabilities}, {round(1 / relative_error)})",
        )
    )
    percentiles = group_stats.selectExpr(
        "department", "deals", "posexplode(cents) AS (place, cents)"
    )
    return percentiles.selectExpr(
        "coalesce(department, 'ALL') AS department",
        f"{array(percents)}[place] AS percent",
        "deals",
        "cast(cents * 0.01 AS decimal(15, 2)) AS price",
    )


def build_distinct_count_sketches(mutations: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of parcel and sale ids per department and year."""
    valid_rows = with_columns(
        filter_not_null(mutations, "idpar", "idmutation", "datemut"),
        department=department(),
        sale_year="year(datemut)",
    )
    return valid_rows.groupBy("department", "sale_year").agg(
        *aliased_columns(
            row_count="count(*)",
            # Hash the id first because the sketch ignores empty strings.
            parcel_sketch=f"hll_sketch_agg(xxhash64(idpar), {_HLL_PRECISION})",
            sale_sketch=f"hll_sketch_agg(idmutation, {_HLL_PRECISION})",
        )
    )


def merge_distinct_count_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct parcels and sales per department and year, per department and overall.

    Sketches from multiple loads can be combined; ids that appear in more than one load are counted once.
    """
    return sketches.rollup("department", "sale_year").agg(
        *aliased_columns(
            row_count="sum(row_count)",
            parcels="hll_sketch_estimate(hll_union_agg(parcel_sketch))",
            sales="hll_sketch_estimate(hll_union_agg(sale_sketch))",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find values that occur in at least a ``min_support`` fraction of rows, in one scan that shuffles only sketches.

    Values below ``min_support / 2`` are never reported, and the count error is under ``min_support / 4`` of all rows.
    """
    # A sketch undercounts by less than 3.5 / max_items_tracked of the rows, and at most top_k values can
    # reach min_support / 2.
    max_items_tracked = round(16 / min_support)
    top_k = round(2 / min_support)
    sketch_exprs = {
        name: f"approx_top_k_accumulate(string({name}), {max_items_tracked})"
        for name in columns
    }
    merge_exprs = {
        name: f"approx_top_k_combine({name}, {max_items_tracked})" for name in columns
    }
    merged = (
        with_columns(df, _group=f"pmod(spark_partition_id(), {_MERGE_GROUPS})")
        .groupBy("_group")
        .agg(*aliased_columns(total_rows="count(*)", **sketch_exprs))
        .groupBy(*aliased_columns(_whole="true"))
        .agg(*aliased_columns(total_rows="sum(total_rows)", **merge_exprs))
    )
    top_k_exprs = (
        named_struct(
            column_name=text(name), top=f"approx_top_k_estimate({name}, {top_k})"
        )
        for name in columns
    )
    return (
        merged.selectExpr("total_rows", f"inline({array(top_k_exprs)})")
        .selectExpr("total_rows", "column_name", "inline(top)")
        .filter(
            f"item IS NOT NULL AND count >= {double(min_support - min_support / 4)} * total_rows"
        )
        .selectExpr(
            "column_name", "item AS key_value", "count AS estimated_rows", "total_rows"
        )
    )
