"""Parcel sale history reports. The input may be arbitrarily skewed toward a single parcel."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedflow.analytics.sales import IS_PRICED, filter_not_null, aggregate_by_sale
from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.components import connected_components
from deedflow.scaling.joins import join_skewed, union_all
from deedflow.scaling.ordering import add_position_and_lead


def holding_periods(mutations: DataFrame) -> DataFrame:
    """Return each parcel's consecutive holding periods, from purchase date to resale date (SCD Type 2)."""
    purchases = (
        filter_not_null(mutations, "idpar", "idmutation", "datemut")
        .filter("vendu")
        .groupBy("idpar", "idmutation")
        .agg(*aliased_columns(valid_from="min(datemut)", price="max(valeur_fonciere)"))
    )
    periods = add_position_and_lead(
        purchases, "idpar", ["valid_from", "idmutation"], carry=["valid_from", "price"]
    )
    return periods.selectExpr(
        "idpar",
        "idmutation",
        "int(position) AS sale_number",
        "valid_from",
        "next.valid_from AS valid_to",
        "price",
        "next.price AS resale_price",
        "datediff(next.valid_from, valid_from) AS days_held",
        "next IS NULL AS is_current",
    )


def join_previous_sales(new_rows: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each new parcel sale to the parcel's latest other sale on an earlier date.

    Both sides are first reduced to daily granularity. Only the last two sales of a day can match; the second
    is the fallback when the last is the sale being looked up. This bounds each parcel's window partition by
    its number of distinct dates rather than its row count.
    """
    new_sales = new_rows.select("idmutation", "idpar", "datemut").distinct()
    historical_sales = (
        filter_not_null(history, "idpar", "idmutation", "datemut")
        .groupBy("idpar", "datemut", "idmutation")
        .agg(*aliased_columns(price="max(valeur_fonciere)"))
    )
    ranked = with_columns(
        historical_sales,
        place="row_number() OVER (PARTITION BY idpar, datemut ORDER BY idmutation DESC)",
    )
    timeline = union_all(
        [
            ranked.filter("place <= 2").selectExpr(
                "idpar", "datemut", "struct(idmutation, datemut, price) AS sale"
            ),
            new_rows.select("idpar", "datemut").distinct(),
        ]
    )

    # Lookup rows have a null sale, so they sort before the sales on the same date and cannot match them.
    def previous_non_null(expr: str) -> str:
        preceding_rows = (
            "ORDER BY datemut, sale ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return f"last({expr}) IGNORE NULLS OVER (PARTITION BY idpar {preceding_rows})"

    timeline = with_columns(timeline, best=previous_non_null("sale"))
    timeline = with_columns(
        timeline,
        runner_up=previous_non_null(
            "if(sale.idmutation != best.idmutation, best, NULL)"
        ),
    )
    candidates = timeline.filter("sale IS NULL AND best IS NOT NULL").drop("sale")
    joined = with_columns(
        join_skewed(new_sales, candidates, ["idpar", "datemut"], "left"),
        found="if(best.idmutation = idmutation, runner_up, best)",
    )
    return joined.selectExpr(
        *new_sales.columns,
        "found.idmutation AS previous_id",
        "found.datemut AS previous_date",
        "found.price AS previous_price",
        "datediff(datemut, found.datemut) AS days_since",
    )


def parcel_components(mutations: DataFrame) -> DataFrame:
    """Group parcels into connected components, linking those sold together either directly or transitively.

    Each parcel in a sale is linked to the sale's minimum parcel id, giving one edge per parcel instead of per pair.
    """
    sale_parcels = filter_not_null(mutations, "idpar", "idmutation").select(
        "idpar", "idmutation"
    )
    anchors = checkpoint(
        aggregate_by_sale(
            sale_parcels, anchor="min(idpar)", is_shared="min(idpar) != max(idpar)"
        )
    )
    edges = join_skewed(
        sale_parcels, anchors.filter("is_shared"), ["idmutation"]
    ).selectExpr("anchor AS a", "idpar AS b")
    parcel_records = union_all(
        [
            sale_parcels.select("idpar"),
            anchors.selectExpr("anchor AS idpar", "idmutation"),
            connected_components(edges.filter("a != b").distinct()).withColumnRenamed(
                "node", "idpar"
            ),
        ]
    )
    parcels = checkpoint(
        parcel_records.groupBy("idpar").agg(
            *aliased_columns(
                group_id="coalesce(min(component), idpar)", anchored="count(idmutation)"
            )
        )
    )
    group_stats = parcels.groupBy("group_id").agg(
        *aliased_columns(group_parcels="count(*)", group_sales="sum(anchored)")
    )
    return join_skewed(parcels, group_stats, ["group_id"]).drop("anchored")


def repeat_sales_index(mutations: DataFrame) -> DataFrame:
    """Compute a quarterly repeat-sales price index from single-parcel sales, with the first quarter as base 100.

    Uses the regression of Bailey, Muth and Nourse (1963). Spark aggregates resales to a count and a sum of log
    returns per pair of quarters. Only that table, bounded by the number of quarters, is collected to the driver.
    """
    priced_rows = filter_not_null(mutations, "idmutation", "idpar", "datemut").filter(
        f"vendu AND {IS_PRICED}"
    )
    deal_expr = "struct(idpar, datemut, double(valeur_fonciere) AS price)"
    single_parcel_sales = aggregate_by_sale(
        priced_rows, deal=f"min({deal_expr})", last_deal=f"max({deal_expr})"
    ).filter("deal = last_deal")
    resales = add_position_and_lead(
        single_parcel_sales.select("idmutation", "deal.*"),
        "idpar",
        ["datemut", "idmutation"],
        ["datemut", "price"],
    )
    quarter_pairs = (
        resales.selectExpr(
            "trunc(datemut, 'quarter') AS bought",
            "trunc(next.datemut, 'quarter') AS sold",
            "ln(next.price / price) AS gain",
        )
        .filter("bought != sold")
        .groupBy("bought", "sold")
        .agg(*aliased_columns(pairs="count(*)", gain="sum(gain)"))
    )
    return mutations.sparkSession.createDataFrame(
        _solve_price_index(quarter_pairs.toArrow())
    )


def _solve_price_index(quarter_pairs: pa.Table) -> pa.Table:
    """Solve the normal equations for quarters connected to the base quarter by resales. The rest get a null index."""
    quarters, quarter_indices = np.unique(
        np.concatenate([quarter_pairs["bought"], quarter_pairs["sold"]]),
        return_inverse=True,
    )
    bought_idx, sold_idx = np.split(quarter_indices, 2)
    num_quarters = len(quarters)
    pair_counts = np.zeros((num_quarters, num_quarters), dtype=np.int64)
    pair_counts[bought_idx, sold_idx] = pair_counts[sold_idx, bought_idx] = (
        quarter_pairs["pairs"].to_numpy()
    )
    net_log_returns = np.bincount(
        sold_idx, quarter_pairs["gain"], num_quarters
    ) - np.bincount(bought_idx, quarter_pairs["gain"], num_quarters)

    connected = np.arange(num_quarters) == 0
    while (frontier := pair_counts[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    free_idx = np.flatnonzero(connected)[1:]
    log_levels = np.zeros(num_quarters)
    log_levels[free_idx] = np.linalg.solve(
        (np.diag(pair_counts.sum(axis=1)) - pair_counts)[np.ix_(free_idx, free_idx)],
        net_log_returns[free_idx],
    )
    return pa.table(
        {
            "quarter_start": pa.array(quarters, pa.date32()),
            "pairs": pair_counts.sum(axis=1),
            "price_index": pa.array(100 * np.exp(log_levels), mask=~connected),
        }
    )
