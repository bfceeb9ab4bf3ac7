"""Recrawl job: search every region again, update the staging store and report the changes."""

from pyspark.sql import DataFrame

from deedflow.functions.sql import first_matching_label, aliased_columns
from deedflow.operators.dedup import NATURAL_KEY
from deedflow.operators.flatten import ErrorPolicy
from deedflow.operators.search import (
    DEFAULT_FILTERS,
    RETRY_DELAY_SECONDS,
    SearchFilters,
)
from deedflow.plans.extract import crawl_into
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.schemas import Tables
from deedflow.sources.stage import Logs, Stage
from deedflow.sources.transport import Transport

VERDICTS = ("added", "removed", "changed", "unchanged")
SALE_CHANGES_SCHEMA = "shard string, idmutation bigint, change string, rows_gained bigint, rows_lost bigint, revision int"


def recrawl(
    boundary_files: DataFrame,
    transport: Transport,
    stage: Stage,
    filters: SearchFilters = DEFAULT_FILTERS,
    retry_delay: float = RETRY_DELAY_SECONDS,
    on_error: ErrorPolicy = "truncate",
) -> DataFrame:
    """Re-extract all regions, using a transport with its own archive, and diff the old and new shards as stored.

    A region that returns rows has its shard ``replaced``, even if a tile was dropped and ``is_complete`` is false; other
    regions keep their existing shard. The ``sale_changes`` log from ``compare_shards`` is committed atomically with
    the new shards. Returns one row per region, with the number of sales for each change type in ``VERDICTS``.
    """
    previous_mutations = stage.read().mutations

    def build_change_logs(stored: Tables) -> Logs:
        replaced = join_skewed(
            previous_mutations,
            materialize_lookup(stored.mutations.select("shard").distinct()),
            ["shard"],
            "left_semi",
        )
        return {"sale_changes": compare_shards(replaced, stored.mutations)}

    tiles, _, revision = crawl_into(
        stage,
        boundary_files,
        transport,
        filters,
        retry_delay,
        on_error,
        build_change_logs,
    )
    report_inputs = union_all(
        [
            tiles.selectExpr("region_id AS shard", "outcome"),
            stage.revisions.read(
                "sale_changes", SALE_CHANGES_SCHEMA, [revision]
            ).select("shard", "change"),
            stage.read().mutations.select("shard", "revision", "idmutation").distinct(),
        ]
    )
    report = report_inputs.groupBy(*aliased_columns(region_id="shard")).agg(
        *aliased_columns(
            replaced=f"bool_or(revision <=> {revision})",
            is_complete="bool_and(outcome IN ('accepted', 'split'))",
            **{
                change_type: f"count_if(change = '{change_type}')"
                for change_type in VERDICTS[:-1]
            },
            unchanged="count(revision) - count_if(change != 'removed')",
        )
    )
    return report.filter("is_complete IS NOT NULL")


def compare_shards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each shard's ``added``, ``removed`` and ``changed`` sales, with their ``rows_gained`` and ``rows_lost``.

    Sales are compared on their distinct (parcel, date, unrounded price) tuples, so new row IDs, duplicate parcels and
    different addresses or land uses do not count as changes. Partial aggregation removes duplicates before the shuffle.
    """
    snapshots = {"false": before, "true": after}
    combined = union_all(
        table.selectExpr("shard", *NATURAL_KEY, f"{is_new} AS is_new")
        for is_new, table in snapshots.items()
    )
    key_presence = combined.groupBy("shard", *NATURAL_KEY).agg(
        *aliased_columns(was="bool_or(NOT is_new)", now="bool_or(is_new)")
    )
    change_expr = first_matching_label(
        {
            "added": "NOT bool_or(was)",
            "removed": "NOT bool_or(now)",
            "changed": "bool_or(was != now)",
        }
    )
    sales = key_presence.groupBy("shard", "idmutation").agg(
        *aliased_columns(
            change=change_expr,
            rows_gained="count_if(NOT was)",
            rows_lost="count_if(NOT now)",
        )
    )
    return sales.filter("change IS NOT NULL")
