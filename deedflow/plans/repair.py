"""Repair job: retry only the dropped tiles of a finished extract, and restage the regions that recover a tile."""

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, first_matching_label, aliased_columns
from deedflow.operators.boundaries import read_regions
from deedflow.operators.crawl_audit import add_tile_geometry
from deedflow.operators.flatten import ErrorPolicy
from deedflow.operators.search import (
    DEFAULT_FILTERS,
    RETRY_DELAY_SECONDS,
    TILE_KEY,
    SearchFilters,
    crawl,
)
from deedflow.plans.extract import (
    read_finished_regions,
    flatten_for_stage,
    stage_regions,
    build_tile_logs,
)
from deedflow.scaling.checkpoints import checkpoint, store
from deedflow.scaling.joins import join_skewed, materialize_lookup, union_all
from deedflow.schemas import RESPONSES_SCHEMA
from deedflow.sources.stage import Stage
from deedflow.sources.transport import Transport

_TILE_LOG_SCHEMA = "region_id string, tile_path string, outcome string, response_id bigint, refetched boolean, revision int"


def repair(
    boundary_files: DataFrame,
    previous_responses: DataFrame,
    transport: Transport,
    stage: Stage,
    filters: SearchFilters = DEFAULT_FILTERS,
    retry_delay: float = RETRY_DELAY_SECONDS,
    on_error: ErrorPolicy = "truncate",
) -> DataFrame:
    """Recrawl each tile logged as dropped, and reprocess the regions that recover at least one tile.

    ``previous_responses`` is the extract's response archive. The ``replies`` staging log stores the new responses and
    the previous ones for the same regions, under the IDs referenced by this run's ``rejects``. A repair can be rerun
    until no dropped tiles remain. Returns one row per region: its ``outcome`` (``untouched``, ``bad_date``, ``empty`` or
    ``restaged``), the number of tiles requested and recovered, whether it is complete, and its current shard's counts.
    """
    previous_tiles = checkpoint(_read_latest_tile_outcomes(stage))
    dropped_tiles = add_tile_geometry(
        previous_tiles.filter("outcome = 'dropped'").select(*TILE_KEY),
        read_regions(boundary_files),
    )
    refetched_tiles = crawl(
        checkpoint(dropped_tiles.filter("geojson IS NOT NULL")),
        transport,
        filters,
        retry_delay,
    )
    refetched_tiles = checkpoint(
        with_columns(refetched_tiles, refetched="true").hint("rebalance")
    )

    recovered_tiles = refetched_tiles.filter("outcome = 'accepted'")
    affected_regions = materialize_lookup(
        recovered_tiles.select("region_id").distinct()
    )
    existing_tiles = join_skewed(
        previous_tiles.filter("outcome = 'accepted'"),
        affected_regions,
        ["region_id"],
        "left_semi",
    )
    sources = [
        (transport.archive(), recovered_tiles.select("response_id")),
        (
            previous_responses,
            existing_tiles.filter("refetched IS NULL").select("response_id"),
        ),
        (
            stage.log("replies", f"{RESPONSES_SCHEMA}, revision int"),
            existing_tiles.filter("refetched").select(*TILE_KEY, "revision"),
        ),
    ]
    accepted = union_all(
        responses.join(materialize_lookup(keys), keys.columns, "left_semi")
        for responses, keys in sources
    )
    # Reassign response IDs, since IDs from different archives may collide.
    accepted = store(
        with_columns(
            accepted.drop("revision"), response_id="monotonically_increasing_id()"
        )
    )

    flattened = flatten_for_stage(accepted, on_error)
    finished_regions = read_finished_regions(stage).join(
        affected_regions, "region_id", "left_semi"
    )
    revision = stage_regions(
        finished_regions,
        flattened,
        stage,
        {"replies": accepted, **build_tile_logs(refetched_tiles)},
    )
    return _build_report(
        previous_tiles, refetched_tiles, flattened.lost_regions, stage, revision
    )


def _read_latest_tile_outcomes(stage: Stage) -> DataFrame:
    """Return each tile's latest outcome since the last full extract of its region."""
    tiles = stage.log("tiles", _TILE_LOG_SCHEMA)
    latest_extracts = (
        tiles.filter("refetched IS NULL")
        .groupBy("region_id")
        .agg(*aliased_columns(extracted_in="max(revision)"))
    )
    current_tiles = join_skewed(
        tiles, latest_extracts.hint("merge"), ["region_id"]
    ).filter("revision >= extracted_in")
    latest = current_tiles.groupBy(*TILE_KEY).agg(
        *aliased_columns(last="max(struct(revision, outcome, response_id, refetched))")
    )
    return latest.select(*TILE_KEY, "last.*")


def _build_report(
    previous_tiles: DataFrame,
    refetched_tiles: DataFrame,
    lost_regions: DataFrame,
    stage: Stage,
    revision: int,
) -> DataFrame:
    mutations, classes = stage.read()
    report_inputs = union_all(
        [
            previous_tiles.selectExpr("region_id", "outcome AS earlier"),
            refetched_tiles.selectExpr("region_id", "outcome AS now"),
            lost_regions.selectExpr("region_id", "true AS lost"),
            mutations.selectExpr("shard AS region_id", "idmutation", "revision"),
            classes.selectExpr("shard AS region_id", "true AS is_class"),
        ]
    )
    recovered_count = "count_if(now = 'accepted')"
    outcomes = {
        "untouched": f"{recovered_count} = 0",
        "bad_date": "bool_or(lost)",
        "restaged": f"max(revision) = {revision}",
    }
    report = report_inputs.groupBy("region_id").agg(
        *aliased_columns(
            crawled="count(earlier) > 0",
            outcome=first_matching_label(outcomes, otherwise="empty"),
            holes="count_if(earlier = 'dropped')",
            tiles_requested="count(now)",
            tiles_gained=recovered_count,
            # Each split replaces one tile with two, adding one more tile to fetch.
            is_complete=f"{recovered_count} = count_if(earlier IN ('dropped', 'unsplittable') OR now = 'split')",
            mutation_rows="count(revision)",
            class_rows="count(is_class)",
            sales="count(DISTINCT idmutation)",
        )
    )
    return report.filter("crawled").drop("crawled")
