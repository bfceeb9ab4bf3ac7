"""Extract job: query the search service for the regions in the boundary files and stage the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from deedflow.functions import replies
from deedflow.functions.sql import with_columns, first_matching_label, aliased_columns
from deedflow.operators.boundaries import (
    summarize_file_errors,
    parse_files,
    extract_regions,
)
from deedflow.operators.flatten import (
    ErrorPolicy,
    FlattenResult,
    assign_ids,
    build_tables,
    flatten,
)
from deedflow.operators.search import (
    DEFAULT_FILTERS,
    RETRY_DELAY_SECONDS,
    SearchFilters,
    crawl,
)
from deedflow.scaling.checkpoints import checkpoint
from deedflow.scaling.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    join_skewed,
    materialize_lookup,
    repartition_if_small,
    union_all,
)
from deedflow.sources.stage import Logs, LogBuilder, Stage
from deedflow.sources.transport import Transport

# Schema of the staging log of finished regions, including those that produced no shard.
_REGION_LOG_SCHEMA = (
    "region_id string, replies_digest bigint, lost boolean, revision int"
)


class CrawlResult(NamedTuple):
    """Result of a staged crawl: the outcome of all ``tiles``, the regions dropped for invalid dates, and the revision."""

    tiles: DataFrame
    lost_regions: DataFrame
    revision: int


def extract(
    boundary_files: DataFrame,
    transport: Transport,
    stage: Stage,
    filters: SearchFilters = DEFAULT_FILTERS,
    retry_delay: float = RETRY_DELAY_SECONDS,
    on_error: ErrorPolicy = "truncate",
) -> DataFrame:
    """Search every region that has a geometry, flatten the accepted responses and stage one shard per region.

    The crawl is logged in ``tiles``, and any discarded data in ``boundary_faults``, ``dropped_tiles`` and
    ``rejects``. Returns one row per region, with its outcome (``staged``, ``empty`` or ``bad_date``) and the row
    counts of the shard written by this run, read back from storage. A region with no rows writes nothing, so its
    previous shard is retained; such shards are listed in the ``kept_shards`` log.
    """
    tiles, lost_regions, revision = crawl_into(
        stage, boundary_files, transport, filters, retry_delay, on_error
    )
    staged = stage.written_by(revision)
    report_inputs = union_all(
        [
            tiles.selectExpr("region_id", "outcome AS fact", "true AS searched"),
            lost_regions.selectExpr("region_id", "'lost' AS fact"),
            staged.mutations.selectExpr("shard AS region_id", "'mutation' AS fact"),
            staged.classes.selectExpr("shard AS region_id", "'class' AS fact"),
        ]
    )
    report = report_inputs.groupBy("region_id").agg(
        *aliased_columns(
            searched="bool_or(searched)",
            outcome=first_matching_label(
                {
                    "bad_date": "bool_or(fact = 'lost')",
                    "staged": "bool_or(fact = 'mutation')",
                },
                otherwise="empty",
            ),
            tiles_accepted="count_if(fact = 'accepted')",
            mutation_rows="count_if(fact = 'mutation')",
            class_rows="count_if(fact = 'class')",
        )
    )
    return report.filter("searched").drop("searched")


def crawl_into(
    stage: Stage,
    boundary_files: DataFrame,
    transport: Transport,
    filters: SearchFilters,
    retry_delay: float,
    on_error: ErrorPolicy,
    log_builder: LogBuilder | None = None,
) -> CrawlResult:
    """Crawl and stage like ``extract``, without the report. ``log_builder`` is passed to ``Stage.write``."""
    files = checkpoint(parse_files(boundary_files))
    tiles = crawl(
        extract_regions(files).filter("has_geometry"), transport, filters, retry_delay
    )
    tiles = checkpoint(tiles.hint("rebalance"))
    flattened = flatten_for_stage(
        _filter_accepted_responses(transport.archive(), tiles), on_error
    )
    file_errors = summarize_file_errors(files).filter(
        "verdict != 'ok' OR non_objects + without_geometry > 0"
    )
    searched_regions = tiles.filter("tile_path = ''").select("region_id")
    finished_regions = searched_regions.join(
        compute_response_digests(transport.archive()), "region_id", "left"
    )
    revision = stage_regions(
        finished_regions,
        flattened,
        stage,
        {"boundary_faults": file_errors, **build_tile_logs(tiles)},
        log_builder,
    )
    return CrawlResult(tiles, flattened.lost_regions, revision)


def flatten_for_stage(responses: DataFrame, on_error: ErrorPolicy) -> FlattenResult:
    """Flatten responses without computing ordinals, which staged IDs do not need."""
    return flatten(responses, on_error, omit=["ordinal"])


def build_tile_logs(tiles: DataFrame) -> dict[str, DataFrame]:
    """Return the staging logs for a crawl, which the repair job uses as its starting point."""
    return {
        "tiles": tiles,
        "dropped_tiles": tiles.filter("outcome IN ('dropped', 'unsplittable')"),
    }


def compute_response_digests(responses: DataFrame) -> DataFrame:
    """Return ``(region_id, replies_digest)``, a hash that changes when a region gains or loses a successful response."""
    digest = "xxhash64(count(*), bit_xor(xxhash64(response_id, tile_path, fetched_at)))"
    return (
        responses.filter(replies.IS_SUCCESS)
        .groupBy("region_id")
        .agg(*aliased_columns(replies_digest=digest))
    )


def stage_regions(
    regions: DataFrame,
    flattened: FlattenResult,
    stage: Stage,
    logs: Logs | None = None,
    log_builder: LogBuilder | None = None,
) -> int:
    """Stage flattened responses and log ``regions`` as finished, with their ``replies_digest``, in one revision.

    Row IDs continue from those already staged. Rows are written as parsed, without a shuffle.
    """
    parcels = assign_ids(flattened.parcels, stage.next_idg(), reproducible=False)
    parcels = parcels.withColumnRenamed("region_id", "shard")
    finished_regions = join_skewed(
        regions,
        with_columns(flattened.lost_regions, lost="true"),
        ["region_id"],
        "left",
    )
    logs = {
        "regions": with_columns(finished_regions, lost="lost IS NOT NULL"),
        "rejects": flattened.rejects,
        **(logs or {}),
    }
    if stage.revisions.current():
        existing_shards = stage.shards().join(
            regions.selectExpr("region_id AS shard"), "shard", "left_semi"
        )
        retained_shards = existing_shards.join(
            parcels.select("shard").distinct(), "shard", "left_anti"
        )
        logs["kept_shards"] = retained_shards.withColumnRenamed("revision", "staged_in")
    return stage.write(build_tables(parcels, keep=["shard"]), logs, log_builder)


def read_finished_regions(stage: Stage) -> DataFrame:
    """Return every region processed by a committed run, with its latest ``replies_digest``."""
    log_by_region = stage.log("regions", _REGION_LOG_SCHEMA).groupBy("region_id")
    return log_by_region.agg(
        *aliased_columns(replies_digest="max_by(replies_digest, revision)")
    )


def resume(
    responses: DataFrame, stage: Stage, on_error: ErrorPolicy = "truncate"
) -> int | None:
    """Stage the regions that are new or whose successful responses have changed since they were last processed.

    A region that has gained a tile is restaged, while unchanged regions are neither parsed nor rewritten. Partial
    output from an interrupted run was never committed, so its regions are still pending. Returns the new revision,
    or ``None`` if no regions are pending.
    """
    current_digests = compute_response_digests(responses)
    pending, size = checkpoint_with_size(
        current_digests.join(
            read_finished_regions(stage), current_digests.columns, "left_anti"
        )
    )
    if not size:
        return None
    pending_responses = join_skewed(
        responses, broadcast_if_small(pending, size), ["region_id"], "left_semi"
    )
    return stage_regions(pending, flatten_for_stage(pending_responses, on_error), stage)


def audit_stage(stage: Stage) -> DataFrame:
    """Return each shard's ``revision`` and its counts of rows, sales, stage-wide ID collisions and orphaned classes."""
    mutations, classes = stage.read()
    duplicate_ids = (
        mutations.groupBy("idg")
        .agg(*aliased_columns(uses="count(*)"))
        .filter("uses > 1")
    )
    parent_keys = mutations.selectExpr("shard", "idg", "true AS has_parent").distinct()
    report_inputs = union_all(
        [
            join_skewed(mutations, duplicate_ids, ["idg"], "left").select(
                "shard", "revision", "idmutation", "uses"
            ),
            join_skewed(classes, parent_keys, ["shard", "idg"], "left").selectExpr(
                "shard", "revision", "has_parent IS NULL AS is_orphan"
            ),
        ]
    )
    return report_inputs.groupBy("shard", "revision").agg(
        *aliased_columns(
            mutation_rows="count_if(is_orphan IS NULL)",
            class_rows="count(is_orphan)",
            sales="count(DISTINCT idmutation)",
            colliding_rows="count(uses)",
            orphan_classes="count_if(is_orphan)",
        )
    )


def _filter_accepted_responses(archive: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the final response for each accepted tile.

    Nearly all successful responses qualify, so this anti-joins against the IDs of the few that do not. Those IDs
    can usually be broadcast, which avoids shuffling the response bodies.
    """
    successful = archive.filter(replies.IS_SUCCESS)
    excluded_ids = successful.select("response_id").join(
        tiles.filter("outcome = 'accepted'"), "response_id", "left_anti"
    )
    return repartition_if_small(successful, "response_id").join(
        materialize_lookup(excluded_ids), "response_id", "left_anti"
    )
