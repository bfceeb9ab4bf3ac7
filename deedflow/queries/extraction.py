"""Boundary, crawl and extraction queries that replay recorded ``responses`` instead of calling the service."""

import logging
import math
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from deedflow.analytics.sales import with_class_totals
from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.operators import boundaries, crawl_audit, search
from deedflow.plans.curate import ConstraintError
from deedflow.plans.extract import extract
from deedflow.plans.recrawl import recrawl
from deedflow.plans.refresh import StepFailed, refresh
from deedflow.plans.repair import repair
from deedflow.scaling.checkpoints import checkpoint_and_count, create_scratch_dir
from deedflow.scaling.joins import join_skewed
from deedflow.schemas import Tables
from deedflow.sources.dataset import read_repartitioned, read_table
from deedflow.sources.export import Export
from deedflow.sources.live import (
    AllowanceSpent,
    Limits,
    Quota,
    DryRunTransport,
    get_retry_delays,
)
from deedflow.sources.stage import Stage
from deedflow.sources.transport import REQUEST_KEY, RecordedTransport

logger = logging.getLogger(__name__)


def read_boundary_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one keyed search region per feature in the boundary files."""
    return boundaries.read_regions(read_table(spark, data_dir, "boundary_files"))


def boundary_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boundary files and features that cannot be searched, so that no territory is silently skipped."""
    return boundaries.validate_boundary_files(
        read_table(spark, data_dir, "boundary_files")
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each response an action: keep it, retry it, split its polygon or drop it."""
    return search.classify(read_table(spark, data_dir, "responses"))


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every recorded tile, retrying once if throttled, and report each tile's final outcome."""
    responses = read_table(spark, data_dir, "responses")
    # The archive stores no geometry, and replaying recorded responses does not require it.
    tiles = with_columns(
        responses.select(*search.TILE_KEY).distinct(), geojson="string(NULL)"
    )
    fetched = search.fetch_tiles(tiles, RecordedTransport(responses), retry_delay=0)
    body_lengths = responses.selectExpr("response_id", "length(body) AS body_length")
    return join_skewed(fetched, body_lengths, ["response_id"], "left").selectExpr(
        *search.TILE_KEY,
        "attempt AS attempts",
        "response_id",
        "status",
        "action = 'ok' AS succeeded",
        "body_length",
    )


def crawl_region_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each region, bisecting rejected polygons, and report the outcome of every requested tile."""
    regions = boundaries.read_regions(
        read_repartitioned(spark, data_dir, "boundary_files")
    ).filter("has_geometry")
    return search.crawl(
        regions,
        RecordedTransport(read_table(spark, data_dir, "responses")),
        retry_delay=0,
    )


def crawl_within_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a rate-limited crawl that stops after half the regions and then resumes, and return the request log.

    The rate limit allows requests for one sixth of the regions every 0.2 seconds.
    """
    searchable_regions = boundaries.read_regions(
        read_repartitioned(spark, data_dir, "boundary_files")
    ).filter("has_geometry")
    regions, region_count = checkpoint_and_count(searchable_regions)
    responses = read_table(spark, data_dir, "responses")
    archive_dir = create_scratch_dir(spark, "archive")
    rate_limit = Quota(max(1, math.ceil(region_count / 6)), seconds=0.2)
    for tile_budget in (max(1, region_count // 2), None):
        transport = DryRunTransport(
            responses,
            archive_dir,
            Limits(quota=rate_limit, allowance=tile_budget),
            resume=True,
        )
        with suppress(AllowanceSpent):
            search.crawl(regions, transport, retry_delay=0)
    return transport.log().selectExpr(
        *REQUEST_KEY, "response_id", "status", "run AS sent_in_run", "sent_at"
    )


def tiles_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tiles missing from a finished crawl, for the next run to refetch."""
    return crawl_audit.find_missing_tiles(read_table(spark, data_dir, "responses"))


def missing_tile_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon and actual area of each missing tile, for mapping or targeted refetching."""
    tiles = tiles_to_refetch(spark, data_dir).select(*search.TILE_KEY)
    return crawl_audit.add_tile_geometry(tiles, read_boundary_regions(spark, data_dir))


def crawl_cost_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per boundary file, and how many of them returned data."""
    return crawl_audit.summarize_cost_by_file(read_table(spark, data_dir, "responses"))


def sales_delivered_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales that the service returned more than once, and the cause, to explain duplicates in staging."""
    return crawl_audit.find_duplicate_deliveries(
        read_repartitioned(spark, data_dir, "responses")
    )


def extract_regions_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and report what was staged for each region."""
    transport = RecordedTransport(read_table(spark, data_dir, "responses"))
    stage = Stage(spark, create_scratch_dir(spark, "stage"))
    return extract(
        read_repartitioned(spark, data_dir, "boundary_files"),
        transport,
        stage,
        retry_delay=0,
    )


def refetch_missing_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job, refetch the missing tiles from ``later_responses``, and report per region."""
    boundary_files = read_repartitioned(spark, data_dir, "boundary_files")
    responses = read_table(spark, data_dir, "responses")
    stage = Stage(spark, create_scratch_dir(spark, "stage"))
    extract(boundary_files, RecordedTransport(responses), stage, retry_delay=0)
    repair_transport = RecordedTransport(read_table(spark, data_dir, "later_responses"))
    return repair(boundary_files, responses, repair_transport, stage, retry_delay=0)


def recrawl_and_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job, recrawl every region against ``later_responses``, and report the changes.

    Both crawls are rate-limited like live ones, with a retry delay of 0.2 seconds. The report also includes each
    region's retry count (``retries``) and minimum delay before a retry (``shortest_wait``).
    """
    boundary_files = read_repartitioned(spark, data_dir, "boundary_files")
    stage = Stage(spark, create_scratch_dir(spark, "stage"))
    extract_transport, recrawl_transport = (
        DryRunTransport(
            read_table(spark, data_dir, name), create_scratch_dir(spark, "archive")
        )
        for name in ("responses", "later_responses")
    )
    extract(boundary_files, extract_transport, stage, retry_delay=0.2)
    report = recrawl(boundary_files, recrawl_transport, stage, retry_delay=0.2)
    retry_stats = (
        get_retry_delays(extract_transport.log())
        .union(get_retry_delays(recrawl_transport.log()))
        .groupBy("region_id")
    )
    retry_stats = retry_stats.agg(
        *aliased_columns(retries="count(*)", shortest_wait="min(wait)")
    )
    return with_columns(
        report.join(retry_stats, "region_id", "left"), retries="coalesce(retries, 0)"
    )


def extract_curate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh pipeline and return the published parcel rows with their land totals.

    If the load violates a constraint, nothing is published and the result is empty.
    """
    output_dir = create_scratch_dir(spark, "refresh")
    transport = RecordedTransport(read_table(spark, data_dir, "responses"))
    try:
        refresh(
            spark,
            read_repartitioned(spark, data_dir, "boundary_files"),
            transport,
            output_dir,
            retry_delay=0,
        )
        published = Tables(*map(spark.table, Tables._fields))
    except StepFailed as error:
        if not isinstance(error.__cause__, ConstraintError):
            raise
        logger.error("%s", error)
        published = Export(spark, f"{output_dir}/export").read()
    return with_class_totals(published).drop("idg")
