"""Queries that backfill the streaming jobs from stored tables in several micro-batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.flatten import DOCUMENT_ORDER
from deedflow.scaling.checkpoints import create_scratch_dir
from deedflow.sources.dataset import read_repartitioned, read_table
from deedflow.streaming import ingest, reports, totals
from deedflow.streaming.backfill import backfill
from deedflow.streaming.job import StreamJob


def stream_flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses as they arrive, appending to the staged tables exactly once."""
    parcels = _run(ingest.FlattenResponses, spark, data_dir, "responses")
    return parcels.select(
        *DOCUMENT_ORDER,
        "idmutation",
        "idpar",
        "datemut",
        "valeur_fonciere",
        "class_rows"
    )


def stream_distinct_parcel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each staged parcel sale once, dropping refetched duplicates."""
    return _run(ingest.DeduplicateSales, spark, data_dir, "staged_mutations")


def stream_join_staged_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the staged mutations and classes streams, also emitting rows whose match did not arrive in time."""
    return _run(
        ingest.JoinClasses, spark, data_dir, "staged_mutations", "staged_classes"
    )


def stream_upsert_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each parcel sale into a table."""
    return _run(totals.LatestSales, spark, data_dir, "staged_mutations")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the search service over sliding windows and flag periods of throttling."""
    return _run(totals.FetchHealth, spark, data_dir, "responses")


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each region's responses into session windows."""
    return _run(totals.FetchSessions, spark, data_dir, "responses")


def stream_region_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's crawl progress and whether it is complete."""
    return _run(reports.RegionProgress, spark, data_dir, "responses")


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running data quality counts per staging folder, to detect bad loads before curation."""
    return _run(reports.FolderQuality, spark, data_dir, "staged_mutations")


def stream_area_sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming sales to the search areas and maintain yearly totals per area."""
    job = totals.AreaTotals(
        spark,
        create_scratch_dir(spark, "stream"),
        read_repartitioned(spark, data_dir, "search_areas"),
    )
    return backfill(job, read_repartitioned(spark, data_dir, "sale_points"))


def _run(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    job = job_type(spark, create_scratch_dir(spark, "stream"))
    return backfill(job, *(read_table(spark, data_dir, name) for name in tables))
