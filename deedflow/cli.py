"""Extract, curate and publish property sales.

The exit status is 0 on success, 1 if a step failed, 2 for wrong arguments and 3 if the job finished but some data
failed a check or was set aside.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from deedflow.functions.sql import with_columns, aliased_columns, text
from deedflow.operators.boundaries import read_regions
from deedflow.operators.checks import parse_suite
from deedflow.operators.search import (
    DEFAULT_FILTERS,
    RETRY_DELAY_SECONDS,
    SearchFilters,
    crawl,
)
from deedflow.plans.consolidate import consolidate
from deedflow.plans.curate import ConstraintError, backfill, curate, remove_refetched
from deedflow.plans.extract import extract, resume
from deedflow.plans.publish import Validation, find_exports, publish, publish_to_catalog
from deedflow.plans.recover import recover, stage_folders
from deedflow.plans.recrawl import VERDICTS, recrawl
from deedflow.plans.refresh import StepFailed, refresh
from deedflow.plans.repair import repair
from deedflow.queries import catalog
from deedflow.schemas import Tables
from deedflow.session import build_session
from deedflow.sources.compaction import Packing
from deedflow.sources.export import Export
from deedflow.sources.files import (
    RefusedFilesError,
    read_boundary_files,
    read_shard_pairs,
    add_shard_columns,
)
from deedflow.sources.live import (
    AllowanceSpent,
    Limits,
    LiveTransport,
    Quota,
    http_sender,
)
from deedflow.sources.stage import Stage
from deedflow.sources.transport import RecordedTransport, Transport, read_responses

logger = logging.getLogger(__name__)

SUCCESS, STEP_FAILED, CHECKS_FAILED = 0, 1, 3

_HANDLED_ERRORS = (
    StepFailed,
    ConstraintError,
    RefusedFilesError,
    AllowanceSpent,
    OSError,
    ValueError,
    PySparkException,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.run is None:
        for name, query in catalog().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return SUCCESS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deedflow").setLevel(logging.INFO)
    try:
        return options.run(build_session(options.master), options)
    except _HANDLED_ERRORS as failure:
        logger.error("%s", failure)
        return STEP_FAILED


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Extract, curate and publish in one go."""
    result = refresh(
        spark,
        options.boundaries,
        _build_transport(spark, options),
        options.output,
        _build_search_filters(options),
        _get_retry_delay(options),
        options.on_error,
        options.step,
    )
    if options.database:
        publish_to_catalog(spark, result.export.revisions.root.path, options.database)
    _show_outcomes(result.regions)
    return _validation_exit_code(result.validation)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Search all regions and only store the raw replies."""
    regions = read_regions(read_boundary_files(spark, options.boundaries)).filter(
        "has_geometry"
    )
    _show_outcomes(
        crawl(
            regions,
            _build_transport(spark, options),
            _build_search_filters(options),
            _get_retry_delay(options),
        )
    )
    return SUCCESS


def _extract(spark: SparkSession, options: argparse.Namespace) -> int:
    """Search all regions and stage their sales."""
    files = read_boundary_files(spark, options.boundaries)
    stage = Stage(spark, options.stage)
    transport = _build_transport(spark, options)
    _show_outcomes(
        extract(
            files,
            transport,
            stage,
            _build_search_filters(options),
            _get_retry_delay(options),
            options.on_error,
        )
    )
    return SUCCESS


def _resume(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage the stored replies of the regions that are not finished yet."""
    revision = resume(
        read_responses(spark, options.replies),
        Stage(spark, options.stage),
        options.on_error,
    )
    logger.info(
        "Nothing was left to stage"
        if revision is None
        else f"Staged revision {revision}"
    )
    return SUCCESS


def _repair(spark: SparkSession, options: argparse.Namespace) -> int:
    """Search only the tiles that an earlier extract missed, and restage the regions that gain one."""
    report = repair(
        read_boundary_files(spark, options.boundaries),
        read_responses(spark, options.earlier_replies),
        _build_transport(spark, options),
        Stage(spark, options.stage),
        _build_search_filters(options),
        _get_retry_delay(options),
        options.on_error,
    )
    _show_outcomes(report)
    return SUCCESS


def _recrawl(spark: SparkSession, options: argparse.Namespace) -> int:
    """Search all regions again over a stage, and log the sales that appeared, changed or vanished."""
    files = read_boundary_files(spark, options.boundaries)
    stage = Stage(spark, options.stage)
    transport = _build_transport(spark, options)
    report = recrawl(
        files,
        transport,
        stage,
        _build_search_filters(options),
        _get_retry_delay(options),
        options.on_error,
    )
    totals = aliased_columns(
        regions="count(*)", **{verdict: f"sum({verdict})" for verdict in VERDICTS}
    )
    report.groupBy("replaced", "is_complete").agg(*totals).orderBy(
        "replaced", "is_complete"
    ).show()
    return SUCCESS


def _recover(spark: SparkSession, options: argparse.Namespace) -> int:
    """Audit staging folders of file pairs after a crash, and save those without a damaged or absent file."""
    tables, _, faults = recover(spark, options.folders, options.output)
    if options.stage:
        stage_folders(add_shard_columns(tables), Stage(spark, options.stage))
    if faults.isEmpty():
        return SUCCESS
    faults.orderBy("file_path").show(truncate=False)
    return CHECKS_FAILED


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite a fragmented stage into few, well-filled files, and list the folders that may then be removed."""
    stage = Stage(spark, options.stage)
    if not stage.revisions.current():
        raise FileNotFoundError(f"{options.stage} holds no stage")
    revision = stage.compact(Packing(options.file_rows, options.tolerance))
    logger.info(
        "Nothing needed compacting"
        if revision is None
        else f"Compacted into revision {revision}"
    )
    stage.file_figures().show()
    print(*stage.obsolete(), sep="\n")
    return SUCCESS


def _curate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Type, check and export a stage, or a folder of mutations_X.parquet and classes_X.parquet pairs."""
    curate(
        _read_staged_tables(spark, options),
        Export(spark, options.export),
        options.step,
        options.id_type,
        options.by_year,
    )
    logger.info("Exported to %s", options.export)
    return SUCCESS


def _backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    """Replace one period of an export by the staged sales, rewriting only the years that change."""
    export = Export(spark, options.export)
    if not export.revisions.current():
        raise FileNotFoundError(f"{options.export} holds no export")
    staged = _read_staged_tables(spark, options).map(
        lambda table: with_columns(table, folder=text(options.stage))
    )
    backfill(export, staged, options.start, options.end).orderBy("sale_year").show()
    return SUCCESS


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Unite loose mutations*.parquet and classes*.parquet files of differing types in one export."""
    report = consolidate(
        spark, options.files, Export(spark, options.export), options.by_year
    ).report
    report.filter("rounded + out_of_range > 0").orderBy("file_name").show(
        truncate=False
    )
    return SUCCESS if report.filter("out_of_range > 0").isEmpty() else CHECKS_FAILED


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check an export, or a folder of mutations*.parquet and classes*.parquet files, through its views."""
    Export(spark, options.export).settle()
    if options.database:
        publish_to_catalog(spark, options.export, options.database)
    status = _validation_exit_code(
        publish(find_exports(spark, options.export), options.suite)
    )
    if options.sql:
        spark.sql(options.sql).show(truncate=False)
    return status


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query over a data folder."""
    result = catalog()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    extracting = (_refresh, _fetch, _extract, _resume, _repair, _recrawl)
    for run in (
        *extracting,
        _recover,
        _compact,
        _curate,
        _backfill,
        _consolidate,
        _publish,
        _query,
    ):
        name = run.__name__.lstrip("_")
        commands[name] = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        commands[name].set_defaults(run=run)
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def option(used_by: str, flag: str, meaning: str, **settings) -> None:
        for name in used_by.split():
            commands[name].add_argument(flag, help=meaning, **settings)

    searching = "refresh fetch extract repair recrawl"
    option(searching, "--boundaries", "folder of GeoJSON boundary files", required=True)
    option(
        f"{searching} resume",
        "--replies",
        "stored replies; with --endpoint-file, where to store them",
        required=True,
    )
    option(
        searching,
        "--endpoint-file",
        "local file with the live search URL and key",
        type=_file_arg_type(http_sender),
    )
    option(
        searching,
        "--continue-crawl",
        "go on with the live crawl stored in --replies",
        action="store_true",
    )
    option(
        searching,
        "--max-in-flight",
        "concurrent live requests",
        type=int,
        default=Limits.in_flight,
    )
    option(searching, "--quota", "most live requests per --quota-period", type=int)
    option(searching, "--quota-period", "seconds", type=float, default=60.0)
    option(
        searching,
        "--allowance",
        "stop after this many tiles; go on later with --continue-crawl",
        type=int,
    )
    option(
        searching,
        "--retry-delay",
        "seconds before a live retry",
        type=float,
        default=RETRY_DELAY_SECONDS,
    )
    option(
        searching,
        "--max-price",
        "highest price to search for",
        type=float,
        default=DEFAULT_FILTERS.max_price,
    )
    option(
        searching,
        "--before",
        "search sales before this day",
        type=date.fromisoformat,
        default=DEFAULT_FILTERS.before,
    )
    option(
        "refresh extract resume repair recrawl",
        "--on-error",
        "what a malformed record costs",
        choices=["truncate", "skip"],
        default="truncate",
    )
    option(
        "refresh",
        "--output",
        "folder for the stage, the export and the reports",
        required=True,
    )
    option(
        "repair",
        "--earlier-replies",
        "the stored replies that the stage was extracted from",
        required=True,
    )
    option(
        "extract resume repair recrawl compact curate backfill",
        "--stage",
        "the stage's folder",
        required=True,
    )
    option(
        "recover",
        "--folders",
        "the folder that holds the staging folders",
        required=True,
    )
    option(
        "recover", "--output", "folder for the sound loads and the audit", required=True
    )
    option("recover", "--stage", "a stage to bring the sound loads into")
    option(
        "compact",
        "--file-rows",
        "most rows in a file",
        type=int,
        default=Packing.file_rows,
    )
    option(
        "compact",
        "--tolerance",
        "share of superseded rows that a load may keep",
        type=float,
        default=0.0,
    )
    option(
        "backfill",
        "--start",
        "first day of the period",
        type=date.fromisoformat,
        required=True,
    )
    option(
        "backfill",
        "--end",
        "first day after the period",
        type=date.fromisoformat,
        required=True,
    )
    option("consolidate", "--files", "the folder of loose files", required=True)
    option(
        "curate backfill consolidate publish",
        "--export",
        "the export's folder",
        required=True,
    )
    option(
        "curate consolidate",
        "--by-year",
        "store the mutations by sale year; by default an export keeps its layout",
        action=argparse.BooleanOptionalAction,
    )
    option(
        "refresh curate",
        "--drop-refetched",
        "remove sales fetched twice",
        dest="step",
        action="store_const",
        const=remove_refetched,
    )
    option(
        "curate",
        "--id-type",
        "type of the exported identifiers",
        choices=["bigint", "int"],
        default="bigint",
    )
    option(
        "refresh publish",
        "--database",
        "catalog database in which to keep permanent views on the export",
    )
    option(
        "publish",
        "--suite",
        "TOML file of checks to run instead of the default ten",
        type=_file_arg_type(parse_suite),
    )
    option(
        "publish",
        "--sql",
        "a query on the views mutations and classes to show afterwards",
    )
    option(
        "query",
        "name",
        "a name from the queries command",
        choices=catalog(),
        metavar="NAME",
    )
    option("query", "--data", "the data folder", required=True)
    option(
        "query",
        "--output",
        "new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def _file_arg_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """An argument type that parses the content of the named local file."""

    def read(path: str) -> object:
        try:
            return parse(Path(path).read_text(encoding="utf-8").strip())
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return read


def _build_transport(spark: SparkSession, options: argparse.Namespace) -> Transport:
    if sender := options.endpoint_file:
        quota = Quota(options.quota, options.quota_period) if options.quota else None
        limits = Limits(options.max_in_flight, quota, allowance=options.allowance)
        return LiveTransport(
            spark, sender, options.replies, limits, options.continue_crawl
        )
    return RecordedTransport(read_responses(spark, options.replies))


def _read_staged_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    stage = Stage(spark, options.stage)
    return (
        stage.read()
        if stage.revisions.current()
        else read_shard_pairs(spark, options.stage)
    )


def _build_search_filters(options: argparse.Namespace) -> SearchFilters:
    return SearchFilters(options.max_price, options.before)


def _get_retry_delay(options: argparse.Namespace) -> float:
    return options.retry_delay if options.endpoint_file else 0


def _show_outcomes(report: DataFrame) -> None:
    report.groupBy("outcome").count().orderBy("outcome").show()


def _validation_exit_code(validation: Validation) -> int:
    report = validation.report.orderBy("table_name", "column_name", "check_name")
    report.show(report.count(), truncate=False)
    return SUCCESS if validation.passed else CHECKS_FAILED
