"""Migration job: consolidate standalone Parquet files with differing column types into one uniformly typed export."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deedflow.functions.sql import aliased_columns
from deedflow.operators.convert import fail_on_lossy_conversion
from deedflow.plans.curate import build_quarantine_logs
from deedflow.plans.publish import publish_views
from deedflow.scaling.checkpoints import store
from deedflow.scaling.joins import union_all
from deedflow.schemas import CURATED_SCHEMAS, Tables
from deedflow.sources.export import Export
from deedflow.sources.files import convert_table_files, find_table_files

_ID_COLUMNS = ("idg", "idmutation")


class ConsolidationResult(NamedTuple):
    """All converted ``rows``, each with its ``file_name`` and ``conversion`` status, and a per-file ``report``."""

    rows: Tables
    report: DataFrame


def consolidate(
    spark: SparkSession, folder: str, export: Export, by_year: bool | None = None
) -> ConsolidationResult:
    """Convert a folder's ``mutations*.parquet`` and ``classes*.parquet`` files to the curated schemas and publish them.

    Each file's schema is read from its footer, and amounts are rounded to cents. Rows with an out-of-range value are
    quarantined with the original ``stored`` value and their ``file_name``. An ID that cannot be converted exactly would
    orphan a class row, so it fails the job before anything is exported, with an error that names the file.
    Duplicates, colliding IDs and orphans are kept. The ``conversions`` log records each file's ``row_count`` and how
    many rows were ``rounded`` or ``out_of_range``. The source folder is not modified.
    """
    tables, report_inputs = [], []
    for name, schema in CURATED_SCHEMAS.items():
        table_files = find_table_files(spark, folder, name)
        tables.append(
            store(
                fail_on_lossy_conversion(
                    convert_table_files(table_files, schema), "file_name", _ID_COLUMNS
                )
            )
        )
        report_inputs += [
            table_files.files.select("file_name"),
            tables[-1].select("file_name", "conversion"),
        ]
    count_exprs = {
        status: f"count_if(conversion = '{status}')"
        for status in ("rounded", "out_of_range")
    }
    report = (
        union_all(report_inputs)
        .groupBy("file_name")
        .agg(*aliased_columns(row_count="count(conversion)", **count_exprs))
    )

    converted = Tables(*tables)
    is_rejected = "conversion = 'out_of_range'"
    rejected = converted.map(
        lambda table: table.filter(is_rejected).withColumnRenamed(
            "conversion", "reason"
        )
    )
    accepted = converted.map(
        lambda table: table.filter(f"NOT {is_rejected}").drop(
            "file_name", "conversion", "stored"
        )
    )
    export.overwrite(
        accepted, by_year, {"conversions": report, **build_quarantine_logs(rejected)}
    )
    publish_views(export.read())
    return ConsolidationResult(converted, export.log("conversions"))
