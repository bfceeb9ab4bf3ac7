"""Publish job: expose the exported tables as SQL views, then validate them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.functions.sql import text
from deedflow.operators.checks import Check, load_bundled_suite, run_checks
from deedflow.operators.convert import convert_to_schema, fail_on_lossy_conversion
from deedflow.schemas import CURATED_SCHEMAS, Tables
from deedflow.sources.calendar import build_date_pruning_query
from deedflow.sources.export import YEAR_COLUMN, Export
from deedflow.sources.files import RefusedFilesError, find_table_files, read_table_files
from deedflow.sources.folders import Folder


class Validation(NamedTuple):
    """The report from a suite of checks, and whether all of them passed."""

    report: DataFrame
    passed: bool


def find_exports(spark: SparkSession, folder: str, prefix: str = "") -> Tables:
    """Read both curated tables from ``PREFIXmutations*.parquet`` and ``...classes*.parquet`` in an export or any folder.

    Standalone files may have different column types; a lossy conversion fails on read with an error that names the file.
    """
    source = Folder(spark, folder)

    def read_table(name: str, schema: str) -> DataFrame:
        # Read the common case of a single output directly with Spark, so it works on any file system Spark supports.
        if (
            source.child(f"{name}.parquet").exists()
            and source.count(f"{name}*.parquet") == 1
        ):
            df = convert_to_schema(
                spark.read.parquet(source.child(f"{name}.parquet").as_glob()), schema
            )
            return fail_on_lossy_conversion(df, text(f"{name}.parquet")).drop(
                "conversion", "stored"
            )
        return read_table_files(spark, folder, name, schema, include_folders=True).drop(
            "file_name"
        )

    return Tables(
        *(read_table(prefix + name, schema) for name, schema in CURATED_SCHEMAS.items())
    )


def publish_views(tables: Tables) -> None:
    """Create or replace the ``mutations`` and ``classes`` temporary views."""
    for name, table in tables._asdict().items():
        table.createOrReplaceTempView(name)


def publish_to_catalog(spark: SparkSession, folder: str, database: str) -> None:
    """Create permanent views over the files that ``find_exports`` reads, for use by other sessions and tools.

    The views reference paths rather than individual files, so they reflect later exports without being recreated. If
    the export is partitioned by year, ``mutations`` also has a ``sale_year`` column, and filtering on it or on
    ``datemut`` prunes the other partitions. A view cannot span standalone files with different schemas: these raise
    ``RefusedFilesError`` and must be consolidated first.
    """
    export = Export(spark, folder)
    view_queries = {}
    for name, schema in CURATED_SCHEMAS.items():
        path_glob = (
            export.location(name).as_glob()
            if export.revisions.current()
            else _build_table_glob(spark, folder, name)
        )
        relation = f"parquet.`{path_glob.replace('`', '``')}`"
        columns = {
            f.name: f"cast({f.name} AS {f.dataType.simpleString()})"
            for f in StructType.fromDDL(schema)
        }
        if name == "mutations" and export.is_by_year():
            # A table column takes precedence over an alias of the same name, so the view still works if the layout changes.
            relation = f"(SELECT *, year(datemut) AS {YEAR_COLUMN}, {YEAR_COLUMN} AS stored_year FROM {relation})"
            columns[YEAR_COLUMN] = "int(stored_year)"
            view_queries[name] = build_date_pruning_query(
                relation, columns, "datemut", YEAR_COLUMN
            )
        else:
            view_queries[name] = (
                f"SELECT {', '.join(f'{expr} AS {alias}' for alias, expr in columns.items())} FROM {relation}"
            )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def publish(tables: Tables, suite: Sequence[Check] | None = None) -> Validation:
    """Publish the views and run a suite of checks on them, by default the bundled ``published`` suite.

    The checks run after publishing and remove no rows, so failing rows can be inspected in the views. The report has
    one row per check and is collected to the driver.
    """
    publish_views(tables)
    spark = tables.mutations.sparkSession
    views = {name: spark.table(name) for name in Tables._fields}
    report = run_checks(views, suite or load_bundled_suite("published"))
    rows = report.collect()
    literals = (
        ", ".join(
            text(value) if isinstance(value, str) else str(value) for value in row
        )
        for row in rows
    )
    materialized_report = (
        spark.sql(f"VALUES ({'), ('.join(literals)})")
        .toDF(*report.columns)
        .to(report.schema)
    )
    return Validation(materialized_report, all(row["passed"] for row in rows))


def _build_table_glob(spark: SparkSession, folder: str, table: str) -> str:
    if not find_table_files(spark, folder, table, include_folders=True).is_uniform:
        raise RefusedFilesError(
            f"The {table} files in {folder} differ in their columns; consolidate them first"
        )
    return f"{Folder(spark, folder).as_glob()}/{table}*.parquet"
