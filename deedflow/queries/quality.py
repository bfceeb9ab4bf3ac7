"""Data quality checks and profiling for the published tables."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.functions.sql import with_columns, text
from deedflow.functions.values import department
from deedflow.operators import checks, profile
from deedflow.plans.curate import load_if_valid
from deedflow.plans.publish import find_exports, publish
from deedflow.queries.views import stack_tables
from deedflow.scaling.checkpoints import create_scratch_dir
from deedflow.scaling.joins import repartition_if_small, union_all
from deedflow.schemas import Tables
from deedflow.sources.dataset import read_published, read_table
from deedflow.sources.export import Export


def publish_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the published files in ``data_dir`` as the two SQL views and report the ten declared checks."""
    report = publish(find_exports(spark, data_dir, prefix="published_")).report
    return report.select(
        "table_name", "column_name", "check_name", "failures", "passed"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail the declared not-null checks, once per null column."""
    not_null_checks = [
        check
        for check in checks.load_bundled_suite("published")
        if check.name == "not_null"
    ]
    failed_rows = (
        checks.flag_failed_rows(
            table, [check for check in not_null_checks if check.table == name]
        )
        for name, table in read_published(spark, data_dir)._asdict().items()
    )
    return stack_tables(Tables(*failed_rows)).select(
        "table_name", "column_name", "idg", "label", "amount"
    )


def check_unique_idg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ids that occur more than once, distinguishing exact duplicates from id collisions."""
    return profile.find_duplicate_values(
        read_table(spark, data_dir, "published_mutations"), "idg"
    )


def check_minimum_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the land-use rows with a surface area below one square metre."""
    return checks.at_least("surface", 1.0).offenders(
        read_table(spark, data_dir, "published_classes"), {}
    )


def check_postcode_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose postcode is not five characters long."""
    failed_rows = checks.text_length("codepostal", 5).offenders(
        read_table(spark, data_dir, "published_mutations"), {}
    )
    return failed_rows.selectExpr(
        "idg",
        "idmutation",
        "commune",
        "codepostal",
        "length(codepostal) AS actual_length",
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned land-use rows, whose ``idg`` matches no mutations row."""
    published = read_published(spark, data_dir)
    return checks.foreign_key("idg", parent="mutations").offenders(
        published.classes, published._asdict()
    )


def enforce_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null and id range constraint violations, and load the target only if there are none."""
    target = Export(spark, create_scratch_dir(spark, "target"))
    report = load_if_valid(
        read_published(spark, data_dir),
        checks.load_bundled_suite("constraints"),
        target,
    )
    return report.selectExpr(
        "table_name",
        "column_name",
        "check_name AS rule",
        "failures AS violations",
        "load_allowed",
    )


def run_custom_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``source_quality`` suite per department, to locate bad source data."""
    mutations, classes = read_published(spark, data_dir)
    suite = checks.load_bundled_suite(
        "source_quality", custom_rules={"sold_has_class": _sold_has_class}
    )
    catalog = {
        "mutations": with_columns(mutations, department=department()),
        "classes": classes,
    }
    report = checks.run_checks(catalog, suite, by=["department"])
    return report.select(
        "department", "check_name", "rows_checked", "failures", "passed"
    )


def profile_published_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every published column: nulls, distinct values, most frequent values and string lengths."""
    return union_all(
        profile.profile_columns(repartition_if_small(table)).selectExpr(
            f"{text(name)} AS table_name", "*"
        )
        for name, table in read_published(spark, data_dir)._asdict().items()
    )


def conflicting_sale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose parcel rows have conflicting values for a sale-level attribute."""
    return profile.find_conflicting_attributes(
        read_table(spark, data_dir, "published_mutations")
    )


def _sold_has_class(column: str) -> checks.Rule:
    """Build a custom rule that requires every sold parcel to have at least one land-use row."""
    has_class = checks.foreign_key(column, parent="classes")
    return checks.TableRule(
        lambda table, catalog: has_class.offenders(table.filter("vendu"), catalog)
    )
