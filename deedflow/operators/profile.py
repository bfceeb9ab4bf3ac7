"""Data profiling: column statistics, id collisions and inconsistent sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedflow.functions.sql import (
    array,
    with_columns,
    aliased_columns,
    named_struct,
    text,
)
from deedflow.operators.checks import unique
from deedflow.scaling.joins import join_skewed, materialize_lookup

# Sale-level columns that are denormalized onto every parcel row.
SALE_ATTRIBUTES = ("vefa", "typologie", "datemut", "nature")


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with exact null, distinct and most-frequent-value counts, and string lengths.

    Values of all columns are counted in one scan, so a skewed value is partially aggregated before the shuffle.
    """
    values_expr = array(f"string(`{name}`)" for name in table.columns)
    unpivoted = table.selectExpr(f"posexplode({values_expr}) AS (place, value)")
    frequencies = unpivoted.groupBy("place", "value").agg(
        *aliased_columns(uses="count(*)")
    )
    # Add a zero-count row per column so that the columns of an empty table still appear in the profile.
    placeholders = table.sparkSession.range(
        len(table.columns), numPartitions=1
    ).selectExpr("int(id) AS place", "string(NULL) AS value", "0L AS uses")
    value_stats = with_columns(
        frequencies.unionByName(placeholders),
        column_name=f"{array(map(text, table.columns))}[place]",
        width=f"if({array(dtype == 'string' for _, dtype in table.dtypes)}[place], length(value), NULL)",
    )
    return value_stats.groupBy("column_name").agg(
        *aliased_columns(
            row_count="sum(uses)",
            null_count="sum(if(value IS NULL, uses, 0))",
            distinct_count="count(value)",
            top_count="max(if(value IS NULL, 0, uses))",
            min_length="min(width)",
            max_length="max(width)",
        )
    )


def find_duplicate_values(table: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values, with their ``occurrences`` and number of distinct rows (``versions``).

    One version means exact duplicates; more means a key collision. Only rows with a duplicated value are compared.
    """
    duplicate_values = materialize_lookup(
        unique(column).offenders(table, {}).select(column)
    )
    versions = (
        join_skewed(table, duplicate_values, [column], "left_semi")
        .groupBy(*table.columns)
        .agg(*aliased_columns(copies="count(*)"))
    )
    return versions.groupBy(column).agg(
        *aliased_columns(occurrences="sum(copies)", versions="count(*)")
    )


def find_conflicting_attributes(
    mutations: DataFrame, attributes: Sequence[str] = SALE_ATTRIBUTES
) -> DataFrame:
    """Return one row per sale and attribute with conflicting values. Nulls are ignored.

    ``majority_value`` is the most frequent value as a string, with ties resolved to the smallest.
    """
    variants = (
        mutations.filter("idmutation IS NOT NULL")
        .groupBy("idmutation", *attributes)
        .agg(*aliased_columns(uses="count(*)"))
    )
    multi_variant_sales = (
        variants.groupBy("idmutation").count().filter("count > 1").select("idmutation")
    )
    attributes_expr = array(
        named_struct(column_name=text(name), value=f"string({name})")
        for name in attributes
    )
    return (
        join_skewed(variants, multi_variant_sales, ["idmutation"], "left_semi")
        .selectExpr("idmutation", "uses", f"inline({attributes_expr})")
        .filter("value IS NOT NULL")
        .groupBy("idmutation", "column_name", "value")
        .agg(*aliased_columns(uses="sum(uses)"))
        .groupBy("idmutation", "column_name")
        .agg(
            *aliased_columns(
                distinct_values="count(*)",
                majority_value="min(struct(-uses, value)).value",
                dissenting_rows="sum(uses) - max(uses)",
            )
        )
        .filter("distinct_values > 1")
    )
