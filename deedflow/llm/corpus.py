"""Helpers for reading the tables in a corpus directory and joining results back to their input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sanitized text used by every operator: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"
# 128-bit content hash. It is a safe join key even with null or duplicate ids, and allows early deduplication.
TEXT_KEY = "substring(unhex(sha2(coalesce(text, ''), 256)), 1, 16)"

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for Spark to split across all cores; return larger ones unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(num_cores) if size_bytes < num_cores * _MIN_SPLIT_BYTES else df
    )


def alias_passthrough_columns(docs_df: DataFrame) -> list[Column]:
    """Alias all columns to positional names so they cannot collide with intermediate columns."""
    return [
        F.col("`{}`".format(name.replace("`", "``"))).alias(
            passthrough_alias(docs_df, name)
        )
        for name in docs_df.columns
    ]


def passthrough_alias(docs_df: DataFrame, name: str) -> str:
    """Return the alias that ``alias_passthrough_columns`` assigns to a column."""
    return f"given_{docs_df.columns.index(name)}"


def restore_passthrough_columns(aliased_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Select only the passthrough columns and restore their original names."""
    return aliased_df.select(
        *(passthrough_alias(docs_df, name) for name in docs_df.columns)
    ).toDF(*docs_df.columns)
