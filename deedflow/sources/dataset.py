"""Readers for a data directory: the tables in ``schemas.DATASET_SCHEMAS``, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.scaling.joins import repartition_if_small
from deedflow.schemas import DATASET_SCHEMAS, Tables


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it by its unique first column if it is small."""
    df = read_table(spark, data_dir, table_name)
    return repartition_if_small(df, df.columns[0])


def read_staged(spark: SparkSession, data_dir: str) -> Tables:
    """Read the staged tables of all loads, including their ``folder``, ``shard`` and ``staged_at`` columns."""
    return Tables(
        *(read_table(spark, data_dir, f"staged_{name}") for name in Tables._fields)
    )


def read_published(spark: SparkSession, data_dir: str) -> Tables:
    """Read the published tables."""
    return Tables(
        *(read_table(spark, data_dir, f"published_{name}") for name in Tables._fields)
    )
