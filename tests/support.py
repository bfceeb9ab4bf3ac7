"""Helpers for building small test inputs and comparing results."""

import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.schemas import DATASET_SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(DATASET_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame. ``schema`` is either a dataset table name or a DDL string."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(df, expected):
    """Assert that the DataFrame equals the expected tuples or dicts, ignoring row order and float rounding."""
    actual_rows = _sort_rows([tuple(row.values()) for row in collect_rows(df)])
    columns = df.columns
    expected_rows = _sort_rows(
        [
            tuple(row[name] for name in columns) if isinstance(row, dict) else row
            for row in expected
        ]
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows):
    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return "NaN" if value != value else value

    def sort_key(value):
        return (
            (0, value) if isinstance(value, int | float | Decimal) else (1, repr(value))
        )

    return sorted(
        (tuple(map(normalize, row)) for row in rows),
        key=lambda row: tuple(map(sort_key, row)),
    )


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def column(df, name):
    """Return the values of a column as a sorted list."""
    return sorted(row[name] for row in collect_rows(df.select(name)))


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
