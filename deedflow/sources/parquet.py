"""Inspect the footers of listed Parquet files from any writer, and read their rows into one declared schema.

Files are grouped by *layout*, the names and types of their columns. Each group is read with its stored types and
converted by checked casts, and the groups are unioned by name. Only the distinct layouts are collected to the driver.
"""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.functions.sql import with_columns, aliased_columns, text
from deedflow.operators.convert import convert_to_schema
from deedflow.scaling.joins import union_all
from deedflow.sources.listing import deal, flat_map_entries, open_file

_FOOTER_SCHEMA = "row_count bigint, row_groups int, columns array<struct<name: string, type: string>>"
# Spark has no unsigned integers, so widen each to a type that holds its full range.
_UNSIGNED_TO_SPARK_TYPE = {
    pa.uint8(): "smallint",
    pa.uint16(): "int",
    pa.uint32(): "bigint",
    pa.uint64(): "decimal(20,0)",
}
_PIECE_BYTES = 128 << 20
_BATCH_ROWS = 10_000


def inspect_files(files: DataFrame, thorough: bool = False) -> DataFrame:
    """Add each listed file's ``row_count``, ``row_groups`` and ``columns``; all are null if it is not valid Parquet.

    Only the footer is read, unless ``thorough`` is set, which also decodes every page. A file that cannot be opened
    raises an error instead of being marked invalid, so that Spark retries the task.
    """

    def inspect_file(entry: dict) -> Iterator[dict]:
        with open_file(entry["location"]) as stream:
            try:
                footer = _read_footer(
                    pq.ParquetFile(stream, page_checksum_verification=True), thorough
                )
            except (pa.ArrowInvalid, OSError) as error:
                if getattr(error, "errno", None):
                    raise
                footer = dict.fromkeys(("row_count", "row_groups", "columns"))
        yield {name: [value] for name, value in (entry | footer).items()}

    return flat_map_entries(
        files,
        inspect_file,
        StructType([*files.schema, *StructType.fromDDL(_FOOTER_SCHEMA)]),
    )


def with_layouts(files: DataFrame, schema: str) -> DataFrame:
    """Add ``sources``, the columns of each inspected file that map to ``schema``, and their ``layout`` as DDL.

    Columns are matched by name, or by position if a file has the expected column count but lacks an expected name.
    """
    target_names = "array({})".format(
        ", ".join(map(text, StructType.fromDDL(schema).names))
    )
    by_position = f"size(columns) = size({target_names}) AND size(array_except({target_names}, columns.name)) > 0"
    target_name = f"if({by_position}, {target_names}[place], column.name)"
    mappings = f"transform(columns, (column, place) -> struct({target_name} AS target, column.name, column.type))"
    mapped_df = with_columns(
        files,
        used=f"sort_array(filter({mappings}, column -> array_contains({target_names}, column.target)))",
    )
    layout = "array_join(transform(used, column -> concat(column.target, ' ', column.type)), ', ')"
    return with_columns(mapped_df, sources="used.name", layout=layout).drop("used")


def read_files(files: DataFrame, schema: str) -> DataFrame:
    """Read inspected, valid files into ``schema`` using ``convert_to_schema``, adding each row's ``file_path``.

    Large files are split by row group across several tasks.
    """
    split_count = f"least(row_groups, ceil(size / {_PIECE_BYTES}))"
    files = with_columns(
        with_layouts(files.where("row_count > 0"), schema), pieces=split_count
    )
    layout_stats = (
        files.groupBy("layout")
        .agg(*aliased_columns(entries="sum(pieces)", bytes="sum(size)"))
        .collect()
    )
    splits = files.selectExpr(
        "layout",
        "location",
        "file_path",
        "sources",
        "pieces",
        "explode(sequence(0, pieces - 1)) AS piece",
    )
    layout_dfs = [
        _read_files_with_layout(
            deal(splits.where(f"layout = {text(stats['layout'])}"), stats.asDict()),
            stats["layout"],
        )
        for stats in layout_stats
    ]
    empty_df = files.select("file_path").where("false")
    return union_all(
        convert_to_schema(df, schema, keep=["file_path"])
        for df in layout_dfs or [empty_df]
    )


def _read_files_with_layout(pieces: DataFrame, layout: str) -> DataFrame:
    schema = ", ".join(filter(None, ["file_path string", layout]))
    _, *target_fields = (
        (field.name, field.type)
        for field in to_arrow_schema(StructType.fromDDL(schema))
    )

    def read_split(split: dict) -> Iterator[dict]:
        with open_file(split["location"]) as stream:
            try:
                file = pq.ParquetFile(stream)
                row_groups = range(split["piece"], file.num_row_groups, split["pieces"])
                for batch in file.iter_batches(
                    _BATCH_ROWS, row_groups, split["sources"], use_threads=False
                ):
                    columns = zip(target_fields, map(batch.column, split["sources"]))
                    values = {
                        name: col if col.type == dtype else col.cast(dtype)
                        for (name, dtype), col in columns
                    }
                    yield {
                        "file_path": pa.repeat(split["file_path"], len(batch)),
                        **values,
                    }
            except (pa.ArrowException, OSError) as error:
                raise OSError(
                    f"{split['file_path']} cannot be read: {error}"
                ) from error

    return flat_map_entries(pieces.drop("layout"), read_split, schema)


def _read_footer(file: pq.ParquetFile, thorough: bool) -> dict:
    row_count = file.metadata.num_rows
    if thorough and row_count != sum(
        map(len, file.iter_batches(_BATCH_ROWS, use_threads=False))
    ):
        raise pa.ArrowInvalid("The pages hold fewer rows than the footer says")
    columns = [
        {"name": field.name, "type": _to_spark_type(field.type)}
        for field in file.schema_arrow
    ]
    return {
        "row_count": row_count,
        "row_groups": file.num_row_groups,
        "columns": columns,
    }


@cache
def _to_spark_type(kind: pa.DataType) -> str:
    """Return the Spark type that represents an Arrow type losslessly, falling back to string."""
    try:
        return (
            "string"
            if pa.types.is_null(kind)
            else _UNSIGNED_TO_SPARK_TYPE.get(kind)
            or from_arrow_type(kind).simpleString()
        )
    except PySparkTypeError:
        return "string"
