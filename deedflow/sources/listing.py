"""Folder listings as DataFrames, computed on the executors one level at a time.

Spark's built-in listing walks entire trees on the driver, and skips empty files and names that start with ``_`` or a
dot. Those are exactly the files that matter after a crash. Here every entry is a row, so files are selected with
filters and joins, and opened by the task that processes their row. Executors use Arrow file systems (a shared mount,
HDFS, S3, Google Cloud Storage or Azure) with the credentials from their own environment.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.functions.sql import aliased_columns, text
from deedflow.scaling.checkpoints import checkpoint_with_metrics
from deedflow.scaling.workers import ship_package
from deedflow.sources.folders import Folder

# location is the full URI, file_path is relative to the listing's root folder, and file_name is the base name.
LISTING_SCHEMA = "location string, file_path string, file_name string, is_folder boolean, size bigint"

_URI_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 256 << 10
_BATCH_BYTES = 4 << 20
_BATCH_MAX_CHUNKS = 1000


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's direct files and subfolders as ``LISTING_SCHEMA`` rows, including hidden and empty ones."""
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"{folder} does not exist")
    root_df = spark.range(1, numPartitions=1).select(
        *aliased_columns(location=text(root.qualified()), file_path="string(NULL)")
    )
    return flat_map_entries(root_df, _entries, LISTING_SCHEMA)


def list_subfolders(listing: DataFrame) -> DataFrame:
    """List the direct children of every folder in ``listing``. Each folder is listed once, by a single task."""
    folders, metrics = materialize_listing(listing.where("is_folder"))
    return flat_map_entries(deal(folders, metrics), _entries, LISTING_SCHEMA)


def read_contents(files: DataFrame) -> DataFrame:
    """Return ``(file_name, content)`` with the raw bytes of each listed file, regardless of its extension."""

    def read_content(entry: dict) -> Iterator[dict]:
        with open_file(entry["location"]) as stream:
            yield {"file_name": [entry["file_name"]], "content": [stream.read()]}

    return flat_map_entries(files, read_content, "file_name string, content binary")


def materialize_listing(
    entries: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a listing so every use sees the same files, and compute ``entries``, ``bytes`` and extra metrics."""
    return checkpoint_with_metrics(
        entries, entries="count(*)", bytes="coalesce(sum(size), 0)", **aggregates
    )


def deal(entries: DataFrame, metrics: dict) -> DataFrame:
    """Repartition entries across all cores, adding partitions if a task would have too much to open or read."""
    cores = entries.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        (metrics["bytes"] + metrics["entries"] * _FILE_OPEN_COST_BYTES) / _TASK_BYTES
    )
    return entries.repartition(
        max(1, min(metrics["entries"], max(cores, min_partitions)))
    )


def flat_map_entries(
    entries: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Flat-map entries with ``func``, which yields dicts of columns. Each task buffers a few megabytes of output."""
    ship_package(entries.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for columns in (
            columns
            for batch in batches
            for entry in batch.to_pylist()
            for columns in func(entry)
        ):
            chunks.append(pa.record_batch(columns, schema=arrow_schema))
            buffered_bytes += chunks[-1].get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES or len(chunks) >= _BATCH_MAX_CHUNKS:
                yield pa.concat_batches(chunks)
                chunks, buffered_bytes = [], 0
        if chunks:
            yield pa.concat_batches(chunks)

    return entries.mapInArrow(map_batches, schema)


def open_file(location: str) -> pa.NativeFile:
    """Open a listed file for random-access reading."""
    filesystem, path = locate(location)
    return filesystem.open_input_file(path)


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a full URI to its file system and the path within it. The URI must not be URL-encoded."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
    filesystem, root = _get_file_system(_ARROW_SCHEMES.get(scheme, scheme), authority)
    return filesystem, root.rstrip("/") + path


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def _entries(folder: dict) -> Iterator[dict]:
    filesystem, path = locate(folder["location"])
    file_infos = filesystem.get_file_info(fs.FileSelector(path))
    file_infos = [
        entry
        for entry in file_infos
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    ]
    prefix = "" if folder["file_path"] is None else f"{folder['file_path']}/"
    yield {
        "location": [f"{folder['location']}/{entry.base_name}" for entry in file_infos],
        "file_path": [prefix + entry.base_name for entry in file_infos],
        "file_name": [entry.base_name for entry in file_infos],
        "is_folder": [not entry.is_file for entry in file_infos],
        "size": [entry.size for entry in file_infos],
    }
