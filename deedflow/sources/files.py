"""Readers for folders of standalone files: boundary files, per-region Parquet pairs and exported Parquet files.

Files are discovered through ``listing``, so none is skipped because of its name or size, and listing is not recursive.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from deedflow.functions.sql import with_columns, first_matching_label, text
from deedflow.operators.convert import convert_to_schema, fail_on_lossy_conversion
from deedflow.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from deedflow.scaling.joins import join_skewed, union_all
from deedflow.schemas import (
    CLASS_COLUMNS,
    MUTATION_COLUMNS,
    STAGED_CLASSES_SCHEMA,
    STAGED_MUTATIONS_SCHEMA,
    Tables,
)
from deedflow.sources.folders import Folder
from deedflow.sources.listing import (
    deal,
    list_folder,
    list_subfolders,
    materialize_listing,
    read_contents,
)
from deedflow.sources.parquet import inspect_files, read_files, with_layouts

# Spark reports file names URL-encoded, but leaves plus signs unescaped.
_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
# These files come from other tools, so on a local disk an adjacent .crc file may not be a valid Hadoop checksum.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_FOLDER = "substring_index(file_path, '/', 1)"
_SHOULD_OPEN = "verdict IN ('load', 'twin', 'missing_twin')"


class RefusedFilesError(Exception):
    """Raised when a folder cannot be loaded because a file is corrupt or its paired file is missing."""


class TableFiles(NamedTuple):
    """The inspected files of one table. If they share a schema, ``pattern`` may hold a glob for Spark's native reader."""

    files: DataFrame
    is_uniform: bool
    pattern: str | None


class ShardFiles(NamedTuple):
    """The data and validation results read from staging folders.

    ``tables`` holds the rows of the valid folders, each with its ``file_path``. ``files`` reports on every file: its
    ``verdict`` from ``pair_files``, a ``folder_loads`` flag and, if it was opened, a ``condition``, which is
    ``zero_bytes``, ``unreadable``, ``wrong_columns``, or ``sound`` with a ``row_count``. ``faults`` lists, as
    ``(folder, file_path, fault)``, each corrupt file with its condition and each missing classes file as
    ``missing_twin``.
    """

    tables: Tables
    files: DataFrame
    faults: DataFrame


def read_boundary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, content)`` for every file directly in a folder, except Hadoop checksum files."""
    listing = list_folder(spark, folder)
    files, metrics = materialize_listing(
        listing.filter("NOT is_folder AND NOT file_name RLIKE '^[.].*[.]crc$'")
    )
    if not metrics["entries"]:
        raise FileNotFoundError(f"{folder} holds no boundary files")
    return with_columns(read_contents(deal(files, metrics)), content="string(content)")


def find_table_files(
    spark: SparkSession, folder: str, table: str, include_folders: bool = False
) -> TableFiles:
    """Find and inspect the ``TABLE*.parquet`` files directly in a folder.

    Matching is case-sensitive, and a corrupt file raises ``RefusedFilesError``. ``include_folders`` also includes the
    files inside folders with a matching name, which is how Spark writes Parquet output.
    """
    is_parquet = "endswith(file_name, '.parquet')"
    matching = list_folder(spark, folder).filter(
        f"startswith(file_name, {text(table)}) AND {is_parquet}"
    )
    # Spark's reader would descend into a folder that matches the pattern, and cannot open a name containing a colon.
    entries, metrics = materialize_listing(
        matching, folders="count_if(is_folder)", colons="count_if(file_name LIKE '%:%')"
    )
    is_glob_safe = not (metrics["folders"] or metrics["colons"])
    files = entries.filter("NOT is_folder")
    if include_folders and metrics["folders"]:
        files, metrics = materialize_listing(
            files.union(list_subfolders(entries).filter("NOT file_name RLIKE '^[._]'"))
        )
        if nested_folder := files.filter("is_folder").first():
            raise RefusedFilesError(
                f"{nested_folder['file_path']} in {folder} is a partition; publish that output by itself"
            )
    files, inspection = checkpoint_with_metrics(
        inspect_files(deal(files, metrics)),
        files="count(*)",
        damaged="min(if(columns IS NULL, file_path, NULL))",
        is_uniform="min(columns) = max(columns)",
    )
    if not inspection["files"]:
        raise FileNotFoundError(f"{folder} holds no {table}*.parquet")
    if inspection["damaged"]:
        raise RefusedFilesError(
            f"{inspection['damaged']} in {folder} is not complete Parquet"
        )
    pattern = f"{Folder(spark, folder).as_glob()}/{table}*.parquet"
    return TableFiles(
        files,
        inspection["is_uniform"],
        pattern if is_glob_safe and inspection["is_uniform"] else None,
    )


def convert_table_files(table_files: TableFiles, schema: str) -> DataFrame:
    """Read a table's files, whatever their column types, through ``convert_to_schema`` and add ``file_name``.

    Files that share a schema use Spark's native reader, which allows predicate pushdown and column pruning.
    """
    if not table_files.pattern:
        return read_files(table_files.files, schema).withColumnRenamed(
            "file_path", "file_name"
        )
    source_names, layout = (
        with_layouts(table_files.files.limit(1), schema)
        .select("sources", "layout")
        .first()
    )
    fields = StructType.fromDDL(layout).fields if layout else []
    file_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(source_names, fields)]
    )
    df = table_files.files.sparkSession.read.load(
        table_files.pattern, "parquet", file_schema, **_NO_CHECKSUM_FILES
    )
    renamed = with_columns(df, file_name=_FILE_NAME).toDF(
        *(field.name for field in fields), "file_name"
    )
    return convert_to_schema(renamed, schema, keep=["file_name"])


def read_table_files(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: str,
    include_folders: bool = False,
) -> DataFrame:
    """Read the files from ``find_table_files`` as one table of ``schema`` plus ``file_name``, keeping duplicates.

    Column types may differ between files. Reading a value that cannot be converted losslessly raises an error that
    names its file.
    """
    converted = convert_table_files(
        find_table_files(spark, folder, table, include_folders), schema
    )
    return fail_on_lossy_conversion(converted, "file_name").drop("conversion", "stored")


def pair_files(listing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Classify each ``FOLDER/NAME`` in ``file_path`` by whether it belongs to a loadable pair.

    A ``mutations*.parquet`` is ``load`` if its matching classes file (``twin_path``) is listed, otherwise
    ``missing_twin``. A ``classes*.parquet`` is ``twin`` or ``unpaired``. All other files are ``ignored``.
    """
    parts = "split(file_path, '/')"
    files = with_columns(
        listing.select("file_path", *keep),
        name=f"if(size({parts}) = 2 AND endswith(file_path, '.parquet'), get({parts}, 1), NULL)",
    )
    classes_path = (
        f"concat(get({parts}, 0), '/', replace(name, 'mutations', 'classes'))"
    )
    files = with_columns(
        files, twin_path=f"if(startswith(name, 'mutations'), {classes_path}, NULL)"
    )
    window = "OVER (PARTITION BY coalesce(twin_path, file_path))"
    files = with_columns(
        files,
        paired=f"bool_or(twin_path IS NULL) {window} AND bool_or(twin_path IS NOT NULL) {window}",
    )
    verdict = first_matching_label(
        {
            "load": "paired AND twin_path IS NOT NULL",
            "missing_twin": "twin_path IS NOT NULL",
            "twin": "paired",
            "unpaired": "startswith(name, 'classes')",
        },
        otherwise="ignored",
    )
    return files.selectExpr("file_path", f"{verdict} AS verdict", "twin_path", *keep)


def read_shard_folders(
    spark: SparkSession, root: str, thorough: bool = False
) -> ShardFiles:
    """Read every staging folder under ``root``, each a set of ``mutations_SHARD`` and ``classes_SHARD`` Parquet files.

    A folder with a corrupt file or a missing classes file is skipped without affecting the others. Unpaired classes
    files, other files and subfolders are not opened. Validation reads only the footers, or every page if ``thorough``.
    Column types may differ between files. Reading a value that cannot be converted losslessly, such as an id above
    2^63-1, raises an error that names its file.
    """
    return _read_pairs(list_subfolders(list_folder(spark, root)), thorough)


def read_shard_pairs(spark: SparkSession, folder: str) -> Tables:
    """Read one staging folder as staged tables with a ``shard`` column.

    Raises ``RefusedFilesError`` if a file is corrupt or missing.
    """
    shard_files = _read_pairs(
        with_columns(list_folder(spark, folder), file_path="concat('/', file_path)"),
        thorough=False,
    )
    if shard_files.files.filter(_SHOULD_OPEN).isEmpty():
        raise FileNotFoundError(f"{folder} holds no mutations*.parquet")
    fault_count, example = shard_files.faults.selectExpr(
        "count(*)", "min(concat(substr(file_path, 2), ': ', fault))"
    ).first()
    if fault_count:
        raise RefusedFilesError(
            f"{fault_count} file(s) in {folder} are damaged or absent, such as {example}"
        )
    return add_shard_columns(shard_files.tables).map(lambda table: table.drop("folder"))


def add_shard_columns(tables: Tables) -> Tables:
    """Replace ``file_path`` with ``folder`` and ``shard`` columns in tables read from staging folders."""
    shard = "regexp_extract(replace(file_path, 'mutations', 'classes'), '/classes_?(.*)[.]parquet$', 1)"
    return tables.map(
        lambda table: with_columns(table, folder=_FOLDER, shard=shard).drop("file_path")
    )


def _read_pairs(listing: DataFrame, thorough: bool) -> ShardFiles:
    """Pair and validate the files, then read the valid folders. Pairing uses the listing, as a file may have no rows."""
    paired, metrics = materialize_listing(
        pair_files(listing.filter("NOT is_folder"), keep=["location", "size"])
    )
    condition = first_matching_label(
        {
            "zero_bytes": "size = 0",
            "unreadable": "columns IS NULL",
            "wrong_columns": f"size(columns) != if(verdict = 'twin', {len(CLASS_COLUMNS)}, {len(MUTATION_COLUMNS)})",
        },
        otherwise="sound",
    )
    inspected = with_columns(
        inspect_files(deal(paired.filter(_SHOULD_OPEN), metrics), thorough),
        condition=condition,
    )
    files = union_all([inspected, paired.filter(f"NOT {_SHOULD_OPEN}")])
    # Inspection uses many partitions. Rebalance so that the repeated passes over its small result do not inherit them.
    files = checkpoint(with_columns(files, folder=_FOLDER).hint("rebalance"))

    corrupt_files = files.filter("condition != 'sound'").selectExpr(
        "folder", "file_path", "condition AS fault"
    )
    faults = corrupt_files.union(
        files.filter("verdict = 'missing_twin'").select(
            "folder", "twin_path", "verdict"
        )
    ).distinct()
    invalid_folders = (
        files.filter("condition != 'sound' OR verdict = 'missing_twin'")
        .select("folder")
        .distinct()
    )
    valid_files = checkpoint(
        join_skewed(
            files.filter(_SHOULD_OPEN), invalid_folders, ["folder"], "left_anti"
        )
    )

    def read_table(verdict: str, schema: str) -> DataFrame:
        converted = read_files(valid_files.filter(f"verdict = '{verdict}'"), schema)
        return fail_on_lossy_conversion(converted, "file_path").drop(
            "conversion", "stored"
        )

    report = join_skewed(
        files, with_columns(invalid_folders, is_refused="true"), ["folder"], "left"
    ).selectExpr(
        "file_path",
        "verdict",
        "condition",
        "if(condition = 'sound', row_count, NULL) AS row_count",
        "is_refused IS NULL AS folder_loads",
    )
    return ShardFiles(
        Tables(
            read_table("load", STAGED_MUTATIONS_SCHEMA),
            read_table("twin", STAGED_CLASSES_SCHEMA),
        ),
        report,
        faults,
    )
