"""Export the curated tables as plain Parquet at two fixed paths, overwritten in full or by year partition.

Each write is first committed to a new revision. Its tables, or only the affected year partitions of the mutations,
are then swapped with the live ones::

    root/mutations.parquet/sale_year=2024/    root/classes.parquet/    root/rev-000002/quarantined_classes/

A job that fails before the commit changes nothing. If it fails after the commit, the next write or ``settle`` completes
the swap, and ``read`` returns the committed tables in the meantime. External readers should not run during a write.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.functions.sql import with_columns, aliased_columns, text
from deedflow.schemas import CURATED_SCHEMAS, Tables
from deedflow.sources.folders import Folder
from deedflow.sources.revisions import Revision, RevisionStore

YEAR_COLUMN = "sale_year"

# The label for revisions that partition mutations by year, and the table holding a revision's replacement partitions.
_BY_YEAR = "by-year"
_YEARS = "years"
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Export:
    """One Parquet output per curated table, at ``mutations.parquet`` and ``classes.parquet`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, extra_columns: str = ""):
        """``extra_columns`` is the DDL for columns that both tables have in addition to the curated schemas."""
        self.revisions = RevisionStore(spark, root)
        extra_ddl = f", {extra_columns}" if extra_columns else ""
        self._schemas = {
            name: schema + extra_ddl for name, schema in CURATED_SCHEMAS.items()
        }

    def location(self, table_name: str) -> Folder:
        """Return the fixed output directory of ``mutations`` or ``classes``."""
        return self.revisions.root.child(f"{table_name}.parquet")

    def is_by_year(self) -> bool:
        """Return whether the mutations are partitioned by ``sale_year``, which enables partition pruning on it."""
        return self.revisions.has(_BY_YEAR)

    def overwrite(
        self,
        tables: Tables,
        by_year: bool | None = None,
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite both tables. The new data may be derived from the export itself.

        The partitioning is preserved unless ``by_year`` is given. ``logs`` are side tables, such as a quarantine,
        committed together with both tables. Raises ``TypeError`` if a declared column is missing or has the wrong type.
        The previous version is deleted if this run wrote all of it, and is otherwise listed by ``obsolete``.
        """
        self._prepare(tables)
        by_year = self.is_by_year() if by_year is None else by_year
        outputs = {**tables._asdict(), **(logs or {})}
        with self.revisions.begin(
            full=True, label=_BY_YEAR * by_year
        ) as revision, revision.folder.creating():
            if by_year:
                _write_by_year(revision, outputs, "mutations", years=())
            else:
                revision.write_all(outputs)
        self.settle()

    def replace_years(
        self,
        tables: Tables,
        years: Collection[int | None],
        logs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Like ``overwrite``, for tables whose mutations differ from the current export only in ``years``.

        ``None`` selects rows with a null date. If the export is partitioned by year, all other partitions are left
        untouched, unless the ID columns change integer width. Classes have no date and are always rewritten.
        Replaced partitions are kept and listed by ``obsolete``.
        """
        self._prepare(tables)
        if not self.is_by_year() or self._changes_types(tables.mutations):
            return self.overwrite(tables, logs=logs)
        outputs = {"classes": tables.classes, **(logs or {})}
        with self.revisions.begin(full=True, label=_BY_YEAR) as revision:
            if years:
                _write_by_year(
                    revision,
                    outputs
                    | {_YEARS: tables.mutations.filter(_build_year_filter(years))},
                    _YEARS,
                    years,
                )
            else:
                revision.write_all(outputs)
        self.settle()

    def settle(self) -> None:
        """Move the latest committed data to the output paths, and the data it replaces to the previous revision."""
        pending_tables = {
            name: path for name in Tables._fields for path in self.revisions.paths(name)
        }
        pending_years = self._waiting_years()
        if not pending_tables and not pending_years:
            return
        previous_dir = self.revisions.folder(self.revisions.previous())
        mutations_dir = self.location("mutations")
        for name, partition_dir in pending_years.items():
            if mutations_dir.child(name).exists():
                previous_dir.child("mutations").move_in(mutations_dir.child(name), name)
            mutations_dir.move_in(partition_dir, name)
        for name, path in pending_tables.items():
            if self.location(name).exists():
                previous_dir.move_in(self.location(name), name)
            self.revisions.root.move_in(
                Folder(self.revisions.spark, path), f"{name}.parquet"
            )
        previous_dir.remove_if_own()

    def read(self) -> Tables:
        """Read both tables with their declared schemas. They are valid until the next write and empty before the first.

        Mutations that are partitioned by year also include ``sale_year``.
        """

        def read_table(name: str) -> DataFrame:
            is_partitioned = name == "mutations" and self.is_by_year()
            schema = self._schemas[name] + f", {YEAR_COLUMN} int" * is_partitioned
            if self.revisions.paths(name) or not self.revisions.current():
                return self.revisions.read(name, schema)
            live_df = self.revisions.spark.read.schema(schema).parquet(
                self.location(name).path
            )
            if not (is_partitioned and (pending_years := self._waiting_years())):
                return live_df
            partition_expr = f"concat('{YEAR_COLUMN}=', coalesce(string({YEAR_COLUMN}), '{_NULL_YEAR_PARTITION}'))"
            unchanged_df = live_df.filter(
                f"{partition_expr} NOT IN ({', '.join(map(text, pending_years))})"
            )
            return unchanged_df.union(self.revisions.read(_YEARS, schema))

        return Tables(*map(read_table, Tables._fields))

    def year_versions(self) -> DataFrame:
        """Return ``(sale_year, version)``, where the version is a fingerprint of the files holding that year's rows."""
        file_hashes_df = self.read().mutations.selectExpr(
            f"{YEAR_COLUMN if self.is_by_year() else 'year(datemut)'} AS {YEAR_COLUMN}",
            "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file",
        )
        return (
            file_hashes_df.distinct()
            .groupBy(YEAR_COLUMN)
            .agg(*aliased_columns(version="bit_xor(file)"))
        )

    def obsolete(self) -> list[str]:
        """List the directories of aborted writes and of replaced exports from earlier runs, which no reader needs."""
        return self.revisions.obsolete()

    def log(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a side table from the latest write."""
        return self.revisions.read(name, schema)

    def _prepare(self, tables: Tables) -> None:
        for name, df in tables._asdict().items():
            _require_schema(name, df, self._schemas[name])
            if self.location(name).exists() and not self.revisions.current():
                raise FileExistsError(
                    f"{self.location(name).path} was not written by an export"
                )
        self.settle()

    def _changes_types(self, mutations: DataFrame) -> bool:
        stored_types = dict(
            self.revisions.spark.read.parquet(self.location("mutations").path).dtypes
        )
        return any(
            stored_types.get(name, dtype) != dtype
            for name, dtype in mutations.drop(YEAR_COLUMN).dtypes
        )

    def _waiting_years(self) -> dict[str, Folder]:
        """Return the committed year partitions not yet moved to the output path, keyed by directory name."""
        table_dirs = (
            Folder(self.revisions.spark, path) for path in self.revisions.paths(_YEARS)
        )
        return {
            name: table_dir.child(name)
            for table_dir in table_dirs
            for name in table_dir.names(f"{YEAR_COLUMN}=*")
        }


def _write_by_year(
    revision: Revision,
    outputs: Mapping[str, DataFrame],
    table_name: str,
    years: Collection[int | None],
) -> None:
    """Write all ``outputs``, partitioning ``table_name`` by year.

    Each of ``years`` gets a partition even if it has no rows, so that the old one is replaced. At least one file is
    always written, so that a plain Parquet reader can infer the schema.
    """
    df = outputs[table_name].drop(YEAR_COLUMN)
    table_dir = revision.folder.child(table_name)
    revision.write_all(
        {**outputs, table_name: with_columns(df, **{YEAR_COLUMN: "year(datemut)"})},
        {table_name: [YEAR_COLUMN]},
    )
    written_partitions = table_dir.names(f"{YEAR_COLUMN}=*")
    for year in years or ([] if written_partitions else [None]):
        if (
            partition := f"{YEAR_COLUMN}={_NULL_YEAR_PARTITION if year is None else year}"
        ) not in written_partitions:
            revision.write(f"{table_name}/{partition}", df.limit(0))


def _build_year_filter(years: Collection[int | None]) -> str:
    """Build a filter for ``years`` as date ranges, so that predicate pushdown can skip other years' row groups."""
    format_date_range = (
        "datemut BETWEEN make_date({0}, 1, 1) AND make_date({0}, 12, 31)".format
    )
    return " OR ".join(
        "datemut IS NULL" if year is None else format_date_range(year) for year in years
    )


def _require_schema(table_name: str, df: DataFrame, schema: str) -> None:
    """Raise ``TypeError`` unless ``df`` can be read back with ``schema``. IDs declared as bigint may be int."""
    actual_types = dict(df.dtypes)
    for field in StructType.fromDDL(schema):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        if actual != expected and (actual, expected) != ("int", "bigint"):
            raise TypeError(
                f"{table_name}.{field.name} must be {expected}, but is {actual}"
            )
