"""Staging layer for flattened sales awaiting curation, with one shard of both tables per region."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deedflow.functions.sql import array, with_columns, aliased_columns
from deedflow.scaling.checkpoints import checkpoint_with_metrics
from deedflow.scaling.joins import broadcast_if_small, join_skewed, union_all
from deedflow.schemas import STAGED_CLASSES_SCHEMA, STAGED_MUTATIONS_SCHEMA, Tables
from deedflow.sources.compaction import (
    Packing,
    TablePart,
    repartition_for_compaction,
    select_parts_to_compact,
)
from deedflow.sources.revisions import RevisionStore

COMPACTION_INTERVAL = 16

Logs = Mapping[str, DataFrame]
LogBuilder = Callable[[Tables], Logs]

_SCHEMAS = {"mutations": STAGED_MUTATIONS_SCHEMA, "classes": STAGED_CLASSES_SCHEMA}
_SHARD_VERSION_KEY = ("shard", "revision")
# A shard version's rows stay in the revision that wrote them until compaction records their location in the
# ``*_in`` columns; 0 means they were dropped.
_MANIFEST_SCHEMA = (
    "shard string, revision int, last_idg bigint, mutations_in int, classes_in int"
)
_VERSION_BYTES = 64
_COMPACTED = "compacted"
# Auto-compaction tolerates some superseded rows, so that a few reloaded shards do not force a large load's rewrite.
_COMPACTION_PACKING = Packing(tolerance=0.25)


class _ShardInventory(NamedTuple):
    """All shard ``versions``, the ``replaced`` ones, and per table the revisions holding live or superseded rows."""

    versions: DataFrame
    replaced: DataFrame
    live: dict[str, list[int]]
    outdated: dict[str, set[int]]

    def present(
        self, df: DataFrame, table_name: str, revision_numbers: Sequence[int]
    ) -> DataFrame:
        """Filter superseded rows out of a table that was read from the given revisions."""
        if self.outdated[table_name].isdisjoint(revision_numbers):
            return df
        return join_skewed(df, self.replaced, _SHARD_VERSION_KEY, "left_anti")


class Stage:
    """Staging tables whose shards can be overwritten individually.

    A shard is the set of rows with the same ``shard`` value. Each write is a revision with a manifest of its
    shards, and a shard is read from the latest revision that wrote it. Both tables of a shard therefore change
    atomically, old classes are removed even if there are no new ones, and other shards' files are never touched.
    Shards share files, because partitioning by region would produce many tiny files and a few huge ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        extra_columns: str = "",
        compact_every: int | None = COMPACTION_INTERVAL,
    ):
        """``extra_columns`` is the DDL for columns that both tables have in addition to the staging schemas.

        Compaction runs automatically after ``compact_every`` writes, so reads do not slow down as reloads accumulate.
        """
        self.revisions = RevisionStore(spark, root)
        self._columns = ", ".join(
            filter(None, ["shard string, revision int", extra_columns])
        )
        self._compact_every = compact_every

    def write(
        self,
        tables: Tables,
        logs: Logs | None = None,
        log_builder: LogBuilder | None = None,
    ) -> int:
        """Upsert the shards that have rows in ``tables.mutations`` and return the revision number.

        ``tables.classes`` must contain classes of those shards only. ``logs`` are side tables, such as rejected
        records, that are committed together with the shards. ``log_builder`` derives more from the written shards.
        """
        manifest = tables.mutations.groupBy("shard").agg(
            *aliased_columns(last_idg="max(idg)")
        )
        with self.revisions.begin() as revision:

            def write_with_revision(dfs: Logs) -> Logs:
                versioned_dfs = {
                    name: with_columns(df, revision=str(revision.number))
                    for name, df in dfs.items()
                }
                return revision.write_all(versioned_dfs)

            written_dfs = write_with_revision(
                {**tables._asdict(), "manifest": manifest, **(logs or {})}
            )
            if log_builder:
                write_with_revision(
                    log_builder(Tables(*map(written_dfs.get, Tables._fields)))
                )
        if (
            self._compact_every
            and len(self.revisions.since(_COMPACTED)) > self._compact_every
        ):
            self.compact(_COMPACTION_PACKING)
        return revision.number

    def read(self) -> Tables:
        """Read the latest version of every shard, including its ``shard`` and the ``revision`` that wrote it.

        Revisions whose shards were all superseded or compacted are not scanned, and rows are filtered only if some
        revision was partially superseded.
        """
        if len(current := self.revisions.current()) <= 1:
            return Tables(*(self._table(name, current) for name in Tables._fields))
        inventory = self._holdings()
        return Tables(
            *(
                inventory.present(self._table(name, live), name, live)
                for name, live in inventory.live.items()
            )
        )

    def compact(self, config: Packing = Packing()) -> int | None:
        """Rewrite the parts chosen by ``select_parts_to_compact`` into fewer, larger files without superseded rows.

        Live rows are unchanged, including their ``revision``. A manifest of all shards is written with the new files,
        so readers can skip earlier manifests. Nothing is visible before the commit, and old files are left in place
        for ``obsolete`` to list. Returns the new revision number, or ``None`` if there was nothing to compact.
        """
        inventory = self._holdings()
        selected_parts = {
            name: select_parts_to_compact(self._parts(name, inventory), config)
            for name in Tables._fields
        }
        if (
            not any(selected_parts.values())
            and len(self.revisions.since(_COMPACTED)) <= 1
        ):
            return None
        with self.revisions.begin(label=_COMPACTED) as revision:
            location_exprs = {}
            for name, parts in selected_parts.items():
                revision_numbers = [part.number for part in parts]
                if parts:
                    # Merge the files' own schemas to preserve columns that were not declared here.
                    stored_df = self.revisions.spark.read.parquet(
                        *self.revisions.paths(name, revision_numbers), mergeSchema=True
                    )
                    live_df = inventory.present(
                        with_columns(stored_df, _place="_metadata.row_index"),
                        name,
                        revision_numbers,
                    )
                    row_count = sum(part.rows - part.superseded for part in parts)
                    compacted_df = repartition_for_compaction(
                        live_df, row_count, ["shard", "idg", "_place"], config
                    ).drop("_place")
                    revision.write(name, compacted_df, file_rows=config.file_rows)
                is_retained = f"array_contains({array(set(inventory.live[name]) - set(revision_numbers), 'int')}, {name}_in)"
                location_exprs[f"{name}_in"] = (
                    f"if({is_retained}, {name}_in, if(replaced, 0, {revision.number}))"
                )
            manifest = with_columns(inventory.versions, **location_exprs).filter(
                "mutations_in > 0 OR classes_in > 0"
            )
            revision.write("manifest", manifest.drop("replaced"))
        return revision.number

    def file_figures(self) -> DataFrame:
        """Return per-table statistics for a full read: file count, stored and superseded rows, and max rows per file."""
        inventory, stats_dfs = self._holdings(), []
        for name in Tables._fields:
            parts = self._parts(name, inventory)
            metrics = {
                "files": sum(part.files for part in parts),
                "stored_rows": sum(part.rows for part in parts),
                "superseded_rows": sum(part.superseded for part in parts),
                "largest_file_rows": max((part.largest for part in parts), default=0),
            }
            columns = aliased_columns(
                table_name=f"'{name}'",
                **{metric: f"{value}L" for metric, value in metrics.items()},
            )
            stats_dfs.append(self.revisions.spark.range(1).select(*columns))
        return union_all(stats_dfs)

    def written_by(self, revision: int) -> Tables:
        """Read the shards written by one revision, including any that have since been superseded."""
        return Tables(*(self._table(name, [revision]) for name in Tables._fields))

    def shards(self) -> DataFrame:
        """Return ``(shard, revision)`` for the latest version of every shard."""
        return (
            self._manifest()
            .groupBy("shard")
            .agg(*aliased_columns(revision="max(revision)"))
        )

    def log(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a side table across all revisions."""
        return self.revisions.read(name, schema)

    def next_idg(self) -> int:
        """Return the next row id after the highest one ever committed, including in superseded shards."""
        return self._manifest().selectExpr("coalesce(max(last_idg) + 1, 0)").first()[0]

    def obsolete(self) -> list[str]:
        """Return the folders no new reader needs: abandoned writes and fully superseded or compacted tables."""
        live = self._holdings().live
        current = self.revisions.current()
        stale = {
            name: [number for number in current if number not in live[name]]
            for name in Tables._fields
        }
        return self.revisions.obsolete() + [
            path for name in stale for path in self.revisions.paths(name, stale[name])
        ]

    def _manifest(self) -> DataFrame:
        return self.revisions.read(
            "manifest", _MANIFEST_SCHEMA, self.revisions.since(_COMPACTED)
        )

    def _holdings(self) -> _ShardInventory:
        table_names = Tables._fields
        shard_window = "OVER (PARTITION BY shard)"
        versions = with_columns(
            self._manifest(),
            replaced=f"revision < max(revision) {shard_window}",
            last_idg=f"max(last_idg) {shard_window}",
            **{f"{name}_in": f"coalesce({name}_in, revision)" for name in table_names},
        )
        versions, metrics = checkpoint_with_metrics(
            versions,
            size=f"coalesce(sum(if(replaced, {_VERSION_BYTES} + coalesce(octet_length(shard), 0), 0)), 0)",
            **{
                f"live_{name}": f"collect_set(if(replaced, NULL, {name}_in))"
                for name in table_names
            },
            **{
                f"outdated_{name}": f"collect_set(if(replaced, {name}_in, NULL))"
                for name in table_names
            },
        )
        return _ShardInventory(
            versions,
            broadcast_if_small(
                versions.filter("replaced").select(*_SHARD_VERSION_KEY, "replaced"),
                metrics["size"],
            ),
            {name: sorted(metrics[f"live_{name}"]) for name in table_names},
            {name: set(metrics[f"outdated_{name}"]) for name in table_names},
        )

    def _parts(self, table_name: str, inventory: _ShardInventory) -> list[TablePart]:
        """Compute file statistics for each live revision of a table. Collects one row per revision to the driver."""
        if not (revision_numbers := inventory.live[table_name]):
            return []
        version_counts = (
            self._table(table_name, revision_numbers)
            .groupBy(*_SHARD_VERSION_KEY, "_metadata.file_path")
            .count()
        )
        file_stats = join_skewed(
            version_counts, inventory.replaced, _SHARD_VERSION_KEY, "left"
        ).groupBy("file_path")
        file_stats = file_stats.agg(
            *aliased_columns(
                rows="sum(count)", superseded="sum(if(replaced, count, 0))"
            )
        )
        part_stats = file_stats.groupBy(
            *aliased_columns(
                number="int(regexp_extract(file_path, '([0-9]+)/[^/]+/[^/]+$'))"
            )
        )
        part_stats = part_stats.agg(
            *aliased_columns(
                rows="sum(rows)", superseded="sum(superseded)", largest="max(rows)"
            )
        )
        stats_by_revision = {number: stats for number, *stats in part_stats.collect()}
        folders = {
            number: self.revisions.folder(number).child(table_name)
            for number in revision_numbers
        }
        return [
            TablePart(
                number, folder.count("part-*"), *stats_by_revision.get(number, ())
            )
            for number, folder in folders.items()
        ]

    def _table(self, table_name: str, revision_numbers: Sequence[int]) -> DataFrame:
        return self.revisions.read(
            table_name, f"{_SCHEMAS[table_name]}, {self._columns}", revision_numbers
        )
