"""Base classes for streaming jobs, providing a per-job root directory and exactly-once writes to it."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.scaling.joins import union_all
from deedflow.sources.folders import Folder
from deedflow.sources.revisions import Revision, RevisionStore

# Jobs that support compaction rewrite their tables in full once this many batches have accumulated.
COMPACTION_THRESHOLD = 50


class StreamJob(ABC):
    """A job that stores its checkpoint and tables under ``root``. Restart it with the same root to resume."""

    def __init__(
        self, spark: SparkSession, root: str, compact_after: int = COMPACTION_THRESHOLD
    ):
        self.spark = spark
        self.root = root
        self.store = RevisionStore(spark, f"{root}/tables")
        self._compact_after = compact_after

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the given inputs. The caller sets the trigger and calls ``start``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def _commit_batches(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Revision], None],
        mode: str = "append",
        compacts: bool = False,
    ) -> DataStreamWriter:
        """Commit each micro-batch as one revision, skipping already committed batches replayed after a restart.

        With ``compacts``, ``write_batch`` periodically receives a full revision and must write a complete snapshot.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if self.store.has(label):
                # The batch must still be executed, or a stateful query's state store would miss its updates.
                batch.write.format("noop").mode("append").save()
                return
            should_compact = (
                compacts and len(self.store.current()) >= self._compact_after
            )
            with self.store.begin(should_compact, label) as revision:
                write_batch(batch, revision)

        writer = stream.writeStream.outputMode(mode).foreachBatch(commit_batch)
        return writer.option("checkpointLocation", f"{self.root}/progress")

    def _remember(self, name: str, df: DataFrame, revision: Revision) -> None:
        """Write rows to an append-only history table, partitioned by their ``period`` column."""
        versioned = with_columns(df, revision=str(revision.number))
        versioned.write.parquet(
            f"{self.root}/history/{name}", mode="append", partitionBy="period"
        )

    def _recall(
        self, name: str, schema: str, periods: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the committed rows of a history table. Given ``periods``, only those partitions are listed and read."""
        table_dir = Folder(self.spark, f"{self.root}/history/{name}")
        folders = (
            [table_dir]
            if periods is None
            else [table_dir.child(f"period={period}") for period in periods]
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return self.spark.createDataFrame([], schema).filter("false")
        df = self.spark.read.schema(f"{schema}, revision int").parquet(
            *paths, recursiveFileLookup=True
        )
        return df.filter(self.store.is_committed(df["revision"])).drop("revision")


def with_running_totals(
    stream: DataFrame, key: Sequence[str], **conditions: str
) -> DataFrame:
    """Union each batch's rows with the running counts of their keys, for use in update output mode.

    The counts live in Spark's state store, so a batch's cost depends only on its size. ``conditions`` maps count
    names to SQL predicates. Use ``aggregate_batch_totals`` to reduce each batch to one row per key.
    """
    flagged = with_columns(
        stream,
        **{name: f"if({condition}, 1L, 0L)" for name, condition in conditions.items()},
    )
    totals = flagged.groupBy(*key).agg(
        *aliased_columns(**{f"{name}_total": f"sum({name})" for name in conditions})
    )
    return union_all([flagged, totals])


def aggregate_batch_totals(
    batch: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Reduce a ``with_running_totals`` batch to one row per key.

    Each row has ``NAME_before`` and ``NAME_total`` for every count, plus the given ``aggregates``.
    """
    for total_column in (name for name in batch.columns if name.endswith("_total")):
        name = total_column.removesuffix("_total")
        aggregates |= {
            f"{name}_before": f"max({total_column}) - sum({name})",
            total_column: f"max({total_column})",
        }
    return batch.groupBy(*key).agg(*aliased_columns(**aggregates))


class DeltaTotalsJob(StreamJob):
    """A job that stores per-batch increments, so updating its totals needs no read-modify-write."""

    key: Sequence[str]
    # Maps each total to the aggregate expression that combines its increments.
    combined: Mapping[str, str]

    def _add(self, increments: DataFrame, revision: Revision) -> None:
        rows = (
            union_all([increments, self.store.read("increments")])
            if revision.full
            else increments
        )
        revision.write(
            "increments",
            with_columns(self._combine(rows), revision=str(revision.number)),
        )

    def _totals(self) -> DataFrame:
        return self._combine(self.store.read("increments"))

    def _combine(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*self.key, *extra_keys).agg(*aliased_columns(**self.combined))


class RunningTotalsJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a stored table.

    Spark pre-aggregates each batch and keeps the totals in its state store, and a batch writes only the keys
    it updated. The cost of a batch therefore scales with its own size, not with the history.
    """

    key: Sequence[str]

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation, with one row per ``key``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._commit_batches(
            self.aggregate(stream), self._upsert, mode="update", compacts=True
        )

    def result(self) -> DataFrame:
        return self._latest(self.store.read("totals")).drop("revision")

    def _upsert(self, updates: DataFrame, revision: Revision) -> None:
        rows = with_columns(updates, revision=str(revision.number))
        revision.write(
            "totals",
            (
                self._latest(rows.unionByName(self.store.read("totals")))
                if revision.full
                else rows
            ),
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY revision DESC)"
        return with_columns(versions, _age=version_rank).filter("_age = 1").drop("_age")
