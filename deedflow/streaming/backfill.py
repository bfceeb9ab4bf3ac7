"""Backfill a streaming job by replaying stored tables through it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deedflow.functions.sql import with_columns
from deedflow.sources.folders import Folder
from deedflow.streaming.job import StreamJob

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def backfill(
    job: StreamJob, *tables: DataFrame, runs: tuple[int, ...] = (2, 1)
) -> DataFrame:
    """Replay all rows of the tables through a new job as file streams, and return the job's result.

    ``runs`` gives the number of batches in each run. The job stops between runs and resumes from its
    checkpoint alone. Rows are hash-partitioned into evenly sized batches; the jobs accept any arrival order.
    """
    folder = Folder(job.spark, job.root).child("backfill")
    feeders = [
        _BatchFeeder(table, folder.child(str(index)), sum(runs))
        for index, table in enumerate(tables)
    ]
    # Adaptive query execution cannot repartition streaming state, so use about one partition per input partition.
    num_partitions = max(
        job.spark.sparkContext.defaultParallelism,
        *(feeder.files_per_batch for feeder in feeders),
    )
    for num_batches in runs:
        for feeder in feeders:
            feeder.deliver(num_batches)
        _run_available_now(
            job.spark,
            job.writer(*(feeder.stream() for feeder in feeders)),
            num_partitions,
        )
    return job.result()


class _BatchFeeder:
    """Write a table once as numbered batches, then move them into the stream's source directory on demand."""

    def __init__(self, table: DataFrame, folder: Folder, num_batches: int):
        self._table = table
        self._inbox = folder.child("inbox")
        staging_dir = folder.child("waiting")
        with_columns(table, batch=f"pmod(xxhash64(*), {num_batches})").write.parquet(
            staging_dir.path, partitionBy="batch"
        )
        self._waiting = [
            (str(batch_id), staging_dir.child(f"batch={batch_id}"))
            for batch_id in range(num_batches)
        ]
        self.files_per_batch = max(
            1, *(len(batch_dir.names()) for _, batch_dir in self._waiting)
        )

    def deliver(self, num_batches: int) -> None:
        for name, batch_dir in self._waiting[:num_batches]:
            if batch_dir.names():
                self._inbox.move_in(batch_dir, name)
            else:
                self._table.filter("false").write.parquet(self._inbox.child(name).path)
        del self._waiting[:num_batches]

    def stream(self) -> DataFrame:
        reader = self._table.sparkSession.readStream.schema(self._table.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            f"{self._inbox.path}/*"
        )


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int
) -> None:
    """Process all available data and stop. A query copies the session config at start, so it is restored right away."""
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()
