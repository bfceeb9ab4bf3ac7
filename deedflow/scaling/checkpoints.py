"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from deedflow.functions.sql import aliased_columns
from deedflow.session import setting
from deedflow.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, a local session falls back to a temporary directory; any other raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = _create_scratch_subdir(
            spark, f"file:{tempfile.gettempdir()}", "checkpoints"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application ends, and return its path."""
    return _create_scratch_subdir(spark, get_checkpoint_dir(spark), label)


def _create_scratch_subdir(spark: SparkSession, parent_dir: str, label: str) -> str:
    folder = Folder(spark, parent_dir).child(f"deedflow-{label}-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame``, computing it once and truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute global aggregates in the same pass."""
    observation = Observation()
    return (
        checkpoint(frame.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def store(
    frame: DataFrame, free_shuffles: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table, so that downstream reads benefit from column pruning.

    ``free_shuffles`` makes Spark delete the computation's shuffle files immediately instead of waiting for garbage
    collection. Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    with (
        setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")
        if free_shuffles
        else nullcontext()
    ):
        frame.write.parquet(path, compression="zstd", partitionBy=list(partition_by))
    return spark.read.schema(frame.schema).parquet(path)


def store_with_metrics(
    frame: DataFrame, free_shuffles: bool = False, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` with ``store`` and compute global aggregates in the same pass."""
    observation = Observation()
    return (
        store(
            frame.observe(observation, *aliased_columns(**aggregates)), free_shuffles
        ),
        observation.get,
    )


def checkpoint_and_count(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count the rows matching ``condition`` in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(
        frame, rows=f"count_if({condition})"
    )
    return checkpointed, metrics["rows"]
