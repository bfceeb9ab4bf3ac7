"""Recovery jobs: audit the files in existing staging folders, save the intact loads and import them into a staging store."""

import logging

from pyspark.sql import SparkSession

from deedflow.functions.sql import with_columns, aliased_columns
from deedflow.operators.conform import SHARD_KEY
from deedflow.scaling.checkpoints import checkpoint, checkpoint_and_count, store
from deedflow.scaling.joins import join_skewed, materialize_lookup
from deedflow.scaling.ordering import number_rows
from deedflow.schemas import Tables
from deedflow.sources.files import ShardFiles, read_shard_folders
from deedflow.sources.revisions import RevisionStore
from deedflow.sources.stage import Stage

logger = logging.getLogger(__name__)


def recover(spark: SparkSession, root: str, output_dir: str) -> ShardFiles:
    """Audit the staging folders under ``root``, checking every data page, and save the output of ``read_shard_folders``.

    ``mutations``, ``classes``, the ``files`` audit and the ``faults`` of the rejected folders are committed atomically
    under ``output_dir``, then read back and returned. Nothing under ``root`` is modified.
    """
    tables, files, faults = read_shard_folders(spark, root, thorough=True)
    with RevisionStore(spark, output_dir).begin(full=True) as revision:
        stored = revision.write_all(
            {**tables._asdict(), "files": files, "faults": faults}
        )
    logger.info("Stored the sound loads and the audit in %s", revision.folder.path)
    return ShardFiles(
        Tables(stored["mutations"], stored["classes"]),
        stored["files"],
        stored["faults"],
    )


def stage_folders(staged: Tables, stage: Stage, loads: int = 1) -> None:
    """Write rows with ``folder`` and ``shard`` columns to a staging store, keeping each shard from its latest folder.

    A folder contains a shard only if it has mutations rows for it; class rows of other shards are dropped. Folders are
    sorted in ascending order and split evenly into ``loads`` batches, or one batch per folder if there are fewer folders
    than that. Each batch is committed separately.
    """
    shard_versions = checkpoint(staged.mutations.select(*SHARD_KEY).distinct())
    folders, folder_count = checkpoint_and_count(
        shard_versions.select("folder").distinct()
    )
    if not (loads := min(loads, folder_count)):
        return
    load_assignments = with_columns(
        number_rows(folders, ["folder"], "place"),
        load=f"place * {loads} DIV {folder_count}",
    )
    grouped_versions = join_skewed(
        shard_versions, load_assignments, ["folder"]
    ).groupBy("load", "shard")
    latest_versions = materialize_lookup(
        grouped_versions.agg(*aliased_columns(folder="max(folder)"))
    )
    partitioned = staged.map(
        lambda table: store(
            join_skewed(table, latest_versions, SHARD_KEY), partition_by=["load"]
        )
    )
    for load in range(loads):
        stage.write(
            partitioned.map(lambda table: table.filter(f"load = {load}").drop("load"))
        )
