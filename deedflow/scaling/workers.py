"""Distribute this package and the files it generates to the Python workers on all executors."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from deedflow.scaling.checkpoints import create_scratch_dir
from deedflow.sources.folders import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, whether or not it is installed on their hosts."""
    context = spark.sparkContext
    # If the package was imported from an archive, it was already submitted with the application.
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    context.addPyFile(
        write_shared_file(spark, "deedflow-workers.zip", buffer.getvalue())
    )
    _shipped_contexts.add(context)


def write_shared_file(spark: SparkSession, file_name: str, content: bytes) -> str:
    """Write a file to shared storage, so executors that start later can still read it, and return its path."""
    return Folder(spark, create_scratch_dir(spark, "files")).write(file_name, content)
