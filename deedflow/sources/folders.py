"""Folder operations through the Hadoop FileSystem API, which supports any path that Spark can read."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_made_by_this_run: dict[str, tuple[int, int, int]] = {}


class Folder:
    """A folder on a local file system, distributed file system or object store. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def child(self, name: str) -> "Folder":
        """Return the subfolder called ``name``."""
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        fs, hadoop_path = self._resolve(self.path)
        return fs.makeQualified(hadoop_path).toString()

    def as_glob(self) -> str:
        """Return the qualified path with glob characters escaped, because Spark treats every path as a glob."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.qualified())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._resolve(self.path)
        return fs.exists(hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the files and subfolders matching a glob, fetched from the JVM as one string."""
        fs, hadoop_path = self._resolve(self.path)
        if not fs.exists(hadoop_path):
            return []
        paths = self._hadoop("FileUtil").stat2Paths(
            fs.listStatus(hadoop_path, self._hadoop("GlobFilter")(pattern))
        )
        joined_paths = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        # The paths are formatted as {a,b}. A name may contain a comma but not a slash, so split on the prefix too.
        prefix = f"{fs.makeQualified(hadoop_path).toString().rstrip('/')}/"
        return sorted(f",{joined_paths[1:-1]}".split(f",{prefix}")[1:])

    def count(self, pattern: str = "*") -> int:
        """Count the files and subfolders matching a glob."""
        fs, hadoop_path = self._resolve(self.path)
        return len(fs.listStatus(hadoop_path, self._hadoop("GlobFilter")(pattern)))

    def mark(self, name: str) -> None:
        """Create an empty marker file, which must not exist yet."""
        fs, hadoop_path = self._resolve(f"{self.path}/{name}")
        if not fs.createNewFile(hadoop_path):
            raise FileExistsError(f"{self.path}/{name}")

    def write(self, name: str, content: bytes) -> str:
        """Create a file, which must not exist yet, and return its qualified path."""
        fs, hadoop_path = self._resolve(f"{self.path}/{name}")
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return fs.makeQualified(hadoop_path).toString()

    def move_in(self, source: "Folder", name: str) -> None:
        """Move a completed folder into this one as ``name``, using a single rename so its files appear together."""
        fs, hadoop_path = self._resolve(self.path)
        fs.mkdirs(hadoop_path)
        if not fs.rename(
            self._resolve(source.path)[1], self._resolve(f"{self.path}/{name}")[1]
        ):
            raise OSError(f"Could not move {source.path} into {self.path}")

    def create(self) -> None:
        """Create the folder, which must not exist yet."""
        fs, hadoop_path = self._resolve(self.path)
        if fs.exists(hadoop_path):
            raise FileExistsError(self.path)
        fs.mkdirs(hadoop_path)

    def create_temporary(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        fs, hadoop_path = self._resolve(self.path)
        fs.deleteOnExit(hadoop_path)

    @contextmanager
    def creating(self) -> Iterator[None]:
        """Create the folder and, once the block completes, record its content summary for ``remove_if_own``."""
        self.create()
        yield
        _made_by_this_run[self.qualified()] = self._content()

    def remove_if_own(self) -> None:
        """Delete the folder only if this run created it with ``creating`` and its content summary is unchanged."""
        recorded_summary = _made_by_this_run.pop(self.qualified(), None)
        if recorded_summary and self.exists() and recorded_summary == self._content():
            fs, hadoop_path = self._resolve(self.path)
            fs.delete(hadoop_path, True)

    def _content(self) -> tuple[int, int, int]:
        fs, hadoop_path = self._resolve(self.path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getDirectoryCount(), summary.getFileCount(), summary.getLength()

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop("Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")
