"""File and folder operations on the cluster's file system.

PySpark has no file API, so this module calls Hadoop's through the JVM. Only a
:class:`TemporaryFolder` can delete files, and only within the folder it created.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import batched
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from siltbed.session import is_single_machine

ABANDONED_MARKER = "_abandoned"

_NAMES_PER_THREAD = 32


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, usable as a folder or table name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def run_in_parallel(func: Callable[[str], object], names: Iterable[str]) -> None:
    """Apply ``func`` to each name in a thread pool, since object store calls have high latency."""
    with ThreadPoolExecutor(32) as pool:
        list(
            pool.map(
                lambda batch: list(map(func, batch)), batched(names, _NAMES_PER_THREAD)
            )
        )


class Storage:
    """Provides access to the files under ``root`` by relative path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self, name: str) -> str:
        """Return the full location of ``name``."""
        return f"{self.root}/{name}" if name else self.root

    def qualified_root(self) -> str:
        """Return the root as a fully qualified URI, the form catalogs use for locations."""
        return self._fs.makeQualified(self._path("")).toString()

    def mounted_path(self) -> Path | None:
        """Return the root as a local path, or None on HDFS and object stores."""
        uri = self._fs.makeQualified(self._path("")).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def make_folder(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def modified_at(self, pattern: str) -> dict[str, float]:
        """Map each relative path matching a glob to its modification time in epoch seconds."""
        depth = pattern.count("/") + 1
        mtimes = {}
        for status in self._fs.globStatus(self._path(pattern)) or ():
            name = "/".join(status.getPath().toString().split("/")[-depth:])
            mtimes[name] = status.getModificationTime() / 1000
        return mtimes

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._path(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.url(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(name), target):
            raise OSError(f"cannot move {self.url(name)} to {self.url(new_name)}")

    def set_aside(self, name: str) -> None:
        """Move any output that an interrupted run left at ``name`` into ``_abandoned``."""
        if self.exists(name):
            self.move(name, f"{ABANDONED_MARKER}/{unique_name('left')}/{name}")

    def touch(self, name: str) -> None:
        """Create an empty marker file, or update its modification time."""
        self._fs.create(self._path(name), True).close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = unique_name("_draft")
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _path(self, name: str):
        return self._path_class(self.url(name))


class TemporaryFolder(Storage):
    """A new, uniquely named folder that is deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = unique_name(prefix)
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        if self.exists():
            raise FileExistsError(self.root)
        self.make_folder()

    def holds(self, location: str) -> bool:
        """Return whether ``location`` is inside this folder."""
        relative_path = location.removeprefix(f"{self.root}/")
        return relative_path != location and ".." not in relative_path.split("/")

    def remove(self, location: str) -> None:
        """Recursively delete ``location``, rejecting paths outside this folder."""
        if not self.holds(location):
            raise PermissionError(
                f"{location} is outside the run's own folder {self.root}"
            )
        self._fs.delete(self._path_class(location), True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path(""), True)


class Workspace(TemporaryFolder):
    """A per-run temporary folder in the shared location set by ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, prefix: str = "work") -> None:
        super().__init__(spark, _shared_folder(spark), prefix)

    def save(
        self, df: DataFrame, prefix: str = "saved", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so the result survives executor loss."""
        location = self.url(unique_name(prefix))
        df.write.parquet(location, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(location)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context. Partitions are recomputed if an executor is lost."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="siltbed-")
