"""Hadoop file system helpers, and scratch space under the shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_ENCLOSING_FOLDER: ContextVar[Location | None] = ContextVar(
    "enclosing_folder", default=None
)


class Location:
    """A file or directory path accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make(self) -> Location:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden ones that Spark's readers ignore."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last path under this directory that matches a glob."""
        glob_path = Location(self.spark, as_glob(self.path)) / pattern
        matches = self._file_system.globStatus(glob_path._hadoop_path)
        return (
            Location(self.spark, matches[-1].getPath().toString()) if matches else None
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: Location) -> None:
        """Atomically rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def remove_file(self) -> None:
        """Delete a single file written by this run. Fails on a non-empty directory."""
        self._file_system.delete(self._hadoop_path, False)

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write a small text file, which must not already exist unless `overwrite` is set."""
        stream = self._file_system.create(self._hadoop_path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def as_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Make a new folder under `spark.checkpoint.dir`.

    It lasts until the application ends, or as long as a `short_lived_folder` around the call.
    """
    name = f"{purpose}-{uuid4().hex}"
    if parent_dir := _ENCLOSING_FOLDER.get():
        return (parent_dir / name).make()
    scratch_dir = (Location(spark, _get_scratch_root(spark)) / name).make()
    scratch_dir._file_system.deleteOnExit(scratch_dir._hadoop_path)
    return scratch_dir


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a scratch directory that is deleted after the block, for indefinitely repeated work."""
    scratch_dir = create_scratch_folder(spark, purpose)
    token = _ENCLOSING_FOLDER.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _ENCLOSING_FOLDER.reset(token)
        scratch_dir._file_system.delete(scratch_dir._hadoop_path, True)
        scratch_dir._file_system.cancelDeleteOnExit(scratch_dir._hadoop_path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch space as Parquet and read it back.

    This truncates the lineage, survives executor loss and allows column pruning in later scans.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, purpose) / "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()
