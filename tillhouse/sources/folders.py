"""Directory and scratch storage utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import is_local


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store directory, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a directory or file exists at this path."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values parsed from entries named ``column=value``."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return ``None`` if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._file_system.open(file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Atomically write a small file to this directory."""
        target_file = self / name
        temp_file = self / f"{name}.draft"
        stream = self._file_system.create(temp_file._location)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._location, target_file._location):
            raise OSError(f"could not write {target_file.path}")

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class OwnedFolder(Folder):
    """A directory created by this process. Only these directories may be deleted."""

    @classmethod
    def make(cls, folder: Folder) -> OwnedFolder:
        """Create ``folder``, raising ``FileExistsError`` if it already exists."""
        if folder.exists():
            raise FileExistsError(folder.path)
        owned_folder = cls(folder.spark, folder.path)
        owned_folder._file_system.mkdirs(owned_folder._location)
        return owned_folder

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Make a folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = OwnedFolder.make(
        Folder(spark, base_dir) / f"tillhouse-{label}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics for deciding whether to broadcast the result.
    """
    return IterationCheckpointer(label).store(rows)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest checkpoint on disk."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._newest: OwnedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which they may derive from."""
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, self._purpose)
        rows.write.mode("append").parquet(folder.path, compression="zstd")
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_struct = F.lit(None).cast(schema).alias("row")
    return spark.range(1).filter(F.lit(False)).select(null_struct).select("row.*")
