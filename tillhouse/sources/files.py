"""Input tables stored as Parquet."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder
from tillhouse.sources.schemas import INPUT_TABLE_SCHEMAS


class TableSource(Protocol):
    """A source of input tables: a directory (``FileTables``) or a database (``JdbcTables``)."""

    def table(self, name: str) -> DataFrame:
        """Read the table ``name`` with its declared schema."""

    def keeps_history(self, name: str) -> bool:
        """Return whether the table retains history for past dates."""


class FileTables:
    """A directory with one ``<table>.parquet`` file or subdirectory per input table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(folder))

    def table(self, name: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            self._place(name).path
        )

    def keeps_history(self, name: str) -> bool:
        """Return ``True``, since the files contain daily snapshots of users and products."""
        return True

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files, oldest first. By default, each batch reads all new files."""
        if not self._place(name).exists():
            raise FileNotFoundError(self._place(name).path)
        reader = self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source rejects a single file path, but a glob matches files and directories.
        glob_pattern = self.folder / f"{{{name}}}.parquet"
        return reader.parquet(glob_pattern.path)

    def _place(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"
