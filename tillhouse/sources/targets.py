"""Sinks for publishing reports and streaming results."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed_table import KeyedTable


class Target(Protocol):
    """A sink for serving tables: a directory, a database (``JdbcTarget``) or the console."""

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` into ``table``, replacing existing rows that match on ``keys``."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the contents of ``table`` with ``rows``."""


class FolderTarget:
    """A Parquet sink for serving tables. Writes are incremental and atomic."""

    def __init__(self, folder: Folder, table_schemas: Mapping[str, str]) -> None:
        self._tables = {
            name: KeyedTable(folder / name, schema)
            for name, schema in table_schemas.items()
        }

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` into ``table``, replacing existing rows that match on ``keys``."""
        self._tables[table].keys = keys
        self._tables[table].put(rows)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the contents of ``table`` with ``rows``."""
        self.upsert(table, rows, keys=())

    def read(self, table: str) -> DataFrame:
        """Read the current contents of ``table``."""
        return self._tables[table].read()


class ConsoleTarget:
    """A console sink that prints a preview of each write, for monitoring a job."""

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Print a preview of ``rows``, sorted by ``keys``."""
        self.replace(table, rows.orderBy(*keys))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Print a preview of ``rows``."""
        rows.select(F.lit(table).alias("table"), "*").show(truncate=False)
