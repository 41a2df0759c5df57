"""Date-partitioned tables, stored as one directory per day."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.types import StructType

from tillhouse.days import ALL_DAYS, Days, is_in_days
from tillhouse.session import clone_session
from tillhouse.sources.folders import Folder, create_empty_df

_log = logging.getLogger(__name__)

# Input split size for tables whose rows expand about 40x when decompressed and parsed.
CHUNK_BYTES = 8 << 20

# The partition value that Spark uses for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Distributes rows across write tasks, given a DataFrame and an optional date column.
WriteLayout = Callable[..., DataFrame]


def balanced(rows: DataFrame, *day_column: str) -> DataFrame:
    """Rebalance for evenly sized files: large days are split across tasks, small ones coalesced."""
    return rows.hint("rebalance", *day_column)


def unshuffled(rows: DataFrame, *day_column: str) -> DataFrame:
    """Keep the existing partitioning. Suitable when each task holds only a few days."""
    return rows


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table whose first partition column is a date. Writes resolve columns by name.

    Each write is staged and then swaps in whole partitions, so an interrupted write leaves no
    partial data and can safely be retried.
    """

    folder: Folder
    columns: str
    partition_by: tuple[str, ...] = ("dt",)
    arrange: WriteLayout = balanced
    parquet_options: Mapping[str, str] = field(
        default_factory=dict, kw_only=True, hash=False
    )

    @cached_property
    def schema(self) -> StructType:
        """The table schema, including partition columns."""
        return StructType.fromDDL(self.columns)

    @property
    def day_column(self) -> str:
        """The name of the date partition column."""
        return self.partition_by[0]

    def stored_days(self, days: Days = ALL_DAYS) -> list[date]:
        """Return the dates in ``days`` that have a partition, including any emptied by a rerun."""
        names = self.folder.partition_values(self.day_column)
        dates = (
            None if name == _NULL_PARTITION else date.fromisoformat(name)
            for name in names
        )
        return [day for day in dates if day in days]

    def read(self, days: Days = ALL_DAYS, within: str = "") -> DataFrame:
        """Read the partitions for ``days``, or only their subdirectories prefixed with ``within``.

        Other partitions are pruned before file listing.
        """
        folders = [self._day_folder(day) for day in self.stored_days(days)]
        if within:
            entries = ((folder, name) for folder in folders for name in folder.names())
            folders = [
                folder / name for folder, name in entries if name.startswith(within)
            ]
        if not folders:
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        return self._load(reader, [folder.path for folder in folders]).to(self.schema)

    def read_in_pieces(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read ``days`` in splits of about ``CHUNK_BYTES``, provided the row groups are no larger.

        In a date-partitioned write, each task first sorts all of its output rows. Small splits
        bound that sort without a shuffle: more input creates more tasks, not larger ones.
        """
        split_conf = {"spark.sql.files.maxPartitionBytes": str(CHUNK_BYTES)}
        session = clone_session(self.folder.spark, split_conf)
        return replace(self, folder=Folder(session, self.folder.path)).read(days)

    def replace_present(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = self._writer(
            self.arrange(conform_to_schema(rows, self.schema), self.day_column)
        )
        writer = writer.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.folder.path)
        _log.info("wrote %s", self.folder.path)

    def replace_days(self, rows: DataFrame, days: Days) -> None:
        """Overwrite the partitions for ``days``, emptying any that have no data in ``rows``."""
        old_files = [(folder, folder.names()) for folder in self._partitions(days)]
        self.replace_present(rows.filter(is_in_days(days, self.day_column)))
        # Every write generates new file names, so unchanged names mean a partition got no new rows.
        for folder, old_names in old_files:
            if folder.names() == old_names:
                self._write_empty(folder)

    def _partitions(self, days: Days) -> list[Folder]:
        folders = [self._day_folder(day) for day in self.stored_days(days)]
        for key in self.partition_by[1:]:
            entries = (
                (base, value)
                for base in folders
                for value in base.partition_values(key)
            )
            folders = [base / f"{key}={value}" for base, value in entries]
        return folders

    def _write_empty(self, partition: Folder) -> None:
        empty_df = create_empty_df(self.folder.spark, self.schema).drop(
            *self.partition_by
        )
        self._writer(empty_df).mode("overwrite").save(partition.path)
        _log.info("%s has no rows any more", partition.path)

    def _day_folder(self, day: date | None) -> Folder:
        return (
            self.folder
            / f"{self.day_column}={day.isoformat() if day else _NULL_PARTITION}"
        )

    def _load(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        return reader.schema(self.schema).parquet(*paths)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").options(**self.parquet_options)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly. A missing column raises an error."""
    return rows.selectExpr(*schema.names).to(schema)
