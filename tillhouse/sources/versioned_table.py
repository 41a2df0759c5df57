"""Versioned tables that a single job can both read and update."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.days import ALL_DAYS, Days, is_in_days
from tillhouse.sources.day_table import (
    WriteLayout,
    balanced,
    conform_to_schema,
    unshuffled,
)
from tillhouse.sources.folders import Folder, create_empty_df
from tillhouse.sources.versions import VersionLog

_UNDATED_PARTITION = "all"


class VersionedTable:
    """A Parquet table whose full or per-partition overwrites are tracked in a :class:`VersionLog`.

    With a ``day_column``, each version stores only the date partitions that changed. For key-level
    upserts, use :class:`tillhouse.sources.keyed_table.KeyedTable` instead.
    """

    def __init__(
        self,
        folder: Folder,
        columns: str,
        day_column: str | None = None,
        arrange: WriteLayout = unshuffled,
    ) -> None:
        self.folder = folder
        self.columns = columns
        self.day_column = day_column
        self.arrange = arrange
        # A manifest maps each date partition, or a whole unpartitioned table, to its data version.
        self._versions = VersionLog(folder)

    @cached_property
    def schema(self) -> StructType:
        """The table schema, including the date partition column if there is one."""
        return StructType.fromDDL(self.columns)

    def read(self, days: Days = ALL_DAYS, before: int | None = None) -> DataFrame:
        """Read ``days`` from the latest snapshot, or the last one prior to version ``before``."""
        manifest = self._versions.newest(before).manifest
        version_folder = self._versions.place
        if self.day_column:
            selected_days = (day for day in manifest if date.fromisoformat(day) in days)
            folders = [
                version_folder(manifest[day]) / f"{self.day_column}={day}"
                for day in selected_days
            ]
        else:
            folders = [version_folder(name) for name in manifest.values()]
        if not folders:
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(folder.path for folder in folders)).selectExpr(
            *self.schema.names
        )

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as ``version``, which defaults to the next version number.

        Overwrites the whole table or, with a ``day_column``, only the partitions present in
        ``rows``. Writing the latest version again is a no-op.
        """
        previous = self._versions.newest()
        pending = self._versions.begin(previous, version)
        if pending is None:
            return
        output = self._versions.place(pending.name)
        partition_cols = [self.day_column] if self.day_column else []
        output_df = self.arrange(conform_to_schema(rows, self.schema), *partition_cols)
        output_df.write.partitionBy(*partition_cols).mode("append").parquet(output.path)
        partitions = (
            output.partition_values(self.day_column)
            if partition_cols
            else [_UNDATED_PARTITION]
        )
        manifest = previous.manifest | dict.fromkeys(partitions, pending.name)
        self._versions.commit(previous, pending, manifest, previous.manifest.values())

    def next_version(self) -> int:
        """Return the latest committed version number plus one."""
        return self._versions.newest().number + 1


class ReportHistory:
    """The history of a report with one row per day, stored in one file to avoid small files."""

    def __init__(self, folder: Folder, columns: str) -> None:
        self.folder = folder
        self._table = VersionedTable(folder, columns, arrange=balanced)

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the report rows for ``days``."""
        return self._table.read().filter(is_in_days(days))

    def replace_days(self, rows: DataFrame, days: Days) -> None:
        """Overwrite ``days`` with the matching ``rows``, clearing any day that has none."""
        unchanged_rows = self._table.read().filter(~is_in_days(days))
        self._table.write(unchanged_rows.unionByName(rows.filter(is_in_days(days))))
