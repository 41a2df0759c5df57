"""Erase closed accounts from an archive of the source tables while preserving sales metrics.

An account's user records, log lines and clicks are deleted. Its orders and payments are kept with a
null ``user_id``. Replacing a partition directory is not atomic on every file system, so the cleaned
partitions are first written in full to a journal. If an erasure is interrupted, rerun it before
anything else writes to the archive: it starts by replaying any pending journal.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sums import total
from tillhouse.functions.text import as_integer
from tillhouse.operators.clicks import split_click_lines
from tillhouse.operators.events import parse_uploads
from tillhouse.operators.grouping import union_by_name, salted_left_join
from tillhouse.operators.starts import parse_starts
from tillhouse.session import map_concurrently
from tillhouse.sources.day_table import DatePartitionedTable
from tillhouse.sources.files import TableSource
from tillhouse.sources.folders import Folder, OwnedFolder, materialize
from tillhouse.sources.schemas import INPUT_TABLE_SCHEMAS

_log = logging.getLogger(__name__)

# Journal metadata files: a manifest of the fully written days, and a marker set once it is applied.
_DAYS, _APPLIED = "_days.json", "_applied"


def _with_click_account(lines: DataFrame) -> DataFrame:
    user_id = F.when(F.isnotnull("click_minute"), as_integer("user_id"))
    return split_click_lines(lines).withColumn("account", user_id)


def _account_from_log(parse: Callable[[DataFrame, list[str]], DataFrame]) -> Callable:
    return lambda lines: parse(lines, ["user_id"]).withColumn(
        "account", as_integer("user_id")
    )


def _account_from_column(column: str) -> Callable:
    return lambda df: df.withColumn("account", F.col(column))


@dataclass(frozen=True)
class _ErasureRule:
    """How to derive a row's ``account`` and partition date, and whether to unlink or delete it."""

    with_account: Callable[[DataFrame], DataFrame]
    dated_by: str = "dt"
    keeps_row: bool = False


_ERASURE_RULES = {
    "user_info": _ErasureRule(_account_from_column("id")),
    "start_log": _ErasureRule(_account_from_log(parse_starts)),
    "event_log": _ErasureRule(_account_from_log(parse_uploads)),
    "ad_click_log": _ErasureRule(_with_click_account, "received_at"),
    "order_info": _ErasureRule(
        _account_from_column("user_id"), "create_time", keeps_row=True
    ),
    "payment_info": _ErasureRule(
        _account_from_column("user_id"), "payment_time", keeps_row=True
    ),
}


class Archive:
    """The six source tables that reference accounts, partitioned by day.

    Rows with a null timestamp go to the null partition.
    """

    def __init__(self, spark: SparkSession, root: str | PathLike) -> None:
        self.root = Folder(spark, str(root))
        self.tables = {
            name: DatePartitionedTable(
                self.root / name,
                (
                    INPUT_TABLE_SCHEMAS[name]
                    if rule.dated_by == "dt"
                    else f"{INPUT_TABLE_SCHEMAS[name]}, dt date"
                ),
            )
            for name, rule in _ERASURE_RULES.items()
        }

    def store(self, source: TableSource) -> None:
        """Copy the tables from ``source``, overwriting only the partitions it has rows for."""

        def copy_table(name: str) -> None:
            dated_df = source.table(name).withColumn(
                "dt", F.to_date(_ERASURE_RULES[name].dated_by)
            )
            self.tables[name].replace_present(dated_df)

        map_concurrently(self.root.spark, copy_table, self.tables)

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table, including the null partition."""
        return self.tables[name].read([*self.tables[name].stored_days(), None])


def erase_accounts(archive: Archive, accounts_df: DataFrame) -> DataFrame:
    """Erase each ``user_id`` in ``accounts_df``, rewriting only the affected partitions.

    Returns, per table and day, the row counts before and after and the number deleted or unlinked.
    """
    erased_df = accounts_df.selectExpr(
        "cast(user_id AS bigint) AS account", "true AS is_erased"
    )
    erased_df = materialize(erased_df.distinct(), "erased-accounts")
    reports = map_concurrently(
        archive.root.spark,
        lambda name: _erase_from_table(archive, name, erased_df),
        _ERASURE_RULES,
    )
    metrics = ("rows_before", "deleted_rows", "unlinked_rows", "rows_after")
    by_day = union_by_name(*reports).groupBy("table_name", "dt")
    return by_day.agg(*(total(name).alias(name) for name in metrics))


def _erase_from_table(archive: Archive, name: str, erased_df: DataFrame) -> DataFrame:
    table = archive.tables[name]
    rule = _ERASURE_RULES[name]
    journal_root = archive.root / "_erasing" / name
    for leftover_journal in (
        journal_root / attempt for attempt in journal_root.names()
    ):
        _apply_journal(leftover_journal, table)
        _log.warning(
            "%s was left by a stopped erasure and should now be deleted",
            leftover_journal.path,
        )

    affected_col = "unlinked_rows" if rule.keeps_row else "deleted_rows"
    counts_df = materialize(
        rule.with_account(archive.read(name))
        .groupBy("dt", "account")
        .count()
        .join(erased_df, "account", "left")
        .groupBy("dt")
        .agg(
            total("count").alias("rows_before"),
            total(F.when(F.col("is_erased"), F.col("count"))).alias(affected_col),
        ),
        "erasure-counts",
    )
    # Safe to collect: there is only one row per date partition.
    if days := [
        day
        for (day,) in counts_df.filter(F.col(affected_col) > 0).select("dt").collect()
    ]:
        df = rule.with_account(table.read(days))
        df = salted_left_join(
            df, erased_df, ["account"], spread_by=table.schema.names[0]
        )
        if rule.keeps_row:
            df = df.withColumn(
                "user_id", F.when(F.isnull("is_erased"), F.col("user_id"))
            )
        else:
            df = df.filter(F.isnull("is_erased"))
        journal = OwnedFolder.make(journal_root / uuid.uuid4().hex)
        df.select(*table.schema.names).write.mode("append").parquet(journal.path)
        journal.write_note(_DAYS, json.dumps([day and day.isoformat() for day in days]))
        _apply_journal(journal, table)
        journal.remove()
    counts_after_df = (
        archive.read(name).groupBy("dt").agg(F.count("*").alias("rows_after"))
    )
    return union_by_name(
        counts_df, materialize(counts_after_df, "erasure-counts")
    ).withColumn("table_name", F.lit(name))


def _apply_journal(journal: Folder, table: DatePartitionedTable) -> None:
    """Overwrite partitions from the journal, unless it is incomplete or already applied."""
    manifest = journal.read_note(_DAYS)
    if manifest is not None and journal.read_note(_APPLIED) is None:
        days = [day and date.fromisoformat(day) for day in json.loads(manifest)]
        table.replace_days(
            journal.spark.read.schema(table.schema).parquet(journal.path), days
        )
        journal.write_note(_APPLIED, "")
