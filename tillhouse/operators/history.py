"""SCD Type 2 versions and change records, derived from daily snapshots and change feeds.

Every window is partitioned by id, and each id has at most one row per day.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import day_literal, collect_distinct_days, is_in_days
from tillhouse.operators.grouping import union_by_name

OPEN_END_DATE = date(9999, 12, 31)


def build_snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each id's consecutive daily snapshots with identical values into one version row.

    A version ends when its id is missing from a snapshot, even if the id reappears unchanged.
    """
    value_columns = _value_columns(snapshots)
    id_window = Window.partitionBy("id").orderBy("dt")
    is_consecutive = F.lag("next_copy").over(id_window) == F.col("dt")
    is_unchanged = F.lag(F.struct(*value_columns)).over(id_window) == F.struct(
        *value_columns
    )
    start_date = F.max(
        F.when(is_consecutive & is_unchanged, None).otherwise(F.col("dt"))
    ).over(id_window)
    return (
        _with_next_snapshot_date(snapshots)
        .withColumn("start_date", start_date)
        .groupBy("id", "start_date", *value_columns)
        .agg(
            F.max("dt").alias("end_date"),
            F.bool_or(F.isnull("next_copy")).alias("is_current"),
        )
        .select("id", "start_date", "end_date", "is_current", *value_columns)
    )


def diff_snapshots(snapshots: DataFrame, watched: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive daily snapshots.

    Updates list the changed columns. Each row has the old and new value of the ``watched`` column.
    """
    value_columns = _value_columns(snapshots)
    id_window = Window.partitionBy("id").orderBy("dt")
    with_adjacent = _with_next_snapshot_date(snapshots).withColumns(
        {
            "old": F.when(
                F.lag("next_copy").over(id_window) == F.col("dt"),
                F.lag(F.struct(*value_columns)).over(id_window),
            ),
            "stays": F.lead("dt").over(id_window).eqNullSafe(F.col("next_copy")),
        }
    )

    old_row = F.col("old")
    current_value = F.col(watched)
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~old_row[name].eqNullSafe(F.col(name)), name)
            for name in value_columns
        ),
    )

    def build_change(
        change_type: str, date_column: str, old: Column, new: Column, columns: Column
    ) -> Column:
        return F.struct(
            F.col(date_column).alias("dt"),
            F.lit(change_type).alias("change_type"),
            columns.alias("changed_columns"),
            old.alias(f"old_{watched}"),
            new.alias(f"new_{watched}"),
        )

    null = F.lit(None)
    is_insert = old_row.isNull() & ~F.col("is_first_copy")
    is_update = old_row.isNotNull() & (changed_columns != "")
    changes = F.array(
        F.when(is_insert, build_change("insert", "dt", null, current_value, null)),
        F.when(
            is_update,
            build_change(
                "update", "dt", old_row[watched], current_value, changed_columns
            ),
        ),
        F.when(
            ~F.col("stays"),
            build_change("delete", "next_copy", current_value, null, null),
        ),
    )
    return with_adjacent.select("id", F.inline(changes)).filter(
        F.col("change_type").isNotNull()
    )


def merge_status_versions(versions: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Merge rows of the daily order feed into the status history of the same orders.

    Each existing version is treated as a status record on its start date. Existing and new records
    are sorted by date, and those that repeat the previous status are dropped, so merging a day is
    idempotent. Both inputs hold the order's creation date in ``created_on``.
    """
    status_records = union_by_name(
        versions.drop("end_date").withColumn("is_new", F.lit(False)),
        order_feed.selectExpr(
            "id AS order_id",
            "created_on",
            "dt AS start_date",
            "order_status",
            "true AS is_new",
        ),
    )
    order_window = Window.partitionBy("order_id").orderBy("start_date", "is_new")
    status = F.struct("order_status")
    return (
        status_records.withColumn("next_day", F.lead("start_date").over(order_window))
        .filter(~F.col("next_day").eqNullSafe(F.col("start_date")))
        .withColumn("repeats", F.lag(status).over(order_window).eqNullSafe(status))
        .filter(~F.col("repeats"))
        .withColumn("end_date", F.date_sub(F.lead("start_date").over(order_window), 1))
        .withColumn("end_date", F.coalesce("end_date", day_literal(OPEN_END_DATE)))
        .select("order_id", "start_date", "end_date", "order_status", "created_on")
    )


def _value_columns(snapshots: DataFrame) -> list[str]:
    return [name for name in snapshots.columns if name not in ("id", "dt")]


def _with_next_snapshot_date(snapshots: DataFrame) -> DataFrame:
    """Add the next snapshot's date (not necessarily the next day) and flag the first snapshot."""
    days = collect_distinct_days(snapshots)
    next_date_map = F.create_map(
        *(day_literal(day) for pair in pairwise(days) for day in pair)
    )
    return snapshots.withColumns(
        {
            "next_copy": next_date_map.cast("map<date, date>")[F.col("dt")],
            "is_first_copy": is_in_days(days[:1]),
        }
    )
