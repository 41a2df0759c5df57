"""Ordered window calculations that scale to groups of any size.

A window sorts each group in one task, which fails when a bot or a reseller skews the data. These
operators instead range-partition the rows into evenly sized slices, regardless of group boundaries.
Windows run within each slice, and one small carry-over row per slice holds the state of the
preceding slices. The ``order`` columns must uniquely identify each row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.sources.folders import materialize


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` before each row in its group."""
    partitioned = _partition_by_range(df, [*keys, *order])
    group_key = F.struct(*keys)
    last_row = F.struct(
        group_key.alias("group"), F.struct(*order), F.col(value).alias("value")
    )
    carryover = (
        partitioned.groupBy("slice")
        .agg(F.max(F.when(F.col(value).isNotNull(), last_row)).alias("last_row"))
        .select(
            "slice",
            F.max("last_row")
            .over(_preceding_rows(Window.orderBy("slice")))
            .alias("carried"),
        )
    )
    slice_window = _preceding_rows(Window.partitionBy("slice", *keys).orderBy(*order))
    previous = F.coalesce(
        F.last(value, ignorenulls=True).over(slice_window),
        F.when(F.col("carried.group") == group_key, F.col("carried.value")),
    )
    # Safe to broadcast: there is only one carry-over row per slice.
    return partitioned.join(F.broadcast(carryover), "slice").select(
        *df.columns, previous.alias(name)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over all preceding rows of ``df``."""
    partitioned = _partition_by_range(df, order)

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(_preceding_rows(window)), F.lit(0))

    carryover = (
        partitioned.groupBy("slice")
        .agg(F.sum(value).alias("subtotal"))
        .select(
            "slice",
            sum_preceding(F.col("subtotal"), Window.orderBy("slice")).alias("carried"),
        )
    )
    prefix_sum = F.col("carried") + sum_preceding(
        value, Window.partitionBy("slice").orderBy(*order)
    )
    # Safe to broadcast: there is only one carry-over row per slice.
    return partitioned.join(F.broadcast(carryover), "slice").select(
        *df.columns, prefix_sum.alias(name)
    )


def _partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` and add each row's shuffle partition id as ``slice``.

    Spark picks the range boundaries by sampling. Materializing the input avoids computing it twice,
    and materializing the output ensures that every consumer sees the same boundaries.
    """
    partitioned = materialize(df, "unsorted").repartitionByRange(*order)
    return materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "slices"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
