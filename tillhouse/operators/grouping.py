"""Skew-tolerant aggregations and joins that stay parallel in the presence of hot keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import compute_task_count
from tillhouse.sources.folders import materialize

NUM_SALTS = 1024

AggregateSpec = tuple[Callable[[Column], Column], Column]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result combines several fact tables in one shuffle, keeps null keys together and
    avoids an outer join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate``, which must group by at least ``keys``, in tasks of bounded size.

    Spark runs a partial aggregation before the shuffle, so with high-cardinality keys a task holds
    nearly all of its input. This function first range-partitions by ``keys`` into partitions of
    about ``rows_per_task`` rows, which need no further shuffle. Hot keys with more rows than that
    use a regular aggregation, which distributes their work; there are fewer hot keys than tasks.
    Null is treated as a key value. ``df`` is scanned several times.
    """
    key_counts = df.groupBy(*(F.col(key).alias(f"hot_{key}") for key in keys)).count()
    hot_keys = F.broadcast(key_counts.filter(F.col("count") > rows_per_task))
    join_on = [F.col(key).eqNullSafe(F.col(f"hot_{key}")) for key in keys]
    num_tasks = compute_task_count(df.sparkSession, df.count(), rows_per_task)
    partitioned = df.join(hot_keys, join_on, "left_anti").repartitionByRange(
        num_tasks, *keys
    )
    return union_by_name(
        aggregate(partitioned), aggregate(df.join(hot_keys, join_on, "left_semi"))
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group-level aggregates to each row, like a window but without one task per group.

    Each aggregate is a pair of a function that can merge its own partial results (``sum``, ``min``
    or ``max``) and an input column. Groups are salted by the hash of ``spread_by``, so only partial
    aggregates are merged in a single task. Rows with a null key get null. ``df`` is scanned twice.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    partial_totals = salted.groupBy(*keys, "salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_totals = partial_totals.groupBy(*keys).agg(
        *(
            agg_func(F.col(name)).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ),
        F.collect_list("salt").alias("salt"),
    )
    replicated = group_totals.withColumn("salt", F.explode("salt"))
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, to ``df``, which may have hot keys.

    Rows are salted by the hash of ``spread_by``, and each lookup row is replicated only for the
    salts that occur with its key. ``df`` is scanned twice, first with its other columns pruned.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    replicated = materialize(
        salted.select(*keys, "salt").distinct().join(lookup, list(keys)), "lookup"
    )
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per group by ``order``, with ``rank`` after the key columns.

    Spark limits each group to ``top_n`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    non_key_columns = (name for name in df.columns if name not in keys)
    return df.select(*keys, rank.alias("rank"), *non_key_columns).filter(
        F.col("rank") <= top_n
    )
