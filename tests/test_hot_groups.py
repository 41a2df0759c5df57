"""Skew-handling helpers match plain window functions and spread hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, create_df, collect_sorted_rows
from tillhouse.operators import ordering
from tillhouse.operators.grouping import (
    top_per_group,
    with_group_totals,
    salted_left_join,
)
from tillhouse.queries import all_queries, duckdb_sql

NUM_ROWS = 3000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with half the rows on one key and a long run of null values."""
    rng = Random(2)

    def make_row(time: int) -> tuple:
        key = rng.choice(["hot", rng.choice([None, *"abcxyz"])])
        return (
            key,
            time,
            None if 500 < time < 2500 else rng.choice([None, rng.randrange(9)]),
        )

    return create_df(
        spark, "key string, time int, value int", map(make_row, range(NUM_ROWS))
    )


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs are partitioned like large ones."""
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(coalesce_key, "false")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset(coalesce_key)


def test_previous_values_propagate_across_partitions(rows, many_tasks):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "previous", F.last("value", ignorenulls=True).over(preceding_window)
    )
    result_df = ordering.with_previous(rows, ["key"], ["time"], "value", "previous")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)

    partition_sizes_df = (
        rows.sparkSession.read.parquet(*result_df.inputFiles()).groupBy("slice").count()
    )
    assert max(count for _, count in partition_sizes_df.collect()) < NUM_ROWS / 6


def test_prefix_sums_accumulate_across_partitions(rows, many_tasks):
    preceding_window = Window.orderBy(F.desc("time")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.withColumn(
        "before", F.coalesce(F.sum("value").over(preceding_window), F.lit(0))
    )
    result_df = ordering.with_exclusive_prefix_sum(
        rows, [F.desc("time")], F.col("value"), "before"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("name", ["click_to_order_attribution", "user_rfm_scores"])
def test_query_results_are_independent_of_partitioning(
    spark, awkward_dir, many_tasks, name
):
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), awkward_dir, duckdb_sql(name)
    )


def test_salted_group_totals(rows):
    keyed_df = rows.dropna(subset="key")
    key_window = Window.partitionBy("key")
    expected_df = keyed_df.select(
        "key", "time", F.sum("value").over(key_window), F.min("time").over(key_window)
    )
    result_df = with_group_totals(
        keyed_df,
        ["key"],
        "time",
        total=(F.sum, F.col("value")),
        first=(F.min, F.col("time")),
    )
    assert collect_sorted_rows(
        result_df, "key", "time", "total", "first"
    ) == collect_sorted_rows(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark, rows, many_tasks):
    lookup_df = create_df(
        spark, "key string, name string", [("hot", "H"), ("a", "A"), ("unused", "U")]
    )
    result_df = salted_left_join(rows.hint("merge"), lookup_df, ["key"], "time")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        rows.join(lookup_df, "key", "left")
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("name")
    )
    assert max(count for _, count in partition_counts_df.collect()) < NUM_ROWS / 10


def test_top_per_group_applies_partial_limit_before_shuffle(rows, capsys):
    top_per_group(rows.repartition(3), ["key"], ["time"], 2).explain()
    assert "2, Partial" in capsys.readouterr().out
