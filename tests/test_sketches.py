"""Tests that estimates stay within their error bounds on inputs too large to sketch exactly."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support import day, get_physical_plan, collect_sorted_rows, run_sql
from tillhouse.days import ALL_DAYS, DayRange
from tillhouse.operators import sketches
from tillhouse.plans.devices import write_device_sketches
from tillhouse.queries import devices, duckdb_sql


def test_estimates_devices_for_any_period_from_stored_sketches(spark, warehouse):
    # Each day has 100,000 devices, half of which overlap with the previous day.
    starts_df = spark.range(500_000).selectExpr(
        f"date_add('{day(24)}', int(id div 100000)) AS dt",
        "string(id - id div 100000 * 50000) AS mid_id",
    )
    write_device_sketches(warehouse, ALL_DAYS, starts=starts_df)
    sketches_df = warehouse.device_sketches.read()
    assert all(
        len(sketch) < 33_000 for (sketch,) in collect_sorted_rows(sketches_df, "sketch")
    )

    # Days in the daily, week-to-date, month-to-date and all-time windows, from Thursday, January 30.
    window_days = np.array(
        [(1, 1, 1, 1), (1, 2, 2, 2), (1, 3, 1, 3), (1, 4, 2, 4), (1, 1, 3, 5)]
    )
    estimates = [
        row[1:]
        for row in collect_sorted_rows(sketches.running_device_estimates(sketches_df))
    ]
    assert np.array(estimates) == pytest.approx(50_000 * (window_days + 1), rel=0.03)
    weekend = sketches.estimate_devices(sketches_df, DayRange(day(26), day(27))).first()
    assert weekend.estimate == pytest.approx(150_000, rel=0.03)


def test_low_cardinality_device_counts_are_exact_with_null_and_empty_ids(
    spark, awkward_dir
):
    exact_counts = sorted(
        run_sql(awkward_dir, duckdb_sql("active_device_counts")).fetchall()
    )
    estimates = collect_sorted_rows(devices.approx_active_devices(spark, awkward_dir))
    assert [row[:4] for row in estimates] == [row[:4] for row in exact_counts]


def test_delay_percentiles_are_observed_values_within_rank_error(spark):
    events_df = spark.range(300_000, numPartitions=7).selectExpr(
        f"date '{day(0)}' AS dt",
        "CASE WHEN id < 3 THEN '' WHEN id < 40 THEN '3G' ELSE '4G' END AS network",
        "string(900000000000000001 + id * id % 1000003) AS server_time",
        "if(id % 10 = 9, 'soon', '-2') AS ett",
    )
    valid_pdf = events_df.where("ett = '-2'").toPandas()
    result = sketches.delay_percentiles(events_df).collect()
    assert len(result) == 3
    for row in result:
        delays = (
            valid_pdf[valid_pdf.network == row.network]
            .server_time.astype("int64")
            .to_numpy()
            + 2
        )
        assert row.event_count == len(delays)
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            assert value in delays
            assert (delays < value).mean() <= quantile + 0.005
            assert (delays <= value).mean() >= quantile - 0.005


def test_detects_heavy_hitters_in_long_tail_clicks(spark):
    clicks_df = spark.range(400_000, numPartitions=7).selectExpr(
        "if(id < 10, 'tiny', 'large') AS ad_id",
        """CASE WHEN id % 3 = 0 THEN 'robot' WHEN id >= 394000 THEN 'one percent'
                WHEN id % 150 = 1 THEN 'below half' ELSE string(id) END AS user_id""",
    )
    exact_counts = Counter(map(tuple, clicks_df.toPandas().to_numpy()))
    heavy_hitters = sketches.heavy_clickers(clicks_df).collect()
    assert {row.user_id for row in heavy_hitters if row.ad_id == "large"} == {
        "robot",
        "one percent",
    }
    assert sum(row.click_estimate for row in heavy_hitters if row.ad_id == "tiny") == 10
    for row in heavy_hitters:
        assert (
            abs(row.click_estimate - exact_counts[row.ad_id, row.user_id])
            <= 0.005 * row.ad_clicks
        )


def test_audience_overlap_for_nested_intersecting_and_disjoint_audiences(spark):
    audiences = {
        "10": range(200_000),
        "9": range(150_000, 400_000),
        "A": range(5),
        "a": range(9, 99),
    }
    bounds = [(ad_id, users[0], users[-1]) for ad_id, users in audiences.items()]
    clicks_df = spark.createDataFrame(
        bounds * 2, "ad_id string, low int, high int"
    ).selectExpr(
        "ad_id", "explode(cast(sequence(low, high) AS array<string>)) AS user_id"
    )
    pairs = collect_sorted_rows(sketches.audience_overlap(clicks_df))
    assert [pair[:2] for pair in pairs] == list(combinations(sorted(audiences), 2))
    for ad_a, ad_b, reach_a, reach_b, shared_users in pairs:
        users_a = set(audiences[ad_a])
        users_b = set(audiences[ad_b])
        assert (reach_a, reach_b) == pytest.approx(
            (len(users_a), len(users_b)), rel=0.03
        )
        assert shared_users == pytest.approx(
            len(users_a & users_b), abs=0.02 * len(users_a | users_b)
        )
        assert 0 <= shared_users <= min(reach_a, reach_b)


def test_audience_overlap_scales_group_count_and_returns_all_pairs(spark):
    clicks_df = spark.range(100).selectExpr(
        "string(id) AS ad_id", "string(id % 7) AS user_id"
    )
    overlap_df = sketches.audience_overlap(clicks_df, ads_per_group=5)
    assert collect_sorted_rows(overlap_df, "ad_a", "ad_b", "shared_users") == [
        (a, b, int(a) % 7 == int(b) % 7)
        for a, b in combinations(sorted(map(str, range(100))), 2)
    ]
    plan = get_physical_plan(overlap_df)
    assert (
        re.search(r"pmod\(hash\(ad_id#\d+, 42\), 21\)", plan) and "HashJoin" not in plan
    )
