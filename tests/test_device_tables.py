"""Tests for device tables: rollups, first-seen dates, profiles and late-arriving logs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    list_data_files,
    day,
    create_df,
    add_row_ids,
    get_physical_plan,
    collect_sorted_rows,
    start_line,
)
from tillhouse.days import ALL_DAYS, DayRange, collect_distinct_days
from tillhouse.operators import device_rollups
from tillhouse.operators.device_reports import NIGHTLY_REPORTS
from tillhouse.operators.device_rollups import (
    GRAINS,
    extract_daily_values,
    concat_attribute_values,
    find_new_period_values,
)
from tillhouse.operators.starts import build_start_details
from tillhouse.plans import app_log, devices, late_logs, raw_logs
from tillhouse.queries import duckdb_sql
from tillhouse.sources.files import FileTables
from tillhouse.sources.schemas import COMMON_KEYS, START_TOPIC


@pytest.fixture
def starts(spark, awkward_dir):
    return build_start_details(FileTables(spark, awkward_dir).table("start_log"))


def start_log(spark, lines, first_id=1):
    return create_df(spark, "start_log", add_row_ids(lines, first_id))


def run_rollups(warehouse, lines, days=ALL_DAYS):
    """Run the rollups for ``days`` and return the weekly rollup."""
    starts_df = build_start_details(start_log(warehouse.spark, lines))
    app_log.write_active_days(warehouse, days, starts=starts_df)
    app_log.write_active_periods(warehouse, days)
    tables = (warehouse.active_devices["week"], warehouse.device_values["week"])
    return concat_attribute_values(*(table.read() for table in tables), "week")


def test_values_are_distinct_sorted_and_not_split_on_delimiter(warehouse):
    lines = [
        (start_line("m", md="b|a", uid="7"), day(0)),
        (start_line("m", md="a", uid=""), day(6)),
    ]
    assert collect_sorted_rows(
        run_rollups(warehouse, lines * 2), "period", "model", "user_id", "area"
    ) == [("2025-01-06_2025-01-12", "a|b|a", "|7", "")]


@pytest.mark.parametrize("busy_device", ["farm", None])
def test_skewed_device_yields_one_row_and_is_partitioned_by_value(
    warehouse, busy_device
):
    times = [str(n) for n in range(25_000)]
    lines = [(start_line(busy_device, t=time, ar="XA"), day(0)) for time in times]
    lines += [(start_line(busy_device, t="0"), day(1)), (start_line("m"), day(0))]
    assert set(
        collect_sorted_rows(run_rollups(warehouse, lines), "mid_id", "area", "app_time")
    ) == {
        (busy_device, "XA", "|".join(sorted(times))),
        ("m", "", ""),
    }
    assert [warehouse.active_devices[grain].read().count() for grain in GRAINS] == [
        3,
        2,
        2,
    ]
    plan = get_physical_plan(
        extract_daily_values(build_start_details(start_log(warehouse.spark, lines[:9])))
    )
    assert re.search(r"hashpartitioning\(.*value#", plan) and "collect_" not in plan


def get_max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_partition_size_stays_bounded_as_value_count_grows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(device_rollups, "VALUES_PER_TASK", 640)
    keys = [key for key in COMMON_KEYS.values() if key != "mid"]
    lines = [
        (start_line(f"m{n}", **dict.fromkeys(keys, "x")), day(0)) for n in range(1200)
    ]
    weekly_df = run_rollups(warehouse, lines)
    daily_df = warehouse.device_values["day"].read()

    assert daily_df.count() == 1200 * len(keys)
    assert (
        get_max_partition_size(
            extract_daily_values(build_start_details(start_log(spark, lines)))
        )
        < 2 * 640
    )
    assert (
        get_max_partition_size(
            find_new_period_values(daily_df, daily_df.limit(0), "week")
        )
        < 2 * 640
    )
    assert get_max_partition_size(weekly_df) * len(keys) < 2 * 640


@pytest.mark.parametrize("busy_device, quiet_device", [("farm", None), (None, "")])
def test_skewed_device_is_split_across_partitions_without_data_loss(
    spark, warehouse, monkeypatch, busy_device, quiet_device
):
    monkeypatch.setattr(device_rollups, "VALUES_PER_TASK", 320)
    times = [str(n) for n in range(500)]
    lines = [(start_line(busy_device, t=time, ar="XA"), day(0)) for time in times[:400]]
    lines += [
        (start_line(busy_device, t=time, ar="XA"), day(1)) for time in times[390:]
    ]
    lines += [(start_line(quiet_device, t="0"), day(n)) for n in (0, 0, 1)]
    run_rollups(warehouse, lines, day(0))
    weekly_rows = collect_sorted_rows(
        run_rollups(warehouse, lines, day(1)), "area", "mid_id", "app_time"
    )
    assert weekly_rows == [
        ("", quiet_device, "0"),
        ("XA", busy_device, "|".join(sorted(times))),
    ]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    assert (
        get_max_partition_size(
            extract_daily_values(build_start_details(start_log(session, lines)))
        )
        < 100
    )


def test_incremental_run_adds_only_new_values_and_rerun_removes_stale_values(warehouse):
    lines = [
        (start_line("m", md=model), day(n))
        for model, n in [("a", 0), ("a", 1), ("b", 1)]
    ]
    values_table = warehouse.device_values["week"]
    run_rollups(warehouse, [*lines, (start_line("m", md="wrong"), day(0))], day(0))
    files_before = list_data_files(values_table.folder)
    assert collect_sorted_rows(run_rollups(warehouse, lines, day(1)), "model") == [
        ("a|b|wrong",)
    ]
    assert files_before < list_data_files(values_table.folder) and collect_sorted_rows(
        values_table.read([day(1)]), "value"
    ) == [("b",)]
    assert collect_sorted_rows(run_rollups(warehouse, [], day(0)), "model") == [
        ("a|b",)
    ]


def test_run_overwrites_only_its_day_week_and_month_partitions(spark, warehouse):
    lines = [(start_line(f"m{n}"), day(n)) for n in (-7, 0, 1, 7)]
    app_log.write_starts(warehouse, ALL_DAYS, lines=start_log(spark, lines))
    app_log.write_active_days(warehouse, ALL_DAYS)
    app_log.write_active_periods(warehouse, ALL_DAYS)
    tables = warehouse.active_devices
    files_before = {
        grain: list_data_files(table.folder) for grain, table in tables.items()
    }
    rows_before = {
        grain: collect_sorted_rows(table.read()) for grain, table in tables.items()
    }

    app_log.write_active_days(warehouse, day(1))
    app_log.write_active_periods(warehouse, day(1))

    for grain, first_day in {"day": day(1), "week": day(0), "month": day(-5)}.items():
        replaced_files = files_before[grain] - list_data_files(tables[grain].folder)
        assert {name.split("/")[0] for name in replaced_files} == {
            f"first_day={first_day}"
        }
        assert collect_sorted_rows(tables[grain].read()) == rows_before[grain]


def test_reports_require_only_monthly_rollup_for_prior_months(
    warehouse, starts, awkward_dir
):
    app_log.write_active_days(warehouse, ALL_DAYS, starts=starts)
    app_log.write_active_periods(warehouse, ALL_DAYS)
    app_log.write_active_days(
        warehouse, "2023-12-01..2024-01-31", starts=starts.limit(0)
    )

    app_log.write_device_reports(warehouse, "2024-02-29..2024-03-01")
    for name in NIGHTLY_REPORTS:
        expected_sql = f"{duckdb_sql(name)} WHERE dt >= '2024-02-29'"
        assert_matches_sql(warehouse.reports[name].read(), awkward_dir, expected_sql)


def test_merge_new_devices_is_order_independent_and_idempotent(
    warehouse, starts, awkward_dir
):
    days = collect_distinct_days(starts)
    for run_days in (DayRange(days[4], days[-1]), days[0], DayRange(days[0], days[5])):
        devices.merge_new_devices(warehouse, run_days, activity=starts)
    assert_matches_sql(
        warehouse.new_devices.read(), awkward_dir, duckdb_sql("new_devices")
    )


def test_incremental_profiles_with_reruns_and_gaps_match_full_run(
    warehouse, starts, awkward_dir
):
    days = collect_distinct_days(starts)
    warehouse.starts.replace_days(starts, ALL_DAYS)
    for run_day in (
        days[0],
        days[1],
        days[1],
        days[2],
        days[7],
        days[-2],
        days[-1],
        days[-1],
    ):
        devices.update_device_profiles(warehouse, run_day)
    profiles_df = devices.current_device_profiles(warehouse)
    assert_matches_sql(profiles_df, awkward_dir, duckdb_sql("device_activity_profile"))


def test_late_lines_rewrite_only_affected_partitions_and_are_counted_once(
    spark, warehouse
):
    on_time_lines = [
        (start_line("a"), day(0)),
        (start_line("a"), day(1)),
        (start_line("b"), day(1)),
    ]
    raw_logs.append_lines(
        warehouse, START_TOPIC, start_log(spark, on_time_lines), "archive", ALL_DAYS
    )
    assert late_logs.ingest_late_starts(warehouse, start_log(spark, [])) == []
    unaffected_partition = warehouse.device_days.folder / f"dt={day(1)}"
    files_before = list_data_files(unaffected_partition)

    late_lines = [
        (start_line("b"), day(0)),
        ('{"start', day(1)),
        (start_line("c"), day(2)),
    ]
    for _ in range(2):
        assert late_logs.ingest_late_starts(
            warehouse, start_log(spark, late_lines)
        ) == [day(0)]
        assert collect_sorted_rows(late_logs.restated_counts(warehouse)) == [
            (day(0), 1, 1, 2, 1, 2),
            (day(1), 0, 2, 2, 1, 0),
        ]
    assert files_before and list_data_files(unaffected_partition) == files_before


def test_line_ingested_by_nightly_job_is_not_counted_as_late(spark, warehouse):
    collector_df = start_log(spark, [(start_line("a"), day(0))])
    raw_logs.ingest_collected(warehouse, collector_df, day(0))
    late_logs.ingest_late_starts(warehouse, collector_df)
    assert collect_sorted_rows(late_logs.restated_counts(warehouse)) == [
        (day(0), 0, 1, 1, 1, 1)
    ]
