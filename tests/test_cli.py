"""Tests for the CLI and Spark session helpers."""

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    make_click_line,
    day,
    add_row_ids,
    collect_sorted_rows,
    start_line,
)
from tillhouse.cli import build_parser, main
from tillhouse.cli.batch import STEPS
from tillhouse.days import DayRange
from tillhouse.plans.warehouse import REPORT_SCHEMAS
from tillhouse.queries import duckdb_sql
from tillhouse.session import run_concurrently, apply_tuning_defaults, clone_session
from tillhouse.sources.files import FileTables
from tillhouse.sources.targets import FolderTarget
from tillhouse.streaming.active_devices import ActiveDeviceCounter
from tillhouse.streaming.ad_clicks import AdClickJob, ClickFilter
from tillhouse.streaming.category_sales import CategorySales
from tillhouse.streaming.click_trend import ClickTrend
from tillhouse.streaming.log_dedup import LogDeduplicator
from tillhouse.streaming.payments import PaymentMatcher
from tillhouse.streaming.routing import ClickParser, LogRouter
from tillhouse.streaming.sessions import Sessionizer


def run(*args: object) -> None:
    main([str(arg) for arg in args])


@pytest.mark.parametrize("command", ["app-log", "device-reports", *STEPS])
def test_batch_commands_run_for_yesterday_by_default(command):
    assert build_parser().parse_args([command, "--warehouse", "w"]).days == DayRange.of(
        None
    )


def test_invalid_date_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("starts", "--warehouse", "w", "--days", "2025-13-01")
    assert "2025-13-01" in capsys.readouterr().err


def test_log_files_to_report_end_to_end(warehouse, tmp_path, capsys):
    log_path = tmp_path / "inbox" / "topic_start" / day(0).isoformat() / "app.log"
    log_path.parent.mkdir(parents=True)
    log_path.write_text("\n".join(map(start_line, "aab")))
    common_args = ("--warehouse", warehouse.root.path, "--days", day(0))

    run("load-logs", *common_args, "--inbox", tmp_path / "inbox")
    run("starts", *common_args)
    run("active-days", *common_args)
    run("device-reports", *common_args, "--report", "active_device_counts")
    run("report", "active_device_counts", *common_args)

    assert "|2025-01-06|2 " in capsys.readouterr().out
    assert warehouse.reports["silent_devices"].read().isEmpty()

    run("sql", "SELECT count(*) || ' starts' FROM detail_start_log", *common_args[:2])
    assert "3 starts" in capsys.readouterr().out


def test_trade_tables_to_serving_table_end_to_end(warehouse, awkward_dir, folder):
    common_args = (
        "--warehouse",
        warehouse.root.path,
        "--days",
        "2024-01-01..2024-01-02",
    )
    run("trade", *common_args, "--source", awkward_dir)
    run("export", *common_args, "--report", "daily_gmv", "--target", folder.path)

    expected_sql = f"{duckdb_sql('daily_gmv')} WHERE dt IN ('2024-01-01', '2024-01-02')"
    serving_df = FolderTarget(folder, REPORT_SCHEMAS).read("daily_gmv")
    assert_matches_sql(serving_df, awkward_dir, expected_sql)


def test_ad_clicks_command_accepts_threshold_and_prints_tables(feed, folder, capsys):
    feed.add(
        "ad_click_log", add_row_ids([(make_click_line("eager", "1", at(0)), at(0))] * 2)
    )
    io_args = ("--source", feed.folder, "--output", folder.path, "--target", "console")
    run("ad-clicks", *io_args, "--threshold", 2)
    assert collect_sorted_rows(AdClickJob(folder).blacklist.read(), "user_id") == [
        ("eager",)
    ]
    assert "ad_province_top" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "query", "read"),
    [
        (
            "filter-clicks",
            "blacklist_click_filter",
            lambda f: ClickFilter(f).accepted_clicks(),
        ),
        ("parse-clicks", "click_stream_parse", lambda f: ClickParser(f).clicks()),
        ("click-trend", "ad_click_trend", lambda f: ClickTrend(f).trend.read()),
        ("route-logs", "log_collect_and_route", lambda f: LogRouter(f).routed_lines()),
        ("dedup-logs", "stream_log_dedup", lambda f: LogDeduplicator(f).kept_lines()),
        (
            "live-devices",
            "stream_active_devices",
            lambda f: ActiveDeviceCounter(f).counts.read(),
        ),
        ("sessions", "stream_device_sessions", lambda f: Sessionizer(f).sessions()),
    ],
)
def test_streaming_commands(awkward_dir, folder, command, query, read):
    run(command, "--source", awkward_dir, "--output", folder.path)
    assert_matches_sql(read(folder), awkward_dir, duckdb_sql(query))


def test_streaming_trade_commands(spark, awkward_dir, folder):
    sales = CategorySales(folder / "sales", FileTables(spark, awkward_dir))
    run("category-sales", "--source", awkward_dir, "--output", sales.folder.path)
    assert_matches_sql(
        sales.hourly_sales(), awkward_dir, duckdb_sql("stream_category_sales")
    )

    matcher = PaymentMatcher(folder / "payments")
    run(
        "match-payments",
        "--source",
        awkward_dir,
        "--output",
        matcher.folder.path,
        "--close",
    )
    assert_matches_sql(
        matcher.outcomes(), awkward_dir, duckdb_sql("stream_order_payment_match")
    )


def test_every_step_handles_empty_warehouse(warehouse):
    for step in STEPS:
        run(step, "--warehouse", warehouse.root.path)
    assert all(table.read().isEmpty() for table in warehouse.tables().values())


def test_query_command_writes_result_to_parquet(spark, awkward_dir, folder):
    run("query", "sku_dimension", "--source", awkward_dir, "--output", folder.path)
    assert_matches_sql(
        spark.read.parquet(folder.path), awkward_dir, duckdb_sql("sku_dimension")
    )


def test_sql_over_raw_lines(feed, capsys):
    feed.add("event_log", [(1, '1|{"cm": {"mid": "found"}}', day(0))])
    run(
        "sql",
        "SELECT log_field(line, 'cm', 'mid') FROM event_log",
        "--source",
        feed.folder,
    )
    assert "found" in capsys.readouterr().out


def test_tuning_defaults_preserve_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "77")
    assert (
        apply_tuning_defaults(session).conf.get("spark.sql.shuffle.partitions") == "77"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_cloned_session_inherits_config_and_applies_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "77")
    session.conf.set("fs.store.region", "north")
    clone = clone_session(session, {"spark.sql.shuffle.partitions": "5"})
    assert clone.conf.getAll == session.conf.getAll | {
        "spark.sql.shuffle.partitions": "5"
    }
    assert session.conf.get("spark.sql.shuffle.partitions") == "77"


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
