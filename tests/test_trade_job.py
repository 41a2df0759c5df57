"""Tests for the nightly trade job, including reruns and failures, and order status history."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    day,
    create_df,
    make_order,
    make_order_line,
    make_payment,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.days import ALL_DAYS, DayRange
from tillhouse.plans import trade
from tillhouse.plans.order_history import merge_order_history, order_history
from tillhouse.plans.warehouse import REPORT_SCHEMAS
from tillhouse.queries import duckdb_sql
from tillhouse.sources.files import FileTables
from tillhouse.sources.targets import FolderTarget

# One buyer orders on two days. The first order is updated on day two, so it is extracted twice.
TRADE_TABLES = {
    "order_info": [
        make_order(1, 7, at(0), operate_time=at(1)),
        make_order(2, 7, at(1, hours=23)),
    ],
    "order_detail": [
        make_order_line(1, 5),
        make_order_line(2, 5),
        make_order_line(2, 5, id=None),
    ],
    "payment_info": [
        make_payment(1, at(1)),
        make_payment(1, at(1), id=None),
        make_payment(2, None),
    ],
    "user_info": [{"id": 7, "birthday": date(2000, 1, 6), "dt": day(0)}],
    "sku_info": [
        {"id": 5, "tm_id": 3, "category3_id": 1, "dt": day(n)} for n in (0, 1)
    ],
    "base_category1": [(1, "top")],
    "base_category2": [(1, "middle", 1)],
    "base_category3": [(1, "leaf", 1)],
}


@pytest.fixture
def shop(spark, tmp_path):
    return FileTables(spark, write_tables(tmp_path / "shop", **TRADE_TABLES))


def test_incremental_runs_with_retry_match_full_backfill(
    warehouse, shop, folder, monkeypatch
):
    target = FolderTarget(folder, REPORT_SCHEMAS)

    def raise_connection_error(*args):
        raise ConnectionError

    trade.run_trade(warehouse, shop, day(0), target)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(trade, "write_sale_details", raise_connection_error)
        trade.run_trade(warehouse, shop, day(1), target)
    trade.run_trade(warehouse, shop, day(1), target)

    results = {
        "trade_warehouse_run": trade.trade_overview(warehouse, ALL_DAYS),
        "trade_detail_clean": trade.audit_cleaning_counts(warehouse, ALL_DAYS),
        "sale_details": warehouse.sale_details.read(),
        "daily_gmv": target.read("daily_gmv"),
        "conversion_funnel": target.read("conversion_funnel"),
        "brand_repurchase": target.read("brand_repurchase"),
    }
    for query_name, result_df in results.items():
        assert_matches_sql(result_df, shop.folder.path, duckdb_sql(query_name))
    assert collect_sorted_rows(results["daily_gmv"]) == [
        (day(0), 1, Decimal(10), Decimal(0)),
        (day(1), 1, Decimal(10), Decimal(10)),
    ]
    assert collect_sorted_rows(
        results["brand_repurchase"], "buycount", "buy_twice"
    ) == [(1, 0), (1, 1)]


def test_empty_reimport_clears_staging_and_raw_partitions(
    spark, warehouse, shop, empty_dir
):
    trade.import_tables(warehouse, shop, ALL_DAYS, ["order_info"])
    trade.load_staged(warehouse, ALL_DAYS)
    assert warehouse.staged_trade["payment_info"].stored_days() == []

    trade.import_tables(warehouse, FileTables(spark, empty_dir), day(1))
    trade.load_staged(warehouse, day(1))
    assert collect_sorted_rows(
        warehouse.raw_trade["order_info"].read(), "id", "dt"
    ) == [(1, day(0))]


@pytest.mark.parametrize(
    ("table", "pushed_filter"),
    [
        ("order_info", "GreaterThanOrEqual(operate_time,2025-01-07T00:00)"),
        ("order_detail", "GreaterThanOrEqual(order_id,2)"),
        ("payment_info", "LessThan(payment_time,2025-01-08T00:00)"),
        ("user_info", "GreaterThanOrEqual(dt,2025-01-07)"),
    ],
)
def test_daily_extract_pushes_filter_down_to_source(shop, table, pushed_filter):
    assert pushed_filter in get_physical_plan(
        trade.extract(shop, table, DayRange.of(day(1)))
    )


@pytest.mark.parametrize(
    "runs", [[ALL_DAYS], [day(0), day(1), day(1), day(3), day(1), day(0)]]
)
def test_order_history_matches_across_backfill_and_incremental_merges(
    spark, warehouse, runs
):
    statuses_by_order = {1: ["1", "2", "1"], 2: ["1", "1", "4"], 3: [None, None, ""]}
    feed_rows = [
        (order_id, status, at(0), day(offset))
        for order_id, statuses in statuses_by_order.items()
        for status, offset in zip(statuses, (0, 1, 3))
    ]
    schema = "id bigint, order_status string, create_time timestamp_ntz, dt date"
    for days in runs:
        merge_order_history(warehouse, days, feed=create_df(spark, schema, feed_rows))
    assert collect_sorted_rows(order_history(warehouse)) == [
        (1, day(0), day(0), "1"),
        (1, day(1), day(2), "2"),
        (1, day(3), date.max, "1"),
        (2, day(0), day(2), "1"),
        (2, day(3), date.max, "4"),
        (3, day(0), day(2), None),
        (3, day(3), date.max, ""),
    ]
