"""Edge-case tests for the trade tables and reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    at,
    day,
    epoch_ms,
    make_event,
    add_row_ids,
    make_order,
    make_order_line,
    make_payment,
    collect_sorted_rows,
    make_upload_line,
    write_tables,
)
from tillhouse.queries import behaviour, sales, trade

CATEGORIES = {
    "base_category1": [(1, "top")],
    "base_category2": [(1, None, 1), (2, "orphan", 9)],
    "base_category3": [(1, "leaf", 1), (2, "lost", 2)],
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query against the given tables and ``CATEGORIES``."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **CATEGORIES, **tables)
    )


def make_sku(sku_id: int, day_offset: int, **more: object) -> dict:
    return {"id": sku_id, "dt": day(day_offset), "category3_id": 1, "tm_id": 3, **more}


def test_sku_dimension_drops_broken_category_hierarchies_but_keeps_null_names(ask):
    skus = [
        make_sku(1, 0),
        make_sku(2, 0, category3_id=2),
        make_sku(3, 0, category3_id=None),
    ]
    assert collect_sorted_rows(
        ask(trade.sku_dimension, sku_info=skus), "id", "category2_name"
    ) == [(1, None)]


def test_gmv_includes_cancellations_refunds_and_duplicates_but_skips_inactive_days(ask):
    orders = [
        make_order(1, 7, at(0), order_status="5", operate_time=at(1)),
        make_order(2, 7, None),
    ]
    payments = [make_payment(1, at(2))] * 2 + [
        make_payment(9, at(2), "-0.01"),
        make_payment(1, at(3), id=None),
    ]
    assert collect_sorted_rows(
        ask(trade.daily_gmv, order_info=orders, payment_info=payments)
    ) == [
        (day(0), 1, Decimal("10.00"), Decimal("0.00")),
        (day(2), 0, Decimal("0.00"), Decimal("19.99")),
    ]


def test_attributes_comment_to_signed_in_user(ask):
    lines = [
        (make_upload_line(make_event("comment", userid=8), uid=user_id), day(0))
        for user_id in ("7", None)
    ]
    orders = [make_order(1, 7, at(0)), make_order(2, None, at(0))]
    actions_df = ask(
        trade.user_actions, order_info=orders, event_log=add_row_ids(lines)
    )
    assert collect_sorted_rows(
        actions_df, "user_id", "order_count", "comment_count"
    ) == [
        (None, 1, 0),
        ("", 0, 1),
        ("7", 1, 1),
    ]


def test_brand_repurchase_counts_order_lines_and_resets_monthly(ask):
    report_df = ask(
        trade.brand_repurchase,
        order_info=[
            make_order(1, 7, at(24)),
            make_order(2, 8, at(25)),
            make_order(3, 7, at(26)),
        ],
        order_detail=[
            make_order_line(1, 5),
            make_order_line(1, 5),
            make_order_line(2, 5),
            make_order_line(3, 5),
        ],
        sku_info=[make_sku(5, offset) for offset in (24, 25, 26)],
    )
    assert collect_sorted_rows(
        report_df, "stat_date", "buycount", "buy_twice_ratio", "buy_three"
    ) == [
        (date(2025, 1, 30), 1, 1.0, 0),
        (date(2025, 1, 31), 2, 0.5, 0),
        (date(2025, 2, 1), 1, 0.0, 0),
    ]


def test_age_calculation_handles_leap_day_birthday(ask):
    order_times = [datetime(2022, 2, 28), datetime(2022, 3, 1)]
    tables = {
        "order_info": [
            make_order(order_id, 7, order_time)
            for order_id, order_time in enumerate(order_times)
        ],
        "order_detail": [make_order_line(0, 5), make_order_line(1, 5)],
        "user_info": [
            {"id": 7, "birthday": date(1992, 2, 29), "dt": t.date()}
            for t in order_times
        ],
    }
    assert collect_sorted_rows(
        ask(sales.sales_by_demographics, **tables), "age_band"
    ) == [(20,), (30,)]
    ages = [
        age for (age,) in collect_sorted_rows(ask(trade.sale_details, **tables), "age")
    ]
    assert ages == pytest.approx([30, 30 + 3 / 31 / 12])


def test_payment_reconciliation_assigns_each_status(ask):
    orders = [make_order(n, 7, at(0)) for n in range(1, 5)] + [
        make_order(5, 7, at(0), total_amount=None)
    ]
    payments = [
        *[make_payment(2, at(0))] * 2,
        make_payment(3, at(0), "9.99"),
        *(make_payment(4, at(0), id=payment_id) for payment_id in (1, 2)),
        make_payment(5, at(0)),
        make_payment(None, at(0)),
    ]
    result_df = ask(
        trade.payment_reconciliation, order_info=orders, payment_info=payments
    )
    assert dict(collect_sorted_rows(result_df, "order_id", "status")) == {
        None: "unknown_order",
        1: "unpaid",
        2: "paid",
        3: "underpaid",
        4: "overpaid",
        5: "no_amount",
    }


def test_user_history_closes_version_on_missing_user_but_not_missing_snapshot(ask):
    snapshots = [{"id": 1, "dt": day(n)} for n in (0, 2, 4)] + [{"id": 2, "dt": day(3)}]
    history_df = ask(trade.user_history, user_info=snapshots)
    assert collect_sorted_rows(
        history_df, "id", "start_date", "end_date", "is_current"
    ) == [
        (1, day(0), day(2), False),
        (1, day(4), day(4), True),
        (2, day(3), day(3), False),
    ]


def test_one_day_attribution_window_includes_both_bounds(ask):
    click_times = {
        1: at(0, milliseconds=-1),
        2: at(0),
        3: at(1),
        4: at(1, milliseconds=1),
    }
    clicks = [
        make_event("display", epoch_ms(t), action="2", goodsid=n)
        for n, t in click_times.items()
    ]
    attribution_df = ask(
        behaviour.click_to_order_attribution,
        event_log=[(1, make_upload_line(*clicks, uid="007"), day(5))],
        order_info=[make_order(1, 7, at(1))],
        order_detail=[make_order_line(1, sku_id) for sku_id in click_times],
    )
    assert collect_sorted_rows(attribution_df, "sku_id", "mid_id") == [
        (1, None),
        (2, "m1"),
        (3, "m1"),
        (4, None),
    ]


def test_discounts_exclude_non_comparable_orders(ask):
    order_totals = {1: Decimal(4), 2: Decimal(6), 3: None, 4: Decimal(1)}
    report_df = ask(
        sales.daily_discounts,
        order_info=[
            make_order(n, 7, at(0), total_amount=amount)
            for n, amount in order_totals.items()
        ],
        order_detail=[make_order_line(n, 5) for n in (1, 2, 3)],
    )
    assert collect_sorted_rows(report_df) == [
        (day(0), 4, 1, 1, Decimal(10), Decimal(1), 0.1)
    ]


def test_price_change_date_falls_in_post_change_window(ask):
    prices = {-2: Decimal(9), -1: None, 0: Decimal(5), 1: Decimal(5)}
    units = {-8: 1000, -7: 1, -1: 2, 0: 10, 6: 20, 7: 1000}
    response_df = ask(
        sales.price_change_response,
        sku_info=[make_sku(5, offset, price=price) for offset, price in prices.items()],
        order_info=[make_order(offset, 7, at(offset)) for offset in units],
        order_detail=[
            make_order_line(offset, 5, sku_num=quantity)
            for offset, quantity in units.items()
        ],
    )
    assert collect_sorted_rows(response_df) == [
        (5, day(0), Decimal(9), Decimal(5), 3, 30, 7, 7, 3 / 7, 30 / 7)
    ]
