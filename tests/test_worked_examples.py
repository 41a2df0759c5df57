"""Tests for analytical queries on small inputs with hand-calculated expected results."""

from decimal import Decimal

import pytest

from tests.support import (
    at,
    make_click_line,
    day,
    epoch_ms,
    make_event,
    add_row_ids,
    make_order,
    make_order_line,
    make_payment,
    collect_sorted_rows,
    start_line,
    make_upload_line,
    write_tables,
)
from tillhouse.queries import all_queries

# Leaf categories 1 and 2 roll up to top-level category 1, and leaf 3 to top-level category 2.
CATEGORIES = {
    "base_category1": [(1, "one"), (2, "two")],
    "base_category2": [(10, "ten", 1), (20, "twenty", 2)],
    "base_category3": [(1, "a", 10), (2, "b", 10), (3, "c", 20)],
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that adds row IDs to log tables, runs a query and collects sorted rows."""

    def run_query(query_name: str, **tables: list) -> list[tuple]:
        log_tables = {
            table: add_row_ids(rows)
            for table, rows in tables.items()
            if table.endswith("_log")
        }
        input_dir = write_tables(tmp_path, **CATEGORIES, **tables | log_tables)
        return collect_sorted_rows(all_queries()[query_name](spark, input_dir))

    return run_query


def make_sku(sku_id: int, day_offset: int, leaf: int = 1, **more: object) -> dict:
    return {"id": sku_id, "dt": day(day_offset), "category3_id": leaf, **more}


def test_notification_funnel(ask):
    created, shown, opened = (
        make_event("notification", action=action, type="1") for action in "123"
    )
    lines = [
        make_upload_line(created, shown, shown, shown, shown, opened),
        make_upload_line(opened, opened, mid=""),
    ]
    lines.append(make_upload_line(make_event("notification", action="4")))
    assert ask("notification_funnel", event_log=[(line, day(0)) for line in lines]) == [
        (day(0), None, 0, 0, 0, 0, None),
        (day(0), "1", 1, 4, 3, 1, 0.75),
    ]


def test_page_load_health(ask):
    outcomes = [("1", "50"), ("2", "2"), ("2", "4"), ("2", "slow"), ("3", "90")]
    load_events = [
        make_event("loading", action=action, loading_time=duration)
        for action, duration in outcomes
    ]
    line = make_upload_line(*load_events, make_event("newsdetail", action="3"), nw="4G")
    assert ask("page_load_health", event_log=[(line, day(0))]) == [
        (day(0), "product_list", "4G", 4, 1, 0.25, 3.0),
        (day(0), "product_page", "4G", 1, 1, 1.0, None),
    ]


def test_repurchase_intervals(ask):
    purchases = [(7, 0), (7, 0), (7, 2), (7, 12), (8, 0), (8, 3), (None, 0), (None, 1)]
    assert ask(
        "repurchase_intervals",
        order_info=[
            make_order(n, user_id, at(offset))
            for n, (user_id, offset) in enumerate(purchases)
        ],
        order_detail=[make_order_line(n, 5) for n in range(len(purchases))],
        sku_info=[make_sku(5, offset) for offset in range(13)],
    ) == [(1, 3, 5.0, 3, pytest.approx(2 / 3))]


def test_user_click_trend(ask):
    old_ts = at(0)
    recent_ts = at(0, minutes=30)
    latest_ts = at(0, minutes=61)
    lines = [
        (make_click_line("u", "1", old_ts), old_ts),
        (make_click_line("u", "1", recent_ts), recent_ts),
    ]
    lines += [
        (make_click_line("u", "2", recent_ts), latest_ts),
        (make_click_line("v", "1", old_ts), latest_ts),
    ]
    assert ask("user_click_trend", ad_click_log=lines) == [
        (old_ts, "v", 1),
        (recent_ts, "u", 2),
    ]


def test_device_retention_cohorts(ask):
    starts = [
        ("a", "y", 0),
        ("a", "x", 0),
        ("a", "w", 2),
        ("b", "x", 0),
        ("c", None, 2),
    ]
    lines = [
        (start_line(mid, sr=source), day(n))
        for mid, source, n in [*starts, (None, "x", 0)]
    ]
    assert ask("device_retention_cohorts", start_log=lines) == [
        (day(0), "x", 0, 2, 2, 1.0),
        (day(0), "x", 2, 2, 1, 0.5),
        (day(2), None, 0, 1, 1, 1.0),
    ]


def test_weekly_device_lifecycle(ask):
    active_days = {"stays": (0, 7, 14), "returns": (6, 20), "lapses": (13,), None: (0,)}
    lines = [
        (start_line(mid), day(n))
        for mid, offsets in active_days.items()
        for n in offsets
    ]
    assert ask("weekly_device_lifecycle", start_log=lines) == [
        (day(0), 2, 2, 0, 0, 0),
        (day(7), 2, 1, 1, 0, 1),
        (day(14), 2, 0, 1, 1, 1),
    ]


def test_log_quality_daily(ask):
    line = start_line("a", t=str(epoch_ms(at(0))))
    starts = [(line, day(0)), (None, day(0)), (None, day(0)), (start_line(""), day(0))]
    uploads = [
        ("no pipe", day(0)),
        ("no pipe", day(0)),
        (make_upload_line(t="5"), day(0)),
    ]
    assert ask(
        "log_quality_daily", start_log=[*starts, (line, day(1))], event_log=uploads
    ) == [
        ("topic_event", day(0), 3, 2, 0, 1, 1),
        ("topic_start", day(0), 4, 2, 1, 0, 0),
        ("topic_start", day(1), 1, 0, 0, 1, 1),
    ]


def test_release_health(ask):
    starts = [("a", "1", "2"), ("a", "2", "-1"), ("", "1", "4"), ("b", "1", "1.5")]
    lines = [
        start_line(mid, vn="1.0", action=action, loading_time=duration)
        for mid, action, duration in starts
    ]
    errors = [
        make_upload_line(make_event("error"), make_event("error"), vn=version)
        for version in ("1.0", "2.0", "")
    ]
    assert ask(
        "release_health",
        start_log=[(line, day(0)) for line in lines],
        event_log=[(line, day(0)) for line in errors],
    ) == [("1.0", 4, 1, 2, 3.0, 2, 0.25, 0.5), ("2.0", 0, 0, 0, None, 2, None, None)]


def test_top_app_errors(ask):
    first_upload = make_upload_line(
        *(make_event("error", errorBrief=brief) for brief in [*"abcdeeef", None])
    )
    second_upload = make_upload_line(
        make_event("error", errorBrief="f", errorDetail="trace"), mid="m2"
    )
    assert ask(
        "top_app_errors", event_log=[(first_upload, day(1)), (second_upload, day(0))]
    ) == [
        ("", 1, "f", 2, 2, day(0), "trace"),
        ("", 2, "e", 1, 3, day(1), None),
        ("", 3, "a", 1, 1, day(1), None),
        ("", 4, "b", 1, 1, day(1), None),
        ("", 5, "c", 1, 1, day(1), None),
    ]


def test_product_engagement(ask):
    displays = [("1", "5"), ("1", "05"), ("2", 5), ("1", "five")]
    line = make_upload_line(
        *(
            make_event("display", action=action, goodsid=sku_id)
            for action, sku_id in displays
        ),
        make_event("newsdetail", action="2", goodsid="5"),
        make_event("newsdetail", action="1", goodsid="9"),
        make_event("favorites", course_id=6),
    )
    assert ask(
        "product_engagement",
        event_log=[(line, day(0))],
        order_info=[make_order(1, 7, at(0))],
        order_detail=[
            make_order_line(1, 6),
            make_order_line(1, 6),
            make_order_line(1, None),
        ],
    ) == [(5, 2, 1, 1, 0, 0, 0.5), (6, 0, 0, 0, 1, 1, None)]


def test_browse_funnel(ask):
    def make_funnel_row(
        sku_id: int, impression_ts: int, click_ts: int, view_ts: int, favorite_ts: int
    ) -> tuple:
        return make_upload_line(
            make_event("display", impression_ts, action="1", goodsid=sku_id),
            make_event("display", click_ts, action="2", goodsid=sku_id),
            make_event("newsdetail", view_ts, action="2", goodsid=sku_id),
            make_event("favorites", favorite_ts, course_id=sku_id),
        ), day(0)

    event_times = [(1, 1, 1, 1), (1, 2, 4, 3), (1, 3, 2, 4), (2, 1, 3, 4)]
    lines = [
        make_funnel_row(sku_id, *timestamps)
        for sku_id, timestamps in enumerate(event_times)
    ]
    assert ask("browse_funnel", event_log=lines * 2) == [(day(0), 4, 3, 2, 1)]


def test_in_app_ad_performance(ask):
    steps = [("1", "1"), ("2", "2"), ("3", "2"), ("4", "2"), ("4", "1"), ("5", "1")]
    events = [
        make_event("ad", action=action, content=result, source="3")
        for action, result in steps
    ]
    lines = [
        make_upload_line(*events),
        make_upload_line(events[3], events[4], make_event("ad", action="5"), mid=""),
    ]
    assert ask(
        "in_app_ad_performance", event_log=[(line, day(0)) for line in lines]
    ) == [
        (day(0), None, None, 0, 0, 0, 1, 0, None),
        (day(0), "3", None, 2, 1, 4, 1, 1, 0.25),
    ]


def test_category_sales_rollup(ask):
    rows = ask(
        "category_sales_rollup",
        order_info=[make_order(1, 7, at(0)), make_order(2, None, at(0))],
        order_detail=[
            make_order_line(1, 5),
            make_order_line(1, 6),
            make_order_line(2, 5),
            make_order_line(2, 99),
        ],
        sku_info=[make_sku(5, 0), make_sku(6, 0, leaf=2)],
    )
    assert [row[1:] for row in rows] == [
        (0, None, None, None, 2, 1, 8, 20),
        (1, None, None, None, 1, 0, 2, 5),
        (1, 1, None, None, 2, 1, 6, 15),
        (2, None, None, None, 1, 0, 2, 5),
        (2, 1, 10, None, 2, 1, 6, 15),
        (3, None, None, None, 1, 0, 2, 5),
        (3, 1, 10, 1, 2, 1, 4, 10),
        (3, 1, 10, 2, 1, 1, 2, 5),
    ]


def test_top_skus_per_category(ask):
    order_lines = [make_order_line(1, n) for n in range(12)] + [
        make_order_line(1, 11),
        make_order_line(2, 11),
    ]
    assert ask(
        "top_skus_per_category",
        order_info=[make_order(1, 7, at(0)), make_order(2, 7, at(6))],
        order_detail=order_lines,
        sku_info=[*(make_sku(n, 0) for n in range(12)), make_sku(11, 6, leaf=3)],
    ) == [
        (day(0), 1, 1, 11, 4, 10),
        *((day(0), 1, n + 2, n, 2, 5) for n in range(9)),
        (day(0), 2, 1, 11, 2, 5),
    ]


def test_buyer_cohort_value(ask):
    orders = [
        make_order(1, 7, at(0)),
        make_order(2, 8, at(6), total_amount=None),
        make_order(3, 7, at(14)),
    ]
    orders += [make_order(4, 9, at(7)), make_order(5, 6, None)]
    assert ask("buyer_cohort_value", order_info=orders) == [
        (day(0), 0, 2, 2, 10, 10, 5.0),
        (day(0), 1, 2, 0, 0, 10, 5.0),
        (day(0), 2, 2, 1, 10, 20, 10.0),
        (day(7), 0, 1, 1, 10, 10, 10.0),
        (day(7), 1, 1, 0, 0, 10, 10.0),
    ]


def test_ban_threshold_replay(ask):
    steady_clicks = [
        (make_click_line("07", "1", at(0)), at(0, seconds=5 * n)) for n in range(6)
    ]
    burst_clicks = [(make_click_line("visitor", "1", at(0)), at(0))] * 10
    orders = [make_order(1, 7, None)]
    assert ask(
        "ban_threshold_replay",
        ad_click_log=steady_clicks + burst_clicks,
        order_info=orders,
    ) == [
        (3, 2, 1, 13, 3),
        (5, 2, 1, 15, 1),
        (10, 1, 0, 16, 0),
        (20, 0, 0, 16, 0),
    ]


def test_sku_snapshot_changes(ask):
    nan_weight = {"weight": float("nan")}
    low_price = {"price": Decimal(1)}
    high_price = {"price": Decimal(2)}
    old_snapshot = [
        make_sku(1, 0, **nan_weight),
        make_sku(2, 0, **low_price, sku_name="a"),
        make_sku(3, 0, **low_price),
    ]
    new_snapshot = [
        make_sku(1, 4, **nan_weight),
        make_sku(2, 4, **high_price, sku_name="A"),
        make_sku(4, 4, **high_price),
    ]
    assert ask("sku_snapshot_changes", sku_info=old_snapshot + new_snapshot) == [
        (2, day(4), "update", "price,sku_name", 1, 2),
        (3, day(4), "delete", None, 1, None),
        (4, day(4), "insert", None, None, 2),
    ]


def test_price_change_response_is_flat_for_constant_sales_in_partial_windows(ask):
    rows = ask(
        "price_change_response",
        sku_info=[
            make_sku(5, offset, price=Decimal(offset)) for offset in (0, 2, 9, 19, 25)
        ],
        order_info=[make_order(offset, 7, at(offset)) for offset in range(20)],
        order_detail=[make_order_line(offset, 5) for offset in range(20)],
    )
    assert [row[4:] for row in rows] == [
        (4, 14, 2, 7, 2.0, 2.0),
        (14, 14, 7, 7, 2.0, 2.0),
        (14, 2, 7, 1, 2.0, 2.0),
        (4, 0, 2, 0, 2.0, None),
    ]


def test_event_field_drift(ask):
    event = make_event("active_foreground", push_id=None, Access="1")
    lines = [
        (make_upload_line(event, 7), day(0)),
        (make_upload_line(event, {**event, "kv": "none"}), day(3)),
    ]
    lines.append(
        (
            make_upload_line(
                make_event("active_background", active_source="1"), make_event("new")
            ),
            day(1),
        )
    )
    assert [row[1:] for row in ask("event_field_drift", event_log=lines)] == [
        ("active_background", "active_source", 1, 1, day(1), day(1), "complete"),
        ("active_foreground", "Access", 3, 2, day(0), day(3), "unexpected"),
        ("active_foreground", "access", 3, 0, None, None, "missing"),
        ("active_foreground", "push_id", 3, 2, day(0), day(3), "partial"),
    ]


def test_customer_profile_run(ask):
    starts = [
        ("a", "late", 1),
        ("", None, 0),
        ("b", "first", 0),
        ("b", "early", 0),
        ("c", "x", 2),
    ]
    assert ask(
        "customer_profile_run",
        user_info=[
            {"id": n, "dt": day(n > 6), "user_level": "gold"} for n in (6, 7, 8)
        ],
        start_log=[
            (start_line(mid, uid="07", sr=source), day(n)) for mid, source, n in starts
        ],
        order_info=[
            make_order(1, 7, at(0)),
            make_order(2, 7, at(1), total_amount=None),
            make_order(3, 7, at(2)),
        ],
        order_detail=[make_order_line(1, n) for n in (6, 5, 99, 99)]
        + [make_order_line(3, 6)],
        payment_info=[
            make_payment(1, at(1), "4.00", user_id=7),
            make_payment(1, at(2), user_id=7),
        ],
        sku_info=[make_sku(5, 0), make_sku(6, 0, leaf=3), make_sku(6, 2, leaf=3)],
    ) == [
        (7, "gold", "first", 2, day(1), 2, 2, 10, day(1), 4, 1),
        (8, "gold", None, 0, None, 0, 0, 0, None, 0, None),
    ]


def test_reports_device_churn_on_day_without_activity(ask):
    rows = ask("quiet_day_device_reports", start_log=[(start_line("a"), day(0))])
    assert [row[0] for row in rows] == [day(n) for n in range(-1, 15)]
    assert [rows[index][1:6] for index in (0, 1, 7, 8)] == [
        (0, 0, 0, 0, 0),
        (1, 1, 1, 0, 0),
        (0, 1, 1, 0, 0),
        (0, 0, 1, 1, 1),
    ]
