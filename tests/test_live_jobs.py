"""Log and order streaming jobs match batch results across micro-batch boundaries and restarts."""

from itertools import batched
from operator import itemgetter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    day,
    epoch_ms,
    make_event,
    delete_last_commit,
    create_df,
    add_row_ids,
    make_order,
    make_order_line,
    make_payment,
    collect_sorted_rows,
    start_line,
    make_upload_line,
)
from tillhouse.queries import duckdb_sql
from tillhouse.sources.files import FileTables
from tillhouse.sources.schemas import CATEGORY_TABLES
from tillhouse.streaming.active_devices import ActiveDeviceCounter
from tillhouse.streaming.category_sales import CategorySales
from tillhouse.streaming.log_dedup import LogDeduplicator
from tillhouse.streaming.payments import PaymentMatcher
from tillhouse.streaming.routing import LogRouter
from tillhouse.streaming.sessions import Sessionizer

TABLES = generate_edge_case_tables()


def split_into_thirds(rows: list) -> list[tuple]:
    return list(batched(rows, len(rows) // 3 + 1))


def sort_by_day(table_name: str) -> list[tuple]:
    return sorted(TABLES[table_name], key=itemgetter(2, 0))


def sort_by_time(table_name: str, time_column: str) -> list[dict]:
    return sorted(
        TABLES[table_name],
        key=lambda row: (row[time_column] is not None, row[time_column]),
    )


def run_incrementally(feed, folder, job_factory, **tables: list):
    """Process the tables in three batches, restarting the job for each and replaying the second."""
    for batch_index in range(3):
        for table_name, rows in tables.items():
            feed.add(table_name, split_into_thirds(rows)[batch_index])
        if batch_index == 2:
            delete_last_commit(folder)
        job = job_factory(folder)
        job.start(*map(feed.stream, tables)).awaitTermination()
    return job


def test_routing(feed, folder, awkward_dir):
    job = run_incrementally(
        feed, folder, LogRouter, collector_log=TABLES["collector_log"]
    )
    assert_matches_sql(
        job.routed_lines(), awkward_dir, duckdb_sql("log_collect_and_route")
    )
    assert (folder / "lines" / "topic=topic_start").partition_values("dt")


def test_deduplication(feed, folder, awkward_dir):
    job = run_incrementally(
        feed, folder, LogDeduplicator, event_log=sort_by_day("event_log")
    )
    assert_matches_sql(job.kept_lines(), awkward_dir, duckdb_sql("stream_log_dedup"))


def test_active_devices(feed, folder, awkward_dir):
    job = run_incrementally(
        feed, folder, ActiveDeviceCounter, start_log=sort_by_day("start_log")
    )
    assert_matches_sql(
        job.counts.read(), awkward_dir, duckdb_sql("stream_active_devices")
    )


def test_active_devices_for_single_day(feed, folder):
    lines = add_row_ids((start_line(device, ar="XA"), day(0)) for device in "aababcca")
    job = run_incrementally(feed, folder, ActiveDeviceCounter, start_log=lines)
    assert collect_sorted_rows(job.counts.read()) == [(day(0), "XA", 3, 8)]


def test_late_arriving_app_starts_are_always_counted(feed, folder):
    for day_offset in (10, 20, 21, 10, 9):
        feed.add("start_log", [(1, start_line(None), day(day_offset))])
    job = ActiveDeviceCounter(folder)
    job.start(feed.stream("start_log")).awaitTermination()
    counts = collect_sorted_rows(job.counts.read().drop("area"))
    assert counts == [(day(9), 1, 1), (day(10), 1, 2), (day(20), 1, 1), (day(21), 1, 1)]


def test_sessionizes_out_of_order_uploads(feed, folder, awkward_dir):
    job = run_incrementally(feed, folder, Sessionizer, event_log=TABLES["event_log"])
    assert_matches_sql(
        job.sessions(), awkward_dir, duckdb_sql("stream_device_sessions")
    )


def test_category_sales(spark, feed, folder, awkward_dir):
    source = FileTables(spark, awkward_dir)
    orders = TABLES["order_info"]
    job = run_incrementally(
        feed,
        folder,
        lambda job_folder: CategorySales(job_folder, source),
        order_info=orders,
    )
    assert_matches_sql(
        job.hourly_sales(), awkward_dir, duckdb_sql("stream_category_sales")
    )


def test_sales_include_order_lines_written_after_stream_starts(feed, folder):
    for table_name in ("order_info", "order_detail", "sku_info", *CATEGORY_TABLES):
        feed.add(table_name, [])
    job = CategorySales(folder, feed.tables)
    query = job.start(feed.stream("order_info"), every="1 second")
    try:
        for order_id in (1, 2):
            feed.add("order_detail", [make_order_line(order_id, 1)])
            feed.add("order_info", [make_order(order_id, 7, at(0))])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.hourly_sales(), "order_count", "line_count", "amount"
    ) == [(2, 2, 10)]


def test_payment_matching(feed, folder, awkward_dir):
    orders = sort_by_time("order_info", "create_time")
    payments = sort_by_time("payment_info", "payment_time")
    job = run_incrementally(
        feed, folder, PaymentMatcher, order_info=orders, payment_info=payments
    )
    job.close()
    job.close()
    assert_matches_sql(
        job.outcomes(), awkward_dir, duckdb_sql("stream_order_payment_match")
    )


@pytest.mark.parametrize("first", ["order_info", "payment_info"])
def test_either_stream_can_arrive_first_and_open_orders_stay_pending(
    feed, folder, first
):
    deadline = at(0, minutes=30)
    after_deadline = at(0, minutes=30, microseconds=1)
    tables = {
        "order_info": [
            make_order(1, 7, at(0)),
            make_order(2, 7, at(0)),
            make_order(3, 7, at(0, minutes=10)),
        ],
        "payment_info": [make_payment(1, deadline), make_payment(2, after_deadline)],
    }
    for table_name, rows in tables.items():
        feed.add(table_name, rows if table_name == first else [])
        feed.add(table_name, [] if table_name == first else rows)
    job = PaymentMatcher(folder)
    job.start(*map(feed.stream, tables)).awaitTermination()

    resolved_outcomes = [(1, deadline, False), (2, None, True)]
    assert (
        collect_sorted_rows(job.outcomes(), "order_id", "paid_at", "overdue")
        == resolved_outcomes
    )
    job.close()
    assert collect_sorted_rows(job.outcomes(), "order_id", "paid_at", "overdue") == [
        *resolved_outcomes,
        (3, None, True),
    ]
    with pytest.raises(RuntimeError, match="was closed"):
        job.start(*map(feed.stream, tables))


def test_repeated_duplicates_extend_deduplication_window(spark, folder):
    job = LogDeduplicator(folder)
    for batch_id, day_offset in enumerate((0, 2, 4, 7)):
        job.process(
            create_df(spark, "event_log", [(batch_id, "line", day(day_offset))]),
            batch_id,
        )
    assert collect_sorted_rows(job.kept_lines(), "dt") == [(day(0),), (day(7),)]


def test_late_upload_merges_two_sessions_across_midnight(spark, folder):
    start_ms, middle_ms, end_ms = (
        epoch_ms(at(1, minutes=minutes)) for minutes in (-10, -1, 20)
    )

    def process_batch(batch_id: int, *timestamps: int) -> list[tuple]:
        lines = add_row_ids(
            (make_upload_line(make_event("ad"), 3, server_time=ts), day(9))
            for ts in timestamps
        )
        job = Sessionizer(folder)
        job.process(create_df(spark, "event_log", lines), batch_id)
        return collect_sorted_rows(job.sessions().drop("mid_id"))

    assert process_batch(0, start_ms, end_ms) == [
        (start_ms, start_ms, 1, 1),
        (end_ms, end_ms, 1, 1),
    ]
    assert process_batch(1, middle_ms) == [(start_ms, end_ms, 3, 3)]


def test_running_stream_picks_up_new_files(feed, folder):
    job = LogRouter(folder)
    feed.add("collector_log", [(1, start_line("a"), day(0))])
    query = job.start(feed.stream("collector_log"), every="100 milliseconds")
    try:
        query.processAllAvailable()
        feed.add("collector_log", [(2, make_upload_line(), day(0))])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    routed_rows = collect_sorted_rows(job.routed_lines(), "log_id", "topic")
    assert routed_rows == [(1, "topic_start"), (2, "topic_event")]


def test_streaming_missing_table_raises_error(feed):
    with pytest.raises(FileNotFoundError, match="order_info"):
        feed.stream("order_info")
