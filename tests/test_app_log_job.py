"""Tests for raw log ingestion and the nightly app-log job, including reruns and failures."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    list_data_files,
    day,
    make_event,
    create_df,
    add_row_ids,
    get_physical_plan,
    collect_sorted_rows,
    start_line,
    make_upload_line,
    write_tables,
)
from tillhouse.days import ALL_DAYS
from tillhouse.plans import app_log, devices, raw_logs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries import duckdb_sql
from tillhouse.sources.day_table import DatePartitionedTable
from tillhouse.sources.files import FileTables
from tillhouse.sources.schemas import EVENT_TOPIC, START_TOPIC
from tillhouse.sources.versioned_table import VersionedTable


def write_log_file(
    inbox: Path, topic: str, day_offset: int, name: str, text: str
) -> None:
    path = inbox / topic / day(day_offset).isoformat() / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_daily_runs_with_failure_match_single_backfill(
    spark, warehouse, tmp_path, monkeypatch
):
    lines = [(start_line(device), day(0)) for device in ("a", "b", "b", None)]
    lines += [(start_line("a"), day(14)), ("no log line", day(14))]
    lines += [
        (make_upload_line(make_event("comment"), make_event("unknown")), day(n))
        for n in (0, 14, 14)
    ]
    source_dir = write_tables(tmp_path / "tables", collector_log=add_row_ids(lines))
    collector_df = FileTables(spark, source_dir).table("collector_log")

    def raise_connection_error(*args):
        raise ConnectionError

    app_log.run_app_log(warehouse, day(0), collector_df)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(app_log, "write_active_days", raise_connection_error)
        app_log.run_app_log(warehouse, day(14), collector_df)
    app_log.run_app_log(warehouse, day(14), collector_df)
    app_log.run_app_log(warehouse, day(0), collector_df)

    overview_df = app_log.app_log_overview(warehouse, ALL_DAYS)
    assert_matches_sql(overview_df, source_dir, duckdb_sql("app_log_warehouse_run"))
    assert warehouse.starts.read().count() == 5
    assert warehouse.events["comment"].read().count() == 3
    assert collect_sorted_rows(warehouse.rejected_logs.read(), "line") == [
        ("no log line",)
    ]
    assert collect_sorted_rows(warehouse.new_devices.read()) == [
        (None, day(0)),
        ("a", day(0)),
        ("b", day(0)),
    ]


def test_large_tables_use_zstd_and_skip_rebalance(spark, warehouse, monkeypatch):
    written_dfs = {}
    original_writer = DatePartitionedTable._writer

    def spy_writer(table, df):
        if table in warehouse.device_values.values():
            written_dfs[table.folder.path] = df
        return original_writer(table, df)

    monkeypatch.setattr(DatePartitionedTable, "_writer", spy_writer)
    lines = add_row_ids(
        [
            (start_line("m", md="a"), day(0)),
            (make_upload_line(make_event("ad")), day(0)),
        ]
    )
    app_log.run_app_log(warehouse, day(0), create_df(spark, "collector_log", lines))

    assert ["REBALANCE" in get_physical_plan(df) for df in written_dfs.values()] == [
        False
    ] * 3
    detail_tables = (warehouse.starts, warehouse.base_events, warehouse.events["ad"])
    for table in (
        *warehouse.raw_logs.values(),
        *detail_tables,
        *warehouse.device_values.values(),
    ):
        footers = (
            pq.read_metadata(path) for path in Path(table.folder.path).rglob("part-*")
        )
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


@pytest.fixture
def busy_warehouse(spark, tmp_path):
    """Return a warehouse that simulates large inputs by not splitting reads across idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return Warehouse(session, tmp_path / "warehouse")


@pytest.fixture
def bulky_uploads(busy_warehouse):
    """Return 4,000 comment events in a single partition (24 MB compressed)."""
    # Random content compresses poorly, so a small number of rows produces large files.
    rng = Random(1)
    comments = (
        make_event("comment", content=rng.randbytes(6000).hex()) for _ in range(4000)
    )
    lines = add_row_ids((make_upload_line(comment), day(0)) for comment in comments)
    return create_df(busy_warehouse.spark, "event_log", lines).coalesce(1)


def count_rows_per_file(table) -> list[int]:
    return [
        pq.read_metadata(path).num_rows
        for path in Path(table.folder.path).rglob("part-*")
    ]


def test_large_raw_file_is_parsed_by_multiple_tasks(busy_warehouse, bulky_uploads):
    original_conf = busy_warehouse.spark.conf.getAll
    raw_logs.append_lines(
        busy_warehouse, EVENT_TOPIC, bulky_uploads, "archive", ALL_DAYS
    )
    app_log.write_base_events(busy_warehouse, ALL_DAYS)

    row_counts = count_rows_per_file(busy_warehouse.base_events)
    assert sum(row_counts) == 4000 and max(row_counts) < 2000
    assert busy_warehouse.spark.conf.getAll == original_conf


def test_large_event_table_is_written_by_multiple_tasks(busy_warehouse, bulky_uploads):
    app_log.write_base_events(busy_warehouse, ALL_DAYS, lines=bulky_uploads)
    assert count_rows_per_file(busy_warehouse.base_events) == [4000]
    app_log.write_event_tables(busy_warehouse, ALL_DAYS)

    row_counts = count_rows_per_file(busy_warehouse.events["comment"])
    assert sum(row_counts) == 4000 and max(row_counts) < 2000


def test_rerun_with_empty_input_clears_partition_in_all_event_tables(spark, warehouse):
    lines = add_row_ids(
        (make_upload_line(make_event("ad"), make_event("praise")), day(n))
        for n in (0, 1)
    )
    app_log.write_base_events(
        warehouse, ALL_DAYS, lines=create_df(spark, "event_log", lines)
    )
    app_log.write_event_tables(warehouse, ALL_DAYS)

    app_log.write_base_events(
        warehouse, day(1), lines=create_df(spark, "event_log", [])
    )
    app_log.write_event_tables(warehouse, day(1))

    for name in ("ad", "praise"):
        assert collect_sorted_rows(warehouse.events[name].read(), "dt") == [(day(0),)]


def test_rerun_removes_stale_event_types(spark, warehouse):
    for events in ([make_event("ad"), make_event("praise")], [make_event("ad")]):
        lines_df = create_df(
            spark, "event_log", [(1, make_upload_line(*events), day(0))]
        )
        app_log.write_base_events(warehouse, day(0), lines=lines_df)
    assert collect_sorted_rows(warehouse.base_events.read(), "event_name") == [("ad",)]


def test_retry_completes_partial_append(spark, warehouse):
    lines = add_row_ids([("same", day(0)), ("same", day(0)), ("other", day(1))])
    table = warehouse.raw_logs[START_TOPIC]
    for batch in (lines[:1], lines, lines):
        files_before = list_data_files(table.folder)
        batch_df = create_df(spark, "start_log", batch)
        raw_logs.append_lines(warehouse, START_TOPIC, batch_df, "archive", ALL_DAYS)
        assert files_before <= list_data_files(table.folder)
        assert collect_sorted_rows(table.read(), "log_id", "line", "dt") == batch


def test_each_log_file_is_loaded_once(warehouse, tmp_path):
    inbox = tmp_path / "inbox"

    def load_and_collect(days) -> list[tuple]:
        raw_logs.load_log_files(warehouse, inbox, days)
        return collect_sorted_rows(warehouse.raw_logs[START_TOPIC].read(), "dt", "line")

    write_log_file(inbox, START_TOPIC, 0, "first.log", " é \n\n é \n")
    write_log_file(inbox, START_TOPIC, 1, "first.log", "next day")
    write_log_file(inbox, EVENT_TOPIC, 1, "first.log", "upload\n")
    write_log_file(inbox, START_TOPIC, 0, "late.log.tmp", "la")
    (inbox / START_TOPIC / "2025-notes.txt").write_text("no log")
    first_file_rows = [(day(0), ""), (day(0), " é "), (day(0), " é ")]
    assert load_and_collect(day(0)) == first_file_rows

    write_log_file(inbox, START_TOPIC, 0, "second-collector/late.log", "late\n")
    all_rows = [*first_file_rows, (day(0), "late"), (day(1), "next day")]
    assert load_and_collect(ALL_DAYS) == all_rows

    assert (
        load_and_collect(day(1))
        == load_and_collect(day(0))
        == load_and_collect(day(9))
        == all_rows
    )
    assert collect_sorted_rows(raw_logs.raw_log_volumes(warehouse, ALL_DAYS)) == [
        (EVENT_TOPIC, day(1), 1, 1, 6),
        (START_TOPIC, day(0), 4, 3, 12),
        (START_TOPIC, day(1), 1, 1, 8),
    ]


def test_log_ids_are_monotonic_across_late_file_failure_and_rerun(
    warehouse, tmp_path, monkeypatch
):
    inbox = tmp_path / "in box"
    original_write = VersionedTable.write

    def fail_on_free_id_write(table, df):
        if table.folder.path.endswith("free_id"):
            raise ConnectionError
        original_write(table, df)

    def write_and_load(day_offset: int, name: str, *versions: str) -> None:
        text = "\n".join(
            start_line(f"m{day_offset}", vn=version) for version in versions
        )
        write_log_file(inbox, START_TOPIC, day_offset, name, text)
        raw_logs.load_log_files(warehouse, inbox, day(day_offset))

    write_and_load(0, "z.log", "1.0", "1.1")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "write", fail_on_free_id_write)
        write_and_load(0, "a [late] 100% é.log", "2.0")
    write_and_load(1, "z.log", "3.0")
    raw_logs.load_log_files(warehouse, inbox, ALL_DAYS)

    app_log.write_starts(warehouse, ALL_DAYS)
    versions_by_id = dict(
        collect_sorted_rows(warehouse.starts.read(), "log_id", "version_name")
    )
    assert list(versions_by_id.values()) == ["1.0", "1.1", "2.0", "3.0"]
    devices.update_device_profiles(warehouse, day(0))
    assert collect_sorted_rows(
        devices.current_device_profiles(warehouse), "version_name"
    ) == [("2.0",)]
