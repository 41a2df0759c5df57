"""Keyed tables have key-value semantics, and writes scale with batch size, not state size."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_click_line,
    list_data_files,
    day,
    create_df,
    add_row_ids,
    get_physical_plan,
    collect_sorted_rows,
    make_upload_line,
)
from tillhouse.sources import keyed_table
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.targets import FolderTarget
from tillhouse.streaming.active_devices import ActiveDeviceCounter
from tillhouse.streaming.ad_clicks import AD_TABLE_SCHEMAS, AdClickJob
from tillhouse.streaming.log_dedup import LogDeduplicator
from tillhouse.streaming.sessions import Sessionizer

SCHEMA = "name string, n bigint"


def count_rows_in_files(folder, files: set[str]) -> int:
    return sum(pq.read_metadata(Path(folder.path, name)).num_rows for name in files)


def generate_log_lines(spark, count: int, pattern: str, table_name: str, log_time):
    """Generate distinct log lines by substituting each row's ID for ``%d`` in ``pattern``."""
    template_df = create_df(spark, table_name, [(0, pattern, log_time)])
    time_col = F.lit(str(log_time)).cast(template_df.schema[2].dataType)
    return (
        spark.range(count)
        .select("id", F.format_string(pattern, "id"), time_col)
        .toDF(*template_df.columns)
    )


def test_totals_survive_compaction_restarts_and_replays(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "LAYERS_PER_FOLD", 3)
    rng, totals = Random(1), Counter()
    table = KeyedTable(folder, SCHEMA, ["name"])
    for version in range(11):
        increments = [
            (rng.choice([None, *"abcdefg"]), 1) for _ in range(version % 4 * 2)
        ]
        previous_totals, totals = totals, totals + Counter(
            name for name, _ in increments
        )
        table.add(create_df(spark, SCHEMA, increments), version)
        if version == 8:
            KeyedTable(folder, SCHEMA, ["name"]).add(
                create_df(spark, SCHEMA, [("a", 9)]), version
            )
        assert dict(table.read().collect()) == totals
    assert dict(table.read(before=10).collect()) == previous_totals
    assert dict(table.changes(10).collect()) == {
        name: totals[name] for name, _ in increments
    }
    assert len(folder.partition_values("version")) == 3


def test_upsert_replaces_all_rows_for_key_and_lookup_pushes_down_slot_filter(
    spark, folder
):
    table = KeyedTable(folder, SCHEMA, ["name"])
    table.put(create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1), (None, 1)]))
    table.put(create_df(spark, SCHEMA, [("a", 3)]))
    matched_df = table.look_up(
        create_df(spark, "name string", [("a",), (None,), ("z",)])
    )
    assert collect_sorted_rows(matched_df) == [(None, 1), ("a", 3)]
    assert "PushedFilters: [In(slot" in get_physical_plan(matched_df)


def test_single_click_on_million_key_state_writes_few_rows(spark, folder):
    target = FolderTarget(folder / "served", AD_TABLE_SCHEMAS)
    job = AdClickJob(folder, target=target)
    job.process(
        generate_log_lines(
            spark, 1_000_000, make_click_line("%d", "1", at(0)), "ad_click_log", at(0)
        ),
        0,
    )
    files_before = list_data_files(folder)
    job.process(
        create_df(
            spark,
            "ad_click_log",
            [(1, make_click_line("7", "1", at(0)), at(0, minutes=1))],
        ),
        1,
    )
    assert count_rows_in_files(folder, list_data_files(folder) - files_before) < 15
    user_counts_df = target.read("ad_user_counts")
    assert collect_sorted_rows(user_counts_df.groupBy("click_count").count()) == [
        (1, 999_999),
        (2, 1),
    ]


@pytest.mark.parametrize(
    ("job_type", "pattern"),
    [
        (LogDeduplicator, "line %d"),
        (Sessionizer, make_upload_line(mid="%d")),
    ],
)
def test_single_line_on_large_state_writes_few_rows(spark, folder, job_type, pattern):
    job = job_type(folder)
    job.process(generate_log_lines(spark, 50_000, pattern, "event_log", day(0)), 0)
    files_before = list_data_files(folder)
    job.process(create_df(spark, "event_log", [(1, pattern % -1, day(0))]), 1)
    assert 1 <= count_rows_in_files(folder, list_data_files(folder) - files_before) <= 2


def test_single_app_start_on_large_state_writes_few_rows(feed, folder):
    job = ActiveDeviceCounter(folder)
    feed.add("start_log", [(n, f'{{"mid": "{n}"}}', day(0)) for n in range(50_000)])
    job.start(feed.stream("start_log")).awaitTermination()
    files_before = list_data_files(folder)
    feed.add("start_log", [(1, '{"mid": "-1"}', day(0))])
    query = job.start(feed.stream("start_log"))
    query.awaitTermination()
    assert count_rows_in_files(folder, list_data_files(folder) - files_before) == 1
    assert collect_sorted_rows(job.counts.read()) == [(day(0), None, 50_001, 50_001)]
    state_operators = query.lastProgress.stateOperators
    assert {(op.numRowsTotal, op.numRowsUpdated) for op in state_operators} == {
        (1, 1),
        (50_001, 1),
    }
    assert all("rocksdbPutCount" in op.customMetrics for op in state_operators)


def test_client_supplied_dates_do_not_create_partitions(spark, folder):
    clicks = add_row_ids(
        (make_click_line(f"u{n}", "1", at(-n)), at(0)) for n in range(1000)
    )
    uploads = add_row_ids(
        (make_upload_line(server_time=n * 10**8), day(0)) for n in range(1000)
    )
    ad_job = AdClickJob(folder / "ads")
    sessionizer = Sessionizer(folder / "sessions")
    ad_job.process(create_df(spark, "ad_click_log", clicks), 0)
    sessionizer.process(create_df(spark, "event_log", uploads), 0)
    assert ad_job.top_ads.read().count() == sessionizer.sessions().count() == 1000
    assert len(list_data_files(folder)) < 50
