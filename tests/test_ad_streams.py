"""Test the streaming ad jobs against a reference that processes five-second batches sequentially."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import batched, groupby
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    make_click_line,
    day,
    delete_last_commit,
    create_df,
    add_row_ids,
    collect_sorted_rows,
)
from tillhouse.operators.clicks import province_top_ads
from tillhouse.sources.targets import FolderTarget
from tillhouse.streaming.ad_clicks import (
    AD_TABLE_SCHEMAS,
    EXTERNAL_BANS_SCHEMA,
    AdClickJob,
    ClickAudit,
    ClickFilter,
    BlacklistProcessor,
    create_folder_ban_source,
)
from tillhouse.streaming.click_trend import ClickTrend
from tillhouse.streaming.routing import ClickParser


@dataclass(frozen=True)
class Click:
    msg_id: int
    received: datetime
    minute: datetime
    province: str
    city: str
    user: str
    ad: str


def generate_click_log() -> list[tuple]:
    """Generate two bursts an hour apart (the first spanning midnight) with bot, late and malformed clicks."""
    rng, rows = Random(5), []
    for _ in range(400):
        arrival_time = at(1, seconds=rng.randrange(-30, 30) + rng.choice([0, 0, 3580]))
        event_time = arrival_time - timedelta(hours=rng.choice([0, 0, 0, 30]))
        user = rng.choice(["robot", f"u{rng.randrange(5)}", f"v{rng.randrange(99)}"])
        location = rng.choice(["North Hill", "North Dale", "north Hill"])
        line = make_click_line(
            user, rng.choice(["9", "9", "10", "11", "12"]), event_time, location
        )
        rows.append(
            (
                line if rng.random() < 0.95 else rng.choice([None, "broken"]),
                arrival_time,
            )
        )
    return add_row_ids(sorted(rows, key=lambda row: row[1]))


CLICK_LOG = generate_click_log()
CLICKS = [
    Click(
        msg_id,
        arrival_time,
        datetime.strptime(line[:12], "%Y%m%d%H%M"),
        *line.split()[1:],
    )
    for msg_id, line, arrival_time in CLICK_LOG
    if line not in (None, "broken")
]


def get_window_end(timestamp: datetime, window_seconds: int) -> datetime:
    return timestamp + timedelta(
        seconds=window_seconds - timestamp.second % window_seconds
    )


def apply_ban_rule(threshold: int) -> tuple[dict[str, datetime], list[Click]]:
    """Apply the click threshold after each batch and return ban times by user and the accepted clicks."""
    bans, accepted, counts = {}, [], Counter()
    for window_end, batch in groupby(
        CLICKS, lambda click: get_window_end(click.received, 5)
    ):
        batch_accepted = [click for click in batch if click.user not in bans]
        accepted += batch_accepted
        counts.update(
            (click.user, click.ad, click.minute.date()) for click in batch_accepted
        )
        bans = {
            user: window_end
            for (user, _, _), count in counts.items()
            if count >= threshold
        } | bans
    return bans, accepted


def count_by_key(keys) -> list[tuple]:
    return sorted((*key, count) for key, count in Counter(keys).items())


def build_expected_tables(threshold: int) -> dict[str, list[tuple]]:
    bans, accepted = apply_ban_rule(threshold)
    province_ad_counts = defaultdict(list)
    for *group_key, ad, count in count_by_key(
        (c.minute.date(), c.province, c.ad) for c in accepted
    ):
        province_ad_counts[tuple(group_key)].append((ad, count))
    trend_cutoff = get_window_end(CLICK_LOG[-1][2], 10) - timedelta(hours=1)
    return {
        "ad_blacklist": sorted(bans.items()),
        "ad_user_counts": count_by_key(
            (c.minute.date(), c.user, c.ad) for c in accepted
        ),
        "ad_running_counts": count_by_key(
            (c.minute.date(), c.province, c.city, c.ad) for c in accepted
        ),
        "ad_province_top": [
            (*group_key, rank, *ad)
            for group_key, ad_counts in province_ad_counts.items()
            for rank, ad in enumerate(
                sorted(ad_counts, key=lambda ad: -ad[1])[:3], start=1
            )
        ],
        "ad_click_trend": count_by_key(
            (c.minute, c.ad) for c in CLICKS if c.received >= trend_cutoff
        ),
    }


@pytest.mark.parametrize(("lines_per_batch", "threshold"), [(400, 3), (135, 5)])
def test_end_to_end_with_restarts_and_replay(feed, folder, lines_per_batch, threshold):
    target = FolderTarget(folder / "served", AD_TABLE_SCHEMAS)

    def run_job() -> AdClickJob:
        job = AdClickJob(folder, threshold, target)
        job.start(feed.stream("ad_click_log")).awaitTermination()
        return job

    for batch_id, lines in enumerate(batched(CLICK_LOG, lines_per_batch)):
        feed.add("ad_click_log", lines)
        if batch_id == 2:
            delete_last_commit(folder)
        job = run_job()

    assert {
        name: collect_sorted_rows(target.read(name)) for name in AD_TABLE_SCHEMAS
    } == build_expected_tables(threshold)
    assert collect_sorted_rows(job.malformed.read()) == [
        (len(CLICK_LOG) - len(CLICKS),)
    ]


def test_exactly_once_after_crash_between_table_writes(feed, folder, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    feed.add("ad_click_log", CLICK_LOG[:40])
    job = ClickFilter(folder)
    job.start(feed.stream("ad_click_log")).awaitTermination()

    feed.add("ad_click_log", CLICK_LOG[40:200])
    feed.add("ad_click_log", CLICK_LOG[200:])
    monkeypatch.setattr(job.user_counts, "put", raise_connection_error)
    with pytest.raises(StreamingQueryException):
        job.start(feed.stream("ad_click_log")).awaitTermination()

    job = ClickFilter(folder)
    job.start(feed.stream("ad_click_log")).awaitTermination()
    _, accepted = apply_ban_rule(5)
    assert collect_sorted_rows(job.accepted_clicks(), "msg_id") == [
        (click.msg_id,) for click in accepted
    ]
    assert (
        collect_sorted_rows(job.user_counts.read())
        == build_expected_tables(5)["ad_user_counts"]
    )


def test_ban_requires_five_clicks_per_ad_and_date_and_applies_from_next_window(
    spark, folder
):
    now = at(1, seconds=4)
    window_end = at(1, seconds=5)
    under_limit_lines = [
        make_click_line("careful", "1", now),
        make_click_line("careful", "2", now),
        make_click_line("careful", "1", at(0)),
    ]
    lines = [
        (line, now)
        for line in under_limit_lines * 4 + [make_click_line("greedy", "1", now)] * 7
    ]
    lines.append((make_click_line("greedy", "2", at(0)), window_end))

    processor = BlacklistProcessor(folder)
    processor.process(create_df(spark, "ad_click_log", add_row_ids(lines)), 0)
    assert collect_sorted_rows(processor.blacklist.read()) == [("greedy", window_end)]
    assert collect_sorted_rows(
        processor.user_counts.read().filter("user_id = 'greedy'"), "click_count"
    ) == [(7,)]


def test_external_bans_apply_from_next_batch_but_not_on_replay(spark, feed, folder):
    bans_folder = folder / "bans"

    def run_audit(minute: int, bans: list[tuple], users: str) -> list[tuple]:
        create_df(spark, EXTERNAL_BANS_SCHEMA, bans).write.mode("overwrite").parquet(
            bans_folder.path
        )
        now = at(0, minutes=minute, seconds=3)
        feed.add(
            "ad_click_log",
            add_row_ids((make_click_line(user, "1", now), now) for user in users),
        )
        job = ClickAudit(
            folder, threshold=2, outside_bans=create_folder_ban_source(bans_folder)
        )
        job.start(feed.stream("ad_click_log")).awaitTermination()
        assert len(collect_sorted_rows(spark.read.parquet(bans_folder.path))) == len(
            bans
        )
        return collect_sorted_rows(job.outcomes())

    bans = [("a", None, None), ("a", at(-1), at(1))]
    bans += [("b", at(0, seconds=1), None), ("c", None, at(0))]
    assert run_audit(0, bans, "aabcc") == [
        ("a", 0, 2, 0, None),
        ("b", 1, 0, 0, None),
        ("c", 2, 0, 0, at(0, seconds=5)),
    ]
    delete_last_commit(folder)
    assert run_audit(1, [("b", None, None), ("c", None, None)], "abc") == [
        ("a", 1, 2, 0, None),
        ("b", 1, 1, 0, None),
        ("c", 2, 0, 1, at(0, seconds=5)),
    ]


def test_malformed_lines_advance_trend_window(spark, folder):
    job = ClickTrend(folder, key="user_id")
    batches = [
        ([(make_click_line("u", "1", at(0)), at(0))], [(at(0), "u", 1)]),
        ([("broken", at(0, hours=1, microseconds=-1))], [(at(0), "u", 1)]),
        ([], [(at(0), "u", 1)]),
        ([("broken", at(0, hours=1))], []),
    ]
    for batch_id, (lines, expected) in enumerate(batches):
        job.process(create_df(spark, "ad_click_log", add_row_ids(lines)), batch_id)
        assert collect_sorted_rows(job.trend.read()) == expected


def test_ranks_ads_by_city_count(spark):
    counts = [
        (day(0), "P", "a", "1", 9),
        (day(0), "P", "a", "2", 1),
        (day(0), "P", "b", "2", 1),
    ]
    ranked_df = province_top_ads(
        create_df(spark, AD_TABLE_SCHEMAS["ad_running_counts"], counts), 1, "cities"
    )
    assert collect_sorted_rows(ranked_df) == [(day(0), "P", 1, "2", 2)]


def test_parser_counts_malformed_lines_and_resumes_from_checkpoint(feed, folder):
    malformed_count = 0
    for lines in batched(CLICK_LOG, 200):
        feed.add("ad_click_log", lines)
        query = ClickParser(folder).start(feed.stream("ad_click_log"))
        query.awaitTermination()
        malformed_count += query.lastProgress.observedMetrics["clicks"].malformed
    delete_last_commit(folder)
    job = ClickParser(folder)
    job.start(feed.stream("ad_click_log")).awaitTermination()

    assert [
        Click(*row) for row in collect_sorted_rows(job.clicks().drop("click_date"))
    ] == CLICKS
    assert (
        malformed_count == job.malformed_lines().count() == len(CLICK_LOG) - len(CLICKS)
    )
