"""Tests for collector log validation and routing. The malformed lines are synthetic."""

import pytest

from tests.support import day, create_df, add_row_ids, collect_sorted_rows
from tillhouse.operators.collector import rejected_lines, route_lines

SERVER_TIME = "1736121600000"
LINE_CONTAINING_RESTART = SERVER_TIME + '|{"note": "restart"}'

EXPECTED_ROUTES = {
    '{"en": "start"}': "topic_start",
    "\x00\t {start, but\nno JSON} \r\n": "topic_start",
    SERVER_TIME + "|{}": "topic_event",
    SERVER_TIME + "|\t{no\nJSON} |||": "topic_event",
    SERVER_TIME + '|{"note": "Start"}': "topic_event",
    "١٧٣٦١٢١٦٠٠٠٠٠|{}": "topic_event",
    None: "null_line",
    LINE_CONTAINING_RESTART: "start_in_event",
    '{"en": "start"': "start_shape",
    '\u00a0{"en": "start"}': "start_shape",
    "": "pipe_count",
    "{}": "pipe_count",
    SERVER_TIME + "||": "pipe_count",
    SERVER_TIME + '|{"a": "b|c"}': "pipe_count",
    "|{}": "server_time",
    f" {SERVER_TIME}|{{}}": "server_time",
    SERVER_TIME + "0|{}": "server_time",
    SERVER_TIME + "\n|{}": "server_time",
    SERVER_TIME + "|{": "body_shape",
    SERVER_TIME + "| ": "body_shape",
}


def collect_routing_results(spark, classifier) -> list[tuple]:
    lines_df = create_df(
        spark, "collector_log", add_row_ids((line, day(0)) for line in EXPECTED_ROUTES)
    )
    routed_df = route_lines(lines_df, classifier).select("log_id", "line", "topic")
    rejected_df = rejected_lines(lines_df, classifier).select(
        "log_id", "line", "reason"
    )
    return [row[1:] for row in collect_sorted_rows(routed_df.union(rejected_df))]


def test_every_line_is_routed_or_rejected_with_reason(spark):
    assert collect_routing_results(spark, "keyword") == list(EXPECTED_ROUTES.items())


def test_shape_classifier_differs_only_for_event_lines_containing_start(spark):
    assert collect_routing_results(spark, "shape") == list(
        (EXPECTED_ROUTES | {LINE_CONTAINING_RESTART: "topic_event"}).items()
    )


def test_rejects_unknown_classifier(spark):
    with pytest.raises(ValueError, match="guess"):
        collect_routing_results(spark, "guess")
