"""Log line flattening matches Python's JSON parser on both valid and malformed input.

All log lines and corruption patterns in this module are synthetic.
"""

import json
import re
from random import Random

import pytest

from tests.support import (
    day,
    make_event,
    create_df,
    add_row_ids,
    get_physical_plan,
    collect_sorted_rows,
    start_line,
    make_upload_line,
)
from tillhouse.functions.sql_functions import register_sql_functions
from tillhouse.operators.events import (
    base_events,
    parse_envelopes,
    event_table,
    event_table_from_lines,
)
from tillhouse.operators.starts import parse_starts
from tillhouse.plans import app_log
from tillhouse.sources.day_table import DatePartitionedTable
from tillhouse.sources.files import FileTables
from tillhouse.sources.schemas import EVENT_FIELDS

DISPLAY_EVENT = make_event("display", action="1", goodsid=5)

EDGE_CASE_OBJECTS = [
    "{}",
    ' { "mid" : "a" } \r\n',
    r'{"\u006did": "\u00e9\t\ud83d\ude00"}',
    '{"MID": "a", "nested": {"mid": "b"}}',
    '{"mid": 12345678901234567890123, "uid": true}',
    '{"mid": null, "uid": ""}',
    '{"mid": "a"}{"mid": "b"}',
    '{"mid": "a"},{"mid": "b"}',
    '{"mid": "a"},"uid": "b"',
    '{"mid": "a"}]}',
    '{"mid":"a"},{"_end_of_text":true}]}junk',
    '{"mid": "a",}',
    "{'mid': 'a'}",
    '{"mid": "a", "x": NaN}',
    '{"mid": "a", "x": 01}',
    '{"mid": "a", "x": "raw\ttab"}',
    r'{"mid": "a", "x": "\q"}',
    '[{"mid": "a"}]',
    '"text"',
    "null",
    "",
]

EDGE_CASE_UPLOADS = [
    make_upload_line(
        None,
        3,
        DISPLAY_EVENT,
        "display",
        [DISPLAY_EVENT],
        {},
        {"en": None},
        json.dumps(DISPLAY_EVENT),
        DISPLAY_EVENT,
    ),
    make_upload_line(
        {"en": "display", "kv": "text"},
        {"en": 7},
        {"en": ""},
        {"kv": {"en": "display"}},
    ),
    make_upload_line(DISPLAY_EVENT).replace("display", r"\u0064isplay"),
    make_upload_line(DISPLAY_EVENT) + "|||",
    make_upload_line(DISPLAY_EVENT) + "|x",
    make_upload_line(DISPLAY_EVENT, md="a|b"),
    make_upload_line(DISPLAY_EVENT, server_time=""),
    "1|" + json.dumps({"cm": json.dumps({"mid": "a"}), "et": [DISPLAY_EVENT]}),
    "1|" + json.dumps({"cm": {"mid": "a"}, "et": json.dumps([DISPLAY_EVENT])}),
    "1|" + json.dumps({"et": json.dumps([DISPLAY_EVENT])}).replace(r"\"", r"\u0022"),
    "1|" + json.dumps({"cm": {"mid": "a"}, "et": DISPLAY_EVENT}),
    "1|",
    "|",
    *(f"1|{body}" for body in EDGE_CASE_OBJECTS),
]


def generate_corrupted_lines(line: str, num_variants: int = 400) -> list[str]:
    rng = Random(len(line))
    offsets = (rng.randrange(len(line) + 1) for _ in range(num_variants))
    return [
        line[:offset]
        + rng.choice(["", *'{}[],:"|\\ 1'])
        + line[offset + rng.choice([0, 1, 9]) :]
        for offset in offsets
    ]


def create_event_log_df(spark, lines):
    return create_df(
        spark, "event_log", add_row_ids([(line, day(0)) for line in lines], first=0)
    )


def count_unconditional_json_parses(df) -> int:
    """Count ``from_json`` calls in the plan, excluding fallback branches for irregular lines."""
    return re.sub("CASE WHEN.*", "", get_physical_plan(df)).count("from_json")


def parsed(text: str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_field_as_text(value: object, key: str) -> str | None:
    field = value.get(key) if isinstance(value, dict) else None
    return field if field is None or isinstance(field, str) else json.dumps(field)


def read_upload(line: str | None) -> tuple[str, str, list]:
    """Parse an event log line into its server time, device ID and event array elements."""
    parts = (line or "").rstrip("|").split("|")
    server_time, body = (
        (parts[0], parsed(parts[1]) or {}) if len(parts) == 2 else ("", {})
    )
    elements = body["et"] if isinstance(body.get("et"), list) else []
    return server_time, get_field_as_text(body.get("cm"), "mid") or "", elements


def build_expected_events(lines) -> dict:
    return {
        (log_id, position): (
            server_time,
            device_id,
            get_field_as_text(element, "en"),
            element,
        )
        for log_id, (server_time, device_id, elements) in enumerate(
            map(read_upload, lines)
        )
        for position, element in enumerate(elements)
        if get_field_as_text(element, "en") is not None
    }


@pytest.fixture(scope="module")
def event_lines():
    return [
        None,
        *EDGE_CASE_UPLOADS,
        *generate_corrupted_lines(make_upload_line(DISPLAY_EVENT, DISPLAY_EVENT)),
        *generate_corrupted_lines(EDGE_CASE_UPLOADS[0]),
    ]


def test_parse_starts_matches_python_json_parser(spark):
    lines = [
        None,
        *EDGE_CASE_OBJECTS,
        *generate_corrupted_lines(start_line("m1", uid=7, more={"list": [1, "a"]})),
    ]
    starts_df = parse_starts(create_event_log_df(spark, lines), ["mid_id", "user_id"])
    assert collect_sorted_rows(
        starts_df, "log_id", "mid_id", "user_id", "readable"
    ) == [
        (
            log_id,
            get_field_as_text(record, "mid"),
            get_field_as_text(record, "uid"),
            record is not None,
        )
        for log_id, record in enumerate(map(parsed, lines))
    ]


def test_parse_envelopes_keeps_every_line(spark, event_lines):
    envelopes_df = parse_envelopes(create_event_log_df(spark, event_lines))
    assert collect_sorted_rows(
        envelopes_df, "log_id", "server_time", "mid_id", "element_count"
    ) == [
        (log_id, server_time, device_id, len(elements))
        for log_id, (server_time, device_id, elements) in enumerate(
            map(read_upload, event_lines)
        )
    ]


def test_base_events_skips_only_invalid_elements(spark, event_lines):
    base_df = base_events(create_event_log_df(spark, event_lines))
    rows = collect_sorted_rows(
        base_df,
        "log_id",
        "position",
        "server_time",
        "mid_id",
        "event_name",
        "event_json",
    )
    actual = {row[:2]: (*row[2:-1], json.loads(row[-1])) for row in rows}
    assert actual == build_expected_events(event_lines)


def test_sql_functions_extract_expected_events(spark, event_lines):
    register_sql_functions(spark)
    sql = """
        SELECT log_id, server_time, device, event.*
        FROM (
          SELECT log_id, log_field(line, '', '') AS server_time,
            log_field(line, 'cm', 'mid') AS device,
            split_events(log_field(line, 'et', '')) AS events
          FROM {lines}
        )
        LATERAL VIEW inline(events) event
    """
    rows = spark.sql(sql, lines=create_event_log_df(spark, event_lines)).collect()
    assert [(*row[:-1], json.loads(row.event_json)) for row in rows] == [
        (log_id, *values)
        for (log_id, _), values in build_expected_events(event_lines).items()
    ]


def test_log_field_returns_empty_string_for_invalid_lookups(spark):
    register_sql_functions(spark)
    lookups = [
        ("cm", "mid"),
        ("cm", "MID"),
        ("cm", None),
        ("et", "en"),
        ("ap", ""),
        (None, None),
    ]
    lookups_df = create_df(
        spark,
        "line string, part string, key string",
        [(make_upload_line(), *args) for args in lookups],
    )
    results = lookups_df.selectExpr("log_field(line, part, key)").collect()
    assert [value for (value,) in results] == ["m1", "", "", "", "", ""]


def test_event_tables_from_lines_and_base_events_match(spark, awkward_dir):
    log_df = FileTables(spark, awkward_dir).table("event_log")
    base_df = base_events(log_df)
    for event_name in EVENT_FIELDS:
        direct_rows = collect_sorted_rows(event_table_from_lines(log_df, event_name))
        assert (
            direct_rows
            and collect_sorted_rows(event_table(base_df, event_name)) == direct_rows
        )


def test_long_strings_are_not_truncated(spark):
    stack_trace = "at frame\n\t" * 200_000
    log_df = create_event_log_df(
        spark, [make_upload_line(make_event("error", errorDetail=stack_trace))]
    )
    assert collect_sorted_rows(
        event_table_from_lines(log_df, "error"), "error_detail"
    ) == [(stack_trace,)]


def test_filter_on_parsed_field_does_not_reparse_json(spark, awkward_dir):
    starts_df = parse_starts(
        FileTables(spark, awkward_dir).table("start_log"), ["mid_id", "area"]
    )
    filtered_df = starts_df.filter("mid_id != '' AND area = 'XA'")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        starts_df
    ).count("from_json")
    assert count_unconditional_json_parses(filtered_df) == 1


def test_base_events_parses_json_body_once(spark, awkward_dir):
    assert (
        count_unconditional_json_parses(
            base_events(FileTables(spark, awkward_dir).table("event_log"))
        )
        == 1
    )


def test_event_table_prunes_partitions_and_parses_json_once(
    spark, warehouse, monkeypatch
):
    plans = {}

    def capture_plan(table, rows, days):
        plans[table.folder.path] = get_physical_plan(
            rows
        ), count_unconditional_json_parses(rows)

    log_df = create_event_log_df(
        spark, [make_upload_line(DISPLAY_EVENT, make_event("made/up"))]
    )
    app_log.write_base_events(warehouse, day(0), lines=log_df)
    monkeypatch.setattr(DatePartitionedTable, "replace_days", capture_plan)
    monkeypatch.setattr(warehouse, "events", {"comment": warehouse.events["comment"]})
    app_log.write_event_tables(warehouse, day(0))

    ((plan, parse_count),) = plans.values()
    assert (
        re.search(r"PartitionFilters: .*kind#\d+ = comment", plan) and parse_count == 1
    )
    partition_folder = warehouse.base_events.folder / f"dt={day(0)}"
    assert partition_folder.partition_values("kind") == ["display", "other"]


@pytest.mark.parametrize("stray", ["", "7, ", '7, {"en": "ad", "en": "ad"}, '])
@pytest.mark.parametrize("number", ["-0", "123456789012345678901234567890123456789012"])
def test_integer_literals_are_preserved_regardless_of_sibling_elements(
    spark, stray, number
):
    display_json = (
        f'{{"en": "display", "kv": {{"goodsid": {number}, "place": "[1e-0, -0]"}}}}'
    )
    log_df = create_event_log_df(
        spark, [f'1|{{"cm": {{"mid": {number}}}, "et": [{stray}{display_json}]}}']
    )
    direct_df = event_table_from_lines(log_df, "display")
    base_df = base_events(log_df)
    for df in (direct_df, event_table(base_df, "display")):
        assert collect_sorted_rows(df, "mid_id", "goodsid", "place") == [
            (number, number, "[1e-0, -0]")
        ]
    starts_df = parse_starts(
        create_event_log_df(spark, [f'{{"mid":{number} }}']), ["mid_id"]
    )
    assert collect_sorted_rows(starts_df, "mid_id") == [(number,)]
    register_sql_functions(spark)
    select_exprs = (
        "log_field(line, 'cm', 'mid')",
        "split_events(log_field(line, 'et', ''))",
    )
    device_id, events = log_df.selectExpr(*select_exprs).first()
    assert device_id == number and f'"goodsid":{number},' in events[-1].event_json


def test_missing_common_field_is_null_in_starts_and_empty_in_events(spark):
    starts_df = parse_starts(create_event_log_df(spark, [start_line("m1")]), ["area"])
    events_df = event_table_from_lines(
        create_event_log_df(spark, [make_upload_line(DISPLAY_EVENT)]), "display"
    )
    assert collect_sorted_rows(starts_df, "area") + collect_sorted_rows(
        events_df, "area"
    ) == [(None,), ("",)]


@pytest.mark.parametrize(
    ("name", "kv", "expected"),
    [
        ("notification", {"type": "2"}, {"noti_type": "2"}),
        ("notification", {"type": "2", "noti_type": ""}, {"noti_type": ""}),
        ("ad", {"source": "4"}, {"ad_source": "4", "source": "store"}),
        ("praise", {"id": "-07", "userid": 2**40}, {"id": -7, "userid": 2**40}),
        ("praise", {"id": " 7", "userid": 1.5}, {"id": None, "userid": None}),
    ],
)
def test_event_fields(spark, name, kv, expected):
    events_df = event_table_from_lines(
        create_event_log_df(
            spark, [make_upload_line(make_event(name, **kv), sr="store")]
        ),
        name,
    )
    assert events_df.select(*expected).first().asDict() == expected
