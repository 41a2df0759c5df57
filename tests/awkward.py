"""Small edge-case input tables that satisfy key constraints but violate all other assumptions.

All data, including the malformed lines, is synthetic. Values are sampled from short lists
so that ties, duplicates and boundary values are common.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import epoch_ms, add_row_ids

# Covers a year boundary and a leap day, with multi-day and multi-week gaps.
SAMPLE_DATES = [
    date(2023, 12, 30) + timedelta(days=n)
    for n in (0, 1, 2, 3, 10, 17, 31, 32, 33, 61, 62)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "null",
    "\\N",
    "\\",
    "a\tb\r\nc",
    '"q"',
    "\\e\\t",
    "好😀",
    "\ufffd",
    "A",
    "a",
]
EDGE_CASE_IDS = [None, 0, 1, 1, 1, 2, 3, 4, 10, -5, 2**53 + 1]
EDGE_CASE_AMOUNTS = [
    None,
    *map(Decimal, ("0.00", "0.01", "10.00", "10.00", "-3.50", "99999999999999.99")),
]

_EDGE_CASE_NUMBERS = [
    *EDGE_CASE_IDS,
    "1",
    "2",
    "3",
    "001",
    "-5",
    "+1",
    " 1",
    "1\n",
    "١",
    "9" * 19,
    "",
    True,
]
_DEVICE_IDS = [
    None,
    "",
    "m1",
    "m1",
    "m1",
    "m1",
    "m2",
    "M2",
    " m2",
    "m3",
    "m4",
    "é",
    7,
    "7",
    "1",
]
_EVENT_NAMES = [
    *("display",) * 8,
    *("newsdetail", "favorites", "comment") * 3,
    *(
        "loading",
        "ad",
        "notification",
        "active_foreground",
        "active_background",
        "praise",
        "error",
    ),
    *("Display", "", None, 7),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    late_days = [
        SAMPLE_DATES[1],
        SAMPLE_DATES[-1],
        SAMPLE_DATES[-1] + timedelta(days=1),
    ]
    return {
        "start_log": _log(random, 250, SAMPLE_DATES, _generate_start_line),
        "event_log": _log(random, 500, SAMPLE_DATES[1:], _generate_event_line),
        "collector_log": _log(random, 150, late_days, _generate_collector_line),
        "ad_click_log": add_row_ids(_generate_click(random) for _ in range(600)),
        "order_info": [
            _generate_order(random, order_id) for order_id in range(-1, 120)
        ],
        "order_detail": _add_duplicates(
            random, [_generate_order_line(random) for _ in range(700)]
        ),
        "payment_info": _add_duplicates(
            random, [_generate_payment(random) for _ in range(400)]
        ),
        "user_info": _generate_snapshots(random, _generate_user),
        "sku_info": _generate_snapshots(random, _generate_sku),
        "base_category1": [(1, "top"), (2, None), (3, "top")],
        "base_category2": [
            (1, "a", 1),
            (2, "", 2),
            (3, "c", None),
            (4, "d", 9),
            (5, "e", 3),
        ],
        "base_category3": [
            (1, "x", 1),
            (2, None, 2),
            (3, "\\N", 5),
            (4, "z", 3),
            (10, "z", 4),
        ],
    }


def _random_timestamp(random: Random, day: date | None = None) -> datetime:
    minutes = random.choice([0, 0, 30, 60, 720, 1410])
    jitter = timedelta(
        microseconds=random.choice([0, 0, 0, 1, 1000, -1000 if minutes else 0])
    )
    midnight = datetime.combine(day or random.choice(SAMPLE_DATES), datetime.min.time())
    return midnight + timedelta(minutes=minutes) + jitter


def _maybe_edge_case(random: Random, default: object, *edge_cases: object) -> object:
    return default if random.random() < 0.85 else random.choice(edge_cases)


def _add_duplicates(random: Random, rows: list) -> list:
    return rows + random.choices(rows, k=len(rows) // 10)


def _log(random: Random, num_rows: int, days: list[date], generate_line) -> list[tuple]:
    rows = [
        (generate_line(random, day), day) for day in random.choices(days, k=num_rows)
    ]
    duplicates = [
        (line, random.choice(days))
        for line, _ in random.choices(rows[:10], k=num_rows // 10)
    ]
    return add_row_ids(random.sample(rows + duplicates, len(rows) + len(duplicates)))


def _generate_common_fields(random: Random, day: date) -> dict:
    fields = {
        "mid": _maybe_edge_case(
            random, random.choice(_DEVICE_IDS), f"rare{random.randrange(25)}"
        ),
        "uid": random.choice(_EDGE_CASE_NUMBERS),
        "vn": random.choice([None, "", "1.0", "1.10"]),
        "sr": random.choice(EDGE_CASE_TEXTS),
        "ar": random.choice([None, "", "XA"]),
        "nw": random.choice([None, "4G"]),
        "t": _maybe_edge_case(
            random, str(epoch_ms(_random_timestamp(random, day))), "-1", "soon", 5
        ),
    }
    return {
        _maybe_edge_case(random, key, key, key.upper()): value
        for key, value in fields.items()
    }


def _maybe_corrupt(random: Random, text: str) -> str | None:
    offset = random.randrange(len(text))
    malformed = (
        None,
        "",
        text[:offset],
        text[offset:],
        text + text,
        f"{text}}}",
        f"[{text}]",
        f"{text},1",
    )
    return _maybe_edge_case(
        random,
        text,
        *malformed,
        f" {text}\t",
        f"{text}||",
        f"{text}\r",
        f"\ufeff{text}",
    )


def _generate_start_line(random: Random, day: date) -> str | None:
    start_fields = {
        "en": "start",
        "action": random.choice("12"),
        "loading_time": random.choice(_EDGE_CASE_NUMBERS),
    }
    fields = (
        _generate_common_fields(random, day)
        | start_fields
        | {"md": random.choice(["a", "b", "a|b"])}
    )
    return _maybe_corrupt(
        random, json.dumps(fields, ensure_ascii=random.random() < 0.5)
    )


def _generate_event(random: Random, day: date) -> object:
    numeric_keys = ("goodsid", "course_id", "userid", "id", "type", "loading_time")
    kv = {
        key: _maybe_edge_case(random, random.choice([1, "1", 2]), *_EDGE_CASE_NUMBERS)
        for key in numeric_keys
    }
    kv |= {
        key: random.choice(EDGE_CASE_TEXTS)
        for key in ("errorBrief", "errorDetail", "source")
    }
    kv |= {
        "action": _maybe_edge_case(
            random, random.choice("122"), None, 2, "3", "4", "5"
        ),
        "place": random.choice([None, "0", "1"]),
        "content": random.choice("12"),
        "noti_type": random.choice([None, "", "3"]),
        "comment_id": _maybe_edge_case(random, random.randrange(150), None, "x"),
        "p_comment_id": _maybe_edge_case(random, random.randrange(150), None, 0, "x"),
    }
    event = {
        "ett": _maybe_edge_case(
            random,
            str(epoch_ms(_random_timestamp(random, day))),
            None,
            "",
            "9" * 18,
            -7,
        ),
        "en": random.choice(_EVENT_NAMES),
        "kv": _maybe_edge_case(random, kv, kv, None, "", [kv], {}, json.dumps(kv)),
    }
    return _maybe_edge_case(
        random, event, event, event, None, 3, [event], {}, json.dumps(event)
    )


def _generate_event_line(random: Random, day: date) -> str | None:
    events = [_generate_event(random, day) for _ in range(random.randrange(8))]
    common = _generate_common_fields(random, day)
    payload = {
        "cm": _maybe_edge_case(random, common, common, None, [], json.dumps(common)),
        "et": _maybe_edge_case(
            random, events, events, None, 1, {"en": "display"}, json.dumps(events)
        ),
    }
    text = json.dumps(payload, ensure_ascii=random.random() < 0.5)
    text = _maybe_edge_case(
        random, text, text.replace(': "display"', r': "\u0064isplay"')
    )
    server_time = _maybe_edge_case(
        random,
        epoch_ms(_random_timestamp(random, day)),
        "",
        -1,
        "9" * 18,
        "١" * 13,
        "1|2",
    )
    return _maybe_corrupt(random, f"{server_time}|{text}")


def _generate_collector_line(random: Random, day: date) -> str | None:
    line = random.choice([_generate_start_line, _generate_event_line])(random, day)
    return line and _maybe_edge_case(
        random, line, line.replace("4G", "restart"), f"\x01{line}\x00"
    )


def _generate_click(random: Random) -> tuple:
    offset_seconds = random.choice(
        [random.randrange(-20, 20), random.randrange(3590, 3610)]
    )
    received_at = datetime(2024, 3, 1) + timedelta(seconds=offset_seconds)
    invalid_timestamps = (
        "202302290000",
        "202401012400",
        "000001010000",
        "20240301000",
        "٢٠٢٤٠٣٠١٠٠٠٠",
        "",
    )
    extreme_timestamps = ("000101010000", "158210101200", "999912312359")
    minute = _maybe_edge_case(
        random, f"{received_at:%Y%m%d%H%M}", *invalid_timestamps, *extreme_timestamps
    )
    location = _maybe_edge_case(
        random, random.choice(["P a", "P b", "p a", "好 a"]), "P", "P  a", "P\ta"
    )
    user = random.choice(["1", "1", "001", "2", "guest", f"u{random.randrange(9)}"])
    user = _maybe_edge_case(random, user, random.randrange(99))
    line = f"{minute} {location} {user} {random.randrange(8, 13)}"
    return (
        _maybe_edge_case(random, line, None, f"{line} more", f"{line}\n", f" {line}"),
        received_at,
    )


def _generate_order(random: Random, order_id: int) -> dict:
    return {
        "id": order_id,
        "total_amount": random.choice(EDGE_CASE_AMOUNTS),
        "order_status": random.choice([None, "", "1", "2", "5"]),
        "user_id": random.choice(EDGE_CASE_IDS),
        "payment_way": random.choice(EDGE_CASE_TEXTS),
        "create_time": _maybe_edge_case(
            random,
            _random_timestamp(random, SAMPLE_DATES[order_id % len(SAMPLE_DATES)]),
            None,
        ),
        "operate_time": random.choice([None, _random_timestamp(random)]),
    }


def _generate_order_line(random: Random) -> dict:
    return {
        "id": random.choice(EDGE_CASE_IDS),
        "order_id": _maybe_edge_case(random, random.randrange(110), None, 1, 999),
        "sku_id": random.choice(EDGE_CASE_IDS),
        "sku_name": random.choice(EDGE_CASE_TEXTS),
        "order_price": random.choice(EDGE_CASE_AMOUNTS),
        "sku_num": random.choice([None, -1, 0, 1, 2, 1000]),
    }


def _generate_payment(random: Random) -> dict:
    order_id = random.randrange(10, 130)
    payment_time = _random_timestamp(random, SAMPLE_DATES[order_id % len(SAMPLE_DATES)])
    return {
        "id": random.choice(EDGE_CASE_IDS),
        "order_id": _maybe_edge_case(random, order_id, None),
        "user_id": random.choice(EDGE_CASE_IDS),
        "total_amount": random.choice(EDGE_CASE_AMOUNTS),
        "subject": random.choice(EDGE_CASE_TEXTS),
        "payment_time": _maybe_edge_case(
            random, payment_time, None, datetime(1969, 12, 31, 23, 59)
        ),
    }


def _generate_snapshots(random: Random, generate_values) -> list[dict]:
    """Generate daily snapshots with updated, deleted and reinserted rows, and one missing day."""
    rows = []
    for row_id in sorted(set(EDGE_CASE_IDS) - {None}):
        values = generate_values(random)
        for day in SAMPLE_DATES[:4] + SAMPLE_DATES[5:]:
            column, value = random.choice(list(generate_values(random).items()))
            values |= random.choice([{}, {column: value}])
            rows += _maybe_edge_case(random, [{"id": row_id, "dt": day, **values}], [])
    return rows


def _generate_user(random: Random) -> dict:
    birthdays = [
        None,
        date(2004, 2, 29),
        date(1994, 3, 1),
        date(1, 1, 31),
        date(2030, 1, 1),
    ]
    return {
        "name": random.choice(EDGE_CASE_TEXTS),
        "birthday": random.choice(birthdays),
        "gender": random.choice([None, "", "F", "f"]),
        "user_level": random.choice([None, "1", "2"]),
        "create_time": random.choice([None, _random_timestamp(random)]),
    }


def _generate_sku(random: Random) -> dict:
    return {
        "price": random.choice(EDGE_CASE_AMOUNTS),
        "sku_name": random.choice(EDGE_CASE_TEXTS),
        "sku_desc": random.choice(EDGE_CASE_TEXTS),
        "weight": random.choice([None, 0.1 + 0.2, 5e-324, float("nan"), float("-inf")]),
        "tm_id": random.choice([None, 1, 2]),
        "category3_id": _maybe_edge_case(random, random.randint(1, 3), *EDGE_CASE_IDS),
        "create_time": random.choice(
            [None, _random_timestamp(random), datetime(1582, 10, 10), datetime.max]
        ),
    }
