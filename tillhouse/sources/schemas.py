"""Schemas for the app logs, ad clicks and trade database."""

from dataclasses import dataclass

START_TOPIC = "topic_start"
EVENT_TOPIC = "topic_event"
# Maps each topic to the table that holds its raw lines.
LOG_TABLES = {START_TOPIC: "start_log", EVENT_TOPIC: "event_log"}

# Fields common to all app log lines, mapped from column name to JSON key.
COMMON_KEYS = {
    "mid_id": "mid",
    "user_id": "uid",
    "version_code": "vc",
    "version_name": "vn",
    "lang": "l",
    "source": "sr",
    "os": "os",
    "area": "ar",
    "model": "md",
    "brand": "ba",
    "sdk_version": "sv",
    "gmail": "g",
    "height_width": "hw",
    "app_time": "t",
    "network": "nw",
    "lng": "ln",
    "lat": "la",
}
COMMON_COLUMNS = tuple(COMMON_KEYS)
DEVICE_ATTRIBUTES = tuple(column for column in COMMON_COLUMNS if column != "mid_id")

# Additional fields in start log lines; each column name matches its JSON key.
START_COLUMNS = ("entry", "open_ad_type", "action", "loading_time", "detail", "extend1")


@dataclass(frozen=True)
class EventField:
    """An event table column, read from the first of ``keys`` present in the event's kv payload."""

    column: str
    keys: tuple[str, ...]
    data_type: str = "string"


def _string_fields(*keys: str) -> tuple[EventField, ...]:
    return tuple(EventField(key, (key,)) for key in keys)


def _bigint_fields(*keys: str) -> tuple[EventField, ...]:
    return tuple(EventField(key, (key,), "bigint") for key in keys)


# Maps each app event name to the fields of its table.
EVENT_FIELDS = {
    "display": _string_fields("action", "goodsid", "place", "extend1", "category"),
    "newsdetail": (
        *_string_fields("entry", "action", "goodsid", "showtype"),
        *_string_fields("news_staytime", "loading_time", "type1", "category"),
    ),
    "loading": _string_fields(
        "action", "loading_time", "loading_way", "extend1", "extend2", "type", "type1"
    ),
    "ad": (
        *_string_fields("entry", "action", "content", "detail"),
        EventField("ad_source", ("source",)),
        *_string_fields("behavior", "newstype", "show_style"),
    ),
    "notification": (
        *_string_fields("action"),
        EventField("noti_type", ("noti_type", "type")),
        *_string_fields("ap_time", "content"),
    ),
    "active_foreground": _string_fields("push_id", "access"),
    "active_background": _string_fields("active_source"),
    "comment": (
        *_bigint_fields("comment_id", "userid", "p_comment_id"),
        *_string_fields("content", "addtime"),
        *_bigint_fields("other_id", "praise_count", "reply_count"),
    ),
    "favorites": (
        *_bigint_fields("id", "course_id", "userid"),
        *_string_fields("add_time"),
    ),
    "praise": (
        *_bigint_fields("id", "userid", "target_id", "type"),
        *_string_fields("add_time"),
    ),
    "error": (
        EventField("error_brief", ("errorBrief",)),
        EventField("error_detail", ("errorDetail",)),
    ),
}

LOG_LINE_SCHEMA = "log_id bigint, line string, dt date"
CLICK_LINE_SCHEMA = "msg_id bigint, line string, received_at timestamp_ntz"

# Trade database schemas. Users and products arrive as daily full snapshots, dated by `dt`.
TRADE_TABLE_SCHEMAS = {
    "order_info": """
        id bigint, total_amount decimal(16,2), order_status string, user_id bigint,
        payment_way string, out_trade_no string, create_time timestamp_ntz,
        operate_time timestamp_ntz""",
    "order_detail": """
        id bigint, order_id bigint, sku_id bigint, sku_name string, order_price decimal(16,2),
        sku_num bigint""",
    "payment_info": """
        id bigint, out_trade_no string, order_id bigint, user_id bigint, alipay_trade_no string,
        total_amount decimal(16,2), subject string, payment_type string,
        payment_time timestamp_ntz""",
    "user_info": """
        id bigint, name string, birthday date, gender string, email string, user_level string,
        create_time timestamp_ntz, dt date""",
    "sku_info": """
        id bigint, spu_id bigint, price decimal(16,2), sku_name string, sku_desc string,
        weight double, tm_id bigint, category3_id bigint, create_time timestamp_ntz, dt date""",
    "base_category1": "id bigint, name string",
    "base_category2": "id bigint, name string, category1_id bigint",
    "base_category3": "id bigint, name string, category2_id bigint",
}
SNAPSHOT_TABLES = ("user_info", "sku_info")
CATEGORY_TABLES = ("base_category1", "base_category2", "base_category3")

INPUT_TABLE_SCHEMAS = {
    "start_log": LOG_LINE_SCHEMA,
    "event_log": LOG_LINE_SCHEMA,
    "collector_log": LOG_LINE_SCHEMA,
    "ad_click_log": CLICK_LINE_SCHEMA,
    "partner_click_log": CLICK_LINE_SCHEMA,
    **TRADE_TABLE_SCHEMAS,
}
