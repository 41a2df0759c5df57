"""Warehouse table definitions, organised by layer.

``staging`` holds text extracts, ``raw`` ingested source data, ``detail`` cleaned and flattened
rows, ``summary`` one row per entity and period, ``report`` the history of every report, and
``export`` the report files exported to the serving tables.
"""

from collections.abc import Iterable
from os import PathLike

from pyspark.sql import SparkSession

from tillhouse.operators.device_rollups import GRAINS
from tillhouse.sources.day_table import (
    CHUNK_BYTES,
    DatePartitionedTable,
    balanced,
    unshuffled,
)
from tillhouse.sources.folders import Folder
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.schemas import (
    COMMON_COLUMNS,
    EVENT_FIELDS,
    LOG_LINE_SCHEMA,
    LOG_TABLES,
    SNAPSHOT_TABLES,
    START_COLUMNS,
    TRADE_TABLE_SCHEMAS,
)
from tillhouse.sources.tsv import TsvTable
from tillhouse.sources.versioned_table import ReportHistory, VersionedTable

Table = DatePartitionedTable | KeyedTable | VersionedTable | ReportHistory


def _columns_ddl(names: Iterable[str], data_type: str = "string") -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _event_schema(event_columns: Iterable[str]) -> str:
    common_ddl = _columns_ddl(COMMON_COLUMNS)
    event_ddl = ", ".join(event_columns)
    return f"log_id bigint, position int, dt date, {common_ddl}, {event_ddl}, server_time string"


_RAW_LINES_SCHEMA = f"{LOG_LINE_SCHEMA}, delivery string"
_REJECTED_LINES_SCHEMA = "log_id bigint, dt date, reason string, line string"
_STARTS_SCHEMA = (
    f"log_id bigint, dt date, {_columns_ddl(COMMON_COLUMNS + START_COLUMNS)}"
)
# `kind` is the event name only for events with a table, so clients cannot create arbitrary
# partitions.
_BASE_EVENTS_SCHEMA = (
    _event_schema(["event_name string", "event_json string"]) + ", kind string"
)
_EVENT_SCHEMAS = {
    name: _event_schema(f"{field.column} {field.data_type}" for field in fields)
    for name, fields in EVENT_FIELDS.items()
}
_ACTIVE_DEVICES_SCHEMA = """
    period string, first_day date, last_day date, mid_id string, first_active date,
    last_active date"""
# Each attribute value is partitioned by the date it first appeared within its period.
_DEVICE_VALUES_SCHEMA = (
    "first_day date, mid_id string, attribute string, value string, dt date"
)
_DEVICE_DAYS_SCHEMA = "dt date, mid_id string, line_count bigint, late_lines bigint"
_NEW_DEVICES_SCHEMA = "mid_id string, create_date date"
_DEVICE_PROFILES_SCHEMA = """
    mid_id string, first_dt date, last_dt date, active_days bigint, start_count bigint,
    longest_streak bigint, last_streak bigint, version_name string, as_of date"""

# Schemas of the daily trade extracts. Order lines include their order's user and creation time.
EXTRACT_SCHEMAS = {
    name: schema if name in SNAPSHOT_TABLES else f"{schema}, dt date"
    for name, schema in TRADE_TABLE_SCHEMAS.items()
} | {
    "order_detail": """
        id bigint, order_id bigint, user_id bigint, sku_id bigint, sku_name string,
        order_price decimal(16,2), sku_num bigint, create_time timestamp_ntz, dt date""",
}
_CATEGORIES_SCHEMA = """
    category3_id bigint, category2_id bigint, category1_id bigint,
    category3_name string, category2_name string, category1_name string"""
_TRADE_DETAIL_SCHEMAS = {
    name: EXTRACT_SCHEMAS[name]
    for name in ("order_info", "order_detail", "payment_info", "user_info")
} | {
    "sku_info": f"""
        id bigint, spu_id bigint, price decimal(16,2), sku_name string, sku_desc string,
        weight double, tm_id bigint, {_CATEGORIES_SCHEMA}, create_time timestamp_ntz, dt date""",
}
_ORDER_HISTORY_SCHEMA = """
    order_id bigint, start_date date, end_date date, order_status string, created_on date"""
_USER_ACTIONS_SCHEMA = """
    dt date, user_id string, order_count bigint, order_amount decimal(38,2), payment_count bigint,
    payment_amount decimal(38,2), comment_count bigint"""
_SALE_DETAILS_SCHEMA = f"""
    dt date, user_id bigint, sku_id bigint, gender string, age double, user_level string,
    price decimal(16,2), sku_name string, tm_id bigint, {_CATEGORIES_SCHEMA}, spu_id bigint,
    sku_num bigint, order_count bigint, order_amount decimal(38,2)"""
_CUSTOMER_PROFILES_SCHEMA = """
    user_id bigint, user_level string, source string, active_days bigint, last_active date,
    device_count bigint, order_count bigint, order_amount decimal(38,2), last_order date,
    payment_amount decimal(38,2), top_category1_id bigint, dt date"""

_DAILY_REPORT_SCHEMAS = {
    "active_device_counts": """
        dt date, day_count bigint, wk_count bigint, mn_count bigint, is_weekend string,
        is_monthend string""",
    "silent_devices": "dt date, silent_count bigint",
    "churned_devices": "dt date, wastage_count bigint",
    "returning_devices": "dt date, wk_dt string, back_count bigint",
    "consecutive_weeks": "dt date, wk_dt string, continuity_count bigint",
    "consecutive_days": "dt date, wk_dt string, continuity_count bigint",
    "daily_gmv": """
        dt date, gmv_count bigint, gmv_amount decimal(38,2), payment_amount decimal(38,2)""",
    "conversion_funnel": """
        dt date, visitors bigint, order_users bigint, order_ratio double, payment_users bigint,
        payment_ratio double""",
}
_BRAND_REPURCHASE_SCHEMA = """
    stat_date date, stat_mn string, sku_tm_id bigint, sku_category1_id bigint,
    sku_category1_name string, buycount bigint, buy_twice bigint, buy_twice_ratio double,
    buy_three bigint, buy_three_ratio double"""

REPORT_SCHEMAS = _DAILY_REPORT_SCHEMAS | {"brand_repurchase": _BRAND_REPURCHASE_SCHEMA}
# Primary key columns of each report.
REPORT_KEYS = dict.fromkeys(_DAILY_REPORT_SCHEMAS, ("dt",)) | {
    "brand_repurchase": ("stat_date", "sku_tm_id", "sku_category1_id"),
}


def _log_table(
    folder: Folder, columns: str, *subpartition_columns: str
) -> DatePartitionedTable:
    """Define a table written with zstd and no extra shuffle, since it grows with app traffic."""
    # Tasks read whole row groups, so row groups must be smaller than an input split.
    options = {"compression": "zstd", "parquet.block.size": str(CHUNK_BYTES // 2)}
    return DatePartitionedTable(
        folder,
        columns,
        ("dt", *subpartition_columns),
        unshuffled,
        parquet_options=options,
    )


class Warehouse:
    """The stored tables under one root folder. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str | PathLike) -> None:
        self.spark = spark
        self.root = Folder(spark, str(root))
        layers = ("staging", "raw", "detail", "summary", "report")
        staging, raw, detail, summary, report = (self.root / layer for layer in layers)

        # Raw and detail tables load without a shuffle: their sources are already date-partitioned.
        self.raw_logs = {
            topic: _log_table(raw / name, _RAW_LINES_SCHEMA, "delivery")
            for topic, name in LOG_TABLES.items()
        }
        self.rejected_logs = DatePartitionedTable(
            raw / "rejected_log", _REJECTED_LINES_SCHEMA
        )
        self.starts = _log_table(detail / "start_log", _STARTS_SCHEMA)
        self.base_events = _log_table(
            detail / "base_event_log", _BASE_EVENTS_SCHEMA, "kind"
        )
        self.events = {
            name: _log_table(detail / f"{name}_log", schema)
            for name, schema in _EVENT_SCHEMAS.items()
        }
        self.active_devices = {
            grain: DatePartitionedTable(
                summary / f"active_devices_{grain}",
                _ACTIVE_DEVICES_SCHEMA,
                ("first_day",),
            )
            for grain in GRAINS
        }
        # Attribute values are written by evenly sized tasks that each cover only a few periods.
        self.device_values = {
            grain: _log_table(summary / f"device_values_{grain}", _DEVICE_VALUES_SCHEMA)
            for grain in GRAINS
        }
        self.device_days = DatePartitionedTable(
            summary / "device_days", _DEVICE_DAYS_SCHEMA
        )
        self.new_devices = KeyedTable(
            summary / "new_devices", _NEW_DEVICES_SCHEMA, ["mid_id"]
        )
        self.device_profiles = DatePartitionedTable(
            summary / "device_profiles",
            _DEVICE_PROFILES_SCHEMA,
            ("as_of",),
            arrange=unshuffled,
        )
        self.device_sketches = DatePartitionedTable(
            summary / "device_sketches", "dt date, sketch binary"
        )

        self.staged_trade = {
            name: TsvTable(staging / name, schema)
            for name, schema in EXTRACT_SCHEMAS.items()
        }
        self.raw_trade = {
            name: DatePartitionedTable(raw / name, schema, arrange=unshuffled)
            for name, schema in EXTRACT_SCHEMAS.items()
        }
        self.trade = {
            name: DatePartitionedTable(detail / name, schema, arrange=unshuffled)
            for name, schema in _TRADE_DETAIL_SCHEMAS.items()
        }
        self.order_history = VersionedTable(
            detail / "order_history",
            _ORDER_HISTORY_SCHEMA,
            "created_on",
            arrange=balanced,
        )
        self.user_actions = DatePartitionedTable(
            summary / "user_actions", _USER_ACTIONS_SCHEMA
        )
        self.sale_details = DatePartitionedTable(
            summary / "sale_details", _SALE_DETAILS_SCHEMA
        )
        self.customer_profiles = DatePartitionedTable(
            summary / "customer_profiles", _CUSTOMER_PROFILES_SCHEMA
        )

        self.reports: dict[str, ReportHistory | DatePartitionedTable] = {
            name: ReportHistory(report / name, schema)
            for name, schema in _DAILY_REPORT_SCHEMAS.items()
        }
        self.reports["brand_repurchase"] = DatePartitionedTable(
            report / "brand_repurchase", _BRAND_REPURCHASE_SCHEMA, ("stat_date",)
        )

    def tables(self) -> dict[str, Table]:
        """Return all tables keyed by ``<layer>_<table>``, such as ``detail_comment_log``."""
        tables = (
            *self.staged_trade.values(),
            *self.raw_logs.values(),
            self.rejected_logs,
            *self.raw_trade.values(),
            self.starts,
            self.base_events,
            *self.events.values(),
            *self.trade.values(),
            self.order_history,
            *self.active_devices.values(),
            *self.device_values.values(),
            self.device_days,
            self.new_devices,
            self.device_profiles,
            self.device_sketches,
            self.user_actions,
            self.sale_details,
            self.customer_profiles,
            *self.reports.values(),
        )
        return {"_".join(table.folder.path.split("/")[-2:]): table for table in tables}
