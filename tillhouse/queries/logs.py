"""Queries that parse raw app logs into detail tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS
from tillhouse.functions.sql_functions import register_sql_functions
from tillhouse.functions.sums import total
from tillhouse.operators.events import extract_event_keys, parse_envelopes
from tillhouse.operators.field_drift import detect_field_drift
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans import app_log, raw_logs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.inputs import Inputs, create_temp_warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import COMMON_COLUMNS, EVENT_TOPIC, LOG_TABLES

# OUTER stops Spark from parsing every line a second time to filter out those with no events.
_EVENT_COUNTS_SQL = """
SELECT dt, version_name, event_name,
       count(*) AS event_count, count(DISTINCT log_id) AS upload_count
FROM (
  SELECT log_id, dt,
         log_field(line, 'cm', 'vn') AS version_name,
         split_events(log_field(line, 'et', '')) AS events
  FROM {event_log}
)
LATERAL VIEW OUTER inline(events) event
WHERE event_name IS NOT NULL
GROUP BY dt, version_name, event_name
"""


def app_log_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly app log job and return its reports, one row per day."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)

    def load_topic(topic: str) -> None:
        lines = inputs.table(LOG_TABLES[topic])
        raw_logs.append_lines(warehouse, topic, lines, "archive", ALL_DAYS)

    map_concurrently(spark, load_topic, LOG_TABLES)
    app_log.run_app_log(warehouse, ALL_DAYS, collected=inputs.table("collector_log"))
    return app_log.app_log_overview(warehouse, ALL_DAYS)


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine collector lines that fail validation, recording the rejection reason."""
    warehouse = create_temp_warehouse(spark)
    raw_logs.quarantine_rejects(
        warehouse, Inputs(spark, data_dir).table("collector_log"), ALL_DAYS
    )
    return warehouse.rejected_logs.read()


def start_log_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten start log lines into the start detail table."""
    warehouse = create_temp_warehouse(spark)
    app_log.write_starts(
        warehouse, ALL_DAYS, lines=Inputs(spark, data_dir).table("start_log")
    )
    return warehouse.starts.read()


def event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload into its common fields, event list and server time."""
    return parse_envelopes(Inputs(spark, data_dir).table("event_log"))


def _build_base_event_warehouse(lines: DataFrame) -> Warehouse:
    """Create a temporary warehouse and populate its base event table from ``lines``.

    Lines are loaded into the raw table first, so each task writes ``kind`` partitions for only a
    few dates.
    """
    warehouse = create_temp_warehouse(lines.sparkSession)
    raw_logs.append_lines(warehouse, EVENT_TOPIC, lines, "archive", ALL_DAYS)
    app_log.write_base_events(warehouse, ALL_DAYS)
    return warehouse


def base_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode uploads into the base event table, one row per event."""
    warehouse = _build_base_event_warehouse(Inputs(spark, data_dir).table("event_log"))
    return warehouse.base_events.read().drop("kind")


def event_tables_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all eleven event tables and return daily row and device counts for each."""
    lines = Inputs(spark, data_dir).table("event_log")
    warehouse = _build_base_event_warehouse(lines)
    app_log.write_event_tables(warehouse, ALL_DAYS)

    def read_event_table(name: str) -> DataFrame:
        return (
            warehouse.events[name]
            .read()
            .select(F.lit(name).alias("event_name"), "dt", "mid_id")
        )

    tables = map_concurrently(spark, read_event_table, warehouse.events)
    event_name_col = F.explode(F.lit(list(warehouse.events)))
    date_event_grid = (
        lines.select("dt").distinct().withColumn("event_name", event_name_col)
    )
    return (
        union_by_name(*tables, date_event_grid)
        .groupBy("event_name", "dt", "mid_id")
        .agg(F.count("mid_id").alias("rows"))
        .groupBy("event_name", "dt")
        .agg(total("rows").alias("row_count"), F.count("mid_id").alias("device_count"))
    )


def event_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift per app version: unexpected and missing event fields."""
    return detect_field_drift(
        extract_event_keys(Inputs(spark, data_dir).table("event_log"), ["version_name"])
    )


def count_events_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by name, day and app version using Spark SQL over the raw log lines."""
    register_sql_functions(spark)
    return spark.sql(
        _EVENT_COUNTS_SQL, event_log=Inputs(spark, data_dir).table("event_log")
    )


def display_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product impression and click events."""
    return Inputs(spark, data_dir).events("display", *COMMON_COLUMNS)


def newsdetail_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product page load, view and exit events."""
    return Inputs(spark, data_dir).events("newsdetail", *COMMON_COLUMNS)


def loading_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product list load events."""
    return Inputs(spark, data_dir).events("loading", *COMMON_COLUMNS)


def ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-app ad request, impression and click events."""
    return Inputs(spark, data_dir).events("ad", *COMMON_COLUMNS)


def notification_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notification creation, display and open events."""
    return Inputs(spark, data_dir).events("notification", *COMMON_COLUMNS)


def active_foreground_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreground app activity events."""
    return Inputs(spark, data_dir).events("active_foreground", *COMMON_COLUMNS)


def active_background_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return background app activity events."""
    return Inputs(spark, data_dir).events("active_background", *COMMON_COLUMNS)


def comment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment and reply events."""
    return Inputs(spark, data_dir).events("comment", *COMMON_COLUMNS)


def favorites_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for products added to favourites."""
    return Inputs(spark, data_dir).events("favorites", *COMMON_COLUMNS)


def praise_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for likes on comments and other content."""
    return Inputs(spark, data_dir).events("praise", *COMMON_COLUMNS)


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app error events with full stack traces."""
    return Inputs(spark, data_dir).events("error", *COMMON_COLUMNS)
