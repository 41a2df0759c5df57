"""Subcommands for the streaming jobs."""

from argparse import ArgumentParser, Namespace
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import options
from tillhouse.operators.clicks import BAN_THRESHOLD
from tillhouse.sources import kafka
from tillhouse.sources.files import FileTables
from tillhouse.sources.folders import Folder
from tillhouse.streaming.active_devices import ActiveDeviceCounter
from tillhouse.streaming.ad_clicks import (
    AD_TABLE_SCHEMAS,
    AdClickJob,
    BanSource,
    ClickAudit,
    ClickFilter,
    create_folder_ban_source,
)
from tillhouse.streaming.category_sales import CategorySales
from tillhouse.streaming.click_trend import ClickTrend
from tillhouse.streaming.log_dedup import LogDeduplicator
from tillhouse.streaming.payments import PaymentMatcher
from tillhouse.streaming.routing import ClickParser, LogRouter
from tillhouse.streaming.sessions import Sessionizer

_TABLE_SOURCE_HELP = "a folder of input tables, to which files are added"
_CLICK_SOURCE_HELP = f"{_TABLE_SOURCE_HELP}, or kafka://host:port/topic"


def add_commands(subparsers: options.Commands) -> None:
    """Register the streaming subcommands."""

    def add_job(
        name: str, handler: options.Handler, source_help: str = _TABLE_SOURCE_HELP
    ) -> ArgumentParser:
        parser = options.add_command(subparsers, name, handler)
        parser.add_argument("--source", required=True, help=source_help)
        parser.add_argument(
            "--output", required=True, help="holds the tables and the checkpoint"
        )
        parser.add_argument(
            "--every",
            help="keep running, such as '5 seconds' (default: stop once caught up)",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
        if source_help == _CLICK_SOURCE_HELP:
            _add_kafka_option(parser)
        return parser

    ad_clicks_parser = add_job("ad-clicks", _run_ad_click_job, _CLICK_SOURCE_HELP)
    options.add_target_option(ad_clicks_parser)
    ban_check_parsers = [
        add_job("filter-clicks", _filter_clicks, _CLICK_SOURCE_HELP),
        add_job("audit-clicks", _audit_clicks, _CLICK_SOURCE_HELP),
    ]
    for parser in ban_check_parsers:
        options.add_jdbc_option(parser)
    for parser in (ad_clicks_parser, *ban_check_parsers):
        parser.add_argument(
            "--outside-bans",
            help="bans that others keep: a Parquet folder, or a JDBC address with ad_outside_bans",
        )
        parser.add_argument(
            "--threshold",
            type=int,
            default=BAN_THRESHOLD,
            help="the clicks on one ad in one day that ban a user (default: %(default)s)",
        )
    add_job("parse-clicks", _parse_clicks, _CLICK_SOURCE_HELP)
    parser = add_job("click-trend", _run_click_trend, _CLICK_SOURCE_HELP)
    parser.add_argument("--by", choices=["ad_id", "user_id"], default="ad_id")

    parser = add_job("route-logs", _route_logs)
    options.add_classify_option(parser)
    parser.add_argument(
        "--kafka", help="send the lines to these brokers instead of to folders"
    )
    _add_kafka_option(parser)

    parser = add_job("match-payments", _match_payments)
    parser.add_argument(
        "--close", action="store_true", help="both streams have ended for good"
    )

    add_job("dedup-logs", _dedup_logs)
    add_job("live-devices", _run_live_devices)
    add_job("sessions", _run_sessionization)
    add_job("category-sales", _run_category_sales)


def _add_kafka_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka-options",
        type=Path,
        help="a JSON file of offset, rate and security options",
    )


def _open_external_bans(spark: SparkSession, arguments: Namespace) -> BanSource | None:
    location = arguments.outside_bans
    if location and location.startswith("jdbc:"):
        return lambda: options.open_database(spark, location, arguments).read(
            "ad_outside_bans"
        )
    return create_folder_ban_source(Folder(spark, location)) if location else None


def _read_table_stream(
    spark: SparkSession, arguments: Namespace, table: str
) -> DataFrame:
    return FileTables(spark, arguments.source).stream(table, arguments.files_per_batch)


def _read_click_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    source_url = urlsplit(arguments.source)
    if source_url.scheme == "kafka":
        kafka_options = options.read_options(arguments.kafka_options)
        return kafka.read_click_stream(
            spark, source_url.netloc, source_url.path.lstrip("/"), **kafka_options
        )
    return _read_table_stream(spark, arguments, "ad_click_log")


def _run_ad_click_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run the full real-time ad pipeline: blacklist, running counts, top ads and trend."""
    output = Folder(spark, arguments.output)
    external_bans = _open_external_bans(spark, arguments)
    target = options.open_target(spark, arguments, AD_TABLE_SCHEMAS)
    job = AdClickJob(output, arguments.threshold, target, outside_bans=external_bans)
    job.start(_read_click_stream(spark, arguments), arguments.every).awaitTermination()


def _filter_clicks(spark: SparkSession, arguments: Namespace) -> None:
    """Filter out ad clicks from banned users."""
    external_bans = _open_external_bans(spark, arguments)
    job = ClickFilter(
        Folder(spark, arguments.output), arguments.threshold, outside_bans=external_bans
    )
    job.start(_read_click_stream(spark, arguments), arguments.every).awaitTermination()


def _audit_clicks(spark: SparkSession, arguments: Namespace) -> None:
    """Count ad clicks per user as accepted, rejected by threshold or rejected by external ban."""
    external_bans = _open_external_bans(spark, arguments)
    job = ClickAudit(
        Folder(spark, arguments.output), arguments.threshold, outside_bans=external_bans
    )
    job.start(_read_click_stream(spark, arguments), arguments.every).awaitTermination()


def _parse_clicks(spark: SparkSession, arguments: Namespace) -> None:
    """Parse ad click lines into typed rows and quarantine malformed lines."""
    job = ClickParser(Folder(spark, arguments.output))
    job.start(_read_click_stream(spark, arguments), arguments.every).awaitTermination()


def _run_click_trend(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain per-minute ad click counts for the last hour."""
    job = ClickTrend(Folder(spark, arguments.output), arguments.by)
    job.start(_read_click_stream(spark, arguments), arguments.every).awaitTermination()


def _route_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Validate collector log lines and route the valid ones to their topics."""
    output = Folder(spark, arguments.output)
    kafka_options = options.read_options(arguments.kafka_options)
    job = LogRouter(output, arguments.classify, arguments.kafka, **kafka_options)
    job.start(
        _read_table_stream(spark, arguments, "collector_log"), arguments.every
    ).awaitTermination()


def _match_payments(spark: SparkSession, arguments: Namespace) -> None:
    """Match orders with payments and flag the orders not paid within 30 minutes."""
    job = PaymentMatcher(Folder(spark, arguments.output))
    orders, payments = (
        _read_table_stream(spark, arguments, name)
        for name in ("order_info", "payment_info")
    )
    job.start(orders, payments, arguments.every).awaitTermination()
    if arguments.close:
        job.close()


def _dedup_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Deduplicate redelivered uploads in the event log."""
    job = LogDeduplicator(Folder(spark, arguments.output))
    job.start(
        _read_table_stream(spark, arguments, "event_log"), arguments.every
    ).awaitTermination()


def _run_live_devices(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain daily active device and app start counts per area."""
    job = ActiveDeviceCounter(Folder(spark, arguments.output))
    job.start(
        _read_table_stream(spark, arguments, "start_log"), arguments.every
    ).awaitTermination()


def _run_sessionization(spark: SparkSession, arguments: Namespace) -> None:
    """Sessionize event log uploads by device."""
    job = Sessionizer(Folder(spark, arguments.output))
    job.start(
        _read_table_stream(spark, arguments, "event_log"), arguments.every
    ).awaitTermination()


def _run_category_sales(spark: SparkSession, arguments: Namespace) -> None:
    """Aggregate hourly sales per top-level category as orders arrive."""
    job = CategorySales(
        Folder(spark, arguments.output), FileTables(spark, arguments.source)
    )
    job.start(
        _read_table_stream(spark, arguments, "order_info"), arguments.every
    ).awaitTermination()
