"""Streaming jobs over app logs and trade tables. Each runs until all its input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.inputs import Inputs
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.streaming.active_devices import ActiveDeviceCounter
from tillhouse.streaming.category_sales import CategorySales
from tillhouse.streaming.log_dedup import LogDeduplicator
from tillhouse.streaming.payments import PaymentMatcher
from tillhouse.streaming.routing import LogRouter
from tillhouse.streaming.sessions import Sessionizer


def log_collect_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate collector log lines and route valid ones to the start or event topic."""
    job = LogRouter(create_scratch_folder(spark, "routing"))
    job.start(Inputs(spark, data_dir).stream("collector_log")).awaitTermination()
    return job.routed_lines()


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered uploads in the event log stream."""
    job = LogDeduplicator(create_scratch_folder(spark, "dedup"))
    job.start(Inputs(spark, data_dir).stream("event_log")).awaitTermination()
    return job.kept_lines()


def stream_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact counts of active devices and app starts per day and area."""
    job = ActiveDeviceCounter(create_scratch_folder(spark, "active-devices"))
    job.start(Inputs(spark, data_dir).stream("start_log")).awaitTermination()
    return job.counts.read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's uploads using a 30-minute inactivity gap."""
    job = Sessionizer(create_scratch_folder(spark, "sessions"))
    job.start(Inputs(spark, data_dir).stream("event_log")).awaitTermination()
    return job.sessions()


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders with payments and flag the orders not paid within 30 minutes."""
    inputs = Inputs(spark, data_dir)
    job = PaymentMatcher(create_scratch_folder(spark, "payments"))
    job.start(
        inputs.stream("order_info"), inputs.stream("payment_info")
    ).awaitTermination()
    job.close()
    return job.outcomes()


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into hourly sales per top-level category."""
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "category-sales")
    job = CategorySales(folder, inputs)
    job.start(inputs.stream("order_info")).awaitTermination()
    return job.hourly_sales()
