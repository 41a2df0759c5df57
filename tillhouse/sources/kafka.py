"""Kafka source for ad clicks and Kafka sink for routed log lines.

Connecting requires Spark's ``spark-sql-kafka`` package on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Number of low bits in a message ID that hold the offset; the high bits hold the partition.
_OFFSET_BITS = 48
# Kafka's timestampType value for broker-assigned timestamps.
_LOG_APPEND_TIME = 1


def read_click_stream(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to a topic of ad click lines. ``options`` are passed to Spark's Kafka source."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return decode_click_records(reader.load(subscribe=topic, **options))


def decode_click_records(records_df: DataFrame) -> DataFrame:
    """Decode Kafka records into ``msg_id``, ``line`` and ``received_at`` (broker time in UTC).

    The topic must have ``message.timestamp.type=LogAppendTime``. Kafka defaults to the producer's
    timestamp, and a single future timestamp would stall the click trend, so records with any other
    timestamp type raise an error.
    """
    config_error = F.raise_error(
        "set message.timestamp.type=LogAppendTime on the click topic"
    )
    broker_ts = F.when(F.col("timestampType") == _LOG_APPEND_TIME, F.col("timestamp"))
    msg_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    interval = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        broker_ts.otherwise(config_error)
    )
    return records_df.select(
        msg_id.alias("msg_id"),
        F.col("value").cast("string").alias("line"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + interval).alias("received_at"),
    )


def build_topic_writer(
    routed_df: DataFrame, servers: str, **options: str
) -> DataStreamWriter:
    """Build a writer that sends each log line to its Kafka topic with at-least-once delivery."""
    writer = routed_df.select("topic", F.col("line").alias("value")).writeStream.format(
        "kafka"
    )
    return writer.option("kafka.bootstrap.servers", servers).options(**options)
