"""Stateless streams that route raw log lines to partitioned folders.

Spark's file sink records each committed batch in a metadata log next to the data, so readers see
every line exactly once, even across restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.clicks import split_click_lines
from tillhouse.operators.collector import Classifier, route_lines
from tillhouse.sources.folders import Folder
from tillhouse.sources.kafka import build_topic_writer
from tillhouse.streaming.runner import start_writer

_ROUTED_LOG_SCHEMA = "log_id bigint, topic string, dt date, line string"
_CLICKS_SCHEMA = """
    msg_id bigint, received_at timestamp_ntz, click_minute timestamp_ntz, click_date date,
    province string, city string, user_id string, ad_id string, line string, malformed boolean"""


class LogRouter:
    """Validates collector log lines and writes the valid ones, partitioned by topic and date.

    If ``kafka_servers`` is set, lines are sent to the corresponding Kafka topics instead.
    """

    def __init__(
        self,
        folder: Folder,
        classify: Classifier = "keyword",
        kafka_servers: str | None = None,
        **kafka_options: str,
    ) -> None:
        self.folder = folder
        self.classify = classify
        self.kafka_servers = kafka_servers
        self.kafka_options = kafka_options
        self._output = (folder / "lines").path

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        routed = route_lines(lines, self.classify)
        if self.kafka_servers:
            kafka_writer = build_topic_writer(
                routed, self.kafka_servers, **self.kafka_options
            )
            return start_writer(kafka_writer, self.folder, every)
        writer = routed.writeStream.format("parquet").option("path", self._output)
        return start_writer(writer.partitionBy("topic", "dt"), self.folder, every)

    def routed_lines(self) -> DataFrame:
        """Return all lines written to the file sink so far."""
        routed = self.folder.spark.read.schema(_ROUTED_LOG_SCHEMA).parquet(self._output)
        return routed.select("log_id", "topic", "dt", "line")


class ClickParser:
    """Parses ad click lines into typed rows and quarantines malformed lines.

    Each batch reports total and malformed line counts in ``observedMetrics["clicks"]``.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._output = (folder / "clicks").path

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        is_malformed = F.col("click_minute").isNull()
        metrics = (
            F.count("*").alias("lines"),
            F.count_if("malformed").alias("malformed"),
        )
        parsed = (
            split_click_lines(lines)
            .withColumns(
                {"malformed": is_malformed, "line": F.when(is_malformed, F.col("line"))}
            )
            .observe("clicks", *metrics)
        )
        writer = parsed.writeStream.format("parquet").option("path", self._output)
        return start_writer(writer.partitionBy("malformed"), self.folder, every)

    def clicks(self) -> DataFrame:
        """Return all valid clicks written so far."""
        return self._stored().filter(~F.col("malformed")).drop("line", "malformed")

    def malformed_lines(self) -> DataFrame:
        """Return all malformed lines written so far."""
        return (
            self._stored().filter("malformed").select("msg_id", "received_at", "line")
        )

    def _stored(self) -> DataFrame:
        return self.folder.spark.read.schema(_CLICKS_SCHEMA).parquet(self._output)
