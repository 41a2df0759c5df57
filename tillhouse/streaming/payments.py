"""Stream-stream matching of orders and payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.periods import start_of_week, interval_seconds
from tillhouse.operators.grouping import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.day_table import DatePartitionedTable
from tillhouse.sources.folders import Folder, cached
from tillhouse.sources.versioned_table import VersionedTable
from tillhouse.streaming.runner import start_foreach_batch

PAYMENT_TIMEOUT_SECONDS = 30 * 60

_CLOSED = "closed"

_ORDER_SCHEMA = (
    "order_id bigint, user_id bigint, create_time timestamp_ntz, paid_at timestamp_ntz"
)
_PAYMENT_SCHEMA = "order_id bigint, payment_time timestamp_ntz"
_EVENT_TIMES_SCHEMA = "create_time timestamp_ntz, payment_time timestamp_ntz"
_OUTCOME_SCHEMA = f"{_ORDER_SCHEMA}, overdue boolean, week date, batch bigint"


class PaymentMatcher:
    """Writes one outcome per order: its first payment within the timeout, or an overdue flag.

    Each stream must arrive in event-time order, within a tolerance of ``lateness_seconds``, but
    either may be arbitrarily far ahead of the other. An order stays pending until the payment
    watermark passes its deadline. A payment is buffered until the order watermark passes it.
    """

    def __init__(
        self,
        folder: Folder,
        timeout_seconds: int = PAYMENT_TIMEOUT_SECONDS,
        lateness_seconds: int = 0,
    ) -> None:
        self.folder = folder
        self.term_seconds = timeout_seconds
        self.lateness_seconds = lateness_seconds
        self._outcomes = DatePartitionedTable(
            folder / "outcomes", _OUTCOME_SCHEMA, ("week", "batch")
        )
        self._waiting = VersionedTable(folder / "waiting_orders", _ORDER_SCHEMA)
        self._held = VersionedTable(folder / "held_payments", _PAYMENT_SCHEMA)
        # A single row with the maximum event time seen on each stream.
        self._clocks = VersionedTable(folder / "clocks", _EVENT_TIMES_SCHEMA)

    def start(
        self, orders: DataFrame, payments: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume both streams."""
        if (self.folder / _CLOSED).exists():
            raise RuntimeError(
                f"{self.folder.path} was closed; its orders all have their outcome"
            )
        # Null out the join key of invalid payments so they only advance the watermark.
        order_id_expr = (
            "if(id IS NOT NULL AND total_amount > 0, order_id, NULL) AS order_id"
        )
        events = union_by_name(
            orders.selectExpr("id AS order_id", "user_id", "create_time"),
            payments.selectExpr(order_id_expr, "payment_time"),
        )
        return start_foreach_batch(events, self._process, self.folder, every)

    def close(self) -> None:
        """Finalize all pending orders. Call this after both streams have ended."""
        if not (self.folder / _CLOSED).exists():
            self.folder.write_note(_CLOSED, "")
        self._write_outcomes(self._waiting.read(), self._waiting.next_version())

    def outcomes(self) -> DataFrame:
        """Return the outcomes written so far."""
        return self._outcomes.read().drop("week", "batch")

    def _process(self, events: DataFrame, batch_id: int) -> None:
        """Match a micro-batch, write the final outcomes and keep the remaining rows in state."""
        new_orders = events.dropna(subset="create_time").drop("payment_time")
        new_payments = events.select("order_id", "payment_time").dropna()
        orders = union_by_name(self._waiting.read(before=batch_id), new_orders)
        payments = union_by_name(
            self._held.read(before=batch_id), new_payments
        ).distinct()
        max_event_times = self._advance_clocks(events, batch_id)

        def watermark_exceeds(time_col: str, timestamp: Column) -> Column:
            watermark = max_event_times.select(
                F.max(time_col)
            ).scalar() - interval_seconds(self.lateness_seconds)
            return F.coalesce(watermark > timestamp, F.lit(False))

        is_final = watermark_exceeds("payment_time", self._deadline())
        buffered_payments = payments.filter(
            ~watermark_exceeds("create_time", F.col("payment_time"))
        )
        with cached(self._match(orders, payments)) as matched:
            run_concurrently(
                self.folder.spark,
                lambda: self._write_outcomes(matched.filter(is_final), batch_id),
                lambda: self._waiting.write(matched.filter(~is_final), batch_id),
                lambda: self._held.write(buffered_payments, batch_id),
            )

    def _advance_clocks(self, events: DataFrame, batch_id: int) -> DataFrame:
        event_times = union_by_name(self._clocks.read(before=batch_id), events)
        max_exprs = (
            F.max(time_col).alias(time_col) for time_col in self._clocks.schema.names
        )
        self._clocks.write(event_times.agg(*max_exprs), batch_id)
        return self._clocks.read(before=batch_id + 1)

    def _match(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        """Return each order with its earliest on-time payment so far, if any."""
        is_on_time = F.col("payment_time").between(
            F.col("create_time"), self._deadline()
        )
        # Unlike an outer join, an inner join lets Spark split skewed partitions of payments.
        matches = orders.join(payments, "order_id").filter(is_on_time)
        return (
            union_by_name(orders, matches.withColumn("paid_at", F.col("payment_time")))
            .groupBy("order_id", "user_id", "create_time")
            .agg(F.min("paid_at").alias("paid_at"))
        )

    def _deadline(self) -> Column:
        return F.col("create_time") + interval_seconds(self.term_seconds)

    def _write_outcomes(self, orders: DataFrame, batch_id: int) -> None:
        outcome_cols = {
            "overdue": F.col("paid_at").isNull(),
            "week": start_of_week(F.to_date("create_time")),
            "batch": F.lit(batch_id),
        }
        self._outcomes.replace_present(orders.withColumns(outcome_cols))
