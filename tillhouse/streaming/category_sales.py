"""Streaming aggregation of hourly sales per top-level category."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.days import collect_distinct_days, is_in_days
from tillhouse.operators.extracts import (
    extract_order_lines,
    extract_placed_orders,
    filter_by_order_id_range,
)
from tillhouse.operators.sales_breakdowns import hourly_category_sales
from tillhouse.operators.trade_details import drop_null_ids, sku_dimension
from tillhouse.sources.files import TableSource
from tillhouse.sources.folders import Folder, cached
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.schemas import CATEGORY_TABLES
from tillhouse.streaming.runner import start_foreach_batch

_HOURLY_SALES_SCHEMA = """
    hour_start timestamp_ntz, category1_id bigint, order_count bigint, line_count bigint,
    amount decimal(38,2)"""


class CategorySales:
    """Incrementally aggregates order lines into sales by order hour and top-level category.

    Order lines and products are reloaded from ``source`` for every batch. Each order arrives
    exactly once with all its lines, so even the distinct order count is additive across batches.
    """

    def __init__(self, folder: Folder, source: TableSource) -> None:
        self.folder = folder
        self.source = source
        self._sales = KeyedTable(
            folder / "sales", _HOURLY_SALES_SCHEMA, ["hour_start", "category1_id"]
        )

    def start(self, orders: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the order stream."""
        return start_foreach_batch(orders, self.process, self.folder, every)

    def process(self, orders: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of orders to the published sales totals."""
        placed_orders = extract_placed_orders(orders)
        days = collect_distinct_days(placed_orders)
        lines = filter_by_order_id_range(
            drop_null_ids(self.source.table("order_detail")), placed_orders
        )
        sku_dim = sku_dimension(*map(self.source.table, ("sku_info", *CATEGORY_TABLES)))
        sales = hourly_category_sales(
            extract_order_lines(placed_orders, lines), sku_dim.filter(is_in_days(days))
        )
        with cached(sales) as deltas:
            self._sales.add(deltas, batch_id)

    def hourly_sales(self) -> DataFrame:
        """Return the current sales totals by hour and top-level category."""
        return self._sales.read()
