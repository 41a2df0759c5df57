"""Input tables and derived views shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import extracts, trade_details
from tillhouse.operators.clicks import parse_clicks
from tillhouse.operators.events import event_table_from_lines
from tillhouse.operators.starts import parse_starts
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import apply_tuning_defaults
from tillhouse.sources.files import FileTables
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.schemas import CATEGORY_TABLES


class Inputs(FileTables):
    """Detail-layer views computed on demand from a folder of input tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(apply_tuning_defaults(spark), folder)

    def starts(self, *columns: str) -> DataFrame:
        """Return app start records, parsing only the given fields."""
        return parse_starts(self.table("start_log"), columns)

    def events(self, event_name: str, *common: str) -> DataFrame:
        """Return ``event_name`` events with event-specific fields and the given common fields."""
        return event_table_from_lines(self.table("event_log"), event_name, common)

    def ad_clicks(self) -> DataFrame:
        """Return parsed ad clicks, excluding malformed lines."""
        return parse_clicks(self.table("ad_click_log"))

    def orders(self) -> DataFrame:
        """Return orders with a non-null creation time, regardless of status."""
        return extracts.extract_placed_orders(self.table("order_info"))

    def payments(self) -> DataFrame:
        """Return payments with a non-null id and payment time."""
        return trade_details.drop_null_ids(
            extracts.extract_payments(self.table("payment_info"))
        )

    def sold_lines(self) -> DataFrame:
        """Return order lines with a non-null id whose order has a creation time."""
        order_lines = trade_details.drop_null_ids(self.table("order_detail"))
        return extracts.extract_order_lines(self.orders(), order_lines)

    def purchases(self) -> DataFrame:
        """Return valid order lines aggregated by order and SKU."""
        return trade_details.purchases(self.orders(), self.table("order_detail"))

    def listed_skus(self) -> DataFrame:
        """Return daily SKU snapshots, limited to SKUs with a match at all three category levels."""
        return trade_details.sku_dimension(
            *map(self.table, ("sku_info", *CATEGORY_TABLES))
        )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)
