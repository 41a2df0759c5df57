"""Queries that build the wide tables and daily trade reports from the trade database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS
from tillhouse.operators import extracts, history, trade_reports, trade_summaries
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans import trade
from tillhouse.plans.warehouse import REPORT_SCHEMAS
from tillhouse.queries.inputs import Inputs, create_temp_warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import CATEGORY_TABLES, COMMON_COLUMNS
from tillhouse.sources.targets import FolderTarget


def trade_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly trade job and return its key metrics, one row per day."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.events["comment"].replace_days(
        inputs.events("comment", *COMMON_COLUMNS), ALL_DAYS
    )
    target = FolderTarget(warehouse.root / "serving", REPORT_SCHEMAS)
    trade.run_trade(warehouse, inputs, ALL_DAYS, target)
    return trade.trade_overview(warehouse, ALL_DAYS)


def trade_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the daily extracts of the eight trade tables and count their rows and distinct IDs."""
    warehouse = create_temp_warehouse(spark)
    trade.import_tables(warehouse, Inputs(spark, data_dir), ALL_DAYS)

    def read_staged_ids(table_name: str) -> DataFrame:
        staged_df = warehouse.staged_trade[table_name].read()
        return staged_df.select(F.lit(table_name).alias("table_name"), "dt", "id")

    ids_df = union_by_name(
        *map_concurrently(spark, read_staged_ids, warehouse.staged_trade)
    )
    return ids_df.groupBy("table_name", "dt").agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("id_count")
    )


def trade_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load all eight trade tables, and return the loaded SKU table."""
    warehouse = create_temp_warehouse(spark)
    trade.import_tables(warehouse, Inputs(spark, data_dir), ALL_DAYS)
    trade.load_staged(warehouse, ALL_DAYS)
    return warehouse.raw_trade["sku_info"].read()


def trade_detail_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five trade detail tables and return counts of retained and dropped rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    raw_tables = {
        name: trade.extract(inputs, name, ALL_DAYS) for name in warehouse.trade
    }
    raw_tables |= {name: inputs.table(name) for name in CATEGORY_TABLES}
    trade.clean_details(warehouse, ALL_DAYS, raw=raw_tables)
    return trade.audit_cleaning_counts(warehouse, ALL_DAYS, raw=raw_tables)


def changed_orders_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily incremental extract of new and updated orders."""
    return extracts.extract_changed_orders(Inputs(spark, data_dir).table("order_info"))


def order_lines_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its order's user and creation date."""
    inputs = Inputs(spark, data_dir)
    return extracts.extract_order_lines(inputs.orders(), inputs.table("order_detail"))


def sku_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the three-level category hierarchy onto each daily SKU snapshot."""
    return Inputs(spark, data_dir).listed_skus()


def user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily wide table of each user's orders, payments and comments."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    trade.write_user_actions(
        warehouse,
        ALL_DAYS,
        orders=inputs.orders(),
        payments=inputs.payments(),
        comments=inputs.events("comment", "user_id"),
    )
    return warehouse.user_actions.read()


def sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily wide table of each user's purchases, with that day's dimension attributes."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    trade.write_sale_details(
        warehouse,
        ALL_DAYS,
        sold_lines=inputs.sold_lines(),
        users=inputs.table("user_info"),
        listed_skus=inputs.listed_skus(),
    )
    return warehouse.sale_details.read()


def daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily order count, gross merchandise value (GMV) and amount paid."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    actions_df = trade_summaries.union_user_actions(inputs.orders(), inputs.payments())
    trade.write_daily_gmv(warehouse, ALL_DAYS, user_actions=actions_df)
    return warehouse.reports["daily_gmv"].read()


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily conversion from active devices to ordering users to paying users."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    devices = inputs.starts("mid_id").select("dt", "mid_id").distinct()
    visitors = devices.groupBy("dt").agg(F.count("*").alias("day_count"))
    actions = trade_summaries.user_actions(inputs.orders(), inputs.payments())
    trade.write_conversion_funnel(
        warehouse, ALL_DAYS, visitors=visitors, user_actions=actions
    )
    return warehouse.reports["conversion_funnel"].read()


def brand_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-to-date repurchase rates per brand and top-level category."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    sales_df = trade_summaries.product_sales(inputs.sold_lines(), inputs.listed_skus())
    trade.write_brand_repurchase(warehouse, ALL_DAYS, sales=sales_df)
    return warehouse.reports["brand_repurchase"].read()


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders with payments: paid, unpaid, underpaid, overpaid or unknown."""
    inputs = Inputs(spark, data_dir)
    return trade_reports.reconcile_payments(
        inputs.table("order_info"), inputs.payments()
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily user snapshots into one row per version (SCD Type 2)."""
    return history.build_snapshot_versions(Inputs(spark, data_dir).table("user_info"))


def sku_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of SKU inserts, updates and deletes from the daily snapshots."""
    return history.diff_snapshots(
        Inputs(spark, data_dir).table("sku_info"), watched="price"
    )
