"""The nightly trade job and its steps.

Every step takes ``days``: a date or a range, defaulting to yesterday. Steps are idempotent: each
overwrites only those days, so a failed job can be rerun. A step reads from the upstream layer
unless input DataFrames are passed as keyword arguments.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import (
    ALL_DAYS,
    DayRange,
    RunDays,
    collect_distinct_days,
    is_in_days,
)
from tillhouse.functions.sums import sum_money, total
from tillhouse.operators import extracts, trade_reports, trade_summaries
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.trade_details import (
    deduplicate_order_feed,
    drop_null_ids,
    sku_dimension,
)
from tillhouse.plans.export import export_reports
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.files import TableSource
from tillhouse.sources.schemas import (
    CATEGORY_TABLES,
    SNAPSHOT_TABLES,
    TRADE_TABLE_SCHEMAS,
)
from tillhouse.sources.targets import Target


def run_trade(
    warehouse: Warehouse,
    source: TableSource,
    days: RunDays = None,
    target: Target | None = None,
) -> None:
    """Run every step from the source tables to the trade reports, and export them to ``target``.

    Comments and active devices come from the app-log tables, so run that job first.
    """
    spark, days = warehouse.spark, DayRange.of(days)

    def ingest_tables(names: Sequence[str]) -> None:
        import_tables(warehouse, source, days, names)
        load_staged(warehouse, days, names)

    def export(*names: str) -> None:
        if target is not None:
            export_reports(warehouse, target, days, names)

    def run_user_steps() -> None:
        write_user_actions(warehouse, days)
        write_daily_gmv(warehouse, days)
        write_conversion_funnel(warehouse, days)
        export("daily_gmv", "conversion_funnel")

    def run_product_steps() -> None:
        write_sale_details(warehouse, days)
        write_brand_repurchase(warehouse, days)
        export("brand_repurchase")

    non_category_batches = (
        [name] for name in TRADE_TABLE_SCHEMAS if name not in CATEGORY_TABLES
    )
    map_concurrently(spark, ingest_tables, [*non_category_batches, CATEGORY_TABLES])
    clean_details(warehouse, days)
    run_concurrently(spark, run_user_steps, run_product_steps)


def extract(source: TableSource, name: str, days: DayRange) -> DataFrame:
    """Extract table ``name`` for each of ``days``: changed rows, new rows or a full snapshot.

    Category tables have no date column and are returned unchanged.
    """
    source_df = source.table(name)
    if name == "order_info":
        return extracts.extract_changed_orders(source_df, days)
    if name == "order_detail":
        orders = extracts.extract_placed_orders(source.table("order_info"), days)
        lines_df = (
            source_df
            if days == ALL_DAYS
            else extracts.filter_by_order_id_range(source_df, orders)
        )
        return extracts.extract_order_lines(orders, lines_df)
    if name == "payment_info":
        return extracts.extract_payments(source_df, days)
    return source_df.filter(days.holds()) if name in SNAPSHOT_TABLES else source_df


def import_tables(
    warehouse: Warehouse,
    source: TableSource,
    days: RunDays = None,
    names: Sequence[str] = tuple(TRADE_TABLE_SCHEMAS),
) -> None:
    """Stage the daily extracts of the named tables as TSV files.

    Categories are snapshotted for each day with products. A source table without history cannot
    reproduce past days, so only its missing days are written and existing snapshots are preserved.
    """
    days, product_days = DayRange.of(days), []
    if any(name in CATEGORY_TABLES for name in names):
        product_days = collect_distinct_days(extract(source, "sku_info", days))

    def stage_table(name: str) -> None:
        staging_table = warehouse.staged_trade[name]
        df = extract(source, name, days)
        if name in CATEGORY_TABLES:
            df = extracts.build_daily_snapshots(df, product_days)
        if source.keeps_history(name):
            staging_table.replace_days(df, days)
        else:
            staging_table.replace_present(
                df.filter(~is_in_days(staging_table.stored_days(days)))
            )

    map_concurrently(warehouse.spark, stage_table, names)


def load_staged(
    warehouse: Warehouse,
    days: RunDays = None,
    names: Sequence[str] = tuple(TRADE_TABLE_SCHEMAS),
) -> None:
    """Load the staged files of the trade tables into the typed raw tables."""
    days = DayRange.of(days)

    def load_table(name: str) -> None:
        warehouse.raw_trade[name].replace_days(
            warehouse.staged_trade[name].read(days), days
        )

    map_concurrently(warehouse.spark, load_table, names)


def clean_details(
    warehouse: Warehouse,
    days: RunDays = None,
    *,
    raw: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the five trade detail tables, overwriting only the partitions that have valid rows."""
    days = DayRange.of(days)
    raw = raw or _read_raw_tables(warehouse, days)

    def clean_table(name: str) -> None:
        valid_df = drop_null_ids(raw[name]).filter(days.holds())
        if name == "sku_info":
            valid_df = sku_dimension(
                valid_df, *(raw[category] for category in CATEGORY_TABLES)
            )
        warehouse.trade[name].replace_present(valid_df)

    map_concurrently(warehouse.spark, clean_table, warehouse.trade)


def audit_cleaning_counts(
    warehouse: Warehouse,
    days: RunDays = None,
    *,
    raw: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the raw, kept and dropped row counts from cleaning, per detail table and day."""
    days = DayRange.of(days)
    raw = raw or _read_raw_tables(warehouse, days)

    def tag_rows(name: str, df: DataFrame, is_cleaned: bool) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"), "dt", F.lit(is_cleaned).alias("kept")
        )

    tagged_df = union_by_name(
        *(
            tag_rows(name, raw[name].filter(days.holds()), False)
            for name in warehouse.trade
        ),
        *(
            tag_rows(name, table.read(days), True)
            for name, table in warehouse.trade.items()
        ),
    )
    raw_count = F.count_if(~F.col("kept"))
    kept_count = F.count_if("kept")
    return tagged_df.groupBy("table_name", "dt").agg(
        raw_count.alias("raw_count"),
        kept_count.alias("kept_count"),
        (raw_count - kept_count).alias("dropped_count"),
    )


def write_user_actions(
    warehouse: Warehouse,
    days: RunDays = None,
    *,
    orders: DataFrame | None = None,
    payments: DataFrame | None = None,
    comments: DataFrame | None = None,
) -> None:
    """Write the wide table of each user's orders, payments and comments."""
    days = DayRange.of(days)
    actions_df = trade_summaries.user_actions(
        orders or deduplicate_order_feed(warehouse.trade["order_info"].read(days)),
        payments or warehouse.trade["payment_info"].read(days),
        comments or warehouse.events["comment"].read(days),
    )
    warehouse.user_actions.replace_days(actions_df, days)


def write_sale_details(
    warehouse: Warehouse,
    days: RunDays = None,
    *,
    sold_lines: DataFrame | None = None,
    users: DataFrame | None = None,
    listed_skus: DataFrame | None = None,
) -> None:
    """Write the wide table of each user's purchases."""
    days = DayRange.of(days)
    details_df = trade_summaries.sale_details(
        sold_lines or warehouse.trade["order_detail"].read(days),
        users or warehouse.trade["user_info"].read(days),
        listed_skus or warehouse.trade["sku_info"].read(days),
    )
    warehouse.sale_details.replace_days(details_df, days)


def write_daily_gmv(
    warehouse: Warehouse, days: RunDays = None, *, user_actions: DataFrame | None = None
) -> None:
    """Write the GMV report (order count, order value and amount paid) for the run days."""
    days = DayRange.of(days)
    report_df = trade_reports.daily_gmv(
        user_actions or warehouse.user_actions.read(days)
    )
    warehouse.reports["daily_gmv"].replace_days(report_df, days)


def write_conversion_funnel(
    warehouse: Warehouse,
    days: RunDays = None,
    *,
    visitors: DataFrame | None = None,
    user_actions: DataFrame | None = None,
) -> None:
    """Write the conversion funnel report (devices to buyers to payers) for the run days."""
    days = DayRange.of(days)
    report_df = trade_reports.conversion_funnel(
        visitors or warehouse.reports["active_device_counts"].read(days),
        user_actions or warehouse.user_actions.read(days),
    )
    warehouse.reports["conversion_funnel"].replace_days(report_df, days)


def write_brand_repurchase(
    warehouse: Warehouse, days: RunDays = None, *, sales: DataFrame | None = None
) -> None:
    """Write the month-to-date repurchase rates per brand for the run days."""
    days = DayRange.of(days)
    sales = sales or warehouse.sale_details.read(days.month_to_date())
    report_df = trade_reports.brand_repurchase(sales, days)
    warehouse.reports["brand_repurchase"].replace_days(report_df, days)


def trade_overview(warehouse: Warehouse, days: RunDays = None) -> DataFrame:
    """Return the key stored metrics for each day with an order, a payment or a comment."""
    days = DayRange.of(days)
    repurchase_df = warehouse.reports["brand_repurchase"].read(days.month_to_date())
    metrics_df = union_by_name(
        warehouse.reports["daily_gmv"].read(days),
        warehouse.user_actions.read(days).select("dt", "comment_count"),
        warehouse.sale_details.read(days).select("dt", "order_count", "order_amount"),
        repurchase_df.selectExpr("stat_date AS dt", "buycount", "buy_twice"),
    )
    daily_df = metrics_df.groupBy("dt").agg(
        total("gmv_count").alias("gmv_count"),
        sum_money("gmv_amount").alias("gmv_amount"),
        sum_money("payment_amount").alias("payment_amount"),
        total("comment_count").alias("comment_count"),
        total("order_count").alias("line_count"),
        sum_money("order_amount").alias("line_amount"),
        total("buycount").alias("brand_buyers"),
        total("buy_twice").alias("repeat_buyers"),
    )
    # Buyer counts never decrease within a month, so a running max forward-fills days without sales.
    mtd_window = Window.partitionBy(F.trunc("dt", "month")).orderBy("dt")
    filled_cols = {
        name: F.max(name).over(mtd_window) for name in ("brand_buyers", "repeat_buyers")
    }
    return daily_df.withColumns(filled_cols).filter(days.holds())


def _read_raw_tables(warehouse: Warehouse, days: DayRange) -> dict[str, DataFrame]:
    return {name: table.read(days) for name, table in warehouse.raw_trade.items()}
