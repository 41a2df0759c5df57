"""Sales breakdowns, customer analytics, market basket analysis and demand forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import get_latest_day, shift_date
from tillhouse.models import demand, segments
from tillhouse.models.recommendations import recommend
from tillhouse.operators import baskets, buyers, pricing, sales_breakdowns
from tillhouse.plans.customers import write_customer_profiles
from tillhouse.queries.inputs import Inputs, create_temp_warehouse
from tillhouse.sources.folders import materialize


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales, orders and buyers at every level of the category hierarchy."""
    inputs = Inputs(spark, data_dir)
    return sales_breakdowns.category_rollup(inputs.sold_lines(), inputs.listed_skus())


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products per week and top-level category."""
    inputs = Inputs(spark, data_dir)
    return sales_breakdowns.top_skus(inputs.sold_lines(), inputs.listed_skus())


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly orders by the buyer's gender, age band and level as of the order date."""
    inputs = Inputs(spark, data_dir)
    return sales_breakdowns.demographic_sales(
        inputs.orders(), inputs.table("user_info")
    )


def daily_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily coupon discounts and orders charged more than their line item total."""
    inputs = Inputs(spark, data_dir)
    return pricing.daily_discounts(inputs.orders(), inputs.table("order_detail"))


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a product's units sold in the week before and the week after each price change."""
    inputs = Inputs(spark, data_dir)
    return pricing.price_change_response(inputs.table("sku_info"), inputs.sold_lines())


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between repeat purchases in each top-level category."""
    inputs = Inputs(spark, data_dir)
    return sales_breakdowns.repurchase_intervals(
        inputs.sold_lines(), inputs.listed_skus()
    )


def customer_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles with each account's app usage, orders, payments and top category."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    write_customer_profiles(
        warehouse,
        get_latest_day(inputs.table("user_info")),
        users=inputs.table("user_info"),
        starts=inputs.starts("mid_id", "user_id", "source"),
        orders=inputs.orders(),
        payments=inputs.payments(),
        sold_lines=inputs.sold_lines(),
        listed_skus=inputs.listed_skus(),
    )
    return warehouse.customer_profiles.read().drop("dt")


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.rfm_scores(Inputs(spark, data_dir).orders())


def buyer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat buyers and spend for weekly cohorts of first-time buyers."""
    return buyers.cohort_value(Inputs(spark, data_dir).orders())


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(
        buyers.buyer_totals(Inputs(spark, data_dir).orders())
    )


def bought_together_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs frequently bought in the same order, with confidence and lift."""
    return baskets.find_frequent_pairs(Inputs(spark, data_dir).purchases())


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four products ordered together."""
    return baskets.find_frequent_itemsets(Inputs(spark, data_dir).purchases())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each buyer, holding out the final week's purchases."""
    purchases = Inputs(spark, data_dir).purchases().filter(F.col("user_id").isNotNull())
    return recommend(
        purchases.filter(F.col("dt") <= shift_date(get_latest_day(purchases), -7))
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final week's orders per top-level category, training on earlier weeks."""
    inputs = Inputs(spark, data_dir)
    daily_demand = materialize(
        demand.daily_demand(inputs.sold_lines(), inputs.listed_skus()), "demand"
    )
    return demand.forecast_demand(
        daily_demand, shift_date(get_latest_day(daily_demand), -demand.HORIZON_DAYS)
    )
