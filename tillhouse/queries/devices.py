"""Device activity, acquisition, retention and churn queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, DayRange, get_latest_day, shift_date
from tillhouse.models import churn
from tillhouse.operators import device_cohorts, device_reports
from tillhouse.operators.device_rollups import GRAINS, concat_attribute_values
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.identity import identity_groups
from tillhouse.operators.sketches import running_device_estimates
from tillhouse.plans import app_log, devices, late_logs
from tillhouse.plans.raw_logs import append_lines
from tillhouse.queries.inputs import Inputs, create_temp_warehouse
from tillhouse.sources.schemas import START_TOPIC


def active_device_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly rollups of active devices and their attribute values."""
    warehouse = create_temp_warehouse(spark)
    app_log.write_starts(
        warehouse, ALL_DAYS, lines=Inputs(spark, data_dir).table("start_log")
    )
    app_log.write_active_days(warehouse, ALL_DAYS)
    app_log.write_active_periods(warehouse, ALL_DAYS)

    def read_rollup(grain: str) -> DataFrame:
        tables = (
            warehouse.active_devices[grain].read(),
            warehouse.device_values[grain].read(),
        )
        return concat_attribute_values(*tables, grain).select(
            F.lit(grain).alias("grain"), "*"
        )

    return union_by_name(*map(read_rollup, GRAINS))


def _build_device_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    activity = Inputs(spark, data_dir).starts("mid_id")
    warehouse = create_temp_warehouse(spark)
    app_log.write_device_reports(warehouse, ALL_DAYS, [name], activity=activity)
    return warehouse.reports[name].read()


def active_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, week-to-date and month-to-date active device counts."""
    return _build_device_report(spark, data_dir, "active_device_counts")


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices whose only active day was at least a week ago."""
    return _build_device_report(spark, data_dir, "silent_devices")


def churned_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices that have not started the app for seven days."""
    return _build_device_report(spark, data_dir, "churned_devices")


def returning_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices that returned this week after being inactive last week."""
    return _build_device_report(spark, data_dir, "returning_devices")


def consecutive_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices active in each of the last three weeks."""
    return _build_device_report(spark, data_dir, "consecutive_weeks")


def consecutive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices active on three consecutive days within the last seven days."""
    return _build_device_report(spark, data_dir, "consecutive_days")


def quiet_day_device_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six device reports for every date from one day before the logs to two weeks after."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    first_day, last_day = (
        inputs.table("start_log").agg(F.min("dt"), F.max("dt")).first()
    )
    if first_day:
        days = DayRange(shift_date(first_day, -1), shift_date(last_day, 14))
        app_log.write_device_reports(warehouse, days, activity=inputs.starts("mid_id"))
    return app_log.device_report_overview(warehouse, ALL_DAYS)


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each device's first active day."""
    activity = Inputs(spark, data_dir).starts("mid_id")
    warehouse = create_temp_warehouse(spark)
    devices.merge_new_devices(warehouse, ALL_DAYS, activity=activity)
    return warehouse.new_devices.read()


def new_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new devices per day and compute their share of daily active devices."""
    return device_reports.newcomers().run(Inputs(spark, data_dir).starts("mid_id"))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-, 7- and 30-day active device counts and the stickiness ratio."""
    return device_reports.rolling_counts().run(Inputs(spark, data_dir).starts("mid_id"))


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily cohorts of new devices, per install channel."""
    return device_cohorts.retention_cohorts(
        Inputs(spark, data_dir).starts("mid_id", "source")
    )


def weekly_device_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify weekly active devices as new, retained or returning, and count lapsed devices."""
    return device_cohorts.weekly_lifecycle(Inputs(spark, data_dir).starts("mid_id"))


def device_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cumulative row per device with its history, streaks, version and state."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    starts = inputs.starts("mid_id", "version_name")
    devices.update_device_profiles(
        warehouse, get_latest_day(inputs.table("start_log")), starts=starts
    )
    return devices.current_device_profiles(warehouse)


def late_log_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest late-arriving start logs for loaded days and restate active and new device counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    append_lines(warehouse, START_TOPIC, inputs.table("start_log"), "archive", ALL_DAYS)
    late_logs.ingest_late_starts(warehouse, inputs.table("collector_log"))
    return late_logs.restated_counts(warehouse)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active devices from stored daily sketches."""
    starts = Inputs(spark, data_dir).starts("mid_id")
    warehouse = create_temp_warehouse(spark)
    devices.write_device_sketches(warehouse, ALL_DAYS, starts=starts)
    return running_device_estimates(warehouse.device_sketches.read())


def device_user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices and accounts linked by sign-ins to count unique users and detect farms."""
    return identity_groups(Inputs(spark, data_dir).starts("mid_id", "user_id"))


def device_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict device churn in the final week of logs, training on earlier weeks."""
    inputs = Inputs(spark, data_dir)
    cutoff = shift_date(get_latest_day(inputs.table("start_log")), -churn.HORIZON_DAYS)
    return churn.predict_churn(inputs.starts("mid_id"), cutoff)
