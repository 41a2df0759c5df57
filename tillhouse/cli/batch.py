"""Subcommands for the nightly jobs and their steps."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.cli import options
from tillhouse.days import RunDays, today
from tillhouse.operators.device_reports import NIGHTLY_REPORTS
from tillhouse.plans import (
    app_log,
    devices,
    export,
    late_logs,
    order_history,
    raw_logs,
    trade,
)
from tillhouse.plans.customers import write_customer_profiles
from tillhouse.plans.erasure import Archive, erase_accounts
from tillhouse.plans.warehouse import REPORT_SCHEMAS, Warehouse
from tillhouse.sources.files import FileTables, TableSource
from tillhouse.sources.jdbc import JdbcTables
from tillhouse.sources.schemas import TRADE_TABLE_SCHEMAS

Step = Callable[[Warehouse, RunDays], None]

# Steps that require only the warehouse and the run dates.
STEPS: dict[str, Step] = {
    "starts": app_log.write_starts,
    "base-events": app_log.write_base_events,
    "event-tables": app_log.write_event_tables,
    "active-days": app_log.write_active_days,
    "active-periods": app_log.write_active_periods,
    "new-devices": devices.merge_new_devices,
    "device-profiles": devices.update_device_profiles,
    "device-sketches": devices.write_device_sketches,
    "load-staged": trade.load_staged,
    "clean-details": trade.clean_details,
    "user-actions": trade.write_user_actions,
    "sale-details": trade.write_sale_details,
    "daily-gmv": trade.write_daily_gmv,
    "conversion-funnel": trade.write_conversion_funnel,
    "brand-repurchase": trade.write_brand_repurchase,
    "order-history": order_history.merge_order_history,
    "customer-profiles": write_customer_profiles,
}

_COLLECTOR_SOURCE_HELP = "a folder of input tables that holds collector_log.parquet"
_SOURCE_HELP = "a folder of input tables or a JDBC address"


def add_commands(subparsers: options.Commands) -> None:
    """Register the batch subcommands."""

    def add_subcommand(
        name: str, handler: options.Handler, doc_source: object = None
    ) -> ArgumentParser:
        parser = options.add_command(subparsers, name, handler, doc_source)
        options.add_warehouse_options(parser)
        return parser

    parser = add_subcommand("app-log", _run_app_log_job)
    parser.add_argument("--collected", help=_COLLECTOR_SOURCE_HELP)
    options.add_classify_option(parser)

    parser = add_subcommand("trade", _run_trade_job)
    parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    options.add_target_option(parser)

    parser = add_subcommand("load-logs", _load_logs)
    parser.add_argument(
        "--inbox", required=True, help="holds <topic>/<yyyy-MM-dd>/ text files"
    )

    parser = add_subcommand("import", _import_trade_tables)
    _add_choice_option(parser, "--table", TRADE_TABLE_SCHEMAS)
    parser.add_argument("--source", required=True, help=_SOURCE_HELP)
    options.add_jdbc_option(parser)

    parser = add_subcommand("export", _export_reports)
    _add_choice_option(parser, "--report", REPORT_SCHEMAS)
    options.add_target_option(parser, required=True)

    _add_choice_option(
        add_subcommand("device-reports", _run_device_reports),
        "--report",
        NIGHTLY_REPORTS,
    )
    add_subcommand("late-starts", _backfill_late_starts).add_argument(
        "--collected", required=True, help=_COLLECTOR_SOURCE_HELP
    )
    for name, step in STEPS.items():
        add_subcommand(name, partial(_run_step, step), doc_source=step)

    archive_parser = options.add_command(subparsers, "archive", _archive_source_tables)
    archive_parser.add_argument(
        "--source", required=True, help="a folder of input tables"
    )
    erase_parser = options.add_command(subparsers, "erase-accounts", _erase_accounts)
    erase_parser.add_argument(
        "--accounts", required=True, help="a Parquet table of user_id"
    )
    for parser in (archive_parser, erase_parser):
        parser.add_argument(
            "--archive", required=True, help="the folder of the archived tables"
        )


def _add_choice_option(
    parser: ArgumentParser, flag: str, choices: Collection[str]
) -> None:
    parser.add_argument(
        flag, choices=["all", *choices], default="all", help="default: all"
    )


def _resolve_choice(choice: str, choices: Collection[str]) -> list[str]:
    return list(choices) if choice == "all" else [choice]


def _open_source(spark: SparkSession, arguments: Namespace) -> TableSource:
    if arguments.source.startswith("jdbc:"):
        database = options.open_database(spark, arguments.source, arguments)
        return JdbcTables(database, snapshot_day=min(arguments.days.last, today()))
    return FileTables(spark, arguments.source)


def _run_step(step: Step, spark: SparkSession, arguments: Namespace) -> None:
    step(Warehouse(spark, arguments.warehouse), arguments.days)


def _run_app_log_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run the full nightly app-log job, from raw logs to the six device reports."""
    collector_df = None
    if arguments.collected:
        collector_df = FileTables(spark, arguments.collected).table("collector_log")
    warehouse = Warehouse(spark, arguments.warehouse)
    app_log.run_app_log(warehouse, arguments.days, collector_df, arguments.classify)


def _run_trade_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run the full nightly trade job, from the source tables to the exported reports."""
    warehouse = Warehouse(spark, arguments.warehouse)
    target = options.open_target(spark, arguments, REPORT_SCHEMAS)
    trade.run_trade(warehouse, _open_source(spark, arguments), arguments.days, target)


def _load_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Append new log files to the raw tables, skipping files that are already loaded."""
    raw_logs.load_log_files(
        Warehouse(spark, arguments.warehouse), arguments.inbox, arguments.days
    )


def _import_trade_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Stage the daily extracts of the trade tables as TSV files."""
    warehouse = Warehouse(spark, arguments.warehouse)
    table_names = _resolve_choice(arguments.table, TRADE_TABLE_SCHEMAS)
    trade.import_tables(
        warehouse, _open_source(spark, arguments), arguments.days, table_names
    )


def _export_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert stored reports into keyed serving tables."""
    target = options.open_target(spark, arguments, REPORT_SCHEMAS)
    report_names = _resolve_choice(arguments.report, REPORT_SCHEMAS)
    export.export_reports(
        Warehouse(spark, arguments.warehouse), target, arguments.days, report_names
    )


def _run_device_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Write the active, silent, churned, returning and loyal device reports for the run dates."""
    report_names = _resolve_choice(arguments.report, NIGHTLY_REPORTS)
    app_log.write_device_reports(
        Warehouse(spark, arguments.warehouse), arguments.days, report_names
    )


def _backfill_late_starts(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest late-arriving start logs for run dates already loaded and print the affected dates."""
    collector_df = FileTables(spark, arguments.collected).table("collector_log")
    warehouse = Warehouse(spark, arguments.warehouse)
    for day in late_logs.ingest_late_starts(
        warehouse, collector_df.filter(arguments.days.holds())
    ):
        print(day)


def _archive_source_tables(spark: SparkSession, arguments: Namespace) -> None:
    """Archive the six source tables that contain account IDs, partitioned by date."""
    Archive(spark, arguments.archive).store(FileTables(spark, arguments.source))


def _erase_accounts(spark: SparkSession, arguments: Namespace) -> None:
    """Permanently erase accounts from the archive and print a per-table summary."""
    accounts_df = spark.read.parquet(arguments.accounts)
    report_df = erase_accounts(Archive(spark, arguments.archive), accounts_df)
    report_df.groupBy("table_name").sum().show(truncate=False)
