"""Subcommands for querying data: stored reports, predefined queries and ad hoc SQL."""

import inspect
import re
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import options
from tillhouse.functions.sql_functions import register_sql_functions
from tillhouse.plans.warehouse import REPORT_KEYS, Warehouse
from tillhouse.queries import all_queries
from tillhouse.sources.files import FileTables
from tillhouse.sources.schemas import INPUT_TABLE_SCHEMAS


def add_commands(subparsers: options.Commands) -> None:
    """Register the ``report``, ``query`` and ``sql`` subcommands."""
    report_parser = options.add_command(subparsers, "report", _show_report)
    report_parser.add_argument("name", choices=REPORT_KEYS)
    options.add_warehouse_options(report_parser)

    query_parser = options.add_command(subparsers, "query", _run_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    named_query_parsers = [
        query_subparsers.add_parser(name, help=inspect.getdoc(query_fn))
        for name, query_fn in all_queries().items()
    ]

    sql_parser = options.add_command(subparsers, "sql", _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--source", help="a folder of input tables, which keep their names"
    )
    sql_parser.add_argument(
        "--warehouse", help="a warehouse, whose tables are named <layer>_<table>"
    )

    for parser in named_query_parsers:
        parser.add_argument("--source", required=True, help="a folder of input tables")
    for parser in (report_parser, *named_query_parsers, sql_parser):
        parser.add_argument(
            "--output", help="save all rows as Parquet in this new folder"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="otherwise print this many"
        )


def _show_report(spark: SparkSession, arguments: Namespace) -> None:
    """Show the stored rows of a report."""
    report_df = (
        Warehouse(spark, arguments.warehouse)
        .reports[arguments.name]
        .read(arguments.days)
    )
    _write_or_show(report_df.orderBy(*REPORT_KEYS[arguments.name]), arguments)


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query over the full history of the input tables."""
    _write_or_show(all_queries()[arguments.name](spark, arguments.source), arguments)


def _run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run SQL over input and warehouse tables, with log_field and split_events registered."""
    # Creating a view triggers a file listing, so only register tables named in the statement.
    sql_tokens = set(re.findall(r"\w+", arguments.statement.lower()))
    if arguments.source:
        for name in sql_tokens & INPUT_TABLE_SCHEMAS.keys():
            FileTables(spark, arguments.source).table(name).createOrReplaceTempView(
                name
            )
    if arguments.warehouse:
        warehouse_tables = Warehouse(spark, arguments.warehouse).tables()
        for name in sql_tokens & warehouse_tables.keys():
            warehouse_tables[name].read().createOrReplaceTempView(name)
    register_sql_functions(spark)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _write_or_show(rows: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.rows, truncate=False)
