"""Shared CLI helpers for registering subcommands and opening their sources and targets."""

import inspect
import json
from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from tillhouse.days import DayRange
from tillhouse.operators.collector import Classifier
from tillhouse.sources.folders import Folder
from tillhouse.sources.jdbc import Database, JdbcTarget
from tillhouse.sources.targets import ConsoleTarget, FolderTarget, Target

Commands = _SubParsersAction
Handler = Callable[[SparkSession, Namespace], None]


def add_command(
    subparsers: Commands, name: str, handler: Handler, doc_source: object = None
) -> ArgumentParser:
    """Register a subcommand and return its parser.

    The help text is the first docstring line of ``doc_source``, which defaults to ``handler``.
    """
    summary = inspect.getdoc(doc_source or handler).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(run=handler)
    return parser


def add_warehouse_options(parser: ArgumentParser) -> None:
    """Add the ``--warehouse`` and ``--days`` options."""
    parser.add_argument(
        "--warehouse", required=True, help="the root folder of the stored tables"
    )
    parser.add_argument(
        "--days",
        type=day_range,
        default=DayRange.of(None),
        help="yyyy-MM-dd, yyyy-MM-dd..yyyy-MM-dd or all (default: yesterday, UTC)",
    )


def day_range(text: str) -> DayRange:
    """Parse the value of ``--days``."""
    return DayRange.of(text)


def add_classify_option(parser: ArgumentParser) -> None:
    """Add ``--classify``, which selects how lines are classified as start or event logs."""
    parser.add_argument(
        "--classify",
        choices=get_args(Classifier),
        default="keyword",
        help="shape keeps good event lines that happen to say 'start' (default: %(default)s)",
    )


def add_target_option(parser: ArgumentParser, required: bool = False) -> None:
    """Add ``--target`` and ``--jdbc-options``, which configure where results are published."""
    parser.add_argument(
        "--target", required=required, help="a folder, a JDBC address or console"
    )
    add_jdbc_option(parser)


def add_jdbc_option(parser: ArgumentParser) -> None:
    """Add ``--jdbc-options``, which takes a file so that credentials do not appear in ``ps``."""
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )


def open_database(spark: SparkSession, url: str, arguments: Namespace) -> Database:
    """Return the database at ``url``, configured from ``--jdbc-options``."""
    return Database(spark, url, read_options(arguments.jdbc_options))


def read_options(path: Path | None) -> dict[str, str]:
    """Load options from a JSON file, or return an empty dict if no path is given."""
    return json.loads(path.read_text()) if path else {}


def open_target(
    spark: SparkSession, arguments: Namespace, table_schemas: Mapping[str, str]
) -> Target | None:
    """Return the target specified by ``--target``, or ``None`` if it was omitted."""
    location = arguments.target
    if location is None:
        return None
    if location == "console":
        return ConsoleTarget()
    if location.startswith("jdbc:"):
        return JdbcTarget(open_database(spark, location, arguments))
    return FolderTarget(Folder(spark, location), table_schemas)
