"""The ``tillhouse`` CLI, with a subcommand for each job and job step."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.cli import batch, explore, live
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master), arguments)


def build_parser() -> ArgumentParser:
    """Build the top-level argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="tillhouse",
        description="An online shop's app-log, trade and ad-click warehouse.",
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command_module in (batch, live, explore):
        command_module.add_commands(subparsers)
    return parser
