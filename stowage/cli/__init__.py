"""Command-line interface: ``python -m stowage [--warehouse FOLDER] COMMAND ...``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from stowage.cli import jobs, tables
from stowage.cli.arguments import key_value_argument
from stowage.errors import StowageError
from stowage.sinks.files import export_files


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or export its result, and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stowage").setLevel(logging.INFO)
    try:
        result_df = arguments.command(arguments)
        if getattr(arguments, "output", None) is not None:
            export_files(result_df, arguments.output, arguments.format)
        elif result_df is not None:
            result_df.show(truncate=120)
    except StowageError as error:
        print(f"stowage: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        print(f"stowage: {error.getMessage()}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stowage", description="Tables on plain Parquet."
    )
    parser.add_argument(
        "--warehouse", metavar="FOLDER", help="the root folder of the tables"
    )
    parser.add_argument("--project", help="the project of names that give none")
    parser.add_argument("--dataset", help="the dataset of names that give none")
    flag, settings = key_value_argument("--conf", "a Spark setting")
    parser.add_argument(flag, **settings)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group in (tables.command, jobs.command):
        group.add_to(subparsers)
    return parser
