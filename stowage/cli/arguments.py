"""Command registration and shared CLI arguments."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stowage.catalog.types import SchemaSpec
from stowage.errors import InvalidOption
from stowage.formats import FORMATS
from stowage.session import build_session
from stowage.warehouse import Warehouse

Arguments = argparse.Namespace
Command = Callable[[Arguments], DataFrame | None]
#: An argument name and its ``add_argument`` settings, or just a positional argument name.
Argument = tuple[str, dict[str, Any]] | str


class CommandGroup:
    """A decorator that registers a function as a subcommand, using its docstring as help text."""

    def __init__(self):
        self._commands: dict[Command, tuple[Argument, ...]] = {}

    def __call__(self, *arguments: Argument) -> Callable[[Command], Command]:
        def register(function: Command) -> Command:
            self._commands[function] = arguments
            return function

        return register

    def add_to(self, subparsers: Any) -> None:
        for function, arguments in self._commands.items():
            name = function.__name__.replace("_", "-")
            summary = function.__doc__
            parser = subparsers.add_parser(name, help=summary, description=summary)
            parser.set_defaults(command=function)
            for arg_spec in arguments:
                flag, settings = (
                    argument(arg_spec) if isinstance(arg_spec, str) else arg_spec
                )
                parser.add_argument(flag, **settings)


def argument(name: str, **settings: Any) -> Argument:
    return name, settings


def key_value_argument(flag: str, help_text: str) -> Argument:
    """Define a repeatable flag that takes ``NAME=VALUE``."""
    settings = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    return argument(flag, help=help_text, **settings)


def schema(default: str | None = None) -> Argument:
    help_text = "DDL text, or a JSON list of field declarations"
    return argument("--schema", type=_declared, default=default, help=help_text)


def open_session(arguments: Arguments) -> SparkSession:
    return build_session(settings=dict(arguments.conf))


def open_warehouse(
    arguments: Arguments, default_dataset: str | None = None
) -> Warehouse:
    if arguments.warehouse is None:
        raise InvalidOption("This command needs --warehouse FOLDER")
    dataset = arguments.dataset or default_dataset
    return Warehouse(
        open_session(arguments), arguments.warehouse, arguments.project, dataset
    )


def read_source(warehouse: Warehouse, source: str) -> DataFrame:
    """Read a table, view or query without caching, since the command uses it only once."""
    return warehouse.read(
        source, views_enabled=True, cache_expiration_time_in_minutes=0
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _declared(text: str) -> SchemaSpec:
    return json.loads(text) if text.lstrip().startswith("[") else text


FORMAT = argument("--format", choices=FORMATS, default="parquet")
OPTIONS = key_value_argument(
    "--option", "a read or write option, such as filter or partitionField"
)
EXPORT = (
    argument("--output", metavar="FOLDER", help="export all rows to a new folder"),
    FORMAT,
)
