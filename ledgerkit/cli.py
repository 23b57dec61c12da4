"""CLI with one subcommand per command and named query. Arguments are derived from function signatures."""

import argparse
import datetime as dt
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.sql import DataFrame

from ledgerkit.commands import COMMANDS
from ledgerkit.plans.catalog import named_queries
from ledgerkit.scratch import scratch_scope
from ledgerkit.session import get_or_create_session
from ledgerkit.settings import AccountRoles
from ledgerkit.sinks.tables import FORMATS, Output


def month_or_day(text: str) -> dt.date:
    """Parse a date such as `2025-03-31`, or `2025-03` for the first day of the month."""
    return dt.date.fromisoformat(text if text.count("-") == 2 else f"{text}-01")


def account_roles(text: str) -> AccountRoles:
    """Parse JSON such as `{"revenue": ["Turnover"], "cogs": ["Cost of Sales"]}`. Omitted roles use their defaults."""
    roles = dict(json.loads(text))
    return AccountRoles(
        **{
            role: tuple(names) if isinstance(names, list) else names
            for role, names in roles.items()
        }
    )


def _get_argument_options(annotation: object) -> dict:
    """Return the `add_argument` options for parsing a value of the annotated type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Sequence:
        return _get_argument_options(type_args[0]) | {"nargs": "+"}
    if origin is typing.Literal:
        return {"choices": type_args}
    return {
        "type": {dt.date: month_or_day, AccountRoles: account_roles}.get(
            annotation, annotation
        )
    }


def _configure_subparser(parser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function)
    _session, *parameters = signature.parameters.values()
    for parameter in parameters:
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", metavar="FOLDER", help="write the result to FOLDER/<command>"
        )
        parser.add_argument("--save-format", choices=FORMATS, default="parquet")
    parser.set_defaults(function=function)


def build_parser(
    functions: Sequence[Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to the reporting commands and named queries."""
    parser = argparse.ArgumentParser(
        prog="ledgerkit", description="Run one job or query on Apache Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for function in functions or (*COMMANDS, *named_queries().values()):
        doc = inspect.getdoc(function)
        _configure_subparser(
            subcommands.add_parser(
                function.__name__, help=doc.splitlines()[0], description=doc
            ),
            function,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Sequence[Callable] | None = None
) -> None:
    """Run a subcommand. Write its result if `--save` is set; otherwise show the first rows."""
    arguments = vars(build_parser(functions).parse_args(argv))
    function = arguments.pop("function")
    out_dir = arguments.pop("save", None)
    file_format = arguments.pop("save_format", None)
    spark = get_or_create_session()
    with scratch_scope():
        result = function(spark, **arguments)
        if out_dir:
            Output(spark, out_dir).write(function.__name__, result, file_format)
        elif result is not None:
            result.show(truncate=40)
