"""Command-line interface: ``python -m lumavec <command> --help``.

Each function in ``commands.COMMANDS`` becomes a subcommand, with options generated from its parameters.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lumavec import commands
from lumavec.indexes.vector_index import IndexNotFound, IndexNotReady
from lumavec.models.registry import ModelSpec
from lumavec.session import build_session


def _json_object(text: str) -> dict:
    value = json.loads(text)
    if not isinstance(value, dict):
        raise argparse.ArgumentTypeError(f"{text} is not a JSON object")
    return value


_OPTION_TYPES = {
    int: int,
    int | None: int,
    ModelSpec: _json_object,
    dict | None: _json_object,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lumavec", description=commands.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.COMMANDS:
        _add_command(subparsers, command)
    return parser


def _add_command(subparsers, command: Callable) -> None:
    doc = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_TYPES.get(parameter.annotation, str),
            required=required,
            default=parameter.default,
            help=(
                None
                if required or parameter.default is None
                else "default: %(default)s"
            ),
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    spark_conf = dict(entry.partition("=")[::2] for entry in options.pop("conf"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lumavec").setLevel(logging.INFO)
    try:
        result = command(build_session(options.pop("master"), spark_conf), **options)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        IndexNotFound,
        IndexNotReady,
    ) as error:
        print(f"lumavec: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(num_rows, truncate=60)
    else:
        print(json.dumps(result, indent=2))
    return 0
