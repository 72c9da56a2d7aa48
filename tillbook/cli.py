"""Run a query or job of the library on a folder of input tables, and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tillbook.operators.netting import ReportMode
from tillbook.plans.catalog import QUERIES, Query
from tillbook.session import get_session

# `add_argument` settings for each query parameter type. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    ReportMode: {"type": ReportMode, "choices": list(ReportMode)},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    query = QUERIES[args["query"]]
    options = {option.name: args[option.name] for option in _get_query_options(query)}
    try:
        result = query(get_session(args["master"]), args["folder"], **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"tillbook: {error}\n")
    if args["output"]:
        result.write.options(header=True, escape='"').save(
            args["output"], args["format"]
        )
    else:
        result.show(args["show"], truncate=40)


def _get_query_options(query: Query) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(query).parameters.values()
        if param.kind == param.KEYWORD_ONLY
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("folder", help="where the input lies")
        for option in _get_query_options(query):
            argument_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(option.annotation, {})
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=option.default,
                help="default: %(default)s",
                **argument_kwargs,
            )
        run_group = subparser.add_argument_group("running")
        run_group.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        run_group.add_argument(
            "--output", help="a new folder to save the whole result in"
        )
        run_group.add_argument(
            "--format",
            choices=["parquet", "csv", "json"],
            default="parquet",
            help="of the output",
        )
        run_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if there is no output",
        )
    return parser
