"""Run any named query from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from shelfwise.catalog import discover_queries
from shelfwise.runtime.session import start_session
from shelfwise.sources.table_set import SourceError
from shelfwise.sources.text_files import export_csv


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> None:
    queries = queries or discover_queries()
    parser = _build_parser(queries)
    args = parser.parse_args(argv)
    query = queries[args.query]
    query_kwargs = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    try:
        result = query(start_session(master=args.master), args.data_dir, **query_kwargs)
    except SourceError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        export_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "data_dir", help="folder of Parquet tables, or of a stored database"
    )
    common.add_argument(
        "--output", help="new folder for the result; without it, rows are printed"
    )
    common.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    common.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    common.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )

    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        summary = inspect.getdoc(query).splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary.replace("%", "%%"), description=summary
        )
        for option in _get_query_options(query):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                type=int if isinstance(option.default, int) else str,
                help="default: %(default)s",
            )
    return parser


def _get_query_options(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]
