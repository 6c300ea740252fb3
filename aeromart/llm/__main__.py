"""Run a named corpus query on a data directory: ``python -m aeromart.llm QUERY DATA_DIR OUTPUT``."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from aeromart.catalog import get_module_queries
from aeromart.errors import AeromartError
from aeromart.llm import queries
from aeromart.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query, write its full result to Parquet and return the exit status."""
    parser = ArgumentParser(
        prog="aeromart.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="folder that holds each table as <name>.parquet"
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    try:
        args.query(build_session(), args.data_dir).write.parquet(args.output)
    except AeromartError as error:
        print(f"aeromart: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
