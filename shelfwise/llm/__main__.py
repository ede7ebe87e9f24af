"""Run one corpus query: ``python -m shelfwise.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from shelfwise.llm import queries
from shelfwise.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="shelfwise.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder with documents, labels or embeddings as Parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="new Parquet folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        build_session(f"shelfwise {args.query.__name__}"), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
