"""Command-line entry point: `python -m moodmill.llm QUERY --data FOLDER --out FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from moodmill.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the ready-made corpus queries and write its result."""
    parser = argparse.ArgumentParser("python -m moodmill.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("--data", required=True, help="folder of the tables")
            subparser.add_argument(
                "--out", required=True, help="Parquet folder to create"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"moodmill {args.query.__name__}"
    ).getOrCreate()
    args.query(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
