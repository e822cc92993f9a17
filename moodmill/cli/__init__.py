"""Command-line interface with one subcommand per job, for schedulers and `spark-submit`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from moodmill.cli import models, queries, stages, stores, streams


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets an `action(spark, args)` handler."""
    parser = argparse.ArgumentParser(
        prog="moodmill",
        description="Sentiment analysis of short public posts on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (stages, models, stores, streams, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. The master, memory and shared folder come from the Spark configuration."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    args.action(
        SparkSession.builder.appName(f"moodmill {args.command}").getOrCreate(), args
    )
