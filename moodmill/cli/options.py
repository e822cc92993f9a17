"""Shared helpers for registering subcommands and common options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import SparkSession

from moodmill import schemas
from moodmill.functions.markup import html_to_text, lenient_html_to_text
from moodmill.jobs.capture import HEALTH_SEARCH
from moodmill.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED
from moodmill.operators.search import SearchConfig

Action = Callable[[SparkSession, Namespace], None]

STATUSES_HELP = "Parquet table of delivered posts"
OVERWRITE_DIR_HELP = "folder to write; what it holds is replaced"
STATE_DIR_HELP = "folder in which the job keeps its output and progress between runs"


def add_command(
    subparsers, name: str, action: Action, **path_options: str
) -> ArgumentParser:
    """Register a subcommand, using the docstring of `action` as its help text.

    `path_options` maps the name of each required path option to its help text.
    """
    parser = subparsers.add_parser(
        name, help=action.__doc__, description=action.__doc__
    )
    parser.set_defaults(action=action)
    for option, help_text in path_options.items():
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=help_text
        )
    return parser


def add_search_options(parser: ArgumentParser) -> None:
    """Add the options read by `search_from_args`."""
    usage = "With --keyword these describe a new search; without, they alter the standing one."
    group = parser.add_argument_group("search", usage)
    group.add_argument("--keyword", help="literal text, in any case")
    group.add_argument("--lang", help="language code of the posts")
    group.add_argument(
        "--since-date", type=date.fromisoformat, help="first day, as yyyy-mm-dd"
    )
    group.add_argument(
        "--until-date", type=date.fromisoformat, help="first day that is left out"
    )
    group.add_argument("--lat", type=float, help="latitude of the circle's centre")
    group.add_argument("--lon", type=float, help="longitude of the circle's centre")
    group.add_argument("--radius-km", type=float, help="radius of the circle")
    group.add_argument("--page-size", type=int, help="posts per page")
    group.add_argument("--max-pages", type=int, help="pages to keep, newest first")


def search_from_args(args: Namespace) -> SearchConfig:
    """Build a `SearchConfig`, taking defaults from `HEALTH_SEARCH` if no keyword is given."""
    settings = {field.name: getattr(args, field.name) for field in fields(SearchConfig)}
    overrides = {name: value for name, value in settings.items() if value is not None}
    return (
        SearchConfig(**overrides)
        if "keyword" in overrides
        else replace(HEALTH_SEARCH, **overrides)
    )


def add_sample_options(parser: ArgumentParser) -> None:
    """Add the `--fraction` and `--seed` sampling options."""
    parser.add_argument(
        "--fraction",
        type=float,
        default=SAMPLE_FRACTION,
        help="share of labelled posts to keep",
    )
    parser.add_argument(
        "--seed", type=int, default=SAMPLE_SEED, help="picks the sample"
    )


def add_markup_option(parser: ArgumentParser) -> None:
    """Add `--lenient-html`, which selects the HTML-to-text function stored in `args.markup`."""
    parser.add_argument(
        "--lenient-html",
        dest="markup",
        action="store_const",
        const=lenient_html_to_text,
        default=html_to_text,
        help="read malformed HTML and rare entities as a browser does",
    )


def add_require_option(parser: ArgumentParser) -> None:
    """Add `--require` to list required columns. Captured posts missing any of them are dropped."""
    parser.add_argument(
        "--require",
        nargs="+",
        choices=schemas.RAW_POSTS.names,
        metavar="COLUMN",
        help="drop a post only if one of these is missing; by default any",
    )
