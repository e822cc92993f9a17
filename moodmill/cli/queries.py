"""Command to run built-in queries."""

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from moodmill import plans
from moodmill.cli.options import OVERWRITE_DIR_HELP, add_command
from moodmill.sources.tables import write_parquet


def builtin_queries() -> Iterator[Callable[[SparkSession, str], DataFrame]]:
    """Yield the public functions in `moodmill.plans`, skipping the `inputs` and `*_sql` modules."""
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name != "inputs" and not module_info.name.endswith("_sql"):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    yield function


def add_commands(subparsers) -> None:
    """Register the query command, with a subcommand for each query in `builtin_queries`."""
    query_subparsers = add_command(subparsers, "query", _query).add_subparsers(
        metavar="NAME", required=True
    )
    for query in builtin_queries():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        parser = query_subparsers.add_parser(
            query.__name__, help=summary, description=description
        )
        parser.set_defaults(query=query)
        parser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of the tables"
        )
        parser.add_argument(
            "--out", metavar="PATH", help=f"Parquet {OVERWRITE_DIR_HELP}"
        )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and write the result to Parquet or show the first rows."""
    result = args.query(spark, args.data)
    if args.out is None:
        result.show()
    else:
        write_parquet(result, args.out)
