"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(value: Column) -> Column:
    """Wrap `value` so it is evaluated once per row. Use as a top-level column of a projection.

    Predicate pushdown normally copies a computed column's expression into the filter, doubling the
    cost of parsing or cleaning. Filters on a generator's output are not pushed down, while filters
    on other columns still reach the scan.
    """
    return explode(array(value))
