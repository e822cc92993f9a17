"""Test helpers for building small tables, running DuckDB SQL and comparing results."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill import schemas


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: StructType | str, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def post(**fields) -> dict:
    """Build a complete synthetic raw post, with optional field overrides."""
    defaults = (
        "1",
        "2018-03-14 12:00:00",
        "good day",
        "web",
        "7",
        "Ann",
        "ann",
        "town",
    )
    return dict(zip(schemas.RAW_POSTS.names, defaults)) | fields


def delivery(post_id: int, **fields) -> dict:
    """Build a synthetic delivery that matches the standing search unless overridden by `fields`."""
    return {
        "id": post_id,
        "created_at": datetime(2018, 3, 14, 12),
        "text": "good health",
        "source": "web",
        "lang": "en",
        "author": {"id": 7, "name": "Ann", "screen_name": "ann", "location": "town"},
        "coordinates": {"lat": 43.7, "lon": -79.4},
        "received_at": datetime(2018, 3, 14, 12, 1),
    } | fields


def records(table) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dicts."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def collect_tuples(table) -> list[tuple]:
    return [tuple(map(_to_hashable, record.values())) for record in records(table)]


def collect_sorted_column(table, column: str) -> list:
    """Return a column's values in ascending order, with nulls last."""
    values = (record[column] for record in records(table))
    return sorted(values, key=lambda value: (value is None, value))


def group_rows(rows: list[dict], key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def apply_column_function(spark, function, values, data_type="string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values)).repartition(
        2
    )
    results = df.select("place", function(df["value"]).alias("result")).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding errors."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(collect_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    mismatches = [
        pair for pair in zip(extra, missing) if not all(map(_is_close, *pair))
    ]
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_rows(actual, schema: str, expected) -> None:
    """Run `assert_same_table` against a DDL schema and rows in the `make_arrow_table` format."""
    assert_same_table(actual, make_arrow_table(StructType.fromDDL(schema), expected))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action) -> tuple:
    """Run an action and return its result and the number of Spark jobs it triggered."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    return action(), scheduler.numTotalJobs() - jobs_before


def _column_types(table: pa.Table) -> list:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _row_sort_key(row: tuple):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
