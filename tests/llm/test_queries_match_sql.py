"""Tests that corpus queries expressible in SQL exactly match their DuckDB reference queries."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from moodmill.llm import queries, queries_sql
from moodmill.llm.tables import SCHEMAS
from tests.helpers import make_arrow_table, assert_same_table
from tests.llm.support import EDGE_CASE_TEXTS, prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    prose(400, 1),
    f"{prose(9, 2)} {prose(300, 1)} {prose(9, 3)}",
]
CHAINED_VECTORS = [
    [math.cos(0.15 * step), math.sin(0.15 * step)] for step in (4, 2, 0, 1, 3, 3, 9)
]
VECTORS = [
    *CHAINED_VECTORS,
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 0.0],
    [1.0] * 3,
]
LABELLED_VECTORS = [(vector, label) for label in (0, 0, 1, None) for vector in VECTORS]
EDGE_CASE_ROWS = {
    "documents": list(enumerate(TEXTS)),
    "embeddings": [(key, *row) for key, row in enumerate(LABELLED_VECTORS)],
}


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.suffix_array_dedup, queries_sql.SUFFIX_ARRAY_DEDUP, "documents"),
        (queries.embedding_near_dedup, queries_sql.EMBEDDING_NEAR_DEDUP, "embeddings"),
    ],
    ids=["strings", "vectors"],
)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query, sql, table):
    edge_case_table = make_arrow_table(
        StructType.fromDDL(SCHEMAS[table]), EDGE_CASE_ROWS[table]
    )
    pq.write_table(edge_case_table, tmp_path / f"{table}.parquet")
    for input_dir in (str(tmp_path), data_dir):
        with duckdb.connect() as conn:
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
            assert_same_table(query(spark, input_dir), conn.sql(sql).to_arrow_table())
