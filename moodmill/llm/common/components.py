"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from moodmill.llm.common.frames import TempTables, settle
from moodmill.operators.lookup import find_hot_keys, salted_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` and its `component_id`, given edges between integer ids `a` and `b`.

    The component id is the smallest node in the component. That node is omitted from the output.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star; a chain of n nodes takes about log n steps. Each step is an aggregation and a salted join,
    so no single task receives all neighbours of a high-degree node. Only two edge sets are
    materialized at a time.
    """
    edges = edges_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    with TempTables() as previous_tables:
        while True:
            current_tables = TempTables()
            edges = current_tables.settle(edges.distinct())
            previous_tables.close()
            previous_tables.push(current_tables)
            if _is_star_forest(edges):
                return settle(edges.toDF("node", "component_id"))
            edges = _small_star(_large_star(edges), find_hot_keys(edges, "high"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (F.max("is_high") == 1) & (count("*") > 1)
    nodes = endpoints.groupBy("node").agg(violates_star.alias("tangled"))
    return not nodes.agg(bool_or("tangled")).first()[0]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its smallest neighbour, if that is smaller."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    with_parents = salted_join(edges, parents, "low", "left")
    return with_parents.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    with_parents = salted_join(edges, parents, "high", frequent=hot_keys)
    return with_parents.select(child.alias("high"), col("parent").alias("low"))


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union nodes `a[i]` and `b[i]` in a task-local union-find forest.

    `roots` maps each node to its root and is updated in place. This lets a task emit one edge per
    node instead of every edge it finds.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
