"""Find near-duplicate embeddings with an exact range join in several low-dimensional blocks."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from moodmill.llm.common.batches import Batches, Columns, map_batches
from moodmill.llm.common.components import merge_roots, connected_components
from moodmill.llm.common.frames import TempTables, deduplicate_by_id, settle
from moodmill.llm.dedup.dense_balls import DenseBalls
from moodmill.llm.dedup.subspaces import Subspaces, unit_vectors
from moodmill.operators.lookup import LookupTable, salted_join

# Approximate factor by which each grid axis reduces the number of rows per cell.
_REDUCTION_PER_AXIS = 2.0
_VECTOR_BATCH_SIZE = 1024
# The low bits of a part id hold its index within a group; the higher bits hold the group id.
_PART_BITS = 32


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the similarity join. None of them affects the result.

    Each block has up to `block_dims` dimensions. Each label's grid uses enough axes to reduce its
    cells to about `cell_rows` vectors. Larger cells are split into parts of that size, and each
    task compares one pair of parts. Clusters of near-duplicates large enough to fill a cell are
    detected from a sample of at most `sample_rows` vectors.
    """

    block_dims: int = 8
    cell_rows: int = 8192
    sample_rows: int = 2048


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    layout: JoinLayout = JoinLayout(),
) -> DataFrame:
    """Link vectors of the same label and dimension with cosine similarity >= `min_cosine`.

    Returns `vec_id`, `n_links` (the number of direct neighbours), `component_id` (the smallest id
    in the connected component) and `kept` (whether `vec_id` equals `component_id`). If `label_col`
    is None, vectors are compared regardless of label.

    A vector has no links if it or its label is null, or if it is empty, all zeros or contains a
    null or non-finite element. Otherwise, identical vectors are always linked. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest row. Empty input produces
    empty output.

    Exact duplicates are collapsed before the search, and links between near-duplicates within
    `DenseBalls` are counted without pairwise comparison. Tasks emit link counts and a spanning
    forest instead of all matching pairs.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    is_float32 = vectors.select(vector_col).dtypes[0][1] == "array<float>"
    rows = vectors.select(
        col(id_col).cast("long").alias("vec_id"),
        (col(label_col) if label_col else lit("")).cast("string").alias("label"),
        col(vector_col)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    hashed = settle(_with_digests(deduplicate_by_id(rows, "vec_id", "label", "vector")))
    distinct_vectors = settle(
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("label").alias("label"),
            first("vector").alias("vector"),
        )
    )
    balls = DenseBalls.locate(
        distinct_vectors, min_cosine, layout.cell_rows, layout.sample_rows
    )
    with TempTables() as temp_tables:
        indexed = temp_tables.settle(
            _with_cells(distinct_vectors, balls, min_cosine, layout)
        )
        matches = _search(
            _assign_tiles(indexed, layout.cell_rows, temp_tables), min_cosine, layout
        )
        links = settle(
            matches.union(_links_in_balls(indexed)) if balls.centres else matches
        )

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    digest_groups = (
        distinct_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        hashed.select("vec_id", "digest"), digest_groups, "digest", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _with_digests(rows: DataFrame) -> DataFrame:
    """Add a `digest` hash of the label and vector, or null for a null label or invalid vector."""

    def hash_row(label: str | None, vector: pa.ListScalar) -> bytes | None:
        if label is None or not vector.is_valid:
            return None
        values = vector.values.to_numpy(zero_copy_only=False)
        if not (np.isfinite(values).all() and values.any()):
            return None
        content = f"{len(values)}:{label}".encode() + values.tobytes()
        return hashlib.blake2b(content, digest_size=16).digest()

    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, list(
                map(hash_row, batch["label"].to_pylist(), batch["vector"])
            )

    return map_batches(rows, hash_batches, f"{rows.schema.toDDL()}, digest binary")


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _with_cells(
    vectors: DataFrame, balls: DenseBalls, min_cosine: float, layout: JoinLayout
) -> DataFrame:
    """Add each vector's `ball` and the `blocks` and `cells` to search for candidate matches."""
    num_axes = ceil(log(_REDUCTION_PER_AXIS, count("*") / layout.cell_rows)).cast("int")
    axes_by_label = (
        vectors.groupBy("label").agg(num_axes.alias("axes")).filter(col("axes") > 0)
    )
    rows = LookupTable(axes_by_label, "label").join(vectors, "left")
    rows = rows.select(
        "node", "copies", "label", "vector", zeroifnull("axes").alias("axes")
    )

    def assign_cells(batch: pa.RecordBatch, dims: int, num_axes: int) -> Columns:
        space = Subspaces(dims, layout.block_dims, min_cosine)
        normalised = unit_vectors(_to_matrix(batch["vector"]))
        points = space.rotate(normalised)
        assignments = [
            space.cells(points, block, num_axes) for block in range(len(space.blocks))
        ]
        blocks = np.repeat(
            np.arange(len(assignments)), [len(idx) for idx, _ in assignments]
        )
        row_indices, cells = map(np.concatenate, zip(*assignments, strict=True))
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(row_indices[order], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        arrays = (
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (blocks, cells)
        )
        return (
            *batch.columns,
            balls.holding(normalised, batch["label"].to_pylist()),
            *arrays,
        )

    def index_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shapes = np.column_stack([batch["vector"].value_lengths(), batch["axes"]])
            for shape in np.unique(shapes, axis=0):
                group = batch.filter((shapes == shape).all(axis=1))
                for start in range(0, len(group), _VECTOR_BATCH_SIZE):
                    yield assign_cells(
                        group.slice(start, _VECTOR_BATCH_SIZE), *shape.tolist()
                    )

    extra_fields = "ball long, blocks array<int>, cells array<long>"
    return map_batches(rows, index_batches, f"{rows.schema.toDDL()}, {extra_fields}")


def _links_in_balls(indexed: DataFrame) -> DataFrame:
    """Return link counts and roots for pairs within a ball, in the same schema as `_search`.

    The broadcast is safe because the sample size bounds the number of balls.
    """
    members = indexed.filter(col("ball") > 0)
    totals = members.groupBy("ball").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    links = (col("size") - col("copies")).alias("links")
    return members.join(broadcast(totals), "ball").select("node", links, "root")


def _assign_tiles(
    indexed: DataFrame, cell_rows: int, temp_tables: TempTables
) -> DataFrame:
    """Replicate each vector to its tiles, keyed by cell (`place`) and part pair (`low`, `high`).

    In a skewed cell, each ball forms a separate group whose parts are only paired with those of
    other groups. All remaining vectors belong to group 0.
    """
    cell_key = struct("label", size("vector").alias("dims"), "block", "axes", "cell")
    entries = indexed.select(
        "*", inline(arrays_zip("blocks", "cells")).alias("block", "cell")
    )
    entries = entries.select(
        cell_key.alias("place"), "node", "copies", "ball", "vector"
    )
    parts_per_ball = struct("ball", ceil(col("count") / cell_rows))
    group_sizes = entries.groupBy("place", "ball").count()
    cell_sizes = group_sizes.groupBy("place").agg(
        F.sum("count").alias("rows"),
        map_from_entries(collect_list(parts_per_ball)).alias("parts"),
    )
    skewed = LookupTable(
        temp_tables.settle(cell_sizes.filter(col("rows") > cell_rows)), "place"
    )
    part_counts = coalesce("parts", expr("map(0L, 1L)"))
    group = when(col("parts").isNull(), 0).otherwise(col("ball"))
    other_start = shiftleft("other_pile", _PART_BITS)
    other_part_ids = sequence(other_start, other_start + col("other_parts") - 1)
    replicated = (
        skewed.join(entries, "left")
        .withColumn(
            "part",
            shiftleft(group, _PART_BITS) + pmod(xxhash64("node"), part_counts[group]),
        )
        .select("*", explode(part_counts).alias("other_pile", "other_parts"))
        .filter((group == 0) | (group != col("other_pile")))
        .withColumn("other", explode(other_part_ids))
    )
    low = least("part", "other").alias("low")
    high = greatest("part", "other").alias("high")
    return replicated.select(
        "place.*", low, high, "part", "node", "copies", "ball", "vector"
    )


def _search(tiles: DataFrame, min_cosine: float, layout: JoinLayout) -> DataFrame:
    """Return the `links` count and local component `root` of each linked `node` in each tile."""

    def search_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, dims, block, num_axes, cell, low, high = (value.as_py() for value in key)
        nodes, copies, parts, balls = map(
            np.array, tile.select(["node", "copies", "part", "ball"])
        )
        normalised = unit_vectors(_to_matrix(tile["vector"].combine_chunks()))
        join_sides = np.flatnonzero(parts == low), np.flatnonzero(parts == high)
        links = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        space = Subspaces(dims, layout.block_dims, min_cosine)
        for a, b in space.links(normalised, join_sides, (block, num_axes, cell)):
            is_new = ((low != high) | (a < b)) & (
                (balls[a] != balls[b]) | (balls[a] == 0)
            )
            a, b = a[is_new], b[is_new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            merge_roots(roots, a, b)
        return pa.table({"node": nodes, "links": links, "root": nodes[roots]}).filter(
            links > 0
        )

    by_tile = tiles.groupBy("label", "dims", "block", "axes", "cell", "low", "high")
    return by_tile.applyInArrow(search_tile, "node long, links long, root long")
