"""Document-level quality classifier trained on a labelled subset of the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, struct, xxhash64

from moodmill.llm.common.arrays import sizes_to_offsets
from moodmill.llm.common.batches import Columns, Texts, map_text_slices
from moodmill.llm.common.frames import TempTables, select_id_and_text, sanitize_text
from moodmill.llm.filters.attention import AttentionNetwork
from moodmill.llm.filters.passages import NUM_FEATURES, Bags, passage_bags
from moodmill.sources.tables import create_table_from_columns


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the evaluation holdout, a deterministic third of all ids."""
    return crc32(doc_id.cast("string")) % 3 == 1


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_passages: int = 50_000,
    steps: int = 600,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AttentionNetwork:
    """Train the quality classifier on documents that `labels` marks 1 (good) or 0 (poor).

    Whole documents are sampled by id hash, up to `max_documents` documents and `max_passages`
    passages in total (about 700 bytes per passage). Passage features are computed on the
    executors, so no text is collected to the driver.

    Null ids and labels other than 0 and 1 are ignored. For duplicate ids, labels are averaged and
    only one text is used. With no labelled documents, the model scores every text 0.5.
    """
    label = col(label_col).try_cast("double")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(col(id_col).alias("doc_id"))
    texts = select_id_and_text(docs, id_col, text_col)
    sort_keys = xxhash64(lit(seed), "doc_id"), "doc_id"
    doc_labels = labels_by_id.agg(avg(label).alias("label")).join(
        texts, "doc_id", "left_semi"
    )
    sample = texts.join(
        broadcast(doc_labels.orderBy(*sort_keys).limit(max_documents)), "doc_id"
    )
    encoded = sample.withColumns(
        map_text_slices(sample, _encode, "size long, bag binary", col("text"))
    )

    with TempTables() as temp_tables:
        max_row = F.max(struct("label", "size", "bag")).alias("row")
        deduplicated = encoded.groupBy("doc_id").agg(max_row)
        materialized = temp_tables.settle(deduplicated.select("doc_id", "row.*"))
        selected_ids, remaining_passages = [], max_passages
        for doc_id, size in (
            materialized.orderBy(*sort_keys)
            .select("doc_id", "size")
            .take(max_documents)
        ):
            if size <= remaining_passages:
                selected_ids.append(doc_id)
                remaining_passages -= size
        ids_df = create_table_from_columns(
            docs.sparkSession, materialized.select("doc_id").schema, [selected_ids]
        )
        table = (
            materialized.join(broadcast(ids_df), "doc_id").toArrow().sort_by("doc_id")
        )

    features = (
        Texts.of(table["bag"].combine_chunks())
        .data.view(np.float16)
        .reshape(-1, NUM_FEATURES)
    )
    bags = Bags(features, table["size"].to_numpy())
    return AttentionNetwork.fit(bags, table["label"].to_numpy(), steps, seed)


def score_quality(
    docs: DataFrame, network: AttentionNetwork, text_col: str = "text"
) -> DataFrame:
    """Add `score` (probability of label 1), `predicted` (1 if score >= 0.5) and `n_passages`.

    The score depends only on the text and uses every passage, without truncation. Null text is
    scored as one empty passage. Duplicate rows are preserved, empty input yields empty output, and
    existing columns with these names are overwritten. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> Columns:
        bags = passage_bags(Texts.of(texts))
        return network.forward(bags).scores, bags.sizes

    output_cols = map_text_slices(
        docs, score_batch, "score double, n_passages long", sanitize_text(text_col)
    )
    return docs.withColumns(
        {**output_cols, "predicted": (output_cols["score"] >= 0.5).cast("int")}
    )


def _encode(texts: pa.Array) -> Columns:
    features, sizes = passage_bags(Texts.of(texts))
    bags = np.split(features.astype(np.float16), sizes_to_offsets(sizes)[1:-1])
    return sizes, [bag.tobytes() for bag in bags]
