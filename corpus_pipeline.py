"""Pipeline that converts raw documents into token ids for language model training.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.

Usage: `spark-submit corpus_pipeline.py --data TABLES --out FOLDER`.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from moodmill.llm.common.frames import TempTables, deduplicate_by_id, settle
from moodmill.llm.dedup.simhash import near_duplicate_texts
from moodmill.llm.filters.decontamination import find_contaminated_documents
from moodmill.llm.filters.quality import fit_quality, is_held_out, score_quality
from moodmill.llm.filters.secret_scan import fit_tagger_to_corpus, scan_secrets
from moodmill.llm.tables import PIECE_MODEL, read_table, get_tokenizer_path
from moodmill.llm.tokens.piece_model import PieceModel
from moodmill.llm.tokens.pieces import encode_pieces
from moodmill.operators.lookup import LookupTable
from moodmill.sources.versions import VersionStore


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out low-quality rows.

    Rows are scored on text only, with null treated as empty. If no document is labelled, all rows
    are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(col("doc_id")))
    scored = score_quality(_wrapped(docs), fit_quality(docs, labels))
    return scored.filter(col("predicted") == 1).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null texts and texts without words form one group. Rows with a null id are dropped, and rows
    sharing an id are first deduplicated to the one whose text sorts last.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    groups = near_duplicate_texts(docs, shingle_words=3, max_distance=2)
    return _exclude_documents(docs, groups.filter(~col("kept")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different values.

    Null and empty texts are kept. Rows sharing an id are kept or dropped together, and rows with a
    null id are dropped.
    """
    contaminated = find_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs.filter(col("doc_id").isNotNull()), contaminated)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets and update `n_chars`. Rows without secrets are unchanged."""
    scanned = scan_secrets(_wrapped(docs), fit_tagger_to_corpus(docs))
    masked = col("document").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        masked = masked.withField("n_chars", length)
    document = when(size("secrets") > 0, masked).otherwise(col("document"))
    return scanned.select(document.alias("document")).select("document.*")


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, treating null text as empty.

    Returns `doc_id`, the sampled token `ids`, `n_pieces` and `round_trip`.
    """
    return encode_pieces(docs, PieceModel.from_file(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to `documents`, materializing results as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    *filter_stages, (_, final_stage) = STAGES
    with TempTables() as temp_tables:
        for _, stage in filter_stages:
            docs = temp_tables.settle(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> dict[str, str]:
    """Like `run`, but save each stage under `checkpoint_dir` and return the paths by stage name.

    An interrupted run resumes from the first incomplete stage. Each attempt writes a new table, so
    nothing is overwritten or deleted. A checkpoint directory is tied to a single `sf_dir`.
    """
    checkpoints = VersionStore(spark, checkpoint_dir)
    paths = {}
    if (
        checkpoints.latest()
        and (previous_input := checkpoints.note(1)["input"]) != sf_dir
    ):
        raise ValueError(f"{checkpoint_dir} holds a run over {previous_input}")
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for version, (name, stage) in enumerate(STAGES, 1):
        if checkpoints.latest() < version:
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{checkpoints.path(version)}/{attempt_id}"
            )
            checkpoints.commit(version, {"input": sf_dir, "table": attempt_id})
        paths[name] = (
            f"{checkpoints.path(version)}/{checkpoints.note(version)['table']}"
        )
        docs = spark.read.parquet(paths[name])
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the corpus pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--out", required=True, help="folder for the results of all stages"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("moodmill corpus pipeline").getOrCreate()
    for name, path in run_with_checkpoints(spark, args.data, args.out).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _wrapped(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the row in a struct so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = LookupTable(settle(excluded_docs.select("doc_id")), "doc_id")
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    return excluded_ids.join(keyed_docs, "left_anti").select("document.*")


if __name__ == "__main__":
    main()
