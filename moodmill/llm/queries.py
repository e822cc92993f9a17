"""Predefined queries that run each operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from moodmill.llm.dedup.embeddings import near_duplicate_vectors
from moodmill.llm.dedup.repeated_chunks import remove_repeated_chunks
from moodmill.llm.dedup.repeated_strings import remove_repeated_strings
from moodmill.llm.dedup.simhash import near_duplicate_texts
from moodmill.llm.filters.decontamination import flag_contaminated
from moodmill.llm.filters.quality import fit_quality, is_held_out, score_quality
from moodmill.llm.filters.secret_scan import (
    PATTERNS,
    fit_tagger_to_corpus,
    scan_secrets,
)
from moodmill.llm.pages.extraction import extract_main_text, general_extractor
from moodmill.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from moodmill.llm.tokens.counting import TokenCounter, count_tokens
from moodmill.llm.tokens.piece_model import PieceModel
from moodmill.llm.tokens.pieces import encode_pieces


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and report statistics per document."""
    return _removal_report(
        remove_repeated_strings(_read_documents(spark, data_dir), min_bytes=100)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate content-defined chunks across the corpus, keeping the first occurrence."""
    deduped_df = remove_repeated_chunks(_read_documents(spark, data_dir))
    return _removal_report(deduped_df, "spans", "text")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster, linked at Hamming distance <= 2."""
    return near_duplicate_texts(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster within its label (cosine similarity >= 0.98)."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, verbatim or with changed values."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, adverts, comments and other boilerplate."""
    pages_df = read_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages_df, general_extractor()).select(
        "page_id", "url", "text", "n_chars"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 2,048 tokens."""
    counter = TokenCounter.from_file(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    counts_df = count_tokens(_read_documents(spark, data_dir), counter, limit=2048)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def sentencepiece_sampling(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    model = PieceModel.from_file(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(_read_documents(spark, data_dir), model)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, then score all documents."""
    held_out = is_held_out(col("doc_id"))
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality(read_table(spark, data_dir, "documents"), train_labels_df)
    scored_df = score_quality(_read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_passages"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those matches, and all spans."""
    tagger = fit_tagger_to_corpus(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(_read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(serialize_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _removal_report(deduped_df: DataFrame, *extra_cols: str) -> DataFrame:
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduped_df.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", digest, *extra_cols
    )
