"""Corpus table schemas, the table reader and tokenizer file paths."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodmill.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table listed in `SCHEMAS` from `<data_dir>/<name>.parquet`.

    Set `spread` to repartition it ahead of expensive processing.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schema, spread)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
