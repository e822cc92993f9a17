"""DataFrame helpers for normalizing operator input and materializing intermediate tables."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from moodmill.sources import scratch


def sanitize_text(text_col: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id` and sanitized `text` from every row, for row-wise operators."""
    return docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )


def prepare_corpus(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one `text` per integer `doc_id`, for operators that compare documents."""
    texts = select_id_and_text(docs, id_col, text_col)
    return deduplicate_by_id(
        texts.withColumn("doc_id", col("doc_id").cast("long")), "doc_id", "text"
    )


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_cols` for each id.

    If the ids are already unique, only the id column is shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    id_counts = df.groupBy(col(id_col).alias("id")).count()
    if id_counts.agg(F.max("count")).first()[0] in (None, 1):
        return df
    max_row = max_by(struct("*"), struct(*order_cols)).alias("greatest")
    return df.groupBy(col(id_col).alias("id")).agg(max_row).select("greatest.*")


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with scratch.freeing_shuffles(df.sparkSession):
        return scratch.materialize(df)


class TempTables(ExitStack):
    """Context manager for temporary tables that are deleted on exit."""

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame like `settle`, but delete the table when the context exits."""
        with scratch.freeing_shuffles(df.sparkSession):
            return self.enter_context(scratch.stored_briefly(df))
