"""A flattened archive of all delivered posts, deduplicated by post id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from moodmill import schemas
from moodmill.operators.deliveries import flat_post_columns
from moodmill.schemas import UTC_TIME, record
from moodmill.sources.merge_table import MergeTable

ARCHIVE = record(
    *schemas.RAW_POSTS, first_received_at=UTC_TIME, last_received_at=UTC_TIME
)


class StatusArchive:
    """Stores the latest version of each post with its first and last delivery timestamps.

    Upserts are idempotent, and the result is independent of batch boundaries and delivery order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, ARCHIVE, _merge_deliveries)

    def upsert(self, statuses: DataFrame) -> None:
        """Upsert posts by id. An interrupted upsert leaves the archive unchanged."""
        timestamp_cols = (col("received_at").alias(name) for name in ARCHIVE.names[-2:])
        self._table.merge(statuses.select(*flat_post_columns(), *timestamp_cols))

    def read(self) -> DataFrame:
        """Return each post's eight string columns, `first_received_at` and `last_received_at`."""
        return self._table.read()


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    value_cols = [name for name in schemas.RAW_POSTS.names if name != "id"]
    latest_df = rows.groupBy("id").agg(
        max_by(struct(*value_cols), "last_received_at").alias("post"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
    return latest_df.select("id", "post.*", "first_received_at", "last_received_at")
