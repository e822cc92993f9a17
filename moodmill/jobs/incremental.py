"""Incremental cleaning: process only the capture files that landed since the previous run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank

from moodmill import schemas
from moodmill.operators.cleaning import clean_posts
from moodmill.operators.lookup import LookupTable
from moodmill.operators.rows import latest_per_key
from moodmill.schemas import LONG, TEXT, UTC_TIME, record
from moodmill.sources.csv_records import parse_valid_capture_records
from moodmill.sources.merge_table import MergeTable
from moodmill.sources.scratch import checkpoint_rows

_LANDING = record(file_path=TEXT, file_id=LONG, landed_at=UTC_TIME)
_STORED_POSTS = record(*_LANDING, *schemas.CLEAN_POSTS, merge_no=LONG)


class IncrementalCleaner:
    """Maintains the cleaned posts from the latest file at each path and tracks processed files."""

    def __init__(self, spark: SparkSession, base: str):
        self._processed = MergeTable(
            spark, f"{base}/processed", _LANDING, lambda files: files
        )
        self._posts = MergeTable(
            spark, f"{base}/posts", _STORED_POSTS, _keep_latest_file_rows
        )

    def run(self, files: DataFrame) -> int:
        """Clean the landed files that have not been processed yet and return their count.

        Files are marked as processed only after their posts are written. A run that fails in
        between is safe to retry: the new posts replace those from the failed attempt.
        """
        file_metadata = files.select(_LANDING.names)
        new_files = checkpoint_rows(
            file_metadata.join(
                self.processed().select("file_id"), "file_id", "left_anti"
            )
        )
        file_count, min_landed_at = new_files.agg(
            count("*"), F.min("landed_at").cast("string")
        ).first()
        if file_count == 0:
            return 0

        latest_files = latest_per_key(
            new_files, ["file_path"], by=["landed_at", "file_id"]
        )
        # This predicate is pushed down, so the scan skips the content of older processed files.
        recent_files = files.filter(
            col("landed_at") >= lit(min_landed_at).cast(UTC_TIME)
        )
        contents = LookupTable(latest_files.select("file_id"), "file_id").join(
            recent_files, "left_semi"
        )
        posts = clean_posts(parse_valid_capture_records(contents))
        # Add a marker row per file so that even an empty file supersedes its previous version.
        updates = posts.unionByName(latest_files, allowMissingColumns=True)
        self._posts.merge(
            updates.withColumn("merge_no", lit(self._posts.merges()).cast(LONG))
        )
        self._processed.merge(new_files)
        return file_count

    def processed(self) -> DataFrame:
        """Return the `file_path`, `file_id` and `landed_at` of every processed file."""
        return self._processed.read()

    def read(self) -> DataFrame:
        """Return the current cleaned posts with their source `file_path` and `file_id`."""
        posts = self._posts.read().filter(col("id").isNotNull())
        return posts.select("file_path", "file_id", *schemas.CLEAN_POSTS.names)


def _keep_latest_file_rows(rows: DataFrame) -> DataFrame:
    """Keep only the rows from the latest file at each path.

    A path has one file per merged directory, regardless of how many times it has landed.
    """
    window = Window.partitionBy("file_path").orderBy(
        desc("landed_at"), desc("file_id"), desc("merge_no")
    )
    return rows.withColumn("rank", rank().over(window)).filter(col("rank") == 1)
