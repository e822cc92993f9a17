"""Streaming jobs that run saved searches over post deliveries.

Duplicate deliveries can arrive and be processed arbitrarily late. Deduplicating in Spark's state
store would require either a watermark, which drops rows, or unbounded state, so these jobs use
persistent tables instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from moodmill import schemas
from moodmill.concurrency import run_concurrently
from moodmill.operators.rows import earliest_per_key
from moodmill.operators.search import Watchlist
from moodmill.schemas import LONG, TEXT, UTC_TIME, record
from moodmill.sources.merge_table import MergeTable
from moodmill.sources.scratch import stored_briefly
from moodmill.streaming.job import StreamJob

_HITS_SCHEMA = record(
    search_id=LONG,
    id=LONG,
    created_at=UTC_TIME,
    tweet=TEXT,
    user_id=LONG,
    received_at=UTC_TIME,
)
_KEYWORD_MATCHES_SCHEMA = record(keyword=TEXT, created_at=UTC_TIME, id=LONG)
_VOLUME_SCHEMA = record(keyword=TEXT, window_start=UTC_TIME, posts=LONG)


class CaptureStream(StreamJob):
    """Stores saved search matches, keeping the earliest matching delivery per search and post."""

    def __init__(self, spark: SparkSession, base: str, watchlist: Watchlist):
        super().__init__(spark, base)
        self._watchlist = watchlist
        self._hits = MergeTable(
            spark,
            f"{base}/hits",
            _HITS_SCHEMA,
            lambda df: earliest_per_key(df, ["search_id", "id"], by=["received_at"]),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        columns = {"tweet": col("text"), "user_id": col("author.id")}
        hits = (
            self._watchlist.matches(stream)
            .withColumns(columns)
            .select(_HITS_SCHEMA.names)
        )
        return hits.writeStream.foreachBatch(lambda batch, _: self._hits.merge(batch))

    def read(self) -> DataFrame:
        return self._hits.read()


class KeywordWindowStream(StreamJob):
    """Counts distinct posts per keyword in sliding event-time windows.

    Lateness is determined by `created_at` and `received_at` rather than processing time, so the
    counts do not depend on processing order. Late deliveries are routed to the `late` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        watchlist: Watchlist,
        length: str = "60 minutes",
        slide: str = "15 minutes",
        allowed_delay: str = "1 hour",
    ):
        super().__init__(spark, base)
        self._watchlist = watchlist
        self._window = window("created_at", length, slide)
        self._length = expr(f"INTERVAL {length}")
        deadline = col("created_at") + expr(f"INTERVAL {allowed_delay}")
        self._is_late = col("received_at") > deadline
        self._volume = MergeTable(
            spark, f"{base}/volume", _VOLUME_SCHEMA, _sum_post_counts
        )
        self._counted = MergeTable(
            spark, f"{base}/counted", _KEYWORD_MATCHES_SCHEMA, _sort_partitions_by_time
        )
        self._late = MergeTable(
            spark, f"{base}/late", schemas.API_STATUSES, lambda df: df
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._take)

    def read(self) -> DataFrame:
        return self._volume.read()

    def late_deliveries(self) -> DataFrame:
        """Return the late deliveries with all their original columns."""
        return self._late.read()

    def _take(self, deliveries: DataFrame, batch_id: int) -> None:
        tasks = [
            lambda: self._late.merge_once(deliveries.filter(self._is_late), batch_id),
            lambda: self._count(deliveries.filter(~self._is_late), batch_id),
        ]
        run_concurrently(self.spark, tasks)

    def _count(self, on_time_deliveries: DataFrame, batch_id: int) -> None:
        """Add new posts to the counts, merging each batch exactly once into both tables."""
        if self._counted.merges() > batch_id:
            return
        hits = self._watchlist.keyword_hits(
            on_time_deliveries.select("id", "created_at", "text")
        )
        with stored_briefly(
            hits.select(_KEYWORD_MATCHES_SCHEMA.names).distinct()
        ) as matches:
            # Prune the scan: older history cannot share a window with this batch.
            cutoff = matches.select(F.min("created_at") - self._length).scalar()
            counted = self._counted.read().filter(col("created_at") > cutoff)
            join_keys = ["keyword", "window_start", "id"]
            uncounted = self._windows(matches).join(
                self._windows(counted), join_keys, "left_anti"
            )
            deltas = (
                uncounted.select(join_keys)
                .distinct()
                .withColumn("posts", lit(1).cast(LONG))
            )
            self._volume.merge_once(deltas, batch_id)
            self._counted.merge(
                matches.join(counted, _KEYWORD_MATCHES_SCHEMA.names, "left_anti")
            )

    def _windows(self, matches: DataFrame) -> DataFrame:
        return matches.withColumn("window_start", self._window["start"])


def _sum_post_counts(volume: DataFrame) -> DataFrame:
    return volume.groupBy("keyword", "window_start").agg(F.sum("posts").alias("posts"))


def _sort_partitions_by_time(matches: DataFrame) -> DataFrame:
    return matches.sortWithinPartitions("created_at")
