"""Capture jobs: extract and flatten posts from the post store or recorded search responses."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from moodmill import schemas
from moodmill.concurrency import run_concurrently
from moodmill.functions.values import parse_service_time
from moodmill.operators.deliveries import flat_post_columns
from moodmill.operators.rows import latest_per_key
from moodmill.operators.search import (
    MAX_PAGES,
    SearchConfig,
    get_latest_matches,
    get_latest_matches_per_day,
)
from moodmill.schemas import DATE, INT, LONG, record
from moodmill.sources import storage
from moodmill.sources.csv_folders import write_counted_csv, write_csv
from moodmill.sources.scratch import stored_briefly
from moodmill.sources.search_pages import parse_fetches
from moodmill.sources.tables import read_parquet, write_parquet

# Default search: English posts about health near Toronto, over two days in March 2018.
HEALTH_SEARCH = SearchConfig(
    keyword="health",
    lang="en",
    since_date=date(2018, 3, 14),
    until_date=date(2018, 3, 16),
    lat=43.672267,
    lon=-79.390415,
    radius_km=100.0,
)

PAGE_POSTS = record(*record(run_id=LONG, page_no=INT, item_no=INT), *schemas.RAW_POSTS)
DAILY_CAPTURES = record(*record(capture_day=DATE, page_no=INT), *schemas.RAW_POSTS)


def capture(
    statuses: DataFrame, output_path: str, search: SearchConfig = HEALTH_SEARCH
) -> int:
    """Write the latest pages of search results as CSV with a header and return the row count.

    Overwrites `output_path`.
    """
    return write_counted_csv(
        get_latest_matches(statuses, search).select(flat_post_columns()), output_path
    )


def extract_page_posts(parsed_df: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Extract flattened posts from the output of `parse_fetches`.

    Uses the latest successful fetch of each page, up to `max_pages` per run.
    """
    valid_df = parsed_df.filter(
        col("page_no").between(1, max_pages) & col("reason").isNull()
    )
    pages = latest_per_key(
        valid_df.select("run_id", "page_no", "fetched_at", "fetch_id", "statuses"),
        keys=["run_id", "page_no"],
        by=["fetched_at", "fetch_id"],
    )
    items = pages.select(
        "run_id", "page_no", posexplode("statuses").alias("place", "status")
    )
    statuses = (
        items.select(
            "run_id", "page_no", (col("place") + 1).alias("item_no"), "status.*"
        )
        .withColumnRenamed("user", "author")
        .withColumn("created_at", parse_service_time(col("created_at")))
    )
    return statuses.select("run_id", "page_no", "item_no", *flat_post_columns())


def summarize_fetches_per_run(
    fetches: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Count the pages, fetches, failures and posts in the first `max_pages` pages of each run.

    `lost_pages` lists the pages that were requested but never fetched successfully.
    """
    parsed_df = parse_fetches(fetches.filter(col("page_no").between(1, max_pages)))
    is_successful = col("reason").isNull()
    ordering_key = when(is_successful, struct("fetched_at", "fetch_id"))
    page_stats = parsed_df.groupBy("run_id", "page_no").agg(
        count("*").alias("fetches"),
        count_if(~is_successful).alias("failed_fetches"),
        max_by(array_size("statuses"), ordering_key).alias("posts"),
    )
    missing_page_no = when(col("posts").isNull(), col("page_no"))
    return page_stats.groupBy("run_id").agg(
        count("*").alias("pages"),
        F.sum("fetches").alias("fetches"),
        F.sum("failed_fetches").alias("failed_fetches"),
        zeroifnull(F.sum("posts")).alias("posts"),
        sort_array(collect_list(missing_page_no)).alias("lost_pages"),
    )


def capture_recorded_pages(
    fetches: DataFrame, base: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Capture posts from recorded responses and return them with their run, page and position.

    Overwrites three directories under `base`: `items` (the returned rows), `captured` (their eight
    string columns as CSV with a header, for the cleaning job) and `failed` (quarantined fetches).
    """
    is_failed = col("reason").isNotNull()
    parsed_df = parse_fetches(fetches).withColumn("body", when(is_failed, col("body")))
    with stored_briefly(parsed_df) as staged_df:
        write_tasks = [
            partial(
                write_parquet,
                staged_df.filter(is_failed).drop("statuses"),
                f"{base}/failed",
            ),
            partial(
                write_parquet, extract_page_posts(staged_df, max_pages), f"{base}/items"
            ),
        ]
        run_concurrently(fetches.sparkSession, write_tasks)
    items = read_parquet(fetches.sparkSession, f"{base}/items", PAGE_POSTS)
    write_csv(items.select(schemas.RAW_POSTS.names), f"{base}/captured")
    return items


class DailyCaptures:
    """Runs a search for each calendar day and stores the results partitioned by `capture_day`."""

    def __init__(
        self, spark: SparkSession, path: str, search: SearchConfig = HEALTH_SEARCH
    ):
        self._spark = spark
        self._folder = path
        self._search = search

    def backfill(
        self,
        statuses: DataFrame,
        since_date: date | None = None,
        until_date: date | None = None,
    ) -> None:
        """Backfill all days, or a date range, in a single pass over the posts.

        Overwrites the partitions for those days and leaves other partitions unchanged.
        """
        posts = self._captures(statuses, since_date=since_date, until_date=until_date)
        if since_date is None and until_date is None:
            self._write_days(posts, mode="static")
            return
        with stored_briefly(posts) as staged_df:
            self._write_days(staged_df, mode="dynamic")
            written_days = staged_df.agg(collect_set("capture_day")).first()[0]
            for day in self._stored_days().difference(written_days):
                if (since_date or date.min) <= day < (until_date or date.max):
                    self._write_day(staged_df.limit(0), day)

    def redo(self, statuses: DataFrame, day: date) -> None:
        """Reprocess one day. Overwrites only its partition, even if the result is now empty."""
        posts = self._captures(
            statuses, since_date=day, until_date=day + timedelta(days=1)
        )
        self._write_day(posts, day)

    def read(self) -> DataFrame:
        """Read the posts from all partitions, with `capture_day` and `page_no`."""
        return read_parquet(self._spark, self._folder, DAILY_CAPTURES).select(
            DAILY_CAPTURES.names
        )

    def _captures(self, statuses: DataFrame, **date_bounds: date | None) -> DataFrame:
        matches = get_latest_matches_per_day(
            statuses, replace(self._search, **date_bounds)
        )
        return matches.select("capture_day", "page_no", *flat_post_columns())

    def _stored_days(self) -> set[date]:
        parts = (
            name.partition("=")
            for name in storage.child_names(self._spark, self._folder)
        )
        return {
            date.fromisoformat(day)
            for column, _, day in parts
            if column == "capture_day"
        }

    def _write_days(self, posts: DataFrame, mode: str) -> None:
        writer = posts.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy("capture_day").parquet(self._folder)

    def _write_day(self, posts: DataFrame, day: date) -> None:
        write_parquet(
            posts.drop("capture_day"), f"{self._folder}/capture_day={day.isoformat()}"
        )
