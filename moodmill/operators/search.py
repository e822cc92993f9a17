"""Single and batched searches over stored posts by keyword, language, date range and radius."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_like,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from moodmill import schemas
from moodmill.functions import geo
from moodmill.functions.keywords import (
    contains_keyword,
    longest_token,
    search_tokens,
    whole_keyword_pattern,
)
from moodmill.functions.values import is_full_match
from moodmill.operators.deliveries import (
    filter_to_id_range,
    get_latest_deliveries,
    filter_to_latest_deliveries,
)
from moodmill.operators.lookup import LookupTable, estimate_table_bytes
from moodmill.operators.ranking import top_n_per_group, get_window_group_limit

PAGE_SIZE = 100
MAX_PAGES = 10

_CAPTURED_COLUMNS = ("id", "received_at", "created_at", "text", "source", "author")
_FILTER_COLUMNS = ("lang", "created_at", "coordinates")

# Avoid a name collision between a search's `lang` setting and a post's `lang` column.
_COLUMN_RENAMES = {"lang": "search_lang"}


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a single search. None disables a filter; `until_date` is exclusive.

    The radius filter applies only if `lat`, `lon` and `radius_km` are all set.
    """

    keyword: str
    lang: str | None = None
    since_date: date | None = None
    until_date: date | None = None
    lat: float | None = None
    lon: float | None = None
    radius_km: float | None = None
    page_size: int = PAGE_SIZE
    max_pages: int = MAX_PAGES

    @property
    def cap(self) -> int:
        """The maximum number of results across all pages."""
        return max(self.page_size, 0) * max(self.max_pages, 0)


def find_matching_posts(statuses: DataFrame, search: SearchConfig) -> DataFrame:
    """Return all posts whose latest delivery matches the search.

    Language and date predicates are pushed down to the scan.
    """
    settings = {
        _COLUMN_RENAMES.get(name, name): lit(value).cast(
            schemas.SAVED_SEARCHES[name].dataType
        )
        for name, value in asdict(search).items()
    }
    candidates = statuses.withColumns(settings)
    if search.since_date or search.until_date:
        candidates = filter_to_id_range(candidates, _in_date_range())
    matches = candidates.filter(
        _matches_filters() & contains_keyword(col("text"), col("keyword"))
    )
    return filter_to_latest_deliveries(matches.select(*_CAPTURED_COLUMNS), candidates)


def get_latest_matches(statuses: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the latest matches for a search, up to its result limit."""
    matches = find_matching_posts(statuses, search).withColumn(
        "search", lit(search.keyword)
    )
    if search.cap > PAGE_SIZE * MAX_PAGES:
        ranked = top_n_per_group(
            matches, ["search"], _newest_first(), search.cap, "result_rank"
        )
    else:
        ranked = matches.orderBy(*_newest_first()).limit(search.cap)
    return ranked.select(*_CAPTURED_COLUMNS)


def get_latest_matches_per_day(statuses: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each day's latest matches, up to the result limit, with day, rank and page number."""
    matches = find_matching_posts(statuses, search).withColumn(
        "capture_day", col("created_at").cast("date")
    )
    ranked = top_n_per_group(
        matches, ["capture_day"], _newest_first(), search.cap, "result_rank"
    )
    return ranked.withColumn("page_no", _page_no(lit(search.page_size)))


class Watchlist:
    """Saved searches, matched against posts in one pass.

    To avoid a cross join of posts and searches, each keyword is indexed by one of its tokens.
    Posts are joined to the index on their tokens, and only the resulting candidates are fully
    checked. The cost per post therefore does not grow with the number of searches.
    """

    def __init__(self, searches: DataFrame):
        renamed = searches.withColumnsRenamed(_COLUMN_RENAMES)
        self.searches = renamed.withColumn("keyword", lower("keyword"))

    def keyword_hits(self, posts: DataFrame) -> DataFrame:
        """Return one row per input row and distinct lower-cased `keyword` found in its `text`."""
        lower_text = lower("text")
        tokens = posts.withColumn("token", explode(search_tokens(lower_text)))
        is_match = col("pattern").isNull() | (
            lower_text.contains(col("keyword"))
            & regexp_like(lower_text, col("pattern"))
        )
        return (
            self._keywords.join(tokens)
            .filter(is_match)
            .select(*posts.columns, "keyword")
        )

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one row per input row and matching search, with that search's settings."""
        return self._settings.join(self.keyword_hits(posts)).filter(_matches_filters())

    def current_matches(self, statuses: DataFrame) -> DataFrame:
        """Return the `matches` for each post's latest delivery, with `id`, `created_at` and `text`.

        A post is shuffled once per matching keyword, regardless of how many searches share it.
        """
        hits = self._current_hits(statuses, [*_FILTER_COLUMNS, "text"])
        return self._settings.join(hits).filter(_matches_filters())

    def results(self, statuses: DataFrame) -> DataFrame:
        """Return each search's latest matches, up to its result limit, with rank and page number.

        Searches with a very large limit need a full sort, so they are ranked separately.
        """
        threshold = get_window_group_limit(statuses.sparkSession)
        if self._bytes_and_largest_cap[1] <= threshold:
            return self._ranked(statuses)
        is_small = _max_results() <= threshold
        small, large = (
            Watchlist(self.searches.filter(cond)) for cond in (is_small, ~is_small)
        )
        return small._ranked(statuses).union(large._ranked(statuses))

    def _ranked(self, statuses: DataFrame) -> DataFrame:
        _, max_limit = self._bytes_and_largest_cap
        matches = self.current_matches(statuses).select(
            "search_id",
            "id",
            "created_at",
            "text",
            "page_size",
            _max_results().alias("cap"),
        )
        ranked = top_n_per_group(
            matches, ["search_id"], _newest_first(), max_limit, "result_rank"
        )
        page_no = _page_no(col("page_size")).alias("page_no")
        return ranked.filter(col("result_rank") <= col("cap")).select(
            "search_id",
            "id",
            "result_rank",
            page_no,
            "created_at",
            col("text").alias("tweet"),
        )

    def coverage(self, statuses: DataFrame) -> DataFrame:
        """Count the posts remaining after each filter and those over the limit, per search."""
        hits = self._current_hits(statuses, _FILTER_COLUMNS)
        in_language = _matches_language()
        in_dates = in_language & _in_date_range()
        counts = (
            self._settings.join(hits)
            .groupBy("search_id")
            .agg(
                count("*").alias("keyword_hits"),
                count_if(in_language).alias("in_language"),
                count_if(in_dates).alias("in_dates"),
                count_if(in_dates & _within_radius()).alias("matches"),
            )
        )
        captured = least("matches", _max_results())
        return (
            self.searches.join(counts, "search_id", "left")
            .fillna(0, counts.columns[1:])
            .select(
                *counts.columns,
                captured.alias("captured"),
                (col("matches") - captured).alias("missed"),
            )
        )

    def daily_volume(self, statuses: DataFrame) -> DataFrame:
        """Count posts, authors and previous-day posts per keyword and day, omitting empty days."""
        post_day = col("created_at").cast("date").alias("post_day")
        hits = self._current_hits(
            statuses, [post_day, col("author.id").alias("author_id")]
        )
        daily = hits.groupBy("keyword", "post_day").agg(
            count("*").alias("posts"), count_distinct("author_id").alias("authors")
        )
        # Aggregation leaves one row per keyword and day, so hot keywords cannot skew the window.
        previous_day = (
            Window.partitionBy("keyword")
            .orderBy(unix_date("post_day"))
            .rangeBetween(-1, -1)
        )
        return daily.withColumn(
            "previous_posts", zeroifnull(F.sum("posts").over(previous_day))
        )

    def nearest_circles(self, statuses: DataFrame) -> DataFrame:
        """Count the search circles covering each geotagged post and find the nearest by centre.

        Posts are joined only to circles that overlap their grid cell, and identical circles are
        deduplicated before the join.
        """
        circle_cols = [col("lat"), col("lon"), col("radius_km")]
        has_finite_centre = (F.abs("lat") + F.abs("lon")) < float("inf")
        cells = (
            self.searches.filter(has_finite_centre & (col("radius_km") >= 0))
            .groupBy(*circle_cols)
            .agg(count("*").alias("searches"), F.min("search_id").alias("search_id"))
            .withColumn("cell", explode(geo.covering_cells(*circle_cols)))
        )
        geotagged = get_latest_deliveries(statuses, ["coordinates"]).filter(
            geo.is_valid_coordinate(*_position())
        )
        candidates = LookupTable(cells, "cell").join(
            geotagged.withColumn("cell", geo.grid_cell(*_position())), "left"
        )
        in_radius = col("distance_km") <= col("radius_km")
        return (
            candidates.withColumn("distance_km", _distance_km())
            .groupBy("id")
            .agg(
                F.sum(when(in_radius, col("searches")).otherwise(0))
                .cast("int")
                .alias("circles"),
                F.min(when(in_radius, struct("distance_km", "search_id"))).alias(
                    "nearest"
                ),
            )
            .select("id", "circles", "nearest.search_id", "nearest.distance_km")
        )

    def _current_hits(
        self, statuses: DataFrame, columns: Sequence[str | Column]
    ) -> DataFrame:
        hits = self.keyword_hits(statuses).select(
            "keyword", "id", "received_at", *columns
        )
        return filter_to_latest_deliveries(hits, statuses, per=["keyword"])

    @cached_property
    def _bytes_and_largest_cap(self) -> tuple[int, int]:
        return self.searches.select(
            estimate_table_bytes(), zeroifnull(F.max(_max_results()))
        ).first()

    @cached_property
    def _keywords(self) -> LookupTable:
        keyword = col("keyword")
        # A plain single-word keyword equals its join token, so it needs no regex check.
        pattern = when(~is_full_match(keyword, r"\w+"), whole_keyword_pattern(keyword))
        keywords = self.searches.select(keyword).distinct()
        token_index = keywords.withColumns(
            {"token": longest_token(keyword), "pattern": pattern}
        )
        # A keyword plus its token and escaped pattern is at most five times the keyword's size.
        return LookupTable(
            token_index, "token", size=5 * self._bytes_and_largest_cap[0]
        )

    @cached_property
    def _settings(self) -> LookupTable:
        return LookupTable(
            self.searches, "keyword", size=self._bytes_and_largest_cap[0]
        )


def _matches_filters() -> Column:
    return _matches_language() & _in_date_range() & _within_radius()


def _matches_language() -> Column:
    return expr("search_lang IS NULL OR lang = search_lang")


def _in_date_range() -> Column:
    return expr(
        """(since_date IS NULL OR created_at >= CAST(since_date AS TIMESTAMP_NTZ))
        AND (until_date IS NULL OR created_at < CAST(until_date AS TIMESTAMP_NTZ))"""
    )


def _within_radius() -> Column:
    no_geo_filter = expr("lat IS NULL OR lon IS NULL OR radius_km IS NULL")
    return no_geo_filter | (
        geo.is_valid_coordinate(*_position()) & (_distance_km() <= col("radius_km"))
    )


def _position() -> tuple[Column, Column]:
    return col("coordinates.lat"), col("coordinates.lon")


def _distance_km() -> Column:
    return geo.distance_km(*_position(), col("lat"), col("lon"))


def _newest_first() -> list[Column]:
    return [desc("created_at"), desc("id")]


def _max_results() -> Column:
    return expr("greatest(max_pages, 0L) * greatest(page_size, 0L)")


def _page_no(page_size: Column) -> Column:
    return ceil(try_divide("result_rank", page_size)).cast("int")
