"""Explicit schemas for the datasets that the jobs read and write.

IDs and timestamps of captured posts are stored as strings, so that IDs are not rounded and
timestamps are not reformatted between pipeline stages.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()


def record(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by `columns` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


RAW_POSTS = record(
    id=TEXT,
    created_at=TEXT,
    tweet=TEXT,
    source=TEXT,
    user_id=TEXT,
    user_name=TEXT,
    user_screen_name=TEXT,
    user_location=TEXT,
)
CLEAN_POSTS = record(*RAW_POSTS, cleaned_tweets=TEXT)

RAW_TRAINING = record(
    sentiment=INT, id=TEXT, created_at=TEXT, type=TEXT, username=TEXT, tweet=TEXT
)
CLEAN_TRAINING = record(*RAW_TRAINING, cleaned_tweets=TEXT, cleaned_sentiment=INT)

PREDICTIONS = record(
    id=TEXT,
    created_at=TEXT,
    user_id=TEXT,
    user_name=TEXT,
    user_screen_name=TEXT,
    user_location=TEXT,
    cleaned_tweets=TEXT,
    tweet=TEXT,
    prediction=DOUBLE,
)
FULL_PREDICTIONS = record(
    *CLEAN_POSTS, raw_score=DOUBLE, probability=DOUBLE, prediction=DOUBLE
)

API_STATUSES = record(
    id=LONG,
    created_at=UTC_TIME,
    text=TEXT,
    source=TEXT,
    lang=TEXT,
    author=record(id=LONG, name=TEXT, screen_name=TEXT, location=TEXT),
    coordinates=record(lat=DOUBLE, lon=DOUBLE),
    hashtags=ArrayType(TEXT),
    received_at=UTC_TIME,
)

SAVED_SEARCHES = record(
    search_id=LONG,
    keyword=TEXT,
    lang=TEXT,
    since_date=DATE,
    until_date=DATE,
    lat=DOUBLE,
    lon=DOUBLE,
    radius_km=DOUBLE,
    page_size=INT,
    max_pages=INT,
)

SEARCH_PAGES = record(
    fetch_id=LONG,
    run_id=LONG,
    search_id=LONG,
    page_no=INT,
    fetched_at=UTC_TIME,
    http_status=INT,
    body=TEXT,
)

CAPTURE_FILES = record(file_id=LONG, file_path=TEXT, landed_at=UTC_TIME, content=TEXT)
TRAINING_LINES = record(line_id=LONG, file_name=TEXT, line=TEXT)
WEB_PAGES = record(page_id=LONG, url=TEXT, html=TEXT)
BROKEN_PAGES = record(page_id=LONG, html=TEXT)

TABLES = {
    "raw_posts": RAW_POSTS,
    "raw_training": RAW_TRAINING,
    "api_statuses": API_STATUSES,
    "saved_searches": SAVED_SEARCHES,
    "search_pages": SEARCH_PAGES,
    "capture_files": CAPTURE_FILES,
    "training_lines": TRAINING_LINES,
    "pages": WEB_PAGES,
    "broken_pages": BROKEN_PAGES,
}
