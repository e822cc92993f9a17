"""Parse recorded JSON responses from the search API."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, try_parse_json, when
from pyspark.sql.types import ArrayType, BooleanType

from moodmill.functions.evaluation_order import once
from moodmill.schemas import TEXT, record

# Read IDs as strings to avoid losing precision on arbitrarily large JSON numbers.
STATUS_SCHEMA = record(
    id=TEXT,
    created_at=TEXT,
    text=TEXT,
    source=TEXT,
    user=record(id=TEXT, name=TEXT, screen_name=TEXT, location=TEXT),
)
PAGE_SCHEMA = record(statuses=ArrayType(STATUS_SCHEMA))

# The field name is random so that a response body cannot forge it.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_ENVELOPE_SCHEMA = record(
    **{
        _SENTINEL_FIELD: ArrayType(
            record(*PAGE_SCHEMA, **{_SENTINEL_FIELD: BooleanType()})
        )
    },
    misfit=TEXT,
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_HTTP_OK = 200


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Parse each response `body` into `statuses` and add a failure `reason` for unusable fetches.

    The reason is "no_answer", "http_error", "unreadable_body" or "no_statuses", or null on
    success. A field with an unexpected type becomes null without affecting other fields.
    """
    # The parser stops after the first JSON value, so wrap the body in an array followed by a
    # sentinel. The body is a single complete value only if the sentinel is the second element.
    prefix = f'{{"{_SENTINEL_FIELD}":['
    suffix = f',{{"{_SENTINEL_FIELD}":true}}]}}'
    envelope = concat(lit(prefix), col("body"), lit(suffix))
    is_http_ok = col("http_status") == _HTTP_OK
    parsed_df = fetches.withColumn(
        "answer",
        once(
            when(
                is_http_ok, from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
            )
        ),
    )
    is_valid_json = col("answer.misfit").isNull() | try_parse_json(envelope).isNotNull()
    page, sentinel = (get(col("answer")[_SENTINEL_FIELD], index) for index in (0, 1))
    statuses = page["statuses"]
    reason = (
        when(col("http_status").isNull(), "no_answer")
        .when(~is_http_ok, "http_error")
        .when(sentinel[_SENTINEL_FIELD].isNull() | ~is_valid_json, "unreadable_body")
        .when(statuses.isNull(), "no_statuses")
    )
    return parsed_df.select(
        *fetches.columns, reason.alias("reason"), statuses.alias("statuses")
    )
