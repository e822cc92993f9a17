"""Parse and validate RFC 4180 records stored in string columns.

Spark's CSV parser silently repairs malformed input. These readers pass it only well-formed
records, so that a corrupt record is rejected instead of being misread as a different post.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_csv,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from moodmill import schemas
from moodmill.functions.evaluation_order import once
from moodmill.functions.values import is_full_match, parse_integer
from moodmill.sources.csv_folders import CSV_OPTIONS

OK = "ok"
BAD_QUOTE = "bad_quote"
FIELD_COUNT = "field_count"

_OPEN_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'

# `from_csv` treats this character as the end of the record, so it is replaced during parsing
# with a random placeholder that will not collide with the input.
_NONCHARACTER = "\uffff"
_STAND_IN = f"<{uuid.uuid4()}>"

# When splitting a file into records, only a quote at the start of a field can enclose line
# breaks. A stray quote elsewhere therefore invalidates only its own record.
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\A\ufeff)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n)?"


def parse_capture_records(files: DataFrame) -> DataFrame:
    """Parse the `content` of capture files (CSV with headers) into one row per record.

    Returns the other input columns, the `record` text, its `verdict` ("ok", "bad_quote" or
    "field_count") and, for valid records, the eight post fields. Skips a leading byte order mark,
    empty lines and header rows anywhere in the file.
    """
    field_names = schemas.RAW_POSTS.names
    record = col("record")
    is_header = is_full_match(
        record, ",".join(f'(?:{name}|"{name}")' for name in field_names)
    )
    return _with_fields(
        split_records(files).filter(~is_header),
        record,
        field_names,
        unquoted=r'[^",]*+',
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode file `content` into one row per non-empty `record`, which may span lines."""
    other_columns = [name for name in files.columns if name != "content"]
    record = explode(regexp_extract_all("content", lit(_RECORD_PATTERN), 1))
    return files.select(*other_columns, record.alias("record")).filter(
        col("record") != ""
    )


def parse_valid_capture_records(files: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_capture_records`, without `record` and `verdict`."""
    return (
        parse_capture_records(files)
        .filter(col("verdict") == OK)
        .drop("record", "verdict")
    )


def parse_training_records(lines: DataFrame) -> DataFrame:
    """Parse each `line` as one labelled post, matching fields by position.

    Adds the `verdict` ("blank", "malformed", "bad_label" or "ok") and the six typed fields, which
    are null unless the line is valid.
    """
    field_names = schemas.RAW_TRAINING.names
    parsed_df = _with_fields(lines, col("line"), field_names, unquoted=r'[^",\r\n]*+')
    parsed_df = parsed_df.withColumn("label", parse_integer(col("sentiment"), "int"))
    verdict = (
        when(coalesce("line", lit("")) == "", "blank")
        .when(col("verdict") != OK, "malformed")
        .when(col("sentiment").isNotNull() & col("label").isNull(), "bad_label")
        .otherwise(OK)
    )
    validated_df = parsed_df.withColumns(
        {"verdict": verdict, "sentiment": col("label")}
    )
    is_valid = col("verdict") == OK
    fields = [when(is_valid, col(name)).alias(name) for name in field_names]
    return validated_df.select(*lines.columns, "verdict", *fields)


def _with_fields(
    df: DataFrame, record: Column, field_names: list[str], unquoted: str
) -> DataFrame:
    """Add a CSV syntax `verdict` and the parsed fields of valid records; empty fields are null."""
    field_pattern = rf'(?:{_OPEN_QUOTED_PATTERN}"|{unquoted})'
    verdict = (
        when(is_full_match(record, ",".join([field_pattern] * len(field_names))), OK)
        .when(
            is_full_match(record, f"{field_pattern}(?:,{field_pattern})*+"), FIELD_COUNT
        )
        .otherwise(BAD_QUOTE)
    )
    schema = ", ".join(f"{name} STRING" for name in field_names)
    escaped_record = replace(record, lit(_NONCHARACTER), lit(_STAND_IN))
    fields = when(col("verdict") == OK, from_csv(escaped_record, schema, CSV_OPTIONS))
    parsed_df = df.withColumn("verdict", once(verdict)).withColumn(
        "fields", once(fields)
    )
    unescaped_fields = (
        replace(f"fields.{name}", lit(_STAND_IN), lit(_NONCHARACTER)).alias(name)
        for name in field_names
    )
    return parsed_df.select(*df.columns, "verdict", *unescaped_fields)
