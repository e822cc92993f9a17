"""Data quality reports on which rows the jobs reject or drop, and why."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, posexplode, when

from moodmill import schemas
from moodmill.functions.evaluation_order import once
from moodmill.functions.values import VALUE_KINDS, parse_id, parse_time, value_kind
from moodmill.operators.cleaning import clean_labelled_posts, with_cleaned_text
from moodmill.operators.rows import filled_sql, is_complete, fill_missing_keys
from moodmill.operators.sampling import (
    TRAIN,
    BINARY_SENTIMENTS,
    SplitConfig,
    is_sampled,
)
from moodmill.sources.csv_records import (
    BAD_QUOTE,
    FIELD_COUNT,
    OK,
    parse_capture_records,
)


def with_validation_verdict(posts: DataFrame) -> DataFrame:
    """Add typed `post_id`, `posted_at` and `author_id` columns and a validation `verdict`.

    The verdict is the first failed check ("missing_value", "bad_id", "bad_time" or "bad_user_id"),
    or "ok" if all checks pass.
    """
    typed = posts.withColumns(
        {
            "post_id": parse_id(col("id")),
            "posted_at": parse_time(col("created_at")),
            "author_id": parse_id(col("user_id")),
        }
    )
    verdict = (
        when(~is_complete(schemas.RAW_POSTS), "missing_value")
        .when(col("post_id").isNull(), "bad_id")
        .when(col("posted_at").isNull(), "bad_time")
        .when(col("author_id").isNull(), "bad_user_id")
        .otherwise(OK)
    )
    return typed.withColumn("verdict", once(verdict))


def count_corrupt_records_per_file(files: DataFrame) -> DataFrame:
    """Count valid records and corrupt records by cause per capture file, including empty files."""
    verdicts = {
        "sound_records": OK,
        "wrong_field_counts": FIELD_COUNT,
        "bad_quotes": BAD_QUOTE,
    }
    records = parse_capture_records(files.select("file_id", "content"))
    counts = records.groupBy("file_id").agg(
        *(
            count_if(col("verdict") == verdict).alias(name)
            for name, verdict in verdicts.items()
        )
    )
    all_files = files.select("file_id", "file_path").join(counts, "file_id", "left")
    return all_files.fillna(0, list(verdicts))


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count each column's nulls, empty strings and rows missing only that column, in one pass."""
    presence_checks = {field.name: filled_sql(field) for field in df.schema}
    num_missing = " + ".join(
        f"int(NOT {condition})" for condition in presence_checks.values()
    )
    column_stats = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            count(*) AS total_rows,
            count_if(`{name}` IS NULL) AS null_values,
            count_if(`{name}` IS NOT NULL AND NOT {condition}) AS empty_values,
            count_if(_gaps = 1 AND NOT {condition}) AS sole_cause,
            count_if(_gaps = 0) AS complete_rows)"""
        for name, condition in presence_checks.items()
    )
    return df.selectExpr("*", f"{num_missing} AS _gaps").selectExpr(
        f"inline(array({column_stats}))"
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Count each string column's values by type and infer the narrowest type that fits them all."""
    values = df.unpivot([], df.columns, "column_name", "value")
    kinds = values.select("column_name", value_kind(col("value")).alias("kind"))
    counts = kinds.groupBy("column_name").agg(
        *(count_if(col("kind") == kind).alias(f"{kind}_values") for kind in VALUE_KINDS)
    )
    has_kind = {kind: col(f"{kind}_values") > 0 for kind in VALUE_KINDS}
    has_numbers = has_kind["int"] | has_kind["bigint"] | has_kind["double"]
    inferred_type = (
        when(has_kind["string"] | (has_kind["timestamp"] & has_numbers), "string")
        .when(has_kind["timestamp"], "timestamp")
        .when(has_kind["double"], "double")
        .when(has_kind["bigint"], "bigint")
        .when(has_kind["int"], "int")
        .otherwise("string")
    )
    report = fill_missing_keys(
        counts, "column_name", df.columns, zeros=counts.columns[1:]
    )
    return report.withColumn("inferred_type", inferred_type)


def build_post_funnel(posts: DataFrame) -> DataFrame:
    """Count the captured posts remaining after each filter stage before scoring."""
    stages = {
        "complete": is_complete(schemas.RAW_POSTS),
        "with_words": col("cleaned_tweets") != "",
    }
    return _build_funnel(with_cleaned_text(posts), stages)


def build_training_funnel(labelled: DataFrame) -> DataFrame:
    """Count the labelled posts remaining after each filter stage before training."""
    # Unsampled rows are dropped at the first stage, so skip cleaning their text.
    flagged = labelled.withColumn("sampled", is_sampled())
    sampled_text = when(col("sampled"), col("tweet"))
    cleaned = clean_labelled_posts(flagged.withColumn("tweet", sampled_text))
    stages = {
        "sampled": col("sampled"),
        "complete": is_complete(schemas.RAW_TRAINING),
        "with_words": col("cleaned_tweets") != "",
        "binary": col("cleaned_sentiment").isin(*BINARY_SENTIMENTS),
        "train": SplitConfig().split_of(col("id")) == TRAIN,
    }
    return _build_funnel(cleaned, stages)


def _build_funnel(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Count the rows remaining after each successive stage in one pass, starting with "read"."""
    stages_passed = lit(len(stages))
    for stage_index, condition in reversed(list(enumerate(stages.values()))):
        stages_passed = when(condition, stages_passed).otherwise(stage_index)
    stage_names = ["read", *stages]
    per_stage = df.select(stages_passed.alias("passed")).select(
        "passed", posexplode(lit(stage_names)).alias("stage_no", "stage")
    )
    counts = per_stage.groupBy("stage").agg(
        expr("count_if(passed >= stage_no) AS row_count"),
        expr("count_if(passed = stage_no - 1) AS dropped"),
    )
    return fill_missing_keys(
        counts, "stage", stage_names, zeros=["row_count", "dropped"]
    )
