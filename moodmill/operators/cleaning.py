"""Text cleaning and cleaning audits for raw and labelled posts, shared by all jobs."""

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from moodmill import schemas
from moodmill.functions import text
from moodmill.functions.evaluation_order import once
from moodmill.functions.labels import recode_sentiment
from moodmill.functions.markup import html_to_text, lenient_html_to_text
from moodmill.operators.rows import drop_incomplete, fill_missing_keys
from moodmill.operators.term_weights import term_counts

# Intermediate text after markup removal and after each of the `CLEANING_STEPS`.
TRACE_COLUMNS = (
    "plain_text",
    "without_links",
    "without_www",
    "lower_case",
    "negations_expanded",
    "cleaned_tweets",
)


def with_cleaned_text(
    rows: DataFrame,
    source: str = "tweet",
    target: str = "cleaned_tweets",
    markup: text.Step = html_to_text,
) -> DataFrame:
    """Normalise `source` into `target`: single-spaced, lower-case words of two or more letters.

    Removes HTML, handles, links and "www" words, and expands negations. Nulls are preserved, and
    text with no words becomes an empty string. Pass `lenient_html_to_text` as `markup` to parse
    malformed HTML and rare entities as a browser does.
    """
    return apply_text_steps(rows, source, target, (markup, *text.CLEANING_STEPS, once))


def apply_text_steps(
    rows: DataFrame, source: str, target: str, steps: Sequence[text.Step]
) -> DataFrame:
    """Apply `steps` in order to the `source` column, storing the result in `target`.

    Each step references its input several times, so each gets its own projection; nesting them
    would make the expression tree grow exponentially.
    """
    sc = rows.sparkSession.sparkContext
    for step in steps:
        rows = rows.withColumn(target, _get_cached_step_expr(step, source, sc))
        source = target
    return rows


@lru_cache(maxsize=64)
def _get_cached_step_expr(step: text.Step, column: str, sc: SparkContext) -> Column:
    """Build a step's expression once per SparkContext, as it takes hundreds of JVM calls."""
    return step(col(column))


def clean_posts(
    posts: DataFrame,
    required: Sequence[str] | None = None,
    markup: text.Step = html_to_text,
) -> DataFrame:
    """Drop incomplete posts and add `cleaned_tweets`. By default all eight fields are required."""
    complete = drop_incomplete(posts, required or schemas.RAW_POSTS.names)
    return with_cleaned_text(complete, markup=markup)


def drop_empty_text(cleaned: DataFrame) -> DataFrame:
    """Drop rows whose cleaned text is null or empty, as they have no words to score."""
    return cleaned.filter(col("cleaned_tweets") != "")


def clean_labelled_posts(
    labelled: DataFrame, markup: text.Step = html_to_text
) -> DataFrame:
    """Add `cleaned_tweets` and `cleaned_sentiment` to labelled posts, keeping all rows."""
    cleaned = with_cleaned_text(labelled, markup=markup)
    return cleaned.withColumn("cleaned_sentiment", recode_sentiment(col("sentiment")))


def with_cleaning_trace(rows: DataFrame, source: str = "tweet") -> DataFrame:
    """Add the `TRACE_COLUMNS`, which show which cleaning step added or removed a word."""
    for name, step in zip(
        TRACE_COLUMNS, (html_to_text, *text.CLEANING_STEPS), strict=True
    ):
        rows = apply_text_steps(rows, source, name, [step])
        source = name
    return rows


def find_markup_mismatches(rows: DataFrame, source: str = "tweet") -> DataFrame:
    """Return rows where `cleaned_tweets` and `leniently_cleaned` differ, including both columns."""
    # Both markup parsers leave text unchanged unless it contains one of these characters.
    candidates = rows.filter(col(source).rlike(r"[<&\x00]"))
    cleaned = with_cleaned_text(candidates, source)
    compared = with_cleaned_text(
        cleaned, source, "leniently_cleaned", markup=lenient_html_to_text
    )
    return compared.filter(col("cleaned_tweets") != col("leniently_cleaned"))


def audit_cleaning(rows: DataFrame, source: str = "tweet") -> DataFrame:
    """Count the texts changed and emptied by each step, and the characters before and after.

    Step 0 is markup removal. All steps are measured in a single pass.
    """
    trace = with_cleaning_trace(rows.select(col(source).alias("raw")).dropna(), "raw")
    step_nos = range(len(TRACE_COLUMNS))
    col_pairs = enumerate(pairwise(["raw", *TRACE_COLUMNS]))
    stack_args = ", ".join(
        f"{step_no}, {before}, {after}" for step_no, (before, after) in col_pairs
    )
    per_step = trace.selectExpr(
        f"stack({len(step_nos)}, {stack_args}) AS (step_no, before, after)"
    )
    report = per_step.groupBy("step_no").agg(
        expr("count(*) AS texts"),
        expr("count_if(before != after) AS changed"),
        expr("count_if(before != '' AND after = '') AS emptied"),
        expr("sum(length(before)) AS chars_before"),
        expr("sum(length(after)) AS chars_after"),
    )
    return fill_missing_keys(report, "step_no", step_nos, zeros=report.columns[1:])


def count_contractions(rows: DataFrame, source: str = "tweet") -> DataFrame:
    """Count the negative contractions that reach the negation step and flag those it expands."""
    prior_steps = text.CLEANING_STEPS[
        : text.CLEANING_STEPS.index(text.expand_negations)
    ]
    # A contraction requires an apostrophe or an HTML entity that could decode to one.
    raw = col(source)
    candidates = rows.filter(raw.contains("'") | raw.contains("’") | raw.contains("&"))
    prepared = apply_text_steps(
        candidates, source, "prepared", (html_to_text, *prior_steps)
    )
    contraction_counts = term_counts(
        prepared, text.negative_contractions(col("prepared"))
    )
    return (
        contraction_counts.groupBy(col("term").alias("contraction"))
        .agg(F.sum("term_count").alias("occurrences"), count("*").alias("posts"))
        .withColumn("expanded", col("contraction").isin(text.EXPANDED_CONTRACTIONS))
    )
