"""Spark logistic regression, with storage and partitioning tuned for many passes over the data."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import groupby
from math import ceil, log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from moodmill.concurrency import run_concurrently
from moodmill.sources.scratch import stored_briefly

# Each task returns a full gradient per pass. With fewer rows, that overhead outweighs the compute.
_MIN_ROWS_PER_TASK = 150_000
# About a gigabyte of cached vectors.
_MAX_ROWS_PER_TASK = 5_000_000
GRADIENTS_PER_MERGE = 64


class FitResult(NamedTuple):
    """A fitted classifier and its objective value at the start and after each iteration."""

    classifier: LogisticRegressionModel
    losses: list[float]


def materialize_examples(examples: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize `features` and `label` in shared storage for the duration of a fit.

    After an executor is lost, Spark rereads the vectors instead of cleaning the text again.
    Truncating the lineage also avoids sending the upstream plan to executors on every pass.
    """
    return stored_briefly(examples.select("features", "label"))


def fit_logistic(
    examples: DataFrame, num_rows: int, estimators: Sequence[LogisticRegression]
) -> list[FitResult]:
    """Fit each estimator on the same `num_rows` examples from `materialize_examples`."""
    num_partitions = choose_num_partitions(
        num_rows, examples.sparkSession.sparkContext.defaultParallelism
    )
    depth = max(2, ceil(log(num_partitions, GRADIENTS_PER_MERGE)))
    coalesced = examples.coalesce(num_partitions)
    fits = [
        partial(_fit, lr.setAggregationDepth(depth), coalesced) for lr in estimators
    ]
    return run_concurrently(examples.sparkSession, fits)


def choose_num_partitions(num_rows: int, num_cores: int) -> int:
    """Choose one partition per core, adjusted if partitions would be too small or too large."""
    parallelism = min(num_cores, ceil(num_rows / _MIN_ROWS_PER_TASK))
    return max(1, parallelism, ceil(num_rows / _MAX_ROWS_PER_TASK))


def _fit(estimator: LogisticRegression, examples: DataFrame) -> FitResult:
    classifier = estimator.fit(examples)
    # Drop consecutive duplicates: the optimiser repeats the same point after a failed line search.
    losses = [loss for loss, _ in groupby(classifier.summary.objectiveHistory)]
    # Clear the summary: it references the session, would be sent with every scoring task, and
    # cannot be serialised once the session has used an Observation.
    no_summary = getattr(examples.sparkSession._jvm, "scala.Option").empty()
    classifier._java_obj.setSummary(no_summary)
    return FitResult(classifier, losses)
