"""Online logistic regression on hashed words, updated without revisiting earlier batches.

Earlier batches are summarised as a Gaussian prior on each weight. Each batch moves the weights to
the posterior mode and adds its loss curvature to the precision (Chapelle and Li, "An Empirical
Evaluation of Thompson Sampling", 2011). The update uses only sums over the whole batch, so the
result does not depend on partitioning.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    col,
    inline,
    lit,
    when,
)

from moodmill.functions.labels import NEGATIVE, POSITIVE
from moodmill.functions.scores import log_loss, sigmoid, vector_indices, vector_values
from moodmill.models import quasi_newton
from moodmill.operators.buckets import NUM_BUCKETS, TOTALS_BUCKET
from moodmill.operators.terms import cleaned_words
from moodmill.schemas import DOUBLE, INT, record
from moodmill.sources.tables import (
    read_parquet,
    create_table_from_columns,
    write_parquet,
)

_STATE_SCHEMA = record(bucket=INT, weight=DOUBLE, evidence=DOUBLE)

_PRIOR_PRECISION = 0.5
_PASSES = 6


class _LossStats(NamedTuple):
    """The log loss of a batch, with its gradient and Hessian diagonal."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class OnlineModel:
    """Per-bucket weights and evidence; the last entry of each array is for the intercept.

    `evidence` is the accumulated loss curvature. Weights with more evidence get smaller updates, so
    new words are learned quickly, known words stay stable, and there is no learning rate to tune.
    """

    weights: np.ndarray
    evidence: np.ndarray

    @classmethod
    def untrained(cls) -> "OnlineModel":
        """Create a zero-initialised model that predicts a probability of 0.5 for every text."""
        return cls(np.zeros(NUM_BUCKETS + 1), np.zeros(NUM_BUCKETS + 1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OnlineModel":
        """Load a model written by `save`."""
        return cls(*_to_dense_arrays(read_parquet(spark, path, _STATE_SCHEMA)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per bucket seen so far, with the intercept as bucket -1."""
        seen = np.flatnonzero(self.evidence)
        buckets = np.where(seen == NUM_BUCKETS, TOTALS_BUCKET, seen).astype(np.int32)
        state = create_table_from_columns(
            spark, _STATE_SCHEMA, [buckets, self.weights[seen], self.evidence[seen]]
        )
        write_parquet(state, path)

    def score(self, posts: DataFrame) -> DataFrame:
        """Score `cleaned_tweets`, adding `raw_score`, `probability` and `predicted_sentiment`."""
        transformed = _with_score(_with_features(posts), self.weights)
        scored = transformed.select(*posts.columns, "raw_score")
        sentiment = when(col("raw_score") > 0, POSITIVE).otherwise(NEGATIVE)
        return scored.withColumns(
            {"probability": sigmoid(col("raw_score")), "predicted_sentiment": sentiment}
        )

    def learn(self, labelled: DataFrame) -> "OnlineModel":
        """Return a model updated with a batch of `cleaned_tweets` and `cleaned_sentiment`.

        Runs a fixed number of aggregation passes over the batch, each producing one row per bucket.
        """
        is_positive = (col("cleaned_sentiment") == POSITIVE).alias("positive")
        examples = _with_features(labelled).select("features", is_positive).persist()
        try:
            return self._updated(examples)
        finally:
            examples.unpersist()

    def _updated(self, examples: DataFrame) -> "OnlineModel":
        """Take damped quasi-Newton steps, preconditioned so each weight has unit curvature."""
        precision = _PRIOR_PRECISION + self.evidence
        stats = _compute_loss_stats(examples, self.weights)
        scale = 1 / np.sqrt(precision + stats.curvature)
        delta = np.zeros_like(scale)
        loss = stats.loss
        basis = np.array([scale * stats.gradient])
        step_size = quasi_newton.FIRST_LENGTH
        for _ in range(_PASSES - 1 if stats.gradient.any() else 0):
            step = step_size * quasi_newton.direction(basis @ basis.T) @ basis
            trial_delta = delta + scale * step
            trial_stats = _compute_loss_stats(examples, self.weights + trial_delta)
            trial_loss = trial_stats.loss + precision @ trial_delta**2 / 2
            if quasi_newton.is_enough(trial_loss - loss, basis[0] @ step):
                gradient = scale * (trial_stats.gradient + precision * trial_delta)
                basis = np.array([gradient, step, gradient - basis[0], *basis[1:]])
                delta = trial_delta
                loss = trial_loss
                stats = trial_stats
                step_size = 1.0
            else:
                step_size /= 2
        return OnlineModel(self.weights + delta, self.evidence + stats.curvature)


def _with_features(posts: DataFrame) -> DataFrame:
    """Add L2-normalised binary hashed features. Unlike IDF, these need no corpus statistics."""
    stages = [
        HashingTF(
            inputCol="words", outputCol="held", numFeatures=NUM_BUCKETS, binary=True
        ),
        Normalizer(inputCol="held", outputCol="features"),
    ]
    return PipelineModel(stages).transform(posts.withColumn("words", cleaned_words()))


def _with_score(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    coefficients = Vectors.dense(weights[:NUM_BUCKETS])
    intercept = float(weights[NUM_BUCKETS])
    scaler = ElementwiseProduct(
        inputCol="features", outputCol="effects", scalingVec=coefficients
    )
    contributions = vector_values(col("effects"))
    log_odds = aggregate(contributions, lit(intercept), lambda acc, x: acc + x)
    return scaler.transform(examples).withColumn("raw_score", log_odds)


def _compute_loss_stats(examples: DataFrame, weights: np.ndarray) -> _LossStats:
    features = col("features")
    probability = col("chance")
    value = col("value")
    scored = _with_score(examples, weights).select(
        array_append(vector_indices(features), TOTALS_BUCKET).alias("bucket"),
        array_append(vector_values(features), 1.0).alias("value"),
        sigmoid(col("raw_score")).alias("chance"),
        col("positive").cast("double").alias("label"),
        log_loss(col("raw_score"), col("positive")).alias("loss"),
    )
    entries = scored.select(
        inline(arrays_zip("bucket", "value")), "chance", "label", "loss"
    )
    totals = entries.groupBy("bucket").agg(
        F.sum("loss"),
        F.sum((probability - col("label")) * value),
        F.sum(probability * (1 - probability) * value * value),
    )
    losses, gradient, curvature = _to_dense_arrays(totals)
    return _LossStats(losses[TOTALS_BUCKET], gradient, curvature)


def _to_dense_arrays(df: DataFrame) -> np.ndarray:
    """Collect each value column into a dense array indexed by `bucket`, which must be unique."""
    table = df.toArrow()
    arrays = np.zeros((table.num_columns - 1, NUM_BUCKETS + 1))
    arrays[:, table["bucket"].to_numpy()] = table.drop_columns("bucket").columns
    return arrays
