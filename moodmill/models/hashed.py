"""The main sentiment model: hashed TF-IDF features and unregularised logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IDFModel, StringIndexer, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, size

from moodmill.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from moodmill.functions.scores import MIN_DOC_FREQ, sigmoid, vector_values
from moodmill.models.logistic import fit_logistic, materialize_examples
from moodmill.operators.buckets import (
    NUM_BUCKETS,
    TOTALS_BUCKET,
    collect_words_per_bucket,
)
from moodmill.operators.terms import cleaned_words
from moodmill.schemas import DOUBLE, INT, record
from moodmill.sources.scratch import materialize
from moodmill.sources.tables import create_table_from_columns

PROBABILITY_COLUMNS = {
    NEGATIVE: "p_negative",
    POSITIVE: "p_positive",
    NEUTRAL: "p_neutral",
}

_WEIGHTS_SCHEMA = record(bucket=INT, idf=DOUBLE, coefficient=DOUBLE)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters: hash bucket count, minimum document frequency and iteration limit."""

    buckets: int = NUM_BUCKETS
    min_doc_freq: int = MIN_DOC_FREQ
    max_iterations: int = 100


class SentimentModel:
    """IDF weights, label index and classifier, bundled as one Spark `PipelineModel`.

    Model size depends on the number of buckets, not the amount of training data. Scoring is a
    projection: it needs no labels or shuffle, and works on streaming DataFrames.

    A newly fitted model has a `loss_history`: the mean training log loss at the start and after
    each iteration.
    """

    def __init__(self, pipeline: PipelineModel, loss_history: Sequence[float] = ()):
        self.loss_history = loss_history
        self._pipeline = pipeline
        _, self._hasher, self._idf, self._labels, self._classifier = pipeline.stages

    @classmethod
    def fit(
        cls, train: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "SentimentModel":
        """Fit on `cleaned_tweets` and `cleaned_sentiment`, which needs at least two classes."""
        tokenizer = Tokenizer(inputCol="cleaned_tweets", outputCol="words")
        hasher = HashingTF(
            inputCol="words", outputCol="term_counts", numFeatures=settings.buckets
        )
        regression = LogisticRegression(
            maxIter=settings.max_iterations,
            rawPredictionCol="class_scores",
            probabilityCol="class_chances",
        )
        counts = _with_term_counts(train, hasher).select(
            "term_counts", "cleaned_sentiment"
        )
        counts.persist()
        try:
            indexer = StringIndexer(
                inputCol="cleaned_sentiment", outputCol="label"
            ).fit(counts)
            if len(indexer.labels) < 2:
                raise ValueError(
                    f"training needs two or more sentiments, found {indexer.labels}"
                )
            idf = _fit_idf(counts, settings.min_doc_freq)
            with materialize_examples(
                indexer.transform(idf.transform(counts))
            ) as examples:
                counts.unpersist()
                [fit_result] = fit_logistic(examples, idf.numDocs, [regression])
        finally:
            counts.unpersist()
        stages = [tokenizer, hasher, idf, indexer, fit_result.classifier]
        return cls(PipelineModel(stages), fit_result.losses)

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the full pipeline, overwriting any existing model at `path`."""
        self._pipeline.write().overwrite().save(path)

    @cached_property
    def sentiments(self) -> list[int]:
        """The sentiment for each label index, in descending order of training frequency."""
        return [int(label) for label in self._labels.labels]

    @property
    def train_rows(self) -> int:
        """The number of training rows."""
        return self._idf.numDocs

    def sentiment_of(self, prediction: Column) -> Column:
        """Map a predicted label index to its sentiment."""
        return lit(self.sentiments)[prediction.cast("int")]

    def score(self, posts: DataFrame) -> DataFrame:
        """Score `cleaned_tweets`, adding `prediction` (the label index) and `predicted_sentiment`.

        A negative/positive model also adds `raw_score`, the log odds of the positive class, and its
        `probability`. Other models add one probability per class (see `PROBABILITY_COLUMNS`). Null
        or empty text is scored from the intercept alone.
        """
        classified = self._classify(_with_term_counts(posts, self._hasher), self._idf)
        predicted = self.sentiment_of(col("prediction")).alias("predicted_sentiment")
        return classified.select(
            *posts.columns, "prediction", predicted, *self._confidence()
        )

    def score_with_refitted_idf(self, posts: DataFrame) -> DataFrame:
        """Add `predicted_sentiment` and a second prediction using IDF weights refitted on `posts`.

        The classifier was not trained with those weights, and `refitted_sentiment` depends on the
        other posts in the batch. `active_buckets` counts the non-zero features after refitting.
        """
        counts = materialize(_with_term_counts(posts, self._hasher))
        batch_idf = (
            self._idf
            if counts.isEmpty()
            else _fit_idf(counts, self._idf.getMinDocFreq())
        )
        sentiment = self.sentiment_of(col("prediction"))
        baseline = self._classify(counts, self._idf).select(
            *counts.columns, sentiment.alias("predicted_sentiment")
        )
        num_active = size(array_remove(vector_values(col("features")), 0.0))
        return self._classify(baseline, batch_idf).select(
            *posts.columns,
            num_active.alias("active_buckets"),
            "predicted_sentiment",
            sentiment.alias("refitted_sentiment"),
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return `bucket`, `idf` and `coefficient` for each bucket with a positive IDF.

        Bucket -1 holds the intercept. A coefficient above 0 favours the positive sentiment.
        """
        if len(self.sentiments) != 2:
            raise ValueError(
                "only a model of two sentiments has one coefficient per bucket"
            )
        sign = 1.0 if self.sentiments[1] == POSITIVE else -1.0
        idf = self._idf.idf.toArray()
        buckets = np.flatnonzero(idf > 0)
        coefficients = self._classifier.coefficients.toArray()[buckets]
        columns = (
            [TOTALS_BUCKET, *buckets.tolist()],
            [None, *idf[buckets].tolist()],
            sign * np.append(self._classifier.intercept, coefficients),
        )
        return create_table_from_columns(spark, _WEIGHTS_SCHEMA, columns)

    def readable_weights(self, train: DataFrame) -> DataFrame:
        """Return `weights` with the training `words` that hash to each bucket."""
        bucket_words = collect_words_per_bucket(train, self._hasher.getNumFeatures())
        joined = self.weights(train.sparkSession).join(bucket_words, "bucket", "left")
        words = coalesce("words", array().cast("array<string>"))
        return joined.select("bucket", words.alias("words"), "idf", "coefficient")

    def _classify(self, counts: DataFrame, idf: IDFModel) -> DataFrame:
        return self._classifier.transform(idf.transform(counts))

    def _confidence(self) -> list[Column]:
        if sorted(self.sentiments) == [NEGATIVE, POSITIVE]:
            log_odds = vector_values(col("class_scores"))[
                self.sentiments.index(POSITIVE)
            ]
            return [log_odds.alias("raw_score"), sigmoid(log_odds).alias("probability")]
        probabilities = vector_values(col("class_chances"))
        return [
            probabilities[index].alias(
                PROBABILITY_COLUMNS.get(sentiment, f"p_{sentiment}")
            )
            for index, sentiment in enumerate(self.sentiments)
        ]


def _with_term_counts(df: DataFrame, hasher: HashingTF) -> DataFrame:
    """Add the `term_counts` vector column.

    On cleaned text, a native split matches the pipeline's tokenizer, runs faster and handles nulls.
    """
    return hasher.transform(df.withColumn("words", cleaned_words())).drop("words")


def _fit_idf(counts: DataFrame, min_doc_freq: int) -> IDFModel:
    return IDF(
        inputCol="term_counts", outputCol="features", minDocFreq=min_doc_freq
    ).fit(counts)
