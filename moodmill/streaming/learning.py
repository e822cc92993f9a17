"""Online training of a classifier on the stream of labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from moodmill import limits
from moodmill.concurrency import run_concurrently
from moodmill.functions.labels import POSITIVE
from moodmill.functions.scores import log_loss
from moodmill.models.online import OnlineModel
from moodmill.operators.cleaning import clean_labelled_posts
from moodmill.operators.sampling import filter_usable_rows
from moodmill.schemas import DOUBLE, LONG, record
from moodmill.sources.merge_table import MergeTable
from moodmill.sources.scratch import stored_briefly
from moodmill.sources.versions import VersionStore
from moodmill.streaming.job import StreamJob

_BATCH_METRICS_SCHEMA = record(
    tested_version=LONG,
    published_version=LONG,
    batch_rows=LONG,
    positives=LONG,
    accuracy=DOUBLE,
    log_loss=DOUBLE,
)


class OnlineTrainingStream(StreamJob):
    """Evaluates the current model on each batch, trains on the batch, and publishes a new version.

    Each row is scored before the model is trained on it, so the metrics are true holdout metrics.
    Batch n always updates version n to n + 1, so a restart never trains on a row twice. Version 0 is
    the untrained model. A run retains its last `limits.GRACE_VERSIONS` previous models.
    """

    def __init__(self, spark: SparkSession, base: str):
        super().__init__(spark, base)
        self._models = VersionStore(spark, f"{base}/models")
        self._tests = MergeTable(
            spark, f"{base}/tests", _BATCH_METRICS_SCHEMA, lambda df: df.coalesce(1)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        usable_df = filter_usable_rows(clean_labelled_posts(stream_df))
        examples_df = usable_df.select("id", "cleaned_tweets", "cleaned_sentiment")
        return examples_df.writeStream.foreachBatch(self._take)

    def read(self) -> DataFrame:
        """Return the evaluated version, its metrics and the published version for each batch."""
        return self._tests.read()

    def published(self, version: int | None = None) -> OnlineModel:
        """Load a published model, defaulting to the latest version."""
        version = self._models.latest() if version is None else version
        if version == 0:
            return OnlineModel.untrained()
        return OnlineModel.load(self.spark, self._models.path(version))

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._models.latest() > batch_id:
            return
        model = self.published(batch_id)
        next_model_dir = self._models.begin(batch_id + 1)
        with stored_briefly(batch_df) as materialized_df:
            tasks = [
                lambda: self._test(model, materialized_df, batch_id),
                lambda: model.learn(materialized_df).save(self.spark, next_model_dir),
            ]
            run_concurrently(self.spark, tasks)
        self._models.commit(batch_id + 1)
        self._models.retire(
            lambda version: version <= batch_id - limits.GRACE_VERSIONS.of(self.spark)
        )

    def _test(self, model: OnlineModel, batch_df: DataFrame, batch_id: int) -> None:
        is_positive = col("cleaned_sentiment") == POSITIVE
        is_correct = col("predicted_sentiment") == col("cleaned_sentiment")
        metrics_df = model.score(batch_df).agg(
            lit(batch_id).cast(LONG).alias("tested_version"),
            lit(batch_id + 1).cast(LONG).alias("published_version"),
            count("*").alias("batch_rows"),
            count_if(is_positive).alias("positives"),
            avg(is_correct.cast("int")).alias("accuracy"),
            avg(log_loss(col("raw_score"), is_positive)).alias("log_loss"),
        )
        self._tests.merge_once(metrics_df, batch_id)
