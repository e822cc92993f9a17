"""Model release: promote a candidate only if it beats the live model on the validation set."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from moodmill.functions.labels import NEGATIVE, POSITIVE
from moodmill.models.hashed import SentimentModel
from moodmill.models.penalized import PenalizedModel
from moodmill.sources.versions import VersionStore

Model = SentimentModel | PenalizedModel


class ReleaseDecision(NamedTuple):
    """A candidate's validation results, whether it was promoted, and the resulting live version."""

    version: int
    fit_rows: int
    validation_rows: int
    validation_correct: int
    promoted: bool
    live_version: int


class ModelRegistry:
    """Versioned store of every candidate model and its release decision.

    A decision is committed only after its candidate is saved, and the latest decision determines
    the live version. A rejected or partially saved candidate therefore never changes the live model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def offer(
        self, candidate: Model, fit_rows: int, validation_df: DataFrame
    ) -> ReleaseDecision:
        """Register the next version and promote it if it is more accurate on the usable rows.

        The live model is evaluated on the same validation rows and stays live on a tie.
        """
        version = self._versions.latest() + 1
        live_version = self.live_version()
        candidate.save(self._model_folder(version))
        row_count, correct_count = count_correct_predictions(candidate, validation_df)
        promoted = (
            live_version is None
            or correct_count
            > count_correct_predictions(self.load(live_version), validation_df)[1]
        )
        live_version = version if promoted else live_version
        decision = ReleaseDecision(
            version, fit_rows, row_count, correct_count, promoted, live_version
        )
        metadata = {
            "penalized": isinstance(candidate, PenalizedModel),
            "decision": decision._asdict(),
        }
        self._versions.commit(version, metadata)
        return decision

    def decisions(self) -> list[ReleaseDecision]:
        """Return all release decisions, oldest first."""
        return [
            self._decision(version + 1) for version in range(self._versions.latest())
        ]

    def live_version(self) -> int | None:
        """Return the most recently promoted version, or None if the registry is empty."""
        latest_version = self._versions.latest()
        return self._decision(latest_version).live_version if latest_version else None

    def load(self, version: int) -> Model:
        """Load the model saved under `version`."""
        if self._versions.note(version)["penalized"]:
            return PenalizedModel.load(self._spark, self._model_folder(version))
        return SentimentModel.load(self._model_folder(version))

    def score(self, posts: DataFrame) -> DataFrame:
        """Add `probability`, `predicted_sentiment` and `model_version` from the live model."""
        live_version = self.live_version()
        if live_version is None:
            raise LookupError("no model has been released yet")
        return _with_predictions(self.load(live_version), posts).withColumn(
            "model_version", lit(live_version)
        )

    def _decision(self, version: int) -> ReleaseDecision:
        return ReleaseDecision(**self._versions.note(version)["decision"])

    def _model_folder(self, version: int) -> str:
        return f"{self._versions.path(version)}/model"


def count_correct_predictions(model: Model, labelled_df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the number of predictions that match `cleaned_sentiment`."""
    is_correct = col("predicted_sentiment") == col("cleaned_sentiment")
    return (
        _with_predictions(model, labelled_df)
        .agg(count("*"), count_if(is_correct))
        .first()
    )


def _with_predictions(model: Model, posts: DataFrame) -> DataFrame:
    sentiment = when(col("probability") > 0.5, POSITIVE).otherwise(NEGATIVE)
    scored_df = model.score(posts).select(*posts.columns, "probability")
    return scored_df.withColumn("predicted_sentiment", sentiment)
