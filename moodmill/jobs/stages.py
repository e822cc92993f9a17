"""The end-to-end pipeline under one base path: capture, clean, prepare, train and score."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.jobs import capture, scoring, training
from moodmill.models.hashed import SentimentModel
from moodmill.operators.cleaning import clean_posts
from moodmill.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED
from moodmill.operators.search import SearchConfig
from moodmill.schemas import INT, LONG, TEXT, record
from moodmill.sources.counting import RowCounter
from moodmill.sources.csv_folders import read_csv, write_counted_csv
from moodmill.sources.prediction_folders import read_predictions, write_predictions
from moodmill.sources.tables import create_table_from_columns
from moodmill.sources.versions import VersionStore

# Stages in execution order, each mapped to its upstream dependencies.
STAGE_INPUTS = {
    "capture": (),
    "clean": ("capture",),
    "prepare": (),
    "train": ("prepare",),
    "score": ("clean", "train"),
}

_PROGRESS = record(stage=TEXT, attempt=INT, row_count=LONG)


class StageCompletion(NamedTuple):
    """A completed stage's attempt number, count of rows written or trained on, and settings."""

    attempt: int
    row_count: int
    settings: str


class StageNotReadyError(RuntimeError):
    """Raised when a stage is started before its upstream stages have succeeded."""


class StagedRun:
    """A pipeline whose stages exchange data through directories and persist their completion state.

    Before a stage writes, it is invalidated along with all downstream stages. It is marked complete
    again only after it succeeds, so partial or stale output is never read.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.captured_folder = f"{base}/captured"
        self.cleaned_folder = f"{base}/cleaned"
        self.training_folder = f"{base}/training"
        self.model_folder = f"{base}/model"
        self.prediction_folder = f"{base}/predictions"
        self._spark = spark
        self._record = VersionStore(spark, f"{base}/progress")

    def run(
        self,
        statuses: DataFrame,
        labelled: DataFrame,
        search: SearchConfig = capture.HEALTH_SEARCH,
        fraction: float = SAMPLE_FRACTION,
        seed: int = SAMPLE_SEED,
        stages: Collection[str] = tuple(STAGE_INPUTS),
        resume: bool = False,
    ) -> None:
        """Run the selected stages as a new attempt.

        With `resume`, skip stages that have already completed with the same settings.
        """
        attempt, completed = self._state()
        settings = {
            "capture": _format_settings(search),
            "prepare": _format_settings(fraction, seed),
        }
        stale_stages = [
            name
            for name, entry in completed.items()
            if name in stages
            and not (resume and entry.settings == settings.get(name, ""))
        ]
        self._save(attempt + 1, _invalidate_stages(completed, stale_stages))
        stage_runners = {
            "capture": lambda: self.capture(statuses, search),
            "clean": self.clean,
            "prepare": lambda: self.prepare(labelled, fraction, seed),
            "train": self.train,
            "score": self.score,
        }
        for name in STAGE_INPUTS:
            if name in stages and name not in self.completed():
                stage_runners[name]()

    def capture(
        self, statuses: DataFrame, search: SearchConfig = capture.HEALTH_SEARCH
    ) -> None:
        """Write the latest pages of search results to `captured`."""
        self._begin("capture")
        self._finish(
            "capture", capture.capture(statuses, self.captured_folder, search), search
        )

    def clean(self) -> None:
        """Clean the complete posts in `captured` and write them to `cleaned`."""
        self._begin("clean")
        posts = read_csv(
            self._spark, self.captured_folder, schemas.RAW_POSTS, spread=True
        )
        self._finish(
            "clean", write_counted_csv(clean_posts(posts), self.cleaned_folder)
        )

    def prepare(
        self,
        labelled: DataFrame,
        fraction: float = SAMPLE_FRACTION,
        seed: int = SAMPLE_SEED,
    ) -> None:
        """Write a cleaned sample of the labelled posts to `training`."""
        self._begin("prepare")
        row_count = training.prepare(labelled, self.training_folder, fraction, seed)
        self._finish("prepare", row_count, fraction, seed)

    def train(self) -> None:
        """Fit the sentiment model on the train split of `training` and save it to `model`."""
        self._begin("train")
        model = training.train_files(
            self._spark, self.training_folder, self.model_folder
        )
        self._finish("train", model.train_rows)

    def score(self) -> None:
        """Score the posts in `cleaned` with the saved `model` and write them to `predictions`."""
        self._begin("score")
        model = SentimentModel.load(self.model_folder)
        posts = read_csv(
            self._spark, self.cleaned_folder, schemas.CLEAN_POSTS, spread=True
        )
        counter = RowCounter(scoring.predictions(posts, model))
        write_predictions(counter.rows, model.sentiments, self.prediction_folder)
        self._finish("score", counter.total())

    def completed(self) -> dict[str, StageCompletion]:
        """Return the completed stages from the persisted state."""
        return self._state()[1]

    def progress(self) -> DataFrame:
        """Return the completed stages as a DataFrame of `stage`, `attempt` and `row_count`."""
        completed = self.completed()
        attempts = [entry.attempt for entry in completed.values()]
        row_counts = [entry.row_count for entry in completed.values()]
        return create_table_from_columns(
            self._spark, _PROGRESS, [list(completed), attempts, row_counts]
        )

    def predictions(self) -> DataFrame:
        """Read the predictions of a completed run, including `predicted_sentiment`."""
        if "score" not in self.completed():
            raise StageNotReadyError(
                "there are no predictions until score has succeeded"
            )
        return read_predictions(self._spark, self.prediction_folder).drop("label_order")

    def _begin(self, stage: str) -> None:
        attempt, completed = self._state()
        missing = [name for name in STAGE_INPUTS[stage] if name not in completed]
        if missing:
            raise StageNotReadyError(
                f"{stage} needs {' and '.join(missing)} to succeed first"
            )
        if stage in completed:
            self._save(attempt, _invalidate_stages(completed, [stage]))

    def _finish(self, stage: str, row_count: int, *settings: object) -> None:
        attempt, completed = self._state()
        attempt = max(attempt, 1)
        completed[stage] = StageCompletion(
            attempt, row_count, _format_settings(*settings)
        )
        self._save(attempt, completed)

    def _state(self) -> tuple[int, dict[str, StageCompletion]]:
        latest_version = self._record.latest()
        if latest_version == 0:
            return 0, {}
        state = self._record.note(latest_version)
        completed = {
            name: StageCompletion(**entry) for name, entry in state["completed"].items()
        }
        return state["attempt"], completed

    def _save(self, attempt: int, completed: dict[str, StageCompletion]) -> None:
        entries = {name: entry._asdict() for name, entry in completed.items()}
        self._record.commit(
            self._record.latest() + 1, {"attempt": attempt, "completed": entries}
        )


def _format_settings(*settings: object) -> str:
    return ", ".join(map(repr, settings))


def _invalidate_stages(
    completed: dict[str, StageCompletion], stale_stages: Collection[str]
) -> dict[str, StageCompletion]:
    """Return `completed` without `stale_stages` and their downstream stages."""
    valid_stages = {}
    for name, dependencies in STAGE_INPUTS.items():
        if (
            name in completed
            and name not in stale_stages
            and all(dep in valid_stages for dep in dependencies)
        ):
            valid_stages[name] = completed[name]
    return valid_stages
