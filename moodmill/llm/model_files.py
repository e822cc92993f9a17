"""Save and load trained models so they can be reused across crawls and audited later."""

import io

import numpy as np
from pyspark.sql import SparkSession

from moodmill.llm.filters.attention import AttentionNetwork
from moodmill.llm.filters.crf import ChainField
from moodmill.llm.pages.boosting import BoostedTrees
from moodmill.sources import storage

Model = AttentionNetwork | BoostedTrees | ChainField


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model's arrays to a new `.npz` file on any file system accessible to Spark."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **model._asdict())
    storage.create_file_atomically(spark, path, buffer.getvalue())


def load_model[M: Model](spark: SparkSession, model_class: type[M], path: str) -> M:
    """Load a model written by `save_model`. Pickle is disabled, so loading cannot execute code."""
    with np.load(
        io.BytesIO(storage.read_file(spark, path)), allow_pickle=False
    ) as arrays:
        if set(arrays) != set(model_class._fields):
            raise ValueError(f"{path} holds no {model_class.__name__}")
        return model_class(**arrays)
