"""Prediction directories that can be read without the model that produced them.

A metadata file next to the CSV files stores the schema and label order. An overwrite deletes the
old metadata first and writes the new metadata last, so rows are never paired with the metadata of
a different write.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from moodmill.sources import storage
from moodmill.sources.csv_folders import read_csv, write_csv

_METADATA_FILE = "_predictions.json"


def write_predictions(df: DataFrame, label_order: Sequence[int], path: str) -> None:
    """Overwrite a directory with rows whose `prediction` is an index into `label_order`."""
    write_csv(df, path)
    metadata = {"label_order": list(label_order), "columns": dict(df.dtypes)}
    storage.create_text(
        df.sparkSession, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions and add the `predicted_sentiment` and `label_order` columns."""
    if not storage.exists(spark, f"{path}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"{path} holds no finished predictions")
    metadata = json.loads(storage.read_text(spark, f"{path}/{_METADATA_FILE}"))
    schema = StructType.fromDDL(", ".join(map(" ".join, metadata["columns"].items())))
    labels = lit(metadata["label_order"])
    label_columns = {
        "predicted_sentiment": labels[col("prediction").cast("int")],
        "label_order": labels,
    }
    return read_csv(spark, path, schema).withColumns(label_columns)
