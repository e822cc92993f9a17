"""Train and save a model from headerless CSVs of labelled posts, tracking each line's outcome."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodmill import schemas
from moodmill.jobs.intake import quarantine_invalid_records
from moodmill.jobs.training import read_labelled_records, train_on_split
from moodmill.models.hashed import SentimentModel
from moodmill.operators.cleaning import clean_labelled_posts
from moodmill.operators.sampling import (
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    SplitConfig,
    is_usable,
    sample_randomly,
    split_randomly,
)
from moodmill.sources.csv_folders import read_csv, write_csv
from moodmill.sources.csv_records import OK
from moodmill.sources.scratch import materialize, stored_briefly


class FileTrainingResult(NamedTuple):
    """The saved model and each input line's `verdict`, six fields, `fate` and `probability`.

    `fate` is the line's outcome: "rejected", "unsampled", "unusable" or a split name. Only lines
    assigned to a split have a probability.
    """

    model: SentimentModel
    lines: DataFrame


def train_from_files(
    spark: SparkSession,
    input_path: str,
    base: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    split_config: SplitConfig = SplitConfig(),
) -> FileTrainingResult:
    """Train with row-level sampling and splitting, for files with missing or unreliable ids.

    Duplicate lines are sampled independently, and identical files give identical outcomes on any
    cluster. Overwrites `rejected` (malformed lines), `training` (the cleaned sample as CSV with a
    header) and `model` under `base`.
    """
    with stored_briefly(read_labelled_records(spark, input_path)) as records:
        valid_df = quarantine_invalid_records(
            records, f"{base}/rejected", ["file_name", "line"]
        )
        flagged_df = materialize(sample_randomly(valid_df, fraction, seed))
    write_csv(
        clean_labelled_posts(flagged_df.filter("sampled").drop("sampled")),
        f"{base}/training",
    )

    prepared_df = read_csv(
        spark, f"{base}/training", schemas.CLEAN_TRAINING, spread=True
    )
    split_df = materialize(
        split_randomly(prepared_df.filter(is_usable()), split_config)
    )
    model = train_on_split(split_df, f"{base}/model")

    fields = schemas.RAW_TRAINING.names
    unsampled_df = flagged_df.filter(~col("sampled")).select(
        *fields, lit("unsampled").alias("fate")
    )
    unusable_df = prepared_df.filter(~is_usable()).select(
        *fields, lit("unusable").alias("fate")
    )
    rejected_df = spark.read.parquet(f"{base}/rejected").withColumn(
        "fate", lit("rejected")
    )
    audit_df = (
        model.score(split_df)
        .withColumnRenamed("split", "fate")
        .unionByName(unsampled_df.union(unusable_df), allowMissingColumns=True)
        .withColumn("verdict", lit(OK))
        .unionByName(rejected_df, allowMissingColumns=True)
    )
    return FileTrainingResult(
        model, audit_df.select("verdict", *fields, "fate", "probability")
    )
