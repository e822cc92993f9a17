"""Write intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources import storage

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_dir_lock = threading.Lock()
_cleanup_conf_lock = threading.Lock()
_previous_cleanup_conf: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where it defaults to a temporary directory that is deleted
    on application exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all nodes share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="moodmill-")
            fs, location = storage.locate(spark, checkpoint_dir)
            fs.deleteOnExit(location)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique subdirectory of the checkpoint directory, deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/moodmill-{purpose}-{uuid.uuid4().hex}"
    fs, location = storage.locate(spark, scratch_dir)
    fs.mkdirs(location)
    fs.deleteOnExit(location)
    return scratch_dir


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a reliable checkpoint, preserving its partitioning.

    This checkpoint's directory is deleted on application exit.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, location = storage.locate(df.sparkSession, checkpoint_path)
    fs.deleteOnExit(location)
    return checkpointed_df


def materialize(df: DataFrame) -> DataFrame:
    """Write to Parquet and read back; intended for large results that benefit from column pruning."""
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession, "table"))


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch directory when the context exits."""
    scratch_dir = create_scratch_dir(df.sparkSession, "table")
    try:
        yield _write_and_read_back(df, scratch_dir)
    finally:
        fs, location = storage.locate(df.sparkSession, scratch_dir)
        fs.delete(location, True)
        fs.cancelDeleteOnExit(location)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, until the last thread exits the context."""
    with _cleanup_conf_lock:
        _previous_cleanup_conf.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_conf_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _previous_cleanup_conf[spark].pop())


def _write_and_read_back(df: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
