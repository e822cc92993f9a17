"""Shared fixtures for the Spark session, test data directories and trained models."""

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from moodmill.models.hashed import ModelSettings, SentimentModel
from moodmill.plans.inputs import get_saved_model
from tests import brute_force
from tests.helpers import collect_tuples
from tests.odd_tables import write_edge_case_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny plans, too short-lived to benefit from the optimising JIT.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A half-hour offset and a DST gap on 2018-03-11 expose code that assumes UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Set Spark session configs for the duration of a test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of input tables at a scale factor with a few thousand posts."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables of edge-case values and return their directory."""
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every table and return their directory."""
    tables_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(tables_dir, rows=0)
    return str(tables_dir)


@pytest.fixture(scope="session")
def remembering_fit():
    """Return a memoized `SentimentModel.fit`, keyed by training rows and settings."""
    original_fit, model_cache = SentimentModel.fit, {}

    def cached_fit(train_df, settings=ModelSettings()):
        row_counts = Counter(
            collect_tuples(train_df.select("cleaned_tweets", "cleaned_sentiment"))
        )
        key = frozenset(row_counts.items()), settings
        if key not in model_cache:
            model_cache[key] = original_fit(train_df, settings)
        return model_cache[key]

    return cached_fit


@pytest.fixture
def shared_fits(monkeypatch, remembering_fit):
    """Reuse cached models in tests that need a model but do not test training."""
    monkeypatch.setattr(SentimentModel, "fit", remembering_fit)


@pytest.fixture(scope="session")
def trained(spark, odd_dir, remembering_fit):
    """Return the sentiment model trained on the edge-case tables and the path it is saved to."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SentimentModel, "fit", remembering_fit)
        return get_saved_model(spark, odd_dir)


@pytest.fixture(scope="session")
def model(trained):
    return trained[0]


@pytest.fixture(scope="session")
def model_folder(trained):
    return trained[1]


@pytest.fixture(scope="session")
def exact_model(odd_dir):
    """Return the reference equivalent of `model`, fitted without Spark."""
    return brute_force.Regression(brute_force.train_rows(odd_dir), brute_force.buckets)


@pytest.fixture
def fail_once(monkeypatch):
    """Simulate a crash by raising `InterruptedError` on the n-th call to a method."""

    def inject_failure(target, name: str, call: int = 1):
        original = getattr(target, name)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            if next(call_counter) == call:
                raise InterruptedError(name)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)

    return inject_failure
