"""Tests for the L2-regularised model and its queries against a reference implementation."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, exp, floor, lit, pmod, translate, xxhash64
from moodmill.plans import scoring, training
from tests import brute_force
from tests.helpers import assert_rows, records, collect_tuples

LABELLED_SCHEMA = "id string, cleaned_tweets string, cleaned_sentiment int"


@pytest.fixture(scope="module")
def minimiser(odd_dir):
    return brute_force.Regression(brute_force.train_rows(odd_dir), penalty=0.01)


def odds_factors(regression: brute_force.Regression):
    odds_ratios = {
        word: math.exp(coef) for word, coef in regression.coefficients.items()
    }
    return pytest.approx(odds_ratios, rel=0.002)


def make_long_tailed_posts(spark, num_rows: int, num_words: int, vocab_size: int):
    """Generate synthetic labelled posts with a long-tailed word frequency distribution."""

    def uniform(seed: int):
        return pmod(xxhash64("id", lit(seed)), lit(10**6)) / 10**6

    ranks = [floor(F.pow(lit(vocab_size), uniform(i))) for i in range(num_words)]
    text = translate(concat_ws(" ", *ranks), "0123456789", "abcdefghij")
    is_positive = uniform(-1) < 1 / (1 + exp(-sum(rank % 3 - 1 for rank in ranks)))
    return spark.range(0, num_rows, 1, 4).select(
        text.alias("cleaned_tweets"), is_positive.cast("int").alias("cleaned_sentiment")
    )


def test_fit_penalized_model(spark, odd_dir, minimiser):
    assert dict(
        collect_tuples(training.fit_penalized_model(spark, odd_dir))
    ) == odds_factors(minimiser)


def test_explain_predictions(spark, odd_dir, minimiser):
    result = scoring.explain_predictions(spark, odd_dir).toArrow()
    posts = brute_force.scorable_posts(odd_dir)
    assert_rows(result.select(range(2)), "id string, cleaned_tweets string", posts)
    rows = records(result)
    for row, (_, probability) in zip(rows, minimiser.chances(rows)):
        words = row["cleaned_tweets"].split()
        contributions = {
            word: words.count(word) * minimiser.idf[word] * minimiser.coefficients[word]
            for word in minimiser.idf.keys() & words
        }
        assert row["probability"] == pytest.approx(probability, abs=0.002)
        assert row["top_contribution"] == pytest.approx(
            contributions.get(row["top_word"]), abs=0.01
        )
        max_contribution = max(map(abs, contributions.values()), default=0)
        assert abs(row["top_contribution"] or 0) == pytest.approx(
            max_contribution, abs=0.01
        )
        assert (row["top_word"] is None) == (not contributions)
