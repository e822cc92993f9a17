"""Tests for model releases: candidate promotion and state after an interruption."""

import pytest
from moodmill.plans import training
from tests import brute_force
from tests.helpers import records

LABELLED_SCHEMA = "cleaned_tweets string, cleaned_sentiment int"


@pytest.mark.usefixtures("shared_fits")
def test_promote_better_model(spark, odd_dir, exact_model):
    def get_correct_mask(model, split: str) -> list[bool]:
        rows = [
            row for row in brute_force.held_out_rows(odd_dir) if row["split"] == split
        ]
        return model.chances(rows).argmax(axis=1) == [
            row["cleaned_sentiment"] for row in rows
        ]

    train_rows = brute_force.train_rows(odd_dir)
    sampled_rows = [row for row in train_rows if brute_force.draw(row["id"], 0) < 0.5]
    models = {
        1: brute_force.Regression(sampled_rows, brute_force.buckets),
        2: brute_force.Regression(train_rows, penalty=0.01),
        3: exact_model,
    }
    rows = records(training.promote_better_model(spark, odd_dir))
    assert [row["fit_rows"] for row in rows] == [
        len(sampled_rows),
        len(train_rows),
        len(train_rows),
    ]
    for row in rows:
        correct = get_correct_mask(models[row["version"]], "validation")
        assert (row["validation_rows"], row["validation_correct"]) == (
            len(correct),
            correct.sum(),
        )
        best = max(
            rows[: row["version"]],
            key=lambda candidate: candidate["validation_correct"],
        )
        assert (row["promoted"], row["live_version"]) == (best is row, best["version"])
        assert (
            row["test_accuracy"]
            == get_correct_mask(models[row["live_version"]], "test").mean()
        )
