"""Python and NumPy reference implementations of the cleaner, models and metrics, for small inputs."""

import hashlib
import re
from collections import Counter
from datetime import datetime
from functools import cache
from itertools import pairwise, product

import numpy as np

from moodmill.plans import inputs_sql
from tests.helpers import run_sql


def words_of_plain_text(text: str) -> str:
    """Return the expected cleaner output for text whose markup has already been stripped."""
    text = re.sub(r"www.[^ ]+", "", re.sub(r"(?a)@\w+|https?://[^ ]+", "", text))
    text = "".join(char.lower()[0] for char in text)
    stems = (
        "is are was were have has had would do does did could should might must wo ca"
    )
    for stem in stems.split():
        verb = {"wo": "will", "ca": "can"}.get(stem, stem)
        text = re.sub(rf"(?a)\b{stem}n't\b", f"{verb} not", text)
    return " ".join(re.findall("[a-z]{2,}", text))


def draw(key: str, seed: int) -> float:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:6], 16) / 2**24


def parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if len(text) == 19 and str(timestamp) == text else None


@cache
def rows_of(table: str, data_dir: str) -> list[dict]:
    return run_sql(f"FROM {table}", data_dir).to_pylist()


def split_rows(data_dir: str) -> list[dict]:
    return rows_of(inputs_sql.SPLIT_ROWS, data_dir)


def train_rows(data_dir: str) -> list[dict]:
    return [row for row in split_rows(data_dir) if row["split"] == "train"]


def held_out_rows(data_dir: str) -> list[dict]:
    return [row for row in split_rows(data_dir) if row["split"] != "train"]


def scorable_posts(data_dir: str) -> list[dict]:
    return rows_of(inputs_sql.SCORABLE_POSTS, data_dir)


def cleaned_statuses(data_dir: str) -> list[dict]:
    """Return the latest delivery of each post, with its cleaned text."""
    columns = f"*, {inputs_sql.cleaned('text')} AS cleaned_tweets"
    return rows_of(f"(SELECT {columns} FROM {inputs_sql.LATEST_DELIVERIES})", data_dir)


def scorable_statuses(data_dir: str) -> list[dict]:
    statuses = cleaned_statuses(data_dir)
    return [row for row in statuses if row["lang"] == "en" and row["cleaned_tweets"]]


def words(text: str) -> list[str]:
    return text.split()


def unigrams_and_bigrams(text: str) -> list:
    return [*text.split(), *pairwise(text.split())]


def buckets(text: str) -> list[int]:
    return [murmur3(word.encode()) % 65536 for word in text.split()]


@cache
def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute the 32-bit x86 MurmurHash3."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16


def idf(documents: list[list]) -> dict:
    """Return the IDF of each term that appears in at least five documents."""
    doc_freq = Counter(term for terms in documents for term in dict.fromkeys(terms))
    return {
        term: np.log((len(documents) + 1) / (n + 1))
        for term, n in doc_freq.items()
        if n >= 5
    }


def auc(scores: list[float], labels: list[int]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores_by_class = [
        [s for s, label in zip(scores, labels) if label == target] for target in (1, 0)
    ]
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(*scores_by_class)
    ]
    return sum(concordance) / len(concordance) if concordance else None


class Regression:
    """Logistic regression on a dense TF-IDF matrix, fitted with Newton's method.

    `weights` has one row per class, excluding reference class 0, with the intercept in column 0.
    """

    def __init__(self, rows: list[dict], tokenizer=words, penalty: float = 0.0):
        self.terms = tokenizer
        self.idf = idf([tokenizer(row["cleaned_tweets"]) for row in rows])
        self.weights = _fit_weights(
            self._features(rows), _extract_labels(rows), penalty
        )
        self.coefficients = dict(zip(["(intercept)", *self.idf], self.weights[0]))

    def chances(self, rows: list[dict]) -> np.ndarray:
        """Return the predicted class probabilities for each row."""
        return np.exp(_log_probabilities(self._features(rows), self.weights))

    def log_loss(self, rows: list[dict]) -> float:
        return _log_loss(self._features(rows), _extract_labels(rows), self.weights)

    def agreement(
        self, rows: list[dict], pred_col: str = "predicted_sentiment"
    ) -> float:
        """Return the agreement rate with this model over distinct texts. Duplicates must agree."""
        row_by_text = {row["cleaned_tweets"]: row for row in rows}
        assert all(
            row[pred_col] == row_by_text[row["cleaned_tweets"]][pred_col]
            for row in rows
        )
        expected = self.chances(list(row_by_text.values())).argmax(axis=1)
        return np.mean(expected == [row[pred_col] for row in row_by_text.values()])

    def _features(self, rows: list[dict]) -> np.ndarray:
        term_indices = {term: index for index, term in enumerate(self.idf, 1)}
        features = np.zeros((len(rows), len(term_indices) + 1))
        features[:, 0] = 1
        for row_index, row in enumerate(rows):
            for term in filter(term_indices.get, self.terms(row["cleaned_tweets"])):
                features[row_index, term_indices[term]] += self.idf[term]
        return features


def _extract_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["cleaned_sentiment"] for row in rows])


def _log_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = np.column_stack([np.zeros(len(features)), features @ weights.T])
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _log_loss(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    return -_log_probabilities(features, weights)[
        np.arange(len(features)), labels
    ].mean()


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    targets = np.eye(labels.max() + 1)[labels][:, 1:]
    classes = range(targets.shape[1])
    weights = np.zeros((len(classes), features.shape[1]))
    ridge = np.full_like(weights, penalty)
    ridge[:, 0] = 0

    def objective(candidate: np.ndarray) -> float:
        return _log_loss(features, labels, candidate) + (ridge * candidate**2).sum() / 2

    while True:
        probs = np.exp(_log_probabilities(features, weights))[:, 1:]
        gradient = (probs - targets).T @ features / len(features) + ridge * weights
        covariances = [
            [probs[:, a] * ((a == b) - probs[:, b]) for b in classes] for a in classes
        ]
        curvature = np.block(
            [[features.T * cov @ features for cov in row] for row in covariances]
        )
        hessian = curvature / len(features) + np.diag(ridge.ravel() + 1e-7)
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
        while objective(weights - step) > objective(weights):
            step /= 2
        if objective(weights) - objective(weights - step) < 1e-6:
            return weights - step
        weights -= step
