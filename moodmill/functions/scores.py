"""Column functions for log odds, term weights and feature vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log, log1p, unwrap_udt, when

# Terms below this document frequency get zero weight.
MIN_DOC_FREQ = 5


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, is_positive: Column) -> Column:
    """Return the negative log-likelihood of the true class, finite for any finite log odds."""
    negative_margin = when(is_positive, -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(log_odds)))


def idf(num_docs: Column, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency, or 0 if `doc_freq < MIN_DOC_FREQ`."""
    return when(
        doc_freq >= MIN_DOC_FREQ, log((num_docs + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def vector_indices(vector: Column) -> Column:
    """Return the stored indices of a sparse vector in ascending order."""
    return unwrap_udt(vector)["indices"]


def vector_values(vector: Column) -> Column:
    """Return the stored values of a vector without converting sparse vectors to dense."""
    return unwrap_udt(vector)["values"]
