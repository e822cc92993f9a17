"""Sentiment analysis of short public posts on Spark: capture, clean, train, score and report."""

__version__ = "0.1.0"
