"""Sentiment models: hashed TF-IDF, regularised, lexicon-based and online classifiers."""
