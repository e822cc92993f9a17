"""Batch jobs that take a DataFrame or an input path and write to an output directory."""
