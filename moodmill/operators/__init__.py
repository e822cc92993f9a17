"""Skew-tolerant DataFrame operators that implement the jobs' relational logic."""
