"""Structured Streaming jobs that can be restarted at any time without data loss or duplicates."""
