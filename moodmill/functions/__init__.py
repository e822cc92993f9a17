"""Row-level column functions that require no shuffle."""
