"""Text tokenization with a given vocabulary."""
