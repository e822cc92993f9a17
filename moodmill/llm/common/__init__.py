"""Shared corpus utilities: input validation, Arrow batches, arrays and connected components."""
