"""Shared utilities for corpus operators: row helpers, Arrow batches, word tokenization and connected components."""
