"""Shared column expressions. All use built-in Spark functions rather than UDFs."""
