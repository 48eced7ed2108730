"""Test data, comparison helpers and simple, unoptimized reference implementations for validating the jobs."""
