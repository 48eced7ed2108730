"""Tests that jobs without reference SQL handle extreme and empty inputs and return only finite values."""

import inspect
import math
from functools import partial

import pytest

from subtide.catalog import discover_jobs, load_reference_queries
from subtide.operators.frames import run_in_parallel

TABLE_INPUT_JOB_NAMES = {
    name
    for name, job in discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}


@pytest.mark.parametrize(
    "name", sorted(TABLE_INPUT_JOB_NAMES - load_reference_queries().keys())
)
def test_job_without_reference_sql_returns_finite_values(spark, extreme, empty, name):
    def run_and_verify(input_dir):
        rows = discover_jobs()[name](spark, input_dir).collect()
        assert rows or input_dir == empty
        assert all(
            math.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        ), input_dir

    run_in_parallel(
        spark, [partial(run_and_verify, input_dir) for input_dir in (extreme, empty)]
    )
