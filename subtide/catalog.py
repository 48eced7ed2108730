"""Job registry and the reference SQL queries that reproduce job results."""

import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from subtide.plans.attribution import jobs as attribution
from subtide.plans.billing import jobs as billing
from subtide.plans.churn import jobs as churn
from subtide.plans.delivery import jobs as delivery
from subtide.plans.economics import jobs as economics
from subtide.plans.loading import jobs as loading
from subtide.plans.retention import jobs as retention
from subtide.streaming import jobs as streaming

JOB_MODULES = (
    delivery,
    loading,
    retention,
    economics,
    attribution,
    billing,
    churn,
    streaming,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> Jobs:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def load_sql_files() -> dict[str, str]:
    """Load each job package's DuckDB queries, keyed by file name. They read views named after the CRM tables."""
    files = [
        file
        for module in JOB_MODULES
        for file in (resources.files(module.__package__) / "sql").iterdir()
    ]
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    return {name: _inline_sql_dependencies(name, queries) for name in queries}


def load_reference_queries() -> dict[str, str]:
    """Load the queries named after a job. Each reproduces that job's result with default parameters."""
    queries = load_sql_files()
    return {name: queries[name] for name in discover_jobs() if name in queries}


def _inline_sql_dependencies(name: str, queries: Mapping[str, str]) -> str:
    """Return query `name` with the other SQL files it references recursively inlined as CTEs."""
    dependencies = sorted(
        queries.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", queries[name]))
    )
    if not dependencies:
        return queries[name]
    ctes = ",\n".join(
        f"{dep} AS (\n{_inline_sql_dependencies(dep, queries)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})\n"
