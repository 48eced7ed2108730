"""Analytics pipelines, with one package per subject area.

In each package, `jobs` contains the entry points, which take a SparkSession and the CRM data directory.
The other modules contain DataFrame transformations. `sql/` holds reference DuckDB queries, written
for clarity rather than scale; the tests compare every job with the query of the same name.
"""
