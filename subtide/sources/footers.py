"""Per-file schema validation for Parquet tables, run on the executors using file footers.

Spark reads missing columns as nulls, and a merged schema includes a column if any file has it.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from subtide.sources.schemas import Table
from subtide.storage.files import Location

# One sentinel per data type, chosen to lie outside the range of normal data.
SENTINEL_VALUES = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "decimal(10,2)": "-99999999.98BD",
    "date": "DATE '9999-12-30'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 01:02:03'",
    "string": "'\U0010ffff'",
}


def check_files(spark: SparkSession, table: Table, paths: Sequence[str]) -> None:
    """Raise if any file under `paths` has a missing column or type mismatch. Partition columns count as present."""
    merged_schema = (
        spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(*paths)
        .schema
    )
    partition_fields = []
    if not table.columns.keys() <= set(merged_schema.names):
        partition_fields = [
            field
            for field in spark.read.parquet(*paths).schema
            if field.name not in merged_schema.names
        ]
    table.check(StructType([*merged_schema, *partition_fields]))
    is_single_file = len(paths) == 1 and not Location(spark, paths[0]).is_folder()
    if is_single_file:
        return

    for file in _find_suspect_files(
        spark,
        table,
        [field for field in merged_schema if field.name in table.columns],
        paths,
    ):
        table.check(
            StructType([*spark.read.parquet(file).schema, *partition_fields]), file
        )


def _find_suspect_files(
    spark: SparkSession,
    table: Table,
    fields: Sequence[StructField],
    paths: Sequence[str],
) -> Iterator[str]:
    """Yield the paths of files that may be missing one of `fields`.

    Missing columns default to a sentinel value, and the scan filters for those sentinels. Predicate
    pushdown skips valid files based on their footer statistics, so their rows are not read.
    """
    sentinels = {
        field.name: SENTINEL_VALUES[table.columns[field.name]] for field in fields
    }
    fields_with_defaults = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]})
        for f in fields
    ]
    df = (
        spark.read.schema(StructType(fields_with_defaults))
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    suspect_df = df.filter(
        " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
    )
    if suspect_df.count():
        for (file,) in (
            suspect_df.select("_metadata.file_path").distinct().toLocalIterator()
        ):
            yield unquote(file)
