"""Parquet reader for the CRM tables."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, xxhash64

from subtide.operators.frames import run_in_parallel
from subtide.sources.footers import check_files
from subtide.sources.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    REVENUE,
    SUBSCRIPTIONS,
    TOUCHES,
    Table,
)
from subtide.storage.files import Location
from subtide.storage.scratch import materialize
from subtide.storage.warehouse import Warehouse

# By default a file stream skips files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"

# Cap the task count: Spark would otherwise launch a task per large file just to list its name and size.
LISTING_TASKS = 64
FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


class Crm:
    """Reader for the CRM tables under `data_dir`, using their declared schemas.

    `data_dir` is either an export, with a file or folder `<table>.parquet` for each table, or a
    warehouse populated by one of the load jobs. A table's files are listed once, so every step of
    a job reads the same snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def subscriptions(self) -> DataFrame:
        return self.read(SUBSCRIPTIONS)

    @property
    def touches(self) -> DataFrame:
        return self.read(TOUCHES)

    @property
    def revenue(self) -> DataFrame:
        return self.read(REVENUE)

    @property
    def customer_updates(self) -> DataFrame:
        return self.read(CUSTOMER_UPDATES)

    def read(self, table: Table) -> DataFrame:
        """Read the full table, reusing the DataFrame on later calls."""
        if table.name not in self._frames:
            if table.name in self._warehouse:
                self._frames[table.name] = self._warehouse.read(table.name).select(
                    *table.columns
                )
            else:
                self._frames[table.name] = self.spark.read.schema(table.ddl).parquet(
                    *self.paths(table)
                )
        return self._frames[table.name]

    def stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Stream an exported table, reading at most `max_files` files per micro-batch. Its folder may be empty."""
        source = Location(self.spark, f"{self.data_dir}/{table.name}.parquet")
        if not source.exists():
            raise FileNotFoundError(source.path)
        if source.size():
            self.check_schemas(table)
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Streaming a single file requires a glob, while partition discovery requires a non-glob path.
        path = (
            source.path
            if source.is_folder()
            else f"{self.data_dir}/{{{table.name}.parquet}}"
        )
        return reader.parquet(path).select(*table.columns)

    def paths(self, table: Table) -> list[str]:
        """Return the paths of a table's files or folders."""
        if table.name in self._warehouse:
            return self._warehouse.folders(table.name)
        return [f"{self.data_dir}/{table.name}.parquet"]

    def check_schemas(self, *tables: Table) -> "Crm":
        """Raise if any file has a missing column or type mismatch, which an explicit read schema alone would miss."""
        run_in_parallel(
            self.spark,
            [
                partial(check_files, self.spark, table, self.paths(table))
                for table in tables
            ],
        )
        return self

    def files(self, *tables: Table) -> DataFrame:
        """List the current path, size and modification time of each file in `tables`, without opening any."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([path for table in tables for path in self.paths(table)])
        return files_df.select(
            *[f"_metadata.{name}" for name in FILE_METADATA_COLUMNS]
        ).coalesce(LISTING_TASKS)

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash of the tables' file metadata for change detection."""
        return (
            self.files(*tables)
            .selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))")
            .first()[0]
        )

    def read_files(self, table: Table, files_df: DataFrame) -> DataFrame:
        """Read the table files listed in `files_df`, adding a `file_path` column. Older files are not opened.

        Build `files_df` before the table is first read, so that the table's snapshot includes every listed file.
        """
        min_mtime = files_df.select(
            unix_micros(F.min("file_modification_time"))
        ).first()[0]
        if min_mtime is None:
            return self.read(table).limit(0).withColumn("file_path", lit(""))
        is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
            lit(min_mtime)
        )
        recent_df = (
            self.read(table).filter(is_recent).select("*", "_metadata.file_path")
        )
        # Hash the paths so that even a million of them are small enough to broadcast.
        path_hashes_df = materialize(
            files_df.select(xxhash64("file_path").alias("wanted_file"))
        )
        return recent_df.join(
            path_hashes_df, xxhash64("file_path") == col("wanted_file"), "left_semi"
        )

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir)
