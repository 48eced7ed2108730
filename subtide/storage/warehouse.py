"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every result to a new folder, and a manifest records which folders make up each table.
Changes become visible to readers only when the next manifest is created, so a job that fails before
then has published nothing and is safe to rerun. Published files are never overwritten or deleted.

    <root>/_manifests/00000002.json
    <root>/<table>/write=<random>/[<partition column>=<value>/]part-*.parquet

A warehouse supports a single writer and any number of concurrent readers.
"""

import dataclasses
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from subtide.operators import upserts
from subtide.operators.frames import run_in_parallel, create_local_df
from subtide.reporting import log
from subtide.storage.files import Location, ManagedFolder
from subtide.storage.keys import validate_key
from subtide.storage.manifests import Manifest, ManifestSeries, StoredTable
from subtide.storage.scratch import create_session_folder

# Compaction thresholds: upsert batches per table, and appended folders per partition.
MAX_UPSERTS = 8
MAX_APPENDS = 64


class Warehouse:
    """A warehouse snapshot, plus the changes made through this instance since it was opened.

    Without a `root`, the warehouse is temporary and is deleted when Spark stops. `version` defaults to
    the latest. A `draft` name selects a separate manifest series, which isolates work in progress from
    regular readers. `notes` holds small JSON metadata values that are committed with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        version: int | None = None,
        draft: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root or create_session_folder(spark)).absolute()
        self._series = ManifestSeries(
            spark, self._path(f"_drafts/{draft}" if draft else "_manifests")
        )
        self.version = self._series.latest_version()
        manifest = self._series.read(self.version)
        if version is not None:
            if version < manifest.notes.get("history_from", 0):
                raise LookupError(
                    f"version {version} of {self.root} was closed by an erasure"
                )
            self.version, manifest = version, self._series.read(version)
        self._tables = manifest.tables
        self._committed = dict(manifest.tables)
        self._unpublished: dict[str, ManagedFolder] = {}
        self._checked_keys = dict(manifest.notes.get("keys", {}))
        self.notes = manifest.notes

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders that make up a table in this version."""
        return [self._path(folder) for folder in self._table(name).all_folders]

    def superseded_folders(self, since: int = 1) -> list[str]:
        """List folders referenced from version `since` onward but not by this version, for use by a retention policy."""
        previous_folders = {
            self._path(folder)
            for version in range(since, self.version)
            for table in self._series.read(version).tables.values()
            for folder in table.all_folders
        }
        return sorted(previous_folders.difference(*map(self.folders, self._tables)))

    def unused_folders(self, name: str) -> list[str]:
        """List folders under a table's path that this version does not reference, regardless of who wrote them."""
        used_folders = self._used_folders()

        def list_unused(parent: str) -> list[str]:
            location = Location(self.spark, self._path(parent))
            subfolders = (
                [f"{parent}/{child}" for child in location.subfolders()]
                if location.exists()
                else []
            )
            return [folder for folder in subfolders if folder not in used_folders]

        used_write_roots = set(map(_get_write_root, used_folders))
        unused = chain(
            *[
                list_unused(folder) if folder in used_write_roots else [folder]
                for folder in list_unused(name)
            ]
        )
        return [self._path(folder) for folder in unused]

    def is_changed(self, *names: str) -> bool:
        """Return whether any of these tables has uncommitted changes."""
        return any(
            self._tables.get(name) != self._committed.get(name) for name in names
        )

    def read(self, name: str, partitions: Sequence | None = None) -> DataFrame:
        """Read a snapshot of a table, optionally limited to `partitions`. Later changes don't affect the DataFrame."""
        table = self._table(name)
        folders = (
            table.folders
            if partitions is None
            else _filter_partition_folders(table.folders, partitions)
        )
        base_df = self._scan(
            folders, table.columns, name if table.partition_by else None
        )
        return (
            upserts.merge(base_df, self._pending_upserts(table), table.key)
            if table.upserts
            else base_df
        )

    def view(self, name: str, view_name: str | None = None) -> DataFrame:
        """Register a table as a temporary view, replacing any existing view of that name."""
        df = self.read(name)
        df.createOrReplaceTempView(view_name or name)
        return df

    def declare(self, name: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of `template_df`, unless the table already exists."""
        self._tables.setdefault(name, StoredTable(dict(template_df.dtypes)))

    def declare_key(self, name: str, column: str, references: str) -> None:
        """Declare `column` as the primary key and as a foreign key to `references`. Later commits enforce both."""
        self.notes.setdefault("keys", {})[name] = {
            "column": column,
            "references": references,
        }

    def drop(self, name: str) -> None:
        """Drop a table from the next version if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or replace a table with the contents of `df`."""
        self._tables[name] = StoredTable(
            dict(df.dtypes), self._write(name, df, partition_by), partition_by
        )

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, preserving the table's columns and partitioning."""
        table = self._table(name)
        self.replace(name, df.select(*table.columns), table.partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, running their Spark jobs in parallel."""
        run_in_parallel(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, emptied: Sequence = ()
    ) -> None:
        """Overwrite only the partitions that are present in `df` or listed in `emptied`."""
        new_folders = self._write(name, df, partition_by)
        replaced = set(
            _filter_partition_folders(
                self._stored_folders(name),
                [*map(_get_partition_value, new_folders), *emptied],
            )
        )
        unchanged_folders = [
            folder for folder in self._stored_folders(name) if folder not in replaced
        ]
        self._tables[name] = StoredTable(
            dict(df.dtypes), unchanged_folders + new_folders, partition_by
        )

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df` to a table and return only the appended rows, read back from storage."""
        new_folders = self._write(name, df, partition_by)
        self._add_folders(name, dict(df.dtypes), new_folders, partition_by)
        return self._scan(new_folders, dict(df.dtypes), name if partition_by else None)

    def split(
        self,
        df: DataFrame,
        by: str,
        tables: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write several tables in one pass. Column `by` names each row's target table; `tables` lists their columns."""
        new_folders = self._write(next(iter(tables)), df, by)
        for name, columns in tables.items():
            if not append:
                self.drop(name)
            table_folders = [
                folder for folder in new_folders if _get_partition_value(folder) == name
            ]
            self._add_folders(name, dict(df.select(*columns).dtypes), table_folders)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], keep: str = "true"
    ) -> None:
        """Upsert `df`, replacing all stored rows with the same `key`. Only `df` is written (merge-on-read).

        A row that fails the SQL predicate `keep` is a tombstone: it deletes its key and is not inserted.
        The predicate may reference columns of `df` that are not in the table.
        """
        if not self._stored_folders(name):
            self.declare(name, df)
            self.replace(name, df.filter(keep).select(*self._tables[name].columns))
            return
        table = self._tables[name]
        new_folders = self._write(name, upserts.as_batch(df, len(table.upserts), keep))
        self._tables[name] = dataclasses.replace(
            table, key=key, upserts=[*table.upserts, *new_folders]
        )
        if len(table.upserts) >= MAX_UPSERTS:
            self._fold_upserts(name)

    def adopt(self, source: "Warehouse", *names: str) -> None:
        """Shallow-clone tables from a draft or an earlier version of the same warehouse, without copying data."""
        self._tables.update({name: source._table(name) for name in names})

    def close_history(self) -> None:
        """Disable time travel to all earlier versions once the next commit completes."""
        self.notes["history_from"] = self.version + 1

    def discard_unpublished(self) -> None:
        """Roll back uncommitted table changes and delete the unpublished folders written by this instance."""
        self._tables = dict(self._committed)
        while self._unpublished:
            self._unpublished.popitem()[1].remove()

    def commit(self) -> None:
        """Publish all changes atomically. Fails on a key violation or if another writer committed a newer version."""
        for name, key in self.notes.get("keys", {}).items():
            if self.is_changed(
                name, parent := key["references"]
            ) or key != self._checked_keys.get(name):
                validate_key(
                    name, self.read(name), key["column"], parent, self.read(parent)
                )
                self._checked_keys[name] = key
        # Mark the folders as published first, since the manifest may exist even if its write reports a failure.
        for folder in self._used_folders():
            self._unpublished.pop(_get_write_root(folder), None)
        self._series.create(self.version + 1, Manifest(self._tables, self.notes))
        self.version, self._committed = self.version + 1, dict(self._tables)
        log.info(
            "%s, version %d: %s",
            self._series.folder,
            self.version,
            ", ".join(self.table_names()),
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace one table, commit, and return the stored rows."""
        self.replace(name, df, partition_by)
        self.commit()
        return self.read(name)

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise LookupError(
                f"no table {name} in version {self.version} of {self.root}"
            )
        return self._tables[name]

    def _used_folders(self) -> set[str]:
        return {
            folder for table in self._tables.values() for folder in table.all_folders
        }

    def _stored_folders(self, name: str) -> list[str]:
        return list(self._tables[name].folders) if name in self else []

    def _add_folders(
        self,
        name: str,
        columns: dict[str, str],
        new_folders: list[str],
        by: str | None = None,
    ) -> None:
        """Add folders to a table, optionally partitioned by column `by`.

        When a partition exceeds `MAX_APPENDS` folders, the smaller half of them is compacted into one.
        """
        folders_by_partition = defaultdict(list)
        for folder in self._stored_folders(name) + new_folders:
            folders_by_partition[by and _get_partition_value(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > MAX_APPENDS:
                folders.sort(key=self._size)
                compaction_df = self._scan(
                    folders[: len(folders) // 2], columns, name if by else None
                )
                folders[: len(folders) // 2] = self._write(name, compaction_df, by)
        self._tables[name] = StoredTable(
            columns, list(chain(*folders_by_partition.values())), by
        )

    def _pending_upserts(self, table: StoredTable) -> DataFrame:
        batches_df = self._scan(table.upserts, table.columns | upserts.BATCH_COLUMNS)
        return (
            batches_df
            if len(table.upserts) == 1
            else upserts.get_latest_records(batches_df, table.key)
        )

    def _fold_upserts(self, name: str) -> None:
        """Compact the upsert batches into one, or merge them into the base table once they reach half its size."""
        table = self._tables[name]
        if 2 * sum(map(self._size, table.upserts)) >= sum(
            map(self._size, table.folders)
        ):
            self.replace(name, self.read(name))
        else:
            self._tables[name] = dataclasses.replace(
                table, upserts=self._write(name, self._pending_upserts(table))
            )

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        """Write `df` to a new folder and return its relative path, or the paths of its partitions."""
        output_folder = ManagedFolder(self.spark, self._path(name), "write=w")
        folder = output_folder.path.removeprefix(self._path(""))
        self._unpublished[folder] = output_folder
        # DataFrames built on the driver, such as a model's terms, are small enough for a single file.
        df = df.coalesce(1) if df.isLocal() else df
        df.write.parquet(self._path(folder), partitionBy=partition_by)
        if partition_by is None:
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in Location(self.spark, self._path(folder)).subfolders()
        ]

    def _scan(
        self,
        folders: Sequence[str],
        columns: Mapping[str, str],
        partition_root: str | None = None,
    ) -> DataFrame:
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        paths = [self._path(folder) for folder in folders]
        if partition_root is None:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._path(partition_root))
            .parquet(*paths)
            .select(*columns)
        )

    def _size(self, folder: str) -> int:
        return Location(self.spark, self._path(folder)).size()

    def _path(self, folder: str) -> str:
        return f"{self.root}/{folder}"


def _get_write_root(folder: str) -> str:
    """Return the `<table>/write=<random>` prefix of `folder`, which may be a partition folder."""
    return "/".join(folder.split("/")[:2])


def _get_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_partition_folders(folders: Sequence[str], values: Sequence) -> list[str]:
    partition_values = set(map(str, values))
    return [
        folder for folder in folders if _get_partition_value(folder) in partition_values
    ]
