"""Versioned JSON manifests that map each published table to its Parquet folders."""

import dataclasses
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from subtide.storage.files import Location


@dataclasses.dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders, with paths relative to the warehouse root.

    Rows in the `upserts` batch folders replace the rows in `folders` that have the same `key`.
    """

    columns: dict[str, str]
    folders: Sequence[str] = ()
    partition_by: str | None = None
    key: Sequence[str] = ()
    upserts: Sequence[str] = ()

    @property
    def all_folders(self) -> list[str]:
        return [*self.folders, *self.upserts]


@dataclasses.dataclass
class Manifest:
    """A snapshot of all tables. `notes` holds small JSON metadata values, such as a job's last processed batch."""

    tables: dict[str, StoredTable] = dataclasses.field(default_factory=dict)
    notes: dict = dataclasses.field(default_factory=dict)


class ManifestSeries:
    """The manifests in one folder, numbered consecutively from 1. Version 0 is empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def read(self, version: int) -> Manifest:
        if version == 0:
            return Manifest()
        payload = json.loads(self._file(version).read_text())
        return Manifest(
            {name: StoredTable(**table) for name, table in payload["tables"].items()},
            payload["notes"],
        )

    def create(self, version: int, manifest: Manifest) -> None:
        """Write a manifest atomically, raising `FileExistsError` if another writer already created this version."""
        self._file(version).create_text(
            json.dumps(dataclasses.asdict(manifest), indent=1)
        )

    def latest_version(self) -> int:
        """Find the latest version by binary search, since streaming jobs produce too many manifests to list."""
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return low

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self.folder}/{version:08d}.json")
