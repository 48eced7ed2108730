"""Write streaming queries to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from subtide.sources.crm import Crm
from subtide.sources.schemas import Table
from subtide.storage.files import Location
from subtide.storage.warehouse import Warehouse

# Split a large backlog into several micro-batches so that an interruption loses at most one batch of work.
FILES_PER_BATCH = 2_000

# State grows with the number of distinct IDs, so store it on disk and upload only the changelog for each batch.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class Feed:
    """Streams the CRM export in `data_dir` into a warehouse.

    Without an `interval`, a run processes all available files, at most `max_files` per table per batch,
    and then stops. With a trigger `interval` such as '1 minute', it runs until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        max_files: int = FILES_PER_BATCH,
        interval: str | None = None,
    ):
        self.spark = spark
        self.crm = Crm(spark, data_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self._max_files = max_files
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def stream(self, table: Table) -> DataFrame:
        """Read a table as a stream using its declared schema."""
        return self.crm.stream(table, self._max_files)

    def pin(self, name: str, **parameters: object) -> None:
        """Record a table's parameters and raise if they change on resume, as rows not updated would be wrong."""
        pinned = self.warehouse.notes.setdefault("stream_parameters", {}).setdefault(
            name, parameters
        )
        if pinned != parameters:
            raise ValueError(
                f"{name} was started with {pinned}; use a new output folder for {parameters}"
            )

    def run(
        self,
        name: str,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame], None],
    ) -> None:
        """Write each micro-batch of `df` to the warehouse with `write_batch`, resuming from checkpoint `name`.

        The batch ID is committed together with the batch's output. If Spark replays a committed batch after
        a restart, it goes to the noop sink, because Spark must still evaluate it to rebuild its state.
        """
        last_batch_ids = self.warehouse.notes.setdefault("stream_batches", {})
        checkpoint = Location(self.spark, f"{self.warehouse.root}/_checkpoints/{name}")
        if name in last_batch_ids and not checkpoint.exists():
            raise RuntimeError(
                f"the checkpoint of {name} is missing, so it is unknown which files its tables hold"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < last_batch_ids.get(name, 0):
                raise RuntimeError(f"the checkpoint of {name} is older than its tables")
            if batch_id == last_batch_ids.get(name):
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df)
                last_batch_ids[name] = batch_id
                self.warehouse.commit()

        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**self._trigger)
            .foreachBatch(commit_batch)
        )
        with _SETTINGS_LOCK, _apply_state_defaults(self.spark):
            query = writer.option("checkpointLocation", checkpoint.path).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(
        self, name: str, df: DataFrame, key_cols: Sequence[str], keep: str = "true"
    ) -> DataFrame:
        """Materialize a streaming aggregate as a table, upserting only the keys that each batch changes."""
        self.warehouse.declare(name, df)
        self.run(
            name,
            df,
            "update",
            lambda batch_df: self.warehouse.upsert(name, batch_df, key_cols, keep),
        )
        return self.warehouse.read(name)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `STATE_DEFAULTS` not set on the session. A query copies the config when it starts."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
