"""Read `.warc.zst` archives into a DataFrame."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha1, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtide.llm.common.rows import lookup_join
from subtide.llm.warc.format import resolve_filesystem, read_records
from subtide.storage.scratch import materialize

# Maps output column names to the WARC headers they are read from.
HEADER_COLUMNS = {
    "page_id": "Page-ID",
    "url": "WARC-Target-URI",
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to_record": "WARC-Refers-To",
}
BATCH_BYTES = 1 << 22


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in `folder` into one row per record: `HEADER_COLUMNS` and `payload` (empty for revisits).

    Spark lists the files and partitions them by size, and each file is streamed. A corrupt frame raises an error.
    """
    schema = StructType.fromDDL(
        ", ".join([*(f"{name} string" for name in HEADER_COLUMNS), "payload binary"])
    )
    arrow_schema = to_arrow_schema(schema)

    def read_file(path: str) -> Iterator[list[tuple]]:
        filesystem, file_path = resolve_filesystem(path)
        rows, buffered_bytes = [], 0
        with filesystem.open_input_file(file_path) as file:
            for record in read_records(file):
                rows.append(
                    (
                        *map(record.headers.get, HEADER_COLUMNS.values()),
                        record.payload(),
                    )
                )
                buffered_bytes += len(record.block)
                if buffered_bytes >= BATCH_BYTES:
                    yield rows
                    rows, buffered_bytes = [], 0
        if rows:
            yield rows

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for rows in read_file(path):
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=arrow_schema
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
        .select("path")
    )
    return files.mapInArrow(read_partition, schema).withColumn(
        "page_id", col("page_id").cast("long")
    )


def payload_digests(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest (SHA-1), record_type and refers_to for each record.

    Size and digest are computed from the bytes read. A revisit inherits both from the response it references,
    and refers_to is that response's page_id.
    """
    digests = records.withColumns(
        {"bytes": length("payload").cast("long"), "digest": sha1("payload")}
    )
    digests = materialize(digests.drop("payload", "url"))
    responses = digests.where("record_type = 'response'").selectExpr(
        "record_id AS holder",
        "page_id AS holder_page",
        "bytes AS payload_bytes",
        "digest AS payload_digest",
    )
    payload_refs = digests.selectExpr(
        "page_id", "record_type", "coalesce(refers_to_record, record_id) AS holder"
    )
    refers_to = when(col("record_type") == "revisit", col("holder_page")).alias(
        "refers_to"
    )
    resolved = lookup_join(payload_refs, responses, "holder")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )
