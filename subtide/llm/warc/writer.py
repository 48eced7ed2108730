"""Write pages as dictionary-compressed WARC files, deduplicating payloads with revisit records."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    length,
    lit,
    sha1,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtide.llm.common.rows import lookup_join, deterministic_uniform, utf8_bytes
from subtide.llm.warc.format import (
    REVISIT_PROFILE,
    Record,
    dictionary_frame,
    resolve_filesystem,
)
from subtide.operators.skew import get_shuffle_partitions
from subtide.storage.files import Location
from subtide.storage.scratch import materialize

INDEX_FOLDER = "_index"
INDEX_SCHEMA = "page_id long, url string, record_type string, file string, offset long, length long"
CAPTURE_TYPE = "struct<page_id: long, url: string, digest: string>"
# Dictionary training: maximum bytes per sampled payload, and the approximate minimum number of samples.
SAMPLE_BYTES = 1 << 15
MIN_SAMPLES = 32


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 28,
    dictionary_bytes: int = 112_640,
    sample_records: int = 1000,
    level: int = 3,
    run_records: int = 10_000,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) to a new `folder` and return the index (`INDEX_SCHEMA`).

    The payload is the UTF-8 encoded html. Among identical payloads of at least `min_revisit_bytes`, the one with
    the largest page_id is written as a response and the rest as revisits. The dictionary is trained on a hash-based
    sample of at most `sample_records` records. Tasks write files of about `archive_bytes` to any filesystem that
    Arrow supports. The index is written last, to the `_index` subfolder, and records the location of each frame.

    Null html becomes an empty payload, a null url becomes `about:blank`, and a null ID sorts lowest. Ties are broken
    by the largest url. Each duplicate row gets its own record, and revisits can only reference the first; duplicates
    are distributed across tasks in runs of `run_records`. Long pages are never truncated, other columns are
    ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    # Cast the key to its exact stored type so the join reuses the deduplication partitioning without a second shuffle.
    capture_key = struct("page_id", "url", sha1(utf8_bytes("html"))).cast(CAPTURE_TYPE)
    captures = pages.select(
        capture_key.alias("capture"), utf8_bytes("html").alias("payload")
    )
    revisit_plan = materialize(_plan_revisits(captures, min_revisit_bytes))
    dictionary = _train_dictionary(
        captures, revisit_plan, date, dictionary_bytes, sample_records
    )
    writer = ArchiveWriter(target.absolute(), dictionary, level, archive_bytes)
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (
            (row["capture"], record)
            for row in rows
            for record in _build_records(date, **row)
        )
        for entries in writer.write(
            f"part-{TaskContext.get().partitionId():05}", records
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*entries)], schema=arrow_schema
            )

    # A deterministic order makes task retries idempotent: they write the same bytes to the same file names.
    runs = _split_into_runs(
        captures.dropDuplicates(["capture"]).join(revisit_plan, "capture"), run_records
    )
    sorted_runs = runs.sortWithinPartitions("capture", "first_copy")
    sorted_runs.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/{INDEX_FOLDER}/records"
    )
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX_FOLDER}/records")


def _plan_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each distinct capture with its number of `copies` and, if its payload is deduplicated, the `original`."""
    counts = captures.groupBy("capture", length("payload").alias("bytes")).agg(
        count("*").alias("copies")
    )
    counts = materialize(counts).withColumn("digest", col("capture.digest"))
    by_digest = counts.where(col("bytes") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max("capture").alias("original"), F.sum("copies").alias("records")
    ).where("records > 1")
    return lookup_join(counts, originals, "digest").select(
        "capture", "copies", "original"
    )


def _split_into_runs(captures: DataFrame, run_records: int) -> DataFrame:
    """Split each capture into runs of `copies` starting at `first_copy`. Only multi-run captures are reshuffled."""
    single_run = captures.where(col("copies") <= run_records).withColumn(
        "first_copy", lit(0).cast("long")
    )
    multi_run = (
        captures.where(col("copies") > run_records)
        .withColumn(
            "first_copy", expr(f"explode(sequence(0, copies - 1, {run_records}))")
        )
        .withColumn("copies", expr(f"least(copies - first_copy, {run_records})"))
    )
    return single_run.unionByName(
        multi_run.repartition(
            get_shuffle_partitions(captures.sparkSession), "capture", "first_copy"
        )
    )


def _train_dictionary(
    captures: DataFrame,
    revisit_plan: DataFrame,
    date: str,
    size: int,
    sample_records: int,
) -> bytes:
    """Train a Zstandard dictionary, sampling only responses so heavily duplicated pages are not overrepresented."""
    responses = revisit_plan.where("original IS NULL OR original = capture").select(
        "capture"
    )
    sampled_keys = responses.orderBy(deterministic_uniform("capture"), "capture").limit(
        sample_records
    )
    truncated = captures.select(
        "capture", substring("payload", 1, SAMPLE_BYTES).alias("payload")
    )
    rows = (
        truncated.join(broadcast(sampled_keys), "capture", "left_semi")
        .distinct()
        .toArrow()
        .to_pylist()
    )
    placeholder_row = {
        "capture": {"page_id": None, "url": None, "digest": ""},
        "payload": b"",
    }
    samples = sorted(
        record.to_bytes()
        for row in [placeholder_row, *rows]
        for record in _build_records(date, **row)
    )
    # Fixing the segment size (k) and d-mer size (d) skips the trainer's search over these parameters.
    return zstandard.train_dictionary(
        size, samples * -(-MIN_SAMPLES // len(samples)), k=512, d=8
    ).as_bytes()


def _build_records(
    date: str,
    capture: dict,
    payload: bytes,
    copies: int = 1,
    original: dict | None = None,
    first_copy: int = 0,
) -> Iterator[Record]:
    """Yield one record per copy of a capture. If `original` is set, all but the original's first copy are revisits."""

    def make_record_id(capture_key: dict, copy_index: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((date, *capture_key.values(), copy_index))).urn}>"

    def make_target_uri(capture_key: dict) -> str:
        return quote(capture_key["url"] or "about:blank", safe=punctuation)

    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    for copy_index in range(first_copy, first_copy + copies):
        is_revisit = original is not None and (copy_index > 0 or original != capture)
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": make_record_id(capture, copy_index),
            "WARC-Date": date,
            "WARC-Target-URI": make_target_uri(capture),
            "WARC-Payload-Digest": f"sha1:{capture['digest']}",
            "Content-Type": "application/http; msgtype=response",
        }
        if capture["page_id"] is not None:
            headers["Page-ID"] = str(capture["page_id"])
        if is_revisit:
            headers["WARC-Profile"] = REVISIT_PROFILE
            headers["WARC-Refers-To"] = make_record_id(original, 0)
            headers["WARC-Refers-To-Target-URI"] = make_target_uri(original)
            headers["WARC-Refers-To-Date"] = date
        yield Record(headers, http_headers if is_revisit else http_headers + payload)


class ArchiveWriter:
    """Streams records into numbered archives. Each file is written to a temporary path and renamed when complete."""

    def __init__(self, folder: str, dictionary: bytes, level: int, archive_bytes: int):
        self._folder = folder
        self._dictionary = dictionary
        self._level = level
        self._archive_bytes = archive_bytes
        self._leading_frame = dictionary_frame(dictionary)

    def write(
        self, prefix: str, records: Iterable[tuple[dict, Record]]
    ) -> Iterator[list[tuple]]:
        """Write (capture, record) pairs and yield the index entries (`INDEX_SCHEMA`) of each completed file."""
        filesystem, folder = resolve_filesystem(self._folder)
        filesystem.create_dir(folder)
        for file_number, frames in groupby(
            self._frames(records), key=lambda entry: entry[0]
        ):
            filename = f"{prefix}-{file_number:04}.warc.zst"
            temp_path = f"{folder}/.{uuid4().hex}.draft"
            entries = []
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                offset = file.write(self._leading_frame)
                for _, metadata, frame in frames:
                    entries.append((*metadata, filename, offset, len(frame)))
                    offset += file.write(frame)
            filesystem.move(temp_path, f"{folder}/{filename}")
            yield entries

    def _frames(
        self, records: Iterable[tuple[dict, Record]]
    ) -> Iterator[tuple[int, tuple, bytes]]:
        dictionary = zstandard.ZstdCompressionDict(self._dictionary)
        compressor = zstandard.ZstdCompressor(
            self._level, dict_data=dictionary, write_checksum=True
        )
        bytes_written = 0
        for capture, record in records:
            frame = compressor.compress(record.to_bytes())
            metadata = (capture["page_id"], capture["url"], record.headers["WARC-Type"])
            yield bytes_written // self._archive_bytes, metadata, frame
            bytes_written += len(frame)
