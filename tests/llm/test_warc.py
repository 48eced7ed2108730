"""Tests that WARC archives follow the format specification and round-trip without data loss."""

import hashlib
import struct
from datetime import UTC, datetime
from io import BytesIO
from pathlib import Path

import duckdb
import pytest
import zstandard

from subtide.llm import jobs
from subtide.llm.tables import read_table
from subtide.llm.warc.format import Record, read_records
from subtide.llm.warc.reader import payload_digests, read_archives
from subtide.llm.warc.writer import ArchiveWriter, write_archives
from subtide.operators.frames import create_local_df
from tests.llm.support import TextGenerator, with_conflicting_columns
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 6, 30, tzinfo=UTC)


def run_reference_sql(pages_df) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("pages", pages_df.select("page_id", "html").toArrow())
    return connection.sql(jobs.PAGE_ARCHIVE_SQL).fetchall()


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Archive pages that share long boilerplate, and return the pages, archive directory and index rows."""
    generator = TextGenerator()
    boilerplate = TextGenerator("sh").text(200)
    pages = {
        page_id: f"<p>{generator.text(40)}\r\n\r\nWARC/1.1\r\n</p>{boilerplate}"
        for page_id in range(300)
    }
    pages_df = create_local_df(
        spark,
        [
            (page_id, f"http://a.example/{page_id}", page)
            for page_id, page in pages.items()
        ],
        PAGE_SCHEMA,
    )
    archive_dir = tmp_path_factory.mktemp("warc") / "100% new"
    index_df = write_archives(
        pages_df,
        str(archive_dir),
        CAPTURED_AT,
        archive_bytes=30_000,
        sample_records=100,
    )
    return pages, archive_dir, index_df.collect()


def test_payloads_round_trip(spark, archived):
    pages, archive_dir, index = archived
    records = read_archives(spark, str(archive_dir)).collect()
    assert {row.page_id: row.payload.decode() for row in records} == pages and len(
        records
    ) == len(pages)
    assert len({row.file for row in index}) > 1
    assert {path.name for path in archive_dir.iterdir()} == {
        "_index",
        *(row.file for row in index),
    }


def test_archive_has_leading_dictionary_and_one_zstd_frame_per_record(archived):
    pages, archive_dir, index = archived
    size_without_dictionary = 0
    for entry in index:
        data = (archive_dir / entry.file).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        frame = data[entry.offset : entry.offset + entry.length]
        header = zstandard.get_frame_parameters(frame)
        assert (
            magic == 0x184D2A5D
            and header.has_checksum
            and header.dict_id == dictionary.dict_id() != 0
        )

        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and b"Date: 2024-06-30T00:00:00Z" in record
        )
        assert record.endswith(pages[entry.page_id].encode() + b"\r\n\r\n")
        assert next(read_records(BytesIO(data), entry.offset)).to_bytes() == record
        size_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < size_without_dictionary / 2


def test_rejects_corrupted_or_truncated_archive(archived):
    _, archive_dir, index = archived
    data = (archive_dir / index[0].file).read_bytes()
    # Simulate corruption by flipping a bit or truncating the file.
    for corrupted in (data[:-2] + bytes([data[-2] ^ 1]) + data[-1:], data[:-40]):
        with pytest.raises((zstandard.ZstdError, ValueError)):
            list(read_records(BytesIO(corrupted)))


def test_reads_archive_without_dictionary():
    records = [Record({"WARC-Type": "resource"}, block) for block in (b"", b"one\r\n")]
    assert (
        list(
            read_records(
                BytesIO(
                    b"".join(
                        zstandard.compress(record.to_bytes()) for record in records
                    )
                )
            )
        )
        == records
    )


def test_failed_task_leaves_no_archive_and_retries_are_idempotent(spark, tmp_path):
    def generate_records(fail_at):
        for page_id in range(3):
            if page_id == fail_at:
                raise InterruptedError
            yield {"page_id": page_id, "url": None}, Record(
                {"WARC-Type": "response", "Page-ID": str(page_id)}, b""
            )

    writer = ArchiveWriter(
        f"file:{tmp_path}", b"a dictionary of raw content", 3, 1 << 20
    )
    with pytest.raises(InterruptedError):
        list(writer.write("part-0", generate_records(2)))
    assert read_archives(spark, str(tmp_path)).count() == 0
    assert list(writer.write("part-0", generate_records(3))) == list(
        writer.write("part-0", generate_records(3))
    )
    assert [row.page_id for row in read_archives(spark, str(tmp_path)).collect()] == [
        0,
        1,
        2,
    ]


def test_revisit_records_match_reference_for_edge_cases_and_many_duplicates(
    at_scale, output_dir
):
    url = "http://a.example/"
    large_html = "é" * 500
    small_html = "x" * 999
    duplicate_html = "y" * 2_000
    rows = [
        (1, url, large_html),
        (7, None, large_html),
        (7, None, large_html),
        (None, url, large_html),
        (2, url, small_html),
        (3, url, small_html),
    ]
    rows += [
        (3, url, small_html),
        (None, None, None),
        (4, "http://a.example/é x\r\nWARC-Type: forged", ""),
    ]
    rows += [
        (4, url, TextGenerator().text(300_000)),
        *[(page_id, url, duplicate_html) for page_id in range(100, 2_600)],
    ]
    pages_df = with_conflicting_columns(create_local_df(at_scale, rows, PAGE_SCHEMA))
    write_archives(pages_df, output_dir)
    records_df = read_archives(at_scale, output_dir)
    assert records_df.select("record_id").distinct().count() == len(rows)
    digests = payload_digests(records_df).collect()
    assert_same_rows(digests, run_reference_sql(pages_df))
    assert (
        1,
        1_000,
        hashlib.sha1(large_html.encode()).hexdigest(),
        "revisit",
        7,
    ) in digests


def test_empty_input_writes_no_archive_and_existing_output_is_rejected(
    spark, output_dir
):
    pages_df = create_local_df(spark, [], PAGE_SCHEMA)
    assert write_archives(pages_df, output_dir).collect() == []
    assert payload_digests(read_archives(spark, output_dir)).collect() == []
    assert not list(Path(output_dir).glob("*.warc.zst"))
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_job_matches_reference_sql(spark, sample):
    assert_same_rows(
        jobs.page_archive(spark, sample).collect(),
        run_reference_sql(read_table(spark, sample, "pages")),
    )


def test_duplicate_rows_are_distributed_across_write_tasks(spark, output_dir):
    pages_df = spark.range(2_005).selectExpr(
        "1L AS page_id", "'http://example.org/' AS url", "repeat('x', 1000) AS html"
    )
    index_df = write_archives(pages_df, output_dir, run_records=20)
    assert (
        max(count for _, count in index_df.groupBy("file").count().collect())
        < 2_005 / 3
    )
    records = read_archives(spark, output_dir).collect()
    (response_id,) = [
        record.record_id for record in records if record.record_type == "response"
    ]
    assert len({record.record_id for record in records}) == len(records) == 2_005
    assert {record.refers_to_record for record in records} == {None, response_id}
