"""Serialization and parsing of WARC 1.1 records and `.warc.zst` files."""

import struct
from collections.abc import Iterator
from io import BufferedReader, BytesIO, RawIOBase
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard
from pyarrow import fs

# Magic number and header format of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER_FORMAT = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_HEADERS = b"\r\n\r\n"
READ_BYTES = 1 << 16


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.headers, "Content-Length": len(self.block)}
        lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        return b"".join(
            ["\r\n".join(lines).encode(), END_OF_HEADERS, self.block, END_OF_HEADERS]
        )

    def payload(self) -> bytes:
        """Return the HTTP message body from the content block."""
        return self.block.partition(END_OF_HEADERS)[2]


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the dictionary frame that starts an archive. Generic Zstandard decoders skip it."""
    compressed = zstandard.ZstdCompressor(level=9, write_checksum=True).compress(
        dictionary
    )
    return (
        struct.pack(SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed))
        + compressed
    )


def read_records(file: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Yield records from a seekable archive, starting at the first record or at the frame at `offset`."""
    decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
    if offset is not None:
        file.seek(offset)
    stream = BufferedReader(_FrameReader(file, decompressor))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, not {version[:40]!r}")
        fields = (
            line.decode().partition(":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        headers = {name: value.strip() for name, _, value in fields}
        block = stream.read(int(headers.pop("Content-Length", 0)))
        if stream.read(len(END_OF_HEADERS)) != END_OF_HEADERS:
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield Record(headers, block)


class _FrameReader(RawIOBase):
    """Decompressed stream of consecutive frames. Unlike zstandard's reader, raises if the last frame is truncated."""

    def __init__(self, file: BinaryIO, decompressor: zstandard.ZstdDecompressor):
        self._pieces = self._decompress(file, decompressor)
        self._piece = BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (size := self._piece.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._piece = BytesIO(chunk)
        return size

    @staticmethod
    def _decompress(
        file: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        pending = b""
        while pending := pending or file.read(READ_BYTES):
            frame_decoder = decompressor.decompressobj()
            yield frame_decoder.decompress(pending)
            while not frame_decoder.eof:
                if not (chunk := file.read(READ_BYTES)):
                    raise ValueError("the archive ends inside a frame")
                yield frame_decoder.decompress(chunk)
            pending = frame_decoder.unused_data


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, size = struct.unpack(
        SKIPPABLE_HEADER_FORMAT, file.read(struct.calcsize(SKIPPABLE_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    dict_data = file.read(size)
    is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(dict_data) if is_compressed else dict_data
    )


def resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path string to an Arrow filesystem and path."""
    scheme, _, rest = hadoop_path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
