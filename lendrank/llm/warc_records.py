"""Serialization and parsing of WARC 1.1 records, and streaming I/O for archive files."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from lendrank.errors import LendrankError

END_OF_HEADER = END_OF_RECORD = b"\r\n\r\n"
# The WARC 1.1 profile URI for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CHUNK_BYTES = 1 << 20


class DamagedArchiveError(LendrankError):
    """Raised when an archive is truncated or its content does not match its headers."""


@dataclass(frozen=True)
class Record:
    """A WARC record: the raw header, and a content block streamed in chunks to keep memory use bounded."""

    header: bytes
    block: Iterator[bytes]

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> "Record":
        """Build a record from header fields and a content block, omitting fields that are None."""
        fields = {**fields, "Content-Length": len(block)}
        lines = [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
        return cls("\r\n".join(lines).encode() + END_OF_HEADER, iter([block]))

    def fields(self) -> dict[str, str]:
        """Return the header fields, keyed by lowercase name."""
        return {name.lower(): value for name, value in self._stored_fields().items()}

    def as_revisit(self, original_id: str) -> "Record":
        """Convert this response to a revisit record that omits the payload and refers to `original_id`."""
        excluded_names = {"warc-type", "warc-block-digest", "content-length"}
        retained_fields = {
            name: value
            for name, value in self._stored_fields().items()
            if name.lower() not in excluded_names
        }
        revisit_fields = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
        }
        http_header = next(self.block, b"").partition(END_OF_HEADER)[0] + END_OF_HEADER
        return Record.of(
            {"WARC-Type": "revisit"} | retained_fields | revisit_fields, http_header
        )

    def write_to(self, stream: BinaryIO) -> None:
        """Write the record to a stream, consuming its `block` iterator."""
        stream.write(self.header)
        stream.writelines(self.block)
        stream.write(END_OF_RECORD)

    def _stored_fields(self) -> dict[str, str]:
        lines = (
            line.partition(":")
            for line in self.header.decode(errors="replace").split("\n")[1:]
        )
        return {name.strip(): value.strip() for name, colon, value in lines if colon}


def read_records(compressed_stream: BinaryIO, archive_name: str) -> Iterator[Record]:
    """Yield the records of a single- or multi-member gzip stream, decompressing it in one sequential pass."""
    with gzip.GzipFile(fileobj=compressed_stream, mode="rb") as stream:
        while header := _read_header(stream, archive_name):
            content_length = Record(header, iter(())).fields().get("content-length", "")
            if not (header.startswith(b"WARC/") and content_length.isdecimal()):
                raise DamagedArchiveError(
                    f"{archive_name} has {header[:40]!r} where a WARC header should be."
                )
            block = _read_block(stream, int(content_length), archive_name)
            yield Record(header, block)
            for _ in block:
                pass


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, the conventional WARC digest format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


class StagedFile:
    """A file written to a hidden path and renamed on completion, so a failed task never exposes partial output."""

    def __init__(self, directory: str):
        self.folder = directory
        self._file_system, self._path = _resolve_filesystem(directory)
        self._hidden = f"{self._path}/.{uuid.uuid4().hex}.partial"
        self.stream = self._file_system.open_output_stream(
            self._hidden, compression=None, buffer_size=_CHUNK_BYTES
        )

    def publish(self, name: str) -> str:
        """Close the file, rename it to `name`, and return its URI."""
        self.stream.close()
        self._file_system.move(self._hidden, f"{self._path}/{name}")
        return f"{self.folder}/{name}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _read_header(stream: BinaryIO, archive_name: str) -> bytes:
    """Read the next header, including its terminating blank line. Return empty bytes at EOF."""
    lines: list[bytes] = []
    while line := _read_decompressed(stream.readline, _CHUNK_BYTES, archive_name):
        if line.strip() or lines:
            lines.append(line)
            if not line.strip() or not lines[0].startswith(b"WARC/"):
                break
    return b"".join(lines)


def _read_block(
    stream: BinaryIO, remaining_bytes: int, archive_name: str
) -> Iterator[bytes]:
    while remaining_bytes:
        chunk = _read_decompressed(
            stream.read, min(remaining_bytes, _CHUNK_BYTES), archive_name
        )
        if not chunk:
            raise DamagedArchiveError(f"{archive_name} ends in the middle of a record.")
        remaining_bytes -= len(chunk)
        yield chunk


def _read_decompressed(read_fn, size: int, archive_name: str) -> bytes:
    try:
        return read_fn(size)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise DamagedArchiveError(
            f"{archive_name} is not a whole gzip stream: {error}"
        ) from error
