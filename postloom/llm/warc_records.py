"""Read and write WARC 1.1 records (ISO 28500) in gzip streams."""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from postloom.llm import files

GZIP_WBITS = 31
INDEX_SUFFIX = ".index.jsonl"
MAX_HEADER_BYTES = 1 << 20
READ_BYTES = 1 << 24

_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when a stream is truncated, is not valid gzip, or contains invalid WARC records."""


@dataclass(frozen=True, slots=True)
class Record:
    """A WARC record as raw bytes: its ``head`` (version line, fields and blank line) and content ``block``."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> "Record":
        """Build a record, omitting null fields and percent-encoding control characters to prevent header injection."""
        lines = (
            f"{name}: {value}" for name, value in fields.items() if value is not None
        )
        escaped = (
            _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
        )
        return cls(
            "\r\n".join(
                ["WARC/1.1", *escaped, f"Content-Length: {len(block)}", "", ""]
            ).encode(),
            block,
        )

    @classmethod
    def from_member(cls, member: bytes) -> "Record":
        data = zlib.decompress(member, GZIP_WBITS)
        block_start = _BLANK_LINE.search(data).end()
        return cls(data[:block_start], data[block_start:-4])

    def __bytes__(self) -> bytes:
        return b"".join([self.head, self.block, b"\r\n\r\n"])

    def fields(self) -> dict[str, str]:
        """Return the header fields, keyed by lowercase name."""
        split_lines = (
            line.partition(":")
            for line in self.head.decode(errors="replace").split("\n")
        )
        return {
            name.lower(): value.strip() for name, colon, value in split_lines if colon
        }

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if present."""
        if not self.block.startswith(b"HTTP/"):
            return self.block
        header_end = _BLANK_LINE.search(self.block)
        return self.block[header_end.end() :] if header_end else b""


def inflate_records(source: BinaryIO) -> Iterator[Record]:
    """Yield records from a single- or multi-member gzip stream, keeping only one in memory at a time."""
    try:
        with gzip.GzipFile(fileobj=source, mode="rb") as stream:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.strip():
                    yield _read_record(line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(str(error)) from error


def _read_record(line: bytes, stream: BinaryIO) -> Record:
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("Expected a WARC record")
    header = bytearray(line)
    while line.strip():
        header += (line := stream.readline(MAX_HEADER_BYTES))
        if not line or len(header) > MAX_HEADER_BYTES:
            raise CorruptArchiveError("A record's header does not end")
    length_match = re.search(rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$", header)
    if not length_match:
        raise CorruptArchiveError("A record does not state its length")
    # Read in chunks so that an incorrect Content-Length cannot trigger an oversized allocation.
    chunks, remaining = [], int(length_match[1])
    while remaining:
        chunks.append(stream.read(min(remaining, READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("A record is cut off")
        remaining -= len(chunks[-1])
    return Record(bytes(header), b"".join(chunks))


def write_whole_stream(address: str, records: Iterable[Record], level: int) -> int:
    """Write all records as a single gzip stream (no random access) and return the record count."""
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    count = 0
    with files.create(address) as archive:
        for count, record in enumerate(records, 1):
            archive.write(compressor.compress(bytes(record)))
        archive.write(compressor.flush())
    return count


def write_members(address: str, records: Iterable[Record], level: int) -> int:
    """Write one gzip member and one sidecar index entry per record, and return the record count."""
    offset = count = 0
    with files.create(address) as archive, files.create(
        address + INDEX_SUFFIX
    ) as index:
        for count, record in enumerate(records, 1):
            member, fields = (
                zlib.compress(bytes(record), level, GZIP_WBITS),
                record.fields(),
            )
            entry = {"offset": offset, "length": len(member)}
            entry |= {
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            archive.write(member)
            index.write(f"{json.dumps(entry)}\n".encode())
            offset += len(member)
    return count
