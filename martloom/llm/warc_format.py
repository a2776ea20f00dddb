"""The bytes of WARC 1.1 files, written and read a chunk at a time inside a task."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CHUNK_BYTES = 2**16

_VERSION, _END_OF_LINE = "WARC/1.1", "\r\n"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 2**20
_CORRUPTION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


class MalformedRecord(Exception):
    """Bytes that are no WARC record. The message is the fault."""


def write_record(
    file: BinaryIO,
    fields: Mapping[str, str | None],
    preamble: bytes,
    payload: memoryview,
    level: int,
) -> None:
    """Append a record as a gzip member of its own, without its null fields. Its block is the preamble and payload."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = _END_OF_LINE.join(
        [_VERSION, *lines, f"Content-Length: {len(preamble) + len(payload)}", "", ""]
    )
    deflate = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    file.write(deflate.compress(header.encode() + preamble))
    for start in range(0, len(payload), CHUNK_BYTES):
        file.write(deflate.compress(payload[start : start + CHUNK_BYTES]))
    file.write(deflate.compress(_END_OF_RECORD) + deflate.flush())


def format_digest(sha1: str) -> str:
    """A hexadecimal SHA-1 as WARC headers give it."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()


def read_chunks(file: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    """The chunks of all records in a plain or gzipped file. Damage ends it, with a last chunk that names the fault."""
    stream = (
        gzip.GzipFile(fileobj=file) if file.peek(2).startswith(_GZIP_MAGIC) else file
    )
    for number in itertools.count():
        place = {"record_no": number, "chunk_no": 0}
        try:
            if (fields := _read_fields(stream)) is None:
                return
            place["record_id"] = fields.get("warc-record-id")
            for chunk in _read_block(stream, fields, chunk_bytes):
                yield place | chunk
                place["chunk_no"] += 1
        except (MalformedRecord, *_CORRUPTION_ERRORS) as error:
            yield place | {
                "last": True,
                "fault": (
                    str(error) if isinstance(error, MalformedRecord) else "damaged_gzip"
                ),
            }
            return


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    """The next record's header by lower-case name, or None at the end of the file."""
    while (version := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise MalformedRecord("not_a_record")
    header, complete = _read_header(stream, _MAX_HEADER_BYTES)
    fields, name = {}, ""
    for line in header.decode(errors="replace").rstrip().split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip()
        else:
            name, value = line.partition(":")[::2]
            fields[name := name.strip().lower()] = value.strip()
    if (
        not complete
        or not (length := fields.get("content-length", "")).isdecimal()
        or len(length) > 19
    ):
        raise MalformedRecord("broken_header")
    return fields


def _read_header(stream: BinaryIO, limit: int) -> tuple[bytes, bool]:
    """At most ``limit`` bytes up to and with a blank line, and whether there was one."""
    header = bytearray()
    while len(header) < limit and (line := stream.readline(limit - len(header))):
        header += line
        if line in (b"\r\n", b"\n"):
            return bytes(header), True
    return bytes(header), False


def _read_block(
    stream: BinaryIO, fields: dict[str, str], chunk_bytes: int
) -> Iterator[dict]:
    left = int(fields["content-length"])
    preamble = b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        preamble = _read_header(stream, min(left, _MAX_HEADER_BYTES))[0]
    left -= len(preamble)
    digest = hashlib.sha1(usedforsecurity=False)
    size = 0
    while True:
        data = stream.read(min(left, chunk_bytes))
        if left and not data:
            raise MalformedRecord("cut_off")
        digest.update(data)
        left, size = left - len(data), size + len(data)
        chunk = {
            "data": data,
            "bytes_so_far": size,
            "digest_so_far": digest.hexdigest(),
            "last": not left,
        }
        if not left:
            fault = (
                None if _digest_matches(fields, digest.hexdigest()) else "wrong_digest"
            )
            yield chunk | {
                "fields": list(fields.items()),
                "http_header": preamble.decode("latin-1"),
                "fault": fault,
            }
            return
        yield chunk


def _digest_matches(fields: dict[str, str], sha1: str) -> bool:
    """A revisit declares the digest of a payload that it does not hold, and so does a record that was cut short."""
    declared = fields.get("warc-payload-digest", "").lower()
    partial = (
        fields.get("warc-type") == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    return (
        partial
        or not declared.startswith("sha1:")
        or declared in (f"sha1:{sha1}", format_digest(sha1).lower())
    )
