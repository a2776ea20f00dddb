"""Extract zip archives inside a task, since Spark has no built-in zip reader."""

from __future__ import annotations

import codecs
import io
import itertools
import lzma
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

TEXT_SUFFIX = ".txt"

Members = list[tuple[str, Iterable[str]]]

_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CHUNK_BYTES = 2**20
_BATCH_CHARACTERS = 2**22
# Prevents whitespace from collapsing across member boundaries. Text normalisation removes it afterwards.
_MEMBER_SEPARATOR = "\0"
_TOKEN_BETWEEN_SPACES = re.compile(r"\s(\S+)\s+")


class UnreadableArchive(Exception):
    """Raised when an archive cannot be read. The message is the reason code."""


def read_text_members(data: bytes | None) -> Members:
    """Return the name and text chunks of each text member, in archive order.

    The whole archive is validated before any chunk is returned. Small archives stay in memory after validation.
    Large ones are decompressed again lazily, so memory usage does not grow with the uncompressed size.
    """
    if data is None:
        raise UnreadableArchive("no_content")
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except _CORRUPTION_ERRORS as error:
        raise UnreadableArchive("incomplete_zip") from error
    entries = archive.infolist()
    # In a truncated archive, the central directory of a nested zip can be mistaken for the outer one.
    if data.startswith(b"PK\x03\x04") and all(entry.header_offset for entry in entries):
        raise UnreadableArchive("incomplete_zip")
    text_entries = [entry for entry in entries if entry.filename.endswith(TEXT_SUFFIX)]
    try:
        if sum(entry.file_size for entry in text_entries) <= _CHUNK_BYTES:
            return [
                (entry.filename, list(_iter_text_chunks(archive, entry)))
                for entry in text_entries
            ]
        for entry in text_entries:
            deque(_iter_text_chunks(archive, entry), maxlen=0)
    except UnicodeDecodeError as error:
        raise UnreadableArchive("not_utf8") from error
    except _CORRUPTION_ERRORS as error:
        raise UnreadableArchive("damaged_member") from error
    return [
        (entry.filename, _iter_text_chunks(archive, entry)) for entry in text_entries
    ]


def _iter_text_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[str]:
    with archive.open(entry) as member:
        yield from codecs.iterdecode(
            iter(lambda: member.read(_CHUNK_BYTES), b""), "utf-8"
        )


def member_rows(members: Members) -> Iterator[dict]:
    """Yield one row per archive member."""
    for member_no, (name, chunks) in enumerate(members, start=1):
        yield {"member_no": member_no, "member_name": name, "text": "".join(chunks)}


def passage_rows(members: Members, length: int) -> Iterator[dict]:
    """Concatenate the members and split the text at whitespace into passages of about ``length`` characters.

    Passages are numbered from 0, and consecutive passages overlap by one token.
    """
    passage_no, buffer = 0, ""
    for _, chunks in members:
        for chunk in itertools.chain(chunks, [_MEMBER_SEPARATOR]):
            buffer += chunk
            while overlap := _TOKEN_BETWEEN_SPACES.search(buffer, length):
                yield {"passage_no": passage_no, "text": buffer[: overlap.end(1)]}
                passage_no = passage_no + 1
                buffer = buffer[overlap.start(1) :]
    yield {"passage_no": passage_no, "text": buffer}


def unpack(
    batches: Iterable[pa.RecordBatch],
    to_rows: Callable[[Members], Iterator[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Extract batches of archives into batches of rows. An unreadable archive yields one row with a ``reason``."""
    buffered_rows, buffered_chars = [], 0
    for batch in batches:
        for archive_id, data in zip(
            batch["archive_id"].to_pylist(), batch["zip_bytes"]
        ):
            try:
                rows = to_rows(read_text_members(data.as_py()))
            except UnreadableArchive as error:
                rows = [{"reason": str(error)}]
            for row in rows:
                buffered_rows.append({"archive_id": archive_id, **row})
                buffered_chars += len(row.get("text", ""))
                if buffered_chars >= _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                    buffered_rows, buffered_chars = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_chars = [], 0
