"""Write pages to WARC (web archive) files, and read WARC files into a DataFrame of payload chunks.

Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS), so neither a file nor a record has to fit in
memory. Each file is written or read by a single task, because gzip is not splittable.
"""

from __future__ import annotations

import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martloom.llm.frames import quoted_col, join_results
from martloom.llm.warc_format import (
    CHUNK_BYTES,
    format_digest,
    read_chunks,
    write_record,
)
from martloom.operators.groups import (
    compute_group_stats,
    join_group_stats,
    with_group_stats,
)
from martloom.sources import files
from martloom.sources.workspace import materialize_lookup

PAGE_FIELD = "Page-ID"
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "last": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "fault": pa.string(),
    }
)

# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BUFFER_BYTES = 2**20
_BATCH_BYTES, _BATCH_ROWS = 2**23, 2000


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1000,
    captured: datetime | None = None,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new folder. Return a manifest of each ``archive`` path and its ``records`` count.

    Each task writes one ``.warc.gz`` file at gzip compression ``level``. Payloads of at least ``revisit_bytes`` are
    deduplicated: the page with the largest id is stored as a response record and the others as revisit records that
    refer to it. Each record stores its page id in the ``Page-ID`` header.

    Null payloads are written as empty, null URLs become ``about:blank``, and invalid URL characters are
    percent-encoded. A page with a null id is always a response. Duplicate rows produce duplicate records. Other
    columns are not read, and empty input produces no archives. Each file is written to a temporary path and renamed
    once complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    payload = F.coalesce(quoted_col(payload_column).cast("binary"), F.lit(b""))
    url = F.coalesce(quoted_col(url_column).cast("string"), F.lit("about:blank"))
    pages = pages.select(
        quoted_col(id_column).alias("id"), url.alias("url"), payload.alias("payload")
    )
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256))).withColumn(
        "record_id", _record_id()
    )

    candidates = pages.where(
        F.col("id").isNotNull() & (F.length("payload") >= revisit_bytes)
    )
    candidates = materialize_lookup(
        candidates.select("id", "content", "record_id", "url")
    )
    aggregations = F.max(F.struct("id", "record_id", "url")).alias("response"), F.min(
        "id"
    ).alias("first")
    duplicates = with_group_stats(
        candidates, ["content"], "id", *aggregations, having="first != response.id"
    )
    revisits = (
        duplicates.where("id != response.id")
        .select("id", "content", "response")
        .distinct()
    )
    records = join_results(
        pages, revisits, "revisit", id=F.col("id"), content=F.col("content")
    ).selectExpr(
        "string(id) AS id",
        "record_id",
        "url",
        "sha1(payload) AS sha1",
        "revisit.response.record_id AS response_id",
        "revisit.response.url AS response_url",
        "payload",
    )
    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archive, folder=files.make_folder(spark, folder), date=date, level=level
    )
    manifest = materialize_lookup(
        records.mapInArrow(write_partition, "archive string, records bigint")
    )
    files.write_success_marker(spark, folder)
    return manifest


def read_warc(
    spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files at ``path``, returning one row per payload chunk.

    Each row has ``archive``, ``record_no``, ``record_id``, a zero-based ``chunk_no``, up to ``chunk_bytes`` of
    ``data``, and the running length and SHA-1 of the payload. A record's ``last`` chunk (empty for an empty payload)
    also has its header ``fields``, keyed by lowercase name, and its ``http_header``. Its ``fault`` reports a digest
    mismatch or a corrupt file. Once corruption is found, the rest of that file is skipped.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk must hold at least one byte")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    read_partition = partial(_read_archives, chunk_bytes=chunk_bytes)
    return (
        reader.load(path)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))
    )


def summarise_warc_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record. Revisits take ``payload_bytes`` and ``payload_digest`` from the referenced record.

    ``refers_to`` is that record's ``page_id``. If the record is not in ``chunks``, all three columns are null.
    """
    records = chunks.where("last").selectExpr(
        "archive",
        "record_no",
        "record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS url",
        f"fields['{PAGE_FIELD.lower()}'] AS page_id",
        "fault",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
        "IF(fields['warc-type'] = 'revisit', coalesce(fields['warc-refers-to'], ''), NULL) AS original",
    )
    records = materialize_lookup(records)
    originals = records.where("original IS NULL")
    revisits = records.where("original IS NOT NULL").drop(
        "payload_bytes", "payload_digest"
    )
    payloads = originals.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    referenced_ids = compute_group_stats(revisits, ["original"], "record_no")
    referenced_payloads = referenced_ids.join(
        payloads.dropDuplicates(["original"]), "original", "left"
    )
    resolved_revisits = join_group_stats(
        revisits, referenced_payloads, ["original"], "record_no"
    )
    return originals.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "original"
    )


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response before that is written."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col("id").cast("string"), "url", F.hex("content"))
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, "/:@")))


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for page in zip(batch.drop_columns("payload").to_pylist(), batch["payload"])
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, folder_path = _resolve_file_system(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{folder_path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for record_count, (page, payload) in enumerate(
            itertools.chain([first_page], pages), start=1
        ):
            body = memoryview(payload.as_buffer())
            stored_body = body[:0] if page["response_id"] else body
            write_record(
                file,
                _build_header_fields(page, date),
                _HTTP_HEADER % len(body),
                stored_body,
                level,
            )
    fs.move(temp_path, f"{folder_path}/{file_name}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _build_header_fields(page: dict, date: str) -> dict[str, str | None]:
    fields = {
        "WARC-Type": "revisit" if page["response_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": format_digest(page["sha1"]),
        PAGE_FIELD: page["id"] and quote(page["id"], _URI_PUNCTUATION),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["response_id"],
            "WARC-Refers-To-Target-URI": quote(page["response_url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    return fields


def _read_archives(
    listing: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for archive in (path for batch in listing for path in batch["path"].to_pylist()):
        fs, file_path = _resolve_file_system(archive)
        with fs.open_input_stream(file_path, compression=None) as file:
            for chunk in read_chunks(
                io.BufferedReader(file, _BUFFER_BYTES), chunk_bytes
            ):
                buffered_rows.append(chunk | {"archive": archive})
                buffered_bytes += len(chunk.get("data", b""))
                if buffered_bytes >= _BATCH_BYTES or len(buffered_rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffered_rows, CHUNK_SCHEMA)
                    buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, CHUNK_SCHEMA)
