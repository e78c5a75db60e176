"""Write and read web pages as dictionary-compressed WARC files.

Each task writes one ``.warc.zst`` file, with a dictionary trained on that file's records. Payloads
are deduplicated: each is stored once, and other pages with the same payload become revisit records.
"""

import base64
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.llm.batches import SLICE_BYTES, SLICE_ROWS, split_batch
from tallywatch.llm.columns import null_to_empty, sha256
from tallywatch.llm.joins import lookup_join, salted_join
from tallywatch.llm.storage import store
from tallywatch.llm.warc_format import (
    Headers,
    format_record,
    read_archive,
    write_archive,
)
from tallywatch.sources.tables import write_parquet

ARCHIVE_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length: *(\d+)", re.IGNORECASE)

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class ArchiveParams:
    """Archive write options. ``archive_bytes`` is the target average uncompressed file size."""

    min_revisit_bytes: int = 0
    archive_bytes: int = 32 * 2**20
    level: int = 3
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def write_warc(
    pages_df: DataFrame, output_dir: str, params: ArchiveParams | None = None
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new directory and return the manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the page with the largest
    ID becomes the response record and the rest become revisits. If that row is duplicated, only one
    copy is the response. Null IDs sort lowest, and null HTML is treated as an empty payload. Null
    URLs round-trip as null, and spaces and control characters in URLs are percent-encoded. Other
    columns are ignored, and empty input produces a directory with no archives.

    Each file is written to a temporary path and renamed on completion, and a retried task rewrites
    the same file. Executors write through PyArrow, so it must also be able to access the directory.
    """
    params = params or ArchiveParams()
    payload = null_to_empty("html").cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha256(payload).alias("digest")
    )
    row_hash = sha256(F.to_json(F.struct("page_id", "url", "digest")))
    hashed_df = hashed_df.withColumn(
        "page", F.struct("page_id", row_hash.alias("identity"))
    )
    payload_stats_df = store(
        hashed_df.groupBy("digest", F.octet_length("payload").alias("size")).agg(
            F.max("page").alias("original"), F.count("*").alias("pages")
        ),
        "payloads",
    )
    original = F.when(F.col("size") >= params.min_revisit_bytes, F.col("original"))
    duplicates_df = payload_stats_df.where("pages > 1").select(
        "digest", "pages", original.alias("original")
    )
    stores_payload = F.col("original").isNull() | (F.col("original") == F.col("page"))
    records_df = lookup_join(
        hashed_df, duplicates_df, "digest", "left", counted_in="pages"
    ).select(
        "page",
        "url",
        "original",
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.octet_length("payload").alias("size"),
        F.when(stores_payload, F.col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = f"part-{TaskContext.get().partitionId():05d}{ARCHIVE_SUFFIX}"
        records = _format_pages(batches, params)
        if first_record := next(records, None):
            file_size = _write_file(
                output_dir,
                filename,
                chain([_format_warcinfo(filename, params), first_record], records),
                params,
            )
            yield pa.record_batch({"archive": [filename], "bytes": [file_size]})

    manifest_df = (
        records_df.repartition(
            _archive_count(payload_stats_df, params), "page.identity"
        )
        .sortWithinPartitions("page")
        .mapInArrow(write_partition, "archive string, bytes long")
    )
    # If the manifest exists, Spark fails before running any task, so archives are never overwritten.
    return write_parquet(manifest_df, f"{output_dir}/_manifest")


def read_warc(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per response or revisit record in a directory, with its file path and offset.

    ``payload_digest`` (unprefixed base32 SHA-1) and ``payload_bytes`` describe the full payload,
    even for revisits, whose ``payload`` is null. Stored payloads are verified against their digests.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _parse_archive(path.as_py(), content.as_py(), with_payloads)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files_df.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Reconstruct (page_id, url, html) rows from ``read_warc`` output, resolving revisits."""
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = store(
        records_df.where("record_type = 'revisit'").drop("payload"), "revisits"
    )
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    resolved_df = responses_df.unionByName(
        salted_join(revisits_df, originals_df, "refers_to_record", "left")
    )
    return resolved_df.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _archive_count(payload_stats_df: DataFrame, params: ArchiveParams) -> int:
    header_bytes = 512
    total_bytes = (
        payload_stats_df.agg(
            F.sum(F.col("size") + header_bytes * F.col("pages"))
        ).first()[0]
        or 1
    )
    return math.ceil(total_bytes / params.archive_bytes)


def _write_file(
    output_dir: str, filename: str, records: Iterator[bytes], params: ArchiveParams
) -> int:
    filesystem, base_path = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", output_dir)
    )
    filesystem.create_dir(base_path)
    temp_path = f"{base_path}/.{filename}.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        write_archive(file, records, params.level)
        file_size = file.tell()
    filesystem.move(temp_path, f"{base_path}/{filename}")
    return file_size


def _build_headers(
    record_type: str, record_key: bytes, params: ArchiveParams
) -> Headers:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(record_key, params),
        "WARC-Date": f"{params.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    }


def _record_id(record_key: bytes, params: ArchiveParams) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{params.captured_at} {record_key.hex()}').urn}>"


def _format_warcinfo(filename: str, params: ArchiveParams) -> bytes:
    headers = _build_headers("warcinfo", filename.encode(), params)
    headers |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return format_record(
        headers, b"software: tallywatch\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_pages(
    batches: Iterator[pa.RecordBatch], params: ArchiveParams
) -> Iterator[bytes]:
    """Serialise pages as WARC records.

    Duplicate rows arrive consecutively and are numbered so that each gets a unique record ID.
    """
    previous_page, duplicate_index = None, 0
    for row in (
        row
        for batch in batches
        for chunk in split_batch(batch)
        for row in chunk.to_pylist()
    ):
        previous_page, duplicate_index = row["page"], (
            duplicate_index + 1 if row["page"] == previous_page else 0
        )
        yield _format_page(row, duplicate_index, params)


def _format_page(row: dict, duplicate_index: int, params: ArchiveParams) -> bytes:
    page, original = row["page"], row["original"]
    is_revisit = original is not None and (original != page or duplicate_index > 0)
    record_key = page["identity"] + (
        b"%d" % duplicate_index if duplicate_index else b""
    )
    url = _PLACEHOLDER_URL if row["url"] is None else row["url"]
    headers = _build_headers(
        "revisit" if is_revisit else "response", record_key, params
    ) | {
        "WARC-Target-URI": _UNSAFE_URL_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), url
        ),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(row["sha1"]).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["identity"], params),
            "Refers-To-Page-ID": original["page_id"],
        }
    return format_record(
        {name: str(value) for name, value in headers.items() if value is not None},
        _HTTP_HEADER_TEMPLATE % row["size"] + (b"" if is_revisit else row["payload"]),
    )


def _parse_archive(
    path: str, content: bytes, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for offset, headers, block in read_archive(content):
        if headers["warc-type"] in ("response", "revisit"):
            page = _parse_page(headers, block, with_payloads)
            rows.append(page | {"archive": path, "offset": offset})
            batch_bytes += len(block)
        if batch_bytes > SLICE_BYTES or len(rows) == SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_page(headers: Headers, block: bytes, with_payload: bool) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["warc-type"] == "response"
    url = headers.get("warc-target-uri")
    digest_header = headers.get("warc-payload-digest", "")
    digest = (
        digest_header[len("sha1:") :] if digest_header.startswith("sha1:") else None
    )
    if is_response:
        payload_size = len(payload)
        actual_digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, actual_digest):
            raise ValueError(
                f"the payload of {headers['warc-record-id']} has another digest"
            )
        digest = actual_digest
    else:
        payload_size = (
            int(match[1])
            if (match := _CONTENT_LENGTH_PATTERN.search(http_headers))
            else None
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": payload_size,
        "payload": payload if is_response and with_payload else None,
    }
