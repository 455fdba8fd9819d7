"""Read and write web archives (WARC 1.1), deduplicating identical payloads with revisit records.

Each record is a separate gzip member, which allows random access by offset. Tasks stream the files through Arrow's
file systems (file, hdfs, s3, gs) and process one record at a time. Files are written under a hidden name and renamed
when complete. Task retries are idempotent, so a lost executor causes neither missing nor duplicate records.
"""

import base64
import functools
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    sha1,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from theragraph.llm.rows import ROW_KEY, fetch_rows, row_key
from theragraph.operators.joins import lookup
from theragraph.sources.filesystem import FileSystem
from theragraph.sources.workspace import materialize

MAX_FILE_BYTES = 1 << 30
UNKNOWN_URL = "about:blank"

# Metadata of a stored record, excluding its payload.
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_FORMAT = 31
_GZIP_LEVEL = 3
_READ_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 256


class WarcRecord(NamedTuple):
    """A parsed record: the `CAPTURE_SCHEMA` fields and the payload, which is None for a revisit."""

    capture: dict
    payload: bytes | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Append one record per `(page_id, url, html)` row to a folder, and return `(file, records)` for the new files.

    Among rows with identical payloads of at least `min_revisit_bytes`, the lowest id is written as the response and
    the rest as revisits, including exact duplicates of that row. Null ids sort last. A null html becomes an empty
    payload, a missing URL becomes `UNKNOWN_URL` and a missing timestamp becomes the Unix epoch. Spaces and control
    characters in URLs are percent-encoded. Other columns are ignored. Payloads are never truncated: a file rolls over
    after the record that brings it to `max_file_bytes`. Empty input produces an empty folder.
    """
    micros = (
        lit(0) if captured_at is None else coalesce(unix_micros(captured_at), lit(0))
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        micros.alias("micros"),
        payload.alias("payload"),
    )
    plan = materialize(_plan_records(captures, min_revisit_bytes))

    originals = plan.where("original is null").select(
        ROW_KEY, "record_id", "sha1", "size"
    )
    revisits = plan.where("original is not null").drop(ROW_KEY)
    responses = fetch_rows(captures, originals).sortWithinPartitions("record_id")
    records = responses.unionByName(revisits, allowMissingColumns=True)

    fs = FileSystem(pages.sparkSession, folder)
    fs.make_folder(folder)
    write = functools.partial(
        _write_files, folder=fs.uri(folder), run=uuid.uuid4().hex, limit=max_file_bytes
    )
    return materialize(records.mapInArrow(write, "file string, records long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file` path of every archive in a folder, partitioned by file size, without opening the files."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select(col("_metadata.file_path").alias("file"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every response and revisit record in a folder as the `CAPTURE_SCHEMA` columns plus `payload`."""
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {**record.capture, "payload": record.payload}
            for record in read_records(batches)
        )
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return list_archives(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[WarcRecord]:
    """Yield the response and revisit records for one partition of `list_archives`. Raise on a corrupt archive."""
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        fs, path = pyarrow.fs.FileSystem.from_uri(file)
        with fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for offset, length, content in _iter_gzip_members(stream, file):
                if record := _parse_record(
                    content, {"file": file, "offset": offset, "length": length}
                ):
                    yield record


def _plan_records(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build each record's metadata without its payload. For a revisit, `original` identifies the referenced record."""
    payload_cols = [sha1("payload").alias("sha1"), F.length("payload").alias("size")]
    metadata = captures.select(
        row_key(captures), "page_id", "url", "micros", *payload_cols
    )
    record_id = md5(concat_ws(":", F.hex(ROW_KEY), monotonically_increasing_id()))
    records = materialize(metadata.withColumn("record_id", record_id))
    original_expr = "min_by((page_id, url, micros, record_id), (page_id is null, page_id, micros, url, record_id)) as original"
    by_digest = records.where(col("size") >= min_revisit_bytes).groupBy("sha1")
    duplicates = (
        by_digest.agg(expr(original_expr), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = lookup(records, materialize(duplicates), "sha1", "left")
    return joined.withColumn(
        "original", expr("if(original.record_id != record_id, original, null)")
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, run: str, limit: int
) -> Iterator[pa.RecordBatch]:
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    task = TaskContext.get()
    chunks = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    members = (
        zlib.compress(_serialize_record(row), _GZIP_LEVEL, _GZIP_FORMAT)
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    for file_index, first_member in enumerate(members):
        name = f"{run}-{task.partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{path}/_{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            size, count = stream.write(first_member), 1
            while size < limit and (member := next(members, None)):
                size, count = size + stream.write(member), count + 1
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"file": [f"{folder}/{name}"], "records": [count]})


def _serialize_record(row: dict) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}".encode()
    block = http_header + _BLANK_LINE + (row["payload"] or b"")
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID"),
                _format_identity_fields(row),
            )
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "Refers-To-Page-ID",
        )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            **dict(zip(names, _format_identity_fields(original))),
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def _format_identity_fields(row: dict) -> tuple[str, str, str, int | None]:
    """Format a record's id, URL, timestamp and page id as WARC header values."""
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), row["url"] or UNKNOWN_URL
    )
    timestamp = (
        (_EPOCH + timedelta(microseconds=row["micros"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    return (
        f"<{uuid.UUID(row['record_id'], version=3).urn}>",
        url,
        timestamp,
        row["page_id"],
    )


def _iter_gzip_members(
    stream: pa.NativeFile, file: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        length = len(pending)
        parts = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (pending := stream.read(_READ_CHUNK_BYTES)):
                raise ValueError(f"{file} ends inside the record at {offset}")
            parts.append(decompressor.decompress(pending))
            length += len(pending)
        pending = decompressor.unused_data
        length -= len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def _parse_record(content: bytes, location: dict) -> WarcRecord | None:
    fields, body = _split_header(content)
    if len(body) != int(fields["content-length"]) + len(_BLANK_LINE):
        raise ValueError(
            f"the gzip member at {location} does not hold exactly one record"
        )
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _split_header(body[: -len(_BLANK_LINE)])
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_fields.get("content-length"))
        digest = expected_digest
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(f"the payload at {location} does not match its digest")
    capture = {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
    }
    return WarcRecord(capture | location, payload)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
