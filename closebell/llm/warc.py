"""Read and write web pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, which allows random access by offset and length.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.llm.arrays import split_batches
from closebell.llm.members import MEMBER_SCHEMA, GzipMemberWriter, read_members
from closebell.operators.lookup import lookup
from closebell.operators.union import union_all
from closebell.storage.folders import Folder
from closebell.storage.scratch import materialise, temporary_scratch, write_and_reload

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30

CAPTURES_SCHEMA = f"page_id BIGINT, url STRING, timestamp STRING, record_type STRING, payload_digest STRING, {MEMBER_SCHEMA}"
RECORDS_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT,"
    " payload BINARY, payload_bytes BIGINT, payload_digest STRING"
)

# Limits memory use: a task buffers a file's captures until the final file name is known.
_RECORDS_PER_FILE = 100_000
_DEFAULT_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7F]")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the capture index.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the smallest ``page_id`` is
    written as the response and the rest as revisits. The index (``CAPTURES_SCHEMA``) is also saved to
    ``<folder>/captures``, which is committed last and references only complete files.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and spaces and control
    characters in a URL are percent-encoded. A page with a null id is never a revisit target. Duplicate rows
    each get a record of the same type. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("payload_digest", F.sha2("payload", 256))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.min("page_id").alias("original_id"),
            F.min_by("url", "page_id").alias("original_url"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    writer = partial(
        _write,
        Folder(spark, folder).uri(),
        captured_at.astimezone(UTC),
        file_bytes,
        _ddl_to_arrow_schema(CAPTURES_SCHEMA),
    )
    with temporary_scratch():
        records = lookup(
            payloads,
            materialise(originals.drop("n"), "originals"),
            "payload_digest",
            "left",
        )
        return write_and_reload(
            records.mapInArrow(writer, CAPTURES_SCHEMA), f"{folder}/captures"
        )


def read_records(captures: DataFrame, bytes_per_group: int = 1 << 20) -> DataFrame:
    """Fetch the record at each ``file``, ``offset`` and ``length``, and parse it into a ``RECORDS_SCHEMA`` row.

    A response's size and digest are computed from its payload, and the read fails if they do not match
    the header. A revisit has a null ``payload`` and takes its size and digest from its headers.
    """
    locations = captures.select("file", "offset", "length").repartition(
        "file", F.expr(f"offset DIV {bytes_per_group}")
    )
    return locations.sortWithinPartitions("file", "offset").mapInArrow(
        partial(_read_record_batches, _ddl_to_arrow_schema(RECORDS_SCHEMA)),
        RECORDS_SCHEMA,
    )


def with_revisited_payloads(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response, which is fetched once using the ``captures`` index."""
    revisits = records.where("record_type = 'revisit'").drop("payload")
    responses = captures.where("record_type = 'response'").join(
        revisits, "payload_digest", "left_semi"
    )
    payloads = read_records(responses.dropDuplicates(["payload_digest"])).select(
        "payload_digest", "payload"
    )
    return union_all(
        records.where("record_type != 'revisit'"),
        lookup(revisits, payloads, "payload_digest", "left"),
    )


def format_record(page: Mapping[str, Any], captured_at: datetime) -> bytes:
    """Serialise a page as a revisit record if ``original_id`` refers to another page, otherwise as a response."""
    payload = page["payload"]
    digest = page["payload_digest"]
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": _get_record_type(page),
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if fields["WARC-Type"] == "revisit":
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                page["original_id"], page["original_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["original_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into a ``RECORDS_SCHEMA`` row. Raises ``ValueError`` on a length or payload digest mismatch."""
    fields, body = _parse_header(record)
    length = int(fields["content-length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise ValueError(
            f"Record {fields['warc-record-id']} does not have its stated length"
        )
    http_headers, payload = _parse_header(body[:length])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"Record {fields['warc-record-id']} does not have its stated digest"
        )
    page_ids = [
        int(fields[name]) if name in fields else None
        for name in ("warc-page-id", "warc-refers-to-page-id")
    ]
    return {
        "page_id": page_ids[0],
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": page_ids[1],
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
    }


def _write(
    folder: str,
    captured_at: datetime,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    page, file_index = next(pages, None), 0
    while page:
        archive = GzipMemberWriter(
            folder,
            f"pages-{TaskContext.get().partitionId():05d}-{file_index:03d}",
            ".warc.gz",
        )
        captures = []
        while page and archive.size < file_bytes and len(captures) < _RECORDS_PER_FILE:
            offset, length = archive.add(format_record(page, captured_at))
            page_metadata = {name: page[name] for name in ("page_id", "payload_digest")}
            page_metadata |= {
                "url": _format_target_uri(page["url"]),
                "record_type": _get_record_type(page),
            }
            captures.append(page_metadata | {"offset": offset, "length": length})
            page = next(pages, None)
        file_metadata = {
            "file": archive.finish(),
            "timestamp": f"{captured_at:%Y%m%d%H%M%S}",
        }
        yield pa.RecordBatch.from_pylist(
            [capture | file_metadata for capture in captures], schema
        )
        file_index += 1


def _read_record_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for records in read_members(batch):
            yield pa.RecordBatch.from_pylist(
                [parse_record(record) for record in records], schema
            )


def _get_record_type(page: Mapping[str, Any]) -> str:
    return "response" if page["original_id"] in (None, page["page_id"]) else "revisit"


def _format_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or _DEFAULT_URL)


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, date: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_format_target_uri(url)} {page_id} {digest} {date}').urn}>"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in fields}, body


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
