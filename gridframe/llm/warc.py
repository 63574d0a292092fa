"""Read and write web archives (WARC 1.1) with payload deduplication.

The first page with a given payload gets a `response` record, and each duplicate gets a `revisit`
record that refers to it. Only headers are shuffled by payload digest, both when writing and when
resolving revisits. Executors stream the archives to and from a shared folder.
"""

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, octet_length, sha1

from gridframe.llm.texts import Columns, map_blocks
from gridframe.operators.groups import HotKeys, with_salted_aggregates
from gridframe.runtime import as_table
from gridframe.sources.filesystem import qualified_uri
from gridframe.sources.folders import resolve_filesystem, write_atomically
from gridframe.sources.scratch import ScratchSpace

# Values defined by the WARC 1.1 standard, and our extension field for the page id.
_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE = "application/http;msgtype=response"
_PAGE_ID = "WARC-Page-ID"

_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload_digest string, "
    "stored_bytes bigint, payload binary"
)
_MAX_BROADCAST_BYTES = 64 * 2**20
_BATCH_BYTES = 8 * 2**20
# Approximate memory overhead per row, excluding its URL and payload.
_ROW_BYTES = 256
_GZIP_LEVEL = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
    written_at: datetime | None = None,
) -> DataFrame:
    """Write a record with new headers for each row of `page_id`, `url` and binary `payload`.

    Payloads of at least `min_revisit_bytes` are deduplicated by SHA-1: the page with the lowest id
    becomes a response and the others become revisits. Writes eagerly and returns each archive's
    `path` and `n_bytes`. Archives roll over once they reach `archive_bytes` and are named by
    content hash, so a retried task overwrites its own files.

    A null payload is written as empty, and a null URL as `about:blank`. Spaces, control characters
    and non-ASCII characters in URLs are percent-encoded. Rows with a null id are always responses
    and are never revisited. Duplicate rows produce duplicate records; empty input writes nothing.
    """
    spark = pages.sparkSession
    pages = pages.selectExpr(
        "bigint(page_id)", "url", "coalesce(binary(payload), X'') AS payload"
    ).withColumn("sha1", sha1("payload"))
    candidates = pages.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, qualified_uri(spark, folder), date, archive_bytes)

    with ScratchSpace(spark) as scratch:
        revisits = scratch.table(
            _find_revisits(scratch.table(candidates.drop("payload")))
        )
        estimated_bytes = F.sum(
            coalesce(octet_length("original.url"), lit(0)) + _ROW_BYTES
        )
        if (revisits.agg(estimated_bytes).first()[0] or 0) <= _MAX_BROADCAST_BYTES:
            revisits = broadcast(revisits)
        records = pages.join(revisits, ["page_id", "sha1"], "left")
        sorted_records = records.sortWithinPartitions("page_id", "sha1", "url")
        return as_table(
            map_blocks(sorted_records, write, "path string, n_bytes bigint")
        )


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the archive at each `path` within `folder`.

    Returns `page_id`, `url`, `record_type`, `record_id`, `payload_digest` (base32 SHA-1),
    `stored_bytes` and, unless `payloads` is false, `payload`. A response's digest is computed from
    its payload; a revisit stores no payload, so its digest comes from its header. Archives may be
    plain or gzipped. Other record types are skipped, and a corrupt archive raises an error.
    """
    read = partial(
        _read_partition, qualified_uri(archives.sparkSession, folder), payloads
    )
    paths = archives.select("path").repartition(max(archives.count(), 1))
    records = map_blocks(paths, read, _RECORD_SCHEMA)
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add `refers_to`, the page id of a revisit's original response, and the full `payload_bytes`.

    The original is the response with the same digest and the lowest id. Both columns are null if
    it is missing from `records`. Payloads are dropped; see `restore_payloads`.
    """
    is_response = "record_type = 'response'"
    joined = with_salted_aggregates(
        as_table(records.drop("payload", "refers_to", "payload_bytes")),
        ["payload_digest"],
        "record_id",
        refers_to=f"min(page_id) FILTER (WHERE {is_response})",
        payload_bytes=f"max(stored_bytes) FILTER (WHERE {is_response})",
    )
    return joined.withColumn("refers_to", expr(f"if({is_response}, NULL, refers_to)"))


def restore_payloads(records: DataFrame) -> DataFrame:
    """Return each record's `page_id`, `url` and full `payload` (null if its response is missing).

    Pass the result to `write_archives` to merge archives and deduplicate payloads across them.
    """
    records = as_table(records)
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    originals = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    restored = HotKeys.of(revisits, ["payload_digest"]).join(
        revisits, originals, "record_id", "left"
    )
    return responses.unionByName(restored).select("page_id", "url", "payload")


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return duplicate pages by `sha1`, with the id and URL of the lowest-id `original`."""
    duplicates = with_salted_aggregates(
        headers,
        ["sha1"],
        "page_id",
        "n > 1",
        n="count(*)",
        original="min(struct(page_id, url))",
    )
    revisits = duplicates.filter("page_id != original.page_id")
    return revisits.select("page_id", "sha1", "original").distinct()


def _write_partition(
    uri: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filesystem, root = resolve_filesystem(uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    members = (
        gzip.compress(_serialize_record(page, date), _GZIP_LEVEL, mtime=0)
        for page in pages
    )
    format_filename = "{:.32}.warc.gz".format
    for first_member in members:
        filesystem.create_dir(root)
        content = _take_until_bytes(chain([first_member], members), archive_bytes)
        size, digest = write_atomically(filesystem, root, content, format_filename)
        yield {"path": [format_filename(digest)], "n_bytes": [size]}


def _take_until_bytes(members: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    for member in members:
        yield member
        n_bytes -= len(member)
        if n_bytes <= 0:
            return


def _serialize_record(page: Mapping, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["sha1"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        _PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], page["sha1"], date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{_VERSION}\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _digest(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def _read_partition(
    uri: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filesystem, root = resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with filesystem.open_input_stream(f"{root}/{path}") as stream:
            for fields, block in _parse_records(
                BufferedReader(stream, _BATCH_BYTES), path
            ):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_row(fields, block, payloads))
                    buffered_bytes += len(block) + _ROW_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield {name: [row[name] for row in rows] for name in rows[0]}
                    rows, buffered_bytes = [], 0
    if rows:
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"{path} holds something other than a WARC record")
        block = stream.read(int(length))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"A record of {path} is cut off or has a wrong length")
        yield fields, block


def _row(fields: Mapping[str, str], block: bytes, payloads: bool) -> dict:
    is_response = fields["warc-type"] == "response"
    page_id = fields.get(_PAGE_ID.lower())
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    header_digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
    return {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "payload_digest": _digest(payload) if is_response else header_digest,
        "stored_bytes": len(payload),
        "payload": payload if payloads and is_response else None,
    }
