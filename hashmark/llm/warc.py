"""Derive metadata and plain-text records from the responses in web archives (WARC, ISO 28500).

A records DataFrame has a single binary column, ``record``: the header, a blank line and the content block.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.functions.columns import to_ddl
from hashmark.llm.batches import slice_batch
from hashmark.llm.html_text import parse_page

BLANK_LINE = b"\r\n\r\n"
# Servers and some archivers end header lines with a bare line feed.
HEADER_END_RE = re.compile(rb"\r?\n\r?\n|\Z")
CHARSET_RE = re.compile(rb"""charset\s*+=\s*+["']?([\w-]+)""", re.IGNORECASE)
DECLARED_CHARSET_RE = re.compile(
    rb"""<(?:meta\s[^<>]*?charset|\?xml\s[^<>]*?encoding)\s*+=\s*+["']?([\w-]+)""",
    re.IGNORECASE,
)
# Guard against decompression bombs, since each body is held fully in memory. Real pages are far smaller.
MAX_INFLATED_BYTES = 256 << 20
DERIVED_COLUMNS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "source_block_digest": "string",
    "source_payload_digest": "string",
    "problem": "string",
    "header": "string",
    "content": "string",
}

Fields = list[tuple[str, str]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped archives at ``path``. Each task holds one file at a time.

    If a file is malformed, its unparseable remainder becomes a single row, which ``derive_records`` reports.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for records in batched(_iter_records(content.as_py()), 64):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(split_archives, "record binary")
    )


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write the non-null ``record`` values to a new directory, as one gzipped archive per task."""
    lines = records.select(F.col("record").cast("string")).dropna()
    lines.write.text(output_dir, compression="gzip", lineSep=BLANK_LINE.decode())


def derive_records(
    records: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Build a ``metadata`` record for every response and a ``conversion`` record for every text response.

    The metadata is JSON with all the response's WARC and HTTP headers, its title and its links; the
    conversion is its plain text. Both refer to the response's ID, copy its URI and date, and have their
    own digest. Their IDs are derived from the response's, so retries are idempotent. The result has
    the ``DERIVED_COLUMNS`` and the full ``record``; other input columns are dropped.

    ``problem`` is ``truncated``, ``digest_mismatch`` or ``undecodable`` for a corrupt response, and ``too_large``
    if the decompressed body exceeds ``max_inflated_bytes``; the last two get no conversion record. A null or
    unparseable record produces one row with only ``problem`` set, to ``unreadable``. Other record types are skipped,
    an empty body produces empty text, and responses are not deduplicated. Empty input gives empty output.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(DERIVED_COLUMNS.items())
        for batch in batches:
            for chunk in slice_batch(batch["record"]):
                rows = [
                    row
                    for record in chunk.to_pylist()
                    for row in _build_derived_records(record or b"", max_inflated_bytes)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    derived_df = records.select("record").mapInArrow(
        derive_batches, to_ddl(DERIVED_COLUMNS)
    )
    return derived_df.withColumn(
        "record",
        F.concat("header", F.lit(BLANK_LINE.decode()), "content").cast("binary"),
    )


def _iter_records(archive: bytes) -> Iterator[bytes | None]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(b"\x1f\x8b")
        else io.BytesIO(archive)
    )
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length = _parse_content_length(
                _fields_to_dict(_parse_header(b"".join(header_lines))[1])
            )
            yield b"".join(header_lines) + stream.read(-1 if length is None else length)
    except (EOFError, OSError, zlib.error):
        yield None


def _build_derived_records(record: bytes, max_inflated_bytes: int) -> list[dict]:
    header, block = HEADER_END_RE.split(record, maxsplit=1)
    version, warc_fields = _parse_header(header)
    warc_headers = _fields_to_dict(warc_fields)
    length = _parse_content_length(warc_headers)
    if (
        not version.startswith("WARC/")
        or length is None
        or "warc-record-id" not in warc_headers
    ):
        return [{"problem": "unreadable"}]
    if warc_headers.get("warc-type") != "response":
        return []

    block = block[:length]
    is_http = block.startswith(b"HTTP/")
    raw_http_header, payload = (
        HEADER_END_RE.split(block, maxsplit=1) if is_http else (b"", block)
    )
    status, http_fields = _parse_header(raw_http_header)
    content_headers = _fields_to_dict(http_fields) if is_http else warc_headers
    digests = {
        "block": warc_headers.get("warc-block-digest"),
        "payload": warc_headers.get("warc-payload-digest"),
    }
    metadata = {
        "warc_headers": warc_fields,
        "http_status": status,
        "http_headers": http_fields,
    }
    problem, text = None, None
    if len(block) < length:
        problem = "truncated"
    elif _is_digest_mismatch(digests["block"], block) or _is_digest_mismatch(
        digests["payload"], payload
    ):
        problem = "digest_mismatch"
    media_type = content_headers.get("content-type", "text/html").lower()
    if media_type.startswith(("text/", "application/xhtml")):
        body, unpack_error = _unpack_payload(
            payload, content_headers, max_inflated_bytes
        )
        problem = problem or unpack_error
        text = None if unpack_error else _decode_body(body, media_type)
        if text is not None and "html" in media_type:
            page = parse_page(text)
            text = page.text
            metadata = {**metadata, "title": page.title, "links": page.links}

    source_fields = {
        "refers_to": warc_headers["warc-record-id"],
        "target_uri": warc_headers.get("warc-target-uri"),
        "source_block_digest": digests["block"],
        "source_payload_digest": digests["payload"],
        "problem": problem,
    }
    record_specs = [
        ("metadata", "application/json", json.dumps(metadata)),
        ("conversion", "text/plain", text),
    ]
    return [
        source_fields | _build_record(warc_headers, *spec)
        for spec in record_specs
        if spec[-1] is not None
    ]


def _build_record(
    source_headers: dict[str, str], warc_type: str, content_type: str, content: str
) -> dict[str, str]:
    block = content.encode(errors="replace")
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_headers['warc-record-id'] + warc_type).urn}>"
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": source_headers["warc-record-id"],
        "WARC-Target-URI": source_headers.get("warc-target-uri"),
        "WARC-Date": source_headers.get("warc-date"),
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "header": header,
        "content": block,
    }


def _parse_header(header: bytes) -> tuple[str, Fields]:
    """Parse a header into its first line and ordered fields, unfolding continuation lines."""
    first_line, *lines = re.sub(
        r"\n[ \t]", " ", header.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")
    parts = (line.partition(":") for line in lines)
    return first_line, [(name, value.strip()) for name, colon, value in parts if colon]


def _fields_to_dict(fields: Fields) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _parse_content_length(headers: dict[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return (
        int(length)
        if length.isascii() and length.isdigit() and len(length) <= 10
        else None
    )


def _is_digest_mismatch(digest: str | None, data: bytes) -> bool:
    """Return True if a hex or base32 digest (e.g. ``sha1:...``) uses a known algorithm and does not match ``data``."""
    algorithm, _, expected = (digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _unpack_payload(
    payload: bytes, headers: dict[str, str], max_inflated_bytes: int
) -> tuple[bytes, str | None]:
    """Decode chunked transfer encoding and decompress. Return the body and an error code, or None on success."""
    encoding = headers.get("content-encoding", "identity").lower()
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked(payload)
        if encoding in ("gzip", "x-gzip", "deflate"):
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
            payload = decompressor.decompress(payload, max_inflated_bytes + 1)
            if len(payload) > max_inflated_bytes:
                return b"", "too_large"
            encoding = "identity" if decompressor.eof else encoding
    except (ValueError, OverflowError, zlib.error):
        return b"", "undecodable"
    return payload, None if encoding in ("identity", "") else "undecodable"


def _decode_body(body: bytes, media_type: str) -> str:
    """Decode using the header's charset, falling back to one declared anywhere in the body, then to UTF-8."""
    charset = CHARSET_RE.search(media_type.encode()) or DECLARED_CHARSET_RE.search(body)
    try:
        return body.decode(charset[1].decode() if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _decode_chunked(payload: bytes) -> bytes:
    stream, chunks = io.BytesIO(payload), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)
