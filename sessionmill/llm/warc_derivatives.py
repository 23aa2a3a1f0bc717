"""Derive metadata and plain-text conversion records from WARC response records."""

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sessionmill.llm.markup import parse_attributes, parse_page
from sessionmill.llm.warc import (
    Message,
    build_record,
    parse_content_length,
    compute_digest,
)
from sessionmill.llm.workers import ship_package, slice_by_size

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_STATUS = re.compile(r"HTTP/\S+\s+([0-9]{3})")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
# Number of leading bytes that browsers scan for a charset declaration.
_PRESCAN_BYTES = 1024
_MAX_DECOMPRESSED_BYTES = 256 << 20


class Derivative(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_SCHEMA = pa.schema(
    {**dict.fromkeys(Derivative._fields, pa.string()), "record": pa.binary()}
)


def derive_records(records: DataFrame, record_column: str = "record") -> DataFrame:
    """Derive a ``metadata`` record from each ``response``, plus a ``conversion`` if it has text.

    The metadata is JSON containing the source's WARC and HTTP headers in their original order, its
    digests and, for HTML, the title and links. The conversion contains all visible text as UTF-8.
    Both reference the source in ``WARC-Refers-To`` and keep its URI and date, and the metadata
    references the conversion in ``WARC-Concurrent-To``. Record IDs are deterministic, so reruns and
    duplicate rows produce identical records. No shuffle is required.

    The output has the ``Derivative`` fields, preceded by any other input columns whose names do not
    conflict with them. Non-response records are dropped. A response with a length or digest
    mismatch, or an undecodable body, is converted on a best-effort basis and has ``problem`` set.
    A null or unparseable record produces one row with only ``problem`` set.
    """
    ship_package(records.sparkSession)
    reserved_names = {record_column.lower(), *Derivative._fields}
    passthrough_fields = [
        field for field in records.schema if field.name.lower() not in reserved_names
    ]
    source = records.select(
        *(
            F.struct("*")[field.name].alias(f"other_{i}")
            for i, field in enumerate(passthrough_fields)
        ),
        F.col(record_column).cast("binary").alias("record"),
    )
    schema = StructType([*passthrough_fields, *from_arrow_schema(_SCHEMA)])
    return source.mapInArrow(partial(_derive_batches, names=schema.names), schema)


def _derive_batches(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["record"]):
            derived_rows = [
                (row_index, *derivative)
                for row_index, record in enumerate(
                    batch["record"][chunk].to_pylist(), chunk.start
                )
                for derivative in build_derivatives(record or b"")
            ]
            if derived_rows:
                row_indices, *columns = zip(*derived_rows)
                passthrough = [
                    column.take(pa.array(row_indices)) for column in batch.columns[:-1]
                ]
                derived = [
                    pa.array(values, dtype)
                    for values, dtype in zip(columns, _SCHEMA.types)
                ]
                yield pa.record_batch(passthrough + derived, names)


def build_derivatives(content: bytes) -> list[Derivative]:
    """Build the derivative records for a single WARC record."""
    source = Message.parse(content)
    fields = source.fields()
    if not source.first_line.startswith("WARC/") or "warc-type" not in fields:
        return [Derivative(problem="not a WARC record")]
    if fields["warc-type"].lower() != "response":
        return []
    block = source.body[: parse_content_length(fields)]
    http = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    digests = {"block": compute_digest(block), "payload": compute_digest(http.body)}
    problems = [] if len(block) == parse_content_length(fields) else ["wrong length"]
    for part, data in (("block", block), ("payload", http.body)):
        declared_digest = fields.get(f"warc-{part}-digest", digests[part])
        if declared_digest != digests[part] and _is_digest_mismatch(
            declared_digest, data
        ):
            problems.append(f"wrong {part} digest")
    try:
        text, page_metadata = _read_payload(
            http.body, http.fields() if http.first_line else fields
        )
    except (ValueError, zlib.error) as error:
        text, page_metadata = None, {}
        problems.append(f"unreadable body: {error}")
    status_match = _STATUS.match(http.first_line)
    metadata = {
        "warc_headers": source.headers,
        "http_status": status_match and int(status_match[1]),
        "http_headers": http.headers,
        "block_digest": digests["block"],
        "payload_digest": digests["payload"],
        "payload_length": len(http.body),
        **page_metadata,
    }
    source_id = fields.get("warc-record-id")
    uri = fields.get("warc-target-uri")
    source_digest = fields.get("warc-payload-digest", digests["payload"])

    def make_derivative(
        warc_type: str, media_type: str, body: str, concurrent_to: str | None = None
    ):
        data = body.encode(errors="replace")
        name = f"{warc_type} {source_id} {uri} {digests['block']}"
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
        digest = compute_digest(data)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": fields.get("warc-date"),
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": (
                fields.get("warc-truncated") if warc_type == "conversion" else None
            ),
            "WARC-Source-Payload-Digest": source_digest,
            "WARC-Block-Digest": digest,
            "Content-Type": media_type,
        }
        problem = "; ".join(problems) or None
        record = build_record(headers, data)
        return Derivative(
            warc_type, record_id, source_id, uri, source_digest, digest, problem, record
        )

    metadata_json = json.dumps(metadata)
    if text is None:
        return [make_derivative("metadata", "application/json", metadata_json)]
    conversion = make_derivative("conversion", "text/plain; charset=utf-8", text)
    return [
        make_derivative(
            "metadata", "application/json", metadata_json, conversion.record_id
        ),
        conversion,
    ]


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a Base32 or hex digest fails to match. Unknown algorithms return False."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return value.rstrip("=") not in (digest.hex(), base32_digest)


def _read_payload(body: bytes, fields: dict[str, str]) -> tuple[str | None, dict]:
    """Return the payload's text (``None`` if not textual) and, for HTML, its title and links."""
    content_type = fields.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain", ""):
        return None, {}
    text = _decode_text(_decode_http_body(body, fields), content_type)
    if media_type == "text/plain":
        return text, {}
    if not media_type and not text.lstrip().startswith("<"):
        return None, {}
    page = parse_page(text)
    links = [
        href for link in page.links if (href := parse_attributes(link).get("href"))
    ]
    return "\n".join(block.text for block in page.blocks), {
        "title": page.title,
        "links": links,
    }


def _decode_http_body(body: bytes, fields: dict[str, str]) -> bytes:
    if "chunked" in fields.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        body
    ):
        chunks, position = [], 0
        while (match := _CHUNK_SIZE.match(body, position)) and (
            size := int(match[1], 16)
        ):
            position = match.end() + size
            chunks.append(body[match.end() : position])
        body = b"".join(chunks)
    encoding = fields.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not body:
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    has_header = encoding != "deflate" or body[0] & 15 == 8
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS + 32 if has_header else -zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"it inflates to more than {_MAX_DECOMPRESSED_BYTES} bytes")
    return decompressed


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, in that order; default to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, _PRESCAN_BYTES
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1].decode(), "replace")
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
