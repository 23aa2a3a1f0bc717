"""Parse, build, read and write WARC records (ISO 28500).

Records are stored in a binary ``record`` column containing the header lines, a blank line and the
content block, without the two CRLFs that terminate a record in a file.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm.workers import ship_package

_HEADER_END = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_BATCH_BYTES = 8 << 20


class Message(NamedTuple):
    """A parsed WARC record or HTTP message; both share the same structure."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> "Message":
        end = _HEADER_END.search(content)
        head, body = (
            (content[: end.start()], content[end.end() :]) if end else (content, b"")
        )
        first_line, *lines = _HEADER_FOLD.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, body)

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase header name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_content_length(fields: Mapping[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return int(length) if _LENGTH.fullmatch(length) else None


def compute_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC headers."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def build_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to ``None`` and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the non-null records to a new directory, one WARC file per partition.

    Spark's built-in writer commits the files, so task retries leave no partial or duplicate records.
    """
    content = records.filter("record IS NOT NULL").select(
        F.col("record").cast("string")
    )
    content.write.text(
        path, compression="gzip" if compress else "none", lineSep="\r\n\r\n"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` as rows of ``file``, zero-based ``position`` and ``record``.

    Files may be uncompressed, gzipped as a whole or gzipped per record. Each file is read by a
    single task, which holds its raw bytes in memory. The last row of a corrupt file has an
    ``error`` instead of a record.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_file_batches, "file string, position long, record binary, error string"
    )


def _parse_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "file": pa.string(),
            "position": pa.int64(),
            "record": pa.binary(),
            "error": pa.string(),
        }
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            for position, (record, error) in enumerate(
                _iter_records(content.as_buffer())
            ):
                rows.append(
                    {
                        "file": file,
                        "position": position,
                        "record": record,
                        "error": error,
                    }
                )
                if (
                    buffered_bytes := buffered_bytes + len(record or b"")
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records(content: pa.Buffer) -> Iterator[tuple[bytes | None, str | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while record := _read_next_record(stream):
            yield record, None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, str(error)


def _read_next_record(stream: BinaryIO) -> bytes | None:
    lines = [next((line for line in stream if line.strip()), b"")]
    if not lines[0]:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError("Expected the start of a record")
    while lines[-1].strip():
        lines.append(stream.readline())
    head = b"".join(lines)
    remaining_bytes = parse_content_length(Message.parse(head).fields())
    if remaining_bytes is None:
        raise ValueError("The record has no length")
    chunks = [head]
    while remaining_bytes:
        chunks.append(stream.read(min(remaining_bytes, _BATCH_BYTES)))
        if not chunks[-1]:
            raise ValueError("The record is cut off")
        remaining_bytes -= len(chunks[-1])
    return b"".join(chunks)
