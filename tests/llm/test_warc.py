"""All responses in these tests, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest

from sessionmill.llm.warc import (
    Message,
    build_record,
    compute_digest,
    read_warc,
    write_warc,
)
from sessionmill.llm.warc_derivatives import build_derivatives, derive_records
from tests.llm.support import with_clashing_columns

PAGE = '<title>Café</title><script>x()</script><p>Crème &amp; <a href="/a?b&amp;c">more</a><p>End'
TEXT = "Crème & more\nEnd"


def response(body, http_headers=("Content-Type: text/html",), **overrides):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": "http://a.example/",
        "WARC-Payload-Digest": compute_digest(body),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    return build_record(
        headers | {k.replace("_", "-"): v for k, v in overrides.items()}, block
    )


def create_records_df(spark, records):
    return spark.createDataFrame(list(enumerate(records)), "n long, record binary")


def test_digest_uses_base32_sha1_format():
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derivatives_are_linked_and_preserve_source_metadata():
    http_headers = (
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2;\r\n path=/",
    )
    source = response(PAGE.encode(), http_headers)
    metadata, conversion = (
        Message.parse(derivative.record) for derivative in build_derivatives(source)
    )
    for record, warc_type in [(metadata, "metadata"), (conversion, "conversion")]:
        assert record.fields().items() >= {
            ("warc-type", warc_type),
            ("warc-refers-to", "<urn:test:1>"),
            ("warc-target-uri", "http://a.example/"),
            ("warc-date", "2024-01-02T03:04:05Z"),
            ("warc-source-payload-digest", compute_digest(PAGE.encode())),
            ("warc-block-digest", compute_digest(record.body)),
            ("content-length", str(len(record.body))),
        }
    assert (
        metadata.fields()["warc-concurrent-to"] == conversion.fields()["warc-record-id"]
    )
    assert metadata.fields()["warc-record-id"] != conversion.fields()["warc-record-id"]
    assert conversion.body.decode() == TEXT
    payload = json.loads(metadata.body)
    assert list(map(tuple, payload["warc_headers"])) == Message.parse(source).headers
    assert payload["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; path=/"],
    ]
    assert (
        payload.items()
        >= {"http_status": 200, "title": "Café", "links": ["/a?b&c"]}.items()
    )


def encode_chunked(body):
    return b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )


@pytest.mark.parametrize(
    "body, headers",
    [
        (PAGE.encode("latin-1"), ["content-type: TEXT/HTML; charset=ISO-8859-1"]),
        (b'<meta charset="cp1252">' + PAGE.encode("cp1252"), []),
        (PAGE.encode("utf-16"), ["Content-Type: text/html; charset=utf-8"]),
        (PAGE.encode(), ["Content-Type: text/html; charset=unheard-of"]),
        (zlib.compress(PAGE.encode()), ["Content-Encoding: deflate"]),
        (
            encode_chunked(gzip.compress(PAGE.encode())),
            ["Transfer-Encoding: chunked", "Content-Encoding: gzip"],
        ),
        (TEXT.encode(), ["Content-Type: text/plain"]),
    ],
    ids=["header", "meta", "mark", "unknown", "deflate", "chunked", "plain"],
)
def test_decodes_charsets_and_http_encodings(body, headers):
    _, conversion = build_derivatives(response(body, headers))
    assert (conversion.problem, Message.parse(conversion.record).body.decode()) == (
        None,
        TEXT,
    )


def test_handles_malformed_and_edge_case_records(spark):
    valid_record = response(PAGE.encode())
    records = [
        None,
        b"garbage\xff",
        response(b"", WARC_Type="request"),
        response(b"\x89PNG", ["Content-Type: image/png"]),
        response(b"not gzip", ["Content-Encoding: gzip"]),
        response(b"", WARC_Record_ID=None, WARC_Target_URI="a\r\nInjected: yes"),
        response(b"<p>long " * 200_000, WARC_Payload_Digest=compute_digest(b"other")),
        valid_record[:-3],
        valid_record,
        valid_record,
    ]
    derived_df = derive_records(
        with_clashing_columns(create_records_df(spark, records), "problem")
    )
    rows = derived_df.collect()
    assert derived_df.columns[:3] == ["n", "odd.name", "warc_type"]
    assert [
        (row.n, (row.problem or "")[:12])
        for row in rows
        if row.warc_type != "conversion"
    ] == [
        (0, "not a WARC r"),
        (1, "not a WARC r"),
        (3, ""),
        (4, "unreadable b"),
        (5, ""),
        (6, "wrong payloa"),
        (7, "wrong length"),
        (8, ""),
        (9, ""),
    ]
    assert [row.n for row in rows if row.warc_type == "conversion"] == [5, 6, 7, 8, 9]
    assert [row[1:] for row in rows if row.n == 8] == [
        row[1:] for row in rows if row.n == 9
    ]
    assert not any(b"\nInjected" in row.record for row in rows if row.n == 5)
    assert derive_records(create_records_df(spark, [])).collect() == []


@pytest.mark.parametrize("compress", [False, True])
def test_write_read_round_trip_is_lossless(spark, tmp_path, compress):
    bodies = [b"", bytes(range(256)), b"\r\n\r\nWARC/1.1\r\n\r\n", PAGE.encode() * 5000]
    records = [response(body) for body in bodies]
    write_warc(
        create_records_df(spark, [*records, None]), str(tmp_path / "crawl"), compress
    )
    crawl_df = read_warc(spark, str(tmp_path / "crawl"))
    assert sorted(row.record for row in crawl_df.collect()) == sorted(records)
    write_warc(derive_records(crawl_df), str(tmp_path / "derived"), compress)
    derived_rows = read_warc(spark, str(tmp_path / "derived")).collect()
    assert sorted(row.record for row in derived_rows) == sorted(
        derivative.record
        for record in records
        for derivative in build_derivatives(record)
    )


def test_truncated_file_returns_complete_records_and_error_row(spark, tmp_path):
    record = response(PAGE.encode())
    (tmp_path / "cut.warc.gz").write_bytes(
        (gzip.compress(record + b"\r\n\r\n") * 3)[:-60]
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [(row.position, row.record, bool(row.error)) for row in rows] == [
        (0, record, False),
        (1, record, False),
        (2, None, True),
    ]
