from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionmill.llm import queries
from sessionmill.llm.piece_codec import decode_ids, encode_texts
from sessionmill.llm.piece_model import PieceModel
from sessionmill.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@settings(max_examples=1500, deadline=None)
@given(text=st.text() | st.text("aeinst  ▁\n\r.=-é0", max_size=80))
def test_chunked_encoding_matches_sentencepiece(model, library, text):
    chunks = model.split(pa.array([text])).flatten().to_pylist()
    expected = library.encode(text)
    assert [
        token_id for chunk in chunks for token_id in model.segment(chunk)
    ] == expected
    assert sum(map(model.count, chunks)) == len(expected)


def test_load_rejects_model_that_collapses_spaces(library, tmp_path):
    model_proto = library.serialized_model_proto()
    keep_spaces = b"identity\x12\x00\x18\x01 \x00"
    collapse_spaces = keep_spaces[:-1] + b"\x01"
    (tmp_path / "other.model").write_bytes(
        model_proto.replace(keep_spaces, collapse_spaces)
    )
    with pytest.raises(ValueError, match="byte-pair"):
        PieceModel.load(str(tmp_path / "other.model"))


def test_token_counts_match_sentencepiece(spark, library, corpus_texts):
    texts = EDGE_CASE_TEXTS + corpus_texts[:200]
    docs_df = with_clashing_columns(documents(spark, texts), "n_tokens")
    actual = [
        (row.n_bytes, row.n_tokens)
        for row in collect_sorted_by_id(count_tokens(docs_df))
    ]
    assert actual == [
        (len((t or "").encode()), len(library.encode(t or ""))) for t in texts
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 5000, 1 << 25])
def test_encode_and_decode_match_sentencepiece(
    spark, library, corpus_texts, broadcast_bytes
):
    texts = EDGE_CASE_TEXTS + corpus_texts[:200]
    docs_df = with_clashing_columns(documents(spark, texts), "ids", "key", "chunk")
    rows = collect_sorted_by_id(
        decode_ids(encode_texts(docs_df, broadcast_bytes=broadcast_bytes))
    )
    expected = [library.encode(text or "") for text in texts]
    assert [row.ids for row in rows] == expected
    assert [row.text for row in rows] == [library.decode(ids) or "" for ids in expected]


def test_preserves_rows_with_null_or_duplicate_doc_ids(spark, library):
    rows = [
        (1, "alpha beta"),
        (1, "alpha beta"),
        (1, "gamma"),
        (None, "delta"),
        (None, None),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    expected = [(doc_id, tuple(library.encode(text or ""))) for doc_id, text in rows]
    encoded_rows = encode_texts(docs_df, broadcast_bytes=0).collect()
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in encoded_rows) == Counter(
        expected
    )
    count_rows = count_tokens(docs_df).select("doc_id", "n_tokens").collect()
    assert Counter(map(tuple, count_rows)) == Counter(
        (doc_id, len(ids)) for doc_id, ids in expected
    )


def test_decoding_non_canonical_ids_matches_sentencepiece(spark, library):
    byte_offset = library.piece_to_id("<0x00>")
    id_sequences = [
        [1, 272, 2, 272],
        [0, 272],
        [28705, 28705, 272],
        [byte_offset + 0x20, 272],
        [
            byte_offset + 0xE2,
            byte_offset + 0x82,
            272,
            byte_offset + 0xFF,
            byte_offset + 0xC3,
            byte_offset + 0xA9,
        ],
    ]
    rows = [
        *enumerate(id_sequences),
        (10, None),
        (11, []),
        (12, [None, 272, -1, 32_000]),
    ]
    decoded_rows = collect_sorted_by_id(
        decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    )
    assert [row.text for row in decoded_rows] == [
        *map(library.decode, id_sequences),
        "",
        "",
        "the",
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []
    assert decode_ids(encode_texts(documents(spark, []))).collect() == []


def test_queries_report_digests_and_flag_long_documents(
    spark, library, medium_dir, corpus_texts
):
    expected_ids = library.encode(corpus_texts)
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.piece_round_trip(spark, medium_dir))
    ] == [
        (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for ids in expected_ids
    ]
    count_rows = collect_sorted_by_id(queries.document_token_counts(spark, medium_dir))
    assert [row.over_limit for row in count_rows] == [
        len(ids) > 4096 for ids in expected_ids
    ]
