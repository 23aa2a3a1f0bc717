import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The email address is synthetic.
PII_TEXT = f"{prose(3)} Write to jo@mail.example.com soon."


def write_corpus(spark, folder, rows):
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = with_clashing_columns(
        docs, "kept", "digest", "row", "spans", "n_tokens", "copy"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, f"{prose(1)} More."),
        (3, PII_TEXT),
        (None, prose(4)),
    ]
    rows += [
        (5, prose(5, 3000)),
        (6, " | ".join(prose(6).split())),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = write_corpus(spark, tmp_path, rows)
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    filtered, deduplicated, masked = (
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert filtered.dtypes == deduplicated.dtypes == masked.dtypes == docs.dtypes
    assert sorted(str(row.doc_id) for row in filtered.collect()) == [
        "1",
        "1",
        "2",
        "3",
        "5",
        "None",
    ]
    assert sorted(str(row.doc_id) for row in deduplicated.collect()) == [
        "1",
        "3",
        "5",
        "None",
    ]
    expected_texts = dict(rows[3:6]) | {
        1: prose(1),
        3: PII_TEXT.replace("jo@mail.example.com", "[EMAIL]"),
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in masked.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert dict(packed.groupBy("doc_id").sum("n_tokens").collect()) == {
        doc_id: len(library.encode(text)) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "all rejected"])
def test_output_is_empty_without_valid_documents(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
