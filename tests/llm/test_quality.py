import random
import re
from collections import Counter

import pytest

from sessionmill.llm import quality, queries
from sessionmill.llm.quality import LabelModel, Rule, filter_quality, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    uses_python_udf,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_signals(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_signals_match_brute_force(spark, corpus_texts):
    boundary_texts = [
        "a a a a",
        "a b c x a b c",
        "x\nx\nx \n \n \nx\r",
        prose(1, 49),
        prose(1, 50),
    ]
    half_repeated = " ".join([prose(2, 24), prose(3, 48), prose(2, 24)])
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, half_repeated, *corpus_texts[:300]]
    for text, row in zip(
        texts, collect_sorted_by_id(score_quality(documents(spark, texts))), strict=True
    ):
        expected = brute_force_signals(text or "")
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def test_predictions_agree_with_held_out_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored_df = queries.document_quality(spark, medium_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in scored_df.join(labels_df, "doc_id").collect()
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_fit_recovers_simulated_rule_accuracies():
    rng = random.Random(0)
    accuracies = (0.95, 0.8, 0.7, 0.55)
    vote_pattern_counts = Counter()
    for _ in range(40_000):
        true_label = 1 if rng.random() < 0.6 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        vote_pattern_counts[tuple(vote * (rng.random() < 0.7) for vote in votes)] += 1
    model = LabelModel.fit(vote_pattern_counts, len(accuracies))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.6, abs=0.02)


def test_tolerates_one_negative_vote_but_rejects_low_quality_text(spark):
    duplicate_lines_text = "\n".join([prose(1), "Oh no.", "Oh no.", "Oh no.", prose(2)])
    words = prose(3).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        prose(4).upper(),
    ]
    rows = collect_sorted_by_id(
        score_quality(
            documents(
                spark,
                [duplicate_lines_text, *low_quality_texts, *map(prose, range(5, 40))],
            )
        )
    )
    assert -1 in rows[0].votes
    assert [row.kept for row in rows] == [True, False, False, False] + [True] * 35


def test_filter_preserves_passing_rows_and_input_columns(spark):
    docs_df = documents(
        spark, [prose(1), prose(1), prose(2), None, "short"], [1, 1, None, 3, 4]
    )
    docs_df = with_clashing_columns(docs_df, "kept", "votes", "carried", "n_words")
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(filtered_df.collect()) == Counter(
        docs_df.filter("length(text) > 5").collect()
    )


def test_accepts_empty_input_and_rejects_too_many_rules(spark):
    assert score_quality(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="rules"):
        score_quality(documents(spark, []), [Rule("idle")] * 13)


def test_query_uses_no_python_udfs(spark, small_dir, monkeypatch):
    monkeypatch.setattr(quality, "materialize", lambda df: df)
    assert not uses_python_udf(queries.document_quality(spark, small_dir))
