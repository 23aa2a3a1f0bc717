"""All names, addresses, numbers and secrets in these tests are synthetic."""

import math
import re
import time
from collections import Counter
from hashlib import sha256
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionmill.llm import queries
from sessionmill.llm.pii import default_model, find_pii, fit_span_model, mask_pii
from sessionmill.llm.pii_examples import generate_synthetic_examples
from sessionmill.llm.pii_features import Segments, Tokens, _featurize_token
from sessionmill.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from sessionmill.llm.semi_markov import Example, SpanModel, _Lattice, viterbi_decode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)


def find_reference_pattern_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


FRAGMENTS = [
    *"@.. -+(a_é\n",
    "a.b",
    "1.2",
    "0255",
    "256",
    "4111 1111 1111 1111",
    "+49 30",
    "555",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_scans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_pattern_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "@a.b", "+1 ", "1 "])
def test_pattern_matching_runs_in_linear_time(unit):
    start_time = time.process_time()
    find_pattern_spans(unit * 200_000 + ".1.1.1 @a.b")
    assert time.process_time() - start_time < 3


def enumerate_paths(segments, transitions):
    """Yield (score, path) for every combination of non-overlapping segments."""
    for size in range(5):
        for path in combinations(sorted(segments), size):
            if all(a[1] <= b[0] for a, b in pairwise(path)):
                transition_score = sum(
                    transitions[a[2], b[2]] for a, b in pairwise(path) if a[1] == b[0]
                )
                yield sum(segment[3] for segment in path) + transition_score, [
                    s[:3] for s in path
                ]


@pytest.mark.parametrize("seed", range(25))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.RandomState(seed)
    spans = np.array([span for span in combinations(range(5), 2) if rng.rand() < 0.8])
    scores = rng.normal(size=(len(spans), 2))
    transitions = rng.normal(size=(2, 2))
    segments = [
        (*span, k, scores[i, k])
        for i, span in enumerate(spans.tolist())
        for k in (0, 1)
    ]
    paths = list(enumerate_paths(segments, transitions))
    assert viterbi_decode(segments, transitions) == max(paths)[1]

    candidates = Segments(*spans.T, np.zeros((len(spans), 1), int))
    marginals, _ = _Lattice([(0, 4)], candidates, np.full(len(spans), -1)).marginals(
        scores, transitions
    )
    normalizer = sum(math.exp(score) for score, _ in paths)
    assert marginals.ravel() == pytest.approx(
        [
            sum(math.exp(score) for score, path in paths if s[:3] in path) / normalizer
            for s in segments
        ]
    )


def test_precision_and_recall_on_held_out_sentences():
    examples = list(generate_synthetic_examples(2000, seed=1))
    texts = [example.text for example in examples]
    pattern_spans = [find_pattern_spans(text) for text in texts]
    predictions = default_model().find(texts, pattern_spans)
    predicted_spans = {
        (row, span) for row, spans in enumerate(predictions) for span in spans
    }
    true_spans = {(row, span) for row, e in enumerate(examples) for span in e.spans}
    assert len(predicted_spans & true_spans) > 0.95 * len(predicted_spans)
    assert len(predicted_spans & true_spans) > 0.95 * len(true_spans)


def test_masks_pii_in_out_of_distribution_sentences(spark):
    expected_masked = {
        "Yesterday Maria Oakhurst moved to 12 Elm Street.": "Yesterday [NAME] moved to [ADDRESS].",
        "Please ask Dr. Quillfeather, or call (415) 555-0132 today.": (
            "Please ask Dr. [NAME], or call [LOCAL_PHONE] today."
        ),
        "Someone born on 1984-03-12 has SSN 000-12-3456.": (
            "Someone born on [BIRTH_DATE] has SSN [NATIONAL_ID]."
        ),
        "😀 mail jo.9@mail.example.com from 10.0.0.1": "😀 mail [EMAIL] from [IP]",
        "reach me: sam [at] example [dot] org": "reach me: [SPELLED_EMAIL]",
        "pay 4111111111111111@bank.example or +1 (202) 555-0100": "pay [EMAIL] or [PHONE]",
    }
    clean_texts = [
        "The treaty was signed on 12 March 1984 and cost $1,200,000.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the Apache License, Version 2.0.",
        "In 2019 the United Nations counted 193 members, up 2% from 1990.",
    ]
    rows = collect_sorted_by_id(
        mask_pii(documents(spark, [*expected_masked, *clean_texts]))
    )
    assert [row.text for row in rows] == [*expected_masked.values(), *clean_texts]


def extract_entities(model, texts):
    predictions = model.find(texts, [[] for _ in texts])
    return [
        [(s.kind, text[s.start : s.end]) for s in spans]
        for text, spans in zip(texts, predictions)
    ]


def test_detects_entities_without_digits_or_title_case():
    # The names and the password are synthetic test data.
    expected = {
        "Name: JOHN SMITH": [("name", "JOHN SMITH")],
        "hello\nmy name is john smith": [("name", "john smith")],
        "password: correcthorse": [("secret", "correcthorse")],
        "status: ready": [],
        "PLEASE READ THE MANUAL": [],
    }
    assert extract_entities(default_model(), list(expected)) == list(expected.values())


def test_model_learns_spans_of_lowercase_words():
    examples = [
        Example("alias otter here", [Span("alias", 6, 11)]),
        Example("an otter here", []),
    ]
    model = SpanModel.fit(examples * 100)
    assert extract_entities(model, ["alias heron here", "an egret here"]) == [
        [("alias", "heron")],
        [],
    ]


def test_score_bound_pruning_matches_exhaustive_scoring(monkeypatch):
    monkeypatch.setattr("sessionmill.llm.semi_markov._TOKENS_PER_PASS", 500)
    texts = [example.text for example in generate_synthetic_examples(150, seed=2)]
    model = default_model()
    pattern_spans = [find_pattern_spans(text) for text in texts]
    tokens = Tokens(texts, pattern_spans)
    starts, stops, features = tokens.segments(0, len(tokens))
    scored_segments = [
        (starts[i], stops[i], k, s)
        for (i, k), s in np.ndenumerate(model.scores(features))
    ]
    assert [span for spans in model.find(texts, pattern_spans) for span in spans] == [
        (model.kinds[kind], tokens.start[start], tokens.end[stop - 1])
        for start, stop, kind in viterbi_decode(scored_segments, model.transitions)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=5)
        | st.sampled_from(["Oak", "anna", "Auweg", "oak", "OAK", "\n"])
    )
)
def test_batch_featurization_matches_per_token_featurization(parts):
    text = " ".join(parts)
    tokens = Tokens([text], [[]])
    columns = tokens.start, tokens.end, tokens.word, tokens.fine, tokens.coarse
    assert list(zip(*(column[tokens.row == 0].tolist() for column in columns))) == [
        (*match.span(), *_featurize_token(match[0])[:3])
        for match in re.finditer(r"\w+|[^\w\s]", text)
    ]


def test_plain_words_skip_per_token_featurization():
    _featurize_token.cache_clear()
    Tokens([" ".join(map("".join, combinations("bcdfghjklm", 4)))], [[]])
    assert _featurize_token.cache_info().misses < 10


def test_handles_edge_case_rows_and_pii_at_end_of_long_line(spark):
    long_line = "page 7, " * 20_000 + f"{prose(1)} ask Mr. Farthing"
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_line]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None] * len(texts)), "spans"
    )
    spans = [span for row in find_pii(docs_df).collect() for span in row.spans]
    assert spans == [("name", len(long_line) - 8, len(long_line), True)]
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert Counter(row.text for row in masked_df.collect()) == Counter(
        [*texts[:-1], long_line.replace("Farthing", "[NAME]")]
    )
    assert find_pii(documents(spark, [])).collect() == []


def test_model_learns_new_entity_type_from_labelled_rows(spark):
    rows = [(f"badge AB-{n} here", [("badge", 6, 12)]) for n in range(100, 200)]
    rows += [(f"flight AB-{n} here", None) for n in range(100, 200)] + [(None, [None])]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_span_model(spark.createDataFrame(rows, schema), max_examples=150)
    docs_df = documents(spark, ["my badge XY-777 here", "my flight XY-777 here"])
    assert [row.text for row in collect_sorted_by_id(mask_pii(docs_df, model))] == [
        "my badge [BADGE] here",
        "my flight XY-777 here",
    ]


def test_query_preserves_pattern_spans_and_does_not_flag_prose(
    spark, medium_dir, corpus_texts
):
    rows = collect_sorted_by_id(queries.personal_data(spark, medium_dir))
    for text, row in zip(corpus_texts, rows, strict=True):
        reference_spans = find_reference_pattern_spans(text)
        expected = [":".join(map(str, span)) for span in reference_spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in reference_spans) for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        actual = row.spans.split(",") if row.spans else []
        assert [span for span in actual if span in expected] == expected
        for _, start, end in (
            span.split(":") for span in actual if span not in expected
        ):
            assert re.fullmatch(
                r"[0-9]{16}|[0-9a-fA-F]{40}", text[int(start) : int(end)]
            )
