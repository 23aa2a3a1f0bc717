import random
import re
import textwrap

import pytest

from sessionmill.llm import queries
from sessionmill.llm.license_templates import TEMPLATES, Template
from sessionmill.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    uses_python_udf,
    with_clashing_columns,
)


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def normalize_and_pad(text):
    return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])


def get_license_text(license_id):
    return max((text for name, text in TEMPLATES if name == license_id), key=len)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng, texts = random.Random(0), []
    for _, template in [*TEMPLATES[:13] * 8, *TEMPLATES[::2]]:
        drop_rate = rng.choice([0, 0.05, 0.1, 0.2])
        words = [
            word for word in re.findall(r"\w+", template) if rng.random() >= drop_rate
        ]
        texts.append(" ".join(words + ["filler"] * rng.randint(0, 2)))
    template_bigrams = [(name, bigrams(template)) for name, template in TEMPLATES]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, texts), threshold=threshold)
    )
    for text, row in zip(texts, rows, strict=True):
        doc_bigrams = bigrams(text)
        neg_dice, neg_overlap, name = min(
            (
                -2 * len(doc_bigrams & candidate) / (len(doc_bigrams) + len(candidate)),
                -len(doc_bigrams & candidate),
                name,
            )
            for name, candidate in template_bigrams
        )
        matches = [(neg_overlap, neg_dice, name)] if -neg_dice >= threshold else []
        matches += [
            (-len(bigrams(t)), -1, id_)
            for id_, t in TEMPLATES
            if normalize_and_pad(t) in normalize_and_pad(text)
        ]
        _, neg_dice, name = min(matches, default=(None, None, None))
        assert (row.license, row.dice) == (name, neg_dice and -neg_dice)


def test_detects_template_inside_longer_sentence(spark):
    expected = {
        "This project is licensed under the MIT License.": ("MIT", 1),
        "Copyright 2020 Example Inc, all rights reserved.": (
            "LicenseRef-All-Rights-Reserved",
            1,
        ),
        "Our maps are released under\n * CC BY-NC 4.0 unless marked": (
            "CC-BY-NC-4.0",
            1,
        ),
        "The suspect was released under the watch of a doctor.": (None, None),
        "Members have all rights. Reserved seats cost more.": (None, None),
        "There are small rights reserved for guests.": (None, None),
    }
    rows = collect_sorted_by_id(scan_licenses(documents(spark, list(expected))))
    assert [(row.license, row.dice) for row in rows] == list(expected.values())


def test_detects_licenses_inside_longer_texts(spark):
    def format_as_comment(text):
        return textwrap.indent(textwrap.fill(" ".join(text.split()), 70), " * ")

    bsd = f"Copyright 2020 Example\nAll rights reserved.\n{format_as_comment(get_license_text('BSD-3-Clause'))}"
    texts = [
        f"{prose(1)}\n{format_as_comment(get_license_text('MIT'))}\n{prose(2, 3000)}",
        f"{bsd}\n{prose(3)}",
        f"{prose(4)}\n\n{get_license_text('BSD-2-Clause')}",
        f"{prose(5)} RELEASED under the  MIT Licence! {prose(6)}",
        f"Licensed under CC BY-NC 4.0.\n{prose(7)}\nSPDX-License-Identifier: GPL-2.0",
        "The driving license was released under the supervision of the MIT registrar.",
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [[match.license for match in row.matches] for row in rows] == [
        ["MIT"],
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ["BSD-2-Clause"],
        ["MIT"],
        ["CC-BY-NC-4.0", "GPL-2.0"],
        [],
    ]


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "Free, for all"),
        Template("C", "x"),
    ]
    docs = documents(spark, ["free for all", "x"])
    assert [
        row.license for row in collect_sorted_by_id(scan_licenses(docs, templates))
    ] == ["A", None]
    assert [row.license for row in scan_licenses(docs, []).collect()] == [None, None]


def test_edge_case_inputs_produce_one_row_each(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, [None] * len(EDGE_CASE_TEXTS) * 2)
    rows = scan_licenses(
        with_clashing_columns(docs, "id", "matches", "license")
    ).collect()
    assert [tuple(row) for row in rows] == [(None, None, None, [])] * len(
        EDGE_CASE_TEXTS
    ) * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_detects_expected_licenses_without_python_udfs(
    spark, medium_dir, corpus_texts
):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    result = queries.document_licenses(spark, medium_dir)
    assert not uses_python_udf(result)
    assert [row.license for row in collect_sorted_by_id(result)] == [
        next((name for notice, name in notices.items() if notice in text), None)
        for text in corpus_texts
    ]
