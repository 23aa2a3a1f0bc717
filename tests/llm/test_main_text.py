import html
import re
import time
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sessionmill.llm import queries
from sessionmill.llm.main_text import (
    BoilerplateRule,
    _compute_page_coverage,
    extract_main_text,
)
from sessionmill.llm.markup import parse_page
from sessionmill.llm.suffix_array import find_cross_page_repeats, build_suffix_array
from sessionmill.llm.workers import sizes_to_offsets, ship_package
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    with_clashing_columns,
)
from tests.test_shuffle_volume import get_shuffle_bytes


def create_pages_df(spark, pages):
    rows = [(page_id, url, source) for page_id, (url, source) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_texts(spark, pages, **options):
    extracted = extract_main_text(create_pages_df(spark, pages), **options)
    return [row.text for row in collect_sorted_by_id(extracted, "page_id")]


def make_plain_page(*blocks):
    """Build a page with no semantic markup to identify the article block."""
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens), len(tokens)).tolist() == expected


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=15), min_size=1, max_size=6
    ),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_cross_page_repeats_match_brute_force(pages, length, min_pages):
    ngrams_by_page = [
        {tuple(p[i : i + length]) for i in range(len(p) - length + 1)} for p in pages
    ]
    page_counts = Counter(
        ngram for page_ngrams in ngrams_by_page for ngram in page_ngrams
    )
    tokens = np.concatenate(pages)
    starts = find_cross_page_repeats(
        tokens, sizes_to_offsets([len(p) for p in pages]), length, min_pages
    )
    assert sorted(tuple(tokens[start : start + length]) for start in starts) == sorted(
        ngram for ngram, n in page_counts.items() if n >= min_pages
    )


def test_extracts_article_by_repetition_alone_regardless_of_shard_count(spark):
    menu = ["Home", "News", "Sport", "About us"]
    notice = prose("notice", 20)
    advert = prose("advert", 15)
    quote = prose("quote", 15)
    pages, expected = [], []
    for n in range(400):
        # The advert's page frequency is exactly at the threshold; the quote is one page below it.
        article = [prose(n, 40), *[quote] * (n < 19)]
        blocks = [*menu, *[advert] * (n >= 380), *article, f"Page {n} {notice}"]
        pages.append((f"https://big.example/{n}", make_plain_page(*blocks)))
        expected.append("\n".join(article))
    pages.append(("https://other.example/", make_plain_page(notice, prose(0))))
    expected.append(f"{notice}\n{prose(0)}")
    rule = BoilerplateRule(repeat_share=0.05)
    assert extract_texts(spark, pages, rule=rule) == expected
    assert extract_texts(spark, pages, rule=rule, shard_bytes=1000) == expected


@pytest.mark.parametrize("shard_bytes", [4 << 20, 10_000])
def test_removes_infrequent_advert_from_large_host(spark, shard_bytes):
    advert = prose("advert", 15)
    quote = prose("quote", 15)
    # The advert appears on 20 pages (1% of the host's pages); the quote appears on one page fewer.
    articles = [[prose(n, 30), *[quote] * (n < 19)] for n in range(2000)]
    pages = [
        (
            f"https://big.example/{n}",
            make_plain_page(*article, *[advert] * (n % 100 == 50)),
        )
        for n, article in enumerate(articles)
    ]
    expected = ["\n".join(article) for article in articles]
    assert (
        extract_texts(spark, pages + pages[:5], shard_bytes=shard_bytes)
        == expected + expected[:5]
    )


def test_singleton_ngrams_are_not_shuffled_between_shards(spark):
    ship_package(spark)
    pages = [
        ("big.example", make_plain_page(prose(n, 800), prose("footer", 20)))
        for n in range(1000)
    ]
    n_bytes = sum(len(source) for _, source in pages)
    pages_df = spark.createDataFrame(pages, "host string, html string")
    assert (
        get_shuffle_bytes(
            _compute_page_coverage(pages_df, BoilerplateRule(), n_bytes // 4)
        )
        < 0.8 * n_bytes
    )


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    footer = prose("footer", 20)
    story = prose("story")
    pages = [
        (f"http://a.example/?{n}", make_plain_page(story, footer)) for n in range(30)
    ]
    pages += [
        (f"HTTP://A.example:80/{n}", make_plain_page(prose(n), footer))
        for n in range(8)
    ]
    pages += [
        (f"http://b.example/{n}", make_plain_page(f"{story} {n}")) for n in range(2)
    ]
    expected = [*[story] * 30, *map(prose, range(8)), f"{story} 0", f"{story} 1"]
    assert extract_texts(spark, pages) == expected


def test_removes_only_site_template_text_from_article_element(spark):
    boilerplate = prose("plea", 12)
    quote = prose("quote", 60)
    articles = [[prose(n), *[quote] * (n < 4)] for n in range(12)]
    pages = [
        ("http://a.example/", f"<article>{make_plain_page(*a, boilerplate)}</article>")
        for a in articles
    ]
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]


@pytest.mark.parametrize("wrapper", ['<div id="content">{}</div>', "<main>{}</main>"])
def test_removes_repeated_blocks_from_content_wrapper(spark, wrapper):
    boilerplate = prose("plea", 12)
    notice = prose("notice", 20)
    story = prose("story")
    bodies = [[prose(n), *[notice] * (n < 6)] for n in range(12)]
    bodies += [[f"{story} {n}"] for n in range(2)]
    pages = [
        ("http://a.example/", wrapper.format(make_plain_page(*body, boilerplate)))
        for body in bodies
    ]
    assert extract_texts(spark, pages) == [body[0] for body in bodies]


def test_repetition_filter_takes_precedence_over_markup_filter(spark):
    def make_page(n):
        advert = prose("frequent advert" if n < 3 else -n, 12)
        return f'<div class="ad">{advert}</div><article>{prose(f"story {n}")}</article>'

    pages_df = create_pages_df(
        spark, [("http://a.example/", make_page(n)) for n in range(5)]
    )
    rows = collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    assert [row[-2:] for row in rows] == [(1, 0)] * 3 + [(0, 1)] * 2


def test_markup_filter_removes_boilerplate_from_single_page(spark):
    source = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style>
        <script>var a = "</p><p>code";</script></head><body class="has-sidebar menu-open">
        <header>Site</header><div id="cookieBanner">Cookies</div><nav><a href=/>Home</a></nav>
        <div class="layout with-sidebar"><main><article class="post tag-cookies">
        <header class="entry-header"><h1>Fish &amp; chips</h1></header>
        <p title="a > b">One  <b>bo</b>ld\n word&#33; <button>Share</button> 1 < 2
        <p class="ad">Buy<p>Two<br>Three<!-- <p>hidden</p> --><ul><li>A<li>B</ul>
        <div hidden>No</div><form><p>Sign up</p></form><aside>More</aside>
        <section id="comments"><article><p>First!</p></article></section>
        </article><p>Next story</p></main><div class="sidebar">Side</div></div><footer>End"""
    links = make_plain_page(
        '<a href="/">Home</a> | <a href=/a>About</a>', 'See <a href="/b">it</a> now'
    )
    assert extract_texts(spark, [("http://a.example/", source), (None, links)]) == [
        "Fish & chips\nOne bold word! 1 < 2\nTwo\nThree\nA\nB",
        "See it now",
    ]


def test_keeps_article_with_headline_inside_boilerplate_wrapper(spark):
    source = """<form><div class="sidebar-left"><article><h2>Teaser</h2></article><h1>Site</h1>
        <article><header><h1>Headline</h1></header><p>Story</p><aside>More</aside></article>Legal"""
    assert extract_texts(spark, [(None, source)]) == ["Headline\nStory"]


def test_edge_case_inputs_and_column_name_collisions(spark):
    pages = [
        (f"http://{n}.example/", t and html.escape(t))
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    pages_df = create_pages_df(spark, [*pages, ("no host", None)])
    extracted = extract_main_text(
        with_clashing_columns(pages_df, "text", "host", "row", "found")
    )
    rows = collect_sorted_by_id(extracted, "page_id")
    assert [row.text for row in rows] == [
        " ".join((t or "").split()) for t in [*EDGE_CASE_TEXTS * 2, ""]
    ]
    assert {(row.host, row.found, row["odd.name"]) for row in rows} == {("extra",) * 3}
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    "unit", ["<div>", "</b>", "<a ", '<a x="', "<!--", "<script>", "&#9", "9"]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    parse_page("&#" + unit * 100_000)
    assert time.process_time() - start_time < 3


def test_query_returns_exact_article_text(spark, medium_dir):
    def extract_article(source):
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    sources = (
        pq.read_table(f"{medium_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(queries.page_main_text(spark, medium_dir), "page_id")
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in map(extract_article, sources)
    ]
