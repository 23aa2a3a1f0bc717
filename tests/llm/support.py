"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words  ",
    " " * 41 + "indented",
    "marker▁inside ▁ and▁▁twice",
    "<s> special </s> <unk> <0x41>",
    "nul\x00byte � no break separator",
    "日本語のテキスト 😀 𐍈 ﬁ é İß",
    "windows\r\nline\r\nends\r\n",
    "x" * 30_000,
    "again and " * 20_000,
]


def prose(seed, n_words=120):
    """Generate sentences of random synthetic words; different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``; IDs start at 0 by default."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_sorted_by_id(df, id_column="doc_id"):
    return sorted(df.collect(), key=lambda row: row[id_column])


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
