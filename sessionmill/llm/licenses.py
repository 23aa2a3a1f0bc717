"""License detection using the Dice coefficient over word bigrams and only built-in Spark functions.

A license is usually a small part of a document, so templates are compared with candidate passages:
each line, each sentence, each span of license-like clauses, and the full text. A template that
appears verbatim matches regardless of the surrounding text. Templates are embedded in the query
plan as a literal, so the scan needs no shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm.columns import sanitize_text
from sessionmill.llm.license_templates import TEMPLATES, Template

MAX_TEMPLATE_CHARS = 8 << 20

_MATCHES_SCHEMA = "array<struct<license: string, dice: double, n_shared: int>>"
_TEMPLATE_SCHEMA = (
    "struct<license: string, bigrams: array<string>, words: string, has_stops: boolean,"
    " longest: string>"
)
_SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
_CLAUSE_END = r"(?<=[.!?])\s+|\n"
_SENTENCE_SEPARATOR = " . "
# Prevents floating-point error from pruning a template that scores exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, its top-ranked ``license`` and ``dice`` score, and all ``matches``.

    A passage matches its most similar template if the score is at least ``threshold``. ``matches``
    has one entry per license, ordered by shared bigram count descending, Dice score descending,
    then name. Matching ignores case, punctuation and whitespace, and treats "licence" as "license".
    A template that appears verbatim, even inside a longer sentence, matches with ``dice`` 1.

    Returns one row per input row, including null ids and duplicates. Null, empty and unmatched
    texts get a null license and an empty ``matches`` array. Other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1")
    scanner = _LicenseScanner(
        _collect_template_bigrams(docs.sparkSession, templates), threshold
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    scanned = texts.select("id", scanner.matches(F.col("text")).alias("matches"))
    best_match = F.get("matches", 0)
    return scanned.select(
        F.col("id").alias(id_column),
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.array_remove(F.split(normalized, r"[^\p{L}\p{N}]"), "")


def _bigrams(text: Column) -> Column:
    def join_adjacent(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat_ws(" ", F.get(words, i), word)
        )

    return F.array_distinct(_let(_tokenize(text), join_adjacent))


def _normalize_text(text: Column) -> Column:
    """Return the tokens joined and padded with spaces, with a separator between sentences."""
    sentences = F.transform(
        F.split(text, _SENTENCE_END), lambda s: F.array_join(_tokenize(s), " ")
    )
    return F.concat(
        F.lit(" "),
        F.array_join(F.array_remove(sentences, ""), _SENTENCE_SEPARATOR),
        F.lit(" "),
    )


def _remove_sentence_separators(normalized: Column) -> Column:
    return F.replace(normalized, F.lit(_SENTENCE_SEPARATOR), F.lit(" "))


def _collect_template_bigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARS} characters at most"
        )
    rows = [{"license": license_id, "text": text} for license_id, text in templates]
    template_array = F.from_json(
        F.lit(json.dumps(rows)), "array<struct<license: string, text: string>>"
    )
    parsed = spark.range(0, 1, 1, 1).select(F.inline(template_array))
    features = parsed.withColumn("wording", _normalize_text(F.col("text"))).select(
        "license",
        _bigrams(F.col("text")).alias("bigrams"),
        _remove_sentence_separators(F.col("wording")).alias("words"),
        F.col("wording").contains(_SENTENCE_SEPARATOR).alias("has_stops"),
    )
    return [row.asDict() for row in features.collect() if row.bigrams]


class _LicenseScanner:
    """Builds column expressions that match text against a fixed set of templates."""

    def __init__(self, templates: list[dict], threshold: float):
        self.threshold = threshold
        templates = [
            {**row, "longest": self._telling(row["bigrams"])[-1]} for row in templates
        ]
        self.templates = F.from_json(
            F.lit(json.dumps(templates)), f"array<{_TEMPLATE_SCHEMA}>"
        )
        self.known = sorted({bigram for row in templates for bigram in row["bigrams"]})
        self.telling = sorted(
            {w for row in templates for w in self._telling(row["bigrams"])}
        )

    def _telling(self, bigrams: list[str]) -> list[str]:
        """Return prefilter keywords: any text matching this template contains at least one.

        Reaching threshold t requires a fraction t / (2 - t) of the template's bigrams, so a match
        overlaps any subset that omits fewer than that. Long words are preferred as they are rarer.
        """
        min_overlap = math.ceil(
            len(bigrams) * self.threshold / (2 - self.threshold) - _ROUNDING_TOLERANCE
        )
        longer_words = sorted(
            (max(bigram.split(" "), key=len) for bigram in bigrams), key=len
        )
        return longer_words[max(min_overlap - 1, 0) :]

    def matches(self, text: Column) -> Column:
        has_keyword = F.exists(_tokenize(text), lambda word: word.isin(self.telling))
        fuzzy_matches = F.array_compact(
            F.transform(self._passages(text), lambda p: self._best(p))
        )
        ranked = _rank_matches(
            F.concat(fuzzy_matches, _let(_normalize_text(text), self._quoted))
        )
        return F.when(has_keyword, ranked).otherwise(F.array().cast(_MATCHES_SCHEMA))

    def _quoted(self, normalized: Column) -> Column:
        """Return a match for each template that appears verbatim in the normalized text.

        A single-sentence template must match within one sentence, to avoid false positives that
        span adjacent sentences.
        """

        def filter_candidates(keywords: Column) -> Column:
            return F.filter(
                self.templates, lambda t: F.array_contains(keywords, t["longest"])
            )

        def find_exact_matches(flat_text: Column) -> Column:
            keywords = F.filter(
                F.split(flat_text, " "), lambda word: word.isin(self.telling)
            )
            return F.filter(
                _let(F.array_distinct(keywords), filter_candidates),
                lambda t: F.when(t["has_stops"], flat_text)
                .otherwise(normalized)
                .contains(t["words"]),
            )

        return F.transform(
            _let(_remove_sentence_separators(normalized), find_exact_matches),
            lambda template: F.struct(
                F.lit(-1.0).alias("negated_dice"),
                (-F.size(template["bigrams"])).alias("negated_shared"),
                template["license"].alias("license"),
            ),
        )

    def _known_among(self, bigrams: Column) -> Column:
        return F.filter(bigrams, lambda bigram: bigram.isin(self.known))

    def _passages(self, text: Column) -> Column:
        def mask_unrelated_clause(clause: Column) -> Column:
            is_license_like = _let(
                _bigrams(clause),
                lambda bigrams: 2 * F.size(self._known_among(bigrams))
                >= F.size(bigrams),
            )
            return F.when(is_license_like, clause).otherwise("\n")

        spans = F.concat_ws(
            " ", F.transform(F.split(text, _CLAUSE_END), mask_unrelated_clause)
        )
        passage_arrays = [
            F.split(text, "\n"),
            F.split(text, _SENTENCE_END),
            F.split(spans, "\n"),
        ]
        return F.array_distinct(F.concat(*passage_arrays, F.array(text)))

    def _best(self, passage: Column) -> Column:
        return _let(
            _bigrams(passage),
            lambda bigrams: _let(
                self._known_among(bigrams), lambda known: self._compare(bigrams, known)
            ),
        )

    def _compare(self, bigrams: Column, known_bigrams: Column) -> Column:
        """Return the passage's best match, or null if no template reaches the threshold.

        ``known_bigrams`` is the subset of ``bigrams`` that occurs in at least one template.
        """

        def compute_dice(n_shared: Column, template: Column) -> Column:
            return 2 * n_shared / (F.size(bigrams) + F.size(template["bigrams"]))

        def can_reach_threshold(template: Column) -> Column:
            max_shared = F.least(F.size(known_bigrams), F.size(template["bigrams"]))
            return compute_dice(max_shared, template) >= self.threshold

        def score_template(template: Column) -> Column:
            return _let(
                F.size(F.array_intersect(template["bigrams"], known_bigrams)),
                lambda n_shared: F.struct(
                    (-compute_dice(n_shared, template)).alias("negated_dice"),
                    (-n_shared).alias("negated_shared"),
                    template["license"].alias("license"),
                ),
            )

        min_overlap = F.size(bigrams) * (
            self.threshold / (2 - self.threshold) - _ROUNDING_TOLERANCE
        )
        scores = F.transform(
            F.filter(self.templates, can_reach_threshold), score_template
        )
        passing_scores = F.filter(
            scores, lambda score: -score["negated_dice"] >= self.threshold
        )
        return F.when(F.size(known_bigrams) > min_overlap, F.array_min(passing_scores))


def _rank_matches(candidates: Column) -> Column:
    """Keep the best match per license, ranked by shared bigram count, Dice score, then name."""
    sort_keys = ("negated_shared", "negated_dice", "license")
    ordered = F.sort_array(
        F.transform(candidates, lambda m: F.struct(*(m[f].alias(f) for f in sort_keys)))
    )

    def deduplicate_by_license(matches: Column) -> Column:
        names = matches["license"]
        best_matches = F.transform(
            F.array_distinct(names),
            lambda name: F.element_at(
                matches, F.array_position(names, name).cast("int")
            ),
        )
        return F.transform(
            best_matches,
            lambda m: F.struct(m["license"], -m["negated_dice"], -m["negated_shared"]),
        )

    return _let(ordered, deduplicate_by_license).cast(_MATCHES_SCHEMA)
