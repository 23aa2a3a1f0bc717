"""Document quality scoring with weak supervision, using only built-in Spark expressions.

Each rule is a labeling function that votes good or bad, or abstains. Rule accuracies are estimated
without labels from the agreement between rules across the corpus. Documents are classified by their
posterior probability of being good, so one outlying signal does not reject an otherwise good text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import sanitize_text
from sessionmill.sources.shared import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The model is fitted on counts per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Prior estimates and their weight, expressed as a pseudo-count of documents.
_PRIOR_ACCURACY = 0.85
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_WEIGHT = 20
# Cap the estimates: rules share signals, so their agreement overstates their accuracy.
_MAX_CERTAINTY = 0.98
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on the signals.

    ``bad`` takes precedence over ``good``. The rule abstains if neither holds.
    """

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("too_short", bad=f"n_words < {MIN_WORDS}"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "odd_words",
        bad="n_odd_words > 0.2 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    Rule(
        "lower_case",
        bad="n_lower < 0.7 * word_chars",
        good="n_lower > 0.9 * word_chars",
    ),
    Rule("shouting", bad="n_upper > 0.3 * word_chars"),
    Rule("digits", bad="n_digits > 0.3 * word_chars"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule(
        "sentences",
        bad="n_ended_lines < 0.3 * n_lines",
        good="n_ended_lines > 0.95 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> LabelModel:
        """Fit the model to document counts per vote pattern using expectation-maximization."""
        model = cls(_PRIOR_GOOD_SHARE, (_PRIOR_ACCURACY,) * n_rules)
        for _ in range(_MAX_ITERATIONS):
            previous = model
            model = model._improved(pattern_counts)
            if math.dist(previous._log_odds(), model._log_odds()) < 1e-9:
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        prior, *weights = self._log_odds()
        log_odds = sum(
            (votes[i] * weight for i, weight in enumerate(weights)), F.lit(prior)
        )
        return 1 / (1 + F.exp(-log_odds))

    def _log_odds(self) -> list[float]:
        return [math.log(p / (1 - p)) for p in (self.good_share, *self.accuracies)]

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        prior, *weights = self._log_odds()
        n_good = 0.0
        n_correct = [0.0] * len(weights)
        n_votes = [0] * len(weights)
        for votes, n in sorted(pattern_counts.items()):
            p_good = 1 / (1 + math.exp(-prior - math.sumprod(votes, weights)))
            n_good += n * p_good
            for i, vote in enumerate(votes):
                if vote:
                    n_correct[i] += n * (p_good if vote > 0 else 1 - p_good)
                    n_votes[i] += n
        # Floor accuracy at 0.5: a rule may be uninformative, but its votes are never inverted.
        accuracies = (
            max(0.5, _estimate_probability(*n, _PRIOR_ACCURACY))
            for n in zip(n_correct, n_votes)
        )
        good_share = _estimate_probability(
            n_good, sum(pattern_counts.values()), _PRIOR_GOOD_SHARE
        )
        return LabelModel(good_share, tuple(accuracies))


def _estimate_probability(successes: float, trials: float, prior: float) -> float:
    estimate = (successes + prior * _PRIOR_WEIGHT) / (trials + _PRIOR_WEIGHT)
    return min(max(estimate, 1 - _MAX_CERTAINTY), _MAX_CERTAINTY)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score the quality of each document.

    Returns the id, signals, ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.
    ``base_failed`` flags texts rejected regardless of votes: those with fewer than ``MIN_WORDS``
    words, or with more than ``MAX_REPEAT_PERCENT`` percent of their words in repeated trigrams.
    Any other text is kept if its probability is at least ``min_probability``.

    Each input row produces one output row and contributes to the fit, including duplicates and rows
    with null ids. Null and empty texts have no words and fail the base check. Other columns are
    not read.
    """
    scored_df = _score_documents(
        docs, F.col(id_column), text_column, rules, min_probability
    )
    return scored_df.withColumnRenamed("carried", id_column)


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all columns unchanged."""
    scored_df = _score_documents(
        docs, F.struct("*"), text_column, rules, min_probability
    )
    return scored_df.filter("kept").select("carried.*")


def fit_label_model(votes_df: DataFrame, n_rules: int = len(RULES)) -> LabelModel:
    """Fit a label model to the ``votes`` column. Useful for inspecting rule accuracies."""
    if n_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote, not {n_rules}")
    pattern_counts = votes_df.groupBy(
        *(F.col("votes")[i] for i in range(n_rules))
    ).count()
    return LabelModel.fit(
        {tuple(votes): n for *votes, n in pattern_counts.collect()}, n_rules
    )


def _score_documents(
    docs: DataFrame,
    passthrough: Column,
    text_column: str,
    rules: Sequence[Rule],
    threshold: float,
) -> DataFrame:
    signals_df = _compute_signals(
        docs.select(
            passthrough.alias("carried"), sanitize_text(text_column).alias("text")
        )
    )
    votes_df = materialize(
        signals_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    )
    probability = fit_label_model(votes_df, len(rules)).probability(F.col("votes"))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return votes_df.withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= threshold),
        }
    )


# Letters in caseless scripts count as lowercase.
_LOWER = r"\p{Ll}\p{Lo}\p{M}"
# A regular prose word: letters, only the first of which may be uppercase, with optional punctuation.
_PLAIN_WORD = rf"""["'(¿¡«“‘]?\p{{L}}[{_LOWER}'’-]*+[")»”]?[.,;:!?]?[")»”]?"""
_SENTENCE_END = r"""[.!?。]["')»”]?[\x20\t\r]*+(?:\n|\z)"""


def _compute_signals(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with the signal columns used by rules. Words split on ASCII whitespace."""
    tokenized_df = texts_df.select(
        "*",
        F.array_remove(F.split("text", r"\s"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace("text", rf"[a-z\s{_LOWER}]+", "").alias("not_lower"),
    )
    tokenized_df = tokenized_df.withColumns(
        {
            "word_chars": F.length(F.concat_ws("", "words")),
            "phrases": _sorted_trigrams(F.col("words")),
        }
    )
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count("not_lower", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("phrases")),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.regexp_count("text", F.lit(_SENTENCE_END)),
        "n_odd_words": F.regexp_count(
            "text", F.lit(rf"(?<!\S)(?!{_PLAIN_WORD}(?!\S))\S++")
        ),
        "n_lower": F.col("word_chars") - F.length("not_lower"),
        "n_upper": F.length(F.regexp_replace("not_lower", r"\P{Lu}+", "")),
        "n_digits": F.length(F.regexp_replace("not_lower", r"\P{Nd}+", "")),
    }
    return tokenized_df.select(
        "carried", *(n.cast("long").alias(name) for name, n in signals.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, position: Column) -> Column:
        text = F.concat_ws(
            " ", word, F.get(words, position + 1), F.get(words, position + 2)
        )
        return F.struct(text.alias("text"), position.alias("position"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, build_trigram))


def _count_words_in_repeats(phrases: Column) -> Column:
    def is_repeated(phrase: Column, index: Column) -> Column:
        prev_phrase = F.get(phrases, index - 1)
        next_phrase = F.get(phrases, index + 1)
        return (phrase["text"] == prev_phrase["text"]) | (
            phrase["text"] == next_phrase["text"]
        )

    starts = F.filter(phrases, is_repeated)["position"]
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(positions))
