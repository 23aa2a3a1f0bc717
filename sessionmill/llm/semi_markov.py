"""A semi-Markov conditional random field over segments of text (Sarawagi and Cohen, 2004).

Each line is labeled as a sequence of segments: single non-entity tokens, which score 0, and entities
of bounded length. An entity's score is the sum of its span-level feature weights for its kind, plus
a transition weight if it immediately follows another entity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sessionmill.llm.pii_features import MAX_TOKENS, Segments, Tokens
from sessionmill.llm.pii_patterns import Span, find_pattern_spans

_IMPOSSIBLE_SCORE = -1e30
_TOKENS_PER_PASS = 1 << 17
_INDEX_BITS = 20
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 0.5


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


@dataclass(frozen=True, eq=False)
class SpanModel:
    """Feature weights per entity kind and transition weights between kinds.

    The last row of ``weights`` is used for unknown features.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], n_epochs: int = 2) -> SpanModel:
        """Maximize the conditional likelihood of the labeled spans using AdaGrad.

        Spans that are not candidate segments, such as pattern matches, are ignored.
        """
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )
        if not kinds:
            raise ValueError("The examples hold no spans")
        sorted_examples = sorted(examples, key=lambda example: len(example.text))
        lattices = [
            _Lattice.of(batch, kinds)
            for batch in batched(sorted_examples, _EXAMPLES_PER_STEP)
        ]
        features = np.unique(
            np.concatenate([lattice.used_features for lattice in lattices])
        )
        weights = np.zeros((len(features) + 1, len(kinds)))
        model = cls(kinds, features, weights, np.zeros((len(kinds), len(kinds))))
        weight_accum = np.ones_like(weights)
        transition_accum = np.ones_like(model.transitions)
        rng = np.random.RandomState(0)
        for _ in range(n_epochs):
            for i in rng.permutation(len(lattices)):
                rows = np.searchsorted(features, lattices[i].used_features)
                weight_grad, transition_grad = lattices[i].gradients(
                    weights[rows], model.transitions
                )
                weight_accum[rows] += weight_grad**2
                transition_accum += transition_grad**2
                weights[rows] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[rows])
                )
                model.transitions[:] += (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
                )
        return model._without_idle_features()

    def _without_idle_features(self) -> SpanModel:
        is_active = np.abs(self.weights[:-1]).max(axis=1) > 1e-3
        weights = self.weights[np.append(is_active, True)].astype(np.float32)
        return SpanModel(
            self.kinds, self.features[is_active], weights, self.transitions
        )

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """The feature hashes with a trailing sentinel, and the start offset of each hash prefix."""
        prefixes = np.arange(1 << _INDEX_BITS, dtype=np.uint64) << np.uint64(
            64 - _INDEX_BITS
        )
        keys = np.append(self.features, ~np.uint64(0))
        return keys, np.searchsorted(self.features, prefixes).astype(np.int32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        total = np.zeros((len(features), len(self.kinds)))
        keys, prefix_offsets = self._index
        for hashes in features.T:
            indices = prefix_offsets.take(
                (hashes >> np.uint64(64 - _INDEX_BITS)).view(np.int64)
            )
            unresolved = np.flatnonzero(keys.take(indices) < hashes)
            indices[unresolved] = np.searchsorted(self.features, hashes[unresolved])
            total += self.weights.take(
                np.where(keys.take(indices) == hashes, indices, -1), axis=0
            )
        return total

    def find(
        self, texts: Sequence[str], excluded: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return the entities in each text's most likely segmentation, skipping ``excluded`` spans."""
        tokens = Tokens(texts, excluded)
        candidates = []
        for start in range(0, len(tokens), _TOKENS_PER_PASS):
            candidates += self._viable(tokens, start, start + _TOKENS_PER_PASS)
        entities = [[] for _ in texts]
        for first, stop, kind in viterbi_decode(candidates, self.transitions):
            span = Span(
                self.kinds[kind], int(tokens.start[first]), int(tokens.end[stop - 1])
            )
            entities[tokens.row[first]].append(span)
        return entities

    def _viable(self, tokens: Tokens, start: int, stop: int) -> Iterator[tuple]:
        """Return the scored segments starting in ``[start, stop)`` that may be on an optimal path.

        Each token's boundary features and each distinct form are scored once. Adding the maximum
        weight for the one remaining feature gives an upper bound on a segment's score, so pruning
        never drops a viable segment.
        """
        # A segment that scores below 0 even with the best transitions cannot be on an optimal path.
        max_transition_score = self.transitions.max(
            axis=0, initial=0
        ) + self.transitions.max(axis=1, initial=0)
        max_gain = max_transition_score + self.weights.max(axis=0)
        is_free = tokens.is_free[start : stop + MAX_TOKENS]
        free_idx = np.flatnonzero(is_free)
        left, right = np.zeros((2, len(is_free), len(self.kinds)))
        left[free_idx] = self.scores(tokens.left_features(start + free_idx))
        right[free_idx] = self.scores(tokens.right_features(start + free_idx))
        max_left = _row_maxima(left)
        max_right = _row_maxima(right)
        candidates = []
        for first, last, forms in tokens.candidates(start, stop):
            codes = pa.array(forms).dictionary_encode().indices.to_numpy()
            unique_idx = np.empty(codes.max(initial=-1) + 1, np.int64)
            unique_idx[codes] = np.arange(len(codes))
            inner = (
                self.scores(tokens.inner_features(first[unique_idx], last[unique_idx]))
                + max_gain
            )
            bounds = (
                max_left[first - start]
                + _row_maxima(inner)[codes]
                + max_right[last - start]
            )
            viable_idx = np.flatnonzero(bounds > 0)
            first = first[viable_idx]
            last = last[viable_idx]
            codes = codes[viable_idx]
            bounds = _row_maxima(
                left[first - start] + inner[codes] + right[last - start]
            )
            candidates.append((first[bounds > 0], last[bounds > 0]))
        first, last = map(np.concatenate, zip(*candidates))
        scores = self.scores(tokens.features(first, last))
        rows, kinds = np.nonzero(scores + max_transition_score > 0)
        columns = first[rows], last[rows] + 1, kinds, scores[rows, kinds]
        return zip(*(column.tolist() for column in columns))


def _row_maxima(scores: np.ndarray) -> np.ndarray:
    """Compute row maxima column by column, several times faster than ``max`` on short rows."""
    return reduce(np.maximum, scores.T)


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the highest-scoring sequence of non-overlapping ``(first, stop, kind)`` segments.

    Ties go to the path that leaves a token outside any entity, or else to the path found first.
    """
    decoded, run, max_stop = [], [], -1
    for segment in sorted(segments):
        if segment[0] > max_stop:
            decoded += _viterbi_decode_run(run, transitions)
            run = []
        run.append(segment)
        max_stop = max(max_stop, segment[1])
    return decoded + _viterbi_decode_run(run, transitions)


def _viterbi_decode_run(
    run: list[tuple], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Decode a run of overlapping or adjacent segments. A path is (score, segment, backpointer)."""
    outside_path = (0.0, None, None)
    paths_by_stop = {}
    for first, stop, kind, score in run:
        for prev_stop in sorted(
            position for position in paths_by_stop if position < first
        ):
            outside_path = max(
                outside_path, *paths_by_stop.pop(prev_stop).values(), key=_path_score
            )
        predecessors = [(outside_path[0], outside_path)] + [
            (path[0] + transitions[prev_kind, kind], path)
            for prev_kind, path in paths_by_stop.get(first, {}).items()
        ]
        prefix_score, backpointer = max(predecessors, key=_path_score)
        best_by_kind = paths_by_stop.setdefault(stop, {})
        if kind not in best_by_kind or prefix_score + score > best_by_kind[kind][0]:
            best_by_kind[kind] = (
                prefix_score + score,
                (first, stop, kind),
                backpointer,
            )
    path = max(
        [
            outside_path,
            *(p for paths in paths_by_stop.values() for p in paths.values()),
        ],
        key=_path_score,
    )
    decoded = []
    while path[1]:
        decoded.append(path[1])
        path = path[2]
    return decoded[::-1]


def _path_score(path: tuple) -> float:
    return path[0]


def _label_segments(
    examples: Sequence[Example],
    kinds: tuple[str, ...],
    tokens: Tokens,
    segments: Segments,
) -> np.ndarray:
    """Return each segment's gold label, or -1 if it has none. If spans overlap, use the first."""
    gold_labels = {}
    for row, example in enumerate(examples):
        prev_end = 0
        for kind, start, end in sorted(example.spans, key=lambda span: span.start):
            if start >= prev_end:
                gold_labels[row, start, end], prev_end = kinds.index(kind), end
    key_columns = (
        tokens.row[segments.first],
        tokens.start[segments.first],
        tokens.end[segments.stop - 1],
    )
    keys = zip(*(column.tolist() for column in key_columns))
    return np.array([gold_labels.get(key, -1) for key in keys], np.int16)


class _Lattice:
    """The candidate segments for a mini-batch of training lines, aligned by token position."""

    def __init__(
        self, lines: Sequence[tuple[int, int]], segments: Segments, labels: np.ndarray
    ):
        starts, stops = np.array(lines, np.int64).reshape(-1, 2).T
        order = np.argsort(segments.first, kind="stable")
        self.shape = len(lines), int((stops - starts).max(initial=0))
        self.line = np.searchsorted(stops, segments.first[order], side="right").astype(
            np.int32
        )
        self.first = (segments.first[order] - starts[self.line]).astype(np.int32)
        self.stop = (segments.stop[order] - starts[self.line]).astype(np.int32)
        self.labels = labels[order]
        self.used_features, codes = np.unique(
            segments.features[order], return_inverse=True
        )
        code_type = np.min_scalar_type(len(self.used_features))
        self.features = codes.reshape(segments.features.shape).astype(code_type)

    @classmethod
    def of(cls, examples: Sequence[Example], kinds: tuple[str, ...]) -> _Lattice:
        texts = [example.text for example in examples]
        tokens = Tokens(texts, [find_pattern_spans(text) for text in texts])
        segments = tokens.segments(0, len(tokens))
        return cls(
            tokens.lines, segments, _label_segments(examples, kinds, tokens, segments)
        )

    def gradients(self, weights: np.ndarray, transitions: np.ndarray):
        """Return observed minus expected counts for the used features by kind and for transitions."""
        scores = sum(weights[column] for column in self.features.T)
        segment_grad, transition_grad = (
            -counts for counts in self.marginals(scores, transitions)
        )
        gold_idx = np.flatnonzero(self.labels >= 0)
        segment_grad[gold_idx, self.labels[gold_idx]] += 1
        prev, curr = gold_idx[:-1], gold_idx[1:]
        adjacent = (self.line[prev] == self.line[curr]) & (
            self.stop[prev] == self.first[curr]
        )
        np.add.at(
            transition_grad,
            (self.labels[prev[adjacent]], self.labels[curr[adjacent]]),
            1,
        )
        weight_grad = np.zeros((len(self.used_features), weights.shape[1]))
        rows, kinds = np.nonzero(np.abs(segment_grad) > 1e-6)
        np.add.at(
            weight_grad,
            (self.features[rows], kinds[:, None]),
            segment_grad[rows, kinds, None],
        )
        return weight_grad, transition_grad

    def marginals(self, scores: np.ndarray, transitions: np.ndarray):
        """Compute segment marginals by kind and expected transition counts with forward-backward."""
        n_lines, n_tokens = self.shape
        # Label 0 represents a token outside any entity.
        padded_transitions = np.pad(transitions, (1, 0))
        dense = np.full(
            (n_tokens, MAX_TOKENS, n_lines, len(padded_transitions)), _IMPOSSIBLE_SCORE
        )
        dense[:, 0, :, 0] = 0
        dense[self.first, self.stop - self.first - 1, self.line, 1:] = scores
        # Forward (alpha) and backward (beta) log sums at each token boundary, indexed by the label
        # of the segment that ends or starts there.
        alpha_end, alpha_start, beta_end, beta_start = np.zeros(
            (4, n_tokens + 1, n_lines, len(padded_transitions))
        )
        alpha_end[0, :, 1:] = _IMPOSSIBLE_SCORE
        for t in range(n_tokens):
            alpha_start[t] = _logsumexp(
                alpha_end[t].T[:, :, None] + padded_transitions[:, None]
            )
            offsets = np.arange(min(MAX_TOKENS, t + 1))
            alpha_end[t + 1] = _logsumexp(
                alpha_start[t - offsets] + dense[t - offsets, offsets]
            )
        for t in reversed(range(n_tokens)):
            next_betas = beta_end[t + 1 : t + 1 + MAX_TOKENS]
            beta_start[t] = _logsumexp(dense[t, : len(next_betas)] + next_betas)
            beta_end[t] = _logsumexp(
                beta_start[t].T[:, :, None] + padded_transitions.T[:, None]
            )
        log_z = beta_end[0, :, :1]
        context_scores = (
            alpha_start[self.first, self.line, 1:] + beta_end[self.stop, self.line, 1:]
        )
        pair_log_probs = (
            (alpha_end[:-1] - log_z)[:, :, 1:, None]
            + transitions
            + beta_start[:-1, :, None, 1:]
        )
        return np.exp(context_scores + scores - log_z[self.line]), np.exp(
            pair_log_probs
        ).sum(axis=(0, 1))


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -50)).sum(axis=0))
