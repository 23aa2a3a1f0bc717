"""Candidate span generation and span-level feature extraction for PII detection.

An entity lies within one line and has at most ``MAX_TOKENS`` tokens. Every such span is a
candidate, regardless of case, unless it starts or ends with punctuation. A leading "(" is allowed.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sessionmill.llm.pii_patterns import Span
from sessionmill.llm.words import combine_hashes
from sessionmill.llm.workers import from_raw_bytes, sizes_to_offsets

MAX_TOKENS = 16
_CONTEXT_TOKENS = 3
# Caps on a span's counts of digits, lowercase words, capitalized words and periods.
_COUNT_CAPS = (24, 3, 4, 3)

# Gazetteers: honorifics, common given names, street types and months.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
GIVEN_NAMES = (
    """Ahmed Alejandro Alexander Ali Alice Amanda Amy Ana Andreas Andrew Anna Anthony
    Antonio Barbara Benjamin Bob Brian Camille Carlos Carmen Catherine Charles Charlotte Chloé
    Christopher Claire Claudia Daniel David Diego Dmitri Elena Elizabeth Emily Emma Eric Fatima
    Francisco François George Giulia Hannah Hans Helen Henry Hiroshi Isabel Ivan Jack Jacques James
    Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Karl Katharina
    Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Lukas Manuel Margaret Maria María Marie Mark
    Martin Mary Matthew Mei Michael Michelle Miguel Mohammed Monika Nancy Nathalie Nicolas Olga
    Oliver Olivia Omar Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Priya Rachel Rahul
    Rebecca Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Stephen Steven Susan Thomas
    Ursula Wei William Wolfgang Yuki""".split()
)
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place Way".split()
)
STREET_PREFIXES = "rue avenue boulevard Calle Avenida Plaza Via".split()
STREET_ENDINGS = ("straße", "strasse", "weg", "platz", "allee", "gasse")
MONTHS = """January February March April May June July August September October November
    December""".split()

_WORD_CLASSES = {
    **dict.fromkeys(TITLES, "title"),
    **dict.fromkeys(GIVEN_NAMES, "given"),
    **dict.fromkeys(map(str.upper, GIVEN_NAMES), "given upper"),
    **dict.fromkeys(map(str.lower, GIVEN_NAMES), "given lower"),
    **dict.fromkeys(STREET_WORDS + STREET_PREFIXES, "street"),
    **dict.fromkeys(MONTHS, "month"),
    "at": "at",
    "dot": "dot",
}
# A token is a run of word characters or one mark (a newline or any other non-whitespace character).
_BLANK, _MARK, _WORD = range(3)
_SHORT_HEX = re.compile(r"[0-9a-f]{1,4}|[0-9A-F]{1,4}")


def _classify_char(code_point: int) -> int:
    char = chr(code_point)
    if char.isalnum() or char == "_":
        return _WORD
    return _BLANK if char.isspace() and char != "\n" else _MARK


def _tokenize(text: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a text's tokens and their start and end offsets in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    unique_points = pc.unique(code_points).to_numpy()
    class_lookup = np.zeros(unique_points.max() + 1, np.uint8)
    class_lookup[unique_points] = list(map(_classify_char, unique_points.tolist()))
    char_classes = class_lookup.take(code_points)
    in_token = char_classes != _BLANK
    in_word = char_classes == _WORD
    is_boundary = np.concatenate([[True], ~(in_word[:-1] & in_word[1:]), [True]])
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    ends = np.flatnonzero(in_token & is_boundary[1:]) + 1

    data = np.frombuffer(text.encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    token_bytes = data[np.repeat(in_token, np.diff(byte_offsets))]
    offsets = sizes_to_offsets(byte_offsets[ends] - byte_offsets[starts])
    return from_raw_bytes(token_bytes, offsets, pa.string()), starts, ends


def _token_shape(token: str) -> str:
    if token.isdigit():
        return f"digits{min(len(token), 20)}"
    if token.isalpha():
        if token.isupper():
            return f"upper{min(len(token), 4)}"
        return "capitalised" if token[0].isupper() else "lower"
    if len(token) == 1:
        return token
    if _SHORT_HEX.fullmatch(token):
        return "hex"
    case = "upper" if token.isupper() else "other"
    return f"mixed {case} {token[:2].isalpha() and token[2:4].isdigit()} {min(len(token) // 8, 3)}"


@lru_cache(1 << 16)
def _featurize_token(token: str) -> tuple[int, ...]:
    """Return the token's word, class and coarse class hashes, followed by its count features."""
    shape = _token_shape(token)
    word_class = _WORD_CLASSES.get(
        token, "streetname" if token.endswith(STREET_ENDINGS) else shape
    )
    n_digits = 0 if token.isalpha() else sum(map(str.isdigit, token))
    names = (
        shape if n_digits else token.lower(),
        word_class,
        "number" if n_digits else shape,
    )
    counts = n_digits, shape == "lower", shape == "capitalised", token == "."
    return (*(xxhash.xxh3_64_intdigest(name.encode()) for name in names), *counts)


def _featurize_tokens(words: pa.Array) -> np.ndarray:
    """Return a matrix with one column of ``_featurize_token`` features per word.

    Lowercase or capitalized ASCII words outside the gazetteers take a fast path: for a given case,
    their features differ only in the word hash.
    """
    is_plain = pc.and_not(
        pc.match_substring_regex(words, "^[A-Za-z][a-z]+$"),
        pc.or_(
            pc.is_in(words, pa.array(list(_WORD_CLASSES))),
            pc.match_substring_regex(words, f"({'|'.join(STREET_ENDINGS)})$"),
        ),
    )
    is_lower = np.asarray(pc.ascii_is_lower(words), np.intp)
    features = np.array(
        [_featurize_token("Word"), _featurize_token("word")], np.uint64
    )[is_lower]
    plain = (
        pc.ascii_lower(words.filter(is_plain))
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    other_words = words.filter(pc.invert(is_plain)).to_pylist()
    is_plain = np.asarray(is_plain)
    features[is_plain, 0] = np.fromiter(map(xxhash.xxh3_64_intdigest, plain), np.uint64)
    features[~is_plain] = np.array(
        [_featurize_token(word) for word in other_words], np.uint64
    )
    return np.ascontiguousarray(features.T)


class Segments(NamedTuple):
    """Candidate spans as half-open token ranges ``[first, stop)``, with their feature hashes."""

    first: np.ndarray
    stop: np.ndarray
    features: np.ndarray


class Tokens:
    """A tokenized batch of texts, with padding around each line.

    Tokens in a text's ``excluded`` spans provide context but cannot be part of an entity.
    """

    def __init__(self, texts: Sequence[str], excluded: Sequence[Sequence[Span]]):
        # Tokenize all texts as one string, using newlines as padding tokens.
        tokens, start, end = _tokenize("\n".join(["", *texts, ""]))
        encoded = tokens.dictionary_encode()
        words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = encoded.indices.to_numpy().astype(np.intp)
        pad_code = words.index("\n")
        padded = np.repeat(
            np.arange(len(codes)), np.where(codes == pad_code, _CONTEXT_TOKENS, 1)
        )
        codes, start, end = codes[padded], start[padded], end[padded]
        is_token = codes != pad_code
        text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        row = np.searchsorted(text_starts, start, side="right") - 1
        self.row = np.where(is_token, row, -1)
        self.start, self.end = (
            (offset - text_starts[row]) * is_token for offset in (start, end)
        )
        self.lines = (np.flatnonzero(np.diff(is_token)) + 1).reshape(-1, 2)
        features = _featurize_tokens(encoded.dictionary)
        self.word, self.fine, self.coarse = features[:3].take(codes, axis=1)
        self.running_tallies = features[3:].take(codes, axis=1).cumsum(axis=1)
        self.is_glued = (self.start == np.roll(self.end, 1)) & (self.start > 0)
        self.form = combine_hashes(combine_hashes(*features[1:])[codes], self.is_glued)
        ranges = [
            (r << 32 | s.start, r << 32 | s.end)
            for r, spans in enumerate(excluded)
            for s in spans
        ]
        self.is_free = is_token & ~self._overlapping(ranges)
        self.may_close = np.array([len(word) > 1 or word.isalnum() for word in words])[
            codes
        ]
        self.may_open = (
            self.may_close | np.array([word == "(" for word in words])[codes]
        )

    def __len__(self) -> int:
        return len(self.row)

    def _overlapping(self, ranges: list[tuple[int, int]]) -> np.ndarray:
        """Return a mask of tokens that overlap any range. Bounds are ``row << 32 | offset``."""
        starts, ends = np.sort(np.array(ranges, np.int64).reshape(-1, 2), axis=0).T
        n_started = np.searchsorted(starts, self.row << 32 | self.end)
        return n_started > np.searchsorted(
            ends, self.row << 32 | self.start, side="right"
        )

    def candidates(self, start: int, stop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the first token, last token and signature of ``segments`` candidates, by length.

        Candidates with the same signature have the same ``inner_features``.
        """
        first = start + np.flatnonzero(self.may_open[start:stop])
        signature = np.zeros(len(first), np.uint64)
        for offset in range(MAX_TOKENS):
            can_extend = self.is_free[first + offset]
            first = first[can_extend]
            last = first + offset
            signature = combine_hashes(signature[can_extend], self.form[last])
            can_end = self.may_close[last]
            yield first[can_end], last[can_end], signature[can_end]

    def segments(self, start: int, stop: int) -> Segments:
        """Return all candidates whose first token is in ``[start, stop)``."""
        first, last, _ = map(np.concatenate, zip(*self.candidates(start, stop)))
        return Segments(first, last + 1, self.features(first, last))

    def features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return each span's inner, left and right features, plus a pattern-context cross."""
        inner = self.inner_features(first, last)
        crossed = _hash_features(
            3, [(self.fine[first - 2], self.fine[first - 1], inner[:, 0])]
        )
        return np.hstack(
            [inner, self.left_features(first), self.right_features(last), crossed]
        )

    def inner_features(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return features of the tokens inside each span, with the coarse pattern first."""
        pattern, coarse_pattern, class_bits = np.zeros((3, len(first)), np.uint64)
        for offset in range((last - first).max(initial=-1) + 1):
            active = np.flatnonzero(first + offset <= last)
            idx = first[active] + offset
            no_space = self.is_glued[idx] & (offset > 0)
            pattern[active] = combine_hashes(pattern[active], no_space, self.fine[idx])
            coarse_pattern[active] = combine_hashes(
                coarse_pattern[active], no_space, self.coarse[idx]
            )
            class_bits[active] |= np.uint64(1) << self.fine[idx] % np.uint64(64)
        counts = self.running_tallies[:, last] - self.running_tallies[:, first - 1]
        features = [
            (coarse_pattern,),
            (pattern,),
            (np.zeros(len(first)),),
            (last - first,),
            (class_bits,),
            *((np.minimum(count, cap),) for count, cap in zip(counts, _COUNT_CAPS)),
            (self.fine[first], self.fine[last]),
            (self.fine[first], self.fine[np.minimum(first + 1, last)], last > first),
        ]
        return _hash_features(0, features)

    def left_features(self, first: np.ndarray) -> np.ndarray:
        """Return features of each span's first token and left context."""
        boundary = (self.fine[first - 1], self.is_glued[first], self.coarse[first])
        features = [
            boundary,
            (self.coarse[first - 2], self.is_glued[first - 1], *boundary),
            (self.word[first - 1],),
            (self.word[first - 2], self.word[first - 1]),
            (self.word[first - 3], self.word[first - 2], self.word[first - 1]),
        ]
        return _hash_features(1, features)

    def right_features(self, last: np.ndarray) -> np.ndarray:
        """Return features of each span's last token and right context."""
        boundary = (self.fine[last + 1], self.is_glued[last + 1], self.coarse[last])
        return _hash_features(
            2, [boundary, (self.coarse[last + 2], self.is_glued[last + 2], *boundary)]
        )


def _hash_features(group: int, features: list[tuple]) -> np.ndarray:
    return np.array(
        [combine_hashes(*parts, idx, group) for idx, parts in enumerate(features)]
    ).T
