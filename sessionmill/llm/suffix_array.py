"""Suffix and LCP arrays for finding token sequences repeated across pages."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` tokens of each suffix.

    Uses prefix doubling: each iteration sorts pairs of ranks from the previous iteration.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        if prefix_length >= min(depth, len(tokens)):
            return order
        sorted_keys = keys[order]
        ranks = np.empty(len(tokens), np.int64)
        ranks[order] = np.cumsum(
            np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
        )
        keys = ranks * (len(tokens) + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        prefix_length *= 2


def build_lcp_array(
    tokens: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, up to ``depth``."""
    lcp = np.zeros(len(suffix_array), np.int32)
    active_idx = np.arange(1, len(suffix_array))
    for offset in range(depth):
        current = suffix_array[active_idx] + offset
        previous = suffix_array[active_idx - 1] + offset
        is_match = tokens.take(current, mode="clip") == tokens.take(
            previous, mode="clip"
        )
        active_idx = active_idx[
            is_match & (np.maximum(current, previous) < len(tokens))
        ]
        lcp[active_idx] += 1
    return lcp


def find_cross_page_repeats(
    tokens: np.ndarray, offsets: np.ndarray, length: int, min_pages: int
) -> np.ndarray:
    """Return one start position per n-gram of ``length`` tokens on at least ``min_pages`` pages.

    ``offsets`` marks the page boundaries. A longer repeat is the union of such n-grams.
    """
    suffix_array = build_suffix_array(tokens, length)
    ngram_ids = np.cumsum(build_lcp_array(tokens, suffix_array, length) < length)
    is_frequent = np.bincount(ngram_ids)[ngram_ids] >= min_pages
    starts = suffix_array[is_frequent]
    ngram_ids = ngram_ids[is_frequent]
    pages = np.searchsorted(offsets, starts, side="right")
    within_page = starts + length <= offsets[pages]
    starts = starts[within_page]
    ngram_ids = ngram_ids[within_page]
    pages = pages[within_page]
    _, unique_idx = np.unique(ngram_ids * len(offsets) + pages, return_index=True)
    _, first_idx, n_pages = np.unique(
        ngram_ids[unique_idx], return_index=True, return_counts=True
    )
    return starts[unique_idx[first_idx[n_pages >= min_pages]]]
