"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text.

    Texts are split on whitespace. An empty or whitespace-only text counts as one empty word.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], words.offsets.to_numpy()


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on the argument order."""
    combined = first.astype(np.uint64)
    for other in others:
        combined ^= combined >> np.uint64(29)
        combined *= _ODD_MULTIPLIER
        combined += np.asarray(other, np.uint64)
    return combined


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` elements."""
    n_windows = max(0, len(hashes) - window_size + 1)
    return combine_hashes(
        *(hashes[offset : offset + n_windows] for offset in range(window_size))
    )
