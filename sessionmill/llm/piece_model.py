"""SentencePiece byte-pair encoding (BPE) vocabulary and merge algorithm."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from sessionmill.llm.workers import from_raw_bytes, to_raw_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_WHITESPACE_MARKER = "▁"
_CHUNK_CACHE_SIZE = 1 << 18
# Irregular whitespace, compatibility characters and rare letters expose unsupported model types.
_PROBE_TEXT = (
    "  Unfathomably   ﬁne ＡＢＣ café\t№ 1234,\r\n\U000e0041 antidisestablishment "
)


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A SentencePiece BPE vocabulary, with the whitespace marker stored as a plain space."""

    ids: dict[str, int]
    ranks: dict[str, int]
    alphabet: frozenset[str]
    byte_ids: list[int]
    # Decoded UTF-8 bytes, indexed by token id.
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

        It must be a BPE model with byte fallback, no text normalization, and no pieces that cross
        the start of a word. Other models raise ``ValueError``.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, byte_ids, surfaces = {}, {}, []
        for token_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(token_id).replace(_WHITESPACE_MARKER, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = token_id
        scores = {
            piece: processor.get_score(ids[piece]) for piece in ids if len(piece) > 1
        }
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        model = cls(
            ids,
            {piece: rank_by_score[score] for piece, score in scores.items()},
            frozenset(piece for piece in ids if len(piece) == 1),
            [token_id for _, token_id in sorted(byte_ids.items())],
            surfaces,
        )
        if not model._reproduces(processor):
            raise ValueError(
                f"{path} is not a word-bounded byte-pair model with byte fallback"
            )
        return model

    def _reproduces(self, processor: sentencepiece.SentencePieceProcessor) -> bool:
        if len(self.byte_ids) != 256 or not self.alphabet.issuperset(
            "".join(self.ranks)
        ):
            return False
        if any(" " in piece.lstrip(" ") for piece in self.ranks):
            return False
        chunks = self.split(pa.array([_PROBE_TEXT])).flatten().to_pylist()
        return [
            id_ for chunk in chunks for id_ in self.segment(chunk)
        ] == processor.encode(_PROBE_TEXT)

    @cached_property
    def _is_boundary(self) -> np.ndarray:
        """Byte-pair lookup: true if the second byte starts a character and no piece has the pair."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for piece in self.ranks:
            for pair in pairwise(piece.encode()):
                table[pair] = False
        return table.ravel()

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize texts into chunks no piece can cross: space-prefixed words and punctuation.

        Non-empty texts are first prefixed with the whitespace marker that the model expects.
        """
        texts = pc.replace_substring(texts.cast(pa.string()), _WHITESPACE_MARKER, " ")
        prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
        data, text_starts = to_raw_bytes(
            pc.binary_join_element_wise(prefixes, texts, "")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_boundary[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        row_offsets = np.searchsorted(boundaries, text_starts).astype(np.int32)
        return pa.ListArray.from_arrays(
            row_offsets, from_raw_bytes(data, boundaries, pa.string())
        )

    def merge(self, chunk: str) -> tuple[int, list[int]]:
        """Apply BPE merges, lowest rank and then leftmost first, until no pair forms a piece.

        Symbols start as characters and form a doubly linked list indexed by start position.
        Returns the number of merges and the list's next pointers.
        """
        get_rank = self.ranks.get
        size = len(chunk)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, left, left + 2)
            for left in range(size - 1)
            if (rank := get_rank(chunk[left : left + 2])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            _, left, end = heappop(heap)
            right = next_pos[left]
            if next_pos[right] != end:
                continue
            # Point the merged right symbol at the chunk's end to invalidate its heap entries.
            next_pos[left], next_pos[right], prev_pos[end] = end, size, left
            n_merges += 1
            if left and (rank := get_rank(chunk[prev_pos[left] : end])) is not None:
                heappush(heap, (rank, prev_pos[left], end))
            if (
                end < size
                and (rank := get_rank(chunk[left : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, left, next_pos[end]))
        return n_merges, next_pos

    def count(self, chunk: str) -> int:
        """Count a chunk's tokens as the number of initial symbols minus the number of merges.

        An out-of-vocabulary character counts as one symbol per byte and is never merged.
        """
        n_symbols = len(chunk)
        if not self.alphabet.issuperset(chunk):
            n_symbols = sum(
                1 if char in self.alphabet else len(char.encode()) for char in chunk
            )
        return n_symbols - self.merge(chunk)[0]

    @cached_property
    def remembered_count(self):
        """``count`` wrapped in a bounded LRU cache, since most words repeat."""
        return lru_cache(_CHUNK_CACHE_SIZE)(self.count)

    def segment(self, chunk: str) -> list[int]:
        """Tokenize a chunk and return its token ids."""
        _, next_pos = self.merge(chunk)
        token_ids, start = [], 0
        while start < len(chunk):
            piece = chunk[start : next_pos[start]]
            if piece in self.ids:
                token_ids.append(self.ids[piece])
            else:
                token_ids.extend(self.byte_ids[byte] for byte in piece.encode())
            start = next_pos[start]
        return token_ids
