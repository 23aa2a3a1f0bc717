"""Token counting with byte-pair encoding (BPE) merges, without token id lookups."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import sanitize_text
from sessionmill.llm.piece_model import PieceModel
from sessionmill.llm.workers import sizes_to_offsets, ship_package, slice_by_size


def count_tokens(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (excluding BOS and EOS tokens) columns.

    The token count is the number of initial symbols minus the merges made by ``PieceModel.merge``,
    which uses a heap to stay O(n log n) even for text without spaces. No shuffle is required.

    Each input row produces one output row, including duplicates. Null and empty texts have counts
    of 0, and strings such as ``<s>`` are treated as plain text. Existing ``n_bytes`` and
    ``n_tokens`` columns are overwritten; all other columns pass through.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        PieceModel.load(model_path)
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            _count_batch_tokens(texts[batch], broadcast_model.value)
            for batch in slice_by_size(texts)
        ]
        return pa.array(np.concatenate(counts))

    text = sanitize_text(text_column)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens(text)}
    )


def _count_batch_tokens(texts: pa.Array, model: PieceModel) -> np.ndarray:
    chunks = model.split(texts)
    encoded = chunks.flatten().dictionary_encode()
    unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
    counts = np.fromiter(
        map(model.remembered_count, unique_chunks), np.int64, len(unique_chunks)
    )
    return np.diff(
        sizes_to_offsets(counts[encoded.indices.to_numpy()])[chunks.offsets.to_numpy()]
    )
