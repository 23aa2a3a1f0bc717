"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

No piece crosses the start of a word, so a text's token ids are the concatenated ids of its chunks
and each distinct chunk only needs to be tokenized once. The table has two parts. Frequent chunks
would be hot join keys, so they are broadcast, up to a size limit. All other chunks are
repartitioned by value, tokenized, and joined back to their texts in position order.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import sanitize_text
from sessionmill.llm.piece_model import PieceModel
from sessionmill.llm.workers import (
    from_raw_bytes,
    sizes_to_offsets,
    to_raw_bytes,
    ship_package,
    slice_by_size,
)

# Large enough for frequent chunks to repeat, and to amortize hashing the broadcast table.
_SLICE_BYTES = 8 << 20
# Upper bound on a table entry's size: its text, up to one two-byte id per byte, and two offsets.
_ENTRY_BYTES = "3 * octet_length(chunk) + 8"
# Each byte of malformed UTF-8 decodes to a separate replacement character.
_REPLACE_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each row's id and token ``ids``, matching SentencePiece with sampling disabled.

    No BOS or EOS ids are added. ``broadcast_bytes`` limits the size of the broadcast lookup table
    and does not affect the result.

    Returns one row per input row, even for null or duplicate row ids. Null and empty texts produce
    no token ids. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(PieceModel.load(model_path))
    text = sanitize_text(text_column)
    # The hash distinguishes texts with the same id. Duplicate rows share their rare chunks.
    join_key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash"))
    texts = docs.select(join_key.alias("key"), text.alias("text"))
    frequent = spark.sparkContext.broadcast(
        _build_frequent_chunk_table(texts, model, broadcast_bytes)
    )

    @F.arrow_udf("struct<slots: binary, rare: array<string>>")
    def look_up_chunks(batch: pa.Array) -> pa.Array:
        look_up = partial(_look_up_chunks, frequent=frequent.value, model=model.value)
        slices = slice_by_size(batch, _SLICE_BYTES)
        return pa.concat_arrays([look_up(batch[rows]) for rows in slices])

    @F.arrow_udf("array<int>")
    def assemble_ids(slots: pa.Array, rare_ids: pa.Array) -> pa.Array:
        assemble = partial(
            _assemble_token_ids, frequent=frequent.value, model=model.value
        )
        slices = slice_by_size(slots, 1 << 20)
        return pa.concat_arrays(
            [assemble(slots[rows], rare_ids[rows]) for rows in slices]
        )

    lookup_results = texts.select("key", look_up_chunks("text").alias("found"))
    rare = lookup_results.select(
        "key", F.posexplode_outer("found.rare").alias("position", "chunk")
    )
    rare = (
        rare.dropna(subset="chunk").repartition("chunk").sortWithinPartitions("chunk")
    )
    rare_ids = (
        _with_token_ids(rare, model)
        .repartition("key")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
    )
    return (
        lookup_results.select("key", "found.slots")
        .join(rare_ids, "key", "left")
        .select(
            F.col("key.id").alias(id_column),
            assemble_ids("slots", "rare_ids").alias("ids"),
        )
    )


def decode_ids(
    encoded: DataFrame, model_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's SentencePiece ids into a ``text`` column, replacing any existing one.

    Null and empty lists decode to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    ship_package(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(_decode_id_lists(ids, model.value), pa.string())

    return encoded.withColumn("text", decode(ids_column))


def _build_frequent_chunk_table(
    texts: DataFrame, model: Broadcast, max_bytes: int
) -> pa.Table:
    """Return the top chunks and their token ids that fit in ``max_bytes``, most frequent first."""
    counts = (
        texts.select("text")
        .mapInArrow(
            lambda batches: _count_repeated_chunks(batches, model.value),
            "chunk string, n long",
        )
        .groupBy("chunk")
        .agg(F.floor(4 * F.log2(F.sum("n"))).cast("short").alias("level"))
        .persist()
    )
    try:
        level_sizes = counts.groupBy("level").agg(F.sum(F.expr(_ENTRY_BYTES))).collect()
        levels, total_bytes = [], 0
        for level, size in sorted(level_sizes, reverse=True):
            if (total_bytes := total_bytes + size) <= max_bytes:
                levels.append(level)
        table = _with_token_ids(
            counts.filter(F.col("level").isin(levels)), model
        ).toArrow()
    finally:
        counts.unpersist()
    schema = pa.schema({"chunk": pa.string(), "ids": pa.binary()})
    return table.sort_by([("level", "descending")]).select(schema.names).cast(schema)


def _count_repeated_chunks(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Count chunks per slice, dropping singletons: frequent chunks repeat within a few MB."""
    for batch in batches:
        for rows in slice_by_size(batch["text"], _SLICE_BYTES):
            chunks, counts = (
                model.split(batch["text"][rows]).flatten().value_counts().flatten()
            )
            yield pa.record_batch({"chunk": chunks, "n": counts}).filter(
                pc.greater(counts, 1)
            )


def _with_token_ids(chunks: DataFrame, model: Broadcast) -> DataFrame:
    """Add token ``ids`` as packed integers, tokenizing each distinct chunk once per batch."""

    @F.arrow_udf("binary")
    def tokenize(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        ids = pa.array(
            map(model.value.segment, encoded.dictionary.to_pylist()),
            pa.list_(pa.int32()),
        )
        packed = ids.flatten().to_numpy().astype(_token_id_dtype(model.value))
        offsets = ids.offsets.to_numpy() * packed.itemsize
        return from_raw_bytes(packed, offsets, pa.binary()).take(encoded.indices)

    return chunks.withColumn("ids", tokenize("chunk"))


def _token_id_dtype(model: PieceModel) -> np.dtype:
    return np.min_scalar_type(len(model.surfaces))


def _look_up_chunks(
    texts: pa.Array, frequent: pa.Table, model: PieceModel
) -> pa.StructArray:
    """Return each text's slots (1-based indices into ``frequent``, 0 if rare) and rare chunks."""
    chunks = model.split(texts)
    row_offsets = chunks.offsets.to_numpy()
    slots = (
        pc.index_in(chunks.flatten(), frequent["chunk"]).fill_null(-1).to_numpy() + 1
    )
    is_rare = slots == 0
    rare_offsets = sizes_to_offsets(is_rare)[row_offsets].astype(np.int32)
    rare = pa.ListArray.from_arrays(rare_offsets, chunks.flatten().filter(is_rare))
    return pa.StructArray.from_arrays(
        [_pack_slots(slots, row_offsets), rare], ["slots", "rare"]
    )


def _assemble_token_ids(
    packed: pa.Array, rare_ids: pa.Array, frequent: pa.Table, model: PieceModel
) -> pa.ListArray:
    slots, row_offsets = _unpack_slots(packed)
    rare_ids = rare_ids.flatten().cast(pa.binary())
    slots[slots == 0] = np.arange(len(rare_ids)) + len(frequent) + 1
    table = pa.concat_arrays([*frequent["ids"].chunks, rare_ids])
    data, offsets = to_raw_bytes(table.take(slots - 1))
    ids = data.view(_token_id_dtype(model))
    return pa.ListArray.from_arrays(
        offsets[row_offsets] // ids.itemsize, ids.astype(np.int32)
    )


def _pack_slots(slots: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode slots as varints to keep the shuffle size under two bytes per word."""
    sizes = 1 + np.searchsorted(1 << np.arange(7, 32, 7), slots, side="right")
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    for byte_idx in range(sizes.max(initial=0)):
        active = np.flatnonzero(sizes > byte_idx)
        data[offsets[active] + byte_idx] = (slots[active] >> 7 * byte_idx) & 127 | 128
    data[offsets[1:] - 1] &= 127
    return from_raw_bytes(data, offsets[row_offsets], pa.binary())


def _unpack_slots(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_starts = to_raw_bytes(packed)
    offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    sizes = np.diff(offsets)
    slots = np.zeros(len(sizes), np.int64)
    for byte_idx in range(sizes.max(initial=0)):
        active = np.flatnonzero(sizes > byte_idx)
        slots[active] |= (data[offsets[active] + byte_idx] & 127).astype(
            np.int64
        ) << 7 * byte_idx
    return slots, np.searchsorted(offsets, text_starts)


def _decode_id_lists(id_lists: pa.ListArray, model: PieceModel) -> Iterator[str]:
    surfaces = pa.array(model.surfaces, pa.binary())
    is_nonempty = pc.binary_length(surfaces).to_numpy() > 0
    word_start_ids = {
        token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
    }
    for row in id_lists:
        ids = (
            row.values.fill_null(-1).to_numpy()
            if row.is_valid
            else np.empty(0, np.int32)
        )
        ids = ids[(ids >= 0) & (ids < len(surfaces))]
        content = to_raw_bytes(surfaces.take(ids))[0].tobytes()
        # Strip the leading whitespace marker (dummy prefix) added by the encoder.
        if content and ids[is_nonempty[ids].argmax()] in word_start_ids:
            content = content[1:]
        try:
            yield content.decode()
        except UnicodeDecodeError:
            yield content.decode(errors="surrogateescape").translate(
                _REPLACE_ESCAPED_BYTES
            )
