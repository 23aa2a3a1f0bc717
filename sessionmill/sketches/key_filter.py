"""A Bloom filter of event keys that is stored and probed as a table.

It is a split-block filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): a key sets one bit in each word of a single block. Building it is an aggregation by
block and probing it is a join on the block, so no single node has to hold the whole filter.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.keys import key_hash
from sessionmill.operators.dealing import EventPartitioner

# 12 bits per key gives a false positive rate of about 0.4 percent.
BITS_PER_KEY = 12

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_WORD_BITS = 64
_BITS_PER_POSITION = 6


def build_bloom_filter(
    events: DataFrame, bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build the filter's blocks. Each row includes ``n_blocks``, so probing needs no other metadata."""
    n_blocks = max(
        1, math.ceil(events.count() * bits_per_key / (len(_WORD_COLUMNS) * _WORD_BITS))
    )
    return (
        _with_hashes(events, n_blocks)
        .groupBy("block")
        .agg(
            *(F.bit_or(mask).alias(word) for word, mask in _build_word_masks().items())
        )
        .withColumn("n_blocks", F.lit(n_blocks).cast("long"))
    )


def probe_bloom_filter(
    events: DataFrame, bloom_filter: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Add ``maybe_stored``, which is false only for keys that are definitely not in the filter.

    With ``distinct``, duplicate rows are removed. This reuses the join's shuffle on ``block``.
    """
    first_block = bloom_filter.select("n_blocks").first()
    n_blocks = first_block.n_blocks if first_block else 1
    probes = (
        _distinct_with_hashes(events, n_blocks)
        if distinct
        else _with_hashes(events, n_blocks)
    )
    bits_set = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _build_word_masks().items()
    ]
    return probes.join(
        bloom_filter.select("block", *_WORD_COLUMNS), "block", "left"
    ).select(
        *events.columns,
        F.coalesce(F.least(*bits_set), F.lit(False)).alias("maybe_stored"),
    )


def _distinct_with_hashes(events: DataFrame, n_blocks: int) -> DataFrame:
    partitioner = EventPartitioner(events, for_files=False)
    return (
        _with_hashes(
            partitioner.thinned(events, lambda skewed_rows: skewed_rows.distinct()),
            n_blocks,
        )
        .drop("positions")
        .repartition(partitioner.n_tasks, "block")
        .distinct()
        .withColumn("positions", _hash_bit_positions())
    )


def _with_hashes(events: DataFrame, n_blocks: int) -> DataFrame:
    block = F.pmod(key_hash(seed=1), F.lit(n_blocks))
    return events.withColumns({"block": block, "positions": _hash_bit_positions()})


def _hash_bit_positions() -> Column:
    return key_hash(seed=2)


def _build_word_masks() -> dict[str, Column]:
    """Return a single-bit mask for each word, selected by the next six bits of ``positions``."""
    masks = {}
    for index, word in enumerate(_WORD_COLUMNS):
        position = F.shiftright("positions", index * _BITS_PER_POSITION).bitwiseAND(
            _WORD_BITS - 1
        )
        masks[word] = F.call_function(
            "shiftleft", F.lit(1).cast("long"), position.cast("int")
        )
    return masks
