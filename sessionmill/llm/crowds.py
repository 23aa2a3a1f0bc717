"""Resolve large near-duplicate groups without pairwise comparison.

A *crowd* is a skewed candidate neighbourhood too large for one task, such as a form letter sent
with millions of serial numbers. Each of its texts is compared once with the crowd's centroid.
Sufficiently similar texts form the *core*, whose matches follow from that comparison alone. Only
the non-core texts (the *rim*) still need to be compared with every candidate.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import explode_partition_ids, hash_partition_id
from sessionmill.llm.minhash import Similarity, sorted_unique
from sessionmill.llm.workers import sizes_to_offsets
from sessionmill.sources.shared import materialize_lookup

# Maps (shingle sets of a few central texts, sets to test, threshold) to a core membership mask.
CoreRule = Callable[[list[np.ndarray], list[np.ndarray], float], np.ndarray]

_BLOCK_BYTES = 4 << 20
_N_CENTRAL_TEXTS = 3


def all_linked(
    central: list[np.ndarray], sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the mask of a core in which every pair is guaranteed to meet the threshold.

    Let the centroid C be the shingles found in a majority of the central texts. Two sets missing
    m and m' of them, with e and e' extra shingles, have a similarity of at least
    (|C| - m - m') / (|C| + e + e'), which lies between (|C| - 2m) / (|C| + 2e) and the same
    expression for m' and e'.
    """
    shingles, doc_freq = np.unique(np.concatenate(central), return_counts=True)
    centroid = shingles[2 * doc_freq > len(central)]
    n_missing, n_extra = _count_set_differences(centroid, sets)
    return (len(centroid) - 2 * n_missing) / (len(centroid) + 2 * n_extra) >= threshold


def all_connected(
    central: list[np.ndarray], sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Flag texts that match the most central one. This wider core is sufficient for clustering."""
    n_missing, n_extra = _count_set_differences(central[0], sets)
    return (len(central[0]) - n_missing) / (len(central[0]) + n_extra) >= threshold


def _count_set_differences(
    centroid: np.ndarray, sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Count each set's missing and extra shingles relative to the centroid."""
    sizes = np.array([len(shingles) for shingles in sets])
    n_shared = np.diff(
        sizes_to_offsets(np.isin(np.concatenate(sets), centroid))[
            sizes_to_offsets(sizes)
        ]
    )
    return len(centroid) - n_shared, sizes - n_shared


def count_required_blocks(n_texts: Column, n_bytes: Column, block_texts: int) -> Column:
    """Return the number of blocks to split the texts into so that two blocks fit in one task."""
    return F.least(
        F.ceil(F.greatest(n_texts / block_texts, n_bytes / _BLOCK_BYTES)), n_texts
    )


def find_cores(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    rule: CoreRule,
    block_texts: int,
) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for each text in the core of its largest crowd.

    ``members`` has one row per neighbourhood ``leader`` and ``node``, with the text's ``size`` and
    the total size of its buckets there (``n_mates``). ``nodes`` and ``texts`` join on ``digest``.
    """
    skewed = materialize_lookup(
        _assign_largest_neighbourhoods(members, block_texts).join(
            nodes.select("node", "digest", "copies"), "node"
        )
    )
    # Spark pushes the semi join below the shuffle that deduplicates the texts.
    skewed = (
        texts.join(skewed, "digest", "left_semi").join(skewed, "digest").drop("digest")
    )
    # n_mates approximates centrality: texts with fewer edits share more of the large buckets.
    central = (
        skewed.groupBy("leader", hash_partition_id(_N_CENTRAL_TEXTS, "node"))
        .agg(
            F.max_by(F.struct(*skewed.columns), F.struct("n_mates", "node")).alias(
                "best"
            )
        )
        .select("best.*", explode_partition_ids(F.col("best.n_blocks")).alias("block"))
        .withColumn("is_central", F.lit(True))
    )
    partitioned = skewed.withColumns(
        {
            "block": hash_partition_id(F.col("n_blocks"), "node"),
            "is_central": F.lit(False),
        }
    )
    blocks = partitioned.unionByName(central).groupBy("leader", "block")
    return blocks.applyInArrow(
        lambda block: _find_block_core(block, similarity, rule),
        "node long, copies long, core long",
    )


def _assign_largest_neighbourhoods(members: DataFrame, block_texts: int) -> DataFrame:
    n_blocks = count_required_blocks(F.count("*"), F.sum("size"), block_texts)
    sizes = members.groupBy("leader").agg(
        F.count("*").alias("n"), n_blocks.alias("n_blocks")
    )
    largest = F.max(F.struct("n", "leader", "n_blocks"))
    return (
        members.join(materialize_lookup(sizes.filter("n_blocks > 1")), "leader")
        .groupBy("node")
        .agg(largest.alias("crowd"), F.sum("n_mates").alias("n_mates"))
        .select("node", "n_mates", "crowd.leader", "crowd.n_blocks")
    )


def _find_block_core(
    block: pa.Table, similarity: Similarity, rule: CoreRule
) -> pa.Table:
    block = block.sort_by(
        [(name, "descending") for name in ("is_central", "n_mates", "node")]
    )
    is_central = block["is_central"].to_numpy()
    sets = [
        sorted_unique(s) for s in similarity.shingles(block["text"].combine_chunks())
    ]
    in_core = rule(sets[: is_central.sum()], sets, similarity.threshold) & ~is_central
    core = block.select(["node", "copies", "leader"]).filter(in_core)
    return core.rename_columns({"leader": "core"})
