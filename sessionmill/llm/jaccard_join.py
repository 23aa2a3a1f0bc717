"""Self-join of documents on the Jaccard similarity of their word n-grams.

Exact duplicates are collapsed first. Distinct texts that share a MinHash LSH band become candidate
pairs. Their signatures are compared incrementally, and a pair is pruned once its posterior
probability of meeting the threshold falls below the tolerance. The remaining pairs are verified on
their full shingle sets.

Pairs are never materialized as rows. Buckets with the same minimum node (their leader) form one
neighbourhood, so each text is shuffled to a few tasks instead of one per band. Large neighbourhoods
are partitioned into blocks, and each pair of blocks is compared in one tile. A tile emits only each
text's match count and the minimum node it is connected to within the tile. Core texts of a large
group (see ``crowds``) are resolved up front and need no pairwise comparison with each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import (
    explode_partition_ids,
    hash_partition_id,
    sanitize_text,
)
from sessionmill.llm.components import connected_components
from sessionmill.llm.crowds import (
    CoreRule,
    all_connected,
    all_linked,
    count_required_blocks,
    find_cores,
)
from sessionmill.llm.minhash import N_BANDS, Similarity
from sessionmill.llm.workers import ship_package
from sessionmill.sources.shared import (
    materialize_lookup,
    broadcast_if_small,
    materialize,
)

_NO_CORE = -1


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = 1024,
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A cluster is a connected component of the match graph, and ``class_id`` is its
    lowest id. Matches per row are not capped; ``block_texts`` only bounds the work per task.

    Each input row yields one output row, and duplicate rows match each other. Null, empty and blank
    texts are treated as duplicates of one another. ``class_id`` is null only if every id in the
    cluster is null. Other columns are not read.
    """
    hashed_docs = _with_text_digest(docs, id_column, text_column)
    clusters = _cluster_texts(hashed_docs, similarity, all_linked, block_texts)
    return hashed_docs.join(clusters, "digest").select(
        F.col("id").alias(id_column), F.col("head.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_texts: int = 1024,
) -> DataFrame:
    """Keep one row with the lowest id per ``jaccard_join`` cluster, with all columns unchanged."""
    hashed_docs = _with_text_digest(docs, id_column, text_column)
    canonical = _cluster_texts(
        hashed_docs, similarity, all_connected, block_texts
    ).filter("digest = head.digest")
    min_id_row = F.min_by("row", F.struct(F.isnull("id"), "id"))
    distinct_docs = hashed_docs.groupBy("digest").agg(min_id_row.alias("row"))
    return distinct_docs.join(canonical, "digest", "left_semi").select("row.*")


def _with_text_digest(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = sanitize_text(text_column)
    return docs.select(
        F.col(id_column).alias("id"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).substr(1, 16).alias("digest"),
        F.struct("*").alias("row"),
    )


def _cluster_texts(
    hashed_docs: DataFrame, similarity: Similarity, rule: CoreRule, block_texts: int
) -> DataFrame:
    """Return ``n_links`` and the cluster's canonical document (``head``) for each ``digest``.

    All texts in a core count as matches, so ``n_links`` is only exact with ``all_linked``.
    """
    ship_package(hashed_docs.sparkSession)
    nodes = materialize(_build_text_nodes(hashed_docs, similarity))
    texts = hashed_docs.groupBy("digest").agg(F.first("text").alias("text"))
    neighbours = materialize(_build_neighbourhoods(nodes))
    cores = materialize(
        find_cores(neighbours, nodes, texts, similarity, rule, block_texts)
    )
    assignments = _assign_blocks(neighbours, cores, block_texts).join(
        nodes.drop("size", "buckets"), "node"
    )
    tiles = _deal_into_tiles(assignments.join(texts, "digest"))
    edges = materialize(
        tiles.groupBy("leader", "low_block", "high_block")
        .applyInArrow(
            lambda tile: _link_tile(tile, similarity),
            "node long, parent long, n_links long",
        )
        .unionByName(_link_cores(cores))
    )
    roots = connected_components(edges.filter("parent < node"))
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    members = materialize(
        nodes.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "id",
            F.coalesce("parent", "node").alias("root"),
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        )
    )
    min_id_member = F.min(F.struct(F.isnull("id").alias("is_unnamed"), "id", "digest"))
    canonical = materialize_lookup(
        members.groupBy("root").agg(min_id_member.alias("head"))
    )
    return members.join(canonical, "root").drop("id", "root")


def _build_text_nodes(hashed_docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Build a ``node`` per distinct text: its lowest id, ``copies``, ``size`` and ``buckets``."""

    @F.arrow_udf("array<long>")
    def lsh_buckets(texts: pa.Array) -> pa.Array:
        signatures = np.array(
            [similarity.signature(s) for s in similarity.shingles(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * N_BANDS
        return pa.ListArray.from_arrays(offsets, similarity.buckets(signatures).ravel())

    bucketed_docs = hashed_docs.select(
        "digest",
        "id",
        F.octet_length("text").alias("size"),
        lsh_buckets("text").alias("buckets"),
    )
    distinct_docs = bucketed_docs.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("buckets").alias("buckets"),
    )
    return distinct_docs.withColumn("node", F.monotonically_increasing_id())


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return the ``bands`` bitmask and total bucket size for each node and bucket ``leader``."""
    node_buckets = nodes.select(
        "node", "size", F.posexplode("buckets").alias("band", "bucket")
    )
    # Materialize first: joining directly on an aggregate stops Spark from splitting skewed keys.
    leaders = materialize_lookup(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        node_buckets.join(leaders, "bucket")
        .groupBy("leader", "node", "size")
        .agg(
            F.expr("bit_or(shiftleft(1L, band))").alias("bands"),
            F.sum("n").alias("n_mates"),
        )
    )


def _assign_blocks(
    neighbours: DataFrame, cores: DataFrame, block_texts: int
) -> DataFrame:
    """Assign each text a ``block`` in each of its neighbourhoods.

    The text is compared with the first ``n_met`` blocks of that neighbourhood.
    """
    cores = broadcast_if_small(cores.select("node", "core"), cores.count())
    members = neighbours.join(cores, "node", "left").fillna({"core": _NO_CORE})
    n_blocks = F.col("n_blocks")
    n_rim = F.col("n_rim_blocks")
    in_main_core = F.col("core") == F.col("main_core")
    core_block = n_rim + hash_partition_id(n_blocks - n_rim, "node")
    assignment = F.struct(
        "leader",
        "bands",
        F.when(in_main_core, core_block)
        .otherwise(hash_partition_id(n_rim, "node"))
        .alias("block"),
        F.when(in_main_core, n_rim).otherwise(n_blocks).alias("n_met"),
    )
    layout_overrides = _plan_block_layouts(members, block_texts).filter(
        (n_blocks > 1) | (n_rim == 0)
    )
    return (
        members.join(materialize_lookup(layout_overrides), "leader", "left")
        .fillna({"n_blocks": 1, "n_rim_blocks": 1})
        .filter(n_rim > 0)
        .groupBy("node", "core")
        .agg(F.collect_list(assignment).alias("homes"))
    )


def _plan_block_layouts(members: DataFrame, block_texts: int) -> DataFrame:
    """Compute block counts per neighbourhood. Rim blocks precede those of the largest core."""
    largest_core = F.max(
        F.when(F.col("core") != _NO_CORE, F.struct("n", "size", "core"))
    )
    totals = (
        members.groupBy("leader", "core")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .groupBy("leader")
        .agg(
            largest_core.alias("main"),
            F.sum("n").alias("n"),
            F.sum("size").alias("size"),
        )
    )
    n_core = F.zeroifnull("main.n")
    core_size = F.zeroifnull("main.size")
    n_rim = count_required_blocks(
        F.col("n") - n_core, F.col("size") - core_size, block_texts
    )
    return totals.select(
        "leader",
        F.col("main.core").alias("main_core"),
        n_rim.alias("n_rim_blocks"),
        (n_rim + count_required_blocks(n_core, core_size, block_texts)).alias(
            "n_blocks"
        ),
    )


def _deal_into_tiles(texts: DataFrame) -> DataFrame:
    return (
        texts.select("node", "core", "copies", "text", F.inline("homes"))
        .withColumn("other", explode_partition_ids(F.col("n_met")))
        .select(
            "leader",
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
            F.expr("block <= other").alias("is_low"),
            F.expr("block >= other").alias("is_high"),
            "node",
            "core",
            "copies",
            "bands",
            "text",
        )
    )


def _link_cores(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("n")
    )
    joined = cores.join(materialize_lookup(totals), "core")
    return joined.selectExpr("node", "parent", "n - copies AS n_links")


def _link_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    shingles = list(similarity.shingles(tile["text"].combine_chunks()))
    signatures = np.array([similarity.signature(s) for s in shingles])
    pairs = _find_candidate_pairs(tile, similarity.buckets(signatures))
    first, second = similarity.verify(shingles, similarity.prune(signatures, pairs)).T
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, first, copies[second])
    np.add.at(n_links, second, copies[first])
    parents = _min_connected_nodes(nodes, first, second)
    return pa.table({"node": nodes, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_candidate_pairs(tile: pa.Table, buckets: np.ndarray) -> np.ndarray:
    """Return row pairs whose first shared band belongs to this leader, so each is emitted once.

    Pairs within the same core are already resolved and are skipped.
    """
    low, high = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_low", "is_high")
    )
    bands = tile["bands"].to_numpy()
    cores = tile["core"].to_numpy()
    pairs = [np.empty((0, 2), np.int64)]
    for start in range(0, len(low), 64):
        batch = low[start : start + 64, None]
        shared_bands = buckets[batch] == buckets[high]
        shared_bands = np.packbits(shared_bands, axis=2, bitorder="little").view("<u4")[
            :, :, 0
        ]
        shared_bands[(cores[batch] == cores[high]) & (cores[batch] != _NO_CORE)] = 0
        left, right = np.nonzero(shared_bands & -shared_bands & bands[batch])
        pairs.append(np.column_stack([batch[left, 0], high[right]]))
    pairs = np.concatenate(pairs)
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    return pairs[pairs[:, 0] < pairs[:, 1]] if is_diagonal else pairs


def _min_connected_nodes(
    nodes: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each row's connected component.

    ``first`` and ``second`` hold the row indices of each edge's endpoints.
    """
    order = np.argsort(nodes)
    labels = np.argsort(order)
    while (unmerged := labels[first] != labels[second]).any():
        endpoint_labels = labels[first[unmerged]], labels[second[unmerged]]
        np.minimum.at(
            labels, order[np.maximum(*endpoint_labels)], np.minimum(*endpoint_labels)
        )
        while not np.array_equal(parent_labels := labels[order[labels]], labels):
            labels = parent_labels
    return nodes[order[labels]]
