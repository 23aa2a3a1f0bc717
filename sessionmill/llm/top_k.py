"""Exact top-k maximum inner product search, with one KD-tree per vector shard.

Each query searches the shards in rounds: one shard first, then several times as many as it has
already searched. Its current k-th hit is passed to the next round as the initial pruning threshold.
Each round therefore yields only a small multiple of k hits per query, regardless of its shard count.
"""

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from sessionmill.llm.columns import explode_partition_ids, hash_partition_id
from sessionmill.llm.workers import ship_package
from sessionmill.sources.shared import materialize

_LONG_MAX = 2**63 - 1
_WAVE_GROWTH = 8
_QUERY_BATCH_SIZE = 256


def quantize(
    vectors: DataFrame, scale: int, vector_column: str = "embedding"
) -> DataFrame:
    """Quantize each component x to the long ``floor(scale * x)``. Invalid vectors become null."""
    quantized = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.withColumn(
        vector_column, F.when(_is_valid_vector(vector_column), quantized)
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top ``k`` hits by inner product: ``query_id``, ``rank``, hit id and ``score``.

    Both inputs need an integer id and a vector column. Each task holds about ``shard_rows`` vectors
    and at most about as many queries. Ties go to the smaller id. If both inputs have integer
    vectors, scores are exact longs that saturate on overflow; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors, including
    empty ones, are zero-padded. The result is empty if either input is empty. Other columns are
    not read.
    """
    if min(k, shard_rows, leaf_rows) < 1:
        raise ValueError("k, shard_rows and leaf_rows must be positive")
    ship_package(vectors.sparkSession)
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (vectors, queries)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    vectors, queries = (
        materialize(_prepare_vectors(df, id_column, vector_column, score_type))
        for df in (vectors, queries)
    )
    n_shards, n_blocks = (
        math.ceil(df.count() / shard_rows) or 1 for df in (vectors, queries)
    )
    sharded_df = vectors.withColumn("shard", hash_partition_id(n_shards, "id"))
    schema = StructType.fromDDL(f"query_id long, id long, score {score_type}")
    searcher = _ShardSearch(k, leaf_rows, exclude_own_id, to_arrow_schema(schema))

    def search_next_shards(
        top_k_df: DataFrame, n_searched: int, n_round_shards: int
    ) -> DataFrame:
        """Search each query's next ``n_round_shards`` shards for hits that outrank its k-th hit."""
        thresholds_df = top_k_df.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "id AS kth_id", "score AS kth_score"
        )
        blocks_per_shard = math.ceil(n_blocks * n_round_shards / n_shards)
        grouped_vectors = sharded_df.withColumn(
            "block", explode_partition_ids(blocks_per_shard)
        ).groupBy("shard", "block")
        routed_queries = (
            queries.join(thresholds_df, "id", "left")
            .withColumn("step", explode_partition_ids(n_round_shards))
            .withColumn(
                "shard",
                (hash_partition_id(n_shards, "id") + n_searched + F.col("step"))
                % n_shards,
            )
            .withColumn("block", hash_partition_id(blocks_per_shard, "id", "shard"))
        )
        return grouped_vectors.cogroup(
            routed_queries.groupBy("shard", "block")
        ).applyInArrow(lambda shard, block: searcher.run(shard, block), schema)

    top_k_df, n_searched = (
        _rank_top_k(vectors.sparkSession.createDataFrame([], schema).limit(0), k),
        0,
    )
    while n_searched < n_shards:
        round_end = min(n_shards, n_searched * _WAVE_GROWTH or 1)
        top_k_df = materialize(top_k_df) if n_searched else top_k_df
        top_k_df = _rank_top_k(
            top_k_df.drop("rank").union(
                search_next_shards(top_k_df, n_searched, round_end - n_searched)
            ),
            k,
        )
        n_searched = round_end
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _is_valid_vector(vector_column: str):
    return F.forall(vector_column, lambda x: F.abs(x.cast("double")) < math.inf)


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    return (
        df.where(F.col(id_column).isNotNull() & _is_valid_vector(vector_column))
        .groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.min(vector_column).cast(f"array<{element_type}>").alias("vector"))
    )


class TopKAccumulator:
    """Tracks the top ``k`` hits per query in a batch, with the k-th as the threshold for new hits.

    ``kth_scores`` is negative infinity where no k-th hit is known. ``own_ids`` excludes self-matches.
    """

    def __init__(
        self,
        k: int,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        own_ids: np.ndarray | None = None,
    ):
        self.k = k
        self.kth_scores = kth_scores
        self.kth_ids = kth_ids
        self.own_ids = own_ids
        self._found = [(np.empty(0, np.int64), kth_ids[:0], kth_scores[:0])]
        self._n_unranked = 0

    def beaten_by(
        self, rows: np.ndarray, ids: np.ndarray | int, scores: np.ndarray
    ) -> np.ndarray:
        """Return whether each score and id outrank the k-th hit of the matching query in ``rows``."""
        thresholds = self.kth_scores[rows]
        return (scores > thresholds) | (scores == thresholds) & (
            ids < self.kth_ids[rows]
        )

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add qualifying hits from the ``scores`` matrix of query ``rows`` by point ``ids``."""
        flat_idx = np.flatnonzero(scores >= self.kth_scores[rows, None])
        rows = rows[flat_idx // len(ids)]
        ids = ids[flat_idx % len(ids)]
        scores = scores.take(flat_idx)
        is_hit = self.beaten_by(rows, ids, scores)
        if self.own_ids is not None:
            is_hit &= ids != self.own_ids[rows]
        self._found.append((rows[is_hit], ids[is_hit], scores[is_hit]))
        self._n_unranked += np.count_nonzero(is_hit)
        # Ranking after every leaf would cost more than the tighter bounds save.
        if 2 * self._n_unranked >= self.k * len(self.kth_ids):
            self.rank()

    def rank(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Update each query's k-th hit and return the query rows, ids and scores of the top k."""
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        self.kth_scores[rows[kth]], self.kth_ids[rows[kth]] = scores[kth], ids[kth]
        self._found, self._n_unranked = [(rows[top_k], ids[top_k], scores[top_k])], 0
        return self._found[0]


class KdTree:
    """A KD-tree split at the median of the widest dimension, with a tight bounding box per node."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int):
        self.children = {}
        self.leaves = {}
        self.least_ids = []
        self.boxes = []
        nodes = [np.arange(len(ids))]
        for node, indices in enumerate(nodes):
            node_points = points[indices]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            self.boxes.append(np.concatenate([low, high]))
            self.least_ids.append(int(ids[indices].min()))
            if len(indices) <= leaf_rows:
                self.leaves[node] = node_points, ids[indices]
            else:
                # Split equal points by id so that ties can also be pruned.
                order = np.lexsort(
                    (ids[indices], node_points[:, np.argmax(high - low)])
                )
                self.children[node] = len(nodes), len(nodes) + 1
                nodes.extend(np.array_split(indices[order], 2))

    def search(
        self, queries: np.ndarray, hits: TopKAccumulator, tolerance: float = 0
    ) -> int:
        """Pass all top-k candidates to ``hits`` and return the number of scores computed.

        Queries traverse the tree as a batch in best-first order, so each leaf takes one matrix
        multiplication. Each query prunes nodes whose upper bound cannot outrank its k-th hit.
        ``tolerance`` allows for floating-point rounding error.
        """
        # The bounding box corner furthest along the query gives an upper bound on a node's scores.
        corner_weights = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        frontier, n_scored = [], 0

        def enqueue(node: int, rows: np.ndarray) -> None:
            bounds = _clip_to_long(corner_weights[rows] @ self.boxes[node] + tolerance)
            heappush(
                frontier, (-bounds.max(), self.least_ids[node], node, rows, bounds)
            )

        enqueue(0, np.arange(len(queries)))
        while frontier:
            _, min_id, node, rows, bounds = heappop(frontier)
            rows = rows[hits.beaten_by(rows, min_id, bounds)]
            if not len(rows):
                continue
            if node in self.children:
                for child in self.children[node]:
                    enqueue(child, rows)
            else:
                points, ids = self.leaves[node]
                hits.offer(rows, ids, _clip_to_long(queries[rows] @ points.T))
                n_scored += len(rows) * len(ids)
        return n_scored


def _clip_to_long(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-_LONG_MAX - 1, _LONG_MAX) if scores.dtype == object else scores


def _batch_similar_queries(queries: np.ndarray) -> list[np.ndarray]:
    """Batch query row indices by direction, since similar queries tend to visit the same nodes."""
    directions = queries.astype(float)
    directions /= np.abs(directions).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    tree = KdTree(directions, np.arange(len(queries)), _QUERY_BATCH_SIZE)
    return [rows for _, rows in tree.leaves.values()]


class _ShardSearch(NamedTuple):
    k: int
    leaf_rows: int
    exclude_own_id: bool
    schema: pa.Schema

    def run(self, shard: pa.Table, queries: pa.Table) -> pa.Table:
        """Search one shard for a block of queries and return the hits."""
        batches = self._hits(shard, queries) if shard and queries else []
        return pa.Table.from_batches(batches, self.schema)

    def _hits(self, shard: pa.Table, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        matrix = _to_padded_matrix(
            pa.concat_arrays(shard["vector"].chunks + queries["vector"].chunks)
        )
        matrix, tolerance = _cast_for_scoring(matrix)
        points, query_vectors = np.split(matrix, [len(shard)])
        tree = KdTree(points, shard["id"].to_numpy(), self.leaf_rows)
        query_ids = queries["id"].to_numpy()
        kth_ids = queries["kth_id"].fill_null(0).to_numpy()
        # A k-th score too large for this shard's dtype still exceeds its score range after rounding.
        thresholds = [
            -math.inf if kth is None else kth
            for kth in queries["kth_score"].to_pylist()
        ]
        kth_scores = np.array(thresholds, matrix.dtype)
        for batch in _batch_similar_queries(query_vectors):
            own_ids = query_ids[batch] if self.exclude_own_id else None
            hits = TopKAccumulator(self.k, kth_scores[batch], kth_ids[batch], own_ids)
            tree.search(query_vectors[batch], hits, tolerance)
            rows, ids, scores = hits.rank()
            scores = scores.astype(self.schema.field("score").type.to_pandas_dtype())
            yield pa.record_batch(
                [query_ids[batch[rows]], ids, scores], schema=self.schema
            )


def _cast_for_scoring(matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Cast to the fastest dtype that keeps integer scores exact; also return a rounding tolerance."""
    max_abs = float(np.abs(matrix.astype(float)).max())
    max_score = max_abs * max_abs * matrix.shape[1]
    if matrix.dtype.kind == "f":
        return matrix, max_score * matrix.shape[1] * np.finfo(float).eps
    return (
        matrix.astype(
            np.float32 if max_score < 2**24 else float if max_score < 2**53 else object
        ),
        0,
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
