"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.llm.columns import explode_partition_ids, hash_partition_id
from sessionmill.llm.workers import ship_package
from sessionmill.sources.shared import materialize

CAPACITIES = (512, 1024, 2048, 4096)
_COPIES_PER_ROW = 1024


def sequence_cost(capacity: int) -> float:
    """Estimate a sequence's training cost in tokens as fixed overhead plus length plus attention.

    Attention cost is quadratic in the length; the divisor assumes a hidden size of 4096.
    """
    return 64 + capacity + capacity**2 / 24_576


def pack_sequences(
    docs: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    cost: Callable[[int], float] = sequence_cost,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack all document tokens into sequences, returning one row per document piece.

    Only documents longer than the largest capacity are split, into full pieces and a remainder.
    Each row maps ``n_tokens`` tokens starting at ``token_start`` to ``offset`` in ``sequence_id``,
    a sequence of length ``capacity``. Pieces are hash-partitioned into shards of about
    ``shard_pieces``, which ``pack_best_fit`` packs independently. The result does not depend on
    input row order.

    Pieces of equal length are packed in id order. Rows with the same id (including null) and length
    are all packed and distinguished by ``copy``. A document with a null, zero or negative length
    yields one row with zero tokens and a null sequence. Other columns are not read.
    """
    if not capacities or min(capacities) < 1:
        raise ValueError("Capacities must be positive, and there must be at least one")
    ship_package(docs.sparkSession)
    costs = {capacity: cost(capacity) for capacity in capacities}
    max_capacity = max(capacities)
    length = F.greatest(F.col(length_column).cast("long"), F.lit(0))
    lengths = materialize(
        docs.groupBy(F.col(id_column).alias("id"), length.alias("length"))
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "n_pieces", F.greatest(F.ceil(F.col("length") / max_capacity), F.lit(1))
        )
    )
    (n_pieces,) = lengths.agg(F.sum(F.col("copies") * F.col("n_pieces"))).first()
    n_shards = math.ceil((n_pieces or 1) / shard_pieces)
    pieces = _split_into_pieces(lengths, max_capacity).withColumn(
        "shard", hash_partition_id(n_shards, "id", "copy", "token_start", "length")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = ["id", "length", "copy", "token_start"]
        shard = shard.sort_by(
            [("n_tokens", "descending"), *((key, "ascending") for key in tiebreakers)]
        )
        sizes = shard["n_tokens"].to_numpy()
        assignments = np.zeros((len(sizes), 3), np.int64)
        assignments[sizes > 0] = np.reshape(
            pack_best_fit(sizes[sizes > 0].tolist(), costs), (-1, 3)
        )
        for name, values in zip(("bin", "offset", "capacity"), assignments.T):
            shard = shard.append_column(name, pa.array(values, mask=sizes == 0))
        return shard

    schema = f"{pieces.schema.toDDL()}, bin long, offset long, capacity long"
    packed = pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.select(
        F.col("id").alias(id_column),
        "copy",
        "token_start",
        "n_tokens",
        (F.col("bin") * n_shards + F.col("shard")).alias("sequence_id"),
        "offset",
        "capacity",
    )


def _split_into_pieces(lengths: DataFrame, max_capacity: int) -> DataFrame:
    """Explode to one row per piece, spreading heavily duplicated rows across tasks to avoid skew."""
    last_copy = F.col("copies") - 1
    first_copy = F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_ROW)))
    copy_index = F.explode(
        F.sequence("first", F.least(F.col("first") + _COPIES_PER_ROW - 1, last_copy))
    )
    token_start = F.col("piece").cast("long") * max_capacity
    return (
        lengths.withColumn("first", first_copy)
        .repartition("id", "length", "first")
        .withColumn("copy", copy_index)
        .withColumn("piece", explode_partition_ids(F.col("n_pieces")))
        .select(
            "id",
            "length",
            "copy",
            token_start.alias("token_start"),
            F.least(F.col("length") - token_start, F.lit(max_capacity)).alias(
                "n_tokens"
            ),
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return each item's bin, offset and final bin capacity. Pass ``sizes`` in descending order.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If none
    fits, a bin is opened with the capacity that has the lowest cost per remaining token it can
    hold. Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    remaining_tokens = sum(sizes)
    bin_loads, assignments = [], []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            _, free_space = min(
                (cost / min(c, remaining_tokens), c)
                for c, cost in costs.items()
                if c >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        assignments.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            if not bins_by_free_space[free_space - size]:
                insort(free_spaces, free_space - size)
            bins_by_free_space[free_space - size].append(bin_id)
    capacities = [
        min((cost, c) for c, cost in costs.items() if c >= load)[1]
        for load in bin_loads
    ]
    return [(bin_id, offset, capacities[bin_id]) for bin_id, offset in assignments]
