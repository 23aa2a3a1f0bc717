"""One-pass estimates from Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.keys import key_hash
from sessionmill.operators.dedup import distinct_actions
from sessionmill.operators.sequences import compute_action_pauses

# 2^14 registers: 8 KB per sketch and a standard error of 0.8 percent.
HLL_PRECISION = 14

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_N_MERGE_GROUPS = 256


def build_hll_sketch(column: Column) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def estimate_union_cardinality(sketch: str | Column) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def estimate_profile(events: DataFrame) -> DataFrame:
    """Return one row with exact ``n_rows`` and approximate distinct event key and user counts."""
    return (
        _group_for_merge(events)
        .agg(
            F.count("*").alias("n_rows"),
            build_hll_sketch(key_hash()).alias("keys"),
            build_hll_sketch(F.col("user_id")).alias("users"),
        )
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            estimate_union_cardinality("keys").alias("approx_keys"),
            estimate_union_cardinality("users").alias("approx_users"),
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find users that account for at least ``min_share`` of the rows with a non-null user id.

    ``approx_rows`` is off by at most ``max_error`` times that row total, so users just below the
    threshold may also be returned. A frequent-items sketch avoids shuffling one count per user.
    """
    # The sketch overcounts by at most 3.5 / capacity of the rows, and never undercounts.
    capacity = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    return (
        _group_for_merge(events.filter(F.isnotnull("user_id")))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(user_id, {capacity})").alias("sketch"),
        )
        # Group by a constant so that empty input, which has no sketch to combine, yields no rows.
        .groupBy(F.lit(True))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
        .select("n_rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= F.col("n_rows") * (min_share - max_error))
        .select(F.col("item").alias("user_id"), F.col("count").alias("approx_rows"))
    )


def pause_quantiles(
    rows: DataFrame, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds between a user's consecutive actions, per product.

    Each result is an observed pause with a rank error of at most 0.01 percent.
    """
    quantiles = F.percentile_approx(
        "pause_seconds", [pct / 100 for pct in percents], 10_000
    )
    return (
        compute_action_pauses(distinct_actions(rows))
        .groupBy("product_code")
        .agg(F.count("*").alias("n_gaps"), quantiles.alias("gap_seconds"))
        .withColumn("pct", F.lit(list(percents)))
        .select("product_code", "n_gaps", F.inline(F.arrays_zip("pct", "gap_seconds")))
        .select("product_code", "pct", "n_gaps", "gap_seconds")
    )


def _group_for_merge(df: DataFrame):
    return df.withColumn("group", F.spark_partition_id() % _N_MERGE_GROUPS).groupBy(
        "group"
    )
