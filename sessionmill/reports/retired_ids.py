"""Reports on session ids retired by late-arriving actions and the ids that replaced them.

These reports avoid replaying each load. A given second is a session start from its action's ingest
date until any action is ingested within the preceding inactivity gap, so a single lookback window
over the gap gives the lifetime of every id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import is_complete
from sessionmill.functions.times import date_literal
from sessionmill.operators.dates import last_date
from sessionmill.operators.sessions import build_activity_spans
from sessionmill.schemas import SESSION_KEY, SESSION_ID_COLUMNS
from sessionmill.sources.shared import materialize


def find_retired_sessions(
    silver: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return one row per session start that was valid after an earlier load but is now retired.

    ``successor_start`` replaced it on ``retired_on``. The successor chain reaches ``final_start``,
    the currently valid start, in ``n_hops`` steps.
    """
    return _count_hops(_with_successors(_compute_id_lifetimes(silver, gap_seconds)))


def compute_id_stability(
    silver: DataFrame,
    waits: Sequence[int] = (0, 1, 2, 3, 4, 5),
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Measure how long consumers should wait before relying on a new session id, per product.

    ``n_ids`` counts the ids still valid ``wait_days`` after they were issued, and ``n_retired``
    counts the subset retired by a later load. An id is included for a wait period only if a load
    occurred after that period ended.
    """
    latest_ingest_date = date_literal(last_date(silver, "ingest_date"))
    wait_end_date = F.date_add("born_on", F.col("wait_days"))
    return (
        _compute_id_lifetimes(silver, gap_seconds)
        .groupBy("product_code", "born_on", "retired_on")
        .count()
        .withColumn("wait_days", F.explode(F.lit(list(waits))))
        .filter(wait_end_date < F.coalesce("retired_on", latest_ingest_date))
        .groupBy("product_code", "wait_days")
        .agg(
            sum_or_zero("count").alias("n_ids"),
            sum_or_zero("count", where=F.isnotnull("retired_on")).alias("n_retired"),
        )
        .withColumn("retired_share", F.col("n_retired") / F.col("n_ids"))
    )


def _compute_id_lifetimes(silver: DataFrame, gap_seconds: int) -> DataFrame:
    """Return ``born_on``, ``retired_on`` and ``final_start`` per past or current session start."""
    spans = build_activity_spans(
        silver.filter(is_complete()), gap_seconds=gap_seconds, split_by=["ingest_date"]
    )
    start_window = Window.partitionBy(*SESSION_KEY).orderBy("start_second")
    lookback_window = start_window.rangeBetween(-max(gap_seconds, 1), -1)
    retired_on = F.when(F.lit(gap_seconds > 0), F.min("born_on").over(lookback_window))
    is_current = F.isnull("retired_on")
    # A span's first and last seconds are enough to represent all its actions.
    return (
        spans.repartition(*SESSION_KEY)
        .withColumn("start_second", F.explode(F.array("first_second", "last_second")))
        .groupBy(*SESSION_ID_COLUMNS)
        .agg(F.min("ingest_date").alias("born_on"))
        .withColumn("retired_on", retired_on)
        .filter(is_current | (F.col("born_on") < F.col("retired_on")))
        .withColumn(
            "final_start",
            F.max(F.when(is_current, F.col("start_second"))).over(start_window),
        )
    )


def _with_successors(lifetimes: DataFrame) -> DataFrame:
    """Match each retired start to the nearest earlier start valid on its retirement date."""
    day = F.col("day")
    final_session_window = Window.partitionBy(*SESSION_KEY, "final_start")
    retirement_days = F.collect_set("retired_on").over(final_session_window)
    is_valid = F.isnull("retired_on") | (day < F.col("retired_on"))
    is_retirement_day = day == F.col("retired_on")
    day_window = Window.partitionBy(*SESSION_KEY, "final_start", "day").orderBy(
        "start_second"
    )
    nearest_valid_start = F.max(F.when(is_valid, F.col("start_second"))).over(
        day_window
    )
    return (
        lifetimes.withColumn("days", retirement_days)
        .withColumn("day", F.explode("days"))
        .filter((day >= F.col("born_on")) & (is_valid | is_retirement_day))
        .withColumn("successor_start", nearest_valid_start)
        .filter(is_retirement_day)
        .select(*SESSION_ID_COLUMNS, "retired_on", "successor_start", "final_start")
    )


def _count_hops(retired: DataFrame) -> DataFrame:
    """Compute successor chain lengths by pointer jumping, doubling the distance per self-join."""
    first_hop = {"reached": F.col("successor_start"), "n_hops": F.lit(1)}
    paths = materialize(retired.withColumns(first_hop))
    while not paths.filter(F.col("reached") != F.col("final_start")).isEmpty():
        next_hops = paths.select(
            *SESSION_KEY,
            F.col("start_second").alias("reached"),
            F.col("reached").alias("further"),
            F.col("n_hops").alias("further_hops"),
        )
        paths = materialize(
            paths.join(next_hops, [*SESSION_KEY, "reached"], "left").select(
                *retired.columns,
                F.coalesce("further", "reached").alias("reached"),
                (F.col("n_hops") + F.coalesce("further_hops", F.lit(0))).alias(
                    "n_hops"
                ),
            )
        )
    return paths.drop("reached")
