"""Landing batch reports: lateness, redeliveries, data quality and volume."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import ID_SEPARATOR, is_complete
from sessionmill.functions.lateness import (
    TIMELINESS_CLASSES,
    delay_days,
    is_accepted,
    classify_timeliness,
)
from sessionmill.operators.events import filter_user_actions
from sessionmill.operators.ranking import share_of_group, top_n_rows
from sessionmill.schemas import EVENT_KEY, SESSION_KEY

# A valid user ID is a SHA-256 digest in lowercase hex.
_USER_ID_PATTERN = r"\A[0-9a-f]{64}\z"


def get_rejected_rows(
    deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the rows rejected by the lookback filter, with their delay and ``reason``."""
    return deliveries.filter(~is_accepted(lookback_days)).withColumns(
        {"delay_days": delay_days(), "reason": classify_timeliness(lookback_days)}
    )


def count_by_timeliness(
    deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count rows in each timeliness class per batch and product. Supports streaming input."""
    count_exprs = (
        F.count_if(F.col("class") == name).alias(f"n_{name}")
        for name in TIMELINESS_CLASSES
    )
    classified_df = deliveries.withColumn("class", classify_timeliness(lookback_days))
    return classified_df.groupBy("batch_date", "product_code").agg(*count_exprs)


def build_delivery_history(deliveries: DataFrame) -> DataFrame:
    """Return one row per event with its first and last batch dates and delivery counts."""
    return deliveries.groupBy(*EVENT_KEY).agg(
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
        F.count_distinct("batch_date").alias("n_batches"),
        F.count("*").alias("n_rows"),
    )


def count_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Return the count and share of redelivered events in each batch, by original batch."""
    first_batch = F.min("batch_date").over(Window.partitionBy(*EVENT_KEY))
    return (
        deliveries.select(*EVENT_KEY, "batch_date")
        .distinct()
        .withColumn("first_batch_date", first_batch)
        .groupBy("first_batch_date", "batch_date")
        .agg(F.count("*").alias("n_keys"))
        .withColumn("batch_share", share_of_group("n_keys", "batch_date"))
        .filter(F.col("first_batch_date") < F.col("batch_date"))
    )


def load_accounting(
    deliveries: DataFrame,
    actions: Collection[str] = USER_ACTIONS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Reconcile each batch's row count for a load into an empty warehouse.

    Each row is counted under the step that drops it, or under ``n_gold`` if it reaches gold.
    """
    accepted = is_accepted(lookback_days)
    first_accepted = F.min(F.when(accepted, F.col("batch_date")))
    is_action = F.coalesce(F.col("event_id").isin(sorted(actions)), F.lit(False))
    outcome = (
        F.when(~accepted, "out_of_range")
        .when(F.col("first_accepted") < F.col("batch_date"), "redelivered")
        .when(~is_action, "not_action")
        .when(~is_complete(), "null_key")
        .otherwise("gold")
    )
    row_count = F.col("count")
    return (
        deliveries.groupBy(*EVENT_KEY, "batch_date")
        .count()
        .withColumn(
            "first_accepted", first_accepted.over(Window.partitionBy(*EVENT_KEY))
        )
        .withColumn("fate", outcome)
        .groupBy("batch_date")
        .agg(
            sum_or_zero(row_count).alias("n_rows"),
            sum_or_zero(row_count, where=F.col("fate") == "out_of_range").alias(
                "n_out_of_range"
            ),
            sum_or_zero(row_count, where=F.col("fate") == "redelivered").alias(
                "n_redelivered"
            ),
            sum_or_zero(row_count, where=F.col("fate") == "not_action").alias(
                "n_not_action"
            ),
            sum_or_zero(
                row_count - 1, where=F.col("fate").isin("null_key", "gold")
            ).alias("n_repeats"),
            F.count_if(F.col("fate") == "null_key").alias("n_null_key"),
            F.count_if(F.col("fate") == "gold").alias("n_gold"),
        )
    )


def build_quality_report(deliveries: DataFrame, event_types: DataFrame) -> DataFrame:
    """Count data quality violations per batch. ``event_types`` must be unique on ``event_id``."""
    has_separator = F.contains("user_id", F.lit(ID_SEPARATOR)) | F.contains(
        "product_code", F.lit(ID_SEPARATOR)
    )
    type_counts = deliveries.groupBy("batch_date", "event_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("user_id")).alias("n_null_user"),
        F.count_if(F.isnull("event_id")).alias("n_null_type"),
        F.count_if(F.isnull("event_ts")).alias("n_null_time"),
        F.count_if(F.isnull("product_code")).alias("n_null_product"),
        F.count_if(~F.col("user_id").rlike(_USER_ID_PATTERN)).alias("n_bad_user"),
        F.count("event_id").alias("n_unknown_type"),
        F.count_if(has_separator).alias("n_separator"),
    )
    # Join after aggregating so each type is looked up once per batch instead of once per row.
    known_types = event_types.select("event_id", F.lit(True).alias("is_known"))
    return (
        type_counts.join(known_types, "event_id", "left")
        .withColumn(
            "n_unknown_type", F.when(F.isnull("is_known"), F.col("n_unknown_type"))
        )
        .groupBy("batch_date")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in type_counts.columns
                if name.startswith("n_")
            )
        )
    )


def count_first_arrivals(deliveries: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct events by ``group_cols``, event date and the delay of their first arrival.

    Rows with a null timestamp or a negative delay are excluded.
    """
    return (
        deliveries.filter(delay_days() >= 0)
        .groupBy(*EVENT_KEY)
        .agg(F.min(delay_days()).alias("delay_days"))
        .groupBy(*group_cols, F.to_date("event_ts").alias("event_date"), "delay_days")
        .agg(F.count("*").alias("n_events"))
    )


def compute_completeness(deliveries: DataFrame) -> DataFrame:
    """Return the cumulative share of each date's events received by each day of delay."""
    date_window = Window.partitionBy("event_date")
    running_total = F.sum("n_events").over(date_window.orderBy("delay_days"))
    share = running_total / F.sum("n_events").over(date_window)
    return count_first_arrivals(deliveries).withColumn("cumulative_share", share)


def detect_volume_anomalies(
    deliveries: DataFrame,
    baseline_days: int = 7,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each calendar day's batch size with the median over the prior ``baseline_days``."""
    batch_sizes = deliveries.groupBy("batch_date").count()
    calendar = batch_sizes.agg(
        F.sequence(F.min("batch_date"), F.max("batch_date")).alias("days")
    )
    age = F.col("age")
    volume_stats = (
        batch_sizes.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("batch_date", age).alias("batch_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("count"))).alias("n_rows"),
            F.median(F.when(age > 0, F.col("count"))).alias("baseline"),
        )
    )
    n_rows = F.col("n_rows")
    baseline = F.col("baseline")
    status = (
        F.when(n_rows == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(n_rows < baseline * min_ratio, "low")
        .when(n_rows > baseline * max_ratio, "high")
        .otherwise("ok")
    )
    return (
        calendar.select(F.explode("days").alias("batch_date"))
        .join(volume_stats, "batch_date", "left")
        .fillna(0, ["n_rows"])
        .withColumn("status", status)
    )


def find_hot_keys(
    deliveries: DataFrame, n: int = 100, actions: Collection[str] = USER_ACTIONS
) -> DataFrame:
    """Return the top ``n`` user-product keys by action row count, with their share of the total."""
    actions_df = filter_user_actions(deliveries, actions).filter(
        is_complete(SESSION_KEY)
    )
    key_counts = actions_df.groupBy(*SESSION_KEY).agg(F.count("*").alias("n_rows"))
    share = F.col("n_rows") / key_counts.agg(F.sum("n_rows")).scalar()
    return top_n_rows(key_counts, n, F.desc("n_rows"), *SESSION_KEY).withColumn(
        "row_share", share
    )
