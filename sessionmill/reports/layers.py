"""Audits of the landing, bronze and silver layers. Key comparisons are null-safe."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import USER_ACTIONS
from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import is_complete
from sessionmill.operators.dealing import TASK_COLUMN, EventPartitioner
from sessionmill.operators.events import filter_user_actions
from sessionmill.operators.ranking import top_n_rows
from sessionmill.schemas import EVENT_KEY


def audit_layers(
    layers: Mapping[str, object], audit: Callable[..., DataFrame]
) -> DataFrame:
    """Run an audit on each layer and union the results, adding a ``layer`` column."""
    results = (
        audit(data).select(F.lit(name).alias("layer"), "*")
        for name, data in layers.items()
    )
    return reduce(DataFrame.unionByName, results)


def profile(events: DataFrame) -> DataFrame:
    """Return one row counting rows, columns, distinct rows, distinct keys and null-key rows."""
    partitioner = EventPartitioner(events, for_files=False)

    def sum_counts(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*events.columns, *extra_keys).agg(
            F.sum("count").alias("count")
        )

    partial_counts = partitioner.thinned(
        events.withColumn("count", F.lit(1).cast("long")), sum_counts
    )
    return (
        sum_counts(partitioner.deal(partial_counts), TASK_COLUMN)
        .groupBy(*EVENT_KEY, TASK_COLUMN)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_variants"))
        .agg(
            sum_or_zero("n_rows").alias("n_rows"),
            F.lit(len(events.columns)).alias("n_columns"),
            sum_or_zero("n_variants").alias("n_distinct_rows"),
            F.count("*").alias("n_distinct_keys"),
            sum_or_zero("n_rows", where=~is_complete()).alias("n_null_key_rows"),
        )
    )


def count_rows_and_keys(events: DataFrame, date_column: str) -> DataFrame:
    """Count rows and distinct event keys per date."""
    return (
        events.groupBy(*EVENT_KEY, date_column)
        .count()
        .groupBy(date_column)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_keys"))
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in each of ``columns``, returning rows of ``column_name`` and ``n_nulls``."""
    null_counts = df.agg(*(F.count_if(F.isnull(name)).alias(name) for name in columns))
    return null_counts.unpivot([], list(columns), "column_name", "n_nulls")


def duplicate_keys(events: DataFrame, min_rows: int = 2) -> DataFrame:
    """Return event keys with at least ``min_rows`` rows, and their file and ingest date counts."""
    return (
        events.groupBy(*EVENT_KEY, "source_file", "ingest_date")
        .count()
        .withColumn("n_rows", F.sum("count").over(Window.partitionBy(*EVENT_KEY)))
        .filter(F.col("n_rows") >= min_rows)
        .groupBy(*EVENT_KEY, "n_rows")
        .agg(
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct("ingest_date").alias("n_ingest_dates"),
        )
    )


def date_coverage(events: DataFrame) -> DataFrame:
    """Return each event date's row count, ingest date range and count of missing days before it."""
    date_window = Window.partitionBy(F.isnull("event_date")).orderBy("event_date")
    days_since_previous = F.datediff(
        "event_date", F.lag("event_date").over(date_window)
    )
    return (
        events.groupBy("event_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
        )
        .withColumn("days_missing_before", days_since_previous - 1)
    )


def reconcile(
    bronze: DataFrame, silver: DataFrame, actions: Collection[str] = USER_ACTIONS
) -> DataFrame:
    """Count the actions in both layers, only in bronze and only in silver, per event date."""
    bronze_keys = filter_user_actions(bronze, actions).select(
        *EVENT_KEY, F.lit(False).alias("refined")
    )
    silver_keys = silver.select(*EVENT_KEY, F.lit(True).alias("refined"))
    in_bronze = F.col("in_bronze")
    in_silver = F.col("in_silver")
    return (
        bronze_keys.unionByName(silver_keys)
        .groupBy(*EVENT_KEY)
        .agg(
            F.bool_or(~F.col("refined")).alias("in_bronze"),
            F.bool_or("refined").alias("in_silver"),
        )
        .groupBy(F.to_date("event_ts").alias("event_date"))
        .agg(
            F.count_if(in_bronze & in_silver).alias("n_both"),
            F.count_if(~in_silver).alias("n_bronze_only"),
            F.count_if(~in_bronze).alias("n_silver_only"),
        )
    )


def preview(events: DataFrame, n: int = 100) -> DataFrame:
    """Return the latest ``n`` rows of a stored layer, numbered in ``row_no``."""
    tie_breakers = ["user_id", "product_code", "event_id", "ingest_ts", "source_file"]
    sort_order = [F.desc_nulls_last("event_ts"), *map(F.asc_nulls_last, tie_breakers)]
    projected = events.select(*EVENT_KEY, "source_file", "ingest_ts")
    return top_n_rows(projected, n, *sort_order, place="row_no")
