"""Bulk processing of load requests: scheduled runs, retries and manual backfills.

A request has ``run_id``, ``run_date`` and the user-entered parameters ``start_date``, ``end_date``
and ``as_of``. A row's batch and event date fully determine which run loads it, so all requests are
applied in a single pass over the batches instead of one pass per run.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.functions.keys import is_complete
from sessionmill.functions.lateness import is_accepted
from sessionmill.operators.dates import collect_distinct_dates
from sessionmill.operators.events import with_event_date, with_load_time
from sessionmill.plans.bronze import insert_loads
from sessionmill.plans.parameters import DATE_PATTERN, DEFAULT_MARKERS
from sessionmill.plans.silver import load_silver
from sessionmill.schemas import EVENT_KEY
from sessionmill.sources.landing import LandingFolder
from sessionmill.sources.shared import materialize_lookup
from sessionmill.sources.warehouse import Warehouse


def resolve_runs(requests: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Parse each request's date parameters; ``is_valid`` is false if any is malformed."""
    run_date = F.col("run_date")
    defaults = {
        "start_date": F.date_sub(run_date, lookback_days),
        "end_date": run_date,
        "as_of": run_date,
    }
    parameters = [
        _parse_date(F.col(name), default).alias(name)
        for name, default in defaults.items()
    ]
    return requests.select("run_id", *parameters).withColumn(
        "is_valid", is_complete(defaults)
    )


def apply_runs(
    requests: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    actions: Collection[str] = USER_ACTIONS,
) -> DataFrame:
    """Load bronze and silver as if the requests ran in ``run_id`` order.

    Returns each run's ``status`` (``ok``, ``bad_date`` or ``missing_batch``) and the number of rows
    it added to each table. A failed run adds nothing and does not block the others.
    """
    status = (
        F.when(~F.col("is_valid"), "bad_date")
        .when(F.col("as_of").isin(landing.batch_dates()), "ok")
        .otherwise("missing_batch")
    )
    runs = resolve_runs(requests, lookback_days).withColumn("status", status)
    batch_dates = collect_distinct_dates(runs.filter(F.col("status") == "ok"), "as_of")
    ranges = _collect_ranges_per_batch(runs)

    def filter_requested_rows(rows: DataFrame) -> DataFrame:
        return _with_first_run(rows, ranges, "ingest_date").filter(
            F.isnotnull("run_id")
        )

    def count_rows_per_run(rows: DataFrame, count_column: str) -> DataFrame:
        counts_per_date = filter_requested_rows(
            rows.groupBy("ingest_date", "event_date").count()
        )
        return counts_per_date.groupBy("run_id").agg(F.sum("count").alias(count_column))

    bronze = warehouse.create().bronze
    silver = warehouse.silver
    incoming_events = with_load_time(
        with_event_date(landing.read(batch_dates)), F.col("batch_date")
    )
    new_bronze = bronze.rows_added_by(
        lambda: insert_loads(
            filter_requested_rows(incoming_events),
            warehouse,
            load_order=F.col("run_id"),
        )
    )
    new_silver = silver.rows_added_by(
        lambda: load_silver(
            filter_requested_rows(bronze.read(batch_dates)), warehouse, actions=actions
        )
    )
    return (
        runs.select("run_id", "status")
        .join(count_rows_per_run(new_bronze, "bronze_added"), "run_id", "left")
        .join(count_rows_per_run(new_silver, "silver_added"), "run_id", "left")
        .fillna(0, ["bronze_added", "silver_added"])
    )


def plan_backfill(
    requests: DataFrame, landing_events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the batches and date ranges to reload to backfill missing events that arrived in time.

    An event is missing if no run loaded any copy of it. It is listed under the first batch that
    delivered it within the lookback window.
    """
    rows = with_event_date(landing_events.filter(F.isnotnull("event_ts")))
    ranges = _collect_ranges_per_batch(resolve_runs(requests, lookback_days))
    return (
        _with_first_run(rows, ranges, "batch_date")
        .groupBy(*EVENT_KEY)
        .agg(
            F.min(F.when(is_accepted(lookback_days), F.col("batch_date"))).alias(
                "batch_date"
            ),
            F.count("run_id").alias("n_loaded"),
        )
        .filter(F.isnotnull("batch_date") & (F.col("n_loaded") == 0))
        .groupBy("batch_date")
        .agg(
            F.to_date(F.min("event_ts")).alias("start_date"),
            F.to_date(F.max("event_ts")).alias("end_date"),
            F.count("*").alias("n_missing"),
        )
    )


def _parse_date(text: Column, default: Column) -> Column:
    return F.when(text.isNull() | text.isin(*DEFAULT_MARKERS), default).when(
        text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date")
    )


def _collect_ranges_per_batch(runs: DataFrame) -> DataFrame:
    """Collect the requested date ranges into one row per batch to avoid join fan-out."""
    return materialize_lookup(
        runs.filter("is_valid")
        .groupBy("as_of", "start_date", "end_date")
        .agg(F.min("run_id").alias("run_id"))
        .groupBy("as_of")
        .agg(
            F.collect_list(F.struct("run_id", "start_date", "end_date")).alias("ranges")
        )
    )


def _with_first_run(rows: DataFrame, ranges: DataFrame, batch_column: str) -> DataFrame:
    """Add the ``run_id`` of the first run covering each row's batch and event date, or null."""

    def get_run_id_if_in_range(run: Column) -> Column:
        return F.when(
            F.col("event_date").between(run.start_date, run.end_date), run.run_id
        )

    return (
        rows.join(ranges, F.col(batch_column) == F.col("as_of"), "left")
        .withColumn(
            "run_id", F.array_min(F.transform("ranges", get_run_id_if_in_range))
        )
        .drop("as_of", "ranges")
    )
