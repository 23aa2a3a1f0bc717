"""Read-only warehouse audits. All metrics are computed from the stored tables."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import session_uid, parse_session_start
from sessionmill.functions.times import DAY_SECONDS, days_spanned
from sessionmill.operators.dates import last_date
from sessionmill.operators.sessions import build_activity_spans, link_spans
from sessionmill.plans.settings import get_table_settings
from sessionmill.reports import gold, layers
from sessionmill.schemas import EVENT_KEY
from sessionmill.sources.warehouse import Warehouse

_EPOCH = dt.date(1970, 1, 1)


def read_stored_session(warehouse: Warehouse, uid: str | None) -> DataFrame:
    """Read the actions stored in gold for a session id, pruning date partitions where possible.

    The id encodes the start date. The date range grows exponentially until the next partition is
    beyond gold's inactivity gap from the session's last action. If gold has no stored gap setting,
    or no action with the id, all later partitions are read.
    """
    table = warehouse.gold
    gap_seconds = get_table_settings(table).get("gap_seconds")
    (start_second,) = (
        table.spark.range(0, 1, 1, 1).select(parse_session_start(F.lit(uid))).first()
    )
    if start_second is None or gap_seconds is None:
        return gold.look_up_session(table.read(), uid)
    partition_dates = sorted(
        day
        for day in table.partitions()
        if (day - _EPOCH).days >= start_second // DAY_SECONDS
    )
    n_to_read = 2
    while n_to_read < len(partition_dates):
        session_actions = gold.look_up_session(
            table.read(partition_dates[:n_to_read]), uid
        )
        last_action_date = last_date(session_actions, F.to_date("event_ts"))
        if last_action_date and (
            partition_dates[n_to_read] - last_action_date
        ).days > days_spanned(gap_seconds):
            return session_actions
        n_to_read *= 4
    return gold.look_up_session(table.read(partition_dates), uid)


def summary(warehouse: Warehouse) -> DataFrame:
    """Count rows, keys, duplicates and dates per layer, plus gold's session ids and stale rows."""
    key_counts = (
        _count_keys(table.read()).select(F.lit(name).alias("layer"), "*")
        for name, table in warehouse.layers.items()
    )
    gap_seconds = get_table_settings(warehouse.gold).get("gap_seconds", GAP_SECONDS)
    metrics = _count_session_ids(warehouse.gold.read(), gap_seconds).withColumn(
        "layer", F.lit("gold")
    )
    for layer_counts in key_counts:
        metrics = metrics.unionByName(layer_counts, allowMissingColumns=True)
    common_columns = ["n_rows", "n_keys", "n_repeated_keys", "n_dates"]
    gold_columns = [
        "n_session_ids",
        "n_multi_batch_ids",
        "n_multi_id_keys",
        "n_stale_rows",
    ]
    return metrics.groupBy("layer").agg(
        *(F.max(c).alias(c) for c in common_columns + gold_columns)
    )


def profile(warehouse: Warehouse) -> DataFrame:
    """Profile each layer's total rows, distinct rows and distinct event keys."""
    return layers.audit_layers(
        warehouse.layers, lambda table: layers.profile(table.read())
    )


def repeated_keys(warehouse: Warehouse) -> DataFrame:
    """Return each layer's duplicate event keys with their row counts."""
    return layers.audit_layers(
        warehouse.layers, lambda table: layers.duplicate_keys(table.read())
    )


def dates(warehouse: Warehouse) -> DataFrame:
    """Report each layer's event date coverage, including missing days."""
    return layers.audit_layers(
        warehouse.layers, lambda table: layers.date_coverage(table.read())
    )


def preview(warehouse: Warehouse, n: int = 5) -> DataFrame:
    """Return the latest ``n`` rows of each layer."""
    return layers.audit_layers(
        warehouse.layers, lambda table: layers.preview(table.read(), n)
    )


def session_ids(warehouse: Warehouse) -> DataFrame:
    """Count gold's rows, session ids, actions, and actions with more than one session id."""
    return gold.profile_gold(warehouse.gold.read())


def session_batches(warehouse: Warehouse) -> DataFrame:
    """Rank gold's stored session ids by their number of distinct ingest dates."""
    batch_counts = warehouse.gold.read().groupBy("session_uid", "ingest_date").count()
    return gold.rank_sessions_by_batch_count(batch_counts)


def stale_rows(warehouse: Warehouse) -> DataFrame:
    """Return gold rows that have a stale session id, along with their current id."""
    gap_seconds = get_table_settings(warehouse.gold).get("gap_seconds", GAP_SECONDS)
    return gold.stale_rows(warehouse.gold.read(), gap_seconds)


def set_aside(warehouse: Warehouse) -> DataFrame:
    """Return the actions quarantined from gold because a key column is null."""
    return warehouse.set_aside.read()


CHECKS = {
    "summary": summary,
    "profile": profile,
    "repeated-keys": repeated_keys,
    "dates": dates,
    "preview": preview,
    "session-ids": session_ids,
    "session-batches": session_batches,
    "stale-rows": stale_rows,
    "set-aside": set_aside,
}


def _count_keys(df: DataFrame) -> DataFrame:
    key_aggs = [F.count("*").alias("n")]
    layer_aggs = []
    if "session_uid" in df.columns:
        key_aggs.append(
            (F.min("session_uid") != F.max("session_uid")).alias("has_several_ids")
        )
        layer_aggs.append(F.count_if("has_several_ids").alias("n_multi_id_keys"))
    return (
        df.groupBy(*EVENT_KEY)
        .agg(*key_aggs)
        .agg(
            sum_or_zero("n").alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if(F.col("n") > 1).alias("n_repeated_keys"),
            F.count_distinct(F.to_date("event_ts")).alias("n_dates"),
            *layer_aggs,
        )
    )


def _count_session_ids(df: DataFrame, gap_seconds: int) -> DataFrame:
    """Count session ids and stale rows, splitting spans by stored id to avoid labelling rows."""
    spans = build_activity_spans(
        df, gap_seconds=gap_seconds, split_by=["session_uid", "ingest_date"]
    )
    is_stale = F.col("session_uid") != session_uid(F.col("start_second"))
    return (
        link_spans(spans, gap_seconds)
        .groupBy("session_uid")
        .agg(
            (F.min("ingest_date") != F.max("ingest_date")).alias("has_several_batches"),
            sum_or_zero("n_actions", where=is_stale).alias("n_stale"),
        )
        .agg(
            F.count("*").alias("n_session_ids"),
            F.count_if("has_several_batches").alias("n_multi_batch_ids"),
            sum_or_zero("n_stale").alias("n_stale_rows"),
        )
    )
