"""Physical plan tests for predicate pushdown and data skew on hot keys."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionmill.models import next_action
from sessionmill.models.automation import score_accounts
from sessionmill.operators.dedup import get_first_deliveries
from sessionmill.operators.events import (
    filter_date_range,
    filter_dates,
    with_event_date,
    with_load_time,
)
from sessionmill.plans.gold import gold_rows
from sessionmill.queries.sessions import sessionize_actions
from sessionmill.reports import (
    deliveries,
    late_data,
    layers,
    paths,
    sessions,
    usage,
    users,
)
from sessionmill.reports.append_history import AppendHistory
from sessionmill.reports.gold import look_up_session, trace_session
from sessionmill.sketches.estimates import pause_quantiles
from sessionmill.sources.snapshot import Snapshot
from tests.support import (
    DAY,
    NOON_EPOCH_SECONDS,
    list_data_files,
    deliver,
    event,
    january,
    make_loaded_df,
)

N_ROWS = 300_000

REPORTS = {
    "gold rows": gold_rows,
    "session summary": sessions.summarize,
    "boundaries": sessions.boundaries,
    "background events": sessions.attribute_background_events,
    "funnel": paths.funnel,
    "sequences": paths.top_sequences,
    "engagement": users.engagement,
    "overlap": usage.product_overlap,
    "lookbacks": late_data.lookback_sensitivity,
    "accounting": deliveries.load_accounting,
    "duplicates": layers.duplicate_keys,
    "stale rows": lambda df: AppendHistory(df).stale_rows(),
    "automation": score_accounts,
    "first deliveries": lambda df: get_first_deliveries(df, F.col("batch_date"), df),
}

ORDERED_REPORTS = {
    "boundaries": sessions.boundaries,
    "transitions": paths.transitions,
    "sequences": paths.top_sequences,
    "next steps": lambda df: next_action._build_transitions(df, 300),
    "background events": sessions.attribute_background_events,
    "pause quantiles": pause_quantiles,
}


@pytest.fixture
def skewed(spark, with_settings):
    """Synthetic rows: a third belong to one hot user, another third duplicate one of its events."""
    with_settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        "if(id % 3 = 0, string(id % 9001), 'hot') AS user_id",
        "if(id % 3 = 1, 'a', char(97 + id % 4)) AS event_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0,"
        f" if(id % 3 = 1, 0, pmod(xxhash64(id), {3 * DAY * 1000}) / 1000)) AS event_ts",
        "if(id % 6 = 0, 'LM', 'KD') AS product_code",
        "'made-up' AS source_file",
        "DATE '2024-01-03' + int(id % 5 < 2) AS batch_date",
        "id AS row_index",
    )
    return with_load_time(with_event_date(df), F.col("batch_date"))


def get_executed_plan(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan()


def iter_plan_nodes(plan):
    yield plan
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def get_max_shuffle_partition_share(plan):
    """Return the largest shuffle partition's size as a fraction of the largest shuffle."""
    shuffle_partition_bytes = [
        list(node.mapStats().get().bytesByPartitionId())
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "ShuffleQueryStage"
    ]
    return max(map(max, shuffle_partition_bytes)) / max(
        map(sum, shuffle_partition_bytes)
    )


def find_scan_nodes(df):
    scans = [
        node
        for node in iter_plan_nodes(get_executed_plan(df))
        if "Scan parquet" in node.nodeName()
    ]
    assert scans
    return scans


def get_scan_metadata(df, key):
    return [scan.metadata().apply(key) for scan in find_scan_nodes(df)]


def test_window_partitioned_by_user_is_skewed(skewed):
    previous_ts = F.lag("event_ts").over(
        Window.partitionBy("user_id").orderBy("event_ts")
    )
    assert (
        get_max_shuffle_partition_share(get_executed_plan(skewed.select(previous_ts)))
        > 0.3
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_skew_python_udfs_and_cross_joins(skewed, name):
    plan = get_executed_plan(REPORTS[name](skewed))
    assert get_max_shuffle_partition_share(plan) < 0.1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan.toString())


@pytest.mark.parametrize("name", ORDERED_REPORTS)
def test_burst_of_distinct_events_in_one_time_bucket_does_not_cause_skew(skewed, name):
    within_250_seconds = (
        "make_dt_interval(0, 0, 0, pmod(xxhash64(row_index), 250000000) / 1000000)"
    )
    bucket_start = (
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, 301 * 5661400)"
    )
    event_ts = F.expr(
        f"if(row_index % 3 = 1, {bucket_start} + {within_250_seconds}, event_ts)"
    )
    burst_df = skewed.withColumns(
        {"event_ts": event_ts, "event_id": F.expr("char(97 + row_index % 4)")}
    )
    assert (
        get_max_shuffle_partition_share(
            get_executed_plan(ORDERED_REPORTS[name](burst_df))
        )
        < 0.1
    )


def test_partition_with_many_duplicates_is_written_by_multiple_tasks(
    spark, warehouse, tmp_path
):
    n_duplicates = 2_000_000
    export_path = str(tmp_path / "export")
    duplicates_df = make_loaded_df(spark, [event(0)]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(n_duplicates)))
    )
    distinct_df = make_loaded_df(spark, [event(DAY + n) for n in range(100)])
    duplicates_df.drop("copy").union(distinct_df).write.parquet(export_path)

    warehouse.silver.copy_in(spark.read.parquet(export_path))
    rows_per_file_df = warehouse.silver.read().groupBy("_metadata.file_path").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 0.6 * n_duplicates
    assert sum("01-02" in path for path in list_data_files(warehouse.silver)) == 1


def test_sessionize_pushes_down_action_filter_and_prunes_columns(spark, small_dir):
    result_df = sessionize_actions(spark, small_dir)
    assert all(
        "In(event_id, [a,b,c])" in filters
        for filters in get_scan_metadata(result_df, "PushedFilters")
    )
    assert all(
        "batch_date" not in schema
        for schema in get_scan_metadata(result_df, "ReadSchema")
    )


def test_date_range_is_pushed_down_to_landing_scan(landing):
    deliver(landing, 1, [event(0)])
    df = filter_date_range(landing.read([january(1)]), january(1), january(1))
    [pushed_filters] = get_scan_metadata(df, "PushedFilters")
    assert "GreaterThanOrEqual(event_ts" in pushed_filters
    assert "LessThan(event_ts" in pushed_filters


def test_date_range_is_pushed_down_to_snapshot_scan(spark, small_dir):
    df = filter_date_range(Snapshot(spark, small_dir).silver, january(25), january(26))
    [pushed_filters] = get_scan_metadata(df, "PushedFilters")
    assert "GreaterThanOrEqual(event_ts" in pushed_filters
    assert "LessThan(event_ts" in pushed_filters


def test_date_list_is_pushed_down_to_snapshot_scan(spark, small_dir):
    df = filter_dates(Snapshot(spark, small_dir).silver, [january(25), january(27)])
    [pushed_filters] = get_scan_metadata(df, "PushedFilters")
    assert "GreaterThanOrEqual(event_ts" in pushed_filters
    assert "LessThan(event_ts" in pushed_filters


@pytest.mark.parametrize("user", ["u1", "x#y"])
def test_trace_session_pushes_down_user_and_product_filters(
    spark, warehouse, with_settings, user
):
    with_settings({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse.silver.append(
        make_loaded_df(spark, [event(0, user=user), event(0, user="other")])
    )
    session_df = trace_session(
        warehouse.silver.read(), f"{user}#KD#{NOON_EPOCH_SECONDS}"
    )
    assert [row.user_id for row in session_df.collect()] == [user]
    for pushed_filters in get_scan_metadata(session_df, "PushedFilters"):
        assert re.search(r"(EqualTo|In)\(user_id", pushed_filters)
        assert re.search(r"(EqualTo|In)\(product_code", pushed_filters)


def test_table_reads_scan_only_relevant_dates(spark, warehouse):
    df = make_loaded_df(spark, [event(n * DAY) for n in range(3)])
    warehouse.gold.append(gold_rows(df))
    warehouse.bronze.append(df)

    assert len(warehouse.gold.read_event_dates([january(2)]).inputFiles()) == 1
    [pushed_filters] = get_scan_metadata(
        warehouse.bronze.read_event_dates([january(2)]), "PushedFilters"
    )
    assert "EqualTo(event_date,2024-01-02)" in pushed_filters

    session_df = look_up_session(
        warehouse.gold.read(), f"u1#KD#{NOON_EPOCH_SECONDS + 2 * DAY}"
    )
    [scan] = find_scan_nodes(session_df)
    assert scan.metrics().apply("numPartitions").value() == 1
