"""Table setup, validation and maintenance, run in a sandbox against a snapshot."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.functions.aggregates import sum_or_zero
from sessionmill.functions.keys import is_complete
from sessionmill.operators.dates import last_date, count_rows_per_date
from sessionmill.operators.layout import count_salts_per_date, repartition_by_date
from sessionmill.plans.gold import gold_rows
from sessionmill.plans.maintenance import compact, remove_duplicates
from sessionmill.plans.session_table import SessionTable
from sessionmill.reports.layers import count_nulls, audit_layers
from sessionmill.sources.sandbox import Sandbox
from sessionmill.sources.shared import materialize
from sessionmill.sources.snapshot import Snapshot
from sessionmill.sources.tables import RequiredColumnError, Table


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun setup on populated tables and describe each layer as registered in the catalog."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Sandbox(
        spark, database=f"sandbox_{uuid.uuid4().hex}"
    ).warehouse.create()
    try:
        warehouse.bronze.copy_in(snapshot.table("bronze_events"))
        warehouse.silver.copy_in(snapshot.table("silver_actions"))
        return materialize(audit_layers(warehouse.create().layers, _describe_table))
    finally:
        spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")


def gold_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether gold accepts silver events before and after dropping incomplete rows."""
    input_df = materialize(gold_rows(Snapshot(spark, data_dir).silver))
    raw_result = _try_gold_write("raw", input_df)
    return raw_result.unionByName(
        _try_gold_write("clean", input_df.filter(is_complete()))
    )


def silver_dedup_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver row counts per date before and after deduplication."""
    source_df = Snapshot(spark, data_dir).silver
    silver = Sandbox(spark).warehouse.silver
    silver.copy_in(source_df)
    remove_duplicates(silver)
    return _join_counts_by_date(
        source_df.groupBy("event_date").agg(F.count("*").alias("rows_before")),
        silver.read().groupBy("event_date").agg(F.count("*").alias("rows_after")),
    ).withColumn("changed", F.col("rows_before") != F.col("rows_after"))


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the files from silver's daily loads and return row and file counts per date."""
    source_df = Snapshot(spark, data_dir).silver
    silver = Sandbox(spark).warehouse.silver
    tasks_per_load = count_salts_per_date(
        spark, count_rows_per_date(source_df, "ingest_date")
    )
    silver.append(
        repartition_by_date(source_df, "ingest_date", tasks_per_load), shuffle=False
    )

    def count_files(alias: str) -> DataFrame:
        return silver.files().groupBy("event_date").agg(F.count("*").alias(alias))

    files_before = materialize(count_files("files_before"))
    compact(silver)
    partition_stats = (
        silver.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ingest_date").alias("n_loads"),
        )
    )
    return _join_counts_by_date(
        partition_stats, files_before, count_files("files_after")
    )


def session_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that the latest load applies to the session table."""
    silver = Snapshot(spark, data_dir).silver
    table = SessionTable(Sandbox(spark).warehouse)
    if latest_date := last_date(silver, "ingest_date"):
        table.catch_up(silver, latest_date - dt.timedelta(days=1))
        table.catch_up(silver, latest_date)
    return table.changes.read().drop("stored_end_second", "update_no", "load_date")


def _describe_table(table: Table) -> DataFrame:
    columns = table.spark.catalog.listColumns(table.catalog_name)
    (partition_column,) = (column.name for column in columns if column.isPartition)
    partition_counts = (
        table.spark.table(table.catalog_name).groupBy(partition_column).count()
    )
    return partition_counts.agg(
        F.lit(partition_column).alias("partition_column"),
        F.lit(len(columns)).alias("n_columns"),
        F.count("*").alias("n_partitions"),
        sum_or_zero("count").alias("n_rows"),
    )


def _try_gold_write(attempt: str, df: DataFrame) -> DataFrame:
    gold = Sandbox(df.sparkSession).warehouse.gold
    try:
        gold.append(df, count_rows_per_date(df))
        committed = True
    except RequiredColumnError:
        committed = False
    return count_nulls(df, gold.required_columns).select(
        F.lit(attempt).alias("attempt"),
        "*",
        F.lit(committed).alias("committed"),
        F.lit(gold.read().count()).cast("long").alias("gold_rows"),
    )


def _join_counts_by_date(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine count DataFrames into one row per ``event_date``, including the null date."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    agg_exprs = [
        sum_or_zero(name).alias(name) for name in df.columns if name != "event_date"
    ]
    return df.groupBy("event_date").agg(*agg_exprs)
