"""Tests for table schema enforcement, partition rewrites, catalog registration and maintenance."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sessionmill import Warehouse
from sessionmill.plans.gold import gold_rows
from sessionmill.plans.maintenance import compact, remove_duplicates
from sessionmill.queries.tables import silver_compaction
from sessionmill.sources.shared import create_scratch_folder
from sessionmill.sources.tables import RequiredColumnError
from tests.support import (
    DAY,
    list_data_files,
    event,
    january,
    make_loaded_df,
    fetch_sql_rows,
    collect_session_starts,
)


def test_missing_table_reads_as_empty_with_its_schema(warehouse):
    df = warehouse.gold.read()
    assert df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in warehouse.gold.schema
    ]
    assert df.count() == 0


def test_write_matches_columns_by_name_and_casts_types(spark, warehouse):
    df = make_loaded_df(spark, [event(0)])
    string_df = df.select(
        *(F.col(name).cast("string") for name in reversed(df.columns))
    )
    warehouse.silver.append(string_df.withColumn("extra", F.lit(1)))
    assert warehouse.silver.read().collect() == df.collect()


def test_write_error_names_missing_column(spark, warehouse):
    with pytest.raises(AnalysisException, match="session_uid"):
        warehouse.gold.append(make_loaded_df(spark, [event(0)]))


@pytest.mark.parametrize("write", ["append", "replace_partitions", "replace_all"])
def test_null_in_a_required_column_fails_the_whole_write(spark, warehouse, write):
    warehouse.gold.append(gold_rows(make_loaded_df(spark, [event(0)])))
    invalid_df = gold_rows(
        make_loaded_df(spark, [event(1), event(DAY), event(2, product=None)])
    )
    with pytest.raises(RequiredColumnError, match="session_uid"):
        getattr(warehouse.gold, write)(invalid_df)
    assert collect_session_starts(warehouse.gold.read()) == [(0, 0)]


def test_task_output_of_killed_write_is_not_committed_by_next_write(spark, warehouse):
    silver = warehouse.silver
    df = make_loaded_df(spark, [event(0)])
    task_output_dir = (
        silver.folder / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    replace(silver, folder=task_output_dir).append(df)
    assert silver.read().count() == 0
    silver.insert_first_copies(df)
    assert silver.read().count() == 1


def test_null_date_partition_is_excluded_from_bounded_ranges(spark, warehouse):
    silver = warehouse.silver
    silver.append(make_loaded_df(spark, [event(None), event(0), event(DAY)]))
    assert silver.partitions() == {None, january(1), january(2)}
    assert silver.read([None, january(9)]).count() == 1
    assert silver.read_range(None, january(1)).count() == 1
    assert silver.read_range(None, None).count() == 3


def test_tables_support_special_characters_in_root_path(spark, tmp_path):
    silver = Warehouse(spark, str(tmp_path / "env=test" / "löad 100%")).silver
    silver.append(make_loaded_df(spark, [event(0)]))
    incoming_df = make_loaded_df(spark, [event(0), event(1)])
    inserted_df = silver.rows_added_by(lambda: silver.insert_first_copies(incoming_df))
    assert inserted_df.count() == 1
    assert silver.read([january(1)]).count() == 2


def test_catalog_reflects_writes_and_registers_existing_files(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).silver.append(make_loaded_df(spark, [event(0)]))
    warehouse = Warehouse(spark, str(tmp_path), database="adopted").create()
    assert spark.table("adopted.events_silver").count() == 1
    warehouse.silver.append(make_loaded_df(spark, [event(1), event(DAY)]))
    assert spark.table("adopted.events_silver").count() == 3
    warehouse.create().silver.replace_all(make_loaded_df(spark, [event(2 * DAY)]))
    assert spark.table("adopted.events_silver").count() == 1


def test_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database"):
        Warehouse(spark, str(tmp_path), database="a`; b")


def test_scratch_folder_is_created_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert create_scratch_folder(session).path.startswith(str(tmp_path))


def test_deduplication_keeps_earliest_record_and_skips_clean_partitions(
    spark, warehouse
):
    silver = warehouse.silver
    silver.append(make_loaded_df(spark, [event(0), event(None), event(DAY)], day=3))
    silver.append(make_loaded_df(spark, [event(0), event(None), event(None)], day=2))
    clean_partition_files = {
        path for path in list_data_files(silver) if "01-02" in path
    }

    assert remove_duplicates(silver) == {None, january(1)}
    assert dict(silver.read().select("event_date", "ingest_date").collect()) == {
        None: january(2),
        january(1): january(2),
        january(2): january(3),
    }
    assert silver.read().count() == 3
    assert clean_partition_files <= list_data_files(silver)
    assert remove_duplicates(silver) == set()


def test_compaction_preserves_rows_and_splits_large_partitions(spark, warehouse):
    silver = warehouse.silver
    for day in range(1, 5):
        large_partition_events = [event(n, user=f"user {day} {n}") for n in range(2000)]
        silver.append(
            make_loaded_df(
                spark,
                [*large_partition_events, event(None), event(DAY), event(DAY)],
                day,
            )
        )
    rows_before = Counter(silver.read().collect())
    large_partition_bytes = (
        silver.files()
        .filter(F.col("event_date") == january(1))
        .groupBy()
        .sum()
        .first()[0]
    )
    target_bytes = large_partition_bytes // 2 + 1

    assert compact(silver, target_bytes) == {None, january(1), january(2)}
    assert Counter(silver.read().collect()) == rows_before
    file_counts = dict(silver.files().groupBy("event_date").count().collect())
    assert file_counts == {None: 1, january(1): 2, january(2): 1}
    assert compact(silver, target_bytes) == set()


def test_compaction_merges_small_files_in_partition_with_full_size_files(
    spark, warehouse
):
    silver = warehouse.silver
    for day, n_events in enumerate([3000] * 4 + [1] * 5, start=1):
        events = [event(n, user=f"user {day} {n}") for n in range(n_events)]
        silver.append(make_loaded_df(spark, events, day))
    rows_before = Counter(silver.read().collect())
    target_bytes = silver.files().agg(F.max("n_bytes")).first()[0]

    assert compact(silver, target_bytes) == {january(1)}
    assert Counter(silver.read().collect()) == rows_before
    assert all(row.n_bytes > target_bytes / 2 for row in silver.files().collect())
    assert compact(silver, target_bytes) == set()


def test_compaction_report(spark, odd_dir):
    report = silver_compaction(spark, odd_dir).collect()
    expected = fetch_sql_rows(
        odd_dir,
        "SELECT event_date, count(*), count(DISTINCT ingest_date) FROM silver_actions GROUP BY ALL",
    )
    assert Counter(row[:3] for row in report) == Counter(expected)
    assert all(
        row.files_before >= row.n_loads and row.files_after == 1 for row in report
    )
