"""Test that every query with reference SQL returns exactly the same result as that SQL."""

import importlib
import importlib.util

import pytest

from sessionmill.cli import get_named_queries
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import assert_matches_sql

QUERIES = get_named_queries()


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_snapshot(snapshot_dir, n_bursts=0)
    return str(snapshot_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql(spark, small_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), small_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_timezone_without_auto_broadcast(
    spark, odd_dir, with_settings, name
):
    with_settings(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_matches_sql(result_df, empty_dir, get_reference_sql(name))
    elif name == "approx_layer_audit":
        assert [row[1:] for row in result_df.collect()] == [(0, 0, 0)] * 3
    else:
        assert result_df.collect() == []
