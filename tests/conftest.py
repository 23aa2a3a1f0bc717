import os
from contextlib import contextmanager

import pytest

from sessionmill import LandingFolder, Warehouse
from sessionmill.sources.tables import Table
from sessionmill.spark import get_session
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings for one test."""
    originals = {}

    def override_settings(settings):
        for name, value in settings.items():
            originals.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_after_one_row(monkeypatch):
    """Return a context manager that makes a table write commit only its earliest row, then fail."""

    @contextmanager
    def simulate_partial_write(table):
        original_write = Table._write

        def write_one_row(target, df, *args, **options):
            if target is not table:
                return original_write(target, df, *args, **options)
            original_write(target, df.orderBy("event_ts").limit(1), *args, **options)
            raise InterruptedError("made-up failure")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_one_row)
            yield

    return simulate_partial_write


def snapshot_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return snapshot_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return snapshot_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return LandingFolder(spark, str(folder))
