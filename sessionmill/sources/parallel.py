"""Run independent Spark jobs concurrently, so that small ones do not leave the cluster idle."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8
_CONF_LOCK = RLock()
_SPLIT_SIZE_CONF_KEY = "spark.sql.files.maxPartitionBytes"
# Events are about 25 times larger in an in-memory sort than on disk.
_SORT_SPLIT_BYTES = 8 * 1024 * 1024


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs concurrently and return their results. Wait for all before raising the first error."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(_inherit_job_group(spark, job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def session_setting(
    spark: SparkSession, name: str, value: int | None
) -> Iterator[None]:
    """Temporarily override a session setting, unless ``value`` is None.

    A lock serializes threads, so that none resets another's override or restores a stale value.
    """
    if value is None:
        yield
        return
    with _CONF_LOCK, _override_conf(spark, name, spark.conf.get(name, None), value):
        yield


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size of jobs and streams, so that tasks can sort in memory.

    An existing smaller size is kept. No lock is taken, because a stream runs in its own thread.
    """
    original = spark.conf.get(_SPLIT_SIZE_CONF_KEY, None)
    if original is not None and _parse_byte_size(original) <= _SORT_SPLIT_BYTES:
        yield
        return
    with _override_conf(spark, _SPLIT_SIZE_CONF_KEY, original, _SORT_SPLIT_BYTES):
        yield


@contextmanager
def _override_conf(
    spark: SparkSession, name: str, original: str | None, value: int
) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``128m``, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _inherit_job_group(
    spark: SparkSession, job: Callable[[], object]
) -> Callable[[], object]:
    """Propagate the caller's job group for cancellation. Only takes effect in pinned thread mode."""
    decorator = inheritable_thread_target(spark)
    return decorator(job) if callable(decorator) else job
