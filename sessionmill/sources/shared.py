"""Intermediate results, kept in the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.sources.folders import Folder

_CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_MAX_BROADCAST_ROWS = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, so its source tables can be overwritten."""
    _get_shared_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, an upper bound on the row count, is small enough.

    Adaptive query execution would also broadcast it, but only after shuffling the other join side.
    """
    return F.broadcast(df) if n_rows <= _MAX_BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and broadcast it if it is small."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that all executors can access. It is deleted on application exit."""
    folder = _get_shared_root(spark) / f"sessionmill-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder


def _get_shared_root(spark: SparkSession) -> Folder:
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_CONF_KEY, None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_CONF_KEY} to a folder that all executors can reach"
            )
        root = f"{tempfile.gettempdir()}/sessionmill-{uuid.uuid4().hex}"
        Folder(spark, root).create_temporary()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return Folder(spark, root)
