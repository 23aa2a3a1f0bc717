"""Column expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def hash_partition_id(n_partitions: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a partition id from 0 to ``n_partitions - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_partitions)).cast("int")


def explode_partition_ids(n_partitions: Column | int) -> Column:
    """Generate one row per partition id from 0 to ``n_partitions - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions).cast("int") - 1))
