"""Event deduplication strategies. All of them compare keys null-safely.

Large groups of duplicates are either pre-aggregated before the shuffle or salted, so an event that
was sent a billion times does not end up in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.functions.keys import is_complete, key_hash
from sessionmill.operators.dealing import (
    TASK_COLUMN,
    EventPartitioner,
    sort_by_user_hour,
)
from sessionmill.operators.events import with_event_date
from sessionmill.schemas import EVENT_KEY

# The event key with the timestamp first, since it decides almost every sort comparison.
_SORTED_KEY = ("event_ts", "user_id", "event_id", "product_code")

_LINEAGE_COLUMNS = ("ingest_ts", "source_file", "ingest_date")

# One salt per bit of a long, so a set of salts fits in a bitmask.
_N_SALTS = 64


def distinct_actions(df: DataFrame) -> DataFrame:
    """Return the distinct event keys that have no null fields."""
    return df.filter(is_complete()).select(*EVENT_KEY).distinct()


def get_first_arrivals(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per complete event key, with its ``event_date`` and earliest ``ingest_date``.

    ``extra_columns`` are also retained and must be identical across duplicates of an event.
    """
    min_ingest_date = F.min("ingest_date").alias("ingest_date")
    return with_event_date(
        df.filter(is_complete())
        .groupBy(*EVENT_KEY, *extra_columns)
        .agg(min_ingest_date)
    )


def deduplicate_events(df: DataFrame, unless_in: DataFrame | None = None) -> DataFrame:
    """Deduplicate by event key, keeping the first lineage by ``ingest_ts``, then ``source_file``.

    Keys present in ``unless_in`` are excluded. They go through the same aggregation, which avoids
    a join and an extra shuffle.
    """
    lineage = "struct(ingest_ts, source_file, ingest_date) AS lineage"
    candidates = df.selectExpr(*EVENT_KEY, lineage)
    if unless_in is not None:
        candidates = candidates.unionByName(
            unless_in.select(*EVENT_KEY), allowMissingColumns=True
        )
    return with_event_date(
        candidates.groupBy(*_SORTED_KEY)
        .agg(
            F.min("lineage").alias("lineage"),
            F.bool_and(F.isnotnull("lineage")).alias("is_new"),
        )
        .filter("is_new")
        .select(*EVENT_KEY, "lineage.*")
    )


def deduplicate_events_partitioned(
    partitioner: EventPartitioner, df: DataFrame, unless_in: DataFrame | None = None
) -> DataFrame:
    """Like ``deduplicate_events``, but partitioned by ``partitioner`` and with ``TASK_COLUMN``."""
    sort_columns = ["is_new", *_LINEAGE_COLUMNS]
    candidates = df.select(*EVENT_KEY, F.lit(True).alias("is_new"), *_LINEAGE_COLUMNS)
    if unless_in is not None:
        existing_keys = unless_in.select(*EVENT_KEY, F.lit(False).alias("is_new"))
        candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)

    def deduplicate_skewed(skewed_df: DataFrame) -> DataFrame:
        first_per_key = skewed_df.groupBy(*_SORTED_KEY).agg(
            F.min(F.struct(*sort_columns)).alias("first")
        )
        return first_per_key.select(*EVENT_KEY, "first.*")

    row_number = F.row_number().over(
        Window.partitionBy(*EVENT_KEY, TASK_COLUMN).orderBy(*sort_columns)
    )
    return with_event_date(
        partitioner.deal(partitioner.thinned(candidates, deduplicate_skewed))
        .withColumn("place", row_number)
        .filter("place = 1 AND is_new")
        .select(*EVENT_KEY, *_LINEAGE_COLUMNS, TASK_COLUMN)
    )


def exclude_stored_keys(
    df: DataFrame, stored_df: DataFrame, key_columns: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored_df``.

    ``stored_df`` may contain any number of duplicate keys. If ``df`` does, use
    ``get_first_deliveries`` instead.
    """
    # Structs compare null-safely, and the distinct and the join share one shuffle on them.
    # The hash is only a cheap sort prefix for the sort-merge join. Stored keys are never
    # broadcast, as they are many times larger than their compressed files suggest.
    digest = key_hash(key_columns)
    key_struct = F.struct(*key_columns)
    stored_keys = (
        stored_df.select(digest.alias("_digest"), key_struct.alias("_key"))
        .distinct()
        .hint("merge")
    )
    return df.join(
        stored_keys,
        (digest == F.col("_digest")) & (key_struct == F.col("_key")),
        "left_anti",
    )


def get_first_deliveries(
    df: DataFrame, load_order: Column, stored_df: DataFrame
) -> DataFrame:
    """Return the rows that applying the loads in ``df`` to ``stored_df`` in order would insert.

    ``load_order`` ranks the load that each row belongs to. For a key that is not yet stored, all
    rows from its earliest load are kept, including duplicates. Rows from later loads are dropped.

    Only conflicting keys are joined back to ``df``. Because duplicates must be preserved, the join
    is salted by ``row_index``, and each key is replicated only for the salts that its rows use.
    """
    salt = f"int(row_index % {_N_SALTS})"
    incoming_keys = df.select(
        *EVENT_KEY, load_order.alias("load"), F.expr(salt).alias("salt")
    )
    all_keys = incoming_keys.unionByName(
        stored_df.select(*EVENT_KEY), allowMissingColumns=True
    )
    conflicting_keys = (
        all_keys.groupBy(*(F.col(name).alias(f"_{name}") for name in EVENT_KEY))
        .agg(
            F.bool_or(F.isnull("load")).alias("_stored"),
            F.min("load").alias("_first_load"),
            F.max("load").alias("_last_load"),
            F.expr("bit_or(shiftleft(1L, salt))").alias("_salts"),
        )
        .filter("_first_load IS NOT NULL AND (_stored OR _first_load < _last_load)")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1))))
        .filter("getbit(_salts, _salt) = 1")
    )
    keys_match = " AND ".join(f"{name} <=> _{name}" for name in _SORTED_KEY)
    is_redelivery = F.col("_stored") | (load_order > F.col("_first_load"))
    return df.join(
        conflicting_keys,
        F.expr(f"{keys_match} AND {salt} = _salt") & is_redelivery,
        "left_anti",
    )


def get_first_deliveries_partitioned(
    df: DataFrame, load_order: Column, stored_df: DataFrame
) -> DataFrame:
    """Like ``get_first_deliveries``, but shuffles once into even partitions of few dates each."""
    partitioner = EventPartitioner(df, stored_df)
    load_rank = F.col("_load")
    candidates = sort_by_user_hour(df).withColumn("_load", load_order)
    candidates = candidates.unionByName(
        stored_df.select(*EVENT_KEY), allowMissingColumns=True
    )

    def deduplicate_skewed(skewed_df: DataFrame) -> DataFrame:
        return get_first_deliveries(
            skewed_df.filter(load_rank.isNotNull()),
            load_rank,
            partitioner.crowded(stored_df),
        )

    # Stored keys have a null load. Nulls sort first, so no row of such a key equals the first load.
    first_load = F.first(load_rank).over(
        Window.partitionBy(*EVENT_KEY, TASK_COLUMN).orderBy(load_rank)
    )
    return (
        partitioner.deal(
            partitioner.thinned(candidates, deduplicate_skewed), "row_index"
        )
        .withColumn("_is_first", load_rank == first_load)
        .filter("_is_first")
        .select(*df.columns)
    )
