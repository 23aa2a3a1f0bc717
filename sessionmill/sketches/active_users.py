"""Approximate active user counts over any date range, using one sketch per product and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.keys import is_complete
from sessionmill.operators.dates import collect_distinct_dates
from sessionmill.operators.events import with_event_date
from sessionmill.sketches.estimates import build_hll_sketch, estimate_union_cardinality
from sessionmill.sources.warehouse import Warehouse


class ActiveUserSketches:
    """A table of HyperLogLog sketches of active users, at most 8 KB each."""

    def __init__(self, warehouse: Warehouse):
        schema_ddl = "product_code string, event_date date, users binary"
        self.table = warehouse.derived("active_user_sketches", schema_ddl, "event_date")

    def add(self, actions: DataFrame) -> None:
        """Merge the users in ``actions`` into the sketches. Safe for late or duplicate actions."""
        valid_actions = with_event_date(actions.filter(is_complete()))
        self.table.replace_partitions(
            valid_actions.groupBy("product_code", "event_date")
            .agg(build_hll_sketch(F.col("user_id")).alias("users"))
            .unionByName(self.table.read(collect_distinct_dates(valid_actions)))
            .groupBy("product_code", "event_date")
            .agg(F.hll_union_agg("users").alias("users"))
        )

    def rolling(self, window_days: Sequence[int] = (1, 7, 28)) -> DataFrame:
        """Estimate active users per product over rolling windows ending on each active date."""
        age = F.col("age")
        estimates = [
            estimate_union_cardinality(F.when(age < days, F.col("users"))).alias(
                f"approx_users_{days}d"
            )
            for days in window_days
        ]
        return (
            self.table.read()
            .withColumn(
                "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
            )
            .groupBy("product_code", F.date_add("event_date", age).alias("event_date"))
            .agg(F.min(age).alias("least_age"), *estimates)
            .filter(F.col("least_age") == 0)
            .drop("least_age")
        )
