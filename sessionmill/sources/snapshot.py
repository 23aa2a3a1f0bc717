"""A warehouse and its pending deliveries, exported as one Parquet dataset per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from sessionmill import schemas
from sessionmill.operators.events import with_event_date

_DELIVERIES_SCHEMA = StructType(
    [*schemas.LANDING, StructField("batch_date", DateType())]
)
_LOAD_RUNS_SCHEMA = (
    "run_id bigint, run_date date, start_date string, end_date string, as_of string"
)
_EVENT_TYPES_SCHEMA = "event_id string, is_user_action boolean"


@dataclass(frozen=True)
class Snapshot:
    """The exported tables in ``folder``, each named ``<table>.parquet``.

    Jobs look up events by date, so the three layers recompute ``event_date`` from the timestamp
    instead of trusting the export. ``table`` returns the rows unmodified.
    """

    spark: SparkSession
    folder: str

    @property
    def deliveries(self) -> DataFrame:
        """``landing_events``: the rows of all landing batches, each with its ``batch_date``."""
        return self.table("landing_events", _DELIVERIES_SCHEMA)

    @property
    def bronze(self) -> DataFrame:
        return with_event_date(self.table("bronze_events", schemas.BRONZE))

    @property
    def silver(self) -> DataFrame:
        return with_event_date(self.table("silver_actions", schemas.SILVER))

    @property
    def gold(self) -> DataFrame:
        return with_event_date(self.table("gold_actions", schemas.GOLD))

    @property
    def layers(self) -> dict[str, DataFrame]:
        return {
            "landing": self.deliveries,
            "bronze": self.bronze,
            "silver": self.silver,
        }

    @property
    def load_runs(self) -> DataFrame:
        """The requested load runs, with their date parameters as unparsed strings."""
        return self.table("load_runs", _LOAD_RUNS_SCHEMA)

    @property
    def event_types(self) -> DataFrame:
        return self.table("event_types", _EVENT_TYPES_SCHEMA)

    def user_actions(self) -> list[str]:
        """Return the event types that are configured as user actions."""
        action_types = self.event_types.filter("is_user_action").select("event_id")
        return [event_id for (event_id,) in action_types.collect()]

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table by name. If ``schema`` is omitted, it is inferred from the files."""
        return self.spark.read.load(f"{self.folder}/{name}.parquet", "parquet", schema)
