"""Bronze to silver: filter to user actions and deduplicate."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import USER_ACTIONS
from sessionmill.operators.events import filter_date_range, filter_user_actions
from sessionmill.operators.layout import PerDate
from sessionmill.plans.parameters import DateArgument, parse_date
from sessionmill.sources.warehouse import Warehouse


def load_silver(
    bronze: DataFrame,
    warehouse: Warehouse,
    start_date: DateArgument = None,
    end_date: DateArgument = None,
    as_of: DateArgument = None,
    *,
    actions: Collection[str] = USER_ACTIONS,
    sizes: PerDate | None = None,
) -> None:
    """Insert the user actions from ``bronze`` that are not already in silver.

    The range filters by event date and ``as_of`` by ingest date; with neither, all rows are
    processed. Among duplicates, the earliest ingested row supplies the lineage. Pass ``sizes``, an
    estimated row count for every event date that may occur, to skip the counting pass.
    """
    rows = filter_date_range(bronze, parse_date(start_date), parse_date(end_date))
    if load_date := parse_date(as_of):
        rows = rows.filter(F.col("ingest_date") == load_date)
    warehouse.create().silver.insert_first_copies(
        filter_user_actions(rows, actions), sizes
    )
