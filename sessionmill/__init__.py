"""Sessionization of late-arriving usage events with plain PySpark and Parquet."""

from sessionmill.operators.sessions import sessionize
from sessionmill.plans.bronze import load_bronze
from sessionmill.plans.daily import backfill, load_day
from sessionmill.plans.gold import load_gold, rebuild_gold
from sessionmill.plans.silver import load_silver
from sessionmill.sources.landing import LandingFolder
from sessionmill.sources.warehouse import Warehouse

__all__ = [
    "LandingFolder",
    "Warehouse",
    "backfill",
    "load_bronze",
    "load_day",
    "load_gold",
    "load_silver",
    "rebuild_gold",
    "sessionize",
]
