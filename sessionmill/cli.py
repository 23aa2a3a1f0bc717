"""Command-line interface with one subcommand per job, for use with any scheduler."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from sessionmill import queries
from sessionmill.defaults import GAP_SECONDS, LOOKBACK_DAYS, USER_ACTIONS
from sessionmill.plans.bronze import load_bronze
from sessionmill.plans.daily import backfill, load_day
from sessionmill.plans.gold import load_gold, rebuild_gold
from sessionmill.plans.maintenance import (
    compact,
    remove_stale_session_ids,
    remove_duplicates,
)
from sessionmill.plans.parameters import parse_date
from sessionmill.plans.removal import erase_users, expire_bronze, roll_back_load
from sessionmill.plans.session_table import SessionTable
from sessionmill.plans.silver import load_silver
from sessionmill.reports.layers import audit_layers
from sessionmill.reports.warehouse_audit import CHECKS, read_stored_session
from sessionmill.sources.landing import LandingFolder
from sessionmill.sources.parallel import small_splits
from sessionmill.sources.warehouse import Warehouse
from sessionmill.spark import get_session
from sessionmill.streaming.closed_sessions import ClosedSessions
from sessionmill.streaming.delivery_monitor import DeliveryMonitor
from sessionmill.streaming.layers import stream_bronze, stream_gold, stream_silver
from sessionmill.streaming.usage_windows import UsageWindows

_DATE = {"type": parse_date, "metavar": "YYYY-MM-DD"}

_LAYER_STREAMS = {"bronze": stream_bronze, "silver": stream_silver, "gold": stream_gold}
_LIVE_TABLES = {
    "closed-sessions": ClosedSessions,
    "usage-windows": UsageWindows,
    "delivery-monitor": DeliveryMonitor,
}

# argparse settings for each option, keyed by the command parameter it maps to.
_OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the tables"},
    "database": {"help": "catalog database in which to register the tables"},
    "landing": {"required": True, "help": "folder of the batch files"},
    "time_column": {
        "default": "event_ts",
        "help": "name of the time column in the batch files",
    },
    "run_date": {**_DATE, "required": True, "help": "day that the run is for"},
    "start_date": {**_DATE, "help": "first event date to load"},
    "end_date": {**_DATE, "help": "last event date to load"},
    "as_of": {**_DATE, "help": "batch to load"},
    "first_batch": {**_DATE, "help": "first batch to load"},
    "last_batch": {**_DATE, "help": "last batch to load"},
    "lookback_days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "greatest accepted delay",
    },
    "actions": {
        "nargs": "+",
        "default": USER_ACTIONS,
        "help": "event types caused by users",
    },
    "gap_seconds": {
        "type": int,
        "default": GAP_SECONDS,
        "help": "longest pause in a session",
    },
    "mode": {
        "choices": ["replace", "append"],
        "default": "replace",
        "help": "for outdated ids",
    },
    "load_date": {**_DATE, "required": True, "help": "load to withdraw"},
    "keep_days": {
        "type": int,
        "required": True,
        "help": "days of loads to keep before the latest",
    },
    "users": {
        "required": True,
        "help": "Parquet table with the user_id values to erase",
    },
    "checks": {
        "nargs": "+",
        "choices": [*CHECKS],
        "default": ["profile", "session-ids"],
    },
    "layer": {"choices": ["bronze", "silver", "gold"], "required": True},
    "job": {"choices": [*_LAYER_STREAMS, *_LIVE_TABLES], "required": True},
    "checkpoint": {
        "required": True,
        "help": "folder in which this stream keeps its progress",
    },
    "interval": {
        "help": "such as '10 minutes'; without it, the stream stops when caught up"
    },
    "session_uid": {"required": True, "help": "id of the session"},
    "name": {"required": True, "help": "name of a function in sessionmill.queries"},
    "data": {"required": True, "help": "folder of the snapshot"},
    "output": {
        "help": "new folder for the result as Parquet; without it, the result is shown"
    },
}


def _setup(warehouse):
    """Create the database and layer tables if they do not exist."""
    warehouse.create()


def _bronze(landing, warehouse, start_date, end_date, as_of):
    """Load one batch into bronze, or the whole landing folder if --as-of is omitted."""
    load_bronze(landing, warehouse, start_date, end_date, as_of)


def _silver(warehouse, start_date, end_date, as_of, actions):
    """Load user actions from bronze into silver."""
    bronze = warehouse.bronze.read_range(as_of, as_of)
    load_silver(bronze, warehouse, start_date, end_date, actions=actions)


def _gold(warehouse, start_date, end_date, mode, gap_seconds):
    """Load actions from silver into gold and assign session ids."""
    silver = warehouse.silver.read_range(start_date, end_date)
    load_gold(silver, warehouse, mode=mode, gap_seconds=gap_seconds)


def _rebuild(warehouse, actions, gap_seconds):
    """Rebuild gold from the full silver table."""
    rebuild_gold(
        warehouse.silver.read(), warehouse, actions=actions, gap_seconds=gap_seconds
    )


def _sessions(warehouse, run_date, gap_seconds):
    """Update the session table (one row per session) with loads up to the run date."""
    SessionTable(warehouse, gap_seconds).catch_up(warehouse.silver.read(), run_date)


def _stream(
    job, landing, warehouse, checkpoint, interval, lookback_days, actions, gap_seconds
):
    """Run a streaming job with the business rule options it supports."""
    source = (
        {"silver": warehouse.bronze, "gold": warehouse.silver}
        .get(job, landing)
        .read_stream()
    )
    factory = (_LAYER_STREAMS | _LIVE_TABLES)[job]
    rules = {
        "lookback_days": lookback_days,
        "actions": actions,
        "gap_seconds": gap_seconds,
    }
    kwargs = {
        name: rules[name]
        for name in inspect.signature(factory).parameters
        if name in rules
    }
    with small_splits(warehouse.spark) if job == "bronze" else nullcontext():
        if job in _LAYER_STREAMS:
            query = factory(source, warehouse, checkpoint, interval=interval, **kwargs)
        else:
            query = factory(warehouse, **kwargs).start(source, checkpoint, interval)
        query.awaitTermination()


def _dedup(warehouse):
    """Deduplicate events in silver."""
    remove_duplicates(warehouse.silver)


def _relabel(warehouse, gap_seconds):
    """Deduplicate an append-only gold table to one row per action with its current session id."""
    remove_stale_session_ids(warehouse.gold, gap_seconds)


def _compact(warehouse, layer):
    """Compact a layer's small files."""
    compact(warehouse.layers[layer])


def _expire(warehouse, keep_days, lookback_days, actions):
    """Delete expired bronze rows that are already in silver and cannot recur in a future batch."""
    rules = {"keep_days": keep_days, "lookback_days": lookback_days, "actions": actions}
    expire_bronze(warehouse, **rules).orderBy("ingest_date", ascending=False).show()


def _erase(warehouse, users):
    """Delete all rows for the listed users from every table."""
    reports = erase_users(warehouse, warehouse.spark.read.parquet(users))
    audit_layers(reports, lambda report: report.filter("n_users_erased > 0")).show()


def _audit(warehouse, checks, output):
    """Run read-only audit checks on the warehouse tables."""
    for check in checks:
        _write_or_show(CHECKS[check](warehouse), output and f"{output}/{check}")


def _lookup(warehouse, session_uid, output):
    """Fetch the actions of one session from gold."""
    _write_or_show(
        read_stored_session(warehouse, session_uid).orderBy("event_ts"), output
    )


def _query(name, data, output):
    """Run a named query on a snapshot."""
    registry = get_named_queries()
    if name not in registry:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(registry))}"
        )
    _write_or_show(registry[name](SparkSession.active(), data), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


_COMMANDS = {
    "setup": _setup,
    "daily": load_day,
    "backfill": backfill,
    "bronze": _bronze,
    "silver": _silver,
    "gold": _gold,
    "rebuild": _rebuild,
    "sessions": _sessions,
    "stream": _stream,
    "dedup": _dedup,
    "relabel": _relabel,
    "compact": _compact,
    "expire": _expire,
    "erase": _erase,
    "rollback": roll_back_load,
    "audit": _audit,
    "lookup": _lookup,
    "query": _query,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``sessionmill.queries``, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: function
                for name, function in members
                if function.__module__ == module.name and not name.startswith("_")
            }
    return registry


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's options from its handler's signature."""
    extra_options = {"warehouse": ["database"], "landing": ["time_column"]}
    parser = argparse.ArgumentParser(prog="sessionmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, handler in _COMMANDS.items():
        summary = handler.__doc__.splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        for param in inspect.signature(handler).parameters:
            for name in (param, *extra_options.get(param, [])):
                subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    handler = _COMMANDS[args.pop("command")]
    spark = get_session()
    if "warehouse" in args:
        warehouse = Warehouse(spark, args["warehouse"], args.pop("database"))
        args["warehouse"] = warehouse.create() if warehouse.database else warehouse
    if "landing" in args:
        time_column = args.pop("time_column")
        args["landing"] = LandingFolder(spark, args["landing"], time_column)
    handler(**args)
