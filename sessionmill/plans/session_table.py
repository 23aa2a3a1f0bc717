"""A table with one row per session, updated incrementally as late actions arrive."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.keys import is_complete
from sessionmill.functions.times import epoch_to_date, days_spanned
from sessionmill.operators.dates import count_rows_per_date
from sessionmill.operators.dedup import distinct_actions, exclude_stored_keys
from sessionmill.operators.events import filter_dates
from sessionmill.operators.repair import session_changes, diff_sessions
from sessionmill.operators.sessions import build_sessions
from sessionmill.plans.settings import require_settings
from sessionmill.schemas import SESSION_DDL, SESSION_KEY, SESSION_ID_COLUMNS
from sessionmill.sources.shared import materialize_lookup, materialize
from sessionmill.sources.warehouse import Warehouse

_CHANGE_SCHEMA = (
    "user_id string, product_code string, start_second bigint, change_type string, "
    "end_second bigint, n_actions bigint, merged_into bigint, stored_end_second bigint, "
    "update_no bigint, load_date date"
)
# Changes to silver are tracked per (ingest date, event date) pair.
_DATE_PAIR_EXPR = "string(ingest_date) || '/' || string(event_date)"


class SessionTable:
    """Maintain ``sessions``, keyed by user, product and ``start_second``, and a ``changes`` log.

    Sessions are partitioned by end date. New actions can only affect sessions that end after or
    just before them, so a daily update reads only the latest few partitions, regardless of when
    those sessions started.

    A checkpoint records the row count and timestamp checksum of each processed (ingest date, event
    date) pair in silver. New pairs are merged whenever they appear, which covers backfills and
    reruns over wider ranges. If a processed pair has changed, for example after a rollback, all
    sessions are recomputed and only the differences are written.

    Each update logs its changes before applying them. The log serves as a change feed, ordered by
    ``update_no``, and as a write-ahead log that lets the next call resume an interrupted update
    without double-counting actions.
    """

    def __init__(self, warehouse: Warehouse, gap_seconds: int = GAP_SECONDS):
        schema = f"{SESSION_DDL}, end_date date"
        self.sessions = warehouse.derived("sessions", schema, "end_date")
        self.changes = warehouse.derived("session_changes", _CHANGE_SCHEMA, "load_date")
        self.gap_seconds = gap_seconds
        self._progress = self.changes.note("progress")

    def catch_up(self, silver: DataFrame, load_date: dt.date) -> None:
        """Process all ``silver`` actions ingested through the latest ``load_date`` given so far."""
        require_settings(self.sessions, gap_seconds=self.gap_seconds)
        progress = self._progress.read()
        if progress is None:
            self._build(silver, load_date)
            return
        if progress["stage"] != "applied":
            progress = self._carry_out(progress, silver)
        high_water_mark = max(progress["through"], str(load_date))
        update = {
            "stage": "begun",
            "through": high_water_mark,
            "update_no": progress["update_no"] + 1,
        }
        self._carry_out(progress | update, silver)

    def apply(self, changes: DataFrame) -> None:
        """Merge one update's ``changes`` into the sessions table. This is idempotent."""
        upserts = changes.filter(F.col("change_type") != "delete")
        deletes = changes.filter(F.col("change_type") != "insert")
        self.sessions.merge(
            _with_end_date(upserts, "end_second"),
            key=SESSION_ID_COLUMNS,
            deletes=_with_end_date(deletes, "stored_end_second"),
        )

    def _build(self, silver: DataFrame, load_date: dt.date) -> None:
        silver_as_of = _filter_loaded_through(silver, load_date)
        sessions = build_sessions(distinct_actions(silver_as_of), self.gap_seconds)
        self.sessions.replace_all(
            _with_end_date(sessions, "end_second"), count_rows_per_date(silver_as_of)
        )
        progress = {"stage": "applied", "through": str(load_date), "update_no": 0}
        self._progress.write(
            progress | {"counted": _compute_fingerprints(silver_as_of)}
        )

    def _carry_out(self, progress: dict, silver: DataFrame) -> dict:
        """Advance an update through its remaining stages: ``begun``, ``stored``, ``applied``."""
        load_date = dt.date.fromisoformat(progress["through"])
        update_no = progress["update_no"]
        if progress["stage"] == "begun":
            silver_as_of = _filter_loaded_through(silver, load_date)
            current_fingerprints = _compute_fingerprints(silver_as_of)
            if (
                current_fingerprints == progress["counted"]
                and self._progress.read()["stage"] == "applied"
            ):
                return progress
            self._progress.write(progress)
            metadata_columns = {
                "update_no": F.lit(update_no),
                "load_date": F.lit(load_date),
            }
            changes = self._changes(
                silver_as_of, progress["counted"], current_fingerprints
            ).withColumns(metadata_columns)
            previous_changes = self.changes.read([load_date]).filter(
                ~F.col("update_no").eqNullSafe(update_no)
            )
            self.changes.rewrite(
                {load_date}, materialize(previous_changes.unionByName(changes))
            )
            progress = progress | {"stage": "stored", "counted": current_fingerprints}
            self._progress.write(progress)
        self.apply(
            self.changes.read([load_date]).filter(F.col("update_no") == update_no)
        )
        progress = progress | {"stage": "applied"}
        self._progress.write(progress)
        return progress

    def _changes(
        self,
        silver_as_of: DataFrame,
        stored_fingerprints: dict,
        current_fingerprints: dict,
    ) -> DataFrame:
        if any(
            current_fingerprints.get(date_pair) != fingerprint
            for date_pair, fingerprint in stored_fingerprints.items()
        ):
            recomputed_sessions = build_sessions(
                distinct_actions(silver_as_of), self.gap_seconds
            )
            return diff_sessions(self.sessions.read(), recomputed_sessions)

        new_date_pairs = sorted(
            current_fingerprints.keys() - stored_fingerprints.keys()
        )
        event_dates = {
            dt.date.fromisoformat(date_pair.partition("/")[2])
            for date_pair in new_date_pairs
        }
        rows = filter_dates(silver_as_of, event_dates)
        is_new = F.expr(_DATE_PAIR_EXPR).isin(new_date_pairs)
        incoming_actions = distinct_actions(rows.filter(is_new))
        new_actions = materialize(
            exclude_stored_keys(incoming_actions, rows.filter(~is_new))
        )

        first_date = min(event_dates, default=dt.date.max)
        gap_days = days_spanned(self.gap_seconds)
        end_dates = [
            day
            for day in self.sessions.partitions()
            if (first_date - day).days <= gap_days
        ]
        session_keys = materialize_lookup(new_actions.select(*SESSION_KEY).distinct())
        stored = self.sessions.read(end_dates).join(
            session_keys, list(SESSION_KEY), "left_semi"
        )
        return session_changes(stored, new_actions, self.gap_seconds)


def _filter_loaded_through(silver: DataFrame, load_date: dt.date) -> DataFrame:
    return silver.filter(
        (F.col("ingest_date") <= load_date) & is_complete(["event_ts"])
    )


def _compute_fingerprints(silver: DataFrame) -> dict[str, list[int]]:
    """Return each date pair's row count and ``event_ts`` checksum; no other key column is read."""
    checksum = F.sum(F.hash("event_ts"))
    fingerprints = silver.groupBy("ingest_date", "event_date").agg(
        F.array(F.count("*"), checksum)
    )
    return dict(fingerprints.select(F.expr(_DATE_PAIR_EXPR), fingerprints[2]).collect())


def _with_end_date(sessions: DataFrame, epoch_column: str) -> DataFrame:
    return sessions.withColumn("end_date", epoch_to_date(F.col(epoch_column)))
