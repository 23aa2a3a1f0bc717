"""Silver to gold: assign a session id to every action with a complete event key."""

import datetime as dt
from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS, USER_ACTIONS
from sessionmill.functions.keys import is_complete
from sessionmill.functions.times import epoch_to_date, days_spanned
from sessionmill.operators.dates import collect_distinct_dates, count_rows_per_date
from sessionmill.operators.dealing import TASK_COLUMN, EventPartitioner
from sessionmill.operators.dedup import (
    deduplicate_events_partitioned,
    deduplicate_events,
    exclude_stored_keys,
)
from sessionmill.operators.events import (
    filter_date_range,
    filter_user_actions,
    filter_dates,
)
from sessionmill.operators.layout import PerDate
from sessionmill.operators.repair import (
    get_reassigned_spans,
    get_new_spans,
    relabel,
    relink,
)
from sessionmill.operators.sessions import (
    build_activity_spans,
    assign_session_ids_by_bucket,
    link_spans,
    sessionize,
)
from sessionmill.plans.parameters import DateArgument, RunWindow, parse_date
from sessionmill.plans.settings import require_settings, reset_settings
from sessionmill.schemas import EVENT_KEY, SESSION_KEY
from sessionmill.sources.parallel import run_in_parallel
from sessionmill.sources.shared import broadcast_if_small, materialize
from sessionmill.sources.tables import Table
from sessionmill.sources.warehouse import Warehouse

GoldMode = Literal["replace", "append"]


def load_gold(
    silver: DataFrame,
    warehouse: Warehouse,
    start_date: DateArgument = None,
    end_date: DateArgument = None,
    *,
    mode: GoldMode = "replace",
    gap_seconds: int = GAP_SECONDS,
    sizes: PerDate | None = None,
) -> None:
    """Load the ``silver`` actions in a date range into gold.

    A late-arriving action can change a session's start time, and therefore its id. ``mode``
    controls how rows stored under the old id are handled:

    - ``"replace"`` updates their ids, even outside the range. Gold keeps one row per action, with
      the id that sessionizing the whole table would assign.
    - ``"append"`` never modifies existing rows. The range is sessionized in isolation and new
      (action, id) pairs are inserted, so an action keeps a row for every id it has had.

    The mode and gap are recorded on the first load, and other values are rejected until
    ``rebuild_gold`` resets them. Pass ``sizes``, an estimated row count for every event date that
    may occur, to skip the counting pass.
    """
    loaders = {"replace": _merge_actions, "append": _append_sessions}
    if mode not in loaders:
        raise ValueError(f"mode must be one of {sorted(loaders)}, got {mode!r}")
    rows = filter_date_range(silver, parse_date(start_date), parse_date(end_date))
    if gap_seconds < 0:
        raise ValueError(f"gap_seconds must not be negative, got {gap_seconds}")
    require_settings(warehouse.create().gold, gap_seconds=gap_seconds, mode=mode)
    load_fn = partial(loaders[mode], gold=warehouse.gold, gap_seconds=gap_seconds)
    _load_or_quarantine(rows, load_fn, warehouse, sizes)


def rebuild_gold(
    events: DataFrame,
    warehouse: Warehouse,
    *,
    actions: Collection[str] = USER_ACTIONS,
    gap_seconds: int = GAP_SECONDS,
) -> None:
    """Overwrite all of gold by sessionizing ``events``, which are bronze or silver rows.

    The old rows stay readable until the new ones are written. Later loads may use either mode.
    """

    def overwrite_gold(rows: DataFrame, sizes: PerDate) -> None:
        warehouse.gold.replace_all(gold_rows(rows, gap_seconds), sizes)
        reset_settings(warehouse.gold, gap_seconds=gap_seconds)

    _load_or_quarantine(
        filter_user_actions(events, actions), overwrite_gold, warehouse.create()
    )


def replay_append_runs(
    silver: DataFrame, warehouse: Warehouse, run_dates: Iterable[dt.date]
) -> None:
    """Replay the append-only daily run for each of ``run_dates``, using silver as of that date."""
    for run_date in run_dates:
        window = RunWindow.for_day(run_date)
        silver_as_of = silver.filter(F.col("ingest_date") <= run_date)
        load_gold(
            silver_as_of, warehouse, window.start_date, window.end_date, mode="append"
        )


def gold_rows(rows: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Deduplicate ``rows``, keeping each event's earliest lineage, and assign session ids."""
    return sessionize(deduplicate_events(rows), gap_seconds, copies=rows)


def _build_partitioned_gold_rows(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Like ``gold_rows``, but partitioned for writing. Full rows are shuffled only once."""
    partitioner = EventPartitioner(rows)
    event_keys = partitioner.deal(
        partitioner.thinned(rows.select(*EVENT_KEY), lambda df: df.distinct())
    )
    spans = build_activity_spans(
        event_keys, gap_seconds=gap_seconds, split_by=[TASK_COLUMN]
    )
    linked_spans = partitioner.gather(link_spans(spans, gap_seconds))
    return assign_session_ids_by_bucket(
        deduplicate_events_partitioned(partitioner, rows),
        linked_spans,
        gap_seconds,
        split_by=[TASK_COLUMN],
    )


def _load_or_quarantine(
    rows: DataFrame,
    load_fn: Callable[[DataFrame, PerDate], None],
    warehouse: Warehouse,
    estimated_sizes: PerDate | None = None,
) -> None:
    """Call ``load_fn`` with complete rows and per-date counts; quarantine the rest in parallel."""
    if estimated_sizes:
        dated_sizes = {day: n_rows for day, n_rows in estimated_sizes.items() if day}
        sizes = {True: dated_sizes, False: dict.fromkeys(estimated_sizes, 0)}
    else:
        sizes = {True: {}, False: {}}
        for complete, day, n_rows in (
            rows.groupBy(is_complete(), "event_date").count().collect()
        ):
            sizes[complete][day] = n_rows
    jobs = [partial(load_fn, rows.filter(is_complete()), sizes[True])]
    if sizes[False]:
        quarantine_fn = warehouse.set_aside.insert_first_copies
        jobs.append(partial(quarantine_fn, rows.filter(~is_complete()), sizes[False]))
    run_in_parallel(warehouse.spark, *jobs)


def _append_sessions(
    rows: DataFrame, sizes: PerDate, gold: Table, gap_seconds: int
) -> None:
    stored = gold.read(sizes.keys())
    sessionized = gold_rows(rows.unionByName(stored.drop("session_uid")), gap_seconds)
    gold.append(
        exclude_stored_keys(sessionized, stored, [*EVENT_KEY, "session_uid"]), sizes
    )


def _merge_actions(
    rows: DataFrame, sizes: PerDate, gold: Table, gap_seconds: int
) -> None:
    """Update the stored session ids affected by new actions in ``rows``, then insert the actions.

    This order makes an interrupted merge safe to retry: the actions are still detected as new
    until every updated partition has been written.
    """
    gap_days = days_spanned(gap_seconds)
    stored_dates = gold.partitions()
    if not _get_nearby_dates(sizes, stored_dates, before=gap_days, after=gap_days):
        gold.append(
            _build_partitioned_gold_rows(rows, gap_seconds), sizes, shuffle=False
        )
        return

    existing_actions = gold.read(sizes.keys())
    partitioner = EventPartitioner(rows, existing_actions)
    new_actions = materialize(
        deduplicate_events_partitioned(partitioner, rows, unless_in=existing_actions)
    )
    new_sizes = count_rows_per_date(new_actions)
    if not new_sizes:
        return

    nearby_dates = _get_nearby_dates(
        new_sizes, stored_dates, before=gap_days, after=gap_days
    )
    session_keys = broadcast_if_small(
        new_actions.select(*SESSION_KEY).distinct(), sum(new_sizes.values())
    )
    new_actions = partitioner.gather(new_actions)
    linked_spans = _link_with_stored_sessions(
        new_actions, session_keys, gold, nearby_dates, gap_seconds
    )
    reassigned_spans = get_reassigned_spans(linked_spans)
    if reassigned_sizes := count_rows_per_date(reassigned_spans):
        stored = gold.read(reassigned_sizes.keys())
        reassigned_spans = broadcast_if_small(
            reassigned_spans, sum(reassigned_sizes.values())
        )
        gold.replace_partitions(
            relabel(stored, reassigned_spans, gap_seconds), count_rows_per_date(stored)
        )
    new_spans = partitioner.gather(get_new_spans(linked_spans))
    sessionized = assign_session_ids_by_bucket(
        new_actions, new_spans, gap_seconds, split_by=[TASK_COLUMN]
    )
    gold.append(sessionized, new_sizes, shuffle=False)


def _link_with_stored_sessions(
    new_actions: DataFrame,
    session_keys: DataFrame,
    gold: Table,
    dates: set[dt.date],
    gap_seconds: int,
) -> DataFrame:
    """Link new actions to gold's ``dates``, widening the scan while affected sessions may continue.

    A daily load needs one pass. Otherwise the scanned date range doubles with each pass.
    """
    stored_dates = gold.partitions()
    last_second = F.col("last_second")
    next_action_date = F.explode(
        F.sequence(epoch_to_date(last_second), epoch_to_date(last_second + gap_seconds))
    )
    while True:
        linked_spans = materialize(
            relink(
                gold.read(dates), new_actions, session_keys, gap_seconds, [TASK_COLUMN]
            )
        )
        candidate_dates = linked_spans.select(next_action_date.alias("event_date"))
        unread_dates = collect_distinct_dates(
            filter_dates(candidate_dates, stored_dates - dates)
        )
        if not unread_dates:
            return linked_spans
        dates = dates | _get_nearby_dates(
            unread_dates, stored_dates, before=0, after=len(dates)
        )


def _get_nearby_dates(
    reference_dates: Collection[dt.date],
    candidate_dates: set[dt.date],
    before: int,
    after: int,
) -> set[dt.date]:
    nearby_ordinals = {
        day.toordinal() + offset
        for day in reference_dates
        for offset in range(-before, after + 1)
    }
    return {day for day in candidate_dates if day.toordinal() in nearby_ordinals}
