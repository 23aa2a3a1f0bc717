"""Predict the next action in a session, or the end of the session."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.functions.aggregates import most_frequent, sum_or_zero
from sessionmill.functions.times import date_literal, epoch_to_date, date_to_epoch
from sessionmill.operators.dedup import distinct_actions
from sessionmill.operators.sequences import with_neighbours
from sessionmill.schemas import EVENT_KEY
from sessionmill.sources.shared import materialize_lookup, materialize

END_OF_SESSION = "end"

_START_OF_SESSION = "start"
_CONTEXT_COLUMNS = ["product_code", "previous_step", "event_id"]

# Standard deviations by which a context's top next step must beat the general rule to override it.
_MIN_MARGIN = 3


@dataclass(frozen=True)
class NextActionModel:
    """A Markov model with backoff from specific contexts to general rules.

    ``rules`` maps each action type to its most frequent next step. ``exceptions`` overrides a rule
    for a given product and previous action, but only where the difference in the training data is
    significant. Unseen action types use ``fallback``.
    """

    exceptions: DataFrame
    rules: DataFrame
    fallback: str
    gap_seconds: int

    @classmethod
    def train(
        cls, silver: DataFrame, before: dt.date | None, gap_seconds: int = GAP_SECONDS
    ) -> NextActionModel:
        """Train the model on actions dated earlier than ``before``."""
        cutoff = date_literal(before)
        # Exclude actions within one session gap of the cutoff, as their next step is not yet known.
        counts = materialize(
            _build_transitions(silver.filter(F.col("event_date") < cutoff), gap_seconds)
            .filter(F.col("epoch_second") < date_to_epoch(cutoff) - gap_seconds)
            .groupBy(*_CONTEXT_COLUMNS, "next_step")
            .count()
        )
        top_next_step = most_frequent("next_step", "count")

        def build_rules(*group_cols: str) -> DataFrame:
            totals = counts.groupBy(*group_cols, "next_step").agg(
                F.sum("count").alias("count")
            )
            return totals.groupBy(*group_cols).agg(top_next_step.alias("rule"))

        rules = materialize_lookup(build_rules("event_id"))
        n_top = F.max("count")
        n_rule = sum_or_zero("count", where=F.col("next_step") == F.col("rule"))
        is_significant = n_top - n_rule > _MIN_MARGIN * F.sqrt(n_top + n_rule)
        exceptions = (
            counts.join(rules, "event_id")
            .groupBy(*_CONTEXT_COLUMNS)
            .agg(F.when(is_significant, top_next_step).alias("exception"))
            .filter(F.isnotnull("exception"))
        )
        fallback = build_rules().fillna(END_OF_SESSION).first().rule
        return cls(materialize_lookup(exceptions), rules, fallback, gap_seconds)

    def predict(self, silver: DataFrame, since: dt.date | None) -> DataFrame:
        """Return the actual and predicted next step for each action on or after ``since``."""
        start_epoch = date_to_epoch(date_literal(since))
        events = silver.filter(
            F.col("event_date") >= epoch_to_date(start_epoch - self.gap_seconds)
        )
        prediction = F.coalesce("exception", "rule", F.lit(self.fallback))
        return (
            _build_transitions(events, self.gap_seconds)
            .filter(F.col("epoch_second") >= start_epoch)
            .join(self.exceptions, _CONTEXT_COLUMNS, "left")
            .join(self.rules, "event_id", "left")
            .select(*EVENT_KEY, "next_step", prediction.alias("predicted_step"))
        )


def _build_transitions(silver: DataFrame, gap_seconds: int) -> DataFrame:
    previous_step = F.when(
        F.col("pause_seconds") <= gap_seconds, F.col("previous_event_id")
    )
    return with_neighbours(
        distinct_actions(silver), 1, gap_seconds, copies=silver
    ).withColumns(
        {
            "previous_step": previous_step.otherwise(_START_OF_SESSION),
            "next_step": F.coalesce(F.col("next_event_ids")[0], F.lit(END_OF_SESSION)),
        }
    )
