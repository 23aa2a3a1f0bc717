"""Predict the probability that a recently active user returns in the next week."""

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.keys import is_complete
from sessionmill.functions.times import date_literal
from sessionmill.sources.shared import materialize

HISTORY_DAYS = 28
HORIZON_DAYS = 7

_log = logging.getLogger(__name__)


def score_returning_users(
    silver: DataFrame, cutoff: dt.date | None, training_weeks: int = 4
) -> DataFrame:
    """Score how likely users active in the four weeks before ``cutoff`` are to return the next week.

    A logistic regression is trained on earlier weeks whose labels are known by the cutoff. Using
    several weeks keeps one with holidays or missing loads from biasing the base rate. Actions on or
    after the cutoff only populate the ``returned`` label, which can be used to evaluate the scores.
    """
    origins = [-HORIZON_DAYS * week for week in range(1, training_weeks + 1)]
    day_offset = F.datediff("event_date", date_literal(cutoff)).alias("day")
    users = materialize(
        silver.filter(is_complete())
        .select("user_id", day_offset)
        .filter(F.col("day").between(min(origins) - HISTORY_DAYS, HORIZON_DAYS - 1))
        .distinct()
        .groupBy("user_id")
        .agg(
            F.array(*map(_aggregate_history_as_of, origins)).alias("past"),
            _aggregate_history_as_of(0).alias("now"),
        )
    )
    was_active = F.col("active_days") > 0
    score = _fit_return_model(users.select(F.inline("past")).filter(was_active))
    return (
        users.select("user_id", "now.*")
        .filter(was_active)
        .select("user_id", "active_days", "returned", score.alias("return_score"))
    )


def _aggregate_history_as_of(origin: int) -> Column:
    """Aggregate a user's active days into features as of day ``origin`` and a ``returned`` label."""
    days_before = origin - F.col("day")
    in_history = days_before.between(1, HISTORY_DAYS)
    return F.struct(
        F.count_if(in_history).alias("active_days"),
        F.count_if(days_before.between(1, HORIZON_DAYS)).alias("recent_days"),
        F.min(F.when(in_history, days_before)).alias("idle_days"),
        F.bool_or(days_before.between(1 - HORIZON_DAYS, 0)).alias("returned"),
    )


def _feature_columns() -> list[Column]:
    return [
        F.log("active_days"),
        F.col("recent_days") / HORIZON_DAYS,
        F.col("idle_days") / HISTORY_DAYS,
    ]


def _fit_return_model(examples: DataFrame) -> Column:
    """Train on ``examples`` and return a column expression for the return probability."""
    # Collapse duplicates into weighted rows: a few thousand at most, regardless of the user count.
    weighted = materialize(
        examples.groupBy(*examples.columns).count().orderBy(*examples.columns)
    )
    label_counts = dict(weighted.groupBy("returned").sum("count").collect())
    n_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        _log.warning(
            "Fewer than two outcomes to learn from; scoring by the rate of active days"
        )
        return 1 - F.pow(1 - F.col("active_days") / (HISTORY_DAYS + 1), HORIZON_DAYS)

    training_data = weighted.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("returned").cast("double").alias("label"),
        "count",
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / n_examples, standardization=False
    )
    model = estimator.fit(training_data)
    terms = (
        feature * float(weight)
        for feature, weight in zip(_feature_columns(), model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
