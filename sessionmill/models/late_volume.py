"""Forecast final event counts for dates that can still receive late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionmill.defaults import LOOKBACK_DAYS
from sessionmill.functions.lateness import is_accepted
from sessionmill.functions.times import date_literal
from sessionmill.reports.deliveries import count_first_arrivals


def forecast_late_volume(
    deliveries: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Extrapolate each open date's count from the product's historical completeness at that age.

    Training dates are those whose entire lookback window is covered by the delivered batches.
    ``expected_total`` is null if none of their events had arrived by that age.
    """
    bounds = deliveries.agg(F.min("batch_date"), F.max("batch_date")).first()
    first_batch, last_batch = map(date_literal, bounds)
    accepted = deliveries.filter(
        is_accepted(lookback_days) & F.isnotnull("product_code")
    )

    is_training = F.col("event_date").between(
        first_batch, F.date_sub(last_batch, lookback_days)
    )
    cumulative_arrivals = F.array(
        *(
            F.sum(
                F.when(
                    is_training & (F.col("delay_days") <= age_days), F.col("n_events")
                )
            ).over(Window.partitionBy("product_code"))
            for age_days in range(lookback_days + 1)
        )
    )
    age_days = F.datediff(last_batch, "event_date")
    curve = F.col("curve")
    expected_total = (
        F.col("n_seen").cast("double") * curve[lookback_days] / curve[age_days]
    )
    return (
        count_first_arrivals(accepted, "product_code")
        .withColumn("curve", cumulative_arrivals)
        .filter(age_days < lookback_days)
        .groupBy("product_code", "event_date", "curve")
        .agg(F.sum("n_events").alias("n_seen"))
        .select(
            "product_code",
            "event_date",
            "n_seen",
            expected_total.alias("expected_total"),
        )
    )
