"""Separate within-session and between-session pauses with a two-component log-normal mixture."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.keys import is_complete
from sessionmill.operators.sequences import active_seconds, compute_pauses
from sessionmill.sources.shared import broadcast_if_small, materialize

# Typical within-session and between-session pauses, in seconds, used to initialize the fit.
_INITIAL_PAUSES = {"short": 30, "long": 10_000}
_MIN_VARIANCE = 0.01
# Prevents division by zero when a component has no pauses assigned to it.
_MIN_RESPONSIBILITY = 1e-300


def fit_pause_mixture(
    silver: DataFrame, iterations: int = 20, min_gaps: int = 100
) -> DataFrame:
    """Fit a mixture per product by expectation-maximization and return its log-scale parameters.

    A good inactivity gap lies between the two components. Pauses are pre-aggregated by exact
    duration, so each iteration is a single aggregation over those counts.
    """
    pauses = compute_pauses(active_seconds(silver.filter(is_complete())))
    counts = materialize(pauses.groupBy("product_code", "pause_seconds").count())
    params = counts.groupBy("product_code").agg(F.sum("count").alias("n_gaps"))
    for name, pause in _INITIAL_PAUSES.items():
        initial = {"weight": 0.5, "mean": math.log(pause), "variance": 1.0}
        params = params.withColumns(
            {f"{name}_{param}": F.lit(value) for param, value in initial.items()}
        )
    params = materialize(params.filter(F.col("n_gaps") >= min_gaps))
    n_products = params.count()
    for _ in range(iterations if n_products else 0):
        counts_with_params = counts.join(
            broadcast_if_small(params, n_products), "product_code"
        )
        params = materialize(_run_em_step(counts_with_params))
    return params.drop("long_weight")


def _run_em_step(counts_with_params: DataFrame) -> DataFrame:
    """Run one EM iteration per product on pause counts joined with the current parameters."""
    # Center the moments on the current means to keep the variance numerically stable.
    residual = {name: f"(ln(pause_seconds) - {name}_mean)" for name in _INITIAL_PAUSES}
    log_density = {
        name: f"(ln({name}_weight) - (ln({name}_variance) + pow({value}, 2) / {name}_variance) / 2)"
        for name, value in residual.items()
    }
    estimates = []
    for component, other in (("short", "long"), ("long", "short")):
        odds_against = f"exp({log_density[other]} - {log_density[component]})"
        soft_count = f"greatest(count / (1 + {odds_against}), {_MIN_RESPONSIBILITY})"
        shift = f"sum({soft_count} * {residual[component]}) / sum({soft_count})"
        variance = f"sum({soft_count} * pow({residual[component]}, 2)) / sum({soft_count}) - pow({shift}, 2)"
        estimates += [
            f"sum({soft_count}) / n_gaps AS {component}_weight",
            f"max({component}_mean) + {shift} AS {component}_mean",
            f"greatest({variance}, double({_MIN_VARIANCE})) AS {component}_variance",
        ]
    return counts_with_params.groupBy("product_code", "n_gaps").agg(
        *map(F.expr, estimates)
    )
