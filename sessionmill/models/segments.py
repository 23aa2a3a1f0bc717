"""Segment users by activity frequency and session duration."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.defaults import GAP_SECONDS
from sessionmill.reports.users import compute_daily_activity
from sessionmill.sources.shared import materialize

_FEATURE_COLUMNS = ("active_days", "n_sessions", "mean_seconds")

# A fit with a higher fraction of unexplained variance is treated as a poor local optimum.
_GOOD_FIT_THRESHOLD = 0.3
_MAX_RANDOM_STARTS = 5


def segment_users(
    silver: DataFrame,
    n_segments: int = 4,
    gap_seconds: int = GAP_SECONDS,
    seed: int = 0,
) -> DataFrame:
    """Return each user's features and k-means ``segment``, numbered from least to most active."""
    users = materialize(
        compute_daily_activity(silver, gap_seconds)
        .groupBy("user_id")
        .agg(
            F.count_distinct("event_date").alias("active_days"),
            F.sum("n_sessions").alias("n_sessions"),
            (F.sum("seconds") / F.sum("n_sessions")).alias("mean_seconds"),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    user_features = users.withColumn(
        "features", array_to_vector(_standardize_log_features(users))
    )
    model = _fit_kmeans(user_features, n_segments, seed)
    activity_scores = [centroid.sum() for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(activity_scores)), key=activity_scores.__getitem__
    )
    segment_ids = F.lit(
        [ranked_clusters.index(cluster) for cluster in range(len(activity_scores))]
    )
    return model.transform(user_features).select(
        *users.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _fit_kmeans(user_features: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    """Fit k-means with random restarts and return the first good fit, or else the lowest-cost one."""
    # The block solver fails when there are fewer distinct points than segments.
    estimator = KMeans(k=n_segments, maxIter=50, tol=0.005, solver="row")
    models = []
    for attempt in range(_MAX_RANDOM_STARTS):
        model = estimator.setSeed(seed + attempt).fit(user_features)
        models.append(model)
        if (
            model.summary.trainingCost
            <= _GOOD_FIT_THRESHOLD * len(_FEATURE_COLUMNS) * user_features.count()
        ):
            break
    return min(models, key=lambda candidate: candidate.summary.trainingCost)


def _standardize_log_features(users: DataFrame) -> Column:
    """Return feature z-scores over all ``users``, applying log1p first to dampen heavy users."""
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    stats = users.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    return F.array(
        *(
            (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
            for value, (mean, stddev) in zip(log_features, stats)
        )
    )
