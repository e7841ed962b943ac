"""Behavioural user segmentation with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    log1p,
)

from trailhouse.functions.times import utc_day
from trailhouse.schemas import FORM_EVENTS, PAGEVIEW
from trailhouse.session import checkpoint_df, checkpoint_with_metrics, run_concurrently
from trailhouse.sources.files import Location

FEATURE_COLUMNS = (
    "page_views",
    "form_events",
    "other_events",
    "sessions",
    "active_days",
)

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost run.
SEEDS = (1, 2, 3)

Centroids = Sequence[Sequence[float]]


def segment_users(events: DataFrame, output: str, segments: int = 5) -> DataFrame:
    """Return each user's features and learned ``segment``. Centroids are saved to ``output/centres.json``."""
    users = checkpoint_df(compute_user_features(events))
    centroids = fit_centroids(users, segments)
    Location(events.sparkSession, f"{output}/centres.json").write_json(centroids)
    return assign_segments(users, centroids)


def load_centroids(spark: SparkSession, output: str) -> Centroids:
    """Load the centroids saved by ``segment_users``, for assigning segments to new users."""
    return Location(spark, f"{output}/centres.json").read_json()


def compute_user_features(events: DataFrame) -> DataFrame:
    """Compute the ``FEATURE_COLUMNS`` counts for each user."""
    views = count_if(col("event_type") == PAGEVIEW)
    forms = count_if(col("event_type").isin(*FORM_EVENTS))
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id", "session_id", utc_day("event_time").alias("day"))
        .agg(
            views.alias("views"),
            forms.alias("forms"),
            (count("*") - views - forms).alias("others"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("views"),
            F.sum("forms"),
            F.sum("others"),
            count_distinct("session_id"),
            count_distinct("day"),
        )
        .toDF("user_id", *FEATURE_COLUMNS)
    )


def fit_centroids(users: DataFrame, segments: int) -> Centroids:
    """Fit centroids on ln(1 + count) features and return them ordered from least to most active.

    Most users share a feature vector with many others, so k-means runs on distinct points weighted by frequency.
    """
    weighted = (
        users.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(array_to_vector(array(*_log_features())).alias("features"), "count")
    )
    points, metrics = checkpoint_with_metrics(weighted, points=count("*"))
    if metrics["points"] <= segments:
        return sorted(
            (point.features.toArray().tolist() for point in points.collect()), key=sum
        )

    def fit_with_seed(seed: int) -> tuple[float, Centroids]:
        model = KMeans(
            k=segments, seed=seed, weightCol="count", maxIter=100, tol=1e-3
        ).fit(points)
        return model.summary.trainingCost, sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )

    return min(
        run_concurrently(
            users.sparkSession, *(partial(fit_with_seed, seed) for seed in SEEDS)
        )
    )[1]


def assign_segments(users: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the index of the nearest centroid as ``segment`` to the output of ``compute_user_features``."""
    distances = array(
        *(
            reduce(add, ((x - c) ** 2 for x, c in zip(_log_features(), centroid)))
            for centroid in centroids
        )
    ).cast("array<double>")
    return users.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _log_features() -> list[Column]:
    return [log1p(name) for name in FEATURE_COLUMNS]
