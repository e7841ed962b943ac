"""Train and score the models on a dataset directory. Artifacts are written to a new staging directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhouse.plans.models import (
    bots,
    churn,
    conversion,
    devices,
    forecast,
    recommendations,
    segments,
)
from trailhouse.session import new_staging_dir
from trailhouse.sources.datasets import stored_events, stored_identifies


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active user's probability of being inactive for two weeks."""
    return churn.predict_churn(
        stored_events(spark, data_dir), new_staging_dir(spark, "churn")
    )


def predict_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent session's probability of ending in an order, as of the end of its first minute."""
    output = new_staging_dir(spark, "conversion")
    return conversion.predict_session_conversion(stored_events(spark, data_dir), output)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five behavioural segments."""
    return segments.segment_users(
        stored_events(spark, data_dir), new_staging_dir(spark, "segments")
    )


def recommend_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen product pages for each user."""
    output = new_staging_dir(spark, "recommendations")
    return recommendations.recommend_product_pages(
        stored_events(spark, data_dir), output
    )


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly event counts per host for the last week, training on earlier weeks."""
    return forecast.forecast_hourly_traffic(
        stored_events(spark, data_dir), new_staging_dir(spark, "forecast")
    )


def detect_bot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for bot activity and report the contributing signals."""
    return bots.detect_bot_sessions(stored_events(spark, data_dir))


def match_unlinked_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match IDs that never signed in to their likely owners."""
    return devices.match_unlinked_devices(
        stored_events(spark, data_dir),
        stored_identifies(spark, data_dir),
        new_staging_dir(spark, "devices"),
    )
