"""Product analytics reports, run with default parameters against a dataset's stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from trailhouse.plans.analytics import (
    activity,
    attribution,
    audiences,
    experiments,
    forms,
    journeys,
    pages,
    properties,
    revenue,
    sessions,
    sketches,
)
from trailhouse.session import new_staging_dir, stage_as_parquet
from trailhouse.sources.datasets import DATASET_LOAD, stored_events


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and sessions per day and event type."""
    return activity.daily_activity(stored_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for each day."""
    return activity.rolling_active_users(stored_events(spark, data_dir))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return activity.returning_users(stored_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate for every subsequent week."""
    return activity.retention_cohorts(stored_events(spark, data_dir))


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by browser, major version and device type."""
    return activity.device_breakdown(stored_events(spark, data_dir))


def profile_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and value types of each property column, and suggest a data type."""
    return properties.profile_properties(stored_events(spark, data_dir))


def top_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values per event type and property."""
    return properties.top_property_values(stored_events(spark, data_dir))


def event_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by event type, host and plan, including all subtotals."""
    return properties.segment_cube(stored_events(spark, data_dir))


def behavioral_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export users who recently added several products and have not ordered since."""
    return stage_as_parquet(
        audiences.undecided_shoppers(stored_events(spark, data_dir)), "audience"
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events for a 10% sample of users and return a summary per sampled user."""
    sample = stage_as_parquet(
        audiences.sample_by_user(stored_events(spark, data_dir)), "sample"
    )
    return sample.groupBy("user_id").agg(
        count("*").alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's time range, activity counts, and first and last paths."""
    return sessions.session_summary(stored_events(spark, data_dir))


def split_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps longer than 30 minutes."""
    return sessions.split_visits(stored_events(spark, data_dir))


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and order rate per referring site."""
    return sessions.referrer_sources(stored_events(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views overall, per host and for each host's top three paths."""
    return pages.top_pages(stored_events(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and time spent per page."""
    return pages.page_engagement(stored_events(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visitors' page-to-page transitions."""
    return pages.page_transitions(stored_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the observed navigation graph."""
    return pages.page_importance(stored_events(spark, data_dir))


def form_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, completed and abandoned attempts per form."""
    return forms.form_abandonment(stored_events(spark, data_dir))


def form_field_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time from focus to blur per form."""
    return forms.form_field_dwell(stored_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who reach each purchase funnel step within a day of a page view."""
    return journeys.conversion_funnel(stored_events(spark, data_dir))


def paths_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last four pages viewed before a sign-up."""
    return journeys.paths_to_conversion(stored_events(spark, data_dir))


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two to four event types that occur in at least 1% of sessions."""
    return journeys.frequent_event_sequences(stored_events(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day and currency."""
    return revenue.daily_revenue(stored_events(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per user for each weekly cohort."""
    return revenue.cohort_revenue(stored_events(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to campaigns using first-touch, last-touch and linear models."""
    return attribution.campaign_attribution(stored_events(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's removal effect on the probability of an order."""
    return attribution.markov_attribution(stored_events(spark, data_dir))


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and z-score for each experiment arm."""
    return experiments.experiment_results(stored_events(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly unique users per host from stored daily sketches."""
    daily_sketches = sketches.UniqueUserSketches(
        spark, new_staging_dir(spark, "sketches")
    )
    daily_sketches.add(stored_events(spark, data_dir), DATASET_LOAD)
    return daily_sketches.unique_users()


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of hosts."""
    return sketches.audience_overlap(stored_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, sessions, IP addresses and paths that account for at least 0.5% of events."""
    return sketches.heavy_hitters(stored_events(spark, data_dir))
