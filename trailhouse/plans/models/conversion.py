"""Predict from a session's first minute whether it will later convert to an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log1p, signum, when

from trailhouse import schemas
from trailhouse.functions.times import MINUTE, to_micros, micros_between
from trailhouse.functions.web import is_bot_user_agent
from trailhouse.operators.joins import lookup_join
from trailhouse.plans.analytics.periods import DaySpan
from trailhouse.plans.models.classifier import (
    Classifier,
    report_metrics,
    evaluate_scores,
)
from trailhouse.plans.models.recommendations import PRODUCT_PREFIX
from trailhouse.session import checkpoint_df

HOLDOUT_DAYS = 14
FEATURE_WINDOW = MINUTE

_NON_FEATURE_COLUMNS = ("session_id", "started_at", "first_later_order")


def predict_session_conversion(events: DataFrame, output: str) -> DataFrame:
    """Return conversion scores and actual labels for sessions starting in the holdout (the table's last two weeks).

    Training uses only events from before the holdout. The model is saved to ``output/model``
    and its holdout metrics to ``output/quality.json``.
    """
    holdout_start = DaySpan.of(events).start_of_last(HOLDOUT_DAYS)
    order_time = col("first_later_order")
    sessions = checkpoint_df(build_session_features(events))
    train_df = sessions.filter(
        micros_between("started_at", holdout_start) > to_micros(FEATURE_WINDOW)
    )
    features = [name for name in sessions.columns if name not in _NON_FEATURE_COLUMNS]
    model = Classifier.fit(
        train_df.withColumn(
            "converted", coalesce(order_time < holdout_start, lit(False))
        ),
        features,
        "converted",
    )
    model.save(f"{output}/model")

    holdout_df = sessions.filter(col("started_at") >= holdout_start).withColumn(
        "converted", order_time.isNotNull()
    )
    scored_df = model.score(holdout_df, "conversion_score")
    report_metrics(
        events.sparkSession,
        output,
        evaluate_scores(scored_df, "converted", "conversion_score"),
    )
    return scored_df.select("session_id", "converted", "conversion_score")


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's start time, first-minute features and first order time after that minute."""
    session_events = events.filter(col("session_id").isNotNull()).select(
        "session_id",
        "event_time",
        "event_type",
        col("path").startswith(PRODUCT_PREFIX).alias("on_product"),
        is_bot_user_agent(col("user_agent")).alias("from_bot"),
    )
    session_starts = session_events.groupBy("session_id").agg(
        F.min("event_time").alias("started_at")
    )
    event_type = col("event_type")
    window_fraction = micros_between("started_at", "event_time") / to_micros(
        FEATURE_WINDOW
    )
    in_window = window_fraction <= 1
    event_filters = {
        "any": lit(True),
        "view": event_type == schemas.PAGEVIEW,
        "product": col("on_product"),
        "form": event_type.isin(*schemas.FORM_EVENTS),
        "add": event_type == schemas.PRODUCT_ADDED,
        "checkout": event_type == schemas.CHECKOUT_STARTED,
        "order": event_type == schemas.ORDER_COMPLETED,
        "bot": col("from_bot"),
    }

    def build_event_features(name: str, condition: Column) -> list[Column]:
        """Build presence, log count and latest relative time features for matching events in the feature window."""
        count = count_if(in_window & condition)
        latest = coalesce(F.max(when(in_window & condition, window_fraction)), lit(0.0))
        return [
            signum(count).alias(f"has_{name}"),
            log1p(count).alias(f"log_{name}"),
            latest.alias(f"last_{name}"),
        ]

    return (
        lookup_join(session_events, session_starts, ["session_id"], "inner")
        .groupBy("session_id", "started_at")
        .agg(
            F.min(when(~in_window & event_filters["order"], col("event_time"))).alias(
                "first_later_order"
            ),
            *(
                feature
                for name, condition in event_filters.items()
                for feature in build_event_features(name, condition)
            ),
        )
    )
