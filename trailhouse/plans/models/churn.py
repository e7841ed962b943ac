"""Predict churn for recently active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    explode,
    log1p,
    when,
)

from trailhouse import schemas
from trailhouse.functions.times import (
    DAY,
    day_start,
    to_micros,
    micros_between,
    utc_day,
)
from trailhouse.plans.analytics.periods import DaySpan
from trailhouse.plans.models.classifier import (
    Classifier,
    report_metrics,
    evaluate_scores,
)
from trailhouse.session import checkpoint_df

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14

# Training cutoffs, in days before the holdout. Every label horizon ends before the holdout starts.
TRAINING_OFFSET_DAYS = (14, 21, 28)

FEATURES = (
    "days_away",
    "log_days_away",
    "log_events",
    "log_active_days",
    "log_recent_days",
    "log_days_spanned",
    "was_active_earlier",
    "ended_on_submit",
    "has_submitted",
    "has_ordered",
    "custom_share",
)


def predict_churn(events: DataFrame, output: str) -> DataFrame:
    """Return churn scores and actual labels for users active before the holdout (the table's last two weeks).

    The model is saved to ``output/model`` and its holdout metrics to ``output/quality.json``.
    """
    holdout_start = date_sub(DaySpan.of(events).last, HORIZON_DAYS - 1)
    examples = checkpoint_df(
        build_user_features(
            events,
            [date_sub(holdout_start, offset) for offset in (0, *TRAINING_OFFSET_DAYS)],
        )
    )
    train_df = examples.filter(col("cutoff") < holdout_start)
    model = Classifier.fit(
        train_df, FEATURES, "churned", prior={"days_away": LOOKBACK_DAYS}
    )
    model.save(f"{output}/model")

    scored_df = model.score(
        examples.filter(col("cutoff") == holdout_start), "churn_score"
    )
    report_metrics(
        events.sparkSession,
        output,
        evaluate_scores(scored_df, "churned", "churn_score"),
    )
    return scored_df.select("user_id", "churned", "churn_score")


def build_user_features(events: DataFrame, cutoffs: Sequence[Column]) -> DataFrame:
    """Build point-in-time ``FEATURES`` and a ``churned`` label per cutoff and user active in its lookback window."""
    event_time = col("event_time")
    event_type = col("event_type")
    is_submit = event_type == schemas.FORM_SUBMITTED
    daily_activity = (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id", utc_day(event_time).alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(~event_type.isin(schemas.PAGEVIEW, *schemas.FORM_EVENTS)).alias(
                "custom"
            ),
            count_if(event_type == schemas.ORDER_COMPLETED).alias("orders"),
            F.max(event_time).alias("last_event"),
            F.max(when(is_submit, event_time)).alias("last_submit"),
        )
        .withColumn("cutoff", explode(array(*cutoffs)))
    )
    age_days = date_diff("cutoff", "day")
    in_lookback = age_days.between(1, LOOKBACK_DAYS)

    def when_in_lookback(value: Column | str) -> Column:
        return when(in_lookback, col(value) if isinstance(value, str) else value)

    days_inactive = micros_between(
        F.max(when_in_lookback("last_event")), day_start("cutoff")
    ) / to_micros(DAY)
    features = {
        "days_away": days_inactive,
        "log_days_away": log1p(days_inactive),
        "log_events": log1p(F.sum(when_in_lookback("events"))),
        "log_active_days": log1p(count_if(in_lookback)),
        "log_recent_days": log1p(count_if(age_days.between(1, 7))),
        "log_days_spanned": log1p(
            F.max(when_in_lookback(age_days)) - F.min(when_in_lookback(age_days))
        ),
        "was_active_earlier": bool_or(
            age_days.between(LOOKBACK_DAYS + 1, LOOKBACK_DAYS + HORIZON_DAYS)
        ),
        # An anonymous id is never reused after it submits a sign-in form.
        "ended_on_submit": F.max(when_in_lookback("last_submit")).eqNullSafe(
            F.max(when_in_lookback("last_event"))
        ),
        "has_submitted": count(when_in_lookback("last_submit")) > 0,
        "has_ordered": F.sum(when_in_lookback("orders")) > 0,
        "custom_share": F.sum(when_in_lookback("custom"))
        / F.sum(when_in_lookback("events")),
    }
    churned = ~bool_or(age_days.between(1 - HORIZON_DAYS, 0))
    user_features = daily_activity.groupBy("user_id", "cutoff").agg(
        *(features[name].cast("double").alias(name) for name in FEATURES),
        churned.alias("churned"),
    )
    return user_features.filter(col("days_away").isNotNull())
