"""Forecast one week of hourly traffic per host.

The model blends two forecasts. The smoothed forecast distributes a host's recent weekly volume using daily
and weekly seasonality estimated across all hosts. The seasonal naive forecast repeats the host's last week,
including its noise. The blend weight is fitted by backtesting on the last week of the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from trailhouse.functions.times import HOUR, floor_div, to_micros, micros_between
from trailhouse.plans.analytics.periods import DaySpan
from trailhouse.plans.models.classifier import report_metrics
from trailhouse.plans.operations.traffic import hourly_counts
from trailhouse.session import checkpoint_df, checkpoint_with_metrics

HOURS_PER_WEEK = 168

# Weekly exponential decay factors for the host volume and seasonality estimates.
VOLUME_DECAY = 0.5
RHYTHM_DECAY = 0.9

# Clamp a host's volume to these multiples of its last week, so the forecast adapts to level shifts immediately.
VOLUME_BOUNDS = (0.6, 1.6)

# Hourly counts above this per-host quantile are treated as outliers and capped during training.
SURGE_QUANTILE = 0.995


def forecast_hourly_traffic(
    events: DataFrame, output: str, rhythm_decay: float = RHYTHM_DECAY
) -> DataFrame:
    """Forecast the table's last week from earlier data and return it with the ``actual`` counts.

    Error metrics for the forecast and the seasonal naive baseline are written to ``output/quality.json``.
    """
    holdout_start = DaySpan.of(events).start_of_last(7)
    hour = floor_div(micros_between(holdout_start, "hour_start"), to_micros(HOUR))
    counts = checkpoint_df(
        hourly_counts(events).select("host", hour.alias("hour"), "events")
    )
    actual = col("actual")
    smooth = col("smooth")
    naive = col("repeated")

    backtest = _compute_candidate_forecasts(
        counts.withColumn("hour", col("hour") + HOURS_PER_WEEK), rhythm_decay
    )
    fitted_weight = try_divide(
        F.sum((actual - naive) * (smooth - naive)), F.sum((smooth - naive) ** 2)
    )
    weight = backtest.agg(greatest(least(fitted_weight, lit(1.0)), lit(0.0))).first()[0]

    forecast = col("forecast")
    forecasts, metrics = checkpoint_with_metrics(
        _compute_candidate_forecasts(counts, rhythm_decay).withColumn(
            "forecast", weight * smooth + (1 - weight) * naive
        ),
        rmse=sqrt(avg((forecast - actual) ** 2)),
        mae=avg(F.abs(forecast - actual)),
        rmse_of_repeating=sqrt(avg((naive - actual) ** 2)),
    )
    report_metrics(events.sparkSession, output, {**metrics, "weight_of_smooth": weight})
    hour_start = timestamp_micros(
        unix_micros(holdout_start) + col("hour_of_week") * to_micros(HOUR)
    )
    return forecasts.select("host", hour_start.alias("hour_start"), actual, forecast)


def _compute_candidate_forecasts(counts: DataFrame, rhythm_decay: float) -> DataFrame:
    """Return the ``smooth`` and ``repeated`` forecasts and ``actual`` per host and hour of the week from ``hour`` 0."""
    hour, events = col("hour"), col("events")
    history = counts.filter(hour < 0)
    caps = history.groupBy("host").agg(
        percentile(events, SURGE_QUANTILE).alias("ceiling")
    )
    capped = history.join(caps, "host").withColumn("calm", least(events, "ceiling"))

    weeks_back = floor_div(-hour - 1, HOURS_PER_WEEK)
    total_weight = (1 - VOLUME_DECAY ** (F.max(weeks_back) + 1)) / (1 - VOLUME_DECAY)
    last_week_volume = coalesce(F.sum(when(weeks_back == 0, events)), lit(0))
    lower, upper = (bound * last_week_volume for bound in VOLUME_BOUNDS)
    volume = greatest(
        lower,
        least(upper, F.sum(col("calm") * VOLUME_DECAY**weeks_back) / total_weight),
    )
    seasonality = _weekly_seasonality(
        capped.withColumn("calm", col("calm") * rhythm_decay**weeks_back)
    )
    smooth = (
        capped.groupBy("host")
        .agg(volume.alias("volume"))
        .select(
            "host", "volume", posexplode(seasonality).alias("hour_of_week", "share")
        )
        .select("host", "hour_of_week", (col("volume") * col("share")).alias("smooth"))
    )

    naive_and_actual = (
        counts.filter(hour.between(-HOURS_PER_WEEK, HOURS_PER_WEEK - 1))
        .groupBy("host", pmod(hour, lit(HOURS_PER_WEEK)).alias("hour_of_week"))
        .agg(
            F.sum(when(hour < 0, events)).alias("repeated"),
            F.sum(when(hour >= 0, events)).alias("actual"),
        )
    )
    return smooth.join(naive_and_actual, ["host", "hour_of_week"], "left").fillna(0)


def _weekly_seasonality(capped: DataFrame) -> Column:
    """Return the share of weekly traffic in each of the 168 hours: day-of-week share times hour-of-day share."""
    by_day, by_hour = [1.0] * 7, [1.0] * 24
    for hour, events in (
        capped.groupBy(pmod("hour", lit(HOURS_PER_WEEK))).agg(F.sum("calm")).collect()
    ):
        by_day[hour // 24] += events
        by_hour[hour % 24] += events
    return lit(
        [day / sum(by_day) * hour / sum(by_hour) for day in by_day for hour in by_hour]
    )
