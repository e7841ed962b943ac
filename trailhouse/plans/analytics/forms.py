"""Form abandonment and dwell time reports. A form is identified by the host and path of its page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from trailhouse.functions.times import MILLISECOND, SECOND, to_micros, micros_between
from trailhouse.operators.medians import exact_medians
from trailhouse.operators.ordering import Ordering, join_next
from trailhouse.schemas import FORM_BLURRED, FORM_FOCUSED, FORM_SUBMITTED
from trailhouse.session import checkpoint_df

_FORM_KEYS = ["host", "path"]
_ATTEMPT_KEYS = ["session_id", *_FORM_KEYS]


def form_abandonment(events: DataFrame) -> DataFrame:
    """Count the sessions that start, finish or abandon each form, and compute the median completion time."""
    starts = (
        _filter_form_events(events, FORM_FOCUSED)
        .groupBy(*_ATTEMPT_KEYS)
        .agg(F.min("event_time").alias("event_time"))
    )
    submits = _filter_form_events(events, FORM_SUBMITTED).select(
        *_ATTEMPT_KEYS, "event_time"
    )
    joined = join_next(starts, submits, _ATTEMPT_KEYS, "event_time")
    attempts = checkpoint_df(
        joined.select(
            *_FORM_KEYS, micros_between("event_time", "next.event_time").alias("taken")
        )
    )

    medians = exact_medians(attempts, _FORM_KEYS, "taken").select(
        *_FORM_KEYS, (col("median") / to_micros(SECOND)).alias("median_seconds")
    )
    abandoned_count = count_if(col("taken").isNull())
    counts = attempts.groupBy(*_FORM_KEYS).agg(
        count("*").alias("started"),
        count("taken").alias("finished"),
        abandoned_count.alias("abandoned"),
        (abandoned_count / count("*")).alias("abandon_rate"),
    )
    return counts.join(medians, _FORM_KEYS, "left")


def form_field_dwell(events: DataFrame) -> DataFrame:
    """Compute field dwell time per form. Events can arrive out of order, so they are sorted by client time."""
    focus_changes = (
        _filter_form_events(events, FORM_FOCUSED, FORM_BLURRED)
        .select(
            *_ATTEMPT_KEYS,
            "client_event_time",
            (col("event_type") == FORM_FOCUSED).alias("is_focus"),
        )
        .distinct()
        .withColumn("signal", struct("client_event_time", "is_focus"))
    )
    ordered = Ordering.by_time(
        _ATTEMPT_KEYS, "client_event_time", "is_focus"
    ).with_neighbours(focus_changes, "signal")
    gap_ms = micros_between(
        "client_event_time", "following.client_event_time"
    ) / to_micros(MILLISECOND)
    dwell_ms = when(~col("following.is_focus"), gap_ms)
    return (
        ordered.filter("is_focus")
        .groupBy(*_FORM_KEYS)
        .agg(
            count("*").alias("focuses"),
            count(dwell_ms).alias("paired"),
            avg(dwell_ms).alias("mean_dwell_ms"),
            F.max(dwell_ms).alias("max_dwell_ms"),
        )
    )


def _filter_form_events(events: DataFrame, *event_types: str) -> DataFrame:
    return events.filter(col("event_type").isin(*event_types)).dropna(
        subset=_ATTEMPT_KEYS
    )
