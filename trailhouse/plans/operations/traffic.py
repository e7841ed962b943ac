"""Detect traffic anomalies: per-host spikes and outages, hot shards and event bursts from IP addresses."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    date_add,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from trailhouse.functions.times import (
    HOUR,
    MINUTE,
    day_start,
    floor_time,
    to_micros,
    shift_time,
    time_bucket_index,
    utc_day,
)
from trailhouse.operators.joins import lookup_join
from trailhouse.operators.medians import median_of_array
from trailhouse.plans.analytics.periods import DaySpan
from trailhouse.session import checkpoint_df

# Per-shard throughput limit, above which a stream needs more shards.
SHARD_RECORDS_PER_MINUTE = 10_000

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count ``events`` per non-null ``host`` and ``hour_start``. Hours without events are omitted."""
    return (
        events.filter(col("host").isNotNull())
        .groupBy("host", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("events"))
    )


def explode_hours(first_day: Column, last_day: Column) -> Column:
    """Generate one row per hour start from ``first_day`` through ``last_day``, inclusive."""
    start, end = (
        unix_micros(day_start(day)) for day in (first_day, date_add(last_day, 1))
    )
    return explode(
        transform(sequence(start, end - 1, lit(to_micros(HOUR))), timestamp_micros)
    )


def traffic_anomalies(
    events: DataFrame, baseline_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Score each host's hourly event count against the median and MAD of the same hour on preceding days."""
    span = DaySpan.of(events)
    counts = hourly_counts(events)
    time_spine = (
        counts.select("host")
        .distinct()
        .withColumn("hour_start", explode_hours(span.first, span.last))
    )
    hour_of_day = pmod(time_bucket_index("hour_start", HOUR), lit(24))
    baseline_window = (
        Window.partitionBy("host", hour_of_day)
        .orderBy("hour_start")
        .rowsBetween(-baseline_days, -1)
    )
    baseline = col("baseline")
    expected = col("expected")
    score = col("score")
    robust_stddev = MAD_TO_SIGMA * median_of_array(col("deviations"))
    label = (
        when(score > threshold, "surge")
        .when(score < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        time_spine.join(counts, ["host", "hour_start"], "left")
        .fillna(0, "events")
        .withColumn("baseline", collect_list("events").over(baseline_window))
        .filter(size(baseline) == baseline_days)
        .withColumn("expected", median_of_array(baseline))
        .withColumn(
            "deviations", transform(baseline, lambda count: F.abs(count - expected))
        )
        .withColumn(
            "score", (col("events") - expected) / greatest(lit(1.0), robust_stddev)
        )
        .select("host", "hour_start", "events", expected, score, label.alias("verdict"))
    )


def shard_load(records: DataFrame) -> DataFrame:
    """Report the volume, peak-minute capacity utilization and hottest partition key per shard and day."""
    group_keys = ["shard_id", "arrival_day"]
    records = records.withColumn("arrival_day", utc_day("arrived_at"))

    def argmax_by_records(name: str) -> Column:
        return F.min(struct((-col("records")).alias("fewest"), name))[name]

    throughput_stats = (
        records.groupBy(*group_keys, floor_time("arrived_at", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("records"),
            F.sum(length("payload")).alias("payload_chars"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            F.sum("payload_chars").alias("payload_chars"),
            argmax_by_records("minute").alias("peak_minute"),
            F.max("records").alias("peak_records"),
            (F.max("records") / SHARD_RECORDS_PER_MINUTE).alias("peak_load"),
        )
    )
    hot_keys = (
        records.groupBy(*group_keys, "partition_key")
        .agg(F.count("*").alias("records"))
        .groupBy(*group_keys)
        .agg(
            argmax_by_records("partition_key").alias("top_key"),
            (F.max("records") / F.sum("records")).alias("top_key_share"),
        )
    )
    return throughput_stats.join(hot_keys, group_keys)


def address_bursts(
    events: DataFrame, min_events: int = 30, window: timedelta = MINUTE
) -> DataFrame:
    """Find IP addresses that sent at least ``min_events`` distinct events within one sliding window.

    A window overlaps two fixed time buckets of the same length, so one contains at least half of its events.
    This gives a cheap prefilter, so full rows are shuffled for deduplication for only a few candidate addresses.
    """
    events = events.filter(col("ip_address").isNotNull())
    bucket_counts = events.groupBy(
        "ip_address", time_bucket_index("event_time", window)
    ).count()
    candidates = (
        bucket_counts.filter(col("count") >= ceil(min_events / 2))
        .select("ip_address")
        .distinct()
    )
    deduplicated = lookup_join(
        events, candidates, ["ip_address"], "left_semi"
    ).distinct()
    ip_events = checkpoint_df(
        deduplicated.select("ip_address", "event_time", "user_id", "user_agent")
    )

    totals = ip_events.groupBy("ip_address").agg(
        F.count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        count_distinct("user_agent").alias("user_agents"),
    )
    return (
        _find_peak_windows(ip_events, window)
        .filter(col("peak_events") >= min_events)
        .join(totals, "ip_address")
    )


def _find_peak_windows(events: DataFrame, window: timedelta) -> DataFrame:
    """Find each IP address's peak window, with work linear in its events and partitioned by time bucket.

    An event enters the window at its timestamp and exits one window length later, in the next bucket. The
    count at any time is therefore the bucket's entries so far plus its remaining exits.
    """

    def make_delta(time: Column, entering: int, leaving: int) -> Column:
        return struct(
            time.alias("time"),
            lit(entering).alias("entering"),
            lit(leaving).alias("leaving"),
        )

    deltas = array(
        make_delta(col("event_time"), 1, 0),
        make_delta(shift_time("event_time", window), 0, 1),
    )
    bucket = Window.partitionBy("ip_address", "slot")
    window_count = F.sum(col("entering") - col("leaving")).over(
        bucket.orderBy("time")
    ) + F.sum("leaving").over(bucket)
    return (
        events.select("ip_address", inline(deltas))
        .groupBy("ip_address", "time")
        .agg(F.sum("entering").alias("entering"), F.sum("leaving").alias("leaving"))
        .withColumn("slot", time_bucket_index("time", window))
        .withColumn("in_window", window_count)
        .filter(col("entering") > 0)
        .groupBy("ip_address")
        .agg(
            F.max("in_window").alias("peak_events"),
            F.min(struct((-col("in_window")).alias("fewest"), "time"))["time"].alias(
                "peak_time"
            ),
        )
    )
