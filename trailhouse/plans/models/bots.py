"""Score sessions for automated behavior, even when the user agent does not identify a bot.

Each signal ranges from 0, at levels typical of humans, to 1, at levels only bots reach. Signals are combined
with a noisy-OR: the score is the probability that at least one is correct, given each signal's reliability.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from trailhouse.functions.expressions import null_if_empty
from trailhouse.functions.times import MINUTE, time_bucket_index
from trailhouse.functions.web import is_bot_user_agent
from trailhouse.operators.joins import with_group_totals
from trailhouse.schemas import FORM_EVENTS, PAGEVIEW
from trailhouse.session import checkpoint_df

SESSION_BURST_WINDOW = 10 * MINUTE


def detect_bot_sessions(events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each session's metrics, ``bot_score`` (0 to 1), ``is_bot`` flag and triggered signals (``signs``)."""
    page_views = col("page_views")
    crawl_factor = _linear_ramp(try_divide("pages", page_views), 0.5, 0.8) * (
        col("form_events") == 0
    ).cast("int")
    # Offices and mobile carriers also produce many single-page sessions, but mixed with longer ones.
    single_page_factor = _linear_ramp(
        col("swarm_sessions") / col("origin_sessions"), 0.7, 0.95
    )
    signals = {
        "declared": (0.99, col("declared_bot").cast("double")),
        "no_agent": (0.30, col("user_agent").isNull().cast("double")),
        "pace": (0.95, _linear_ramp(col("peak_pages_per_minute"), 12, 30)),
        "breadth": (0.90, _linear_ramp(col("pages"), 30, 100) * crawl_factor),
        "swarm": (
            0.95,
            _linear_ramp(col("swarm_sessions"), 5, 20) * single_page_factor,
        ),
    }
    score = 1 - reduce(
        mul, (1 - reliability * strength for reliability, strength in signals.values())
    )
    triggered_signals = concat_ws(
        ",", *(when(strength > 0, name) for name, (_, strength) in signals.items())
    )
    return _with_session_burst_counts(
        checkpoint_df(_compute_session_metrics(events))
    ).select(
        "session_id",
        "events",
        page_views,
        "pages",
        "peak_pages_per_minute",
        "swarm_sessions",
        "declared_bot",
        score.alias("bot_score"),
        (score >= threshold).alias("is_bot"),
        triggered_signals.alias("signs"),
    )


def _compute_session_metrics(events: DataFrame) -> DataFrame:
    """Aggregate metrics per session. The page rate counts distinct pages so duplicate rows do not inflate it."""
    events = events.filter(col("session_id").isNotNull())
    is_pageview = col("event_type") == PAGEVIEW
    user_agent = col("user_agent")
    page_hash = when(is_pageview, xxhash64("host", "path"))
    page_rates = events.groupBy(
        "session_id", time_bucket_index("event_time", MINUTE)
    ).agg(count_distinct(page_hash).alias("pages"))
    peak_rates = page_rates.groupBy("session_id").agg(
        F.max("pages").alias("peak_pages_per_minute")
    )
    sessions = events.groupBy("session_id").agg(
        count("*").alias("events"),
        count_if(is_pageview).alias("page_views"),
        count_if(col("event_type").isin(*FORM_EVENTS)).alias("form_events"),
        count_distinct(page_hash).alias("pages"),
        (
            2 * count_if(is_bot_user_agent(user_agent))
            > count(null_if_empty(user_agent))
        ).alias("declared_bot"),
        F.min("event_time").alias("started_at"),
        F.min("ip_address").alias("ip_address"),
        F.min(null_if_empty(user_agent)).alias("user_agent"),
    )
    return sessions.join(peak_rates, "session_id")


def _with_session_burst_counts(sessions: DataFrame) -> DataFrame:
    """Add single-page and total session counts per IP address, user agent and time window.

    A crawler without cookies opens a new session for every page.
    """
    is_single_page = (
        (col("pages") <= 1) & (col("form_events") == 0) & col("ip_address").isNotNull()
    )
    origin_key = xxhash64(
        "ip_address",
        "user_agent",
        time_bucket_index("started_at", SESSION_BURST_WINDOW),
    )
    flagged_df = sessions.withColumns(
        {"origin": origin_key, "lone": is_single_page.cast("long"), "one": lit(1)}
    )
    counts_df = with_group_totals(
        flagged_df, ["origin"], swarm_sessions="lone", origin_sessions="one"
    )
    return counts_df.withColumn("swarm_sessions", col("swarm_sessions") * col("lone"))


def _linear_ramp(value: Column, low: float, high: float) -> Column:
    """Scale ``value`` linearly from 0 at ``low`` to 1 at ``high``, clamped to [0, 1]. Null maps to 0."""
    return least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
