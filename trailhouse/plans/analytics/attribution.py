"""Attribution of orders to marketing campaigns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    least,
    lit,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from trailhouse.functions.times import floor_div, shift_time
from trailhouse.operators.joins import lookup_join, with_group_totals
from trailhouse.operators.ordering import Ordering
from trailhouse.operators.random_walks import (
    compute_expected_visits,
    compute_visits_per_origin,
)
from trailhouse.plans.analytics.revenue import orders
from trailhouse.schemas import ORDER_COMPLETED, ensure_properties
from trailhouse.session import checkpoint_df

LOOKBACK = timedelta(days=30)
NEGLIGIBLE_EFFECT = 1e-9

# Timeline row types. Their sort order breaks timestamp ties so that both lookback bounds are inclusive.
_OPENING, _TOUCH, _ORDER = 0, 1, 2
_TOUCHES_PER_SLICE = 100_000

# Shares are added and later subtracted, so use a decimal type to avoid floating-point residue.
_SHARE_TYPE = "decimal(21,20)"

# Markov chain states. Campaign states are prefixed to avoid collisions with the reserved ones.
_START = "start"
_WON = "won"
_LOST = "lost"
_CAMPAIGN = "campaign:"


def extract_touchpoints(events: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``event_time``, ``campaign``) touchpoints."""
    touches = ensure_properties(events, "campaign").select(
        "user_id", "event_time", "campaign"
    )
    return touches.filter(
        col("user_id").isNotNull() & (col("campaign") != "")
    ).distinct()


def campaign_attribution(
    events: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute orders to campaigns using first-touch, last-touch and linear models.

    Orders without a touch are reported under a null campaign.

    Joining orders to touches would be quadratic for a shared user ID. Instead, each user's touches are
    numbered so that an order covers a range of them. The order's share is added to a running sum at the
    start of that range and subtracted after its end, giving each touch the credit from all orders covering it.
    """
    timeline = checkpoint_df(_build_touch_timeline(events, lookback))
    kind = col("kind")
    touch_number = col("number")
    touch_ranges = (
        timeline.filter(kind != _TOUCH)
        .groupBy("order_id", "user_id")
        .agg(
            (F.min(touch_number) + 1).alias("first"), F.max(touch_number).alias("last")
        )
    )
    has_touches = col("first") <= col("last")
    credited_touches = _credit_touches(
        timeline.filter(kind == _TOUCH), touch_ranges.filter(has_touches)
    )
    unattributed_orders = touch_ranges.filter(~has_touches).select(
        lit(None).alias("campaign"),
        *(lit(1).alias(name) for name in ("first_of", "last_of", "credit")),
    )
    return (
        credited_touches.unionByName(unattributed_orders)
        .groupBy("campaign")
        .agg(
            F.sum("first_of").alias("first_touch"),
            F.sum("last_of").alias("last_touch"),
            F.sum("credit").cast("double").alias("linear_credit"),
        )
    )


def markov_attribution(events: DataFrame) -> DataFrame:
    """Compute each campaign's removal effect: the relative drop in conversion probability without it.

    Removing a campaign drops the walks that reach it and then convert. The probability of reaching it is
    its expected visit count from the start state, divided by its expected visit count from itself.
    """
    transition_counts = checkpoint_df(_count_journey_transitions(events))
    transition_probs = checkpoint_df(
        with_group_totals(transition_counts, ["source"], total="count").select(
            "source", "target", (col("count") / col("total")).alias("chance")
        )
    )
    state = col("state")
    states = transition_counts.select(col("source").alias("state")).distinct()
    from_start = compute_expected_visits(
        transition_probs, states.filter(state == _START).withColumn("mass", lit(1.0))
    )
    from_campaigns = compute_visits_per_origin(
        transition_probs, states.filter(state != _START), _WON
    )
    conversion_probs = from_campaigns.join(from_start, "state").select(
        substr(state, lit(len(_CAMPAIGN) + 1)).alias("campaign"),
        (col("visits") / col("to_self") * col("to_goal")).alias("won_through"),
    )
    base_prob = col("base_chance")
    removal_effect = least(
        lit(1.0), coalesce(try_divide("won_through", base_prob), lit(0.0))
    )
    base_prob_subquery = (
        from_start.filter(state == _WON)
        .agg(coalesce(F.sum("visits"), lit(0.0)))
        .scalar()
    )
    return conversion_probs.withColumn("base_chance", base_prob_subquery).select(
        "campaign",
        base_prob,
        (base_prob * (1 - removal_effect)).alias("chance_without"),
        when(removal_effect < NEGLIGIBLE_EFFECT, 0.0)
        .otherwise(removal_effect)
        .alias("removal_effect"),
    )


def _build_touch_timeline(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Union touches with each order's lookback bounds, adding the user's running touch count as ``number``."""
    bounds = array(
        struct(
            shift_time("event_time", -lookback).alias("event_time"),
            lit(_OPENING).alias("kind"),
        ),
        struct("event_time", lit(_ORDER).alias("kind")),
    )
    lookbacks = orders(events).select("order_id", "user_id", inline(bounds))
    timeline = (
        extract_touchpoints(events)
        .withColumn("kind", lit(_TOUCH))
        .unionByName(lookbacks, allowMissingColumns=True)
    )
    ordering = Ordering.by_time(["user_id"], "event_time", "kind", "campaign")
    return ordering.with_running_sums(
        timeline, number=(col("kind") == _TOUCH).cast("int")
    ).drop("event_time")


def _credit_touches(touches: DataFrame, touch_ranges: DataFrame) -> DataFrame:
    """Compute first- and last-touch order counts and linear ``credit`` for each touch in an order's range."""
    first, last = col("first"), col("last")
    share = (lit(1).cast(_SHARE_TYPE) / (last - first + 1).cast("decimal(15,0)")).cast(
        _SHARE_TYPE
    )

    def build_delta(
        touch_number: Column, sign: int, first_touch: int = 0, last_touch: int = 0
    ) -> Column:
        counts = {"orders": sign, "first_of": first_touch, "last_of": last_touch}
        fields = (lit(value).alias(name) for name, value in counts.items())
        return struct(
            touch_number.alias("number"),
            (share * sign).cast(_SHARE_TYPE).alias("share"),
            *fields,
        )

    deltas = array(
        build_delta(first, 1, first_touch=1),
        build_delta(last, 0, last_touch=1),
        build_delta(last + 1, -1),
    )
    metric_cols = ("share", "orders", "first_of", "last_of")
    net_deltas = (
        touch_ranges.select("user_id", inline(deltas))
        .unionByName(
            touches.select("user_id", "number", "campaign"), allowMissingColumns=True
        )
        .groupBy("user_id", "number")
        .agg(
            F.max("campaign").alias("campaign"),
            *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols),
        )
    )
    ordering = Ordering(
        ["user_id"], ["number"], floor_div(col("number"), _TOUCHES_PER_SLICE)
    )
    running_totals = ordering.with_running_sums(
        net_deltas, credit=col("share"), covering=col("orders")
    )
    return running_totals.filter(col("covering") > 0).select(
        "campaign", "first_of", "last_of", "credit"
    )


def _count_journey_transitions(events: DataFrame) -> DataFrame:
    """Count the state transitions in user journeys, up to each user's first order."""
    user_orders = events.filter(col("event_type") == ORDER_COMPLETED).groupBy("user_id")
    converted_at = col("won_at")
    journeys = (
        lookup_join(
            extract_touchpoints(events),
            user_orders.agg(F.min("event_time").alias("won_at")),
            ["user_id"],
        )
        .filter(converted_at.isNull() | (col("event_time") <= converted_at))
        .withColumn("state", concat(lit(_CAMPAIGN), "campaign"))
    )
    ordered = Ordering.by_time(["user_id"], "event_time", "campaign").with_neighbours(
        journeys, "state"
    )
    terminal_state = when(converted_at.isNull(), _LOST).otherwise(_WON)
    start_edge = struct(
        when(col("previous").isNull(), _START).alias("source"),
        col("state").alias("target"),
    )
    outgoing_edge = struct(
        col("state").alias("source"),
        coalesce("following", terminal_state).alias("target"),
    )
    return (
        ordered.select(inline(array(start_edge, outgoing_edge)))
        .dropna()
        .groupBy("source", "target")
        .count()
    )
