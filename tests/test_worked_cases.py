"""Tests that check reports on small datasets against hand-calculated results, independently of any SQL query."""

from __future__ import annotations

from decimal import Decimal

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import at, event, create_events_df, create_df, record
from trailhouse import schemas
from trailhouse.plans.analytics import (
    activity,
    attribution,
    experiments,
    forms,
    properties,
    revenue,
    sessions,
)
from trailhouse.plans.ingest.load import Loader
from trailhouse.plans.operations import traffic


def order(time, order_id, amount="1", **overrides):
    return (
        event(
            time,
            event_type="Order Completed",
            order_id=order_id,
            amount=amount,
            currency="USD",
        )
        | overrides
    )


def test_daily_revenue_deduplicates_orders_keeping_earliest(spark):
    rows = [
        order(at(), "a", "10.10"),
        order(at(days=1), "a", "99"),
        order(at(hours=23), "b", "0.20", currency="usd", user_id="other"),
        order(at(), "c", "12,50"),
    ]
    assert collect_sorted_rows(
        revenue.daily_revenue(create_events_df(spark, rows))
    ) == [(at().date(), "USD", 3, 1, 2, Decimal("10.3"))]


def test_cohort_revenue_is_cumulative_and_averaged_over_all_members(spark):
    rows = [
        event(at(), user_id="browser"),
        order(at(days=1), "a", "10"),
        order(at(weeks=2), "b", "5"),
    ]
    result_df = revenue.cohort_revenue(create_events_df(spark, rows)).select(
        "week_offset", "cohort_users", "revenue_per_user"
    )
    assert_same_rows(result_df, [(0, 2, 5.0), (1, 2, 5.0), (2, 2, 7.5)])


def test_orders_are_attributed_to_campaigns_within_lookback_window(spark):
    touches = [
        event(at(days=day), campaign=name)
        for day, name in ((0, "stale"), (10, "a"), (20, "b"), (30, "b"))
    ]
    orders = [order(at(days=40), "touched"), order(at(), "direct", user_id="other")]
    result_df = attribution.campaign_attribution(
        create_events_df(spark, touches + orders)
    )
    assert_same_rows(
        result_df, [("a", 1, 0, 1 / 3), ("b", 0, 1, 2 / 3), (None, 1, 1, 1.0)]
    )


def test_retention_cohorts_include_weeks_with_no_active_users(spark):
    rows = [
        event(at(days=day), user_id=user)
        for day, user in ((0, "a"), (6, "b"), (14, "a"), (15, "a"), (14, "c"))
    ]
    result_df = activity.retention_cohorts(create_events_df(spark, rows)).drop(
        "cohort_week"
    )
    assert_same_rows(
        result_df, [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (0, 1, 1, 1.0)]
    )


def test_experiment_arm_is_scored_against_control(spark):
    exposure_fields = {"event_type": "Experiment Viewed", "experiment": "e"}
    rows = [
        event(user_id=f"{arm}{n}", arm=arm, **exposure_fields)
        for arm in ("control", "new")
        for n in range(4)
    ]
    rows.append(event(at(hours=1), user_id="control0", arm="new", **exposure_fields))
    goal_hours = {
        "control0": 24,
        "control1": 25,
        "control2": 0,
        "new0": 1,
        "new1": 1,
        "new2": 1,
    }
    rows += [
        event(at(hours=hours), user_id=user, event_type="Form Submitted")
        for user, hours in goal_hours.items()
    ]
    expected = [("e", "control", 4, 1, 0.25, None), ("e", "new", 4, 3, 0.75, 2**0.5)]
    assert_same_rows(
        experiments.experiment_results(create_events_df(spark, rows)), expected
    )


def test_form_completion_requires_submit_after_focus(spark):
    focus = schemas.FORM_FOCUSED
    blur = schemas.FORM_BLURRED
    submit = schemas.FORM_SUBMITTED
    session_steps = {
        "quick": [(0, focus), (2, blur), (10, submit)],
        "slow": [(0, focus), (5, focus), (9, blur), (30, submit)],
        "gone": [(0, submit), (1, focus)],
    }
    rows = [
        event(at(seconds=n), session_id=name, event_type=kind)
        for name, steps in session_steps.items()
        for n, kind in steps
    ]
    assert_same_rows(
        forms.form_abandonment(create_events_df(spark, rows)),
        [("h", "/", 3, 2, 1, 1 / 3, 20.0)],
    )
    assert_same_rows(
        forms.form_field_dwell(create_events_df(spark, rows)),
        [("h", "/", 4, 2, 3_000.0, 4_000.0)],
    )


def test_session_is_attributed_to_referrer_of_first_page_view(spark):
    referrers = {
        "a": "https://Search.test/q",
        "b": "http://search.test:80/",
        "c": "",
        "d": "https://h/x",
        "e": "junk",
    }
    rows = [
        event(session_id=name, referrer=referrer)
        for name, referrer in referrers.items()
    ]
    rows += [
        event(at(hours=1), session_id="a", referrer="https://later.test/"),
        order(at(days=1), "o", session_id="a"),
    ]
    assert_same_rows(
        sessions.referrer_sources(create_events_df(spark, rows)),
        [
            ("search.test", 2, 1, 0.5),
            *((name, 1, 0, 0.0) for name in ("(direct)", "(internal)", "(unknown)")),
        ],
    )


def test_hourly_anomaly_score_uses_baseline_median_and_mad(spark):
    rows = [
        event(at(days=day))
        for day, count in enumerate((8, 10, 12, 25))
        for _ in range(count)
    ]
    result_df = traffic.traffic_anomalies(
        create_events_df(spark, rows), baseline_days=3
    ).filter("events > 0")
    assert_same_rows(
        result_df, [("h", at(days=3), 25, 10.0, 15 / (2 * 1.4826), "surge")]
    )


def test_property_profile_uses_original_key_names(spark, warehouse):
    for props in ({"Plan": "a"}, {"plan": 1}):
        Loader(warehouse).run(create_df(spark, [record(props)], schemas.RECORDS))
    profile_df = properties.profile_properties(warehouse.events.read())
    assert collect_sorted_rows(profile_df.select("property", "suggested_type")) == [
        ("Plan", "string"),
        ("plan", "integer"),
    ]
