"""Tests for model accuracy on holdout data and for holdout data leakage."""

from __future__ import annotations

import json
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import at, event, create_events_df, create_df, identify
from trailhouse import schemas
from trailhouse.operators import kernels
from trailhouse.plans.models import (
    bots,
    churn,
    conversion,
    devices,
    forecast,
    recommendations,
    segments,
)
from trailhouse.plans.models.classifier import Classifier, fit_weights
from trailhouse.sources import datasets
from trailhouse.sources.frames import create_local_df


@pytest.fixture(scope="module")
def traffic(spark, data_root):
    return datasets.stored_events(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def table(data_root):
    return pd.read_parquet(f"{data_root}/sf0.1/stored_events.parquet")


def holdout_start(events_pdf, holdout_days):
    return events_pdf.event_time.max().floor("D") - pd.Timedelta(days=holdout_days - 1)


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_scores_beat_recency_baseline(traffic, table, tmp_path):
    cutoff = holdout_start(table, 14)
    recent_events = table[
        (table.event_time < cutoff)
        & (table.event_time >= cutoff - pd.Timedelta(days=28))
    ]
    recency = cutoff - recent_events.groupby("user_id").event_time.max()
    scored = (
        churn.predict_churn(traffic, str(tmp_path))
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )

    assert scored.index.equals(recency.index)
    assert (
        scored.churned != scored.index.isin(table[table.event_time >= cutoff].user_id)
    ).all()
    auc = roc_auc(scored.churned, scored.churn_score)
    assert auc >= roc_auc(scored.churned, recency)
    assert abs(scored.churn_score.mean() - scored.churned.mean()) <= 0.1
    assert json.loads((tmp_path / "quality.json").read_text())["auc"] == pytest.approx(
        auc, abs=0.01
    )

    features_df = churn.build_user_features(traffic, [lit(cutoff.date())])
    rescored_df = (
        Classifier.load(str(tmp_path / "model"))
        .score(features_df, "score")
        .select("user_id", "score")
    )
    assert_same_rows(rescored_df, scored.churn_score.items())


def test_churn_falls_back_to_recency_without_training_data(spark, tmp_path):
    rows = [event(at(days=day), user_id=f"day{day}") for day in (0, 3, 6, 20)]
    scored = (
        churn.predict_churn(create_events_df(spark, rows), str(tmp_path))
        .orderBy("churn_score")
        .collect()
    )
    assert [row.user_id for row in scored] == ["day6", "day3", "day0"]


def test_conversion_scores_meet_auc_and_calibration_thresholds(
    traffic, table, tmp_path
):
    started_at = table.groupby("session_id").event_time.transform("min")
    orders = table[
        (table.event_type == "Order Completed")
        & (table.event_time > started_at + pd.Timedelta(seconds=60))
    ]
    scored = conversion.predict_session_conversion(traffic, str(tmp_path)).toPandas()

    assert sorted(scored.session_id) == sorted(
        set(table[started_at >= holdout_start(table, 14)].session_id)
    )
    assert (scored.converted == scored.session_id.isin(orders.session_id)).all()
    assert roc_auc(scored.converted, scored.conversion_score) >= 0.75
    assert abs(scored.conversion_score.mean() - scored.converted.mean()) <= 0.03


def test_segments_are_compact_and_reproducible_from_saved_centroids(
    spark, traffic, table, tmp_path
):
    result_df = segments.segment_users(traffic, str(tmp_path))
    users = result_df.toPandas().set_index("user_id").sort_index()
    by_user = table.assign(
        day=table.event_time.dt.date, view=table.event_type == "Pageview"
    ).groupby("user_id")
    assert (users.page_views + users.form_events + users.other_events).equals(
        by_user.size()
    )
    assert (users.page_views == by_user.view.sum()).all()
    assert (users.sessions == by_user.session_id.nunique()).all() and (
        users.active_days == by_user.day.nunique()
    ).all()

    points = np.log1p(users[list(segments.FEATURE_COLUMNS)])
    centroids = points.groupby(users.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= 0.45 * ((points - points.mean()) ** 2).sum().sum()
    )
    reassigned_df = segments.assign_segments(
        segments.compute_user_features(traffic),
        segments.load_centroids(spark, str(tmp_path)),
    )
    assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(result_df)


def test_users_with_identical_features_share_one_segment(spark, tmp_path):
    events_df = create_events_df(
        spark, [event(user_id=user) for user in ("a", "b", None)]
    )
    result_df = segments.segment_users(events_df, str(tmp_path))
    assert collect_sorted_rows(result_df.select("user_id", "segment")) == [
        ("a", 0),
        ("b", 0),
    ]


def test_recommendations_beat_popularity_baseline_on_flat_paths(
    traffic, table, tmp_path
):
    traffic = traffic.withColumn("path", regexp_replace("path", "(?<=...)/", "-"))
    table = table.assign(path=table.path.str.replace("(?<=...)/", "-", regex=True))
    views = table[
        (table.event_type == "Pageview")
        & table.user_id.notna()
        & table.path.str.startswith("/p/", na=False)
    ]
    is_training = views.event_time < holdout_start(table, 14)
    seen, holdout = (
        split.groupby("user_id").path.agg(set)
        for split in (views[is_training], views[~is_training])
    )
    viewer_counts = views[is_training].groupby("path").user_id.nunique()
    popular = sorted(viewer_counts.index, key=lambda path: (-viewer_counts[path], path))
    result_pdf = recommendations.recommend_product_pages(
        traffic, str(tmp_path)
    ).toPandas()
    recommended = result_pdf.groupby("user_id").path.agg(set)

    assert recommended.index.equals(seen.index) and set(result_pdf.path) <= set(popular)
    assert all(
        len(paths) == 10 and not paths & seen[user]
        for user, paths in recommended.items()
    )
    assert all(
        sorted(ranks) == list(range(1, 11))
        for _, ranks in result_pdf.groupby("user_id").page_rank
    )
    eval_users = [
        user
        for user in holdout.index.intersection(seen.index)
        if (holdout[user] - seen[user]) & set(popular)
    ]
    hits = sum(bool(recommended[user] & holdout[user]) for user in eval_users)
    baseline = {
        user: [page for page in popular if page not in seen[user]][:10]
        for user in eval_users
    }
    assert hits > 1.3 * sum(
        bool(holdout[user].intersection(baseline[user])) for user in eval_users
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert (metrics["tested_users"], metrics["hits"]) == (len(eval_users), hits)


def test_recommendations_match_brute_force_top_k(spark):
    rng = Random(0)
    pages = [f"/p/{section}/{i}" for section in "abcd" for i in range(12)]
    seen = {(f"u{rng.randrange(40)}", rng.choice(pages)) for _ in range(250)}
    seen |= {("guest", page) for page in pages[2:]}

    def score(user, page):
        section_viewers = [viewer for viewer, path in seen if path[:5] == page[:5]]
        viewer_count = sum(path == page for _, path in seen)
        return viewer_count * (
            section_viewers.count(user) / len(section_viewers)
            + recommendations.SMOOTHING_VIEWS / len(seen)
        )

    views_df = create_local_df(
        spark,
        [(*view, ord(view[1][3])) for view in seen],
        "user_id string, path string, topic int",
    )
    recommended = recommendations.recommend(views_df, 5).collect()
    known_pages = {page for _, page in seen}
    for user in {user for user, _ in seen}:
        top_scores = sorted(
            (score(user, page) for page in known_pages if (user, page) not in seen),
            reverse=True,
        )[:5]
        assert [
            score(user, row.path) for row in sorted(recommended) if row.user_id == user
        ] == pytest.approx(top_scores)


def test_forecast_beats_seasonal_naive_baseline(traffic, table, tmp_path):
    counts = table.groupby(["host", table.event_time.dt.floor("h")]).size().to_dict()
    rows = collect_sorted_rows(forecast.forecast_hourly_traffic(traffic, str(tmp_path)))
    actual, predicted = np.array([row[2:] for row in rows]).T
    baseline = np.array(
        [counts.get((host, hour - pd.Timedelta(weeks=1)), 0) for host, hour, *_ in rows]
    )

    assert (
        len(rows)
        == 168 * table[table.event_time < holdout_start(table, 7)].host.nunique()
    )
    assert list(actual) == [counts.get(row[:2], 0) for row in rows]
    assert (
        predicted.min() >= 0
        and baseline.sum() / 2 <= predicted.sum() <= 2 * baseline.sum()
    )
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_is_exact_for_strictly_weekly_pattern(spark, tmp_path):
    rows = [
        event(at(weeks=week, hours=hour), host=host)
        for week in range(4)
        for host, hour in (("a", 3), ("b", 160))
    ]
    result_df = forecast.forecast_hourly_traffic(
        create_events_df(spark, rows), str(tmp_path)
    )
    assert all(row.forecast == pytest.approx(row.actual) for row in result_df.collect())


def test_oldest_week_contributes_to_seasonality(spark, tmp_path):
    def forecast_at_3am(oldest_hour):
        rows = [
            event(at(hours=oldest_hour)),
            *(event(at(weeks=week, hours=150 + week)) for week in range(1, 14)),
        ]
        result_df = forecast.forecast_hourly_traffic(
            create_events_df(spark, rows), str(tmp_path / str(oldest_hour))
        )
        return (
            result_df.where(col("hour_start") == at(weeks=13, hours=3)).first().forecast
        )

    assert forecast_at_3am(3) > forecast_at_3am(4)


@pytest.mark.parametrize(
    ("model", "holdout_days", "outcome"),
    [
        (churn.predict_churn, 14, "churned"),
        (recommendations.recommend_product_pages, 14, None),
        (forecast.forecast_hourly_traffic, 7, "actual"),
    ],
)
def test_holdout_rows_do_not_affect_predictions(
    spark, awkward_dir, tmp_path, model, holdout_days, outcome
):
    cutoff = at(days=45)
    events_df = datasets.stored_events(spark, awkward_dir).select(*schemas.EVENTS.names)
    history_df = events_df.where(col("event_time") < cutoff)
    last_event = event(at(days=45 + holdout_days - 1))
    extra_events = [
        event(cutoff, user_id=f"u{i}", host="a.test", path="/p/y/1") for i in range(12)
    ]
    baseline_df, perturbed_df = (
        model(
            history_df.union(create_events_df(spark, holdout)), str(tmp_path / name)
        ).drop(outcome or "")
        for name, holdout in (
            ("quiet", [last_event]),
            ("busy", [last_event, *extra_events]),
        )
    )
    assert baseline_df.count() > 0
    assert_same_rows(perturbed_df, collect_sorted_rows(baseline_df))


def test_conversion_score_uses_only_first_minute_of_session(
    spark, awkward_dir, tmp_path
):
    history_df = datasets.stored_events(spark, awkward_dir).select(
        *schemas.EVENTS.names
    )
    first_minute_events = [
        event(at(days=90), session_id="new"),
        event(at(days=90, seconds=60), session_id="new"),
    ]
    orders = [
        event(at(days=90, seconds=61), session_id=name, event_type="Order Completed")
        for name in ("new", "fast")
    ]
    [before], [after] = (
        conversion.predict_session_conversion(
            history_df.union(create_events_df(spark, rows)), str(tmp_path / name)
        ).collect()
        for name, rows in (
            ("before", first_minute_events),
            ("after", first_minute_events + orders),
        )
    )
    assert (before.converted, after.converted) == (False, True)
    assert after.conversion_score == pytest.approx(before.conversion_score, rel=1e-9)


def test_detects_crawlers_with_spoofed_user_agents(traffic, table):
    is_declared_bot = (
        table.user_agent.str.contains("bot", case=False, na=False)
        .groupby(table.session_id)
        .mean()
        > 0.5
    )
    spoofed_df = traffic.withColumn(
        "user_agent", regexp_replace("user_agent", "(?i)bot", "fox")
    )
    is_flagged = (
        bots.detect_bot_sessions(spoofed_df)
        .toPandas()
        .set_index("session_id")
        .is_bot.sort_index()
    )
    assert is_flagged[is_declared_bot].mean() >= 0.95
    assert is_flagged[~is_declared_bot].mean() <= 0.005


def test_duplicate_events_and_shared_ips_are_not_flagged_as_bots(spark):
    duplicate_events = [
        event(at(seconds=20 * step), path=f"/{step}", user_agent="Fox/1")
        for step in range(5)
    ] * 30
    shared_fields = {"ip_address": "192.0.2.1", "user_agent": "Fox/1"}
    office_events = [
        event(
            at(seconds=10 * step),
            session_id=f"desk{desk}",
            path=f"/{step}",
            **shared_fields,
        )
        for desk in range(50)
        for step in range(1 + desk % 3)
    ]
    null_events = [
        event(session_id="blank", host=None, path=None, event_type=None),
        event(session_id=None),
    ]
    scored = bots.detect_bot_sessions(
        create_events_df(spark, duplicate_events + office_events + null_events)
    ).collect()
    assert len(scored) == 52
    assert all(0 <= row.bot_score < 0.5 and not row.is_bot for row in scored)


def test_matches_household_devices_but_not_coworker_devices(spark, tmp_path):
    rng = Random(0)
    events = [event(user_id=None), event(user_id="no address")]
    links = []
    for person in range(120):
        for device, agent in (("phone", "Fox/1 Mobile"), ("laptop", "Fox/1")):
            user = f"{person}-{device}"
            for address in (f"home{person}", "office"):
                time = at(days=rng.randrange(30), hours=person % 24)
                path = f"/p/{person % 9}/x"
                events.append(
                    event(
                        time,
                        user_id=user,
                        ip_address=address,
                        user_agent=agent,
                        path=path,
                    )
                )
            if person < 80 or (person < 100 and device == "laptop"):
                links.append(identify(user, f"account{person}"))
    identifies_df = create_df(spark, links, schemas.IDENTIFIES)
    matches = devices.match_unlinked_devices(
        create_events_df(spark, events), identifies_df, str(tmp_path)
    ).collect()

    assert len(matches) == 60
    assert all(
        row.proposed_person_id == f"{row.user_id.split('-')[0]}-laptop"
        for row in matches
    )
    assert json.loads((tmp_path / "quality.json").read_text())["auc"] >= 0.95


def test_matches_non_adjacent_devices_without_training_labels(spark, tmp_path):
    shared_fields = {"ip_address": "cafe", "user_agent": "Fox/1"}
    owner_events = [
        event(
            at(days=day, hours=2),
            user_id=f"mine{day}",
            path="/p/rare/x",
            **shared_fields,
        )
        for day in (0, 9)
    ]
    guest_events = [
        event(at(days=day, hours=14), user_id=f"guest{day}", path="/", **shared_fields)
        for day in range(1, 9)
    ]
    identifies_df = create_df(spark, [], schemas.IDENTIFIES)
    result_df = devices.match_unlinked_devices(
        create_events_df(spark, owner_events + guest_events),
        identifies_df,
        str(tmp_path),
    )
    assert collect_sorted_rows(
        result_df.where("proposed_person_id = 'mine0'").select("user_id")
    ) == [("mine0",), ("mine9",)]


@pytest.mark.parametrize("signed_in", [("a", "b", "m1", "z"), ()])
def test_selects_most_similar_device_when_all_blocking_keys_match(
    spark, tmp_path, monkeypatch, signed_in
):
    # All devices share an IP address, user agent, peak time and top section. Only their secondary hours differ.
    secondary_hours = {"a": 5, "b": 8, "m1": 14, "m2": 14, "y": 17, "z": 20}
    shared_fields = {"ip_address": "office", "user_agent": "Fox/1", "path": "/"}
    events = [
        event(at(hours=h), user_id=user, **shared_fields)
        for user, last in secondary_hours.items()
        for h in (1, 2, last)
    ]
    links = [identify(user, f"{user}-account") for user in signed_in]
    for person in range(12 if signed_in else 0):
        users, hours = [f"{person}-phone", f"{person}-laptop"], (
            1,
            2,
            5 + 3 * (person % 3),
        )
        branch_fields = shared_fields | {"ip_address": f"branch{person // 3}"}
        events += [
            event(at(hours=hour), user_id=user, **branch_fields)
            for user in users
            for hour in hours
        ]
        links += [identify(user, f"account{person}") for user in users]
    identifies_df = create_df(spark, links, schemas.IDENTIFIES)
    monkeypatch.setattr(devices, "DEVICES_PER_TILE", 2, raising=False)
    result_df = devices.match_unlinked_devices(
        create_events_df(spark, events), identifies_df, str(tmp_path)
    )
    assert collect_sorted_rows(
        result_df.where("user_id = 'm2'").select(
            "matched_user_id", "proposed_person_id"
        )
    ) == [("m1", "m1")]


def generate_office_traffic(spark, num_devices):
    """Generate device pairs that share a home IP and use up to three office IPs. Half of the pairs are signed in."""
    rng, events = Random(num_devices), []
    for device in range(num_devices):
        agent = rng.choice(["Fox/1", "Fox/2", "Fox/1 Mobile", "Owl/1", None])
        for address in (
            f"home{device // 2}",
            *rng.sample(["east", "west", "north"], rng.randint(1, 3)),
        ):
            time = at(
                days=rng.randrange(30),
                hours=device // 2 % 24,
                seconds=rng.randrange(20_000),
            )
            path = f"/p/{rng.randrange(4)}/x"
            events.append(
                event(
                    time,
                    user_id=f"d{device}",
                    ip_address=address,
                    user_agent=agent,
                    path=path,
                )
            )
    links = [
        identify(f"d{device}", f"account{device // 2}")
        for device in range(num_devices // 2)
    ]
    return events, create_df(spark, links, schemas.IDENTIFIES)


def test_device_matching_is_tile_size_invariant_and_does_not_materialize_pairs(
    spark, tmp_path, monkeypatch
):
    events, identifies_df = generate_office_traffic(spark, 200)
    checkpoint_row_counts = []
    original_checkpoint = type(identifies_df).checkpoint

    def checkpoint_spy(df):
        checkpoint_row_counts.append(
            (checkpointed_df := original_checkpoint(df)).count()
        )
        return checkpointed_df

    def collect_matches(output_dir):
        return sorted(
            devices.match_unlinked_devices(
                create_events_df(spark, events), identifies_df, str(output_dir)
            ).collect()
        )

    with monkeypatch.context() as patch:
        patch.setattr(type(identifies_df), "checkpoint", checkpoint_spy)
        baseline = collect_matches(tmp_path / "whole")
    assert len(baseline) == 100
    assert max(checkpoint_row_counts) <= len(events)

    addresses = pd.DataFrame(events).groupby("user_id").ip_address.agg(set)
    assert all(
        row.shared_addresses
        == len(addresses[row.user_id] & addresses[row.matched_user_id])
        for row in baseline
    )
    monkeypatch.setattr(devices, "DEVICES_PER_TILE", 50)
    monkeypatch.setattr(devices, "SMALL_CROWD", 200)
    monkeypatch.setattr(devices, "PAIRS_AS_ROWS", 0)
    assert [tuple(row) for row in collect_matches(tmp_path / "tiled")] == [
        pytest.approx(tuple(row)) for row in baseline
    ]


def test_fit_from_irls_statistics_matches_fit_from_examples(spark):
    rng = np.random.default_rng(0)
    feature_names = ["a", "b"]
    prior = {"a": 1.0}
    features = rng.random((2, 400))
    labels = rng.random(400) < features[0] ** 4
    rows = list(zip(*features.tolist(), labels.tolist(), strict=True))
    train_df = spark.createDataFrame(rows, "a double, b double, label boolean")

    def compute_statistics(weights):
        stats = kernels.compute_irls_statistics(features, labels, weights)
        return spark.createDataFrame(
            list(enumerate(stats.ravel().tolist())), "cell long, total double"
        )

    stats_model = Classifier.of_weights(
        feature_names, fit_weights(compute_statistics, feature_names, prior)
    )
    scored_df = stats_model.score(
        Classifier.fit(train_df, feature_names, "label", prior).score(
            train_df, "expected"
        ),
        "found",
    )
    assert scored_df.agg(F.max(F.abs(col("found") - col("expected")))).first()[0] < 1e-9
