import json
import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.functions.times import DAY, HOUR
from shoplens.models import (
    click_fraud,
    forecast,
    login_anomaly,
    propensity,
    recommender,
    segments,
)
from shoplens.sources.feeds import AD_CLICKS, BEHAVIOR, CLICK_REVIEWS, LOGINS
from tests.brute_force import area_under_curve, group_by_key
from tests.support import events, make_df, read_table_rows, values, read_page_views


def split_views_at_last_day(data_dir):
    views = read_page_views(data_dir, "user_id", "item_id", "epoch_s")
    cutoff = max(view.epoch_s for view in views) - DAY
    splits = group_by_key(
        (view.epoch_s > cutoff, (view.user_id, view.item_id, view.category_id))
        for view in views
    )
    return splits[False], splits[True]


def scores_by_user(scored):
    return dict(values(scored, "user_id", "score"))


def test_fraud_model_ranks_holdout_users_without_label_leakage(
    spark, small_dir, tmp_path
):
    clicks = AD_CLICKS.read(spark, small_dir)
    scored = click_fraud.train(
        clicks, CLICK_REVIEWS.read(spark, small_dir), str(tmp_path / "first")
    )
    assert values(scored, "user_id") == sorted(
        {click.user_id for click in read_table_rows(small_dir, AD_CLICKS, "user_id")}
    )

    holdout = values(scored.where("held_out"), "is_fraud", "score")
    assert 0.1 <= len(holdout) / scored.dropna().count() <= 0.3
    assert area_under_curve(holdout) >= 0.88
    report = json.loads((tmp_path / "first" / "quality.json").read_text())
    assert report["auc"] == pytest.approx(area_under_curve(holdout), abs=0.01)

    flipped_labels = scored.select(
        "user_id", (F.col("is_fraud") != F.col("held_out")).alias("is_fraud")
    )
    expected = pytest.approx(scores_by_user(scored), abs=1e-9)
    assert (
        scores_by_user(
            click_fraud.train(clicks, flipped_labels, str(tmp_path / "second"))
        )
        == expected
    )
    assert (
        scores_by_user(click_fraud.score(clicks, str(tmp_path / "first"))) == expected
    )


def test_propensity_model_predicts_last_day_without_data_leakage(
    spark, small_dir, tmp_path
):
    behavior = BEHAVIOR.read(spark, small_dir).dropna(subset=["user_id"])
    scored = propensity.train(behavior, str(tmp_path / "first"))
    labeled_scores = values(scored, "bought", "score")
    assert area_under_curve(labeled_scores) >= 0.65
    assert (
        0.5
        <= sum(score for _, score in labeled_scores)
        / sum(bought for bought, _ in labeled_scores)
        <= 2
    )

    is_last_day = F.col("epoch_s") > behavior.agg(F.max("epoch_s")).first()[0] - DAY
    relabeled_behavior = behavior.withColumn(
        "behavior", F.when(is_last_day, "buy").otherwise(F.col("behavior"))
    )
    retrained = propensity.train(relabeled_behavior, str(tmp_path / "second"))
    assert scores_by_user(retrained) == pytest.approx(scores_by_user(scored), abs=1e-9)
    rescored = propensity.score(behavior.where(~is_last_day), str(tmp_path / "first"))
    assert scores_by_user(rescored) == pytest.approx(scores_by_user(scored), abs=0.05)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_recommendations_match_brute_force_scoring(
    spark, request, split_hot_keys, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    train_views, _ = split_views_at_last_day(data_dir)
    items_by_user = {
        user: set(items)
        for user, items in group_by_key(row[:2] for row in train_views).items()
    }
    viewer_counts = Counter(item for items in items_by_user.values() for item in items)

    recommender.train(BEHAVIOR.read(spark, data_dir), str(tmp_path), n=3)
    item_groups = recommender.TasteModel.load(spark, str(tmp_path / "model")).shelves
    group_by_item = dict(
        values(
            item_groups.where(F.col("shelf") != recommender.GLOBAL_SCOPE),
            "item_id",
            "shelf",
        )
    )
    group_totals = Counter(group_by_item[item] for item in viewer_counts.elements())
    recommendations = group_by_key(
        (row[0], row[2:])
        for row in values(spark.read.parquet(str(tmp_path / "suggestions")))
    )
    for user, items in items_by_user.items():
        user_group_counts = Counter(group_by_item[item] for item in items)
        affinity = {
            group: user_group_counts[group] / total + 4 / viewer_counts.total()
            for group, total in group_totals.items()
        }
        scores = {
            item: affinity[group_by_item[item]] * viewer_counts[item] / (len(items) + 4)
            for item in viewer_counts.keys() - items
        }
        assert [score for _, score in recommendations[user]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:3]
        )
        assert dict(recommendations[user]) == pytest.approx(
            {item: scores[item] for item, _ in recommendations[user]}
        )


@pytest.mark.parametrize("shops", [1, 12])
def test_recommendations_outperform_popularity_baseline(
    spark, small_dir, tmp_path, shops
):
    # The synthetic shops share categories but have disjoint user and item IDs.
    id_offset = 2**50
    replicated = BEHAVIOR.read(spark, small_dir).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(shops - 1)))
    )
    behavior = replicated.withColumns(
        {
            name: F.col(name) + F.col("shift") * id_offset
            for name in ("user_id", "item_id")
        }
    )
    train_pairs, holdout_pairs = (
        {
            (user + shop * id_offset, item + shop * id_offset)
            for user, item, _ in views
            for shop in range(shops)
        }
        for views in split_views_at_last_day(small_dir)
    )
    viewer_counts = Counter(item for _, item in train_pairs)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline = {
        (user, item)
        for user in {user for user, _ in train_pairs}
        for item in islice(
            (item for item in popular_items if (user, item) not in train_pairs), 10
        )
    }

    def count_users_with_hits(recommended_pairs):
        return len({user for user, _ in holdout_pairs.intersection(recommended_pairs)})

    recommendations = recommender.train(behavior, str(tmp_path))
    assert recommendations.count() == len(baseline)
    assert (
        count_users_with_hits(values(recommendations, "user_id", "item_id"))
        >= 2 * count_users_with_hits(baseline)
        >= 100
    )
    assert values(
        recommender.TasteModel.load(spark, str(tmp_path / "model")).suggest()
    ) == values(recommendations)


def test_segments_have_low_variance_and_saved_model_reproduces_assignments(
    spark, small_dir, tmp_path
):
    behavior = BEHAVIOR.read(spark, small_dir)
    assignments = values(segments.train(behavior, str(tmp_path)))
    features = np.log1p([row[1:5] for row in assignments])
    labels = np.array([row[5] for row in assignments])
    assert set(labels) == set(range(5))

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert values(segments.score(behavior, str(tmp_path))) == assignments


@pytest.mark.parametrize(("second_behavior", "segments_used"), [("pv", 1), ("buy", 2)])
def test_segment_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, second_behavior, segments_used
):
    behavior = events(
        spark, BEHAVIOR, [(1, 1, 1, "pv", 0), (2, 1, 1, second_behavior, 0)]
    )
    assert (
        len(set(values(segments.train(behavior, str(tmp_path)), "segment_no")))
        == segments_used
    )
    assert (
        len(set(values(segments.score(behavior, str(tmp_path)), "segment_no")))
        == segments_used
    )


def test_forecast_captures_daily_seasonality(spark, tmp_path):
    def make_views(num_hours):
        seasonal_rows = [
            (1, 1, 1, "pv", hour * HOUR)
            for hour in range(num_hours)
            for _ in range(hour % 24)
        ]
        return events(
            spark,
            BEHAVIOR,
            seasonal_rows + [(1, 1, 2, "pv", hour * HOUR) for hour in range(num_hours)],
        )

    predictions = values(forecast.train(make_views(48), str(tmp_path / "long")))
    assert [row[2] for row in predictions] == pytest.approx([*range(24), *[1] * 24])
    assert values(forecast.score(make_views(48), str(tmp_path / "long"))) == predictions
    assert forecast.train(make_views(24), str(tmp_path / "short")).isEmpty()


def test_anomalous_logins_score_higher_even_when_no_rule_fires(spark, either_path):
    # A synthetic account that logs in from the same IP address at the same hour every day.
    baseline_logins = [(1, "10.0.0.1", "success", day * DAY) for day in range(30)]
    normal, off_hours, new_ip, first_failure, second_failure = [
        (1, "10.0.0.1", "success", 30 * DAY),
        (1, "10.0.0.1", "success", 30 * DAY + 18 * HOUR),
        (1, "10.6.6.6", "success", 31 * DAY),
        (1, "10.0.0.1", "fail", 32 * DAY),
        (1, "10.0.0.1", "fail", 32 * DAY + 1),
    ]
    logins = events(
        spark,
        LOGINS,
        [*baseline_logins, normal, off_hours, new_ip, first_failure, second_failure],
    )
    normal, off_hours, new_ip, first_failure, second_failure = (
        login_anomaly.compute_anomaly_scores(logins).orderBy("seq").tail(5)
    )
    assert normal.score == 0
    assert off_hours.score == off_hours.hour_bits > 3
    assert new_ip.score == new_ip.address_bits > 3
    assert first_failure.score == first_failure.failure_bits > 3
    assert [
        row.rule_fired for row in (off_hours, new_ip, first_failure, second_failure)
    ] == [False, False, False, True]


def test_injected_intruders_score_higher_than_account_owners(spark, small_dir):
    legitimate_logins = read_table_rows(small_dir, LOGINS, "user_id", "epoch_s")
    last_day_start = max(login.epoch_s for login in legitimate_logins) - DAY
    success_counts = Counter(
        login.user_id for login in legitimate_logins if login.login_state == "success"
    )
    active_users = [user for user, count in success_counts.items() if count >= 5]
    # Synthetic intruders, marked by a negative seq, log in on the first attempt from an unseen IP at a random time.
    rng = random.Random(1)
    intruder_logins = [
        (-seq, user, "10.6.6.6", "success", last_day_start + rng.randrange(DAY))
        for seq, user in enumerate(active_users, start=1)
    ]

    scored = login_anomaly.compute_anomaly_scores(
        make_df(spark, legitimate_logins + intruder_logins, **LOGINS.columns)
    )
    is_last_day_success = (F.col("login_state") == "success") & (
        F.col("epoch_s") >= last_day_start
    )
    eval_df = scored.where(is_last_day_success & F.col("user_id").isin(active_users))
    assert area_under_curve(values(eval_df.select(F.col("seq") < 0, "score"))) >= 0.8


def test_labeled_intruders_score_higher_than_owners_without_lookahead(spark, small_dir):
    history = spark.read.parquet(f"{small_dir}/login_history.parquet")
    scored = login_anomaly.compute_anomaly_scores(history)
    labeled = scored.join(
        spark.read.parquet(f"{small_dir}/login_reviews.parquet").dropna(), "seq"
    )
    assert area_under_curve(values(labeled, "is_intruder", "score")) >= 0.8

    is_before_cutoff = F.col("epoch_s") < history.agg(F.median("epoch_s")).first()[0]
    rescored = login_anomaly.compute_anomaly_scores(history.where(is_before_cutoff))
    assert values(rescored, "seq", "score") == values(
        scored.where(is_before_cutoff), "seq", "score"
    )


def test_models_score_edge_case_rows(spark, odd_dir, split_hot_keys, tmp_path):
    clicks = AD_CLICKS.read(spark, odd_dir)
    behavior = BEHAVIOR.read(spark, odd_dir)
    fraud_scores = click_fraud.train(
        clicks, CLICK_REVIEWS.read(spark, odd_dir), str(tmp_path / "fraud")
    )
    purchase_scores = propensity.train(behavior, str(tmp_path / "purchases"))
    assert all(
        0 <= score <= 1
        for score in values(fraud_scores, "score") + values(purchase_scores, "score")
    )
    assert (
        segments.train(behavior, str(tmp_path / "segments")).count()
        == fraud_scores.count()
    )

    logins = LOGINS.read(spark, odd_dir)
    anomaly_scores = values(login_anomaly.compute_anomaly_scores(logins), "score")
    assert len(anomaly_scores) == logins.dropna(subset=["user_id", "epoch_s"]).count()
    assert all(0 <= score < 100 for score in anomaly_scores)
