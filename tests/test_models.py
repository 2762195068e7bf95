"""Tests for model accuracy on held-out data, data leakage and degenerate training data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, unix_millis, when

from storepulse.functions.times import DAY, to_epoch_day
from storepulse.models import (
    abuse,
    anomalies,
    categories,
    churn,
    forecast,
    recommender,
    segments,
    vocabulary,
)
from storepulse.plans.orders import build_rfm_profiles
from storepulse.queries import predictions
from storepulse.queries._setup import read
from storepulse.queries.predictions import HELD_OUT_VERDICTS, HELD_OUT_WEEK
from tests.support import to_multiset, create_df, from_epoch_millis, read_table, sql

CUTOFF = to_epoch_day(HELD_OUT_WEEK) * DAY
PROFILE_SCHEMA = "user_id STRING, recency_days INT, order_count BIGINT, amount DOUBLE"


def auc(pos_scores, neg_scores):
    return (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2


def read_quality_report(spark, model_dir):
    return spark.read.json(f"{model_dir}/quality").first()


def test_abuse_model_meets_auc_threshold_without_label_leakage(
    spark, large_folder, tmp_path
):
    *logs, reviews = read(
        spark, large_folder, "startup_logs", "event_logs", "device_reviews"
    )
    rows = abuse.score_devices(
        *logs, reviews, HELD_OUT_VERDICTS, str(tmp_path)
    ).collect()
    labels = {
        review["mid"]: review["is_abuse"]
        for review in read_table(large_folder, "device_reviews")
    }
    pos_scores, neg_scores = (
        [
            row.abuse_score
            for row in rows
            if row.data_role == "test" and labels[row.mid] is v
        ]
        for v in (True, False)
    )
    assert auc(pos_scores, neg_scores) >= 0.8
    assert read_quality_report(spark, tmp_path).auc == pytest.approx(
        auc(pos_scores, neg_scores), abs=0.005
    )

    is_test = unix_millis("reviewed_at") >= to_epoch_day(HELD_OUT_VERDICTS) * DAY
    flipped_reviews = reviews.withColumn("is_abuse", col("is_abuse") != is_test)
    assert to_multiset(
        abuse.score_devices(
            *logs, flipped_reviews, HELD_OUT_VERDICTS, str(tmp_path / "flipped")
        )
    ) == to_multiset(rows)


@pytest.mark.parametrize("verdict", [True, False, None])
def test_abuse_scores_are_constant_without_both_classes(
    spark, awkward_folder, tmp_path, verdict
):
    reviews = create_df(
        spark, "device_reviews", [("hot", from_epoch_millis(0), verdict)]
    )
    logs = read(spark, awkward_folder, "startup_logs", "event_logs")
    (score,) = {
        row.abuse_score
        for row in abuse.score_devices(
            *logs, reviews, HELD_OUT_VERDICTS, str(tmp_path)
        ).collect()
    }
    assert 0 <= score <= 1


def test_churn_model_meets_auc_threshold_without_data_leakage(
    spark, large_folder, tmp_path
):
    (launches,) = read(spark, large_folder, "startup_logs")
    rows = churn.predict_churn(launches, HELD_OUT_WEEK, str(tmp_path)).collect()
    labels_sql = f"""
        SELECT mid, NOT bool_or(ts BETWEEN {CUTOFF} AND {CUTOFF + 7 * DAY - 1}) FROM startup_logs WHERE mid IS NOT NULL
        GROUP BY mid HAVING bool_or(ts BETWEEN {CUTOFF - 7 * DAY} AND {CUTOFF - 1})
    """
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        sql(large_folder, labels_sql).fetchall()
    )
    pos_scores, neg_scores = (
        [row.churn_probability for row in rows if row.churned is label]
        for label in (True, False)
    )
    assert auc(pos_scores, neg_scores) >= 0.68
    assert np.mean(pos_scores + neg_scores) == pytest.approx(
        len(pos_scores) / len(rows), abs=0.1
    )

    without_holdout = churn.predict_churn(
        launches.filter(col("ts") < CUTOFF), HELD_OUT_WEEK, str(tmp_path / "blind")
    )
    assert dict(without_holdout.drop("churned").collect()) == pytest.approx(
        {row.mid: row.churn_probability for row in rows}, abs=2e-6
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_folder, tmp_path):
    (launches,) = read(spark, large_folder, "startup_logs")
    result = forecast.forecast_week(launches, HELD_OUT_WEEK, str(tmp_path))
    first_launches_sql = "SELECT min(ts) FROM startup_logs WHERE mid IS NOT NULL GROUP BY mid, ts // 86400000"
    counts = Counter(
        (ts - CUTOFF) // 3_600_000
        for (ts,) in sql(large_folder, first_launches_sql).fetchall()
    )
    rows = sorted(result.collect())
    assert [row.actual for row in rows] == [counts[hour] for hour in range(168)]
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < sum(abs(counts[hour] - counts[hour - 168]) for hour in range(168))
    assert read_quality_report(spark, tmp_path).absolute_error == pytest.approx(error)

    without_holdout = forecast.forecast_week(
        launches.filter(col("ts") < CUTOFF), HELD_OUT_WEEK, str(tmp_path / "blind")
    )
    assert to_multiset(without_holdout.drop("actual")) == to_multiset(
        result.drop("actual")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, tmp_path, scale):
    profiles = build_rfm_profiles(*read(spark, str(data_root / scale), "order_info"))
    rows = segments.segment_buyers(profiles, str(tmp_path)).collect()
    log_features = np.log1p(
        np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assignments = np.array([row.segment for row in rows])
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        distances[np.arange(len(rows)), assignments].sum() <= 0.35 * (points**2).sum()
    )
    saved_segments = (
        spark.read.json(f"{tmp_path}/segments").orderBy("segment").collect()
    )
    assert np.allclose([row.centre for row in saved_segments], centroids)
    assert [row.buyers for row in saved_segments] == list(np.bincount(assignments))


def test_buyers_with_identical_features_share_a_segment(spark, tmp_path):
    profiles = create_df(
        spark, PROFILE_SCHEMA, [("a", 0, 1, -5.0), ("b", 0, 1, 0.0), ("c", 0, 1, 9.0)]
    )
    assignments = dict(
        segments.segment_buyers(profiles, str(tmp_path))
        .select("user_id", "segment")
        .collect()
    )
    assert assignments["a"] == assignments["b"] != assignments["c"]


@pytest.mark.parametrize("days_earlier", [0, 7])
def test_recommendations_beat_popularity_baseline(
    spark, large_folder, tmp_path, days_earlier
):
    cutoff_date = HELD_OUT_WEEK - timedelta(days_earlier)
    cutoff = CUTOFF - days_earlier * DAY
    orders, lines = read(spark, large_folder, "order_info", "order_detail")
    result = recommender.recommend_products(orders, lines, cutoff_date, str(tmp_path))
    purchases_sql = f"""
        SELECT user_id, sku_id, epoch_us(o.change_ts) < {cutoff * 1000}
        FROM order_detail JOIN order_info o ON order_id = o.id
        WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
    """
    train_skus = defaultdict(set)
    test_skus = defaultdict(set)
    recommendations = defaultdict(list)
    for user, sku, is_train in sql(large_folder, purchases_sql).fetchall():
        (train_skus if is_train else test_skus)[user].add(sku)
    for row in result.orderBy("item_rank").collect():
        recommendations[row.user_id].append(row)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    assert set(recommendations) == set(train_skus)
    hits = baseline_hits = 0
    for user, rows in recommendations.items():
        skus = {row.sku_id for row in rows if buyer_counts[row.sku_id]} - train_skus[
            user
        ]
        assert [row.item_rank for row in rows] == list(range(1, 11)) and len(skus) == 10
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += bool(skus & test_skus[user])
        baseline_hits += bool(
            test_skus[user].intersection(
                [sku for sku in popular_skus if sku not in train_skus[user]][:10]
            )
        )
    assert read_quality_report(spark, tmp_path).hits == hits > baseline_hits

    train_orders = orders.filter(unix_millis("change_ts") < cutoff)
    assert to_multiset(
        recommender.recommend_products(
            train_orders, lines, cutoff_date, str(tmp_path / "blind")
        )
    ) == to_multiset(result)


def test_recommends_only_unpurchased_products_when_few_remain(spark, tmp_path):
    purchases = [("reseller", f"{n:02}", n) for n in range(30)] + [
        ("other", "00", 0),
        ("loner", "rare", 0),
    ]
    histories = recommender.build_buyer_histories(
        create_df(spark, "user_id STRING, sku_id STRING, bought BIGINT", purchases)
    )
    recommender.train(histories, str(tmp_path))
    rows = recommender.recommend(histories, str(tmp_path)).collect()
    assert Counter(row.user_id for row in rows) == {
        "reseller": 1,
        "other": 10,
        "loner": 10,
    }
    assert [row.sku_id for row in rows if row.user_id == "reseller"] == ["rare"]


def test_category_model_meets_accuracy_threshold_without_label_leakage(
    spark, large_folder, tmp_path
):
    (products,), is_test = read(spark, large_folder, "sku_info"), col(
        "sku_id"
    ).endswith("7")
    rows = categories.fill_categories(products, is_test, str(tmp_path)).collect()
    labels = {
        product["sku_id"]: product["sku_category3_id"]
        for product in read_table(large_folder, "sku_info")
    }
    assert {row.sku_id for row in rows} == {
        sku for sku, category in labels.items() if category is None or sku.endswith("7")
    }
    accuracy = np.mean(
        [
            row.predicted_category3_id == labels[row.sku_id]
            for row in rows
            if row.data_role == "test"
        ]
    )
    assert read_quality_report(spark, tmp_path).accuracy == pytest.approx(accuracy)
    assert accuracy >= 0.8

    category = when(is_test, concat("sku_category3_id", lit("?"))).otherwise(
        col("sku_category3_id")
    )
    perturbed_products = products.withColumns(
        {
            "sku_name": regexp_replace(F.upper("sku_name"), " ", " \t"),
            "sku_category3_id": category,
        }
    )
    assert to_multiset(
        categories.fill_categories(
            perturbed_products, is_test, str(tmp_path / "disguised")
        )
    ) == to_multiset(rows)


@pytest.mark.parametrize("known", [[], [{"sku_id": "1", "sku_category3_id": "only"}]])
def test_category_model_handles_zero_or_one_training_example(spark, tmp_path, known):
    products = create_df(spark, "sku_info", [{"sku_id": "2"}, *known])
    (row,) = categories.fill_categories(products, lit(False), str(tmp_path)).collect()
    assert (row.data_role, row.predicted_category3_id) == (
        "missing",
        "only" if known else None,
    )


def test_busiest_minute_counts_device_events_across_accounts(spark):
    events = create_df(
        spark,
        "event_logs",
        [{"log_id": n, "mid": "m", "uid": str(n), "ts": n} for n in range(100)],
    )
    assert (
        anomalies.aggregate_daily_behaviour(
            create_df(spark, "startup_logs", []), events
        )
        .first()
        .busiest_minute
        == 100
    )


def test_reactivated_device_is_not_flagged_as_new(spark):
    launches = create_df(
        spark,
        "startup_logs",
        [(1, 0, "old"), (2, 99 * DAY, "old"), (3, 99 * DAY, "new")],
    )
    assert dict(
        churn.build_snapshots(launches, [100]).select("mid", "newcomer").collect()
    ) == {"old": False, "new": True}


def test_discovers_held_out_dictionary_words_without_data_leakage(
    spark, large_folder, tmp_path
):
    (titles, words), is_test = (
        read(spark, large_folder, "sku_titles", "search_words"),
        col("word_id") % 10 == 7,
    )
    rows = vocabulary.discover_words(titles, words, is_test, str(tmp_path)).collect()
    texts = [row["title"] or "" for row in read_table(large_folder, "sku_titles")]
    assert all(
        row.title_count == sum(row.word in text for text in texts) >= 5
        and 0 < row.score < 1
        for row in rows
    )
    candidates = {row.word for row in rows}
    entries = read_table(large_folder, "search_words")
    assert not candidates & {
        entry["word"] for entry in entries if entry["word_id"] % 10 != 7
    }
    quality = read_quality_report(spark, tmp_path)
    assert (
        quality.share_of_proposals
        == len(candidates & {entry["word"] for entry in entries}) / len(rows)
        >= 0.15
    )
    assert quality.share_found >= 0.7
    assert {
        row.value for row in spark.read.text(f"{tmp_path}/extension").collect()
    } == candidates
    assert to_multiset(
        vocabulary.discover_words(
            titles, words.filter(~is_test), is_test, f"{tmp_path}/blind"
        )
    ) == to_multiset(rows)


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    normal_events = [
        (f"m{n}", str(n), "clickItem", n + step * 60_000)
        for n in range(200)
        for step in range(1 + n % 9)
    ]
    abuse_events = [("farm", f"f{n}", "coupon", n * 600_000) for n in range(6)]
    events = [
        dict(zip(("log_id", "mid", "uid", "event_id", "ts"), (n, *row)))
        for n, row in enumerate(normal_events + abuse_events)
    ]
    crash_loop_launches = [
        {"log_id": n, "mid": "crash loop", "ts": n} for n in range(300)
    ]
    device_days = anomalies.rank_device_days(
        create_df(spark, "startup_logs", crash_loop_launches),
        create_df(spark, "event_logs", events),
        str(tmp_path),
    )
    rows = device_days.orderBy("anomaly_rank").collect()
    assert [(row.mid, row.main_reason) for row in rows[:2]] == [
        ("farm", "accounts"),
        ("crash loop", "launches"),
    ]
    assert [row.anomaly_rank for row in rows] == list(range(1, 203))


@pytest.mark.parametrize(
    ("query", "column", "upper"),
    [
        (predictions.abuse_device_classifier, "abuse_score", 1),
        (predictions.device_churn_model, "churn_probability", 1),
        (predictions.hourly_dau_forecast, "forecast", 100),
        (predictions.buyer_segments, "segment", 4),
        (predictions.product_category_fill, "confidence", 1),
        (predictions.device_anomaly_scores, "anomaly_score", 100),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward_folder, query, column, upper
):
    values = [row[column] for row in query(spark, awkward_folder).collect()]
    assert values and all(0 <= value <= upper for value in values)
