"""Tests for ML model accuracy on held-out data and for data leakage."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests import samples
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    sample_dir,
    run_duckdb_query,
    write_tables,
)
from trendmart.definitions import definition
from trendmart.plans.learning.forecast import fit_weekly_model, forecast_trend_volume
from trendmart.plans.learning.imputation import impute_user_age, impute_user_gender
from trendmart.plans.learning.interests import (
    ProfileVectorizer,
    build_interest_profiles,
)
from trendmart.plans.learning.recommendations import recommend_trends
from trendmart.plans.learning.segments import assign_segments, user_interest_segments
from trendmart.plans.learning.text_classifier import classify_text_trend, fit_word_votes


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def select(data_dir, query):
    return collect_rows(
        run_duckdb_query(data_dir, f"WITH {definition('distinct_ties')} {query}")
    )


def metrics(root, name):
    return json.loads((root / "metrics" / f"{name}.json").read_text())


def group_into_sets(pairs):
    grouped = defaultdict(set)
    for key, value in pairs:
        grouped[key].add(value)
    return grouped


def test_gender_imputation_accuracy_on_held_out_users(spark, data_dir, root):
    known_genders = dict(
        select(
            data_dir,
            "SELECT user_id, if(min(gender) = 'male', 1, 2) FROM genders "
            "GROUP BY 1 HAVING count(*) = 1",
        )
    )
    rows = impute_user_gender(spark, data_dir, str(root)).collect()
    users_with_searches = select(
        data_dir,
        "SELECT DISTINCT user_id FROM staged_users SEMI JOIN trend_searches USING (user_id)",
    )
    expected_splits = [
        (
            user,
            (
                "unlabelled"
                if user not in known_genders
                else "train" if user % 5 else "test"
            ),
        )
        for (user,) in users_with_searches
    ]
    assert_same_rows([row[:2] for row in rows], expected_splits)
    assert all(
        row.predicted_gender_id == (1 if row.male_probability >= 0.5 else 2)
        for row in rows
    )
    accuracy = np.mean(
        [
            row.predicted_gender_id == known_genders[row.user_id]
            for row in rows
            if row.user_group == "test"
        ]
    )
    assert accuracy >= 0.65
    assert metrics(root, "gender")["accuracy"] == pytest.approx(accuracy)


def test_age_imputation_beats_mean_baseline_on_held_out_users(spark, data_dir, root):
    users_pdf = impute_user_age(spark, data_dir, str(root)).toPandas()
    train_pdf, test_pdf = (
        users_pdf[users_pdf.user_group == split] for split in ("train", "test")
    )
    assert users_pdf.predicted_age.between(10, 100).all()
    assert (
        users_pdf.known_age.between(10, 100) == (users_pdf.user_group != "unlabelled")
    ).all()
    mae, baseline_mae = (
        (test_pdf.known_age - prediction).abs().mean()
        for prediction in (test_pdf.predicted_age, train_pdf.known_age.mean())
    )
    assert mae <= 0.93 * baseline_mae
    expected = {
        "test_users": len(test_pdf),
        "mean_absolute_error": mae,
        "baseline_error": baseline_mae,
    }
    assert metrics(root, "age") == pytest.approx(expected)


def test_trend_classifier_accuracy_on_held_out_texts(spark, data_dir, root):
    trends_by_text = group_into_sets(
        select(data_dir, "SELECT text, trend_id FROM listings")
    )
    rows = classify_text_trend(spark, data_dir, str(root)).collect()
    held_out = [(text, "test") for text in trends_by_text if len(text) % 5 == 0]
    assert_same_rows(
        [row[:2] for row in rows],
        held_out + select(data_dir, "SELECT text, 'unlisted' FROM unlisted"),
    )
    assert all(
        row.predicted_trend_id is not None and 0 <= row.confidence <= 1 for row in rows
    )
    accuracy = np.mean(
        [
            row.predicted_trend_id in trends_by_text[row.text]
            for row in rows
            if row.text_group == "test"
        ]
    )
    assert accuracy >= 0.5
    assert metrics(root, "text_trend")["accuracy"] == pytest.approx(accuracy)


def test_recommendation_hit_rate_on_held_out_searches(spark, data_dir, root):
    query = (
        "SELECT user_id, trend_id FROM trend_searches "
        "WHERE user_id IS NOT NULL AND request_date {} '2024-12-01'"
    )
    history, held_out = (
        group_into_sets(select(data_dir, query.format(op))) for op in ("<", ">=")
    )
    candidates = {
        user: set().union(*history.values()) - seen for user, seen in history.items()
    }
    recommended = group_into_sets(
        collect_rows(
            recommend_trends(spark, data_dir, str(root)).select("user_id", "trend_id")
        )
    )
    assert all(
        recommended[user] <= unseen and len(recommended[user]) == min(5, len(unseen))
        for user, unseen in candidates.items()
    )
    hit_rate = np.mean(
        [
            bool(held_out[user] & recommended[user])
            for user, unseen in candidates.items()
            if held_out[user] & unseen
        ]
    )
    assert hit_rate >= 0.25
    assert metrics(root, "recommendations")["hit_rate"] == pytest.approx(hit_rate)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, root):
    forecast_pdf = forecast_trend_volume(spark, data_dir, str(root)).toPandas()
    daily_counts = Counter(
        select(
            data_dir,
            "SELECT trend_id, request_date::DATE FROM trend_searches "
            "WHERE request_date IS NOT NULL",
        )
    )
    trends = {trend for trend, day in daily_counts if day < date(2024, 12, 18)}
    expected = [
        (
            trend,
            date(2024, 12, 18 + n),
            daily_counts[trend, date(2024, 12, 18 + n)],
            daily_counts[trend, date(2024, 12, 11 + n % 7)],
        )
        for trend in trends
        for n in range(14)
    ]
    assert_same_rows(
        forecast_pdf.drop(columns="forecast").itertuples(index=False), expected
    )
    forecast_error, baseline_error = (
        (forecast_pdf[column] - forecast_pdf.actual_count).abs().sum()
        for column in ("forecast", "baseline_count")
    )
    assert (forecast_pdf.forecast >= 0).all() and forecast_error < baseline_error
    assert metrics(root, "forecast") == pytest.approx(
        {"forecast_error": forecast_error, "baseline_error": baseline_error}
    )


def test_segments_reduce_inertia_and_report_exact_centroid_distances(spark, data_dir):
    searches = run_duckdb_query(
        data_dir,
        f"WITH {definition('distinct_ties')} FROM trend_searches WHERE user_id IS NOT NULL",
    )
    profiles_pdf = (
        searches.to_pandas()
        .groupby("user_id")
        .trend_id.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    users_pdf = (
        user_interest_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert list(users_pdf.segment.unique()) == list(range(1, 9))
    distances = np.linalg.norm(
        profiles_pdf - profiles_pdf.groupby(users_pdf.segment).transform("mean"), axis=1
    )
    assert users_pdf.distance.to_numpy() == pytest.approx(distances, abs=1e-7)
    assert (distances**2).sum() <= 0.92 * (
        (profiles_pdf - profiles_pdf.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 3, 8])
def test_assigns_one_segment_per_profile_when_few_are_distinct(spark, distinct):
    searches = [
        (user, None, str(max(user - 200, 0)), None) for user in range(200 + distinct)
    ]
    listings_df = create_df(
        spark, [(trend, str(trend)) for trend in range(distinct)], "staged_contains"
    )
    segments_df = assign_segments(
        build_interest_profiles(
            create_df(spark, searches, "staged_requested"), listings_df
        )
    )
    assert_same_rows(
        segments_df.select("user_id", "segment"),
        [(user, int(text) + 1) for user, _, text, _ in searches],
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (impute_user_gender, ["user_id", "round(male_probability, 6)"]),
        (impute_user_age, ["user_id", "round(predicted_age, 6)"]),
        (recommend_trends, ["*"]),
        (forecast_trend_volume, ["trend_id", "request_day", "forecast"]),
        (classify_text_trend, ["*"]),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, columns
):
    tables = samples.awkward()
    if job in (impute_user_gender, impute_user_age):
        held_out_ids = {
            row[0]
            for row in tables["staged_users"]
            if row[0] is not None and row[0] % 5 == 0
        }
        other_users = [
            row for row in tables["staged_users"] if row[0] not in held_out_ids
        ]
        tables["staged_users"] = other_users + [
            (user, None, date(1950, 1, 1), None, "Male") for user in held_out_ids
        ]
    elif job is classify_text_trend:
        tables["staged_contains"] += [
            (55, text)
            for trend, text in tables["staged_contains"] * 9
            if trend and text and len(text) % 5 == 0
        ]
    else:
        tables["staged_requested"] += [
            (user, 1, "green tea", datetime(2024, 12, 18)) for user in range(50)
        ]
    result_df = job(spark, write_tables(tmp_path / "in", tables))
    assert_same_rows(
        result_df.selectExpr(*columns), job(spark, awkward_dir).selectExpr(*columns)
    )


def test_each_trend_has_unique_feature_index(spark):
    profiles_df = spark.range(1_100).selectExpr(
        "id AS user_id", "map(id, 1.0D) AS profile"
    )
    vectors = [
        row.features
        for row in ProfileVectorizer.fit(profiles_df)
        .with_features(profiles_df)
        .collect()
    ]
    assert sorted(tuple(vector.indices) for vector in vectors) == [
        (n,) for n in range(1_100)
    ]


def test_forecast_is_sensitive_to_single_early_search(spark):
    def fit_model(first_day_count):
        rows = [
            (1, date(2024, 10, 1) + timedelta(n), 20 if n else first_day_count)
            for n in range(78)
        ]
        counts_df = create_df(
            spark, rows, "trend_id bigint, request_day date, search_count bigint"
        )
        return sorted(collect_rows(fit_weekly_model(counts_df, date(2024, 12, 18))))

    baseline, perturbed = ([row[2] for row in fit_model(count)] for count in (20, 21))
    assert (
        baseline == pytest.approx([20] * 7)
        and perturbed[date(2024, 10, 1).weekday()] > 20.001
    )


def test_word_votes_include_rare_word_trend_pairs(spark):
    listings = [(2, "tea party"), *((1, f"tea {n}") for n in range(99))]
    votes_df = fit_word_votes(create_df(spark, listings, "staged_contains")).where(
        "word = 'tea'"
    )
    assert_same_rows(votes_df.select("trend_id"), [(1,), (2,)])
