"""Test that each model recovers a known pattern from a small dataset with edge-case rows.

Two synthetic cohorts have a search session every Monday: young men search for tea, and older women
for chess. Each cohort also searches for two texts that are not listed under any trend.
"""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.samples import EDGE_CASE_TEXTS
from tests.support import collect_rows, write_tables
from trendmart.plans.learning.forecast import forecast_trend_volume
from trendmart.plans.learning.imputation import impute_user_age, impute_user_gender
from trendmart.plans.learning.text_classifier import classify_text_trend

TEA, CHESS = 0, 1
TEXTS = {
    TEA: ["green tea", "black tea", "tea pot", "iced tea", "tea leaf"],
    CHESS: ["chess set", "chess clock", "speed chess", "chess puzzle", "chess opening"],
}
UNLISTED_TEXTS = {TEA: ["tea shop", "tea cup"], CHESS: ["chess club", "chess coach"]}
DEMOGRAPHICS = {TEA: (date(2005, 1, 1), "Male"), CHESS: (date(1965, 1, 1), "Female")}
NUM_USERS = 40
UNLABELLED = {TEA: 2, CHESS: 3}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(0)
    users = [(None, None, None, None, None)]
    searches = []
    for user in range(NUM_USERS):
        topic = user % 2
        birthdate, gender = (
            (date(1900, 1, 1), "?")
            if user == UNLABELLED[topic]
            else DEMOGRAPHICS[topic]
        )
        users.append((user, None, birthdate, None, gender))
        for week in range(13):
            start = datetime(2024, 10, 7, 12) + timedelta(weeks=week)
            session_texts = rng.sample(TEXTS[topic] + UNLISTED_TEXTS[topic], 7)
            searches += [
                (user, n, text, start + timedelta(minutes=n))
                for n, text in enumerate(session_texts)
            ]
    searches += [
        (None, None, "", None),
        (1, 1, None, None),
        (None, 1, "green tea", None),
    ]
    listings = [(topic, text) for topic, texts in TEXTS.items() for text in texts] * 2
    listings += [
        (None, "tea shop"),
        (TEA, None),
        *((7, text) for text in EDGE_CASE_TEXTS),
    ]
    tables = {
        "staged_users": users * 2,
        "staged_requested": searches,
        "staged_contains": listings,
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_gender_is_predicted_from_search_topic(spark, data_dir):
    predictions_df = impute_user_gender(spark, data_dir).select(
        "user_id", "predicted_gender_id"
    )
    assert dict(collect_rows(predictions_df)) == {
        user: 1 + user % 2 for user in range(NUM_USERS)
    }


def test_implausible_age_is_imputed_from_search_topic(spark, data_dir):
    imputed_df = impute_user_age(spark, data_dir).filter("user_group = 'unlabelled'")
    expected = {UNLABELLED[TEA]: 20, UNLABELLED[CHESS]: 60}
    assert dict(
        collect_rows(imputed_df.select("user_id", "predicted_age"))
    ) == pytest.approx(expected, abs=2)


def test_unlisted_texts_are_classified_by_their_words(spark, data_dir):
    predictions = {
        row.text: row for row in classify_text_trend(spark, data_dir).collect()
    }
    for topic, texts in UNLISTED_TEXTS.items():
        assert [predictions[text].predicted_trend_id for text in texts] == [
            topic,
            topic,
        ]
    assert predictions[""].confidence < 0.01 < predictions["tea shop"].confidence


def test_forecast_captures_weekly_seasonality(spark, data_dir):
    forecasts = forecast_trend_volume(spark, data_dir).collect()
    assert {row.actual_count for row in forecasts} == {0, 100}
    assert all(
        row.forecast == pytest.approx(row.actual_count, abs=5) for row in forecasts
    )
