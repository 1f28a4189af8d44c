"""Tests that votes from words common to many trends and texts are fully counted, not shuffled."""

import pytest

from tests.support import assert_same_rows, create_df, measure_shuffle_bytes
from trendmart.plans.learning import text_classifier
from trendmart.plans.learning.text_classifier import predict_trends


def test_common_word_votes_are_not_shuffled_per_text(spark):
    texts_df = spark.range(3_000).selectExpr("concat('buy thing', id) AS text")
    votes_df = spark.range(300).selectExpr(
        "'buy' AS word", "id AS trend_id", "1 / (id + 2) AS vote"
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: predict_trends(texts_df, votes_df).collect()
        )
        < 3_000 * 300
    )


@pytest.mark.parametrize("broadcast_votes", [0, 2, 100])
def test_counts_all_votes_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_votes
):
    monkeypatch.setattr(text_classifier, "BROADCAST_VOTES", broadcast_votes)
    votes = [("buy", 1, 0.3), ("buy", 2, 0.2), ("tea", 2, 1.0)]
    predictions_df = predict_trends(
        create_df(spark, [("buy",), ("buy tea",), ("chess",)], "text string"),
        create_df(spark, votes, "word string, trend_id bigint, vote double"),
    )
    assert_same_rows(
        predictions_df, [("buy", 1, 0.3), ("buy tea", 2, 0.6), ("chess", None, None)]
    )
