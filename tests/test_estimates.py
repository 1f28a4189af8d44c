"""Test approximate results against exact DuckDB queries."""

import math

import pytest

from tests.support import collect_rows, sample_dir, run_duckdb_query
from trendmart.definitions import definition
from trendmart.plans.estimates.similar_users import approx_similar_users
from trendmart.plans.estimates.sketches import (
    approx_heavy_texts,
    approx_search_gap_quantiles,
    approx_trend_reach,
)


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def get_exact_rows(data_dir, name):
    return collect_rows(run_duckdb_query(data_dir, definition(name)))


def test_reach_is_within_five_percent(spark, data_dir):
    estimates = {
        row[:2]: row[2] for row in collect_rows(approx_trend_reach(spark, data_dir))
    }
    exact = {row[:2]: row[2] for row in get_exact_rows(data_dir, "exact_trend_reach")}
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    estimates = {
        row[:2]: row[2:] for row in collect_rows(approx_heavy_texts(spark, data_dir))
    }
    for trend, text, count, total in get_exact_rows(data_dir, "exact_text_shares"):
        if (trend, text) in estimates:
            estimate, reported_total = estimates.pop((trend, text))
            assert (
                reported_total == total
                and 200 * count >= total
                and 200 * abs(estimate - count) <= total
            )
        else:
            assert 100 * count < total
    assert not estimates


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = {
        day: stats
        for day, *stats in collect_rows(approx_search_gap_quantiles(spark, data_dir))
    }
    exact = dict(get_exact_rows(data_dir, "exact_search_gaps"))
    assert estimates.keys() == exact.keys()
    for day, (count, *quantiles) in estimates.items():
        assert count == len(exact[day]) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in exact[day][
                    max(math.floor((q - 0.005) * count) - 1, 0) : math.ceil(
                        (q + 0.005) * count
                    )
                ]
            )


def test_similar_users_have_no_false_positives_and_high_recall(spark, data_dir):
    approximate = set(collect_rows(approx_similar_users(spark, data_dir)))
    exact = set(get_exact_rows(data_dir, "exact_similar_users"))
    assert approximate <= exact
    assert len(exact - approximate) <= max(1, len(exact) // 10)
