"""Test that trend label propagation shuffles numeric IDs rather than texts in each iteration."""

import random
from datetime import datetime

from tests.support import assert_same_rows, create_df, measure_shuffle_bytes
from trendmart.plans.graphs.search_paths import propose_trends
from trendmart.scratch import materialize


def test_texts_are_not_reshuffled_in_each_iteration(spark, at_scale):
    # Synthetic data: each user searches a sequence of long random texts; only the first is listed.
    rng = random.Random(0)
    searches = [
        (user, step, rng.randbytes(2_000).hex(), datetime(2024, 10, 1, 0, step))
        for user in range(100)
        for step in range(5)
    ]
    listings = [(user, text) for user, step, text, _ in searches if not step]

    def propagate():
        proposals_df = propose_trends(
            materialize(create_df(spark, searches, "staged_requested")),
            create_df(spark, listings, "staged_contains"),
        )
        assert_same_rows(
            proposals_df,
            [(text, user, step, 1) for user, step, text, _ in searches if step],
        )

    assert measure_shuffle_bytes(spark, propagate) < 9 * sum(
        len(text) for _, _, text, _ in searches
    )
