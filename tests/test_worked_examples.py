"""Tests every report and audit against hand-computed results for small synthetic edge cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_rows, write_tables
from trendmart.catalog import all_jobs
from trendmart.sources.tables import STAGED_SCHEMAS

JOBS = all_jobs()


def make_timestamp(time):
    return time and datetime.fromisoformat(f"2024-{time}")


def day(month_and_day):
    return make_timestamp(month_and_day).date()


def search(user_id, text, time=None, request=None, times=1):
    return [(user_id, request, text, make_timestamp(time))] * times


def make_user_row(user_id, gender="Male", born=None, registered=None):
    return (
        user_id,
        None,
        born and date(born, 12, 31),
        registered and day(registered),
        gender,
    )


# Maps each job name to (input tables, expected rows).
EXAMPLES = {
    "trend_audience_overlap": (
        {
            "staged_contains": [
                (1, "a"),
                (2, "b"),
                (3, "c"),
                (1, "unsearched"),
                (2, "unsearched"),
            ],
            "staged_requested": search(1, "a", times=2)
            + search(1, "b")
            + search(2, "b")
            + search(None, "a")
            + search(None, "c"),
        },
        [(1, 2, 1, 2, 1, 1 / 2, 1)],
    ),
    # Five users meet the minimum support and four do not; 0.5 is exactly the minimum confidence.
    "trend_association_rules": (
        {
            "staged_contains": [(9, "a"), (10, "b"), (11, "c"), (12, "d")],
            "staged_requested": [
                (user_id, None, text, None)
                for text, user_count in {"a": 5, "b": 10, "c": 11, "d": 4}.items()
                for user_id in range(user_count)
            ],
        },
        [
            ("9", 10, 5, 1.0, 11 / 10),
            ("9", 11, 5, 1.0, 1.0),
            ("10", 9, 5, 0.5, 11 / 10),
            ("10", 11, 10, 1.0, 1.0),
            ("11", 10, 10, 10 / 11, 1.0),
            ("9,10", 11, 5, 1.0, 1.0),
            ("9,11", 10, 5, 1.0, 11 / 10),
            ("10,11", 9, 5, 0.5, 11 / 10),
        ],
    ),
    "top_texts_per_gender": (
        {
            "staged_users": [make_user_row(1), make_user_row(1, "female")],
            "staged_lives_in": [(1, 7)] * 2,
            "staged_contains": [(3, text) for text in "abcdeF"],
            "staged_requested": [(1, 1, text, None) for text in "abcdeFFF"]
            + search(1, "e", request=2)
            + search(1, "d"),
        },
        [
            (3, 7, "male", rank, text, 1 + (text == "e"), 7)
            for rank, text in enumerate("eFabc", 1)
        ],
    ),
    "trend_region_gender_totals": (
        {
            "staged_users": [make_user_row(1)],
            "staged_lives_in": [(1, 7), (1, 8)],
            "staged_contains": [(3, "a")],
            "staged_requested": search(1, "a", request=1, times=2)
            + search(1, "a", request=2),
        },
        [
            (t, r, gender, 2, 1)
            for t in (3, None)
            for r in (7, 8, None)
            for gender in ("male", None)
        ],
    ),
    # The ages are 10, 10, 10 and 50.
    "trend_age_percentiles": (
        {
            "staged_users": [
                make_user_row(1, born=2015),
                make_user_row(2, born=1975),
                make_user_row(2, born=2000),
            ],
            "staged_lives_in": [(1, 7), (2, 7), (4, 7)],
            "staged_contains": [(3, "a")],
            "staged_requested": search(1, "a", times=3)
            + search(2, "a")
            + search(4, "a"),
        },
        [(3, 7, 4, 10, 10, 10, 50, 300**0.5)],
    ),
    "regional_trend_affinity": (
        {
            "staged_lives_in": [(1, 7), (2, 8)],
            "staged_contains": [(3, "a"), (4, "b")],
            "staged_requested": search(1, "b")
            + search(1, "a")
            + search(2, "a", times=2),
        },
        [(3, 7, 1, 0.5, 2 / 3, 1), (4, 7, 1, 0.5, 2.0, 2), (3, 8, 2, 1.0, 4 / 3, 1)],
    ),
    "gender_distinctive_texts": (
        {
            "staged_users": [
                make_user_row(1),
                make_user_row(2, "Female"),
                make_user_row(5),
                make_user_row(5, "Female"),
            ],
            "staged_contains": [(3, "a"), (3, "b")],
            "staged_requested": search(1, "a", times=3)
            + search(2, "b", times=2)
            + search(5, "b", times=9),
        },
        [(3, "male", 1, "a", 3, 0, (4 / 5) / (1 / 4))],
    ),
    "daily_trend_series": (
        {
            "staged_contains": [(3, "a")],
            "staged_requested": search(1, "a", "10-01 23:59:59", times=2)
            + search(None, "a", "10-08")
            + search(2, "a"),
        },
        [
            (3, day("10-01"), 2, 2 / 7, 2, 1),
            *((3, day(f"10-0{n}"), 0, 2 / 7, 2, 1) for n in range(2, 8)),
            (3, day("10-08"), 1, 1 / 7, 3, 0),
        ],
    ),
    # October 6 is a Sunday. Week 2 has no growth, and week 4 follows a week with no searches.
    "rising_texts": (
        {
            "staged_lives_in": [(1, 7)],
            "staged_requested": search(1, "a", "10-06 23:59:59")
            + search(1, "a", "10-07")
            + search(1, "a", "10-21", times=5),
        },
        [(7, day("09-30"), 1, "a", 1, 0, 6 / 5), (7, day("10-21"), 1, "a", 5, 0, 2.0)],
    ),
    # Trend 3: October 14 has too little history, and nine searches are below the minimum count.
    # Trend 4 reaches exactly three times its mean.
    "trend_bursts": (
        {
            "staged_contains": [(3, "a"), (4, "b")],
            "staged_requested": [
                row
                for n, times in {1: 1, 14: 10, 15: 10, 16: 10, 17: 9}.items()
                for row in search(1, "a", f"10-{n:02}", times=times)
            ]
            + search(1, "b", "10-01", times=56)
            + search(1, "b", "10-15", times=12),
        },
        [(3, day("10-15"), day("10-16"), 20, day("10-15"), 10)],
    ),
    # Residences carry forward to later snapshots; listings do not.
    "point_in_time_trend_counts": (
        {
            "past_contains": [(3, "a", day("10-15")), (4, "a", day("11-01"))],
            "past_lives_in": [(1, 7, day("10-20")), (2, 8, day("11-01"))],
            "staged_requested": search(1, "a", "10-14 23:59:59")
            + search(1, "a", "10-15")
            + search(1, "a", "11-01", times=2),
        },
        [(day("10-01"), 3, None, 1, 1), (day("11-01"), 4, 7, 2, 1)],
    ),
    "search_sessions": (
        {
            "staged_requested": search(1, "b", "10-01 23:40:00", times=2)
            + search(1, "a", "10-01 23:40:59")
            + search(1, "a", "10-01 23:41:00")
            + search(1, None, "10-02 00:11:00")
            + search(1, "c", "10-02 00:41:01")
        },
        [
            (
                1,
                1,
                make_timestamp("10-01 23:40"),
                make_timestamp("10-02 00:11"),
                4,
                2,
                "b",
                None,
                2,
            ),
            (
                1,
                2,
                make_timestamp("10-02 00:41:01"),
                make_timestamp("10-02 00:41:01"),
                1,
                1,
                "c",
                "c",
                1,
            ),
        ],
    ),
    # A transition made by two distinct users outranks one made three times by a single user.
    "next_search_suggestions": (
        {
            "staged_requested": [
                (1, n, text, make_timestamp("10-01"))
                for n, text in enumerate("aababab")
            ]
            + [(user_id, None, "a", make_timestamp("10-01")) for user_id in (2, 3, 4)]
            + [
                (user_id, None, "c", make_timestamp("10-01 00:30"))
                for user_id in (2, 3)
            ]
            + search(4, "c", "10-01 00:30:01")
        },
        [
            ("a", 1, "c", 2, 2, 2 / 5),
            ("a", 2, "b", 3, 1, 3 / 5),
            ("b", 1, "a", 2, 1, 1.0),
        ],
    ),
    "cohort_retention": (
        {
            "staged_users": [
                make_user_row(1, registered="10-31"),
                make_user_row(1, registered="11-05"),
                make_user_row(2, registered="10-15"),
            ],
            "staged_requested": search(1, None, "10-31")
            + search(1, "a", "11-01")
            + search(2, "a", "10-14 23:59:59"),
        },
        [(day("10-01"), 0, 2, 1, 0.5), (day("10-01"), 1, 2, 1, 0.5)],
    ),
    "user_search_profiles": (
        {
            "staged_users": [make_user_row(1), make_user_row(1), make_user_row(2)],
            "staged_contains": [(4, "a"), (3, "b")],
            "staged_requested": search(1, "a", "10-31 23:59")
            + search(1, "b", "11-01")
            + search(1, None, "11-03")
            + search(1, "A"),
        },
        [
            (1, 4, 3, 3, 2, make_timestamp("11-03"), 2, 3),
            (2, 0, 0, 0, 0, None, 0, None),
        ],
    ),
    "discover_graph_schema": (
        {
            "graph_nodes": [
                (1, ["A", "A", None], {"p": "9" * 18, "P": ""}),
                (2, ["A"], {"p": "9" * 19}),
                (3, [], {"p": "1"}),
            ],
            "graph_edges": [(1, 1, 2, "E", {"p": "2024-13-45 🍵"})],
        },
        [
            ("node", "A", "p", 2, 2, 1, 0, 19),
            ("node", "A", "P", 2, 0, 0, 0, 0),
            ("edge", "E", "p", 1, 1, 0, 1, 12),
        ],
    ),
    "graph_edge_audit": (
        {
            "graph_nodes": [(1, ["Admin", "User"], {}), (2, ["Region"], {})],
            "graph_edges": [
                (0, 9, 9, "lives_in", {}),
                *(
                    (edge_id, *endpoints, "LIVES_IN", {})
                    for edge_id, endpoints in enumerate(
                        [(1, 2), (9, 9), (1, 9), (2, 1), (1, 1)], 1
                    )
                ),
            ],
        },
        [
            (0, "lives_in", "unknown_type"),
            (2, "LIVES_IN", "missing_src"),
            (3, "LIVES_IN", "missing_dst"),
            (4, "LIVES_IN", "reversed"),
            (5, "LIVES_IN", "wrong_label"),
        ],
    ),
    "graph_snapshot_drift": (
        {
            "staged_regions": [
                (1, "North"),
                (1, "North"),
                (2, "South"),
                (None, "rejected"),
            ],
            "graph_nodes": [
                (node_id, ["Region"], {"regionId": region_id, "name": name})
                for node_id, (region_id, name) in enumerate(
                    [("1", "North"), ("2", "south"), ("x", "?")]
                )
            ],
        },
        [
            ("Region", 1, 2, 1),
            *(
                (name, 0, 0, 0)
                for name in ("Trend", "User", "LIVES_IN", "CONTAINS", "REQUESTED")
            ),
        ],
    ),
    # User 2 would also fail every later check; only the first failure reason is reported.
    "mart_loss_funnel": (
        {
            "staged_regions": [(7, None)],
            "staged_trends": [(3, None, "inactive"), (4, None, "Active")],
            "staged_contains": [(3, "a"), (4, "a"), (4, "b"), (None, "c")],
            "staged_users": [
                make_user_row(1),
                make_user_row(1, "?"),
                make_user_row(2, "male"),
                make_user_row(5),
                make_user_row(6),
            ],
            "staged_lives_in": [(1, 7), (1, 8), (5, None), (6, 8)],
            "staged_requested": search(2, None)
            + [(2, 1, text, None) for text in (None, "c", "b")]
            + [(user_id, 1, "a", None) for user_id in (9, 2, 5, 6, 1, 1)],
        },
        [
            ("counted", 2, 0.2),
            *(
                (outcome, 1, 0.1)
                for outcome in ("null_id", "null_text", "unlisted_text")
            ),
            *(
                (outcome, 1, 0.1)
                for outcome in ("no_valid_trend", "unknown_user", "invalid_gender")
            ),
            *((outcome, 1, 0.1) for outcome in ("no_residence", "unknown_region")),
        ],
    ),
    # The duplicated user causes a 4x fan-out, as does the one duplicated request out of the two.
    "mart_inflation_audit": (
        {
            "staged_regions": [(7, None)],
            "staged_trends": [(3, None, "active")],
            "staged_contains": [(3, "a")],
            "staged_users": [make_user_row(1)] * 2,
            "staged_lives_in": [(1, 7)],
            "staged_requested": search(1, "a", request=1, times=2)
            + search(1, "a", request=2),
        },
        [(3, 7, 4 * (4 + 1), 2, 10.0)],
    ),
    # User 1 makes ten searches in a minute. User 2 makes nine, each of which is duplicated.
    "robot_traffic_audit": (
        {
            "staged_contains": [(3, "a")],
            "staged_requested": [
                (1, n, "ab"[n % 2], make_timestamp("10-01")) for n in range(10)
            ]
            + search(1, "a")
            + [(2, n, "a", make_timestamp("10-01")) for n in range(9)] * 2,
        },
        [(3, 24, 1, 6, 0.25)],
    ),
    "snapshot_completeness": (
        {
            "csv_records": [
                ("b", "REQUESTED_1.csv", 0, "x,y"),
                ("b", "REQUESTED_1.csv", 1, "broken"),
                ("b", "REQUESTED_4.csv", 0, "y,x"),
                ("b", "user-1.csv", 0, "x"),
            ]
        },
        [
            ("b", "REQUESTED", 2, 1, 1, 2, 2, False),
            *(
                ("b", dataset, 0, 0, 0, 0, 0, False)
                for dataset in ("Region", "Trend", "User", "LIVES_IN", "CONTAINS")
            ),
        ],
    ),
    "orphan_reference_audit": (
        {
            "staged_users": [make_user_row(1, "?"), make_user_row(None)],
            "staged_lives_in": [(1, 7), (2, None)],
            "staged_contains": [(3, None), (None, "a")],
            "staged_requested": search(1, "a")
            + search(2, "a", times=2)
            + search(None, "a"),
        },
        [
            ("requested_user", 2, 2),
            ("lives_user", 2, 1),
            ("lives_region", 7, 1),
            ("contains_trend", 3, 1),
        ],
    ),
    "key_conflict_audit": (
        {
            "staged_regions": [
                (1, None),
                (1, None),
                (2, "a"),
                (None, "a"),
                (None, "b"),
            ],
            "staged_trends": [(3, "a", None), (3, "a", None), (3, "a ", "active")],
        },
        [("Region", 1, 2, 1, ""), ("Trend", 3, 3, 2, "name,status")],
    ),
    # IDs compare numerically and strings by code point, including when breaking ties for the mode.
    "staged_column_profile": (
        {"staged_regions": [(10, "a"), (9, "B"), (None, "a")]},
        [
            ("staged_regions", "region_id", 3, 1, 2, "9", "10", "9", 1),
            ("staged_regions", "name", 3, 0, 2, "B", "a", "a", 2),
            *(
                (table, column.split()[0], 0, 0, 0, None, None, None, 0)
                for table, schema in STAGED_SCHEMAS.items()
                for column in schema.split(",")
                if table != "staged_regions"
            ),
        ],
    ),
    # Rows with the same request ID are not late relative to each other. The one-hour and one-day
    # thresholds are exclusive.
    "late_request_audit": (
        {
            "staged_requested": search(1, "a", "10-03 12:00:00.9", 1)
            + search(1, "a", "10-01", 1)
            + search(1, "a", "10-03 11:00:00", 2)
            + search(1, "a", "10-02 12:00:00", 3)
            + search(1, "a", "10-02 11:59:59", 4)
        },
        [
            (day("10-01"), 1, 0, 0, 0),
            (day("10-02"), 2, 2, 1, 86_401),
            (day("10-03"), 2, 0, 0, 3_600),
        ],
    ),
}


@pytest.fixture(scope="module")
def running(spark, tmp_path_factory):
    """Run all examples concurrently to save time, yielding their futures by job name."""

    def run_example(name, data_dir):
        return collect_rows(
            JOBS[name](spark, write_tables(data_dir, EXAMPLES[name][0]))
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(running, name):
    assert_same_rows(running[name].result(), EXAMPLES[name][1])


def test_every_report_and_audit_has_an_example():
    packages = ("trendmart.plans.reports", "trendmart.plans.audits")
    assert EXAMPLES.keys() == {
        n for n, job in JOBS.items() if job.__module__.startswith(packages)
    }
