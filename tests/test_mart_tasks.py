"""Test that the mart's shuffle partition count scales with the number of requests."""

import re
from datetime import date

import pytest

from tests.support import LARGE_SCALE_CONF, assert_same_rows, settings
from trendmart.operators.mart import TrendsMart
from trendmart.plans.audits.mart import inflation

NUM_REQUESTS = 650_000


@pytest.fixture
def mart(spark):
    """Yield a mart with many requests in a session with too few shuffle partitions for them."""
    requests_df = spark.range(NUM_REQUESTS)
    users_df = spark.range(1_000)
    single_row_df = spark.range(1)
    tables = {
        "Requested": requests_df.selectExpr("id % 1000 AS user_id", "id AS request_id"),
        "Contains": requests_df.selectExpr("id % 1 AS trend_id", "id AS request_id"),
        "Request_Text": requests_df.selectExpr("id AS request_id", "'tea' AS text"),
        "User_Birthdate": users_df.selectExpr(
            "id AS user_id", "DATE '2000-01-01' AS birthdate"
        ),
        "User_Gender": users_df.selectExpr("id AS user_id", "1 AS gender_id"),
        "Lives": users_df.selectExpr("id AS user_id", "id % 1 AS region_id"),
        "Trend_Name": single_row_df.selectExpr("id AS trend_id", "'food' AS name"),
        "Region_Name": single_row_df.selectExpr("id AS region_id", "'north' AS name"),
    }
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "2"}):
        yield TrendsMart(tables)


def get_request_partition_counts(df):
    """Return the distinct partition counts of the shuffles on ``request_id``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        map(
            int, re.findall(r"Exchange hashpartitioning\(request_id#\w+, (\d+)\)", plan)
        )
    )


def test_inflation_audit_scales_partitions_with_request_count(mart):
    audit_df = inflation(mart)
    assert get_request_partition_counts(audit_df) == {3}
    assert_same_rows(audit_df, [(0, 0, NUM_REQUESTS, NUM_REQUESTS, 1.0)])


def test_gender_totals_join_inputs_share_scaled_partition_count(mart):
    totals_df = mart.gender_totals()
    assert get_request_partition_counts(totals_df) == {3}
    assert_same_rows(totals_df, [(0, 0, "male", NUM_REQUESTS)])
