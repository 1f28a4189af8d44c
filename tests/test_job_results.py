"""Test every job against its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    sample_dir,
    settings,
    write_tables,
)
from trendmart.catalog import all_jobs
from trendmart.definitions import definition, has_sql_definition
from trendmart.scratch import materialize

JOBS = all_jobs()
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_efficient_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module", autouse=True)
def checked_writes(spark):
    """Check the physical plan of every DataFrame a job writes, including scratch tables."""
    checked_write = property(lambda df: DataFrameWriter(assert_efficient_plan(df)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", checked_write)
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, awkward_dir, tmp_path_factory):
    """Yield the data directory and a future per selected job, run concurrently to save time.

    The edge-case tables use the large-scale config and a time zone with daylight saving time.
    """
    data_dir, conf_overrides = {
        "sample": lambda: (sample_dir("sf0.01"), {}),
        "awkward": lambda: (
            awkward_dir,
            LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/New_York"},
        ),
        "empty": lambda: (write_tables(tmp_path_factory.mktemp("empty"), {}), {}),
    }[request.param]()
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]

    def run_job(name):
        return assert_efficient_plan(JOBS[name](spark, data_dir)).toArrow()

    with settings(spark, conf_overrides):
        pool = ThreadPoolExecutor(6)
        yield (
            data_dir,
            {
                case["name"]: pool.submit(run_job, case["name"])
                for case in selected_cases
                if case["results"] == request.param
            },
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(results, name):
    data_dir, futures = results
    result = futures[name].result()
    if has_sql_definition(name):
        assert_matches_sql(result, data_dir, definition(name))


def test_plan_check_detects_cross_join_in_materialized_result(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
