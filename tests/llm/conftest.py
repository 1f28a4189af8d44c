import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def sql_only(spark, monkeypatch):
    """Fail any write whose plan has a Python UDF, Cartesian product or nested loop join."""

    def create_checked_writer(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("EvalPython|InArrow|InPandas|Cartesian|NestedLoop", plan)
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(create_checked_writer))
