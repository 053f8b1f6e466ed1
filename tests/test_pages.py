"""The alert log of all jobs, and user pages with live requests."""

import datetime as dt
import re

import pytest
from riskloom.operators.sessions import daily_profile
from riskloom.sources.schemas import SESSION_LOG


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.001"


def test_sessions_are_summed_up_without_sorting_them(spark):
    catalog = spark.createDataFrame([("f", "Sales", "public")], "file_name string, owner_department string, sensitivity string")
    plan = daily_profile(spark.createDataFrame([], SESSION_LOG), catalog)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"\w*Aggregate", plan)[-1] == "HashAggregate"
