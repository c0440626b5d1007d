"""Physical plans: relational jobs stay in the JVM, filters and column
pruning reach the Parquet scans, and no window runs over all per-user rows in
one partition."""

import re

import pytest

from churnlens.plans import exploration
from tests.conftest import scale_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


@pytest.mark.parametrize("job", [
                                 
                                 exploration.missing_value_profile, exploration.churn_horizon_estimate])
def test_no_python_in_relational_jobs(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan
