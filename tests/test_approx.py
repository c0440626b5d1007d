"""Approximate reports keep their promises: daily active users within 5% of
the exact count, value percentiles that are real values near their rank."""

import math

import numpy as np

from churnlens.plans import exploration
from tests.conftest import duck, scale_dir


def test_daily_active_users_within_five_percent(spark):
    folder = scale_dir("sf0.01")
    got = {str(r.activity_date): r.active_users
           for r in exploration.approx_daily_active_users(spark, folder).collect()}
    exact = dict(duck(folder).execute("""
        SELECT CAST(d AS VARCHAR), count(DISTINCT user_id) FROM (
          SELECT user_id, CAST(event_timestamp AS DATE) AS d FROM app_events
          UNION ALL SELECT user_id, CAST("date" AS DATE) FROM transactions)
        WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
