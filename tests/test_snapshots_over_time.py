"""Jobs over several snapshot days, and the campaign operators, on hand-made rows and
against plainer computations."""

import dataclasses
import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.functions.ranking import running_totals
from churnlens.operators import campaigns, drift, labels, migration
from tests.test_edge_cases import AS_OF, EV, ev_rows, ts, tx_rows


def test_idle_spells_end_or_stay_open(spark):
    ev = ev_rows(spark, [(1, ts("2026-05-01 08:00:00")), (1, ts("2026-05-01 09:00:00")), (None, ts("2026-05-01 09:00:00")),
                         (2, None), (1, ts("2026-05-13 00:00:00"))])
    tx = tx_rows(spark, [(1, ts("2026-05-04 10:00:00"))])
    rows = {r.idle_days: (r.spells, r.returned, r.return_rate) for r in labels.return_rates(ev, tx, AS_OF).collect()}
    assert len(rows) == 90
    assert rows[2] == (2, 1, 0.5) and rows[3] == (1, 0, 0.0) and rows[7] == (1, 0, 0.0) and rows[8] == (0, 0, None)


def test_error_places_ignore_case_spaces_and_copies(spark):
    at = ts("2026-04-01 00:00:00")
    rows = [(1, 7, at, "Login ", "ERROR", "ios"), (1, 7, at, "Login ", "ERROR", "ios"), (2, 7, at, "login", " error", "ios"),
            (3, 8, at, "login", "completed", "ios"), (4, 9, at, "LOGIN", None, "ios"), (5, 9, at, None, "error", None),
            (6, None, at, "login", "error", "ios"), (7, 9, None, "login", "error", "ios"), (8, 9, at, "", "error", "")]
    ev = spark.createDataFrame([(*r, None, at) for r in rows], EV)
    known = spark.createDataFrame([(7, 1), (8, 1), (9, 0)], "user_id long, churn_label int")
    found = {(r.event_type, r.platform): tuple(r)[2:] for r in labels.error_hotspots(ev, known).collect()}
    assert found == {("login", "ios"): (4, 2, 0.5, 1, 1), (None, None): (1, 1, 1.0, 1, 0), ("", ""): (1, 1, 1.0, 1, 0)}


def test_running_totals_match_a_plain_sum(spark):
    pick = np.random.default_rng(2)
    rows = [(str(g), int(v), i, int(n)) for i, (g, v, n) in enumerate(
        zip(pick.choice(2, 900, p=[0.9, 0.1]), pick.integers(0, 4, 900), pick.integers(0, 9, 900)))]
    df = spark.createDataFrame(rows, "part string, value int, id int, n int").repartition(5)
    found = running_totals(df, ("part",), [F.desc("value"), F.asc("id")], {"total": "n"}).collect()
    sums = {}
    for part, value, i, n in sorted(rows, key=lambda r: (r[0], -r[1], r[2])):
        sums[part] = sums.get(part, 0) + n
        assert next(r.total for r in found if r.id == i) == sums[part]
    assert len(found) == 900


def test_contacts_follow_the_policy(spark):
    day = {n: AS_OF - dt.timedelta(days=n) for n in (13, 14, 15, 44, 45, 60, -1)}
    rows = [(1, "Persuadables", day[14], 5.0), (2, "Persuadables", day[14], 9.0), (3, "Persuadables", day[13], 9.0),
            (4, "Persuadables", day[15], 9.0), (5, "Lost Causes", day[44], 1.0), (6, "Lost Causes", day[45], 1.0),
            (7, "Lost Causes", day[60], 1.0), (8, "Sure Things", None, 2.0), (9, "Sure Things", day[-1], 2.0),
            (10, "Sleeping Dogs", day[14], 2.0), (11, "Low Value Stable", day[60], 2.0)]
    df = spark.createDataFrame(rows, "user_id long, uplift_segment string, last_active date, pltv_predicted double")
    found = {r.user_id: (r.channel, r.budget_priority, r.idle_days, r.contact_rank)
             for r in campaigns.contact_list(df, AS_OF).collect()}
    assert found == {2: ("Push + In-App", "HIGH", 14, 1), 1: ("Push + In-App", "HIGH", 14, 2), 6: ("Email", "MINIMAL", 45, 1),
                     7: ("Email", "MINIMAL", 60, 2), 8: ("In-App only", "LOW", None, 1), 9: ("In-App only", "LOW", -1, 2)}


def test_offer_effect_and_its_mirror(spark):
    rows = [("a", i, int(i < 1)) for i in range(0, 8, 2)] + [("a", i, int(i < 4)) for i in range(1, 9, 2)] + [("b", 2, 1)]
    df = spark.createDataFrame(rows, "uplift_segment string, user_id long, churn_label int")
    got = {r.uplift_segment: r for r in campaigns.offer_uplift(df, F.col("user_id") % 2 == 0).collect()}
    a, b = got["a"], got["b"]
    assert (a.offered, a.control, a.offered_churn_rate, a.control_churn_rate, a.uplift) == (4, 4, 0.25, 0.5, 0.25)
    margin = 1.96 * (0.25 * 0.75 / 4 + 0.25 / 4) ** 0.5
    assert a.ci_low == pytest.approx(0.25 - margin) and a.ci_high == pytest.approx(0.25 + margin)
    assert (b.offered, b.control, b.control_churn_rate, b.uplift, b.ci_low, b.ci_high) == (1, 0, None, None, None, None)
    assert (got["All"].offered, got["All"].control) == (5, 4)
    swapped = {r.uplift_segment: r for r in campaigns.offer_uplift(df, F.col("user_id") % 2 == 1).collect()}
    for name in ("a", "All"):
        assert swapped[name].uplift == -got[name].uplift
        assert swapped[name].ci_low == -got[name].ci_high and swapped[name].ci_high == -got[name].ci_low
    assert campaigns.offer_uplift(df.limit(0), F.lit(True)).count() == 0


def test_drift_is_the_largest_distance_of_shares(spark):
    pick = np.random.default_rng(4)
    old, new = pick.integers(0, 30, (200, 2)).astype(float), pick.integers(3, 40, (90, 2)).astype(float)
    new[:, 1] = old[:90, 1] = 5.0
    old[90:, 1] = 5.0

    def frame(values, genders):
        return spark.createDataFrame([(v.tolist(), g) for v, g in zip(values, genders)], "features array<double>, gender string")

    before, after = frame(old, ["F", "M"] * 100), frame(new, ["F"] * 60 + [""] * 30)
    found = {r.feature: r for r in drift.feature_drift(before, after, ("x", "y")).collect()}
    points = np.arange(41)[:, None]
    expected = np.abs((old[:, 0] <= points).mean(axis=1) - (new[:, 0] <= points).mean(axis=1)).max()
    assert found["x"].drift == pytest.approx(expected) and found["x"].mean_before == pytest.approx(old[:, 0].mean())
    assert found["y"].drift == 0 and found["y"].mean_after == 5.0
    assert found["gender"].drift == pytest.approx((abs(0.5 - 2 / 3) + 0.5 + 1 / 3) / 2)
    back = {r.feature: r.drift for r in drift.feature_drift(after, before, ("x", "y")).collect()}
    assert back == pytest.approx({name: row.drift for name, row in found.items()})


def test_moves_between_segments(spark):
    one, two, three = (dt.date(2026, m, 12) for m in (1, 2, 3))
    rows = [(1, one, "A", 1.0), (1, two, "B", 2.0), (1, three, "B", 3.0), (2, one, "A", 5.0), (2, two, "A", 5.0),
            (2, three, "A", 5.0), (3, two, "B", 7.0), (3, three, "A", 8.0)]
    df = spark.createDataFrame(rows, "user_id long, day date, uplift_segment string, pltv_predicted double")
    assert {tuple(r) for r in migration.transitions(df).collect()} == {
        (one, two, "A", "B", 1, 0.5, 2.0), (one, two, "A", "A", 1, 0.5, 5.0), (one, two, "New", "B", 1, 1.0, 7.0),
        (two, three, "B", "B", 1, 0.5, 3.0), (two, three, "A", "A", 1, 1.0, 5.0), (two, three, "B", "A", 1, 0.5, 8.0)}
