"""Hand-made rows for the cases that decide correctness: label boundaries,
lookup priorities, ratios before fills, the segment rule, metrics and reports."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features, labels, reports, segments, snapshot

EV = ("event_id bigint, user_id bigint, event_timestamp timestamp_ntz, event_type string, "
      "status string, platform string, details string, ingested_at timestamp_ntz")
TX = ("id bigint, user_id bigint, date timestamp_ntz, amount decimal(18,2), category string, "
      "status string, terminal_type string")
AS_OF = dt.date(2026, 5, 12)


def ts(s):
    return dt.datetime.fromisoformat(s)


def ev_rows(spark, rows):
    return spark.createDataFrame(
        [(i, u, t, "login", "completed", "ios", None, t or ts("2026-01-01 00:00:00"))
         for i, (u, t) in enumerate(rows)], EV)


def tx_rows(spark, rows):
    return spark.createDataFrame(
        [(i, u, t, Decimal("1.00"), "p2p", "success", "POS") for i, (u, t) in enumerate(rows)], TX)


def test_label_boundaries(spark):
    ev = ev_rows(spark, [(1, ts("2026-04-12 00:00:00")), (2, ts("2026-04-11 23:59:59")),
                         (3, ts("2026-01-01 00:00:00")), (4, None), (None, ts("2026-05-01 00:00:00"))])
    tx = tx_rows(spark, [(3, ts("2026-05-01 10:00:00")), (None, ts("2026-05-01 00:00:00"))])
    got = {r.user_id: (r.last_active, r.churn_label)
           for r in labels.churn_labels(ev, tx, AS_OF, 30).collect()}
    # Exactly 30 idle days is not churn; one second earlier is.
    assert got[1] == (dt.date(2026, 4, 12), 0)
    assert got[2] == (dt.date(2026, 4, 11), 1)
    # The later of the two logs counts.
    assert got[3] == (dt.date(2026, 5, 1), 0)
    # Only NULL times: no last day and no churn.
    assert got[4] == (None, 0)
    # NULL users form no row.
    assert None not in got


def test_label_counts_activity_after_snapshot_day(spark):
    ev = ev_rows(spark, [(1, ts("2026-05-14 08:00:00"))])
    tx = tx_rows(spark, [])
    assert labels.churn_labels(ev, tx, AS_OF).collect()[0].last_active == dt.date(2026, 5, 14)


def test_labels_over_time_exclude_later_activity(spark):
    ev = ev_rows(spark, [(1, ts("2026-01-01 00:00:00")), (1, ts("2026-05-01 00:00:00")),
                         (2, ts("2026-04-20 00:00:00"))])
    tx = tx_rows(spark, [])
    out = {r.as_of: (r.users, r.churned)
           for r in labels.churn_labels_over_time(ev, tx, (dt.date(2026, 3, 1), AS_OF)).collect()}
    assert out[dt.date(2026, 3, 1)] == (1, 1)
    assert out[AS_OF] == (2, 0)


def test_priority_segment(spark):
    df = spark.createDataFrame(
        [(1, "Loss-Making"), (1, "VIP"), (1, "Medium"), (2, "Medium"), (2, "Medium"),
         (3, "zeta"), (3, "Loss-Making"), (3, None), (4, None), (5, "vip")],
        "user_id bigint, segment string")
    got = {r.user_id: r.segment for r in snapshot.priority_segment(df).collect()}
    assert got == {1: "VIP", 2: "Medium", 3: "Loss-Making", 4: None, 5: "vip"}


def test_first_touch_keeps_null_channel(spark):
    df = spark.createDataFrame(
        [(1, 10, "bank"), (2, 10, "Skyfare"), (3, 10, "Skyfare"), (5, 20, None), (6, 20, "Skyfare")],
        "id bigint, user_id bigint, channel string")
    got = {r.user_id: r.acq_channel for r in snapshot.first_touch_channel(df).collect()}
    assert got == {10: "bank", 20: None}
    filled = features.paid_channel_flag(features.fill_defaults(
        snapshot.first_touch_channel(df).withColumn("gender", F.lit(None).cast("string"))
        .withColumn("pltv_predicted", F.lit(None).cast("double"))))
    flags = {r.user_id: (r.acq_channel, r.is_paid_channel) for r in filled.collect()}
    assert flags == {10: ("bank", 0), 20: ("organic", 0)}


def test_max_value_ignores_null(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "b", -5.0), (2, "a", None)],
                               "user_id bigint, channel string, pltv_predicted double")
    got = {r.user_id: r.pltv_predicted for r in snapshot.max_value_per_user(df).collect()}
    assert got == {1: -5.0, 2: None}


def test_fanout_guard(spark):
    base = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    dup = spark.createDataFrame([(1, 1.0), (1, 2.0)], "user_id bigint, pltv_predicted double")
    one = spark.createDataFrame([(1, "VIP")], "user_id bigint, segment string")
    acq = spark.createDataFrame([(2, "bank")], "user_id bigint, acq_channel string")
    with pytest.raises(snapshot.FanoutError):
        snapshot.enrich_users(base, dup, one, acq, check="eager")
    with pytest.raises(Exception, match="multiplied"):
        snapshot.enrich_users(base, dup, one, acq, check="plan").collect()
    ok = snapshot.enrich_users(base, snapshot.max_value_per_user(dup.withColumn("channel", F.lit("x"))),
                               one, acq, check="plan")
    assert ok.count() == 2


def test_ratios_before_fill(spark):
    df = spark.createDataFrame(
        [(1, 3, 3, 9, 3, 0, 1, 1, None, 0)],
        "user_id bigint, tx_cnt_7d bigint, tx_cnt_14d bigint, evt_cnt_7d bigint, error_evt_7d bigint, "
        "failed_tx_7d bigint, has_flights_7d int, has_tickets_7d int, has_groceries_7d int, has_media_7d int")
    derived = features.product_depth(features.friction_rates(features.trend_features(
        df.withColumns({"evt_cnt_14d": F.lit(9).cast("long"), "tx_vol_7d": F.lit(0.0),
                        "tx_vol_14d": F.lit(0.0), "completed_evt_7d": F.lit(0).cast("long")}))))
    out = derived.first()
    assert out.tx_trend == 6.0
    assert out.error_evt_rate == pytest.approx(0.3)
    # A NULL flag keeps the depth NULL in the exported columns ...
    assert out.product_depth is None
    # ... and only the model's copy turns it into 0.
    matrix = features.feature_matrix(
        derived.withColumn("gender", F.lit(None).cast("string")).withColumn("churn_label", F.lit(0)),
        numeric=("product_depth", "tx_trend")).first()
    assert matrix.features == [0.0, 6.0]
    assert matrix.gender == "Unknown"


def test_exact_median(spark):
    df = spark.createDataFrame([(None,), (2.0,), (3.0,), (10.0,)], "pltv_predicted double")
    filled = df.fillna({"pltv_predicted": 0.0})
    assert segments.value_threshold(filled) == 2.5
    odd = spark.createDataFrame([(float(v),) for v in (5, 1, 3)], "pltv_predicted double")
    assert segments.value_threshold(odd) == 3.0


@pytest.mark.parametrize("prob,pltv,rate,expected", [
    (0.40, 100.0, 0.5, "Persuadables"),
    (0.41, 100.0, 0.5, "Sleeping Dogs"),
    (0.90, 99.0, None, "Lost Causes"),
    (0.90, 99.0, float("nan"), "Lost Causes"),
    (0.39, 100.0, 0.0, "Sure Things"),
    (0.39, 99.0, 0.0, "Low Value Stable"),
])
def test_segment_rule(spark, prob, pltv, rate, expected):
    df = spark.createDataFrame([(1, prob, pltv, rate, rate)],
                               "user_id bigint, churn_prob double, pltv_predicted double, "
                               "error_evt_rate double, failed_tx_rate double")
    assert segments.assign_segments(df, 100.0).first().uplift_segment == expected


def test_friction_rate_at_threshold_fails(spark):
    df = spark.createDataFrame([(1, 0.9, 0.3, 0.9)],
                               "user_id bigint, churn_prob double, error_evt_rate double, "
                               "failed_tx_rate double")
    assert segments.friction_flag(df).first().sleeping is False


def test_strategies_keep_empty_segment(spark):
    df = spark.createDataFrame([(1, "Persuadables"), (2, "Low Value Stable")],
                               "user_id bigint, uplift_segment string")
    rows = segments.retention_strategies(df).collect()
    assert [r.segment for r in rows] == ["Persuadables", "Sure Things", "Sleeping Dogs", "Lost Causes"]
    got = {r.segment: r.users for r in rows}
    assert got["Sleeping Dogs"] == 0 and got["Persuadables"] == 1
    assert {r.segment: r.channel for r in rows}["Sleeping Dogs"] == "None"


def test_segment_summary_rounds_half_even(spark):
    df = spark.createDataFrame([(1, "A", 0.0625, 0.5015, None)],
                               "user_id bigint, uplift_segment string, churn_prob double, "
                               "pltv_predicted double, error_evt_rate double")
    r = segments.segment_summary(df).first()
    # NumPy rounds these the same way: 0.0625 -> 0.062 (half to even) and
    # 0.5015 -> 0.501 (the stored double is just below the half).
    assert r.avg_churn_prob == 0.062 and r.avg_pltv == 0.501 and r.avg_error_rate is None


def test_transactions_by_category(spark):
    df = spark.createDataFrame(
        [(1, 1, None, Decimal("-5.00"), "p2p", "success", "POS"),
         (2, 1, None, Decimal("7.00"), "p2p", "success", "POS"),
         (3, 1, None, Decimal("1.00"), "", "success", "POS"),
         (4, 1, None, Decimal("1.00"), None, "success", "POS")], TX)
    rows = reports.transactions_by_category(df).collect()
    assert [(r.category, r.cnt, r.volume) for r in rows] == [("p2p", 2, Decimal("12.00"))]


def test_demographics_inclusive(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([13, 14, 75, 76, None])],
                               "user_id bigint, age int").withColumn("gender", F.lit("F")) \
        .withColumn("city", F.lit(" X"))
    assert sorted(r.age for r in reports.user_demographics(df).collect()) == [14, 75]


def test_age_histogram_all_bins(spark):
    df = spark.createDataFrame([(1, 14), (2, 75), (3, 75), (4, 44)], "user_id bigint, age int")
    rows = reports.age_histogram(df, 30).collect()
    assert len(rows) == 30 and sum(r.users for r in rows) == 4
    assert rows[-1].users == 2 and rows[0].bin_lo == 14.0


def test_romi_fallback(spark):
    df = spark.createDataFrame(
        [("a", 1, 150.0, 100.0, 0.0), ("b", 1, None, 100.0, 0.0), ("c", 1, 150.0, 0.0, 0.0),
         ("d", 1, 150.0, None, 0.0)],
        "channel string, users bigint, avg_pltv double, cac_kzt double, net_value_per_user double")
    got = {r.channel: r.romi_pct for r in reports.channel_romi(df).collect()}
    assert got == {"a": 50.0, "b": -100.0, "c": None, "d": None}
    kept = df.withColumn("romi_pct", F.lit(7.0))
    assert {r.romi_pct for r in reports.channel_romi(kept).collect()} == {7.0}
    absent = df.drop("cac_kzt")
    assert {r.romi_pct for r in reports.channel_romi(absent).collect()} == {None}


def test_churn_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 0.0), ("A", 59 / 60)],
                               "segment_live string, churn_prob double")
    got = sorted((r.bin, r.users) for r in reports.churn_histogram(df).collect())
    assert got == [(1, 1), (60, 2)]
