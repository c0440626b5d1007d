"""A user owning a third of all log rows: the feature table and labels stay
exact, checked against a plain pandas computation of the same definitions."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from churnlens.operators import features, labels

CUTOFF = dt.date(2026, 4, 11)
TYPES = ["login", "transfer", "open_card", "TRANSFER", "transfer ", None]
STATUSES = ["completed", "error", "started", "ERROR", "", None]


def make_logs(spark, n=3000, seed=5):
    rng = np.random.default_rng(seed)
    users = [1 if r < 1 / 3 else int(u) for r, u in zip(rng.random(n), rng.integers(2, 60, n))]
    ts = [dt.datetime.combine(CUTOFF - dt.timedelta(days=int(d)), dt.time(int(h)))
          for d, h in zip(rng.integers(0, 20, n), rng.integers(0, 24, n))]
    etype = [TYPES[i] for i in rng.integers(0, len(TYPES), n)]
    estat = [STATUSES[i] for i in rng.integers(0, len(STATUSES), n)]
    ev_rows = [(i, users[i], ts[i], etype[i], estat[i], "ios", None, ts[i]) for i in range(n)]
    # Some events delivered twice, as exact copies.
    ev_rows += [ev_rows[int(i)] for i in rng.integers(0, n, 200)]
    cats = ["p2p", "purchase", "atm", "cashin", ""]
    stats = ["success", "failed", None]
    tx_rows = [(i, users[i], ts[i], Decimal(int(a)) / 100, cats[int(c)], stats[int(st)], "POS")
               for i, (a, c, st) in enumerate(zip(rng.integers(-50000000, 50000000, n),
                                                  rng.integers(0, 5, n), rng.integers(0, 3, n)))]
    ev_df = spark.createDataFrame(ev_rows, "event_id bigint, user_id bigint, event_timestamp timestamp_ntz, "
                                           "event_type string, status string, platform string, "
                                           "details string, ingested_at timestamp_ntz")
    tx_df = spark.createDataFrame(tx_rows, "id bigint, user_id bigint, date timestamp_ntz, "
                                           "amount decimal(18,2), category string, status string, "
                                           "terminal_type string")
    ev = pd.DataFrame(ev_rows, columns=["event_id", "user_id", "event_timestamp", "event_type", "status",
                                        "platform", "details", "ingested_at"]).drop_duplicates("event_id")
    tx = pd.DataFrame(tx_rows, columns=["id", "user_id", "date", "amount", "category", "status",
                                        "terminal_type"])
    return ev, tx, ev_df, tx_df


def test_hot_user_features_and_labels(spark):
    ev, tx, ev_df, tx_df = make_logs(spark)
    users = spark.createDataFrame([(u, 30, "F") for u in range(1, 61)], "user_id bigint, age int, gender string")
    prod = spark.createDataFrame([], "user_id bigint, product_type string, purchase_date date")
    fs = features.build_feature_store(users, tx_df.repartition(7), ev_df.repartition(5), prod, CUTOFF) \
        .toPandas().set_index("user_id")
    ev["d"] = pd.to_datetime(ev.event_timestamp).dt.date
    tx["d"] = pd.to_datetime(tx.date).dt.date
    w7 = CUTOFF - dt.timedelta(days=6)
    e7 = ev[ev.d >= w7]
    t7 = tx[tx.d >= w7]
    for u in (1, 2, 59):
        assert fs.loc[u, "evt_cnt_7d"] == (e7.user_id == u).sum()
        assert fs.loc[u, "uniq_evt_7d"] == e7[e7.user_id == u].event_type.dropna().nunique()
        assert fs.loc[u, "error_evt_7d"] == ((e7.user_id == u) & (e7.status == "error")).sum()
        assert fs.loc[u, "active_days_7d"] == t7[t7.user_id == u].d.nunique()
        assert fs.loc[u, "tx_vol_7d"] == float(sum(abs(a) for a in t7[t7.user_id == u].amount))
        ok = tx[(tx.user_id == u) & (tx.status == "success") & (tx.d >= CUTOFF - dt.timedelta(days=89))]
        assert fs.loc[u, "proxy_ltv_90d"] == float(sum(abs(a) for a in ok.amount) * Decimal("0.01"))
    lab = labels.churn_labels(ev_df, tx_df, dt.date(2026, 5, 12)).toPandas().set_index("user_id")
    assert lab.loc[1, "last_active"] == max(ev[ev.user_id == 1].d.max(), tx[tx.user_id == 1].d.max())
