"""Behavioural features.

``build_feature_store`` computes the per-user feature table from the raw logs:
counts, money volumes, maxima, distinct counts and flags over windows of 1, 3,
7, 14 and 90 days that end on a cutoff day. Each log is filtered to its widest
window first (the filter reaches the Parquet scan), then reduced with a single
``groupBy("user_id")`` of conditional aggregates, so every log is shuffled once
as partial aggregates. ``derived_features`` adds the ratios, trends and fills
the model uses.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import NUMERIC_FEATURES, PAID_CHANNELS
from churnlens.functions.columns import count_if, in_window, on_days, ratio

FEATURE_STORE_COLUMNS = (
    "user_id", "age", "gender",
    "tx_cnt_1d", "tx_vol_1d", "tx_cnt_3d", "tx_vol_3d", "tx_cnt_7d", "tx_vol_7d",
    "tx_cnt_14d", "tx_vol_14d", "purchase_7d", "p2p_7d", "atm_7d", "cashin_7d",
    "max_tx_7d", "active_days_7d", "failed_tx_7d",
    "evt_cnt_1d", "evt_cnt_7d", "uniq_evt_7d", "evt_cnt_14d", "open_card_7d",
    "transfer_evt_7d", "completed_evt_7d", "error_evt_7d",
    "products_7d", "has_flights_7d", "has_tickets_7d", "has_groceries_7d", "has_media_7d",
    "large_p2p_7d", "elite_p2p_7d", "proxy_ltv_90d",
)

_DOUBLE_COLUMNS = {"tx_vol_1d", "tx_vol_3d", "tx_vol_7d", "tx_vol_14d", "max_tx_7d",
                   "proxy_ltv_90d"}
_INT_COLUMNS = {"has_flights_7d", "has_tickets_7d", "has_groceries_7d", "has_media_7d"}


def _money_sum(cond, amount) -> F.Column:
    """Exact decimal sum of ``amount`` where ``cond`` holds, as a double; 0 if none."""
    s = F.sum(F.when(cond, amount))
    return F.coalesce(s.cast("double"), F.lit(0.0))


def transaction_features(tx: DataFrame, cutoff: dt.date) -> DataFrame:
    day = F.col("date").cast("date")
    start = cutoff - dt.timedelta(days=89)
    t = (tx.where(F.col("user_id").isNotNull() & on_days("date", start, cutoff))
         .select("user_id", day.alias("d"), F.abs("amount").alias("a"), "category", "status"))
    d, a, cat = F.col("d"), F.col("a"), F.col("category")
    w1, w3, w7, w14 = (in_window(d, cutoff, n) for n in (1, 3, 7, 14))
    offset_bit = F.expr(f"shiftleft(1, datediff(DATE'{cutoff.isoformat()}', d))")
    aggs = []
    for n, w in ((1, w1), (3, w3), (7, w7), (14, w14)):
        aggs += [count_if(w).alias(f"tx_cnt_{n}d"), _money_sum(w, a).alias(f"tx_vol_{n}d")]
    aggs += [count_if(w7 & (cat == c)).alias(f"{c}_7d") for c in ("purchase", "p2p", "atm", "cashin")]
    aggs += [
        F.coalesce(F.max(F.when(w7, a)).cast("double"), F.lit(0.0)).alias("max_tx_7d"),
        # Distinct days of a 7-day window fit in a 7-bit mask: an exact,
        # mergeable distinct count.
        F.coalesce(F.bit_count(F.bit_or(F.when(w7, offset_bit))),
                   F.lit(0)).cast("long").alias("active_days_7d"),
        count_if(w7 & (F.col("status") == "failed")).alias("failed_tx_7d"),
        count_if(w7 & (cat == "p2p") & (a >= 100000)).alias("large_p2p_7d"),
        count_if(w7 & (cat == "p2p") & (a >= 400000)).alias("elite_p2p_7d"),
        F.coalesce((F.sum(F.when(F.col("status") == "success", a)) * F.lit(Decimal("0.01")))
                   .cast("double"),
                   F.lit(0.0)).alias("proxy_ltv_90d"),
    ]
    return t.groupBy("user_id").agg(*aggs)


def event_features(events: DataFrame, cutoff: dt.date) -> DataFrame:
    start = cutoff - dt.timedelta(days=13)
    e = (events.where(F.col("user_id").isNotNull() & on_days("event_timestamp", start, cutoff))
         .select("event_id", "user_id", F.col("event_timestamp").cast("date").alias("d"),
                 "event_type", "status")
         # Repeated deliveries are exact copies: count each event once.
         .dropDuplicates(["event_id"]))
    d, et, st = F.col("d"), F.col("event_type"), F.col("status")
    w1, w7, w14 = (in_window(d, cutoff, n) for n in (1, 7, 14))
    aggs = [
        count_if(w1).alias("evt_cnt_1d"),
        count_if(w7).alias("evt_cnt_7d"),
        F.count_distinct(F.when(w7, et)).alias("uniq_evt_7d"),
        count_if(w14).alias("evt_cnt_14d"),
        count_if(w7 & (et == "open_card")).alias("open_card_7d"),
        count_if(w7 & (et == "transfer")).alias("transfer_evt_7d"),
        count_if(w7 & (st == "completed")).alias("completed_evt_7d"),
        count_if(w7 & (st == "error")).alias("error_evt_7d"),
    ]
    return e.groupBy("user_id").agg(*aggs)


def product_features(products: DataFrame, cutoff: dt.date) -> DataFrame:
    p = (products.where(F.col("user_id").isNotNull() & in_window("purchase_date", cutoff, 7))
         .select("user_id", "product_type", "purchase_date")
         # Exact repeats of an activation count once.
         .dropDuplicates())
    pt = F.col("product_type")
    aggs = [F.count(F.lit(1)).alias("products_7d")]
    aggs += [F.max(F.when(pt == k, F.lit(1)).otherwise(F.lit(0))).alias(f"has_{k}_7d")
             for k in ("flights", "tickets", "groceries", "media")]
    return p.groupBy("user_id").agg(*aggs)


def build_feature_store(users: DataFrame, tx: DataFrame, events: DataFrame,
                        products: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per ``users`` row with the 31 behavioural columns; windows end
    on ``cutoff`` inclusive, empty windows give 0."""
    joined = (users.select("user_id", "age", "gender")
              .join(transaction_features(tx, cutoff), "user_id", "left")
              .join(event_features(events, cutoff), "user_id", "left")
              .join(product_features(products, cutoff), "user_id", "left"))
    cols = []
    for c in FEATURE_STORE_COLUMNS:
        if c in ("user_id", "age", "gender"):
            cols.append(F.col(c))
        elif c in _DOUBLE_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c))
        elif c in _INT_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
    return joined.select(*cols)


def trend_features(df: DataFrame, eps: float = 0.5) -> DataFrame:
    """Last week against the week before: ``x_7d / (x_14d - x_7d + eps)``."""
    def trend(short, long):
        return ratio(short, F.col(long).cast("double") - F.col(short).cast("double") + F.lit(eps))
    return df.withColumns({
        "tx_trend": trend("tx_cnt_7d", "tx_cnt_14d"),
        "evt_trend": trend("evt_cnt_7d", "evt_cnt_14d"),
        "vol_trend": trend("tx_vol_7d", "tx_vol_14d"),
    })


def friction_rates(df: DataFrame) -> DataFrame:
    """Error, failure and completion shares of last week's activity."""
    return df.withColumns({
        "error_evt_rate": ratio("error_evt_7d", F.col("evt_cnt_7d") + 1),
        "failed_tx_rate": ratio("failed_tx_7d", F.col("tx_cnt_7d") + 1),
        "completed_evt_rate": ratio("completed_evt_7d", F.col("evt_cnt_7d") + 1),
    })


def digital_ratio(df: DataFrame) -> DataFrame:
    """Share of card purchases among purchases, transfers and cash withdrawals."""
    den = F.col("p2p_7d") + F.col("atm_7d") + F.col("purchase_7d") + 1
    return df.withColumn("digital_ratio", ratio("purchase_7d", den))


def product_depth(df: DataFrame) -> DataFrame:
    """Number of product families used last week; NULL if any flag is NULL."""
    s = (F.col("has_flights_7d") + F.col("has_tickets_7d") + F.col("has_groceries_7d")
         + F.col("has_media_7d"))
    return df.withColumn("product_depth", s.cast("int"))


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL channel becomes ``organic``, NULL gender ``Unknown``, NULL value 0.
    Empty strings are kept."""
    return df.fillna({"acq_channel": "organic", "gender": "Unknown", "pltv_predicted": 0.0})


def paid_channel_flag(df: DataFrame, paid_channels: tuple[str, ...] = PAID_CHANNELS) -> DataFrame:
    """1 when the (filled) channel is one of the paid partners, exact match."""
    return df.withColumn("is_paid_channel",
                         F.coalesce(F.col("acq_channel").isin(*paid_channels), F.lit(False)).cast("int"))


DERIVED_COLUMNS = ("user_id", "tx_trend", "evt_trend", "vol_trend", "error_evt_rate",
                   "failed_tx_rate", "completed_evt_rate", "digital_ratio", "product_depth",
                   "acq_channel", "is_paid_channel", "gender", "pltv_predicted")


def derived_features(snapshot: DataFrame, paid_channels: tuple[str, ...] = PAID_CHANNELS) -> DataFrame:
    """Snapshot plus the derived model features and the job's default fills.

    Ratios are computed before any zero fill, so a NULL input stays NULL here."""
    return (snapshot.transform(trend_features).transform(friction_rates)
            .transform(digital_ratio).transform(product_depth)
            .transform(fill_defaults).transform(paid_channel_flag, paid_channels))


def feature_matrix(df: DataFrame, numeric: tuple[str, ...] = NUMERIC_FEATURES,
                   label: str | None = "churn_label", extra: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready copy: ``features`` holds the numeric features in model order
    with NULL as 0 (this copy only), ``gender`` stays categorical."""
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric])
    cols = ["user_id", arr.alias("features"), F.coalesce(F.col("gender"), F.lit("Unknown")).alias("gender")]
    if label:
        cols.append(F.col(label).cast("int").alias(label))
    return df.select(*cols, *extra)
