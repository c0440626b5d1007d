"""Retention segments on several days, and how users move between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import ChurnConfig
from churnlens.functions.columns import count_if, in_window, ratio
from churnlens.operators.labels import known_on
from churnlens.operators.segments import segment_users


def friction_on_days(events: DataFrame, tx: DataFrame, days: tuple[dt.date, ...], lag: int) -> DataFrame:
    """``user_id, day, last_active, error_evt_rate, failed_tx_rate`` for every day and every
    user with activity up to it.

    The rates cover the week that ends ``lag`` days before the day. All days come from one
    pass over each log and one aggregation per user; no row is repeated per day."""
    last = max(days)
    seen = (known_on(events, "event_timestamp", last).where("user_id is not null")
            .select("event_id", "user_id", F.col("event_timestamp").cast("date").alias("on"), F.lit(True).alias("event"),
                    (F.col("status") == "error").alias("bad"))
            # Repeated deliveries are exact copies: count each event once.
            .dropDuplicates(["event_id"]).drop("event_id"))
    booked = (known_on(tx, "date", last).where("user_id is not null")
              .select("user_id", F.col("date").cast("date").alias("on"), F.lit(False).alias("event"),
                      (F.col("status") == "failed").alias("bad")))
    event, bad, found = F.col("event"), F.col("bad"), []
    for i, day in enumerate(days):
        week = in_window("on", day - dt.timedelta(days=lag), 7)
        found += [F.max(F.when(F.col("on") <= F.lit(day), F.col("on"))).alias(f"last{i}"),
                  count_if(week & event).alias(f"events{i}"), count_if(week & event & bad).alias(f"errors{i}"),
                  count_if(week & ~event).alias(f"booked{i}"), count_if(week & ~event & bad).alias(f"failed{i}")]
    rows = F.array(*[F.struct(
        F.lit(day).alias("day"), F.col(f"last{i}").alias("last_active"),
        ratio(f"errors{i}", F.col(f"events{i}") + 1).alias("error_evt_rate"),
        ratio(f"failed{i}", F.col(f"booked{i}") + 1).alias("failed_tx_rate")) for i, day in enumerate(days)])
    return (seen.unionByName(booked).groupBy("user_id").agg(*found)
            .select("user_id", F.explode(rows).alias("row")).select("user_id", "row.*").where("last_active is not null"))


def segments_on_days(snapshots: DataFrame, days: tuple[dt.date, ...], config: ChurnConfig) -> DataFrame:
    """``snapshots`` with each day's segments, cut at the day's own value percentile."""
    parts = [segment_users(snapshots.where(F.col("day") == F.lit(day)), config.churn_threshold, config.pltv_percentile,
                           config.friction_rate)[0] for day in days]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def transitions(segmented: DataFrame) -> DataFrame:
    """``from_day, to_day, from_segment, to_segment, users, share, total_pltv`` between
    consecutive days. Known users stay known, so a user's previous row is of the day before;
    without one the user is ``New``. ``share`` is of all users who leave ``from_segment``."""
    days = segmented.select("day").distinct().withColumn("from_day", F.lag("day").over(Window.orderBy("day")))
    before = F.lag("uplift_segment").over(Window.partitionBy("user_id").orderBy("day"))
    moved = (segmented.withColumn("from_segment", F.coalesce(before, F.lit("New")))
             .groupBy("day", "from_segment", F.col("uplift_segment").alias("to_segment"))
             .agg(F.count(F.lit(1)).alias("users"), F.sum("pltv_predicted").alias("total_pltv")))
    leaving = F.sum("users").over(Window.partitionBy("day", "from_segment"))
    return (moved.join(days.where("from_day is not null"), "day").withColumn("share", F.col("users") / leaving)
            .select("from_day", F.col("day").alias("to_day"), "from_segment", "to_segment", "users", "share", "total_pltv"))
