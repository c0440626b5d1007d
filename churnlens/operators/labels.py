"""Churn labels from the two activity logs.

A user's last active day is the later of their last event day and their last
transaction day. Both per-user maxima come from one aggregation over the union
of the two logs: that is the full outer join of the per-log results, but with a
single shuffle on ``user_id`` and map-side partial maxima, so a user who owns a
large share of all rows costs one partial row per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_AS_OF, DEFAULT_IDLE_DAYS
from churnlens.functions.columns import day_start, ratio


def known_on(log: DataFrame, time_col: str, day: dt.date) -> DataFrame:
    """Rows of a log dated on or before ``day``; undated rows are left out."""
    return log.where(F.col(time_col) < day_start(day + dt.timedelta(days=1)))


def _activity_days(events: DataFrame, tx: DataFrame) -> DataFrame:
    ev = events.select("user_id", F.col("event_timestamp").cast("date").alias("evt_day"),
                       F.lit(None).cast("date").alias("tx_day"))
    tr = tx.select("user_id", F.lit(None).cast("date").alias("evt_day"),
                   F.col("date").cast("date").alias("tx_day"))
    return ev.unionByName(tr).where(F.col("user_id").isNotNull())


def last_activity(events: DataFrame, tx: DataFrame) -> DataFrame:
    """``user_id, last_evt, last_tx, last_active`` for every non-NULL user of
    either log. ``greatest`` skips NULLs, so ``last_active`` is the later
    non-NULL day, or NULL when the user only has NULL times."""
    return (_activity_days(events, tx).groupBy("user_id")
            .agg(F.max("evt_day").alias("last_evt"), F.max("tx_day").alias("last_tx"))
            .withColumn("last_active", F.greatest("last_evt", "last_tx")))


def label_from_last_active(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                           days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    """``churn_label`` is 1 when ``last_active < as_of - days`` (strict: exactly
    ``days`` idle days is not churn); NULL ``last_active`` gives 0."""
    cut = as_of - dt.timedelta(days=days)
    return df.withColumn(
        "churn_label",
        F.when(F.col("last_active") < F.lit(cut), F.lit(1)).otherwise(F.lit(0)).cast("int"))


def churn_labels(events: DataFrame, tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                 days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    """``user_id, last_active, churn_label`` per non-NULL user of either log.

    Activity after ``as_of`` is kept, as in the source snapshot."""
    return (last_activity(events, tx)
            .transform(label_from_last_active, as_of=as_of, days=days)
            .select("user_id", "last_active", "churn_label"))


def class_balance(df: DataFrame, by: tuple[str, ...] = (),
                  label: str = "churn_label") -> DataFrame:
    """Rows, active and churned counts and churn rate, overall or per group."""
    lab = F.col(label)
    agg = [F.count(F.lit(1)).alias("rows"),
           F.count_if(lab == 0).alias("active"),
           F.count_if(lab == 1).alias("churned")]
    g = df.groupBy(*by).agg(*agg) if by else df.agg(*agg)
    return g.withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                   F.col("rows").cast("double")))


def churn_labels_over_time(events: DataFrame, tx: DataFrame,
                           snapshot_days: tuple[dt.date, ...],
                           days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    """Churn counts at several past snapshot days, each using only activity
    dated on or before that day.

    One aggregation per user computes, for every snapshot day at once, the last
    activity day visible on that day; a second, global aggregation counts users
    and churned users per snapshot day. No row is repeated per snapshot day.
    """
    snapshot_days = tuple(sorted(set(snapshot_days)))
    act = _activity_days(events, tx).select(
        "user_id", F.coalesce("evt_day", "tx_day").alias("day")).where(F.col("day").isNotNull())
    per_user = act.groupBy("user_id").agg(*[
        F.max(F.when(F.col("day") <= F.lit(d), F.col("day"))).alias(f"_last{i}")
        for i, d in enumerate(snapshot_days)])
    aggs = []
    for i, d in enumerate(snapshot_days):
        last = F.col(f"_last{i}")
        aggs += [F.count(last).alias(f"_users{i}"),
                 F.count_if(last < F.lit(d - dt.timedelta(days=days))).alias(f"_churned{i}")]
    totals = per_user.agg(*aggs)
    rows = [F.struct(F.lit(d).alias("as_of"), F.col(f"_users{i}").alias("users"),
                     F.col(f"_churned{i}").alias("churned"))
            for i, d in enumerate(snapshot_days)]
    return (totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .withColumn("users", F.col("users").cast("long"))
            .withColumn("churned", F.col("churned").cast("long"))
            .withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                   F.col("users").cast("double"))))


def return_rates(events: DataFrame, tx: DataFrame, as_of: dt.date = DEFAULT_AS_OF, longest: int = 90) -> DataFrame:
    """``idle_days, spells, returned, return_rate`` for 1 to ``longest`` idle days.

    An idle spell lasts from an active day to the user's next one, or is still open on
    ``as_of``. ``spells`` counts those longer than ``idle_days``, ``returned`` those of them
    that ended. A user has at most one row per day when the next day is looked up, and one
    pass over the spell lengths gives all horizons."""
    days = (_activity_days(known_on(events, "event_timestamp", as_of), known_on(tx, "date", as_of))
            .select("user_id", F.coalesce("evt_day", "tx_day").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    lengths = (days.withColumn("next", following)
               .groupBy(F.datediff(F.coalesce("next", F.lit(as_of)), "day").alias("length"))
               .agg(F.count(F.lit(1)).alias("spells"), F.count("next").alias("returned")))
    horizons = F.sequence(F.lit(1), F.least(F.col("length") - 1, F.lit(longest)))
    counted = (lengths.where("length > 1").select(F.explode(horizons).alias("idle_days"), "spells", "returned")
               .groupBy("idle_days").agg(F.sum("spells").alias("spells"), F.sum("returned").alias("returned")))
    every = events.sparkSession.range(1, longest + 1).select(F.col("id").cast("int").alias("idle_days"))
    return (every.join(counted, "idle_days", "left").fillna(0, ["spells", "returned"])
            .withColumn("return_rate", ratio("returned", F.col("spells"))))


def error_hotspots(events: DataFrame, labels: DataFrame) -> DataFrame:
    """``event_type, platform, events, errors, error_rate, affected_users, churned_users``.

    Types and states are compared in lower case without outer spaces, and each event counts
    once. Events are first reduced to one row per place and user, so that distinct users are
    exact and no task holds all events of a place."""
    def clean(name):
        return F.lower(F.trim(name))

    error = F.coalesce(clean("status") == "error", F.lit(False))
    per_user = (events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
                .select("event_id", "user_id", clean("event_type").alias("event_type"), "platform", error.alias("error"))
                .dropDuplicates(["event_id"]).groupBy("event_type", "platform", "user_id")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if("error").alias("errors")))
    churned = labels.where("churn_label = 1").select("user_id", F.lit(True).alias("churned"))
    return (per_user.join(churned, "user_id", "left").groupBy("event_type", "platform")
            .agg(F.sum("events").alias("events"), F.sum("errors").alias("errors"),
                 F.count_if(F.col("errors") > 0).alias("affected_users"),
                 F.count_if((F.col("errors") > 0) & F.col("churned")).alias("churned_users"))
            .select("event_type", "platform", "events", "errors", ratio("errors", F.col("events")).alias("error_rate"),
                    "affected_users", "churned_users"))
