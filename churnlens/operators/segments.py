"""Retention segments from churn risk, lifetime value and friction.

First match wins:

1. Sleeping Dogs: error rate and failure rate above ``rate`` and churn risk
   strictly above the threshold (contact would push these users away);
2. Persuadables: risk at or above the threshold and value at or above the cut;
3. Lost Causes: risk at or above the threshold;
4. Sure Things: value at or above the cut;
5. Low Value Stable: everyone else.

The value cut is an exact quantile, computed once as a scalar and attached as a
literal, so the segment rule itself is one ``CASE`` expression in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import (
    LOST_CAUSES,
    LOW_VALUE_STABLE,
    PERSUADABLES,
    RETENTION_POLICY,
    SLEEPING_DOGS,
    SURE_THINGS,
)
from churnlens.functions.columns import round_half_even
from churnlens.functions.ranking import exact_quantile
from churnlens.sources.tables import nan_to_null


def value_threshold(df: DataFrame, percentile: float = 50.0, value: str = "pltv_predicted") -> float | None:
    """Exact, linearly interpolated ``percentile`` of ``value`` (already filled)."""
    return exact_quantile(df, value, percentile / 100.0)


def friction_flag(df: DataFrame, churn_threshold: float = 0.40, rate: float = 0.30,
                  out: str = "sleeping") -> DataFrame:
    """True when both friction rates exceed ``rate`` and the churn risk exceeds
    the threshold, all strictly. A NULL or NaN rate gives false; an absent rate
    column counts as NULL."""
    def rate_col(name):
        return nan_to_null(name) if name in df.columns else F.lit(None).cast("double")
    cond = ((rate_col("error_evt_rate") > rate) & (rate_col("failed_tx_rate") > rate)
            & (nan_to_null("churn_prob") > churn_threshold))
    return df.withColumn(out, F.coalesce(cond, F.lit(False)))


def segment_expr(churn_threshold: float, cut: float | None, sleeping: str = "sleeping") -> F.Column:
    p = nan_to_null("churn_prob")
    v = F.col("pltv_predicted")
    high_risk = F.coalesce(p >= churn_threshold, F.lit(False))
    high_value = F.coalesce(v >= F.lit(cut).cast("double"), F.lit(False))
    return (F.when(F.col(sleeping), F.lit(SLEEPING_DOGS))
            .when(high_risk & high_value, F.lit(PERSUADABLES))
            .when(high_risk, F.lit(LOST_CAUSES))
            .when(high_value, F.lit(SURE_THINGS))
            .otherwise(F.lit(LOW_VALUE_STABLE)))


def assign_segments(df: DataFrame, cut: float | None, churn_threshold: float = 0.40,
                    rate: float = 0.30, out: str = "uplift_segment") -> DataFrame:
    """Add the retention segment, given the value cut."""
    return (friction_flag(df, churn_threshold, rate, out="_sleeping")
            .withColumn(out, segment_expr(churn_threshold, cut, "_sleeping"))
            .drop("_sleeping"))


def segment_users(df: DataFrame, churn_threshold: float = 0.40, percentile: float = 50.0,
                  rate: float = 0.30, out: str = "uplift_segment") -> tuple[DataFrame, float | None]:
    """Segments cut at the exact ``percentile`` of filled value; returns the
    segmented frame and the cut."""
    cut = value_threshold(df, percentile)
    return assign_segments(df, cut, churn_threshold, rate, out), cut


def resegment(scored: DataFrame, churn_threshold: float = 0.40,
              pltv_percentile: float = 50.0) -> DataFrame:
    """Re-segment saved scores: ``segment_live`` and the ``pltv_cut`` used."""
    seg, cut = segment_users(scored, churn_threshold, pltv_percentile, out="segment_live")
    return seg.withColumn("pltv_cut", F.lit(cut).cast("double"))


def segment_summary(df: DataFrame, segment: str = "uplift_segment") -> DataFrame:
    """Per segment: users, mean risk, mean and total value, mean error rate;
    doubles rounded to 3 decimals (halves to even) after aggregation."""
    g = df.groupBy(segment).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("churn_prob").alias("avg_churn_prob"),
        F.avg("pltv_predicted").alias("avg_pltv"),
        F.sum("pltv_predicted").alias("total_pltv"),
        F.avg("error_evt_rate").alias("avg_error_rate"))
    return (g.select(segment, "users", *[round_half_even(c).alias(c) for c in
                                         ("avg_churn_prob", "avg_pltv", "total_pltv", "avg_error_rate")])
            .orderBy(F.desc("total_pltv"), F.asc(segment)))


def value_at_risk(df: DataFrame, segment: str = PERSUADABLES,
                  column: str = "uplift_segment") -> DataFrame:
    """Users, total and mean value of one segment (0 and NULL when empty)."""
    return (df.where(F.col(column) == segment)
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("pltv_predicted"), F.lit(0.0)).alias("total_pltv"),
                 F.avg("pltv_predicted").alias("avg_pltv")))


SCORED_COLUMNS = ("user_id", "age", "gender", "acq_channel", "churn_prob", "pltv_predicted",
                  "uplift_segment", "error_evt_rate", "failed_tx_rate", "tx_trend",
                  "product_depth", "churn_label", "proxy_ltv_90d", "tx_cnt_7d", "evt_cnt_7d")


def scored_users(df: DataFrame) -> DataFrame:
    """The 15-column per-user table handed to the CRM."""
    return df.select(*SCORED_COLUMNS)


def policy_table(spark: SparkSession, policy=RETENTION_POLICY) -> DataFrame:
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(policy)],
        "_order int, segment string, action string, channel string, timing string, "
        "budget_priority string")


def retention_strategies(df: DataFrame, policy=RETENTION_POLICY,
                         column: str = "uplift_segment") -> DataFrame:
    """One action plan per actionable segment with its user count (0 when the
    segment is empty; the row stays). The policy table is a literal of four rows."""
    pol = policy_table(df.sparkSession, policy)
    counts = df.groupBy(F.col(column).alias("segment")).agg(F.count(F.lit(1)).alias("users"))
    return (pol.join(F.broadcast(counts), "segment", "left")
            .select("segment", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                    "action", "channel", "timing", "budget_priority", "_order")
            .orderBy("_order").drop("_order"))
