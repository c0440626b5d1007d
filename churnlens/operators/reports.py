"""Report tables: the data behind each chart and table of the retention report
and the exploration page.

All are aggregates, filters or top-k over the segmented users or the raw
tables. Samples and histograms cover all rows unless a sample size is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import LOST_CAUSES, LOW_VALUE_STABLE, PERSUADABLES, SLEEPING_DOGS, SURE_THINGS
from churnlens.operators.sampling import sample_n


def overview_kpis(segmented: DataFrame, segment: str = "segment_live") -> DataFrame:
    """Total users, size and share of the key segments, and mean churn risk."""
    s = F.col(segment)
    g = segmented.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(s == PERSUADABLES).cast("long").alias("persuadables"),
        F.count_if(s == SURE_THINGS).cast("long").alias("sure_things"),
        F.count_if(s == SLEEPING_DOGS).cast("long").alias("sleeping_dogs"),
        F.count_if(s.isin(LOST_CAUSES, LOW_VALUE_STABLE)).cast("long").alias("lost_and_low_value"),
        F.avg("churn_prob").alias("avg_churn_prob"))

    def share(c):
        return F.try_divide(F.col(c).cast("double"), F.col("total_users").cast("double"))
    return g.select("total_users", "persuadables", share("persuadables").alias("persuadables_share"),
                    "sure_things", share("sure_things").alias("sure_things_share"),
                    "sleeping_dogs", share("sleeping_dogs").alias("sleeping_dogs_share"),
                    "lost_and_low_value", "avg_churn_prob")


def segment_breakdown(segmented: DataFrame, segment: str = "segment_live") -> DataFrame:
    """Users and total value per segment, by total value descending."""
    return (segmented.groupBy(segment)
            .agg(F.count(F.lit(1)).alias("users"), F.sum("pltv_predicted").alias("total_pltv"))
            .orderBy(F.desc("total_pltv"), F.asc(segment)))


def risk_value_sample(segmented: DataFrame, users: DataFrame, churn_threshold: float,
                      n: int = 5000, seed: int = 42) -> DataFrame:
    """Seeded sample for the risk-versus-value scatter, with both cuts."""
    picked = sample_n(segmented.select("user_id", "churn_prob", "pltv_predicted",
                                       "segment_live", "pltv_cut"), n, seed)
    return (picked.join(users.select("user_id", "age", "gender"), "user_id", "left")
            .select("user_id", "churn_prob", "pltv_predicted", "segment_live", "age", "gender",
                    F.lit(float(churn_threshold)).alias("churn_threshold"), "pltv_cut"))


def churn_histogram(segmented: DataFrame, bins: int = 60, segment: str = "segment_live") -> DataFrame:
    """Users per segment and equal-width probability bin on [0, 1]; the last bin
    is closed, so a probability of 1 falls in bin ``bins``."""
    b = (F.least(F.floor(F.col("churn_prob") * F.lit(bins)), F.lit(bins - 1)) + 1).cast("int")
    return (segmented.where(F.col("churn_prob").isNotNull()).select(segment, b.alias("bin"))
            .groupBy(segment, "bin").agg(F.count(F.lit(1)).alias("users"))
            .withColumn("bin_lo", (F.col("bin") - 1) / F.lit(float(bins)))
            .select(segment, "bin", "bin_lo", "users"))


TOP_USER_COLUMNS = ("user_id", "age", "gender", "acq_channel", "churn_prob", "pltv_predicted",
                    "tx_cnt_7d", "evt_cnt_7d", "error_evt_rate", "product_depth")


def top_users(segmented: DataFrame, segment: str = PERSUADABLES, k: int = 200,
              column: str = "uplift_segment", columns=TOP_USER_COLUMNS) -> DataFrame:
    """The ``k`` highest-value users of one segment (ties by ``user_id``)."""
    return (segmented.where(F.col(column) == segment)
            .orderBy(F.desc_nulls_last("pltv_predicted"), F.asc("user_id"))
            .limit(k).select(*columns))


def transactions_by_category(tx: DataFrame) -> DataFrame:
    """Count and exact absolute volume per non-blank category, most frequent first."""
    return (tx.where(F.col("category") != "")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.sum(F.abs("amount")).cast("decimal(28,2)").alias("volume"))
            .orderBy(F.desc("cnt"), F.asc("category")))


def user_demographics(users: DataFrame, lo: int = 14, hi: int = 75) -> DataFrame:
    """Users aged ``lo`` to ``hi`` inclusive, with age, gender and city as stored."""
    return users.where(F.col("age").between(lo, hi)).select("user_id", "age", "gender", "city")


def age_histogram(demographics: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width age bins between the observed minimum and maximum; all
    ``bins`` rows are returned, empty ones with 0."""
    bounds = demographics.agg(F.min("age").cast("double").alias("lo"),
                              F.max("age").cast("double").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("age") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins))).cast("int")
    counts = (demographics.where(F.col("age").isNotNull()).crossJoin(F.broadcast(bounds))
              .select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("users")))
    spark = demographics.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users"))
            .orderBy("bin"))


def channel_romi(romi: DataFrame) -> DataFrame:
    """Return on marketing investment per channel. A supplied ``romi_pct`` is
    kept; otherwise ``(coalesce(avg_pltv, 0) - cac) / cac * 100`` where the cost
    is positive, else NULL; NULL everywhere if an input column is absent."""
    cols = romi.columns
    if "romi_pct" in cols:
        out = romi
    elif "avg_pltv" in cols and "cac_kzt" in cols:
        cac = F.col("cac_kzt")
        out = romi.withColumn("romi_pct", F.when(cac > 0, (F.coalesce(F.col("avg_pltv"), F.lit(0.0)) - cac)
                                                 / cac * F.lit(100.0)))
    else:
        out = romi.withColumn("romi_pct", F.lit(None).cast("double"))
    return out.orderBy(F.desc_nulls_last("romi_pct"), F.asc_nulls_last("channel"))


ROMI_DETAIL_COLUMNS = ("channel", "users", "avg_pltv", "cac_kzt", "romi_pct", "net_value_per_user")


def channel_romi_details(report: DataFrame) -> DataFrame:
    """Named channels only, with whichever of the six detail columns exist."""
    keep = [c for c in ROMI_DETAIL_COLUMNS if c in report.columns]
    return (report.where(F.col("channel").isNotNull() & (F.col("channel") != ""))
            .select(*keep).orderBy(F.desc_nulls_last("romi_pct"), F.asc("channel")))


def churn_rate_by(df: DataFrame, key: str, extra: dict | None = None) -> DataFrame:
    """Users, churned users, churn rate and mean filled value per ``key``."""
    aggs = [F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("churn_label") == 1).cast("long").alias("churned"),
            F.avg(F.coalesce(F.col("pltv_predicted"), F.lit(0.0))).alias("avg_pltv")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return (df.groupBy(key).agg(*aggs)
            .withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                   F.col("users").cast("double"))))


def approx_daily_active_users(events: DataFrame, tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per day (HyperLogLog++, relative
    standard deviation ``rsd``); the days themselves are exact."""
    ev = events.select("user_id", F.col("event_timestamp").cast("date").alias("activity_date"))
    tr = tx.select("user_id", F.col("date").cast("date").alias("activity_date"))
    act = ev.unionByName(tr).where(F.col("user_id").isNotNull() & F.col("activity_date").isNotNull())
    return (act.groupBy("activity_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users"))
            .orderBy("activity_date"))


def approx_percentiles(df: DataFrame, column: str = "pltv_predicted",
                       percentiles=tuple(range(10, 100, 10)), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles that are actual input values, rank error at most
    ``rows / accuracy``."""
    ps = [p / 100.0 for p in percentiles]
    q = df.agg(F.percentile_approx(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), ps, accuracy)
               .alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "pltv_value")).select(
        F.element_at(F.array(*[F.lit(int(p)) for p in percentiles]), F.col("_i") + 1).alias("percentile"),
        "pltv_value")


def cohort_activity(users: DataFrame, events: DataFrame, tx: DataFrame) -> DataFrame:
    """Active share of each monthly registration cohort in each activity month.

    A user is active in a month with any event or transaction dated in it.
    Activity is first reduced to distinct ``(user_id, month)`` pairs (a
    partial aggregate, so a very active user costs one row per month), then
    joined to the user directory and counted per cohort and month."""
    ev = events.select("user_id", F.trunc(F.col("event_timestamp").cast("date"), "month").alias("m"))
    tr = tx.select("user_id", F.trunc(F.col("date").cast("date"), "month").alias("m"))
    active = (ev.unionByName(tr).where(F.col("user_id").isNotNull() & F.col("m").isNotNull())
              .groupBy("user_id", "m").agg(F.count(F.lit(1)).alias("_n")).select("user_id", "m"))
    cohorts = (users.where(F.col("registration_date").isNotNull())
               .select("user_id", F.trunc("registration_date", "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    counts = (active.join(cohorts, "user_id", "inner")
              .groupBy("cohort_month", F.col("m").alias("activity_month"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    return (counts.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "activity_month", "cohort_users", "active_users",
                    F.try_divide(F.col("active_users").cast("double"),
                                 F.col("cohort_users").cast("double")).alias("active_share")))
