"""Running retention offers: whom to contact on a day, and whether an offer works."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_AS_OF, LOST_CAUSES, PERSUADABLES, RETENTION_POLICY, SURE_THINGS
from churnlens.functions.ranking import running_totals
from churnlens.operators.segments import policy_table


def due_for_contact(segment: Column, idle: Column) -> Column:
    """Whether the retention policy's timing falls on a user with ``idle`` days since the
    last activity: day 14 for Persuadables, day 45 and later for Lost Causes, any day for
    Sure Things, never for others."""
    return F.coalesce((segment == PERSUADABLES) & (idle == 14) | (segment == LOST_CAUSES) & (idle >= 45)
                      | (segment == SURE_THINGS), F.lit(False))


def contact_list(segmented: DataFrame, as_of: dt.date = DEFAULT_AS_OF, policy=RETENTION_POLICY) -> DataFrame:
    """``user_id, uplift_segment, channel, budget_priority, idle_days, pltv_predicted,
    contact_rank`` of all users due on ``as_of``.

    The rank numbers the users of a segment from the highest value down, ties by
    ``user_id``; segments of any size are ranked in ranges, not in one task."""
    idle = F.datediff(F.lit(as_of), "last_active")
    due = (segmented.withColumn("idle_days", idle).where(due_for_contact(F.col("uplift_segment"), F.col("idle_days")))
           .select("user_id", "uplift_segment", "idle_days", "pltv_predicted", F.lit(1).alias("one")))
    ranked = running_totals(due, ("uplift_segment",), [F.desc("pltv_predicted"), F.asc("user_id")], {"contact_rank": "one"})
    plan = policy_table(segmented.sparkSession, policy).withColumnRenamed("segment", "uplift_segment")
    return ranked.join(F.broadcast(plan), "uplift_segment").select(
        "user_id", "uplift_segment", "channel", "budget_priority", "idle_days", "pltv_predicted", "contact_rank")


def offer_uplift(users: DataFrame, offered: Column, segment: str = "uplift_segment",
                 outcome: str = "churn_label") -> DataFrame:
    """Effect of an offer in a randomised experiment, per segment and for ``All``.

    ``uplift`` is the churn rate of the controls less that of the users who got the offer,
    so it is positive when the offer keeps users; ``ci_low`` and ``ci_high`` are its 95%
    limits (normal approximation). A group without users has no rate, and then there is no
    uplift. The users are counted once per segment; ``All`` adds up these few counts."""
    churned = F.coalesce(F.col(outcome) == 1, F.lit(False))
    counts = users.select(segment, offered.alias("offer"), churned.alias("churned")).groupBy(segment).agg(
        F.count_if("offer").alias("offered"), F.count_if(~F.col("offer")).alias("control"),
        F.count_if(F.col("offer") & F.col("churned")).alias("offered_churned"),
        F.count_if(~F.col("offer") & F.col("churned")).alias("control_churned"))
    total = counts.agg(*[F.sum(c).alias(c) for c in counts.columns[1:]]).select(F.lit("All").alias(segment), "*")
    p1, p0 = F.col("offered_churn_rate"), F.col("control_churn_rate")
    margin = 1.96 * F.sqrt(F.try_divide(p1 * (1 - p1), F.col("offered")) + F.try_divide(p0 * (1 - p0), F.col("control")))
    return (counts.unionByName(total.where("offered is not null"))
            .withColumn("offered_churn_rate", F.try_divide(F.col("offered_churned").cast("double"), F.col("offered")))
            .withColumn("control_churn_rate", F.try_divide(F.col("control_churned").cast("double"), F.col("control")))
            .withColumn("uplift", p0 - p1)
            .select(segment, "offered", "control", "offered_churn_rate", "control_churn_rate", "uplift",
                    (F.col("uplift") - margin).alias("ci_low"), (F.col("uplift") + margin).alias("ci_high")))
