"""Distance between the feature distributions of two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import running_totals


def feature_drift(before: DataFrame, after: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``feature, drift, mean_before, mean_after`` of two model matrices.

    For numeric features the drift is the largest difference between the shares of users
    with at most a value (the two-sample Kolmogorov-Smirnov distance); for gender it is half
    the sum of the differences in share (total variation). Equal values are counted first;
    the shares then come from running totals over ranges of values, all features at once, so
    no feature is sorted in one task."""
    def side(df, old):
        return df.select(F.lit(int(old)).alias("old"), F.lit(int(not old)).alias("new"), "features", "gender")

    both = side(before, True).unionByName(side(after, False))
    old, new = F.sum("old").alias("old"), F.sum("new").alias("new")
    values = (both.select("old", "new", F.posexplode("features").alias("place", "value"))
              .groupBy("place", "value").agg(old, new))
    sizes = both.agg(F.sum("old").alias("olds"), F.sum("new").alias("news"))

    def share(count, size):
        return F.try_divide(F.col(count).cast("double"), F.col(size))

    def mean(count, size):
        return F.try_divide(F.sum(F.col("value") * F.col(count)), F.first(size))

    counted = running_totals(values, ("place",), ["value"], {"old_up_to": "old", "new_up_to": "new"})
    numeric = (counted.crossJoin(F.broadcast(sizes)).groupBy("place").agg(
        F.max(F.abs(share("old_up_to", "olds") - share("new_up_to", "news"))).alias("drift"),
        mean("old", "olds").alias("mean_before"), mean("new", "news").alias("mean_after"))
        .select(F.element_at(F.array(*map(F.lit, names)), F.col("place") + 1).alias("feature"), "drift", "mean_before",
                "mean_after"))
    none = F.lit(None).cast("double")
    gender = (both.groupBy("gender").agg(old, new).crossJoin(F.broadcast(sizes))
              .agg((F.sum(F.abs(share("old", "olds") - share("new", "news"))) / 2).alias("drift"))
              .select(F.lit("gender").alias("feature"), "drift", none.alias("mean_before"), none.alias("mean_after")))
    return numeric.unionByName(gender)
