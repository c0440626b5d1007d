"""One row per user: lookup reductions and the guarded enrichment joins.

The upstream lookup tables may hold several rows per user. Each is reduced to
one row per user with a plain aggregate (map-side partial, so a hot key costs
nothing extra) before it is joined; ``check_no_fanout`` then proves that no
lookup multiplies a base row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.tables import nan_to_null


class FanoutError(RuntimeError):
    """A lookup join would multiply rows of the base table."""


def max_value_per_user(pltv: DataFrame, value: str = "pltv_predicted") -> DataFrame:
    """Largest non-NULL (and non-NaN) ``value`` per user, over all channels."""
    return pltv.groupBy("user_id").agg(F.max(nan_to_null(value)).alias(value))


def priority_segment(segs: DataFrame, priority: tuple[str, ...] = ("VIP", "Medium")) -> DataFrame:
    """One value tier per user: the first tier of ``priority`` the user has
    (exact match), else the smallest other non-NULL tier, else NULL."""
    seg = F.col("segment")
    aggs = [F.max(F.when(seg == p, F.lit(1)).otherwise(F.lit(0))).alias(f"_has{i}")
            for i, p in enumerate(priority)]
    aggs.append(F.min(F.when(~seg.isin(*priority), seg)).alias("_other"))
    reduced = segs.groupBy("user_id").agg(*aggs)
    choice = F.col("_other")
    for i, p in reversed(list(enumerate(priority))):
        choice = F.when(F.col(f"_has{i}") == 1, F.lit(p)).otherwise(choice)
    return reduced.select("user_id", choice.alias("segment"))


def first_touch_channel(acq: DataFrame, out: str = "acq_channel") -> DataFrame:
    """Channel of each user's touch with the smallest ``id``, as stored (a NULL
    channel there stays NULL). ``min`` over ``(id, channel)`` structs is a
    partial aggregate and keeps NULL channels, unlike ``min_by``."""
    return (acq.groupBy("user_id")
            .agg(F.min(F.struct("id", "channel")).alias("_first"))
            .select("user_id", F.col("_first.channel").alias(out)))


def dedup_by_key(df: DataFrame, key: str | list[str], order_by: list | None = None) -> DataFrame:
    """One row per key. Without an order any row may survive; with one, the
    first row in that order does."""
    keys = [key] if isinstance(key, str) else list(key)
    if not order_by:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def duplicate_keys(df: DataFrame, key: str = "user_id") -> DataFrame:
    """Keys that occur in more than one row: ``key, rows, distinct_rows``.
    NULL keys are left out."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def duplicate_key_audit(tables: dict[str, DataFrame], key: str = "user_id") -> DataFrame:
    """``table_name, <key>, rows, distinct_rows`` for repeated keys of each table."""
    parts = [duplicate_keys(df, key).select(F.lit(name).alias("table_name"), key, "rows",
                                            "distinct_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_fanout(base: DataFrame, lookups: dict[str, DataFrame],
                  key: str = "user_id") -> DataFrame:
    """``lookup, <key>, rows`` for base keys that a lookup holds more than once.

    All lookups are counted in one pass by key, so the base is needed only once."""
    rows = reduce(DataFrame.unionByName, [lk.select(key, F.lit(name).alias("lookup")) for name, lk in lookups.items()])
    counts = (rows.where(F.col(key).isNotNull()).groupBy(key)
              .agg(*[F.count_if(F.col("lookup") == name).alias(name) for name in lookups])
              .where(F.greatest(F.lit(0), *lookups) > 1))
    found = F.array(*[F.struct(F.lit(name).alias("lookup"), F.col(name).alias("rows")) for name in lookups])
    return (counts.join(base.select(key), key, "left_semi").select(key, F.inline(found))
            .where(F.col("rows") > 1).select("lookup", key, "rows"))


def check_no_fanout(base: DataFrame, lookups: dict[str, DataFrame], key: str = "user_id") -> None:
    """Raise ``FanoutError`` when any lookup has several rows for a base key."""
    bad = lookup_fanout(base, lookups, key).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r['lookup']}:{r[key]} x{r['rows']}" for r in bad)
        raise FanoutError(f"lookup join would multiply base rows ({sample})")


def attach_labels(fs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join: users with no activity, and active users missing from the
    feature table, drop out."""
    return fs.join(labels.select("user_id", "churn_label", "last_active"), "user_id", "inner")


def assert_unique(df: DataFrame, key: str = "user_id",
                  message: str = "lookup join multiplied rows of user") -> DataFrame:
    """Fail the job if any ``key`` occurs twice, checked inside the plan.

    The count runs as a window over ``key``; after joins on ``key`` the rows are
    already partitioned and sorted by it, so the check adds no shuffle and no
    extra job. The key column carries the check, so it cannot be pruned."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    guarded = F.when(n > 1, F.raise_error(F.concat(F.lit(message + " "), F.col(key).cast("string"))))
    return df.withColumn(key, guarded.otherwise(F.col(key)).cast(df.schema[key].dataType))


def enrich_users(base: DataFrame, pltv: DataFrame, segs: DataFrame, acq: DataFrame,
                 check: str | None = "plan") -> DataFrame:
    """Left joins of the three reduced lookups, guarded against fan-out.

    ``check="plan"`` asserts one row per user inside the joined plan (the base
    has one row per user, so this is exactly "the row count is unchanged");
    ``check="eager"`` runs ``check_no_fanout`` first as a separate job."""
    lookups = {"pltv": pltv, "segment": segs, "acquisition": acq}
    if check == "eager":
        check_no_fanout(base, lookups)
    out = (base.join(pltv, "user_id", "left")
           .join(segs, "user_id", "left")
           .join(acq, "user_id", "left"))
    return assert_unique(out) if check == "plan" else out


SNAPSHOT_COLUMNS = ("user_id", "age", "gender", "churn_label", "last_active",
                    "pltv_predicted", "segment", "acq_channel")


def user_snapshot(fs: DataFrame, labels: DataFrame, pltv_raw: DataFrame,
                  segs_raw: DataFrame, acq_raw: DataFrame, check: str | None = "plan",
                  keep_features: bool = True) -> DataFrame:
    """Labelled users with their features and the three reduced lookups.

    With ``keep_features`` every feature-table column is kept after the
    snapshot columns; otherwise only the snapshot columns."""
    base = attach_labels(fs, labels)
    out = enrich_users(base, max_value_per_user(pltv_raw), priority_segment(segs_raw),
                       first_touch_channel(acq_raw), check=check)
    rest = [c for c in fs.columns if c not in SNAPSHOT_COLUMNS] if keep_features else []
    return out.select(*SNAPSHOT_COLUMNS, *rest)
