"""Exact ranks and order statistics without one huge partition.

A global ``row_number`` or a window partitioned by a two-valued label puts all
rows in one or two tasks. These helpers instead bucket the sort key, count rows
per bucket (a partial aggregate), find the bucket that holds the wanted rank
from the small count table, and rank only inside that bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from churnlens.session import materialize

_BUCKET = "_rank_bucket"


def select_smallest(df: DataFrame, key: str, tiebreak: str, quota: DataFrame,
                    by: tuple[str, ...] = (), bits: int = 16,
                    out: str = "selected") -> DataFrame:
    """Flag, within each group of ``by``, the ``quota`` rows with the smallest
    ``(key, tiebreak)``.

    ``key`` must be a well-spread 64-bit integer (a seeded hash); ``tiebreak``
    must be unique within a group. ``quota`` has the ``by`` columns and an
    integer ``quota`` column, one row per group; groups must be few (the
    per-group threshold table is broadcast, one row per group). Input is
    scanned three times, so pass a persisted or checkpointed frame.
    """
    by = tuple(by)
    extra = ()
    if not by:
        df = df.withColumn("_one_group", F.lit(0))
        quota = quota.withColumn("_one_group", F.lit(0))
        by = extra = ("_one_group",)
    keys = list(by)
    keyed = df.withColumn(_BUCKET, F.shiftright(F.col(key), 64 - bits))
    # Rows per (group, bucket): a partial aggregate, at most groups * 2^bits rows.
    counts = keyed.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_n").over(w))
    sizes = counts.groupBy(*by).agg(F.sum("_n").alias("_group_n"))
    q = (quota.select(*by, F.col("quota").cast("long").alias("_quota"))
         .join(sizes, keys, "inner"))
    # The bucket in which each group's quota runs out, and how many of its rows to take.
    edge = (cum.join(F.broadcast(q), keys, "inner")
            .where((F.col("_cum") >= F.col("_quota"))
                   & ((F.col("_cum") - F.col("_n")) < F.col("_quota")))
            .select(*by, F.col(_BUCKET).alias("_edge"),
                    (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_need")))
    # Rank only the rows of that bucket (about rows / 2^bits per group).
    rw = Window.partitionBy(*by).orderBy(F.col(key), F.col(tiebreak))
    thr = (keyed.join(F.broadcast(edge), keys, "inner")
           .where(F.col(_BUCKET) == F.col("_edge"))
           .withColumn("_rn", F.row_number().over(rw))
           .where(F.col("_rn") == F.col("_need"))
           .select(*by, "_edge", F.col(key).alias("_thr_key"),
                   F.col(tiebreak).alias("_thr_tb")))
    info = q.join(thr, keys, "left")
    flagged = keyed.join(F.broadcast(info), keys, "left")
    below = ((F.col(_BUCKET) < F.col("_edge"))
             | ((F.col(_BUCKET) == F.col("_edge"))
                & ((F.col(key) < F.col("_thr_key"))
                   | ((F.col(key) == F.col("_thr_key"))
                      & (F.col(tiebreak) <= F.col("_thr_tb"))))))
    chosen = (F.col("_quota") >= F.col("_group_n")) | (F.col("_edge").isNotNull() & below)
    return (flagged.withColumn(out, F.coalesce(chosen, F.lit(False)))
            .drop(_BUCKET, "_quota", "_group_n", "_edge", "_thr_key", "_thr_tb", *extra))


def _splits(df: DataFrame, column: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile(column, probs, 1.0 / (4 * buckets)) if probs else []
    inner = sorted({float(v) for v in qs if v is not None and not math.isnan(v)})
    return [float("-inf")] + inner + [float("inf")]


def bucket_by_range(df: DataFrame, column: str, buckets: int = 256,
                    out: str = _BUCKET) -> DataFrame:
    """Add an integer range bucket of ``column`` (ascending in value), with
    boundaries from an approximate quantile sketch; NULL values get NULL."""
    splits = _splits(df, column, buckets)
    tmp = f"{out}_src"
    src = df.withColumn(tmp, F.col(column).cast("double"))
    if len(splits) == 2:
        return src.withColumn(out, F.when(F.col(tmp).isNull(), F.lit(None).cast("int"))
                              .otherwise(F.lit(0))).drop(tmp)
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=f"{out}_d",
                          handleInvalid="keep").transform(src)
    return (bucketed.withColumn(out, F.when(F.col(tmp).isNull() | F.isnan(F.col(tmp)),
                                           F.lit(None).cast("int"))
                                .otherwise(F.col(f"{out}_d").cast("int")))
            .drop(tmp, f"{out}_d"))


def _bucketed_values(df: DataFrame, column: str, buckets: int):
    base = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    keyed = bucket_by_range(base, "_v", buckets, "_b")
    counts = {r["_b"]: r["_n"] for r in
              keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).collect()}
    return keyed, counts


def _values_at(keyed: DataFrame, counts: dict[int, int], ranks: list[int]) -> dict[int, float | None]:
    order = sorted(counts)
    start, acc = {}, 0
    for b in order:
        start[b] = acc
        acc += counts[b]
    want: dict[int, tuple[int, int]] = {}
    for r in ranks:
        for b in order:
            if 0 <= r and start[b] <= r < start[b] + counts[b]:
                want[r] = (b, r - start[b])
                break
    out: dict[int, float | None] = {r: None for r in ranks}
    if not want:
        return out
    targets = sorted({b for b, _ in want.values()})
    # Only the buckets holding a wanted rank are ranked, after collapsing ties.
    per_value = (keyed.where(F.col("_b").isin(targets)).groupBy("_b", "_v")
                 .agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy("_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_value.withColumn("_cum", F.sum("_c").over(w))
    conds = None
    for b, off in want.values():
        cond = (F.col("_b") == b) & (F.col("_cum") - F.col("_c") <= off) & (F.col("_cum") > off)
        conds = cond if conds is None else conds | cond
    found = cum.where(conds).select("_b", "_v", "_c", "_cum").collect()
    for r, (b, off) in want.items():
        for row in found:
            if row["_b"] == b and row["_cum"] - row["_c"] <= off < row["_cum"]:
                out[r] = float(row["_v"])
    return out


def order_statistics(df: DataFrame, column: str, ranks: list[int],
                     buckets: int = 512) -> dict[int, float | None]:
    """Exact values at 0-based ascending ``ranks`` of non-NULL ``column``.

    Rows are range-bucketed with a quantile sketch, bucket counts locate each
    rank, and only the few buckets that hold a wanted rank are ranked exactly
    (after collapsing equal values), so no task sees more than about
    ``rows / buckets`` distinct values."""
    keyed, counts = _bucketed_values(df, column, buckets)
    return _values_at(keyed, counts, ranks)


def exact_quantile(df: DataFrame, column: str, q: float, buckets: int = 512) -> float | None:
    """Exact ``q`` quantile of non-NULL ``column``, interpolated linearly
    between order statistics (the definition of SQL ``percentile``). The row
    count comes from the bucket counts, so this is three small jobs."""
    keyed, counts = _bucketed_values(df, column, buckets)
    n = sum(counts.values())
    if n == 0:
        return None
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    stats = _values_at(keyed, counts, sorted({lo, hi}))
    v_lo, v_hi = stats[lo], stats[hi]
    if lo == hi:
        return v_lo
    return v_lo + (pos - lo) * (v_hi - v_lo)


def running_totals(df: DataFrame, by: tuple[str, ...], order: list, totals: dict[str, str]) -> DataFrame:
    """Add, within each group of ``by``, the sum over all rows up to each row in ``order``:
    ``totals`` maps each new column to the column it sums. ``order`` must leave no ties.

    The rows are dealt out in ranges of ``by`` and ``order`` and written once. Sums per
    range, a small table, give what precedes it, so that no task holds a whole group. Rows
    with a NULL in ``by`` are left out."""
    dealt = materialize(df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_{out}") for out, c in totals.items()])
              .select(*by, "_range", *[F.coalesce(F.sum(f"_{out}").over(before), F.lit(0)).alias(f"_{out}")
                                       for out in totals]))
    inside = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.join(starts, [*by, "_range"])
            .withColumns({out: F.sum(c).over(inside) + F.col(f"_{out}") for out, c in totals.items()})
            .drop("_range", *[f"_{out}" for out in totals]))
