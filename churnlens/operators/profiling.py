"""Profiling and data-quality reports over the source tables.

Each report scans a table once with one aggregate (several conditional counts
share the scan); per-table results are stacked with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.tables import schema_problems


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, position, data_type`` for every column, as read."""
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name in sorted(tables) for i, f in enumerate(tables[name].schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per table, repeated and dirty rows included."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in sorted(tables.items())])


def preview_rows(df: DataFrame, n: int = 3, order_by: list | None = None) -> DataFrame:
    """Up to ``n`` stored rows; ordered first when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


DATED_COLUMNS = (("transactions", "date"), ("app_events", "event_timestamp"),
                 ("products", "purchase_date"), ("users", "registration_date"))


def date_ranges(tables: dict[str, DataFrame], columns=DATED_COLUMNS) -> DataFrame:
    """Earliest and latest non-NULL value and NULL count of each dated column,
    as timestamps (dates at midnight)."""
    parts = []
    for name, column in columns:
        c = F.col(column).cast("timestamp_ntz")
        parts.append(tables[name].agg(F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                                      F.count_if(F.col(column).isNull()).cast("long").alias("rows_null"))
                     .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                             "min_value", "max_value", "rows_null"))
    return _union(parts)


def value_counts(df: DataFrame, column: str, limit: int | None = None,
                 out: str = "cnt") -> DataFrame:
    """Rows per exact value, most frequent first; NULL and ``''`` are separate
    groups. Ties are ordered by value ascending with NULL last, which decides
    membership at a ``limit`` boundary."""
    g = df.groupBy(column).agg(F.count(F.lit(1)).alias(out))
    g = g.orderBy(F.desc(out), F.asc_nulls_last(column))
    return g.limit(limit) if limit else g


def feature_store_stats(fs: DataFrame) -> DataFrame:
    """Users, mean weekly activity and value, and idle-user counts."""
    return fs.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("tx_cnt_7d").alias("avg_tx_7d"),
        F.avg("tx_vol_7d").alias("avg_vol_7d"),
        F.count_if((F.col("tx_cnt_7d") == 0) & (F.col("evt_cnt_7d") == 0)).cast("long")
        .alias("fully_inactive_7d"),
        F.count_if(F.col("tx_cnt_14d") == 0).cast("long").alias("no_tx_14d"),
        F.avg("proxy_ltv_90d").alias("avg_proxy_ltv_90d"))


def churn_horizon_estimate(events: DataFrame, tx: DataFrame,
                           days: tuple[int, int] = (30, 14)) -> DataFrame:
    """Quick churn sizing from the latest activity found in the data.

    Per log, latest time per user with NULL users as one more group; the two
    per-user results are matched on ``user_id`` where NULL keys never match, so
    each log's NULL group stays a row of its own. Done as one aggregation over
    the union keyed by ``(user_id, null-group tag)``. The reference time is the
    largest last time, attached by a one-row cross join.
    """
    ev = events.select("user_id", F.col("event_timestamp").alias("_t"),
                       F.when(F.col("user_id").isNull(), F.lit("app_events")).alias("_null_group"))
    tr = tx.select("user_id", F.col("date").cast("timestamp_ntz").alias("_t"),
                   F.when(F.col("user_id").isNull(), F.lit("transactions")).alias("_null_group"))
    per_key = (ev.unionByName(tr).groupBy("user_id", "_null_group")
               .agg(F.max("_t").alias("last_any")))
    ref = per_key.agg(F.max("last_any").alias("reference_time"))
    j = per_key.crossJoin(F.broadcast(ref))
    aggs = [F.count(F.lit(1)).alias("total")]
    for d in days:
        aggs.append(F.count_if(F.col("last_any") < F.col("reference_time") - F.expr(f"INTERVAL {d} DAYS"))
                    .cast("long").alias(f"churned_{d}d"))
    aggs.append(F.max("reference_time").alias("reference_time"))
    return j.agg(*aggs)


# A value made only of Unicode white space (the White_Space property), or empty.
BLANK_PATTERN = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]*$"

# Valid ranges checked by the missing-value profile: (table, column) -> (lo, hi).
DEFAULT_VALID_RANGES = {("users", "age"): (14, 100)}


def missing_value_profile(tables: dict[str, DataFrame], valid_ranges=None) -> DataFrame:
    """Per column of each table: rows, NULLs, blanks (empty or only Unicode
    white space, strings only), out-of-range values and NULL share. One
    aggregate per table computes all of its columns."""
    ranges = DEFAULT_VALID_RANGES if valid_ranges is None else valid_ranges
    parts = []
    for name, df in sorted(tables.items()):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).cast("long").alias(f"_n{i}"))
            if isinstance(f.dataType, T.StringType):
                blank = F.regexp_like(c, F.lit(BLANK_PATTERN))
                aggs.append(F.count_if(blank).cast("long").alias(f"_b{i}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"_b{i}"))
            rng = ranges.get((name, f.name))
            if rng is not None:
                lo, hi = rng
                aggs.append(F.count_if(c.isNotNull() & ((c < lo) | (c > hi))).cast("long").alias(f"_o{i}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"_o{i}"))
        one = df.agg(*aggs)
        rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                         F.col(f"_b{i}").alias("blanks"), F.col(f"_o{i}").alias("out_of_range"))
                for i, f in enumerate(df.schema.fields)]
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                F.explode(F.array(*rows)).alias("r"))
                     .select("table_name", "r.column_name", "rows", "r.nulls", "r.blanks",
                             "r.out_of_range"))
    out = _union(parts)
    return out.withColumn("null_share", F.try_divide(F.col("nulls").cast("double"),
                                                     F.col("rows").cast("double")))


def source_schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, expected_type, found_type, status`` for each
    required or optional column."""
    rows = [(name, *r) for name in sorted(tables) for r in schema_problems(name, tables[name])]
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "expected_type string, found_type string, status string")
