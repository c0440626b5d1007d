"""Exploration and profiling jobs over the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import profiling, reports
from churnlens.sources.schemas import SOURCE_TABLES
from churnlens.sources.tables import Source, read_raw, read_table


def _raw_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return {n: read_raw(spark, source, n) for n in SOURCE_TABLES}


def table_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Columns and their Spark types of every source table, as read."""
    return profiling.table_catalog(spark, _raw_tables(spark, source))


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Stored rows per source table."""
    return profiling.row_counts(_raw_tables(spark, source))


def table_preview(spark: SparkSession, source: Source, table: str = "app_events",
                  n: int = 3) -> DataFrame:
    """A few stored rows of one table."""
    return profiling.preview_rows(read_table(spark, source, table), n)


def activity_date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Covered period of each dated table."""
    names = ("transactions", "app_events", "products", "users")
    return profiling.date_ranges({n: read_table(spark, source, n) for n in names})


def _counts(spark, source, table, column, limit=None):
    return profiling.value_counts(read_table(spark, source, table), column, limit)


def event_type_counts(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """The most frequent raw event types, dirty variants included."""
    return _counts(spark, source, "app_events", "event_type", limit)


def event_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Frequency of every raw event status."""
    return _counts(spark, source, "app_events", "status")


def transaction_category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Frequency of every raw transaction category."""
    return _counts(spark, source, "transactions", "category")


def transaction_status_counts(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """The most frequent raw transaction statuses."""
    return _counts(spark, source, "transactions", "status", limit)


def terminal_type_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Frequency of every raw terminal type."""
    return _counts(spark, source, "transactions", "terminal_type")


def user_segment_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Frequency of every upstream value tier over all tier rows."""
    return _counts(spark, source, "user_segments", "segment")


def acquisition_channel_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Frequency of every raw acquisition channel over all touches."""
    return _counts(spark, source, "acquisition", "channel")


def product_activations(spark: SparkSession, source: Source) -> DataFrame:
    """Activations per product type."""
    return _counts(spark, source, "products", "product_type")


def top_event_types(spark: SparkSession, source: Source, k: int = 15) -> DataFrame:
    """The ``k`` most frequent event types."""
    return _counts(spark, source, "app_events", "event_type", k)


def missing_value_profile(spark: SparkSession, source: Source, valid_ranges=None) -> DataFrame:
    """NULL, blank and out-of-range counts of every column of every table."""
    return profiling.missing_value_profile(_raw_tables(spark, source), valid_ranges)


def source_schema_check(spark: SparkSession, source: Source) -> DataFrame:
    """Required and optional columns of every table with their status."""
    return profiling.source_schema_check(spark, _raw_tables(spark, source))


def churn_horizon_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Churn sizing under 30- and 14-day horizons from the latest activity."""
    return profiling.churn_horizon_estimate(read_table(spark, source, "app_events"),
                                            read_table(spark, source, "transactions"))


def transactions_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count and absolute volume per transaction category."""
    return reports.transactions_by_category(read_table(spark, source, "transactions"))


def user_demographics(spark: SparkSession, source: Source, lo: int = 14, hi: int = 75) -> DataFrame:
    """Age, gender and city of users in the age range."""
    return reports.user_demographics(read_table(spark, source, "users"), lo, hi)


def age_histogram(spark: SparkSession, source: Source, bins: int = 30) -> DataFrame:
    """Age distribution of the 14-to-75 population."""
    return reports.age_histogram(reports.user_demographics(read_table(spark, source, "users")), bins)


def channel_romi_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return on marketing investment per acquisition channel."""
    return reports.channel_romi(read_table(spark, source, "channel_romi"))


def channel_romi_details(spark: SparkSession, source: Source) -> DataFrame:
    """Named channels with value, cost, return and net value."""
    return reports.channel_romi_details(reports.channel_romi(read_table(spark, source, "channel_romi")))


def approx_daily_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate distinct active users per day across both logs."""
    return reports.approx_daily_active_users(read_table(spark, source, "app_events"),
                                             read_table(spark, source, "transactions"))


def cohort_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Active share of each monthly registration cohort in each activity month."""
    return reports.cohort_activity(read_table(spark, source, "users"),
                                   read_table(spark, source, "app_events"),
                                   read_table(spark, source, "transactions"))


def duplicate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """User keys repeated in per-user lookup tables."""
    from churnlens.operators.snapshot import duplicate_key_audit as audit
    names = ("users", "pltv_predictions", "user_segments", "acquisition")
    return audit({n: read_table(spark, source, n) for n in names})


# ---------------------------------------------------------------------------
# The same results in SQL over the source tables.

_SPARK_TYPE = """CASE
      WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int'
      WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'VARCHAR' THEN 'string'
      WHEN data_type = 'DATE' THEN 'date' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN data_type LIKE 'DECIMAL%' THEN lower(data_type) ELSE lower(data_type) END"""

TABLE_CATALOG_SQL = f"""
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       {_SPARK_TYPE} AS data_type
FROM information_schema.columns
WHERE table_name IN ('app_events','transactions','users','products','acquisition',
                     'pltv_predictions','user_segments','channel_romi')
ORDER BY table_name, position
"""

SOURCE_SCHEMA_CHECK_SQL = f"""
WITH expected(table_name, column_name, expected_type, optional) AS (VALUES
  ('app_events','event_id','bigint',false), ('app_events','user_id','bigint',false),
  ('app_events','event_timestamp','timestamp_ntz',false), ('app_events','event_type','string',false),
  ('app_events','status','string',false), ('app_events','platform','string',false),
  ('app_events','details','string',false), ('app_events','ingested_at','timestamp_ntz',false),
  ('transactions','id','bigint',false), ('transactions','user_id','bigint',false),
  ('transactions','date','timestamp_ntz',false), ('transactions','amount','decimal(18,2)',false),
  ('transactions','category','string',false), ('transactions','status','string',false),
  ('transactions','terminal_type','string',false),
  ('users','user_id','bigint',false), ('users','age','int',false), ('users','gender','string',false),
  ('users','city','string',false), ('users','registration_date','date',false),
  ('products','user_id','bigint',false), ('products','product_type','string',false),
  ('products','purchase_date','date',false),
  ('acquisition','id','bigint',false), ('acquisition','user_id','bigint',false),
  ('acquisition','channel','string',false),
  ('pltv_predictions','user_id','bigint',false), ('pltv_predictions','channel','string',false),
  ('pltv_predictions','pltv_predicted','double',false),
  ('user_segments','user_id','bigint',false), ('user_segments','segment','string',false),
  ('channel_romi','channel','string',false), ('channel_romi','users','bigint',false),
  ('channel_romi','avg_pltv','double',false), ('channel_romi','cac_kzt','double',false),
  ('channel_romi','net_value_per_user','double',false), ('channel_romi','romi_pct','double',true)
), found AS (
  SELECT table_name, column_name, {_SPARK_TYPE} AS found_type FROM information_schema.columns
)
SELECT e.table_name, e.column_name, e.expected_type, f.found_type,
       CASE WHEN f.found_type IS NULL AND e.optional THEN 'optional_missing'
            WHEN f.found_type IS NULL THEN 'missing'
            WHEN f.found_type = e.expected_type
              OR (e.table_name = 'transactions' AND e.column_name = 'date'
                  AND f.found_type IN ('date', 'timestamp')) THEN 'ok'
            ELSE 'type_mismatch' END AS status
FROM expected e LEFT JOIN found f USING (table_name, column_name)
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in SOURCE_TABLES)

ACTIVITY_DATE_RANGES_SQL = """
SELECT 'transactions' AS table_name, 'date' AS column_name, min("date") AS min_value,
       max("date") AS max_value, count(*) - count("date") AS rows_null FROM transactions
UNION ALL
SELECT 'app_events', 'event_timestamp', min(event_timestamp), max(event_timestamp),
       count(*) - count(event_timestamp) FROM app_events
UNION ALL
SELECT 'products', 'purchase_date', CAST(min(purchase_date) AS TIMESTAMP),
       CAST(max(purchase_date) AS TIMESTAMP), count(*) - count(purchase_date) FROM products
UNION ALL
SELECT 'users', 'registration_date', CAST(min(registration_date) AS TIMESTAMP),
       CAST(max(registration_date) AS TIMESTAMP), count(*) - count(registration_date) FROM users
"""


def _value_counts_sql(table: str, column: str, limit: int | None = None) -> str:
    lim = f" LIMIT {limit}" if limit else ""
    return (f"SELECT {column}, count(*) AS cnt FROM {table} GROUP BY {column} "
            f"ORDER BY cnt DESC, {column} ASC NULLS LAST{lim}")


EVENT_TYPE_COUNTS_SQL = _value_counts_sql("app_events", "event_type", 20)
EVENT_STATUS_COUNTS_SQL = _value_counts_sql("app_events", "status")
TRANSACTION_CATEGORY_COUNTS_SQL = _value_counts_sql("transactions", "category")
TRANSACTION_STATUS_COUNTS_SQL = _value_counts_sql("transactions", "status", 20)
TERMINAL_TYPE_COUNTS_SQL = _value_counts_sql("transactions", "terminal_type")
USER_SEGMENT_COUNTS_SQL = _value_counts_sql("user_segments", "segment")
ACQUISITION_CHANNEL_COUNTS_SQL = _value_counts_sql("acquisition", "channel")
PRODUCT_ACTIVATIONS_SQL = _value_counts_sql("products", "product_type")
TOP_EVENT_TYPES_SQL = _value_counts_sql("app_events", "event_type", 15)

CHURN_HORIZON_ESTIMATE_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE seen < newest - INTERVAL 30 DAY) AS churned_30d,
       count(*) FILTER (WHERE seen < newest - INTERVAL 14 DAY) AS churned_14d,
       max(newest) AS reference_time
FROM (SELECT max(moment) AS seen, max(max(moment)) OVER () AS newest
      FROM (SELECT user_id, event_timestamp AS moment FROM app_events
            UNION ALL SELECT user_id, "date" FROM transactions)
      GROUP BY user_id)
"""

TRANSACTIONS_BY_CATEGORY_SQL = """
SELECT category, count(*) AS cnt, CAST(sum(abs(amount)) AS DECIMAL(28,2)) AS volume
FROM transactions WHERE category <> '' GROUP BY category ORDER BY cnt DESC, category
"""

USER_DEMOGRAPHICS_SQL = """
SELECT user_id, age, gender, city FROM users WHERE age BETWEEN 14 AND 75
"""

AGE_HISTOGRAM_SQL = """
WITH d AS (SELECT age FROM users WHERE age BETWEEN 14 AND 75),
     b AS (SELECT CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi FROM d),
     c AS (SELECT CASE WHEN hi = lo THEN 1
                       ELSE CAST(least(floor((age - lo) * 30 / (hi - lo)) + 1, 30) AS INTEGER)
                  END AS bin, count(*) AS users
           FROM d, b GROUP BY 1),
     g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 30.0) AS bin_lo, lo + g.bin * ((hi - lo) / 30.0) AS bin_hi,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM g CROSS JOIN b LEFT JOIN c ON g.bin = c.bin ORDER BY g.bin
"""

CHANNEL_ROMI_REPORT_SQL = """
SELECT channel, users, avg_pltv, cac_kzt, net_value_per_user,
       CASE WHEN cac_kzt > 0 THEN (coalesce(avg_pltv, 0) - cac_kzt) / cac_kzt * 100 END AS romi_pct
FROM channel_romi ORDER BY romi_pct DESC NULLS LAST, channel NULLS LAST
"""

CHANNEL_ROMI_DETAILS_SQL = """
SELECT channel, users, avg_pltv, cac_kzt,
       CASE WHEN cac_kzt > 0 THEN (coalesce(avg_pltv, 0) - cac_kzt) / cac_kzt * 100 END AS romi_pct,
       net_value_per_user
FROM channel_romi WHERE channel IS NOT NULL AND channel <> ''
ORDER BY romi_pct DESC NULLS LAST, channel
"""

DUPLICATE_KEY_AUDIT_SQL = """
SELECT 'users' AS table_name, user_id, count(*) AS rows, count(DISTINCT (user_id, age, gender, city, registration_date)) AS distinct_rows
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'pltv_predictions', user_id, count(*), count(DISTINCT (user_id, channel, pltv_predicted))
FROM pltv_predictions WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'user_segments', user_id, count(*), count(DISTINCT (user_id, segment))
FROM user_segments WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'acquisition', user_id, count(*), count(DISTINCT (id, user_id, channel))
FROM acquisition WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
"""


def _missing_value_profile_sql() -> str:
    from churnlens.operators.profiling import DEFAULT_VALID_RANGES
    from churnlens.sources.schemas import REQUIRED_COLUMNS
    from pyspark.sql import types as T
    blank = r"'^[\t\n\v\f\r\x{85}\p{Z}]*$'"
    parts = []
    for name in sorted(SOURCE_TABLES):
        cols = list(REQUIRED_COLUMNS[name])
        for col, typ in cols:
            q = f'"{col}"'
            b = (f"CAST(count_if(regexp_matches({q}, {blank})) AS BIGINT)"
                 if isinstance(typ, T.StringType) else "CAST(0 AS BIGINT)")
            rng = DEFAULT_VALID_RANGES.get((name, col))
            o = (f"CAST(count_if({q} IS NOT NULL AND ({q} < {rng[0]} OR {q} > {rng[1]})) AS BIGINT)"
                 if rng else "CAST(0 AS BIGINT)")
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({q}) AS nulls, {b} AS blanks, {o} AS out_of_range, "
                         f"(count(*) - count({q})) / count(*) AS null_share FROM {name}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = _missing_value_profile_sql()

COHORT_ACTIVITY_SQL = """
WITH act AS (
  SELECT DISTINCT user_id, date_trunc('month', CAST(event_timestamp AS DATE)) AS m FROM app_events
  WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
  UNION
  SELECT DISTINCT user_id, date_trunc('month', CAST("date" AS DATE)) FROM transactions
  WHERE user_id IS NOT NULL AND "date" IS NOT NULL),
c AS (SELECT user_id, date_trunc('month', registration_date) AS cohort_month FROM users
      WHERE registration_date IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month, CAST(act.m AS DATE) AS activity_month, s.cohort_users,
       count(*) AS active_users, count(*) / s.cohort_users AS active_share
FROM act JOIN c USING (user_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, act.m, s.cohort_users
"""
