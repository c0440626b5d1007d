"""Jobs that run the streaming and ingestion pipelines over a source folder
and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import scratch_path
from churnlens.sources import ingest
from churnlens.streaming import activity


def stream_last_activity(spark: SparkSession, source: str, table: str | None = None,
                         checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available log files as a stream and return the per-user table."""
    root = scratch_path(spark, "last-activity")
    table = table or f"{root}/table"
    q = activity.start_last_activity(
        spark, activity.stream_path(source, "app_events"),
        activity.stream_path(source, "transactions"), table,
        checkpoint or f"{root}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return activity.last_activity_table(spark, table)


def stream_daily_event_counts(spark: SparkSession, source: str, table: str | None = None,
                              checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available event files as a stream and return the counts table."""
    root = scratch_path(spark, "daily-events")
    table = table or f"{root}/table"
    q = activity.start_daily_event_counts(
        spark, activity.stream_path(source, "app_events"), table,
        checkpoint or f"{root}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return activity.daily_event_counts_table(spark, table)


def ingest_app_events(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Clean app-event table (and quarantine) kept under ``out``."""
    root = (out or scratch_path(spark, "ingest-events")).rstrip("/")
    return ingest.ingest_app_events(spark, source, f"{root}/app_events", f"{root}/app_events_quarantine")


def ingest_transactions(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Current transactions after one more delivery to the table kept under ``out``."""
    root = (out or scratch_path(spark, "ingest-tx")).rstrip("/")
    return ingest.ingest_transactions(spark, source, f"{root}/transactions",
                                      f"{root}/transactions_quarantine")


# ---------------------------------------------------------------------------
# The same results in SQL over the source tables.

STREAM_DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, event_type, count(DISTINCT event_id) AS events
FROM app_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

INGEST_APP_EVENTS_SQL = """
SELECT DISTINCT event_id, user_id, event_timestamp, event_type, status, platform, details, ingested_at,
       CAST(event_timestamp AS DATE) AS event_date
FROM app_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

INGEST_TRANSACTIONS_SQL = """
SELECT id, user_id, "date", CAST("date" AS DATE) AS tx_date, amount, category, status, terminal_type
FROM transactions WHERE "date" IS NOT NULL
"""
