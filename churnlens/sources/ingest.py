"""Batch ingestion of the raw activity logs.

Both jobs read raw files under the declared schema (a missing or mistyped column stops
the job before anything is written), send unusable rows to a quarantine table with a
reason, and store the rest as one more delivery. Loading the same input again leaves
the rows of the tables unchanged. A load that broke off can be repeated under its own
``delivery`` number; without one, a load takes the next number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.deliveries import DELIVERY, latest_rows, next_number, read_deliveries, write_delivery
from churnlens.sources.schemas import declared_schema
from churnlens.sources.tables import Source, read_table

REASON = T.StructField("reason", T.StringType())
EVENTS = T.StructType([*declared_schema("app_events").fields, T.StructField("event_date", T.DateType())])
REJECTED_EVENTS = T.StructType([*declared_schema("app_events").fields, REASON])
TRANSACTION_COLUMNS = ("id", "user_id", "date", "tx_date", "amount", "category", "status", "terminal_type")
TRANSACTIONS = T.StructType([
    {f.name: f for f in [*declared_schema("transactions").fields, T.StructField("tx_date", T.DateType())]}[name]
    for name in TRANSACTION_COLUMNS])
REJECTED_TRANSACTIONS = T.StructType([*declared_schema("transactions").fields, REASON])


def ingest_app_events(spark: SparkSession, source: Source, table: str, quarantine: str,
                      delivery: int | None = None) -> DataFrame:
    """Add new app events to ``table``, which holds one row per ``event_id`` in
    partitions by event day; the days that a load does not touch are not read or written.

    Rows without a user or a time go to ``quarantine`` with the reason."""
    raw = read_table(spark, source, "app_events").select(*declared_schema("app_events").names)
    stored, rejected = read_deliveries(spark, table, EVENTS), read_deliveries(spark, quarantine, REJECTED_EVENTS)
    number = next_number(stored.select(DELIVERY).union(rejected.select(DELIVERY))) if delivery is None else delivery
    no_user, no_time = F.col("user_id").isNull(), F.col("event_timestamp").isNull()
    reason = F.concat_ws(", ", F.when(no_user, "null user_id"), F.when(no_time, "null event_timestamp"))
    earlier = F.col(DELIVERY) != number
    write_delivery(raw.where(no_user | no_time).withColumn("reason", reason)
                   .join(rejected.where(earlier).select("event_id"), "event_id", "left_anti"), quarantine, number)
    clean = raw.where(~(no_user | no_time)).withColumn("event_date", F.col("event_timestamp").cast("date"))
    days = [row[0] for row in clean.select("event_date").distinct().collect()]
    known = stored.where(earlier & F.col("event_date").isin(days)).select("event_id", "event_date")
    new = clean.dropDuplicates(["event_id"]).join(known, ["event_id", "event_date"], "left_anti")
    # Contiguous ranges of (day, id) per task: each day is written by one or a few
    # tasks, and a busy day is still split by event id.
    write_delivery(new.repartitionByRange("event_date", "event_id"), table, number, by=["event_date"])
    return read_deliveries(spark, table, EVENTS).select(*EVENTS.names)


def ingest_transactions(spark: SparkSession, source: Source, table: str, quarantine: str,
                        delivery: int | None = None) -> DataFrame:
    """Add a delivery of dated transactions to ``table`` and return the current rows: of
    each ``id``, the row delivered last. Undated rows go to ``quarantine`` with the reason.

    ``current_transactions`` and ``rejected_transactions`` read the tables later."""
    raw = read_table(spark, source, "transactions").select(*declared_schema("transactions").names)
    if delivery is None:
        delivery = next_number(read_deliveries(spark, table, TRANSACTIONS).select(DELIVERY).union(
            read_deliveries(spark, quarantine, REJECTED_TRANSACTIONS).select(DELIVERY)))
    undated = F.col("date").isNull()
    write_delivery(raw.where(undated).withColumn("reason", F.lit("null date")), quarantine, delivery)
    dated = (raw.where(~undated).withColumn("date", F.col("date").cast("timestamp_ntz"))
             .withColumn("tx_date", F.col("date").cast("date")))
    write_delivery(dated.select(*TRANSACTION_COLUMNS), table, delivery)
    return current_transactions(spark, table)


def current_transactions(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(read_deliveries(spark, table, TRANSACTIONS), "id")


def rejected_transactions(spark: SparkSession, quarantine: str) -> DataFrame:
    return latest_rows(read_deliveries(spark, quarantine, REJECTED_TRANSACTIONS), "id")
