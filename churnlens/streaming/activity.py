"""Streaming versions of the activity jobs.

Both read the logs as unbounded file streams with declared schemas and keep their
progress in a checkpoint folder, so a stopped query resumes where it left off without
losing or repeating input. The streams hold no state of their own: each micro-batch is
reduced and stored as one numbered delivery, and a batch that is replayed after a crash
replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens.sources.deliveries import read_deliveries, replace_partitions, write_delivery
from churnlens.sources.schemas import declared_schema


def stream_path(source_dir: str, name: str) -> str:
    """Path pattern of a table's files: ``<dir>/<name>.parquet`` whether that is
    one file or a folder of files (a pattern, since a file stream lists folders)."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_log_stream(spark: SparkSession, path: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


DAYS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("last_evt", T.DateType()),
                     T.StructField("last_tx", T.DateType())])


def last_days(activity: DataFrame) -> DataFrame:
    """Latest event and transaction day of each user."""
    return activity.groupBy("user_id").agg(F.max("last_evt").alias("last_evt"), F.max("last_tx").alias("last_tx"))


def last_activity_table(spark: SparkSession, table: str) -> DataFrame:
    """``user_id, last_evt, last_tx, last_active`` from everything stored so far."""
    return last_days(read_deliveries(spark, table, DAYS)).withColumn("last_active", F.greatest("last_evt", "last_tx"))


def start_last_activity(spark: SparkSession, events_path: str, tx_path: str, table: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the last-activity days of everything read so far from both logs in ``table``.

    A batch stores one row for each user it saw; ``last_activity_table`` reads the result."""
    events = read_log_stream(spark, events_path, "app_events", max_files_per_trigger)
    tx = read_log_stream(spark, tx_path, "transactions", max_files_per_trigger)
    none = F.lit(None).cast("date")
    both = events.select("user_id", F.col("event_timestamp").cast("date").alias("last_evt"), none.alias("last_tx")) \
        .unionByName(tx.select("user_id", none.alias("last_evt"), F.col("date").cast("date").alias("last_tx")))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_delivery(last_days(batch), table, batch_id)

    return _start(both.where("user_id is not null"), store, checkpoint, available_now)


COUNTS = "event_type string, events bigint, event_date date"


def daily_event_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """``event_date, event_type, events`` from everything stored so far."""
    spark.createDataFrame([], COUNTS).write.mode("ignore").partitionBy("event_date").parquet(f"{table}/counts")
    return spark.read.schema(COUNTS).parquet(f"{table}/counts").select("event_date", "event_type", "events")


def store_event_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store the event ids of a batch by day and count anew the days that it touches."""
    spark, ids = batch.sparkSession, f"{table}/ids"
    fresh = batch.distinct().persist()
    try:
        days = [row[0] for row in fresh.select("event_date").distinct().collect()]
        # Few files a day; a day too large for one task is split.
        write_delivery(fresh.hint("rebalance", F.col("event_date")), ids, batch_id, by=["event_date"])
    finally:
        fresh.unpersist()
    counts = (read_deliveries(spark, ids, fresh.schema).where(F.col("event_date").isin(days))
              .groupBy("event_date", "event_type").agg(F.count_distinct("event_id").alias("events")))
    replace_partitions(counts.repartition("event_date"), f"{table}/counts", ["event_date"])


def start_daily_event_counts(spark: SparkSession, events_path: str, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the distinct event counts by day and event type of everything read so far in
    ``table``, however late or often an event arrives; ``daily_event_counts_table`` reads
    them."""
    events = (read_log_stream(spark, events_path, "app_events", max_files_per_trigger)
              .where(F.col("event_timestamp").isNotNull())
              .select("event_id", "event_type", F.col("event_timestamp").cast("date").alias("event_date")))
    return _start(events, lambda batch, batch_id: store_event_batch(batch, batch_id, table), checkpoint, available_now)


def _start(rows: DataFrame, store, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
