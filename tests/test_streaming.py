"""Streaming jobs: whatever the batching, and across a stop and restart, the
final tables equal the batch results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.operators import labels
from churnlens.sources import deliveries
from churnlens.streaming import activity
from tests.conftest import same_rows, rows_of, scale_dir


def landing(spark, source, name, parts, seed):
    """Copy a table into a folder of several files, rows shuffled between files."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    df = spark.read.parquet(f"{source}/{name}.parquet")
    (df.withColumn("_part", (F.rand(seed) * parts).cast("int")).repartition(parts, "_part")
     .drop("_part").write.mode("overwrite").parquet(f"{folder}/{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def source():
    return scale_dir("sf0.001")


def test_last_activity_stream_with_restart(spark, source):
    events = landing(spark, source, "app_events", 5, 1)
    tx = landing(spark, source, "transactions", 3, 2)
    work = tempfile.mkdtemp(prefix="stream-last-")
    table, ck = f"{work}/table", f"{work}/ck"
    ev_path = activity.stream_path(events, "app_events")
    tx_path = activity.stream_path(tx, "transactions")
    # First run: process only part of the files, then stop.
    q = activity.start_last_activity(spark, ev_path, tx_path, table, ck, max_files_per_trigger=1,
                                     available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    # Restart from the checkpoint and finish.
    q = activity.start_last_activity(spark, ev_path, tx_path, table, ck, max_files_per_trigger=2)
    q.awaitTermination()
    got = activity.last_activity_table(spark, table)
    ev = spark.read.parquet(f"{source}/app_events.parquet")
    tr = spark.read.parquet(f"{source}/transactions.parquet")
    want = labels.last_activity(ev, tr)
    msg = same_rows(rows_of(got.toPandas()), rows_of(want.select(*got.columns).toPandas()))
    assert msg is None, msg


def test_daily_event_counts_count_each_event_once(spark, source):
    events = landing(spark, source, "app_events", 4, 3)
    work = tempfile.mkdtemp(prefix="stream-daily-")
    path = activity.stream_path(events, "app_events")
    # Stop after the first micro-batch, then resume from the checkpoint.
    q = activity.start_daily_event_counts(spark, path, f"{work}/table", f"{work}/ck",
                                          max_files_per_trigger=1, available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    q = activity.start_daily_event_counts(spark, path, f"{work}/table", f"{work}/ck",
                                          max_files_per_trigger=1)
    q.awaitTermination()
    got = activity.daily_event_counts_table(spark, f"{work}/table")
    ev = spark.read.parquet(f"{source}/app_events.parquet").where("event_timestamp is not null")
    want = ev.groupBy(F.col("event_timestamp").cast("date").alias("event_date"), "event_type") \
        .agg(F.count_distinct("event_id").alias("events"))
    msg = same_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))
    assert msg is None, msg


def test_a_replayed_batch_replaces_what_it_wrote(spark):
    table, day = f"{tempfile.mkdtemp(prefix='replay-')}/t", dt.date(2026, 1, 1)
    rows = lambda *ids: spark.createDataFrame([(i, None if i % 2 else "tap", day) for i in ids],
                                              "event_id bigint, event_type string, event_date date")
    for number, batch in ((0, rows(1, 2, 3)), (1, rows(3, 4, 4)), (1, rows(3, 4, 4)), (2, rows())):
        activity.store_event_batch(batch, number, table)
    found = activity.daily_event_counts_table(spark, table).collect()
    assert sorted((r.event_type or "", r.events) for r in found) == [("", 2), ("tap", 2)]


def test_a_batch_that_broke_off_loses_nothing(spark, monkeypatch):
    """The counts are written after the ids; a crash in between is mended by the replay."""
    table = f"{tempfile.mkdtemp(prefix='crash-')}/t"
    rows = lambda *ids: spark.createDataFrame([(i, "tap", dt.date(2026, 1, 1 + i % 2)) for i in ids],
                                              "event_id bigint, event_type string, event_date date")
    activity.store_event_batch(rows(1, 2), 0, table)
    with monkeypatch.context() as broken:
        def crash(*_):
            raise OSError("stopped")
        broken.setattr(activity, "replace_partitions", crash)
        with pytest.raises(OSError):
            activity.store_event_batch(rows(3), 1, table)
    counts = lambda: sorted(r.events for r in activity.daily_event_counts_table(spark, table).collect())
    assert counts() == [1, 1]
    activity.store_event_batch(rows(3), 1, table)
    assert counts() == [1, 2]


def test_tables_without_deliveries_are_empty(spark):
    root = tempfile.mkdtemp(prefix="none-")
    assert activity.last_activity_table(spark, f"{root}/a").count() == 0
    assert activity.daily_event_counts_table(spark, f"{root}/b").count() == 0
    assert deliveries.next_number(deliveries.read_deliveries(spark, f"{root}/a", activity.DAYS)) == 0
