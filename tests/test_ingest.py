"""Ingestion: declared schemas are enforced, unusable rows are quarantined
with a reason, and reruns leave the tables unchanged."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.sources import ingest
from churnlens.sources.schemas import declared_schema
from churnlens.sources.tables import SchemaError, read_table
from tests.conftest import rows_of, same_rows, scale_dir


def test_app_events_quarantine_dedup_and_rerun(spark):
    src = scale_dir("odd")
    out = tempfile.mkdtemp(prefix="ingest-ev-")
    first = ingest.ingest_app_events(spark, src, f"{out}/t", f"{out}/q")
    raw = spark.read.parquet(f"{src}/app_events.parquet")
    assert first.count() == first.select("event_id").distinct().count()
    q = spark.read.parquet(f"{out}/q")
    assert q.where(F.col("reason") == "").count() == 0
    covered = first.select("event_id").union(q.select("event_id")).distinct().count()
    assert covered == raw.select("event_id").distinct().count()
    before = rows_of(first.toPandas())
    again = ingest.ingest_app_events(spark, src, f"{out}/t", f"{out}/q")
    assert same_rows(before, rows_of(again.toPandas())) is None


def test_transactions_upsert_replaces_by_id(spark):
    out = tempfile.mkdtemp(prefix="ingest-tx-")
    schema = ("id bigint, user_id bigint, date timestamp_ntz, amount decimal(18,2), category string, "
              "status string, terminal_type string")
    t0 = dt.datetime(2026, 5, 1, 10, 0)
    d1 = tempfile.mkdtemp(prefix="load1-")
    spark.createDataFrame([(1, 10, t0, Decimal("-5.00"), "p2p", "pending", "POS"),
                           (2, 10, None, Decimal("1.00"), "", None, None)], schema) \
        .write.parquet(f"{d1}/transactions.parquet")
    d2 = tempfile.mkdtemp(prefix="load2-")
    spark.createDataFrame([(1, 10, t0, Decimal("-5.00"), "p2p", "success", "POS"),
                           (3, 11, t0, None, "", None, "QR")], schema) \
        .write.parquet(f"{d2}/transactions.parquet")
    ingest.ingest_transactions(spark, d1, f"{out}/t", f"{out}/q")
    after2 = ingest.ingest_transactions(spark, d2, f"{out}/t", f"{out}/q")
    got = {r.id: r for r in after2.collect()}
    assert set(got) == {1, 3} and got[1].status == "success"
    assert got[3].amount is None and got[3].category == "" and got[3].tx_date == dt.date(2026, 5, 1)
    again = ingest.ingest_transactions(spark, d2, f"{out}/t", f"{out}/q")
    assert same_rows(rows_of(after2.toPandas()), rows_of(again.toPandas())) is None
    earlier = ingest.ingest_transactions(spark, d1, f"{out}/t", f"{out}/q", delivery=0)
    assert same_rows(rows_of(earlier.toPandas()), rows_of(again.toPandas())) is None


def test_new_events_join_the_days_that_are_stored(spark):
    out, day = tempfile.mkdtemp(prefix="ingest-days-"), dt.datetime(2026, 5, 1, 10)
    schema = declared_schema("app_events")
    for ids in ((1, 2), (2, 3), (4,), (4,)):
        load = tempfile.mkdtemp(prefix="load-")
        spark.createDataFrame([(i, None if i == 4 else 7, day + dt.timedelta(i // 3), "tap", "ok", None, None, day)
                               for i in ids], schema).write.parquet(f"{load}/app_events.parquet")
        found = ingest.ingest_app_events(spark, load, f"{out}/t", f"{out}/q")
    assert sorted((r.event_id, r.event_date.day) for r in found.collect()) == [(1, 1), (2, 1), (3, 2)]
    assert [r.reason for r in spark.read.parquet(f"{out}/q").collect()] == ["null user_id"]


def test_rejected_transactions_of_earlier_deliveries_stay(spark):
    out = tempfile.mkdtemp(prefix="ingest-rejected-")
    schema = ("id bigint, user_id bigint, date timestamp_ntz, amount decimal(18,2), category string, "
              "status string, terminal_type string")
    for number in (7, 8, 8):
        load = tempfile.mkdtemp(prefix="load-")
        spark.createDataFrame([(number, 1, None, None, None, None, None)], schema).write.parquet(
            f"{load}/transactions.parquet")
        ingest.ingest_transactions(spark, load, f"{out}/t", f"{out}/q")
    assert sorted(r.id for r in ingest.rejected_transactions(spark, f"{out}/q").collect()) == [7, 8]


def test_schema_is_enforced(spark):
    d = tempfile.mkdtemp(prefix="badschema-")
    spark.createDataFrame([(1, "x")], "user_id bigint, segment_name string") \
        .write.parquet(f"{d}/user_segments.parquet")
    with pytest.raises(SchemaError, match="segment"):
        read_table(spark, d, "user_segments")
    spark.createDataFrame([("1", 2)], "user_id string, age int") \
        .write.parquet(f"{d}/users.parquet")
    with pytest.raises(SchemaError, match="type_mismatch"):
        read_table(spark, d, "users")
