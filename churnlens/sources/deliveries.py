"""Tables that grow by numbered deliveries.

Each delivery is a partition of its own. Writing it again replaces only that partition,
so a repeated or restarted delivery changes nothing, and no delivery rewrites what
others have stored. Readers reduce the deliveries to current rows with an aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIVERY = "delivery"


def replace_partitions(rows: DataFrame, table: str, by: Sequence[str]) -> None:
    """Write ``rows``, replacing the partitions that they fall into and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)


def write_delivery(rows: DataFrame, table: str, number: int, by: Sequence[str] = ()) -> None:
    """Store ``rows`` as delivery ``number``, within the partitions of ``by`` if given."""
    replace_partitions(rows.withColumn(DELIVERY, F.lit(number).cast("bigint")), table, [*by, DELIVERY])


def read_deliveries(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All stored rows with their ``delivery``; none if nothing was delivered yet."""
    full = T.StructType([*schema.fields, T.StructField(DELIVERY, T.LongType())])
    spark.createDataFrame([], full).write.mode("ignore").partitionBy(DELIVERY).parquet(table)
    return spark.read.schema(full).parquet(table).select(*full.names)


def next_number(stored: DataFrame) -> int:
    """The number after the last delivery. Loads that run at once need numbers of their own."""
    return stored.agg(F.coalesce(F.max(DELIVERY) + 1, F.lit(0))).first()[0]


def latest_rows(stored: DataFrame, key: str) -> DataFrame:
    """The row of the last delivery for each ``key``; of several rows in it, the largest."""
    rest = [c for c in stored.columns if c not in (key, DELIVERY)]
    return (stored.groupBy(key).agg(F.max(F.struct(DELIVERY, *rest)).alias("_last"))
            .select(key, *(F.col(f"_last.{c}").alias(c) for c in rest)))
