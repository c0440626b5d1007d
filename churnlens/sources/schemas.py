"""Declared schemas of the source tables.

Each table lists its required columns with the Spark SQL type the jobs rely on;
``ACCEPTED_TYPES`` widens a column to several types where upstream systems
differ, and ``OPTIONAL_COLUMNS`` names columns that may be absent.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_TABLES = (
    "app_events",
    "transactions",
    "users",
    "products",
    "acquisition",
    "pltv_predictions",
    "user_segments",
    "channel_romi",
)

_TS = T.TimestampNTZType()

REQUIRED_COLUMNS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "app_events": (
        ("event_id", T.LongType()),
        ("user_id", T.LongType()),
        ("event_timestamp", _TS),
        ("event_type", T.StringType()),
        ("status", T.StringType()),
        ("platform", T.StringType()),
        ("details", T.StringType()),
        ("ingested_at", _TS),
    ),
    "transactions": (
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("date", _TS),
        ("amount", T.DecimalType(18, 2)),
        ("category", T.StringType()),
        ("status", T.StringType()),
        ("terminal_type", T.StringType()),
    ),
    "users": (
        ("user_id", T.LongType()),
        ("age", T.IntegerType()),
        ("gender", T.StringType()),
        ("city", T.StringType()),
        ("registration_date", T.DateType()),
    ),
    "products": (
        ("user_id", T.LongType()),
        ("product_type", T.StringType()),
        ("purchase_date", T.DateType()),
    ),
    "acquisition": (
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("channel", T.StringType()),
    ),
    "pltv_predictions": (
        ("user_id", T.LongType()),
        ("channel", T.StringType()),
        ("pltv_predicted", T.DoubleType()),
    ),
    "user_segments": (
        ("user_id", T.LongType()),
        ("segment", T.StringType()),
    ),
    "channel_romi": (
        ("channel", T.StringType()),
        ("users", T.LongType()),
        ("avg_pltv", T.DoubleType()),
        ("cac_kzt", T.DoubleType()),
        ("net_value_per_user", T.DoubleType()),
    ),
}

OPTIONAL_COLUMNS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "channel_romi": (("romi_pct", T.DoubleType()),),
}

# Extra types accepted for a column, beyond its declared type.
ACCEPTED_TYPES: dict[tuple[str, str], tuple[T.DataType, ...]] = {
    ("transactions", "date"): (T.DateType(), T.TimestampType()),
}


def declared_schema(name: str, include_optional: bool = False) -> T.StructType:
    """The declared ``StructType`` of a source table, all columns nullable."""
    cols = list(REQUIRED_COLUMNS[name])
    if include_optional:
        cols += list(OPTIONAL_COLUMNS.get(name, ()))
    return T.StructType([T.StructField(c, t, True) for c, t in cols])


def accepts(name: str, column: str, found: T.DataType, expected: T.DataType) -> bool:
    return found == expected or found in ACCEPTED_TYPES.get((name, column), ())
