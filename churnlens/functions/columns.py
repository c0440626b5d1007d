"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: Column) -> Column:
    """``num / den`` as a double; NULL instead of an error on a zero denominator."""
    return F.try_divide(col(num).cast("double"), den.cast("double"))


def round_half_even(c: str | Column, digits: int = 3) -> Column:
    """Round to ``digits`` decimals, halves to even, as NumPy rounds."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def in_window(day: str | Column, end: dt.date, days: int) -> Column:
    """True when ``day`` lies in the ``days``-day window ending on ``end``,
    i.e. in ``[end - days + 1, end]``. NULL days fall in no window."""
    start = end - dt.timedelta(days=days - 1)
    d = col(day)
    return d.isNotNull() & (d >= F.lit(start)) & (d <= F.lit(end))


def day_start(d: dt.date) -> Column:
    """Midnight of ``d`` as a ``timestamp_ntz`` literal, so that a range filter
    on a timestamp column reaches the Parquet scan unchanged."""
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def on_days(c: str | Column, first: dt.date, last: dt.date) -> Column:
    """A timestamp (or date) column falls on a day in ``[first, last]``."""
    x = col(c)
    return (x >= day_start(first)) & (x < day_start(last + dt.timedelta(days=1)))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 for no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))


def category_index(c: str | Column, labels: list[str]) -> Column:
    """Position of a value among ``labels`` as a double; their number for a missing
    or unknown value, as a string indexer that keeps invalid values assigns it."""
    known = F.array(*(F.lit(x) for x in labels)).cast("array<string>")
    place = F.nullif(F.array_position(known, col(c)), F.lit(0).cast("bigint")) - 1
    return F.coalesce(place, F.lit(len(labels))).cast("double")


def seeded_key(seed: int, c: str | Column) -> Column:
    """A 64-bit pseudo-random key that depends only on ``seed`` and the value,
    so that samples and splits do not change with row order or partitioning."""
    return F.xxhash64(F.lit(int(seed)), col(c))
