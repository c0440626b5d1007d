import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from churnlens.sources.schemas import SOURCE_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="churnlens-test-ck-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .getOrCreate())
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", ck)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer, np.bool_)):
        return int(v)
    if hasattr(v, "as_tuple"):
        return float(v)
    if isinstance(v, (pd.Timestamp,)) or hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = [pdf[c].astype(object).tolist() for c in pdf.columns]
    return [tuple(_norm_value(v) for v in row) for row in zip(*cols)] if cols else []


def _sort_key(row):
    return [(v is None, str(type(v)), v if v is not None else 0) for v in row]


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within ``tol``), else a message."""
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)}"
    for x, y in zip(sorted(a, key=_sort_key), sorted(b, key=_sort_key)):
        for u, v in zip(x, y):
            if isinstance(u, (float, int)) and isinstance(v, (float, int)) and not (
                    isinstance(u, bool) or isinstance(v, bool)):
                if not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None


def assert_matches_sql(sdf, con, sql: str, ordered: bool = False):
    a = sdf.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns)
    ra, rb = rows_of(a), rows_of(b)
    if ordered:
        assert len(ra) == len(rb)
    msg = same_rows(ra, rb)
    assert msg is None, msg
