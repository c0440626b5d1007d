"""Reading source tables.

A *source* is where the raw tables live:

* a path string: one Parquet file or folder per table, ``<path>/<name>.parquet``;
* ``JdbcSource``: a database reached through Spark's JDBC reader, read in
  parallel slices of a numeric column;
* ``CatalogSource``: tables registered in the session catalog.

``read_table`` checks the declared schema before handing the table on, so a
missing or mistyped column stops a run at the first read instead of deep
inside a job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.schemas import (
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_TABLES,
    accepts,
)


class SchemaError(ValueError):
    """A source table lacks a required column or has it with the wrong type."""


@dataclass(frozen=True)
class JdbcSource:
    """A database read through JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)``
    so that large tables are read by many tasks, not one connection.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema_prefix: str = ""
    partitioning: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class CatalogSource:
    """Tables of a catalog database, ``<database>.<name>``."""

    database: str = "default"


Source = str | JdbcSource | CatalogSource


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def list_tables(spark: SparkSession, source: Source) -> list[str]:
    """Names of the tables a source holds, sorted."""
    if isinstance(source, CatalogSource):
        return sorted(t.name for t in spark.catalog.listTables(source.database))
    if isinstance(source, JdbcSource):
        q = ("SELECT table_name FROM information_schema.tables "
             "WHERE table_schema NOT IN ('information_schema', 'pg_catalog')")
        return sorted(r[0] for r in read_query(spark, source, q).collect())
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    return sorted(n[: -len(".parquet")] for n in names if n.endswith(".parquet"))


def jdbc_options(source: JdbcSource) -> dict[str, str]:
    """Reader options of a database source. A ``timestamp`` without time zone is read
    as such, which is how the tables are declared."""
    return {"preferTimestampNTZ": "true", **dict(source.properties)}


def read_raw(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """The table as stored, without any schema check."""
    if isinstance(source, JdbcSource):
        table = f"{source.schema_prefix}{name}"
        part = source.partitioning.get(name)
        if part:
            column, lower, upper, n = part
            return spark.read.jdbc(source.url, table, column=column, lowerBound=lower,
                                   upperBound=upper, numPartitions=n,
                                   properties=jdbc_options(source))
        return spark.read.jdbc(source.url, table, properties=jdbc_options(source))
    if isinstance(source, CatalogSource):
        return spark.table(f"{source.database}.{name}")
    return spark.read.parquet(table_path(source, name))


def read_query(spark: SparkSession, source: Source, sql: str) -> DataFrame:
    """Result of a SQL query run by the source itself.

    For JDBC the database evaluates the query (aggregates run at the source);
    otherwise the query runs in Spark over temporary views of the tables.
    """
    if isinstance(source, JdbcSource):
        return (spark.read.format("jdbc").option("url", source.url)
                .option("query", sql).options(**jdbc_options(source)).load())
    present = set(list_tables(spark, source))
    for name in SOURCE_TABLES:
        if name in present:
            read_raw(spark, source, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def schema_problems(name: str, df: DataFrame) -> list[tuple[str, str, str | None, str]]:
    """``(column, expected_type, found_type, status)`` for each declared column."""
    found = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for column, expected in REQUIRED_COLUMNS[name]:
        got = found.get(column)
        if got is None:
            status = "missing"
        elif accepts(name, column, got, expected):
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((column, expected.simpleString(),
                     None if got is None else got.simpleString(), status))
    for column, expected in OPTIONAL_COLUMNS.get(name, ()):
        got = found.get(column)
        if got is None:
            status = "optional_missing"
        elif accepts(name, column, got, expected):
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((column, expected.simpleString(),
                     None if got is None else got.simpleString(), status))
    return rows


def require_schema(name: str, df: DataFrame) -> None:
    bad = [r for r in schema_problems(name, df) if r[3] in ("missing", "type_mismatch")]
    if bad:
        detail = ", ".join(f"{c} ({s}: expected {e}, found {f})" for c, e, f, s in bad)
        raise SchemaError(f"table {name}: {detail}")


def read_table(spark: SparkSession, source: Source, name: str,
               check: bool = True) -> DataFrame:
    """A source table, checked against its declared schema.

    Only the declared columns are kept (extra columns are ignored), in declared
    order; optional columns are kept when present.
    """
    df = read_raw(spark, source, name)
    if not check:
        return df
    require_schema(name, df)
    present = set(df.columns)
    cols = [c for c, _ in REQUIRED_COLUMNS[name]]
    cols += [c for c, _ in OPTIONAL_COLUMNS.get(name, ()) if c in present]
    return df.select(*cols)


def nan_to_null(col):
    """NaN becomes NULL, so that comparisons and means skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))
