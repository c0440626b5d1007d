"""Spark session helpers: a local session for tools and tests, and the shared
work folder (the cluster's checkpoint directory) for lineage cuts, models and
streaming checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "churnlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder that every executor can reach; it is used as-is.
    When the setting is absent (a local run), a fresh folder is made and set.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        root = conf
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        else:
            if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="churnlens-")
            spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/churnlens/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "stage"):
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared
    folder and reading it back.

    The write is one job (``checkpoint`` would compute the frame twice unless
    cached); later readers get column pruning and filter pushdown; a lost
    executor does not force recomputing everything before it."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor
    (needed by the Arrow-batch tasks), once per application.

    The package is zipped on the driver and handed to ``addPyFile``, which
    serves it to executors; nothing needs to be installed on them."""
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="churnlens-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(app)
