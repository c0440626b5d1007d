"""Result files: one named CSV file with a header, RFC 4180 quoting, literal
'None' and 'N/A' kept as strings, empty strings written apart from NULL."""

import csv
import os
import tempfile

SCHEMA = "segment string, users bigint, action string"


def test_read_query_runs_sql_over_the_source(spark):
    from churnlens.sources.tables import list_tables, read_query
    from tests.conftest import scale_dir
    folder = scale_dir("sf0.001")
    assert "app_events" in list_tables(spark, folder)
    n = read_query(spark, folder, "SELECT count(*) AS n FROM users").first().n
    assert n == spark.read.parquet(f"{folder}/users.parquet").count()
