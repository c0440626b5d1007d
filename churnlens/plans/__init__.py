"""Jobs: read a source, compose operators, return the result DataFrame.

Every job takes ``(spark, source)`` plus keyword parameters whose defaults are
the churn job's defaults. ``source`` is a folder of Parquet tables, a
``JdbcSource`` or a ``CatalogSource``. The ``*_SQL`` constants beside some jobs
state the same result in plain SQL over the source tables; the tests compare
each job with its statement.
"""
