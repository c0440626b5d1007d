"""churnlens: churn and retention analytics as Spark DataFrame operators.

The package turns raw activity logs (app events, transactions), a user directory,
product activations, acquisition touches and upstream value tables into churn
labels, per-user behavioural features, a boosted-tree churn model with Shapley
explanations, retention segments and the report tables built on them.

Layout:

* ``sources``   -- declared schemas, table readers, ingestion and result writers
* ``functions`` -- column expressions and distributed exact-rank helpers
* ``operators`` -- DataFrame-to-DataFrame operators, chainable with ``transform``
* ``plans``     -- jobs that read a source and compose operators into a result
* ``streaming`` -- Structured Streaming versions of the activity jobs
"""

__version__ = "0.1.0"
