"""Command line: ``python -m churnlens <command> --source DIR --out DIR``.

Commands:

* ``churn-job``   run the whole churn job and write all result tables and the model;
* ``batch-score`` score a snapshot day with a saved model (``--model``, ``--as-of``);
* ``report``      write the retention report on the users that ``churn-job`` scored
  (``--scored``), for any ``--threshold`` and ``--percentile``;
* ``profile``     write the profiling reports (catalog, counts, missing values, schema check).
"""

from __future__ import annotations

import argparse
import datetime as dt

from churnlens.config import PERSUADABLES
from churnlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens")
    parser.add_argument("command", choices=["churn-job", "batch-score", "report", "profile"])
    parser.add_argument("--source", required=True, help="folder with <table>.parquet per source table")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--model", help="saved model folder (batch-score)")
    parser.add_argument("--as-of", help="snapshot day, YYYY-MM-DD (batch-score)")
    parser.add_argument("--scored", help="saved scored-user table (report)")
    parser.add_argument("--threshold", type=float, default=0.40, help="churn risk from which a user counts as at risk")
    parser.add_argument("--percentile", type=float, default=50.0, help="value percentile from which a user counts as valuable")
    parser.add_argument("--segment", default=PERSUADABLES, help="segment whose most valuable users are listed (report)")
    parser.add_argument("--master", help="Spark master; the submitting environment's by default")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    out = args.out.rstrip("/")
    if args.command == "churn-job":
        from churnlens.plans.churn_job import churn_scoring_run
        churn_scoring_run(spark, args.source, out=out)
    elif args.command == "batch-score":
        from churnlens.plans.churn_job import batch_scoring
        if not args.model:
            parser.error("batch-score needs --model")
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
        batch_scoring(spark, args.source, model_path=args.model, as_of=as_of, out=out)
    elif args.command == "report":
        from churnlens.plans.retention_reports import saved_run_reports, write_saved_run_reports
        from churnlens.sources.tables import read_table
        if not args.scored:
            parser.error("report needs --scored")
        write_saved_run_reports(saved_run_reports(spark, args.scored, read_table(spark, args.source, "users"),
                                                  args.threshold, args.percentile, args.segment), out)
    else:
        from churnlens.plans import exploration
        from churnlens.sources.results import write_result_csv, write_single_csv
        # Reports with one row per table or column fit one file.
        for name in ("table_catalog", "table_row_counts", "missing_value_profile",
                     "source_schema_check", "activity_date_ranges"):
            write_single_csv(getattr(exploration, name)(spark, args.source), out, f"{name}.csv")
        # Repeated keys can be as many as users: written by all tasks.
        write_result_csv(exploration.duplicate_key_audit(spark, args.source), f"{out}/duplicate_key_audit")


if __name__ == "__main__":
    main()
