"""Command line: judge a pair of files, summarise them, or run the daily flow.

    python -m claimflow validate POLICIES.csv CLAIMS.csv
    python -m claimflow summarize POLICIES.csv CLAIMS.csv OUTPUT_DIR
    python -m claimflow daily LANDING_DIR WAREHOUSE_DIR [YYYY-MM-DD]
    python -m claimflow backfill LANDING_DIR WAREHOUSE_DIR
    python -m claimflow files CSV_DIR WAREHOUSE_DIR [YYYY-MM-DD]

``validate`` prints the error rate, the error count and the verdict, and exits with 1 for
a rejected batch, so a scheduler can branch on it.
"""

from __future__ import annotations

import argparse
import sys

from claimflow import contracts as C


def _print(rows) -> None:
    """Print a report whole: it has a few rows per batch date."""
    rows.show(max(rows.count(), 1), truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimflow")
    sub = parser.add_subparsers(dest="command", required=True)
    v = sub.add_parser("validate", help="judge one pair of policy and claim CSV files")
    v.add_argument("policies")
    v.add_argument("claims")
    s = sub.add_parser("summarize", help="product summary of one pair of CSV files, as Parquet")
    s.add_argument("policies")
    s.add_argument("claims")
    s.add_argument("output")
    d = sub.add_parser("daily", help="run one batch date end to end")
    d.add_argument("landing")
    d.add_argument("warehouse")
    d.add_argument("date", nargs="?")
    b = sub.add_parser("backfill", help="run every landed batch date")
    b.add_argument("landing")
    b.add_argument("warehouse")
    f = sub.add_parser("files", help="run one or every batch date straight from a folder of CSV files")
    f.add_argument("landing")
    f.add_argument("warehouse")
    f.add_argument("date", nargs="?")
    args = parser.parse_args(argv)

    from claimflow.session import build_session
    spark = build_session()
    if args.command == "validate":
        from claimflow.plans.validation import validate_files
        row = validate_files(spark, args.policies, args.claims).first()
        if row.motivo not in (None, "rate"):
            print(f"Result: {row.estado_final} ({row.motivo})")
        else:
            print(f"Error rate: {row.tasa_texto}")
            print(f"Errors: {row.errores}")
            print(f"Result: {row.estado_final}")
        return 0 if row.estado_final == C.VALID else 1
    if args.command == "summarize":
        from claimflow.plans.summary import run_summary_files
        _print(run_summary_files(spark, args.policies, args.claims, args.output))
        return 0
    from claimflow.plans import flow
    if args.command == "daily":
        rows = flow.daily_flow(spark, args.landing, args.date, warehouse=args.warehouse)
    elif args.command == "files":
        rows = flow.csv_folder_backfill(spark, args.landing, args.warehouse, batch_date=args.date)
    else:
        rows = flow.backfill_flow(spark, args.landing, warehouse=args.warehouse)
    _print(rows.orderBy("fecha_proceso", "nombre_archivo"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
