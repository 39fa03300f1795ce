"""Command line: run a named job, or check the monthly query budget.

    python -m vitalwave.plans.cli run hrv_metrics --root /data/study --out /data/derived/hrv
    python -m vitalwave.plans.cli budget-check --root /data/study --as-of 2025-03-31T00:00:00

``budget-check`` prints the status row and exits with 1 on ALERT, so a
scheduler can page on it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitalwave.operators import usage
from vitalwave.plans import jobs
from vitalwave.plans.inputs import StudyInputs
from vitalwave.session import build_session
from vitalwave.streaming import jobs as stream_jobs


def named_jobs() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitalwave")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a named job and write its result as Parquet")
    run.add_argument("job", choices=sorted(named_jobs()))
    run.add_argument("--root", required=True, help="folder with the study's tables")
    run.add_argument("--out", required=True, help="Parquet folder to replace with the result")
    run.add_argument("--master", default=None)
    budget = sub.add_parser("budget-check", help="month-to-date select spend against a budget")
    budget.add_argument("--root", required=True)
    budget.add_argument("--as-of", required=True)
    budget.add_argument("--budget-tib", type=float, default=1.0)
    budget.add_argument("--warn", type=float, default=0.8)
    budget.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "run":
        named_jobs()[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)
        return 0
    status = usage.monthly_budget_status(
        StudyInputs(spark, args.root).table("warehouse_jobs"), args.as_of, budget_tib=args.budget_tib, warn=args.warn
    )
    row = status.first()
    print(row.asDict() if row is not None else {})
    return usage.budget_exit_code(status)


if __name__ == "__main__":
    sys.exit(main())
