"""Command line: run a job over a folder of landed tables.

    python -m haulkpi <job> <tables-folder> [--as-of YYYY-MM-DD] [--sync-end ISO]
                      [--pulled-at ISO] [--triggered-at ISO] [--entities a,b] [--start ISO]
                      [--window-days N] [--late-sla MINUTES] [--max-yard-minutes X] [--max-load-variance X]
                      [--max-delivery-minutes X] [--max-overdue X] [--warehouse FOLDER] [--output FOLDER]

``<job>`` is any job in ``haulkpi.plans.jobs`` (for example ``daily_refresh``,
``build_models``, ``plant_ops_daily``). Runs that name the same ``--warehouse`` go
on from each other: checkpoints, landed rows, marts and the alert log stay. The result is written as Parquet to
``--output`` when given, otherwise its first rows are printed. ``schema_check``
exits with status 1 when any candidate snapshot has a breaking removal.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from haulkpi.plans import jobs
from haulkpi.session import build_session
from haulkpi.settings import AlertThresholds, RunSettings


def _when(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


JOBS = {name.removesuffix("_job"): job for name, job in vars(jobs).items()
        if inspect.isfunction(job) and job.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:3] == ["spark", "folder", "settings"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="haulkpi")
    parser.add_argument("job", choices=sorted(JOBS), metavar="job")
    parser.add_argument("tables")
    parser.add_argument("--as-of")
    parser.add_argument("--sync-end")
    parser.add_argument("--pulled-at")
    parser.add_argument("--triggered-at")
    parser.add_argument("--start")
    parser.add_argument("--entities")
    parser.add_argument("--warehouse")
    parser.add_argument("--output")
    defaults, limits = RunSettings(), AlertThresholds()
    parser.add_argument("--window-days", type=int, default=defaults.window_days)
    parser.add_argument("--late-sla", type=int, default=defaults.late_sla_minutes)
    parser.add_argument("--max-yard-minutes", type=float, default=limits.yard_time_minutes)
    parser.add_argument("--max-load-variance", type=float, default=limits.load_variance_percent)
    parser.add_argument("--max-delivery-minutes", type=float, default=limits.late_delivery_minutes)
    parser.add_argument("--max-overdue", type=float, default=limits.ar_overdue_amount)
    args = parser.parse_args(argv)
    settings = RunSettings(
        as_of_date=dt.date.fromisoformat(args.as_of) if args.as_of else None,
        sync_end=_when(args.sync_end), pulled_at=_when(args.pulled_at),
        triggered_at=_when(args.triggered_at), report_clock=_when(args.triggered_at),
        sync_start=_when(args.start), warehouse=args.warehouse, window_days=args.window_days,
        late_sla_minutes=args.late_sla,
        thresholds=AlertThresholds(args.max_yard_minutes, args.max_load_variance, args.max_delivery_minutes,
                                   args.max_overdue),
        entities=tuple(args.entities.split(",")) if args.entities else None)
    spark = build_session("haulkpi-" + args.job)
    options = {"strict": True} if args.job == "sync_from_api" else {}  # an incomplete sync ends with a failure status
    result = JOBS[args.job](spark, args.tables, settings, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    if args.job == "schema_check" and result.where("NOT passed").limit(1).count() > 0:
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
