"""Run one audit job from the command line and store its result as Parquet.

    python -m access_audit JOB TABLES_DIR OUTPUT_DIR [--master local[8]]

JOB is any job of ``access_audit.plans.jobs`` or ``access_audit.streaming.jobs``
(for example ``classify_attempts`` or ``latest_sessions_stream``); TABLES_DIR
holds the input tables; the result is written to OUTPUT_DIR/JOB. Tables the
job keeps along the way go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from access_audit.plans import jobs
from access_audit.runtime import build_session
from access_audit.streaming import jobs as stream_jobs


def _job(name: str):
    """The job called ``name``: a public function taking (spark, tables_dir, ...)."""
    for module in (jobs, stream_jobs):
        fn = getattr(module, name, None)
        if not callable(fn) or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m access_audit", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    job = _job(args.job)
    if job is None:
        parser.error(f"unknown job: {args.job}")
    spark = build_session(args.master, app_name=f"access-audit-{args.job}")
    result = job(spark, args.tables_dir)
    result.write.mode("overwrite").parquet(f"{args.output_dir.rstrip('/')}/{args.job}")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
