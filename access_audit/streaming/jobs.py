"""Streaming audit jobs over a folder of input tables, run until the input is drained.

Each job starts its stream with the available-now trigger over the arriving
attempt (or change) files, waits until everything present has been processed,
and returns the table the stream maintains. Run again with the same
``out_dir`` and the stream resumes from its checkpoint, processing only new
files. For a continuously running deployment call the functions in
:mod:`access_audit.streaming.streams` with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from access_audit import schemas
from access_audit.plans import active_users, nightly
from access_audit.plans.bucketed import read_merged
from access_audit.plans.ingest import read_clean_attempts
from access_audit.plans.profile_tables import read_profile_table
from access_audit.runtime import new_work_path
from access_audit.sources.tables import AuditTables, stream_path
from access_audit.streaming import streams


def _layout(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else new_work_path(spark, name)


def _attempt_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.read_stream(spark, stream_path(tables_dir, "attempts"), "attempts")


def ingest_attempts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    base = _layout(spark, out_dir, "ingest_attempts_stream")
    queries = streams.ingest_attempts_stream(
        _attempt_stream(spark, tables_dir), f"{base}/clean", f"{base}/quarantine", f"{base}/_checkpoints"
    )
    streams.run_to_completion(queries)
    return read_clean_attempts(spark, f"{base}/clean")


def classify_attempts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "classify_attempts_stream")
    q = streams.classify_attempts_stream(
        _attempt_stream(spark, tables_dir), t.profiles, t.role_routes, f"{base}/decisions", f"{base}/_checkpoint"
    )
    streams.run_to_completion([q])
    return spark.read.schema(schemas.DECISIONS).parquet(f"{base}/decisions")


def latest_sessions_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "latest_sessions_stream")
    q = streams.latest_sessions_stream(
        _attempt_stream(spark, tables_dir), t.profiles, t.role_routes, f"{base}/sessions", f"{base}/_checkpoint"
    )
    streams.run_to_completion([q])
    return read_merged(spark, f"{base}/sessions", schemas.SESSIONS)


def failure_windows_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    base = _layout(spark, out_dir, "failure_windows_stream")
    q = streams.failure_windows_stream(_attempt_stream(spark, tables_dir), f"{base}/windows", f"{base}/_checkpoint")
    streams.run_to_completion([q])
    return read_merged(spark, f"{base}/windows", schemas.FAILURE_WINDOWS)


def brute_force_alerts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "brute_force_alerts_stream")
    q = streams.brute_force_alerts_stream(
        _attempt_stream(spark, tables_dir),
        t.profiles,
        t.role_routes,
        f"{base}/work",
        f"{base}/alerts",
        f"{base}/_checkpoint",
    )
    streams.run_to_completion([q])
    return read_merged(spark, f"{base}/alerts", schemas.ALERTS)


def outcome_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "outcome_counts_stream")
    q = streams.outcome_counts_stream(
        _attempt_stream(spark, tables_dir), t.profiles, t.role_routes, f"{base}/totals", f"{base}/_checkpoint"
    )
    streams.run_to_completion([q])
    return read_merged(spark, f"{base}/totals", schemas.OUTCOME_TOTALS)


def daily_active_users_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "daily_active_users_stream")
    q = streams.daily_active_users_stream(
        _attempt_stream(spark, tables_dir), t.profiles, t.role_routes, f"{base}/per_day", f"{base}/_checkpoint"
    )
    streams.run_to_completion([q])
    return read_merged(spark, f"{base}/per_day", schemas.ACTIVE_USERS)


def apply_profile_changes_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "apply_profile_changes_stream")
    changes = streams.read_stream(spark, stream_path(tables_dir, "profile_changes"), "profile_changes")
    q = streams.apply_profile_changes_stream(t.profiles, changes, f"{base}/profiles", f"{base}/_checkpoint")
    streams.run_to_completion([q])
    return read_profile_table(spark, f"{base}/profiles")


def nightly_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored decisions and profiles up to date with the files that arrived since the last run.

    Run it every night with the same ``out_dir``. Profile changes come first: they correct the stored
    decisions they affect, and the new attempts are then judged with them.
    """
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "nightly_audit")
    for name, add in (("profile_changes", nightly.add_changes), ("attempts", nightly.add_attempts)):
        arrived = streams.read_stream(spark, stream_path(tables_dir, name), name)
        streams.run_to_completion(
            [streams.add_in_batches(arrived, lambda batch, add=add: add(batch, t.profiles, t.role_routes, base), f"{base}/_checkpoints/{name}")]
        )
    return nightly.read_decisions(spark, base)


def rolling_active_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly and monthly active users of every day, after adding newly arrived attempts to the daily summaries."""
    t = AuditTables(spark, tables_dir)
    base = _layout(spark, out_dir, "rolling_active_users")
    summaries = f"{base}/daily_users"
    q = streams.add_in_batches(
        _attempt_stream(spark, tables_dir), lambda batch: active_users.add_attempts(batch, t.profiles, t.role_routes, summaries), f"{base}/_checkpoint"
    )
    streams.run_to_completion([q])
    return active_users.rolling_active_users(spark, summaries)
