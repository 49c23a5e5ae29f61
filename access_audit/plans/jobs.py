"""Ready-to-run audit jobs over a folder of input tables.

Each job takes a session and the folder holding the input tables
(``attempts.parquet``, ``profiles.parquet``, ...), reads them with their
declared schemas and returns its result as a DataFrame; nothing is collected.
Jobs that maintain stored tables write them under ``out_dir``, or, when none
is given, under a fresh folder in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.operators import (
    accounts,
    anomaly,
    approx,
    as_of,
    attempts as attempt_ops,
    changes as change_ops,
    decisions as decision_ops,
    graph,
    lookup,
    profiles as profile_ops,
    pseudonyms,
    reports,
    sampling,
    security,
    sessions as session_ops,
)
from access_audit.plans import decision_tables, ingest, profile_tables
from access_audit.runtime import checkpoint, new_work_path, tasks_for
from access_audit.sources.tables import AuditTables

# The recorded span of the audit tables: the profile snapshot is taken at its
# start, and accounts created inside it are "new".
SPAN_START = "2026-03-01T00:00:00Z"
SPAN_END = "2026-06-01T00:00:00Z"
DORMANT_SINCE = "2026-05-02T00:00:00Z"
DEFAULT_AS_OF = "2026-04-15T00:00:00Z"
DEFAULT_FIRST_DAY = dt.date(2026, 4, 1)
DEFAULT_LAST_DAY = dt.date(2026, 4, 7)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else new_work_path(spark, name)


def _decided(t: AuditTables, *keep: str) -> DataFrame:
    """Decided attempts with only the outcome and the attempt columns named."""
    return decision_ops.decide(t.attempts, t.profiles, t.role_routes, keep=keep)


def _decided_as_of(t: AuditTables, *keep: str) -> DataFrame:
    return as_of.decide_as_of(t.attempts, t.profiles, t.profile_changes, t.role_routes, keep=keep)


def _session_records(t: AuditTables) -> DataFrame:
    return session_ops.session_records(t.attempts, t.profiles, t.role_routes)


def _decisions(t: AuditTables) -> DataFrame:
    return decision_ops.classify_attempts(t.attempts, t.profiles, t.role_routes)


def _authenticated(t: AuditTables) -> DataFrame:
    return attempt_ops.authenticated_attempts(t.attempts)


# -- attempts ---------------------------------------------------------------


def normalize_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempt_ops.normalize_emails(AuditTables(spark, tables_dir).attempts)


def validate_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempt_ops.validate_attempts(AuditTables(spark, tables_dir).attempts)


def authenticated_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _authenticated(AuditTables(spark, tables_dir))


def redelivered_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempt_ops.redelivered_attempts(AuditTables(spark, tables_dir).attempts)


def ingest_attempts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return ingest.ingest_attempts(
        spark, t.path("attempts"), _out(spark, out_dir, "attempts_clean"), _out(spark, out_dir, "attempts_quarantine")
    )


# -- decisions --------------------------------------------------------------


def lookup_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return lookup.lookup_profiles(t.attempts, t.profiles)


def classify_attempts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide every attempt, store the decisions and session records, return the decisions."""
    t = AuditTables(spark, tables_dir)
    decisions_path = _out(spark, out_dir, "decisions")
    decision_tables.write_decisions(
        t.attempts, t.profiles, t.role_routes, decisions_path, _out(spark, out_dir, "session_records")
    )
    return decision_tables.read_decisions(spark, decisions_path)


def session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _session_records(AuditTables(spark, tables_dir))


def latest_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The last session written per client, stored as the per-client sessions table."""
    t = AuditTables(spark, tables_dir)
    return decision_tables.write_latest_sessions(_session_records(t), _out(spark, out_dir, "latest_sessions"))


def upsert_latest_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the session records month by month into a per-client sessions table.

    The attempts are decided once and their session records materialised;
    each UTC month of records is then one merge batch. The months together
    cover every record, and the merge law makes the result independent of how
    the records are split.
    """
    t = AuditTables(spark, tables_dir)
    table_path = _out(spark, out_dir, "sessions_by_client")
    month = F.date_trunc("month", F.col("ts"))
    records = checkpoint(_session_records(t).withColumn("_month", month))
    months = [r[0] for r in records.select("_month").distinct().orderBy("_month").collect()]
    for start in months:
        batch = records.where(F.col("_month") == F.lit(start)).drop("_month")
        decision_tables.upsert_latest_sessions(batch, table_path, materialize=False)
    if not months:
        return records.drop("_month")
    return decision_tables.read_sessions_table(spark, table_path)


def forced_signouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision_ops.forced_signouts(_decided(AuditTables(spark, tables_dir), "ts", "client_id", "profile_error"))


def missing_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return lookup.missing_profiles(t.attempts, t.profiles)


def outcome_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return decision_ops.outcome_messages(_decisions(t), t.message_templates)


def reclassify_date_range(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = DEFAULT_FIRST_DAY,
    last_day: dt.date = DEFAULT_LAST_DAY,
    decisions_path: str | None = None,
) -> DataFrame:
    """Replace the days ``first_day``..``last_day`` of a stored decisions table.

    Without ``decisions_path`` a full decisions table is first written to a
    fresh location, so the replacement runs against a complete table.
    """
    t = AuditTables(spark, tables_dir)
    if decisions_path is None:
        decisions_path = new_work_path(spark, "decisions")
        decision_tables.write_decisions(
            t.attempts, t.profiles, t.role_routes, decisions_path, new_work_path(spark, "session_records")
        )
    return decision_tables.reclassify_date_range(
        t.attempts, t.profiles, t.role_routes, decisions_path, first_day, last_day
    )


def pseudonymize_decisions(
    spark: SparkSession, tables_dir: str, secret: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store a copy of the decisions for analysts, with tokens instead of people, devices and emails.

    The same ``secret`` gives the same tokens in every run. By default it is taken from the
    environment variable ACCESS_AUDIT_SECRET; without that, a random one is used and forgotten.
    """
    secret = secret or os.environ.get("ACCESS_AUDIT_SECRET") or secrets.token_hex(32)
    shareable = pseudonyms.pseudonymize_decisions(_decided(AuditTables(spark, tables_dir), "ts", "client_id", "email_norm"), secret)
    path = _out(spark, out_dir, "pseudonymous_decisions")
    shareable.write.mode("overwrite").parquet(path)
    return spark.read.schema(shareable.schema).parquet(path)


# -- profiles ---------------------------------------------------------------


def profiles_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.profiles_scan(AuditTables(spark, tables_dir).profiles)


def profiles_by_id(spark: SparkSession, tables_dir: str, user_id: str | None = None) -> DataFrame:
    """Profile rows of ``user_id``; by default of the least id in the table."""
    profiles = AuditTables(spark, tables_dir).profiles
    if user_id is None:
        user_id = profiles.agg(F.min("id")).first()[0]
    return profile_ops.profiles_by_id(profiles, user_id)


def missing_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.missing_roles(AuditTables(spark, tables_dir).profiles)


def route_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_ops.route_roles(t.profiles, t.role_routes)


def unknown_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_ops.unknown_roles(t.profiles, t.role_routes)


def validate_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_tables.split_profiles(
        t.profiles,
        t.role_routes,
        t.auth_users,
        _out(spark, out_dir, "profiles_clean"),
        _out(spark, out_dir, "profiles_quarantine"),
    )


def duplicate_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.duplicate_profile_ids(AuditTables(spark, tables_dir).profiles)


def profile_role_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_ops.profile_role_counts(t.profiles, t.role_routes)


def users_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_ops.users_without_profile(t.auth_users, t.profiles)


def profiles_without_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_ops.profiles_without_user(t.profiles, t.auth_users)


def profile_email_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_ops.profile_email_mismatch(t.profiles, t.auth_users)


def shared_profile_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.shared_profile_emails(AuditTables(spark, tables_dir).profiles)


# -- profile changes --------------------------------------------------------


def ingest_profile_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return ingest.ingest_profile_changes(
        spark,
        t.path("profile_changes"),
        _out(spark, out_dir, "profile_changes_clean"),
        _out(spark, out_dir, "profile_changes_quarantine"),
    )


def apply_profile_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_tables.write_updated_profiles(t.profiles, t.profile_changes, _out(spark, out_dir, "profiles_current"))


def profiles_as_of(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return change_ops.profiles_as_of(t.profiles, t.profile_changes, at)


def profile_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return profile_tables.write_profile_history(t.profiles, t.profile_changes, _out(spark, out_dir, "profile_history"))


def role_escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return change_ops.role_escalations(t.profiles, t.profile_changes)


def role_change_signins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each raised role was first used, to check that its owner used it."""
    t = AuditTables(spark, tables_dir)
    routed = _decided_as_of(t, "client_id").where(F.col("outcome") == "routed")
    return as_of.role_change_signins(
        checkpoint(change_ops.role_escalations(t.profiles, t.profile_changes)),
        checkpoint(routed.select("attempt_id", "ts", "client_id", "user_id", "outcome", "destination")),
    )


def classify_attempts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return as_of.classify_attempts_as_of(t.attempts, t.profiles, t.profile_changes, t.role_routes)


def outcome_diff_snapshot_vs_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return as_of.outcome_diff(t.attempts, t.profiles, t.profile_changes, t.role_routes)


def dormant_privileged_accounts(spark: SparkSession, tables_dir: str, since: str = DORMANT_SINCE) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    current = change_ops.apply_profile_changes(t.profiles, t.profile_changes)
    return accounts.dormant_privileged_accounts(current, _authenticated(t), since)


def time_to_first_sign_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return as_of.time_to_first_sign_in(t.auth_users, _decided_as_of(t), SPAN_START, SPAN_END)


def blocked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose users the sign-in page would turn away today, for the helpdesk."""
    t = AuditTables(spark, tables_dir)
    current = change_ops.apply_profile_changes(t.profiles, t.profile_changes)
    return accounts.blocked_accounts(t.auth_users, current, t.role_routes, _decided_as_of(t))


def account_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything that happened to each account, stored as one table, for investigating an incident."""
    t = AuditTables(spark, tables_dir)
    decided = _decided_as_of(t, "email_norm", *as_of.DECIDING_COLUMNS)
    # Stored once, as attempts are matched by user and by email.
    decided = checkpoint(decided.select("attempt_id", "ts", "client_id", "user_id", "email_norm", "outcome", "detail"))
    timeline = accounts.account_timeline(t.auth_users, change_ops.distinct_changes(t.profile_changes), decided)
    path = _out(spark, out_dir, "account_timeline")
    timeline.write.mode("overwrite").parquet(path)
    return spark.read.schema(timeline.schema).parquet(path)


def sign_ins_before_confirmation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    return accounts.sign_ins_before_confirmation(_authenticated(t), t.auth_users)


# -- reports ----------------------------------------------------------------


def outcome_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outcome_counts_by_day(_decided(AuditTables(spark, tables_dir), "ts"))


def outcome_counts_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outcome_counts_by_client(_decided(AuditTables(spark, tables_dir), "client_id"))


def top_failing_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_failing_clients(_decided(AuditTables(spark, tables_dir), "client_id"))


def top_forced_signout_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_forced_signout_users(_decided(AuditTables(spark, tables_dir)).where("signed_out"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_active_users(_decided(AuditTables(spark, tables_dir), "ts"))


def destination_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destination_counts_by_day(_decided(AuditTables(spark, tables_dir), "ts"))


def signout_rate_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.signout_rate_by_role(_decided(AuditTables(spark, tables_dir)))


def attempts_hour_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attempts_hour_weekday(_decided(AuditTables(spark, tables_dir), "ts"))


def first_last_sign_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_last_sign_in(_decided(AuditTables(spark, tables_dir), "ts"))


def user_client_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_client_counts(_authenticated(AuditTables(spark, tables_dir)))


def shared_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_ops.shared_clients(_session_records(AuditTables(spark, tables_dir)))


def auth_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    attempts = AuditTables(spark, tables_dir).attempts
    return reports.auth_error_counts(attempt_ops.distinct_attempts(attempts, ["attempt_id", "auth_error", "client_id"]))


def exception_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    attempts = AuditTables(spark, tables_dir).attempts
    return reports.exception_signatures(attempt_ops.distinct_attempts(attempts, ["attempt_id", "exception", "ts"]))


# -- security ---------------------------------------------------------------


def brute_force_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return security.brute_force_clients(_decided(AuditTables(spark, tables_dir), "ts", "client_id"))


def credential_stuffing_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.credential_stuffing_emails(_decided(AuditTables(spark, tables_dir), "client_id", "email_norm"))


def session_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored once, as the walk reads the records twice and the attempts should be decided only once."""
    records = _session_records(AuditTables(spark, tables_dir))
    return session_ops.session_overwrites(checkpoint(records.select("client_id", "attempt_id", "ts", "user_id")))


def sessions_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the clients whose stored session to revoke when the account is no longer trusted."""
    return session_ops.sessions_by_user(_session_records(AuditTables(spark, tables_dir)))


def stale_role_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    latest = session_ops.latest_sessions(_session_records(t))
    return session_ops.stale_role_sessions(latest, t.role_routes)


def failed_then_routed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First routed sign-ins that end a series of failures on the same client, a sign of guessed passwords."""
    t = AuditTables(spark, tables_dir)
    decided = _decided_as_of(t, "client_id", "email_norm")
    return security.failed_then_routed_users(decided, tasks=tasks_for(t.attempts))


def retry_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = AuditTables(spark, tables_dir)
    decided = decision_ops.decide(t.attempts, t.profiles, t.role_routes, keep=["ts", "client_id"], copies=True)
    return security.retry_bursts(decided, tasks=tasks_for(t.attempts))


def shared_device_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.shared_device_user_groups(_authenticated(AuditTables(spark, tables_dir)))


def anomalous_client_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomalous_client_scores(_decided(AuditTables(spark, tables_dir), "ts", "client_id", "email_norm"))


# -- estimates and samples --------------------------------------------------


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_decided(AuditTables(spark, tables_dir), "ts"))


def approx_attempts_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_user = reports.user_client_counts(_authenticated(AuditTables(spark, tables_dir)))
    return approx.approx_attempts_per_user_quantiles(per_user)


def approx_heavy_failing_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_failing_emails(_decided(AuditTables(spark, tables_dir), "email_norm"))


def review_sample(spark: SparkSession, tables_dir: str, k: int = sampling.REVIEW_SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    return sampling.review_sample(_decisions(AuditTables(spark, tables_dir)), k, seed)

