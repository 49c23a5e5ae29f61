"""Each job against an independent SQL statement of what it returns, run by DuckDB.

The odd data set carries NULLs, repeated rows and repeated keys in every
table, so it exercises the corner cases of every rule.
"""

import pytest

from access_audit.operators import changes_sql as c
from access_audit.operators import decisions_sql as d
from access_audit.operators import profiles_sql as p
from access_audit.operators import reports_sql as r
from access_audit.plans import jobs
from access_audit.streaming import jobs as stream_jobs
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_dir, duck_for

RECLASSIFIED_DAYS_SQL = d.DECIDED_CTE + f"""
SELECT * FROM decisions
WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '{jobs.DEFAULT_FIRST_DAY}' AND DATE '{jobs.DEFAULT_LAST_DAY}'"""

CASES = [
    (jobs.normalize_emails, d.NORMALIZE_EMAILS_SQL),
    (jobs.validate_attempts, d.VALIDATE_ATTEMPTS_SQL),
    (jobs.authenticated_attempts, d.AUTHENTICATED_ATTEMPTS_SQL),
    (jobs.lookup_profiles, d.LOOKUP_PROFILES_SQL),
    (jobs.classify_attempts, d.CLASSIFY_ATTEMPTS_SQL),
    (jobs.session_records, d.SESSION_RECORDS_SQL),
    (jobs.latest_sessions, d.LATEST_SESSIONS_SQL),
    (jobs.forced_signouts, d.FORCED_SIGNOUTS_SQL),
    (jobs.missing_profiles, d.MISSING_PROFILES_SQL),
    (jobs.outcome_messages, d.OUTCOME_MESSAGES_SQL),
    (jobs.ingest_attempts, c.INGEST_ATTEMPTS_SQL),
    (jobs.upsert_latest_sessions, d.LATEST_SESSIONS_SQL),
    (jobs.apply_profile_changes, c.APPLY_PROFILE_CHANGES_SQL),
    (jobs.classify_attempts_as_of, c.CLASSIFY_ATTEMPTS_AS_OF_SQL),
    (jobs.reclassify_date_range, RECLASSIFIED_DAYS_SQL),
    (jobs.redelivered_attempts, r.REDELIVERED_ATTEMPTS_SQL),
    (jobs.ingest_profile_changes, c.INGEST_PROFILE_CHANGES_SQL),
    (jobs.profiles_as_of, c.profiles_as_of_sql(jobs.DEFAULT_AS_OF)),
    (jobs.profiles_scan, p.PROFILES_SCAN_SQL),
    (jobs.profiles_by_id, p.PROFILES_OF_LEAST_ID_SQL),
    (jobs.missing_roles, p.MISSING_ROLES_SQL),
    (jobs.route_roles, p.ROUTE_ROLES_SQL),
    (jobs.unknown_roles, p.UNKNOWN_ROLES_SQL),
    (jobs.validate_profiles, p.VALIDATE_PROFILES_SQL),
    (jobs.duplicate_profile_ids, p.DUPLICATE_PROFILE_IDS_SQL),
    (jobs.profile_role_counts, p.PROFILE_ROLE_COUNTS_SQL),
    (jobs.users_without_profile, p.USERS_WITHOUT_PROFILE_SQL),
    (jobs.profiles_without_user, p.PROFILES_WITHOUT_USER_SQL),
    (jobs.profile_email_mismatch, p.PROFILE_EMAIL_MISMATCH_SQL),
    (jobs.shared_profile_emails, p.SHARED_PROFILE_EMAILS_SQL),
    (jobs.outcome_counts_by_day, r.OUTCOME_COUNTS_BY_DAY_SQL),
    (jobs.outcome_counts_by_client, r.OUTCOME_COUNTS_BY_CLIENT_SQL),
    (jobs.top_failing_clients, r.TOP_FAILING_CLIENTS_SQL),
    (jobs.top_forced_signout_users, r.TOP_FORCED_SIGNOUT_USERS_SQL),
    (jobs.daily_active_users, r.DAILY_ACTIVE_USERS_SQL),
    (jobs.destination_counts_by_day, r.DESTINATION_COUNTS_BY_DAY_SQL),
    (jobs.signout_rate_by_role, r.SIGNOUT_RATE_BY_ROLE_SQL),
    (jobs.attempts_hour_weekday, r.ATTEMPTS_HOUR_WEEKDAY_SQL),
    (jobs.first_last_sign_in, r.FIRST_LAST_SIGN_IN_SQL),
    (jobs.user_client_counts, r.USER_CLIENT_COUNTS_SQL),
    (jobs.shared_clients, r.SHARED_CLIENTS_SQL),
    (jobs.brute_force_clients, r.BRUTE_FORCE_CLIENTS_SQL),
    (jobs.credential_stuffing_emails, r.CREDENTIAL_STUFFING_EMAILS_SQL),
    (jobs.session_overwrites, r.SESSION_OVERWRITES_SQL),
    (jobs.stale_role_sessions, r.STALE_ROLE_SESSIONS_SQL),
    (jobs.role_escalations, c.ROLE_ESCALATIONS_SQL),
    (jobs.dormant_privileged_accounts, c.DORMANT_PRIVILEGED_ACCOUNTS_SQL),
    (jobs.outcome_diff_snapshot_vs_as_of, c.OUTCOME_DIFF_SQL),
    (jobs.retry_bursts, r.RETRY_BURSTS_SQL),
    (jobs.profile_history, c.PROFILE_HISTORY_SQL),
    (jobs.sign_ins_before_confirmation, r.SIGN_INS_BEFORE_CONFIRMATION_SQL),
    (jobs.time_to_first_sign_in, c.TIME_TO_FIRST_SIGN_IN_SQL),
    (jobs.blocked_accounts, c.BLOCKED_ACCOUNTS_SQL),
    (jobs.account_timeline, c.ACCOUNT_TIMELINE_SQL),
    (stream_jobs.nightly_audit, c.CLASSIFY_ATTEMPTS_AS_OF_SQL),
    (jobs.auth_error_counts, r.AUTH_ERROR_COUNTS_SQL),
    (jobs.exception_signatures, r.EXCEPTION_SIGNATURES_SQL),
    (stream_jobs.ingest_attempts_stream, c.INGEST_ATTEMPTS_SQL),
    (stream_jobs.classify_attempts_stream, d.CLASSIFY_ATTEMPTS_SQL),
    (stream_jobs.latest_sessions_stream, d.LATEST_SESSIONS_SQL),
    (stream_jobs.apply_profile_changes_stream, c.APPLY_PROFILE_CHANGES_SQL),
    (stream_jobs.failure_windows_stream, r.FAILURE_WINDOWS_SQL),
    (stream_jobs.brute_force_alerts_stream, r.BRUTE_FORCE_CLIENTS_SQL),
    (stream_jobs.outcome_counts_stream, r.OUTCOME_COUNTS_SQL),
    (stream_jobs.daily_active_users_stream, r.DAILY_ACTIVE_USERS_SQL),
]


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    return folder, duck_for(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 2)[-2]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    folder, con = odd
    result = job(spark, folder)
    columns = result.columns
    assert_same_rows(rows_of_spark(result, columns), rows_of_duck(con, sql, columns))


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.outcome_counts_by_day, r.OUTCOME_COUNTS_BY_DAY_SQL),
        (jobs.attempts_hour_weekday, r.ATTEMPTS_HOUR_WEEKDAY_SQL),
        (jobs.reclassify_date_range, RECLASSIFIED_DAYS_SQL),
        (stream_jobs.daily_active_users_stream, r.DAILY_ACTIVE_USERS_SQL),
    ],
    ids=["outcome_counts_by_day", "attempts_hour_weekday", "reclassify_date_range", "daily_active_users_stream"],
)
def test_calendar_results_ignore_the_session_time_zone(spark, odd, job, sql):
    folder, con = odd
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        result = job(spark, folder)
        columns = result.columns
        actual = rows_of_spark(result, columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(actual, rows_of_duck(con, sql, columns))
