"""Physical plans: no Python evaluation, no pair-producing joins, pushed filters, pruned scans."""

import contextlib
import io

import pytest

from access_audit.plans import jobs
from conftest import data_dir

SLOW_OR_PAIRWISE = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]

PLANNED_JOBS = [
    jobs.classify_attempts_as_of,
    jobs.lookup_profiles,
    jobs.session_overwrites,
    jobs.retry_bursts,
    jobs.brute_force_clients,
    jobs.outcome_diff_snapshot_vs_as_of,
    jobs.validate_profiles,
    jobs.role_escalations,
    jobs.profile_history,
    jobs.top_failing_clients,
    jobs.review_sample,
    jobs.approx_heavy_failing_emails,
    jobs.stale_role_sessions,
    jobs.dormant_privileged_accounts,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED_JOBS, ids=[j.__name__ for j in PLANNED_JOBS])
def test_no_python_evaluation_or_pairwise_join(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for op in SLOW_OR_PAIRWISE:
        assert op not in plan, f"{op} in plan of {job.__name__}"


def test_decision_plan_broadcasts_small_profile_summary(spark):
    from access_audit.operators import decisions
    from access_audit.sources.tables import AuditTables

    t = AuditTables(spark, data_dir("sf0.001"))
    plan = _plan(decisions.classify_attempts(t.attempts, t.profiles, t.role_routes))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for op in SLOW_OR_PAIRWISE:
        assert op not in plan


def test_point_lookup_reaches_the_scan(spark):
    df = jobs.profiles_by_id(spark, data_dir("sf0.001"), user_id="some-id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,some-id)]" in plan


@pytest.mark.parametrize("job", [jobs.outcome_counts_by_day, jobs.session_records, jobs.forced_signouts], ids=lambda j: j.__name__)
def test_error_texts_are_not_shuffled(spark, job):
    # The keys by which copies are removed are what the shuffle moves.
    plan = _plan(job(spark, data_dir("sf0.001")))
    keys = next(line for line in plan.splitlines() if line.startswith("Keys") and "attempt_id" in line)
    for column in ("exception", "auth_error"):
        assert f"{column}#" in keys
        assert f"CASE WHEN isnotnull({column}#" in plan
    assert "email#" not in keys.replace("user_email#", "")


def test_both_decisions_of_the_difference_read_attempts_once(spark):
    plan = _plan(jobs.outcome_diff_snapshot_vs_as_of(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "has_password" in line]
    assert len(scans) <= 2, "the time walk reads attempts twice, and the decisions share it"


def test_email_cleaning_reads_only_two_columns(spark):
    plan = _plan(jobs.normalize_emails(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<attempt_id:bigint,email:string>" in plan


def test_day_range_reaches_the_scan(spark):
    from access_audit.operators import decisions
    from access_audit.sources.tables import AuditTables
    from pyspark.sql import functions as F

    t = AuditTables(spark, data_dir("sf0.001"))
    in_range = t.attempts.where(F.col("ts") >= F.lit("2026-04-01T00:00:00Z").cast("timestamp"))
    plan = _plan(decisions.classify_attempts(in_range, t.profiles, t.role_routes))
    assert "GreaterThanOrEqual(ts," in plan
