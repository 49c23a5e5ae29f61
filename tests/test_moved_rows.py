"""How often jobs move the attempts between machines, which is most of their cost on a large log."""

import contextlib
import io
import re

import pytest
from conftest import data_dir

from access_audit import runtime
from access_audit.plans import ingest, jobs, nightly
from access_audit.sources.tables import AuditTables


def _moved(df):
    """The columns of each exchange that moves attempts."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    return [columns for columns in inputs if "client_id" in columns]


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned for large profile tables; only the few routes are broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_as_of_decisions_move_attempts_once(spark, no_broadcast):
    assert len(_moved(jobs.classify_attempts_as_of(spark, data_dir("odd")))) == 1


def test_timeline_moves_attempts_once_before_it_stores_them(spark, no_broadcast, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "checkpoint", lambda df: stored.append(df) or df)
    jobs.account_timeline(spark, data_dir("odd"))
    (moved,) = _moved(stored[0])
    assert "user_email" not in moved


def test_nightly_decisions_move_attempts_once(spark, no_broadcast, monkeypatch, tmp_path):
    decided = []
    monkeypatch.setattr(nightly, "_merge_decisions", lambda df, folder: decided.append(df.select(*nightly.KEPT_DECISIONS.fieldNames())))
    t = AuditTables(spark, data_dir("odd"))
    nightly.add_attempts(t.attempts, t.profiles, t.role_routes, str(tmp_path))
    (moved,) = _moved(decided[0])
    assert "user_email" not in moved


def test_retry_bursts_move_attempts_for_lookup_and_walk_only(spark, no_broadcast):
    assert len(_moved(jobs.retry_bursts(spark, data_dir("odd")))) <= 3


def test_guessed_passwords_are_found_in_one_pass(spark, no_broadcast):
    assert len(_moved(jobs.failed_then_routed_users(spark, data_dir("odd")))) <= 4


def test_large_loads_are_dealt_into_more_tasks(spark, monkeypatch, tmp_path):
    attempts = AuditTables(spark, data_dir("odd"))
    dealt = []
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(ingest, "deal", lambda df, *how: dealt.append(runtime.deal(df, *how)) or dealt[-1])
    loaded = ingest.ingest_attempts(spark, attempts.path("attempts"), str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert dealt[0].rdd.getNumPartitions() == attempts.attempts.count() // 100
    assert loaded.count() == loaded.select("attempt_id").distinct().count()
