"""Tables that are kept up to date from newly arrived rows end the same however the rows are split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from access_audit import schemas
from access_audit.operators import as_of, changes, pseudonyms
from access_audit.operators.decisions import decide
from access_audit.operators.reports_sql import ROLLING_ACTIVE_USERS_SQL
from access_audit.plans import active_users, nightly
from access_audit.plans.bucketed import current_copies
from access_audit.plans.profile_tables import read_profile_table
from access_audit.sources.tables import AuditTables
from compare import assert_same_rows, rows_of_spark
from conftest import data_dir, duck_for
from fixtures import BASE, frames


def _same(actual, expected):
    assert_same_rows(rows_of_spark(actual, expected.columns), rows_of_spark(expected, expected.columns))


def test_nightly_tables_do_not_depend_on_how_rows_arrive(spark, tmp_path):
    t, folder = AuditTables(spark, data_dir("odd")), str(tmp_path)
    attempts = t.attempts.randomSplit([1.0, 1.0, 1.0], seed=3)
    late = t.profile_changes.randomSplit([1.0, 1.0], seed=4)
    # Copies arrive in other runs, and the changes come after attempts that they affect.
    runs = [(None, attempts[2]), (late[1], attempts[0].unionByName(attempts[2].limit(50))), (late[0].unionByName(late[1].limit(20)), attempts[1])]
    for new_changes, new_attempts in runs:
        nightly.add_attempts(new_attempts, t.profiles, t.role_routes, folder)
        if new_changes is not None:
            nightly.add_changes(new_changes, t.profiles, t.role_routes, folder)
    _same(nightly.read_decisions(spark, folder), as_of.classify_attempts_as_of(t.attempts, t.profiles, t.profile_changes, t.role_routes))
    _same(read_profile_table(spark, f"{folder}/profiles"), changes.apply_profile_changes(t.profiles, t.profile_changes))


def _change(spark, *rows):
    return spark.createDataFrame([(i, BASE + dt.timedelta(days=d), op, "u1", "One", None, role) for i, d, op, role in rows], schemas.PROFILE_CHANGES)


def test_a_late_change_corrects_only_its_own_time_and_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    _, profiles, routes = frames(spark)
    folder = str(tmp_path)
    # Made-up attempts: one a day of the same user.
    rows = [(i, BASE + dt.timedelta(days=i, hours=1), "c", "a@example.com", True, None, "u1", None, None, None) for i in range(8)]
    nightly.add_attempts(spark.createDataFrame(rows, schemas.ATTEMPTS), profiles, routes, folder)
    nightly.add_changes(_change(spark, (2, 5, "update", "manager")), profiles, routes, folder)
    before = current_copies(spark, f"{folder}/decisions")
    late = _change(spark, (1, 2, "delete", None))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(nightly, "correct_decisions", stopped)
        with pytest.raises(RuntimeError):
            nightly.add_changes(late, profiles, routes, folder)
    for _ in range(2):
        nightly.add_changes(late, profiles, routes, folder)
    found = {r.attempt_id: (r.outcome, r.destination) for r in nightly.read_decisions(spark, folder).collect()}
    page, gone, manager = ("routed", "pos.html"), ("profile_missing", None), ("routed", "manager.html")
    assert [found[i] for i in range(8)] == [page, page, gone, gone, gone, manager, manager, manager]
    after = current_copies(spark, f"{folder}/decisions")
    first_day = min(before)
    assert {day - first_day for day in after if after[day] != before[day]} == {2, 3, 4}


def test_active_users_from_summaries(spark, tmp_path):
    t, table = AuditTables(spark, data_dir("odd")), str(tmp_path)
    first, second = t.attempts.randomSplit([1.0, 2.0], seed=5)
    for batch in (second, first, second.limit(100)):
        active_users.add_attempts(batch, t.profiles, t.role_routes, table)
    exact = {day: counts for day, *counts in duck_for(data_dir("odd")).execute(ROLLING_ACTIVE_USERS_SQL).fetchall()}
    got = active_users.rolling_active_users(spark, table).collect()
    assert [r.day for r in sorted(got)] == sorted(exact)
    for row in got:
        assert [row.users_7d, row.users_28d] == pytest.approx(exact[row.day], rel=0.05)
    last = max(exact)
    assert active_users.users_between(spark, table, last - dt.timedelta(days=6), last) == pytest.approx(exact[last][0], rel=0.05)
    assert active_users.users_between(spark, table, dt.date(2000, 1, 1), dt.date(2000, 1, 2)) == 0
    assert active_users.rolling_active_users(spark, f"{table}/none").count() == 0


def test_tokens_are_keyed_hashes(spark):
    import hashlib
    import hmac

    attempts, profiles, routes = frames(spark)
    decided = decide(attempts, profiles, routes)
    rows = {r.attempt_id: r for r in pseudonyms.pseudonymize_decisions(decided, "made-up secret").collect()}
    key = hashlib.sha256(b"user:made-up secret").digest()
    for row in decided.select("attempt_id", "user_id", "client_id", "email_norm").collect():
        expected = row.user_id and hmac.new(key, row.user_id.encode(), "sha256").hexdigest()
        assert rows[row.attempt_id].user_token == expected
        assert (rows[row.attempt_id].email_token is None) == (row.email_norm == "")
        assert rows[row.attempt_id].client_token != row.client_id
    other = pseudonyms.pseudonymize_decisions(decided, "another").where(F.col("attempt_id") == 1).first()
    assert other.user_token != rows[1].user_token
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize_decisions(decided, "")
