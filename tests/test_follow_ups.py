"""Follow-up reports on sessions, guessed passwords and raised roles, against plain-Python versions."""

from access_audit.operators import as_of, changes, decisions, security, sessions
from access_audit.sources.tables import AuditTables
from conftest import data_dir

GAP = 300


def _odd(spark):
    return AuditTables(spark, data_dir("odd"))


def _decided(t):
    return as_of.decide_as_of(t.attempts, t.profiles, t.profile_changes, t.role_routes)


def test_sessions_by_user_lists_each_client_once(spark):
    t = _odd(spark)
    records = sessions.records_from_decided(decisions.decide(t.attempts, t.profiles, t.role_routes))
    last, users = {}, {}
    for r in sorted(records.collect(), key=lambda r: (r.ts, r.attempt_id)):
        last[r.client_id] = r.user_id
        users.setdefault(r.client_id, set()).add(r.user_id)
    want = {}
    for client in sorted(last):
        clients, shared = want.setdefault(last[client], ([], []))
        clients.append(client)
        if len(users[client]) > 1:
            shared.append(client)
    assert {r.user_id: (r.clients, r.shared) for r in sessions.sessions_by_user(records).collect()} == want


def _guessed(rows):
    found, seen, series, before = {}, set(), [], {}
    for r in sorted(rows, key=lambda r: (r.client_id, r.ts, r.attempt_id)):
        if before and (before.client_id != r.client_id or before.outcome == "routed" or (r.ts - before.ts).total_seconds() > GAP):
            series = []
        before = r
        if r.outcome != "routed":
            series.append(r)
        elif (r.user_id, r.client_id) not in seen:
            seen.add((r.user_id, r.client_id))
            rejected = [f for f in series if f.outcome == "auth_error"]
            same = [f for f in rejected if f.email_norm.encode().lower() == r.email_norm.encode().lower()]
            if series:
                found[r.user_id, r.client_id] = (r.attempt_id, r.ts, series[0].ts, len(series), len(rejected), len(same))
    return found


def test_failures_before_a_first_sign_in(spark):
    rows = _decided(_odd(spark)).select("attempt_id", "ts", "client_id", "user_id", "outcome", "email_norm").collect()
    frame = spark.createDataFrame(rows, "attempt_id bigint, ts timestamp, client_id string, user_id string, outcome string, email_norm string")
    want = _guessed(rows)
    assert want
    # Six-minute buckets make many series cross an edge.
    for size in (3_600_000_000, 360_000_000):
        got = security.failed_then_routed_users(frame, bucket_micros=size).collect()
        assert {(r.user_id, r.client_id): tuple(r)[2:] for r in got} == want


def test_first_sign_in_after_a_raised_role(spark):
    t = _odd(spark)
    raised = changes.role_escalations(t.profiles, t.profile_changes).collect()
    rows = _decided(t).where("outcome = 'routed'").select("attempt_id", "ts", "client_id", "user_id", "outcome", "destination").collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: (r.ts, r.attempt_id)):
        by_user.setdefault(r.user_id, []).append(r)
    want = {}
    for e in raised:
        own = by_user.get(e.id, [])
        first = next((r for r in own if r.ts >= e.changed_at), None)
        known = first and any(r.client_id == first.client_id and r.ts < e.changed_at for r in own)
        want[e.change_id] = (first.attempt_id, first.ts, first.client_id, first.destination, known) if first else (None,) * 5
    assert any(w[0] for w in want.values())
    got = as_of.role_change_signins(
        spark.createDataFrame(raised, "change_id bigint, id string, changed_at timestamp, old_role string, new_role string"),
        spark.createDataFrame(rows, "attempt_id bigint, ts timestamp, client_id string, user_id string, outcome string, destination string"),
    ).collect()
    assert len(got) == len(raised)
    assert {r.change_id: tuple(r)[5:] for r in got} == want
