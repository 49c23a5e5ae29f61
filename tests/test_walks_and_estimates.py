"""Bucketed time walks, graph components and estimates against brute-force versions."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from access_audit.operators import approx, attempts as attempt_ops, decisions, graph, reports, sampling, security, sessions
from access_audit.operators.sequence import ordered_neighbours
from access_audit.sources.tables import AuditTables
from conftest import data_dir


def _odd(spark):
    return AuditTables(spark, data_dir("odd"))


def test_ordered_neighbours_match_a_plain_window(spark):
    t = _odd(spark)
    d = decisions.classify_attempts(t.attempts, t.profiles, t.role_routes).select("client_id", "attempt_id", "ts", "outcome")
    # Ten-minute buckets force many walks across bucket edges.
    walked = ordered_neighbours(d, ["client_id"], "ts", "attempt_id", ["outcome"], bucket_micros=600_000_000)
    w = Window.partitionBy("client_id").orderBy("ts", "attempt_id")
    plain = d.select(
        "attempt_id",
        F.row_number().over(w).alias("pos"),
        F.lag("attempt_id").over(w).alias("prev"),
        F.lead("outcome").over(w).alias("next_outcome"),
    )
    got = {r.attempt_id: (r._pos, r._prev.attempt_id if r._prev else None, r._next.outcome if r._next else None) for r in walked.collect()}
    want = {r.attempt_id: (r.pos, r.prev, r.next_outcome) for r in plain.collect()}
    assert got == want


def test_retry_bursts_with_small_buckets_match_default(spark):
    t = _odd(spark)
    d = decisions.classify_attempts(t.attempts, t.profiles, t.role_routes)
    a = sorted(security.retry_bursts(d).collect())
    b = sorted(security.retry_bursts(d, bucket_micros=360_000_000).collect())
    assert a == b


def _components(pairs, max_users):
    users_of = {}
    for user, client in pairs:
        users_of.setdefault(client, set()).add(user)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for users in users_of.values():
        if len(users) > max_users:
            continue
        users = sorted(users)
        for u in users:
            find(u)
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), set()).add(u)
    return {u: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g}


def test_device_groups_match_union_find(spark):
    t = _odd(spark)
    authenticated = attempt_ops.authenticated_attempts(t.attempts)
    pairs = [(r.user_id, r.client_id) for r in authenticated.select("user_id", "client_id").distinct().collect()]
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_device_user_groups(authenticated).collect()}
    assert got == _components(pairs, graph.MAX_USERS_PER_DEVICE)
    assert got


def test_device_groups_on_a_chain(spark):
    # Made-up users linked in a chain through shared devices, plus a crowded terminal.
    rows = [(f"u{i}", f"d{i}") for i in range(6)] + [(f"u{i + 1}", f"d{i}") for i in range(5)]
    rows += [(f"k{i}", "kiosk") for i in range(25)] + [("z", "zdev")]
    df = spark.createDataFrame(rows, "user_id string, client_id string")
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_device_user_groups(df).collect()}
    assert got == {f"u{i}": ("u0", 6) for i in range(6)}


def test_approx_daily_active_users_within_ten_percent(spark):
    t = _odd(spark)
    d = decisions.classify_attempts(t.attempts, t.profiles, t.role_routes)
    exact = {r.day: r.users for r in reports.daily_active_users(d).collect()}
    estimate = {r.day: r.users_estimate for r in approx.approx_daily_active_users(d).collect()}
    assert exact.keys() == estimate.keys()
    assert all(abs(estimate[k] - v) <= 0.1 * v for k, v in exact.items())


def test_quantiles_meet_rank_bounds(spark):
    t = _odd(spark)
    per_user = reports.user_client_counts(attempt_ops.authenticated_attempts(t.attempts))
    counts = sorted(r.attempts for r in per_user.collect())
    n = len(counts)
    for row in approx.approx_attempts_per_user_quantiles(per_user).collect():
        q, v = row.quantile, row.attempts
        below = sum(1 for c in counts if c < v)
        at_most = sum(1 for c in counts if c <= v)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_heavy_failing_emails_bounds(spark):
    t = _odd(spark)
    decided = decisions.decide(t.attempts, t.profiles, t.role_routes)
    rejected = decided.where(F.col("outcome") == "auth_error")
    n = rejected.count()
    exact = {r.email_norm: r["count"] for r in rejected.groupBy("email_norm").count().collect()}
    got = {r.email_norm: r.failures_estimate for r in approx.approx_heavy_failing_emails(decided).collect()}
    for email, c in exact.items():
        if c >= 0.001 * n:
            assert email in got
        if c < 0.0005 * n:
            assert email not in got
    for email, est in got.items():
        assert abs(est - exact[email]) <= 0.0005 * n


def test_review_sample_is_exact_per_outcome_and_repeatable(spark):
    t = _odd(spark)
    d = decisions.classify_attempts(t.attempts, t.profiles, t.role_routes)
    sizes = {r.outcome: r["count"] for r in d.groupBy("outcome").count().collect()}
    s1 = sampling.review_sample(d, k=50, seed=3)
    s2 = sampling.review_sample(d, k=50, seed=3)
    got = {r.outcome: r["count"] for r in s1.groupBy("outcome").count().collect()}
    assert got == {o: min(50, n) for o, n in sizes.items()}
    assert sorted(s1.collect()) == sorted(s2.collect())
    sampled = s1.collect()
    originals = set(d.join(s1.select("attempt_id"), "attempt_id", "left_semi").collect())
    assert set(sampled) == originals
    assert s1.select("attempt_id").distinct().count() == s1.count()


def test_buckets_shorter_than_the_window_are_refused(spark):
    t = _odd(spark)
    d = decisions.classify_attempts(t.attempts, t.profiles, t.role_routes)
    try:
        security.retry_bursts(d, bucket_micros=120_000_000)
    except ValueError:
        return
    raise AssertionError("a two-minute bucket cannot serve a five-minute gap")


def test_session_overwrites_handle_day_edges(spark):
    t = _odd(spark)
    records = sessions.session_records(t.attempts, t.profiles, t.role_routes)
    a = sorted(sessions.session_overwrites(records).collect())
    b = sorted(sessions.session_overwrites(records, bucket_micros=60_000_000).collect())
    assert a == b and a


def test_brute_force_counts_match_a_pairwise_count(spark):
    base = dt.datetime(2026, 3, 1, 0, 55, tzinfo=dt.timezone.utc)
    # Made-up rejections straddling an hour edge, with equal timestamps.
    offsets = [0, 30, 60, 60, 200, 299, 300, 540, 599, 600, 601, 900, 1200]
    rows = [("c", base + dt.timedelta(seconds=s)) for s in offsets]
    df = spark.createDataFrame(rows, "client_id string, ts timestamp")
    got = sorted((r.ts, r.in_window) for r in security.burst_counts(df).collect())
    times = [base + dt.timedelta(seconds=s) for s in offsets]
    want = sorted((t0, sum(1 for t1 in times if t0 <= t1 < t0 + dt.timedelta(minutes=10))) for t0 in times)
    assert [(a.replace(tzinfo=None), n) for a, n in got] == [(a.astimezone(dt.timezone.utc).replace(tzinfo=None), n) for a, n in want]


def test_as_of_decisions_do_not_depend_on_bucket_size(spark):
    from access_audit.operators import as_of

    t = _odd(spark)
    hourly = sorted(as_of.decide_as_of(t.attempts, t.profiles, t.profile_changes, t.role_routes).select("attempt_id", "outcome", "detail", "destination").collect())
    by_minute = sorted(
        as_of.decide_as_of(t.attempts, t.profiles, t.profile_changes, t.role_routes, bucket_micros=60_000_000)
        .select("attempt_id", "outcome", "detail", "destination")
        .collect()
    )
    assert hourly == by_minute


def test_as_of_with_many_changes_of_one_user(spark):
    from access_audit import schemas
    from access_audit.operators import as_of
    from fixtures import BASE, frames

    a, p, r = frames(spark)
    # Made-up change feed: u1 flips between roles every minute for a while,
    # then is deleted; attempts of u1 land between the flips.
    roles = ["manager", "Admin", "admin", "sale_associate"]
    changes = [
        (100 + i, BASE + dt.timedelta(seconds=60 * i + 5), "update", "u1", "One", None, roles[i % 4]) for i in range(40)
    ]
    changes.append((999, BASE + dt.timedelta(seconds=60 * 40 + 5), "delete", "u1", None, None, None))
    ch = spark.createDataFrame(changes, schemas.PROFILE_CHANGES)
    attempts = [
        (500 + i, BASE + dt.timedelta(seconds=60 * i + 30), "c9", "a@example.com", True, None, "u1", None, None, None)
        for i in range(-1, 42)
    ]
    at = spark.createDataFrame(attempts, schemas.ATTEMPTS)
    got = {row.attempt_id: row.outcome for row in as_of.classify_attempts_as_of(at, p, ch, r).collect()}
    expected = {}
    for i in range(-1, 42):
        if i < 0:
            expected[500 + i] = "routed"  # the snapshot role of u1
        elif i >= 40:
            expected[500 + i] = "profile_missing"
        else:
            expected[500 + i] = "role_unknown" if roles[i % 4] == "Admin" else "routed"
    assert got == expected


def test_device_groups_on_a_long_shuffled_chain(spark):
    import random

    # Made-up users chained through 63 shared devices, with ids in shuffled
    # order so the least id sits somewhere in the middle of the chain.
    names = [f"user{n:03d}" for n in range(64)]
    random.Random(5).shuffle(names)
    rows = [(names[i], f"dev{i}") for i in range(63)] + [(names[i + 1], f"dev{i}") for i in range(63)]
    df = spark.createDataFrame(rows, "user_id string, client_id string")
    got = {r.user_id: (r.group_id, r.group_size) for r in graph.shared_device_user_groups(df).collect()}
    assert got == {n: (min(names), 64) for n in names}
