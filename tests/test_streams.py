"""Streams fed in several file batches, with a restart between them, equal the batch jobs."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from access_audit import schemas
from access_audit.operators import changes, decisions, security, sessions
from access_audit.plans.bucketed import read_merged
from access_audit.plans.profile_tables import read_profile_table
from access_audit.streaming import streams
from compare import assert_same_rows, rows_of_spark
from fixtures import BASE, frames


def _dirs():
    root = tempfile.mkdtemp(prefix="stream-test-")
    return {k: os.path.join(root, k) for k in ["src", "out", "aux", "ck"]}


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _same(actual, expected):
    cols = expected.columns
    assert_same_rows(rows_of_spark(actual, cols), rows_of_spark(expected, cols))


def _attempt_batches(spark):
    a, p, r = frames(spark)
    first = a.where(F.col("attempt_id") <= 10)
    # The second batch repeats three attempts and brings a late, older one again.
    second = a.where(F.col("attempt_id") > 10).unionByName(a.where(F.col("attempt_id").isin(1, 2, 9)))
    return a, p, r, first, second


def _run_twice(spark, start, first, second, d):
    _append(first, d["src"])
    streams.run_to_completion(start())
    _append(second, d["src"])
    streams.run_to_completion(start())


def test_classify_stream_resumes_without_loss_or_repeats(spark):
    a, p, r, first, second = _attempt_batches(spark)
    d = _dirs()

    def start():
        src = streams.read_stream(spark, d["src"], "attempts")
        return [streams.classify_attempts_stream(src, p, r, d["out"], d["ck"])]

    _run_twice(spark, start, first, second, d)
    got = spark.read.schema(schemas.DECISIONS).parquet(d["out"])
    _same(got, decisions.classify_attempts(a, p, r))


def test_ingest_stream_drops_copies_across_batches(spark):
    a, _, _, first, second = _attempt_batches(spark)
    d = _dirs()

    def start():
        src = streams.read_stream(spark, d["src"], "attempts")
        return streams.ingest_attempts_stream(src, d["out"], d["aux"], d["ck"])

    _run_twice(spark, start, first, second, d)
    got = spark.read.parquet(d["out"]).select(*schemas.ATTEMPT_COLUMNS)
    assert got.count() == a.count()
    _same(got, a)


def test_latest_sessions_stream_keeps_last_written(spark):
    a, p, r, first, second = _attempt_batches(spark)
    d = _dirs()

    def start():
        src = streams.read_stream(spark, d["src"], "attempts")
        return [streams.latest_sessions_stream(src, p, r, d["out"], d["ck"])]

    _run_twice(spark, start, first, second, d)
    got = read_merged(spark, d["out"], schemas.SESSIONS)
    _same(got, sessions.latest_sessions(sessions.session_records(a, p, r)))


def test_outcome_and_daily_user_streams(spark):
    a, p, r, first, second = _attempt_batches(spark)
    d = _dirs()
    counts, per_day = os.path.join(d["out"], "counts"), os.path.join(d["out"], "days")

    def start():
        src = streams.read_stream(spark, d["src"], "attempts")
        return [
            streams.outcome_counts_stream(src, p, r, counts, d["ck"] + "/counts"),
            streams.daily_active_users_stream(src, p, r, per_day, d["ck"] + "/days"),
        ]

    _run_twice(spark, start, first, second, d)
    decided = decisions.classify_attempts(a, p, r)
    _same(read_merged(spark, counts, schemas.OUTCOME_TOTALS), decided.groupBy("outcome").count().withColumnRenamed("count", "attempts"))
    assert sorted(r.users for r in read_merged(spark, per_day, schemas.ACTIVE_USERS).collect()) == [3]


def _error_rows(spark):
    # Made-up provider rejections: one client with a burst of 25 within ten
    # minutes (some at the same instant) that straddles an hour edge, another
    # with a slow trickle.
    start = BASE + dt.timedelta(minutes=56)
    rows = []
    for i in range(25):
        rows.append((1000 + i, start + dt.timedelta(seconds=20 * (i // 2)), "burst", "x@example.com", True, "bad password", None, None, None, None))
    for i in range(8):
        rows.append((2000 + i, BASE + dt.timedelta(minutes=7 * i), "slow", "y@example.com", True, "bad password", None, None, None, None))
    return spark.createDataFrame(rows, schemas.ATTEMPTS)


def test_failure_windows_and_brute_force_alerts_stream(spark):
    _, p, r = frames(spark)
    errors = _error_rows(spark)
    late_half = errors.where(F.col("attempt_id") % 2 == 0)
    early_half = errors.where(F.col("attempt_id") % 2 == 1)
    d = _dirs()
    windows, alerts = os.path.join(d["out"], "windows"), os.path.join(d["out"], "alerts")

    def start():
        src = streams.read_stream(spark, d["src"], "attempts")
        return [
            streams.failure_windows_stream(src, windows, d["ck"] + "/w"),
            streams.brute_force_alerts_stream(src, p, r, d["aux"], alerts, d["ck"] + "/a"),
        ]

    _run_twice(spark, start, late_half, early_half.unionByName(late_half.limit(3)), d)
    expected_alerts = security.brute_force_clients(decisions.classify_attempts(errors, p, r))
    _same(read_merged(spark, alerts, schemas.ALERTS), expected_alerts)
    got = read_merged(spark, windows, schemas.FAILURE_WINDOWS)
    assert got.groupBy().sum("failures").first()[0] == errors.count()
    assert {row.client_id for row in expected_alerts.collect()} == {"burst"}


def test_profile_change_stream_lets_the_newest_change_win(spark):
    _, p, _ = frames(spark)
    t = BASE
    # Made-up changes: the newer update of u1 arrives first, the older one later.
    newer = [(11, t + dt.timedelta(hours=2), "update", "u1", "One", "p1@example.com", "admin"),
             (12, t + dt.timedelta(hours=1), "delete", "u2", None, None, None),
             (13, t + dt.timedelta(hours=1), "delete", "ghost", None, None, None)]
    older = [(10, t + dt.timedelta(hours=1), "update", "u1", "One", "p1@example.com", "manager"),
             (14, t + dt.timedelta(hours=3), "insert", "u10", "Ten", "t@example.com", "manager"),
             (15, t + dt.timedelta(hours=1), "insert", "u2", "Two", None, "admin"),
             newer[0]]
    first = spark.createDataFrame(newer, schemas.PROFILE_CHANGES)
    second = spark.createDataFrame(older, schemas.PROFILE_CHANGES)
    d = _dirs()

    def start():
        src = streams.read_stream(spark, d["src"], "profile_changes")
        return [streams.apply_profile_changes_stream(p, src, d["out"], d["ck"])]

    _run_twice(spark, start, first, second, d)
    got = read_profile_table(spark, d["out"])
    _same(got, changes.apply_profile_changes(p, first.unionByName(second)))
    roles = {row.id: row.role for row in got.collect() if row.id in ("u1", "u2", "u10")}
    assert roles == {"u1": "admin", "u2": "admin", "u10": "manager"}
