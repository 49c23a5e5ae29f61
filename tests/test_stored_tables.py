"""Stored tables: the session merge law, day replacement and the quality split."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from access_audit import schemas
from access_audit.operators import decisions, sessions
from access_audit.operators.profiles import profile_issues
from access_audit.plans import decision_tables, profile_tables
from access_audit.plans.bucketed import merge_bucketed, read_merged, replace_by_key
from access_audit.sources.tables import AuditTables
from compare import assert_same_rows, rows_of_spark
from conftest import data_dir


def _same(actual, expected):
    cols = expected.columns
    assert_same_rows(rows_of_spark(actual, cols), rows_of_spark(expected, cols))


def _odd(spark):
    return AuditTables(spark, data_dir("odd"))


def test_session_merge_is_order_free_and_idempotent(spark):
    t = _odd(spark)
    records = sessions.session_records(t.attempts, t.profiles, t.role_routes).cache()
    expected = sessions.latest_sessions(records)
    batches = records.randomSplit([1.0, 1.0, 1.0], seed=7)
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "sessions")
    for b in [batches[2], batches[0], batches[2], batches[1], batches[0]]:
        result = decision_tables.upsert_latest_sessions(b, table, buckets=8)
    _same(result, expected)
    records.unpersist()


def test_reclassify_replaces_only_the_chosen_days(spark):
    t = _odd(spark)
    root = tempfile.mkdtemp(prefix="decisions-")
    table = os.path.join(root, "decisions")
    decision_tables.write_decisions(t.attempts, t.profiles, t.role_routes, table, os.path.join(root, "s"))
    stored = spark.read.parquet(table)
    first, last = dt.date(2026, 4, 1), dt.date(2026, 4, 3)
    outside = stored.where((F.col("day") < F.lit(first)) | (F.col("day") > F.lit(last))).select(*schemas.DECISION_COLUMNS)
    outside_rows = rows_of_spark(outside, schemas.DECISION_COLUMNS)
    for _ in range(2):
        got = decision_tables.reclassify_date_range(t.attempts, t.profiles, t.role_routes, table, first, last)
    expected = decisions.classify_attempts(t.attempts, t.profiles, t.role_routes).where(
        (F.to_date("ts") >= F.lit(first)) & (F.to_date("ts") <= F.lit(last))
    )
    _same(got, expected)
    after = spark.read.parquet(table)
    still_outside = after.where((F.col("day") < F.lit(first)) | (F.col("day") > F.lit(last))).select(*schemas.DECISION_COLUMNS)
    assert_same_rows(rows_of_spark(still_outside, schemas.DECISION_COLUMNS), outside_rows)
    assert after.count() == decisions.classify_attempts(t.attempts, t.profiles, t.role_routes).count()


def test_profile_split_writes_clean_and_quarantine(spark):
    t = _odd(spark)
    root = tempfile.mkdtemp(prefix="profiles-")
    issues = profile_tables.split_profiles(
        t.profiles, t.role_routes, t.auth_users, os.path.join(root, "clean"), os.path.join(root, "quarantine")
    )
    clean = spark.read.parquet(os.path.join(root, "clean"))
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    assert clean.count() + quarantine.count() == t.profiles.count()
    per_row = profile_issues(t.profiles, t.role_routes, t.auth_users)
    assert quarantine.count() == per_row.where(F.size("issues") > 0).count()
    assert issues.count() == per_row.select(F.explode("issues")).count()
    assert set(r.issue for r in issues.select("issue").distinct().collect()) <= {
        "null_id", "duplicate_id", "no_account", "missing_role", "unknown_role"
    }


def test_a_merge_that_stops_before_its_end_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "counts")
    rows = [spark.createDataFrame([(k, v) for k in range(20)], "k long, v string") for v in ("old", "new")]
    keep = replace_by_key(["k"])
    merge_bucketed(rows[0], table, ["k"], keep, buckets=4)

    def stopping(current, batch):
        stop = F.when(F.col("k") == 13, F.raise_error(F.lit("stopped"))).otherwise(F.col("v"))
        return keep(current, batch).withColumn("v", stop.cast("string"))

    with pytest.raises(Exception, match="stopped"):
        merge_bucketed(rows[1], table, ["k"], stopping, buckets=4)
    assert sorted((r.k, r.v) for r in read_merged(spark, table, rows[0].schema).collect()) == [(k, "old") for k in range(20)]
    merge_bucketed(rows[1], table, ["k"], keep, buckets=4)
    assert sorted((r.k, r.v) for r in read_merged(spark, table, rows[0].schema).collect()) == [(k, "new") for k in range(20)]


def test_a_merge_reads_only_current_copies_of_the_buckets_it_touches(spark, tmp_path):
    table = str(tmp_path / "counts")
    schema = "k long, v long"
    for v in range(4):
        batch = spark.createDataFrame([(k, v) for k in range(100) if v == 0 or k % 10 == 0], schema)
        merge_bucketed(batch, table, ["k"], replace_by_key(["k"]), buckets=4)
    current = read_merged(spark, table, batch.schema)
    assert sorted((r.k, r.v) for r in current.collect()) == [(k, 0 if k % 10 else 3) for k in range(100)]
    assert len(current.inputFiles()) == 4
    one = read_merged(spark, table, batch.schema, {2})
    assert len(one.inputFiles()) == 1 and 0 < one.count() < 100
    merge_bucketed(batch.limit(0), table, ["k"], replace_by_key(["k"]), buckets=4)
    assert read_merged(spark, str(tmp_path / "none"), batch.schema).schema == batch.schema


def test_reclassified_days_without_attempts_become_empty(spark, tmp_path):
    folder = data_dir("sf0.001")
    t = AuditTables(spark, folder)
    path, day = str(tmp_path / "decisions"), dt.date(2026, 4, 2)
    decision_tables.write_decisions(t.attempts, t.profiles, t.role_routes, path, str(tmp_path / "sessions"))
    before = decision_tables.read_decisions(spark, path).count()
    attempts = t.attempts.where(F.to_date("ts") != F.lit(day))
    for _ in range(2):
        left = decision_tables.reclassify_date_range(attempts, t.profiles, t.role_routes, path, day, day + dt.timedelta(days=1))
        assert {r.day for r in left.select(F.to_date("ts").alias("day")).distinct().collect()} == {day + dt.timedelta(days=1)}
    assert decision_tables.read_decisions(spark, path).where(F.to_date("ts") == F.lit(day)).count() == 0
    assert 0 < decision_tables.read_decisions(spark, path).count() < before
