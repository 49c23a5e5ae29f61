"""The decision rules on hand-built attempts that reach every outcome."""

from pyspark.sql import functions as F

from access_audit.operators import attempts as attempt_ops
from access_audit.operators import decisions, lookup, sessions
from fixtures import EXPECTED_DECISIONS, EXPECTED_LATEST, EXPECTED_SESSIONS, PROFILES, frames


def test_every_attempt_gets_its_decision(spark):
    a, p, r = frames(spark)
    got = {
        row.attempt_id: (row.outcome, row.detail, row.destination, row.signed_out, row.session_written)
        for row in decisions.classify_attempts(a, p, r).collect()
    }
    assert got == EXPECTED_DECISIONS


def test_redelivered_copies_count_once(spark):
    a, p, r = frames(spark)
    doubled = a.unionByName(a).unionByName(a.where(F.col("attempt_id") <= 5))
    got = decisions.classify_attempts(doubled, p, r)
    assert got.count() == len(EXPECTED_DECISIONS)
    assert got.select("attempt_id").distinct().count() == len(EXPECTED_DECISIONS)


def test_session_records_use_the_page_fallbacks(spark):
    a, p, r = frames(spark)
    decided = decisions.decide(a, p, r)
    got = {
        row.attempt_id: (row.client_id, row.user_id, row.user_email, row.user_name, row.user_role)
        for row in sessions.records_from_decided(decided).collect()
    }
    assert got == EXPECTED_SESSIONS


def test_latest_session_is_last_written_not_signed_in(spark):
    a, p, r = frames(spark)
    latest = sessions.latest_sessions(sessions.session_records(a, p, r))
    assert {row.attempt_id for row in latest.collect()} == EXPECTED_LATEST
    assert {row.client_id for row in latest.collect()} == {"c1", "c2", "c3"}


def test_lookup_counts_matches_and_never_multiplies(spark):
    a, p, _ = frames(spark)
    got = {row.attempt_id: row for row in lookup.lookup_profiles(a, p).collect()}
    assert len(got) == len(EXPECTED_DECISIONS)
    assert got[8].match_count == 2 and got[8].profile_role is None
    assert got[1].match_count == 1 and got[1].profile_full_name == "One"
    assert got[12].match_count == 0
    assert got[10].match_count == 0


def test_email_forms_and_validation(spark):
    a, _, _ = frames(spark)
    got = {row.attempt_id: row for row in attempt_ops.validate_attempts(a).collect()}
    assert got[2].form_value == "B@Example.com" and got[2].input_error is None
    assert got[3].input_error is None
    assert got[17].form_value == "" and got[17].input_error == "missing_credentials"
    assert got[20].input_error == "invalid_email"
    assert got[21].input_error == "invalid_email"
    norms = {row.attempt_id: row.email_norm for row in attempt_ops.normalize_emails(a).collect()}
    assert norms[20] == "a@example.com"
    assert norms[21] == "a@example.com"


def test_missing_profiles_equal_profile_missing_outcome(spark):
    a, p, r = frames(spark)
    missing = {row.attempt_id for row in lookup.missing_profiles(a, p).collect()}
    outcome = {aid for aid, d in EXPECTED_DECISIONS.items() if d[0] == "profile_missing"}
    assert missing == outcome


def test_forced_signouts_and_messages(spark):
    a, p, r = frames(spark)
    d = decisions.classify_attempts(a, p, r)
    signed_out = {row.attempt_id for row in decisions.forced_signouts(d).collect()}
    assert signed_out == {aid for aid, v in EXPECTED_DECISIONS.items() if v[3]}
    templates = spark.createDataFrame(
        [("role_unknown", "Role {detail} has no page."), ("routed", ""), ("auth_error", "{detail}")],
        "outcome string, template string",
    )
    messages = {row.attempt_id: row.message for row in decisions.outcome_messages(d, templates).collect()}
    assert messages[6] == "Role Admin has no page."
    assert messages[1] == ""
    assert messages[14] == ""
    assert messages[12] == ""


def test_result_does_not_depend_on_partitioning(spark):
    a, p, r = frames(spark)
    base = sorted(decisions.classify_attempts(a, p, r).collect())
    shuffled = sorted(decisions.classify_attempts(a.repartition(7), p.repartition(3), r).collect())
    assert base == shuffled


def test_profiles_fixture_has_duplicates_and_null_id():
    ids = [row[0] for row in PROFILES]
    assert ids.count("u8") == 2 and None in ids


def test_routes_may_be_given_as_a_dict(spark):
    a, p, r = frames(spark)
    from_table = sorted(decisions.classify_attempts(a, p, r).collect())
    assert sorted(decisions.classify_attempts(a, p, None).collect()) == from_table
    only_admin = {row.attempt_id: row.outcome for row in decisions.classify_attempts(a, p, {"admin": "admin.html"}).collect()}
    assert only_admin[1] == "role_unknown" and only_admin[3] == "routed"


def test_command_line_finds_only_jobs():
    from access_audit.__main__ import _job

    assert _job("classify_attempts") is not None
    assert _job("latest_sessions_stream") is not None
    assert _job("read_table") is None
    assert _job("no_such_job") is None


def test_decision_properties_on_dirty_data(spark):
    from pyspark.sql import functions as F

    from access_audit.sources.tables import AuditTables
    from conftest import data_dir

    t = AuditTables(spark, data_dir("odd"))
    d = decisions.classify_attempts(t.attempts, t.profiles, t.role_routes).cache()
    distinct_ids = t.attempts.select("attempt_id").distinct().count()
    assert d.count() == distinct_ids == d.select("attempt_id").distinct().count()
    assert d.where(F.col("destination").isNotNull() != (F.col("outcome") == "routed")).count() == 0
    assert d.where(F.col("signed_out") != F.col("outcome").isin(*decisions.SIGNED_OUT)).count() == 0
    assert d.where(F.col("session_written") != F.col("outcome").isin(*decisions.SESSION_WRITTEN)).count() == 0
    assert {r.outcome for r in d.select("outcome").distinct().collect()} <= set(decisions.OUTCOMES)
    missing = {r.attempt_id for r in lookup.missing_profiles(t.attempts, t.profiles).collect()}
    assert missing == {r.attempt_id for r in d.where(F.col("outcome") == "profile_missing").collect()}
    reversed_order = decisions.classify_attempts(t.attempts.orderBy(F.col("attempt_id").desc()).repartition(5), t.profiles, t.role_routes)
    assert sorted(reversed_order.collect()) == sorted(d.collect())
    d.unpersist()
