"""Checks that join the sign-in log with the identity provider's accounts."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.operators.lookup import profile_matches
from access_audit.operators.profiles import role_missing, with_destination


def sign_ins_before_confirmation(authenticated: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Authenticated attempts by accounts whose email was not yet confirmed at the attempt's time."""
    accounts = auth_users.select(F.col("id").alias("_account_id"), "confirmed_at")
    joined = authenticated.join(accounts, F.col("user_id") == F.col("_account_id"), "inner")
    unconfirmed = F.col("confirmed_at").isNull() | (F.col("confirmed_at") > F.col("ts"))
    return joined.where(unconfirmed).select("attempt_id", "ts", "user_id", "confirmed_at")


def dormant_privileged_accounts(current_profiles: DataFrame, authenticated: DataFrame, since: str) -> DataFrame:
    """Current manager and admin profile rows whose user has not authenticated since ``since``.

    ``last_authenticated`` is the user's latest authenticated attempt, NULL if
    none; repeated profile rows stay repeated.
    """
    privileged = current_profiles.where(F.col("id").isNotNull() & F.col("role").isin("manager", "admin"))
    last_seen = authenticated.groupBy(F.col("user_id").alias("_uid")).agg(F.max("ts").alias("last_authenticated"))
    joined = privileged.join(last_seen, F.col("id") == F.col("_uid"), "left")
    dormant = F.col("last_authenticated").isNull() | (F.col("last_authenticated") < F.lit(since).cast("timestamp"))
    return joined.where(dormant).select("id", "role", "last_authenticated")


def blocked_accounts(auth_users: DataFrame, current_profiles: DataFrame, routes: DataFrame, decided: DataFrame) -> DataFrame:
    """Accounts that the sign-in page would turn away today, why, and how often their users were signed out.

    ``decided`` holds user_id, ts and signed_out of each attempt. The sign-outs of a user are counted
    before the join, so that a busy account adds one row.
    """
    matches = with_destination(profile_matches(current_profiles), routes, "profile_role")
    joined = auth_users.select("id", "email").join(matches, F.col("id") == F.col("_match_id"), "left")
    reason = (
        F.when(F.col("match_count").isNull(), "profile_missing")
        .when(F.col("match_count") > 1, "profile_error")
        .when(role_missing(F.col("profile_role")), "role_missing")
        .when(F.col("destination").isNull(), "role_unknown")
    )
    signouts = decided.where("signed_out").groupBy("user_id").agg(F.count(F.lit(1)).alias("signouts"), F.max("ts").alias("last_signout"))
    blocked = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return blocked.join(signouts, F.col("id") == F.col("user_id"), "left").select(
        "id", "email", "reason", F.col("profile_role").alias("role"), F.coalesce("signouts", F.lit(0)).alias("signouts"), "last_signout"
    )


def _same_letters(email: F.Column) -> F.Column:
    """``email`` with A-Z as a-z and all else unchanged; NULL if empty."""
    return F.nullif(F.translate(email, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def account_timeline(auth_users: DataFrame, changes: DataFrame, decided: DataFrame) -> DataFrame:
    """Every event of each account: its creation and confirmation, its profile changes and its sign-in attempts.

    An attempt belongs to the account of its user. One that names no user, such as a rejected
    password, belongs to every account with the email typed. Both are plain equality joins, and
    each attempt takes part in one of them only. ``changes`` must be distinct; ``decided`` is a frame of
    decisions with ``email_norm``.
    """
    nothing = F.lit(None)

    def events(df: DataFrame, id_: str, ts: F.Column, source: str, event: F.Column, ref=nothing, client=nothing, detail=nothing, by_email=False):
        return df.select(
            F.col(id_).alias("id"), ts.alias("ts"), F.lit(source).alias("source"), event.alias("event"), ref.cast("long").alias("ref_id"),
            client.cast("string").alias("client_id"), detail.cast("string").alias("detail"),
            F.lit(by_email).alias("by_email"),
        )

    ids = auth_users.select(F.col("id").alias("_account"))
    emails = auth_users.select(F.col("id").alias("_account"), _same_letters(F.col("email")).alias("_email")).where("_email is not null")
    known = decided.join(ids, F.col("user_id") == F.col("_account"))
    typed = decided.where("user_id is null").withColumn("_typed", _same_letters(F.col("email_norm"))).where("_typed is not null")
    by_email = typed.join(emails, F.col("_typed") == F.col("_email"))
    attempt = (F.col("ts"), "attempt", F.col("outcome"), F.col("attempt_id"), F.col("client_id"), F.col("detail"))
    own_changes = changes.join(ids, F.col("id") == F.col("_account"), "left_semi")
    return (
        events(auth_users, "id", F.col("created_at"), "account", F.lit("created"))
        .unionByName(events(auth_users.where("confirmed_at is not null"), "id", F.col("confirmed_at"), "account", F.lit("confirmed")))
        .unionByName(events(own_changes, "id", F.col("changed_at"), "profile", F.col("op"), F.col("change_id"), detail=F.col("role")))
        .unionByName(events(known, "_account", *attempt))
        .unionByName(events(by_email, "_account", *attempt, by_email=True))
    )
