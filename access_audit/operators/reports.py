"""Dashboard figures built on the decisions and the authenticated attempts.

Every report is a grouped aggregation with map-side partial aggregation, so
hot clients and users are combined before the shuffle. Distinct counts are
computed as a two-step aggregation (first per (group, value), then per
group) rather than by collecting value sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from access_audit.functions import time as t

TOP_N = 20


def _count() -> F.Column:
    return F.count(F.lit(1))


def outcome_counts_by_day(decisions: DataFrame) -> DataFrame:
    """Decisions per (UTC day, outcome)."""
    return decisions.groupBy(t.utc_date(F.col("ts")).alias("day"), "outcome").agg(_count().alias("attempts"))


def outcome_counts_by_client(decisions: DataFrame) -> DataFrame:
    """Decisions per (client, outcome)."""
    return decisions.groupBy("client_id", "outcome").agg(_count().alias("attempts"))


def _ranked_top(df: DataFrame, order: list[F.Column], n: int) -> DataFrame:
    # orderBy + limit plans as a distributed top-k (each partition keeps its
    # best n); numbering the n survivors is a window over at most n rows.
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_failing_clients(decisions: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` clients with the most unsuccessful attempts, ties by client id."""
    per_client = decisions.groupBy("client_id").agg(
        F.sum(F.when(F.col("outcome") != "routed", 1).otherwise(0)).cast("long").alias("failed"),
        _count().alias("total"),
    )
    ranked = _ranked_top(
        per_client.where(F.col("failed") >= 1), [F.col("failed").desc(), F.col("client_id").asc()], n
    )
    return ranked.select("rank", "client_id", "failed", "total")


def top_forced_signout_users(signouts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` users most often signed out right after authenticating."""
    per_user = signouts.groupBy("user_id").agg(_count().alias("signouts"))
    ranked = _ranked_top(per_user, [F.col("signouts").desc(), F.col("user_id").asc()], n)
    return ranked.select("rank", "user_id", "signouts")


def _routed(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome") == "routed")


def daily_active_users(decisions: DataFrame) -> DataFrame:
    """Distinct successfully signed-in users per UTC day."""
    per_user = _routed(decisions).select(t.utc_date(F.col("ts")).alias("day"), "user_id").distinct()
    return per_user.groupBy("day").agg(_count().alias("users"))


def destination_counts_by_day(decisions: DataFrame) -> DataFrame:
    """Successful sign-ins per (UTC day, start page)."""
    return (
        _routed(decisions)
        .groupBy(t.utc_date(F.col("ts")).alias("day"), "destination")
        .agg(_count().alias("attempts"))
    )


def signout_rate_by_role(decided: DataFrame) -> DataFrame:
    """Per stored role of the one matched profile: attempts and forced sign-outs.

    ``decided`` is the frame of :func:`access_audit.operators.decisions.decide`.
    """
    found_one = decided.where(F.col("outcome").isin("role_missing", "role_unknown", "routed"))
    return found_one.groupBy(F.col("profile_role").alias("role")).agg(
        _count().alias("attempts"),
        F.sum(F.when(F.col("signed_out"), 1).otherwise(0)).cast("long").alias("signed_out"),
    )


def attempts_hour_weekday(decisions: DataFrame) -> DataFrame:
    """Load and failures per (ISO weekday, hour), both in UTC."""
    return decisions.groupBy(
        t.utc_iso_weekday(F.col("ts")).alias("weekday"), t.utc_hour(F.col("ts")).alias("hour")
    ).agg(
        _count().alias("attempts"),
        F.sum(F.when(F.col("outcome") != "routed", 1).otherwise(0)).cast("long").alias("failed"),
    )


def first_last_sign_in(decisions: DataFrame) -> DataFrame:
    """Per user: first and last successful sign-in and how many there were."""
    return _routed(decisions).groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), _count().alias("routed")
    )


def user_client_counts(authenticated: DataFrame) -> DataFrame:
    """Per authenticated user: distinct clients and attempts."""
    per_pair = authenticated.groupBy("user_id", "client_id").agg(_count().alias("n"))
    return per_pair.groupBy("user_id").agg(
        _count().alias("clients"), F.sum("n").cast("long").alias("attempts")
    )


def auth_error_counts(attempts: DataFrame) -> DataFrame:
    """Per provider error text: attempts and distinct clients. ``attempts`` must be distinct attempts."""
    errors = attempts.where(F.col("auth_error").isNotNull())
    per_pair = errors.groupBy("auth_error", "client_id").agg(_count().alias("n"))
    return per_pair.groupBy("auth_error").agg(
        F.sum("n").cast("long").alias("attempts"), _count().alias("clients")
    )


def exception_signatures(attempts: DataFrame) -> DataFrame:
    """Unexpected failures grouped by the first line of the exception text."""
    failures = attempts.where(F.col("exception").isNotNull())
    signature = F.substring_index(F.col("exception"), "\n", 1)
    return failures.groupBy(signature.alias("signature")).agg(
        _count().alias("attempts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def credential_stuffing_emails(decided: DataFrame, min_clients: int = 3) -> DataFrame:
    """Normalised emails rejected by the provider from ``min_clients`` or more clients."""
    rejected = decided.where(F.col("outcome") == "auth_error")
    per_pair = rejected.groupBy("email_norm", "client_id").agg(_count().alias("n"))
    return (
        per_pair.groupBy("email_norm")
        .agg(_count().alias("clients"), F.sum("n").cast("long").alias("failures"))
        .where(F.col("clients") >= min_clients)
    )
