"""Browser sessions written by sign-in attempts.

The page stores the user's id, email, name and role in the browser *before*
it checks the role against the routes, and nothing removes them later. So an
attempt that ends in ``role_unknown`` still overwrites the stored session,
and "latest session" means last written, not signed in now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.functions.time import MICROS_PER_HOUR
from access_audit.operators.profiles import routes_frame
from access_audit.operators.sequence import ordered_neighbours
from access_audit.schemas import SESSION_COLUMNS


# Attempt columns that session records need besides the decision.
SESSION_INPUTS = ["ts", "client_id", "user_email"]


def _non_empty(c: F.Column) -> F.Column:
    return F.nullif(c, F.lit(""))


def session_records(attempts: DataFrame, profiles: DataFrame, routes) -> DataFrame:
    """One session row per distinct attempt that writes a session (outcome role_unknown or routed)."""
    from access_audit.operators.decisions import decide

    return records_from_decided(decide(attempts, profiles, routes, keep=SESSION_INPUTS))


def records_from_decided(decided: DataFrame) -> DataFrame:
    """Session rows of an already decided frame, with the page's fallbacks.

    ``decided`` is the frame of :func:`access_audit.operators.decisions.decide`.
    The email falls back from the provider's to the profile's to ''; the
    typed email is never used.
    """
    return decided.where(F.col("session_written")).select(
        "attempt_id",
        "ts",
        "client_id",
        "user_id",
        F.coalesce(_non_empty(F.col("user_email")), _non_empty(F.col("profile_email")), F.lit("")).alias(
            "user_email"
        ),
        F.coalesce(F.col("profile_full_name"), F.lit("")).alias("user_name"),
        F.col("profile_role").alias("user_role"),
    )


def _latest_struct() -> F.Column:
    # Structs compare field by field, so the maximum is the record with the
    # greatest (ts, attempt_id); attempt ids are unique, so ties end there.
    ordered = ["ts", "attempt_id"] + [c for c in SESSION_COLUMNS if c not in ("ts", "attempt_id")]
    return F.max(F.struct(*ordered)).alias("_latest")


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """The last session written on each client, by (ts, attempt_id).

    A grouped maximum rather than a window: map-side partial aggregation
    reduces a hot store terminal to one row per input split before the
    shuffle, so no task ever holds all of one client's sessions.
    """
    return sessions.groupBy("client_id").agg(_latest_struct()).select(
        *[F.col(f"_latest.{c}").alias(c) for c in SESSION_COLUMNS]
    )


def stale_role_sessions(latest: DataFrame, routes: DataFrame) -> DataFrame:
    """Latest sessions whose stored role has no route."""
    routes = routes_frame(latest.sparkSession, routes)
    routable = routes.select(F.col("role").alias("_route_role"))
    return latest.join(routable, F.col("user_role") == F.col("_route_role"), "left_anti").select(*SESSION_COLUMNS)


def shared_clients(sessions: DataFrame) -> DataFrame:
    """Clients holding sessions of two or more distinct users.

    Pre-aggregates per (client, user) so a store terminal's rows are
    combined map-side before the per-client count.
    """
    per_user = sessions.groupBy("client_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("n").cast("long").alias("sessions"))
        .where(F.col("users") >= 2)
    )


def session_overwrites(sessions: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Sessions that replaced another user's session on the same client.

    Records are ordered per client by (ts, attempt_id); a client's first
    record has no predecessor. Late rows take their place by ``ts``. The walk
    is split into time buckets so a hot store terminal is spread over many
    tasks (see :mod:`access_audit.operators.sequence`).
    """
    walked = ordered_neighbours(
        sessions.select("client_id", "attempt_id", "ts", "user_id"),
        keys=["client_id"],
        ts="ts",
        tiebreak="attempt_id",
        payload=["user_id"],
        bucket_micros=bucket_micros,
    )
    return walked.where(F.col("_prev").isNotNull() & (F.col("_prev.user_id") != F.col("user_id"))).select(
        "client_id", "attempt_id", "ts", F.col("_prev.user_id").alias("previous_user_id"), "user_id"
    )


def sessions_by_user(sessions: DataFrame) -> DataFrame:
    """Per user, the clients that still hold the user's session, and those of them that others used too.

    One aggregation per client finds both the last session and whether more
    than one user wrote there. ``shared`` is empty, not NULL, when there are none.
    """
    per_client = sessions.groupBy("client_id").agg(
        F.max(F.struct("ts", "attempt_id", "user_id")).alias("_last"),
        (F.min("user_id") != F.max("user_id")).alias("_shared"),
    )
    return per_client.groupBy(F.col("_last.user_id").alias("user_id")).agg(
        F.sort_array(F.collect_list("client_id")).alias("clients"),
        F.sort_array(F.collect_list(F.when(F.col("_shared"), F.col("client_id")))).alias("shared"),
    )
