"""The sign-in decision: what happened to each attempt, why, and where it led.

The page runs a fixed sequence of guards; the first that fails decides the
outcome. Here the sequence is one ordered ``CASE WHEN`` over a single
many-to-one join of the attempts with the per-id profile summary, so every
attempt is decided in one pass with no union of branches.

The profiles are a snapshot: old attempts are judged by the roles in that
snapshot, not by the roles at the time of the attempt. Use
:func:`access_audit.operators.as_of.decide_as_of` for the latter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.operators.attempts import checked_attempts, checked_copies, reaches_lookup
from access_audit.operators.lookup import join_matches, profile_matches
from access_audit.operators.profiles import role_missing, with_destination
from access_audit.schemas import DECISION_COLUMNS

# Outcome names, in the order the page checks them.
OUTCOMES = [
    "invalid_email",
    "missing_credentials",
    "unexpected_error",
    "auth_error",
    "no_user",
    "profile_error",
    "profile_missing",
    "role_missing",
    "role_unknown",
    "routed",
]
SIGNED_OUT = ["profile_error", "profile_missing", "role_missing", "role_unknown"]
SESSION_WRITTEN = ["role_unknown", "routed"]
MULTIPLE_PROFILES = "multiple profiles"


def outcome_column() -> F.Column:
    """The first failing guard, given the lookup columns of :func:`decide`."""
    return (
        F.when(F.col("input_error").isNotNull(), F.col("input_error"))
        .when(F.col("exception").isNotNull(), F.lit("unexpected_error"))
        .when(F.col("auth_error").isNotNull(), F.lit("auth_error"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("profile_error").isNotNull() | (F.col("match_count") > 1), F.lit("profile_error"))
        .when(F.col("match_count") == 0, F.lit("profile_missing"))
        .when(role_missing(F.col("profile_role")), F.lit("role_missing"))
        .when(F.col("profile_destination").isNull(), F.lit("role_unknown"))
        .otherwise(F.lit("routed"))
    )


def with_outcome(looked_up: DataFrame) -> DataFrame:
    """Adds outcome, detail, destination, signed_out and session_written."""
    outcome = F.col("outcome")
    detail = (
        F.when(outcome == "unexpected_error", F.col("exception"))
        .when(outcome == "auth_error", F.col("auth_error"))
        .when(outcome == "profile_error", F.coalesce(F.col("profile_error"), F.lit(MULTIPLE_PROFILES)))
        .when(outcome == "role_unknown", F.col("profile_role"))
    )
    return (
        looked_up.withColumn("outcome", outcome_column())
        .withColumn("detail", detail)
        .withColumn("destination", F.when(outcome == "routed", F.col("profile_destination")))
        .withColumn("signed_out", outcome.isin(*SIGNED_OUT))
        .withColumn("session_written", outcome.isin(*SESSION_WRITTEN))
    )


def decide(
    attempts: DataFrame, profiles: DataFrame, routes: DataFrame, keep: Sequence[str] | None = None, copies: bool = False
) -> DataFrame:
    """Every distinct attempt with its checks, lookup and decision columns.

    This is the shared frame behind the decisions, the session records and
    every report built on them. ``keep`` names the attempt columns that are needed
    besides the outcome, all by default; ``detail`` is '' for an error whose text is not
    among them (see :func:`access_audit.operators.attempts.checked_copies`). With ``copies``
    redelivered copies stay, for a caller that removes them later, from narrower rows.
    """
    checked = checked_copies(attempts, keep) if copies else checked_attempts(attempts, keep)
    joined = join_matches(checked, profile_matches(profiles), reaches_lookup())
    return with_outcome(with_route(joined, routes))


def with_route(looked_up: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds ``profile_destination``, the route of the matched profile's role.

    The routes are joined after the lookup, as a size-checked broadcast on
    the attempt side. Joining them into the profile summary first would hide
    the summary's size from the planner (a join's estimate is the product of
    its inputs) and cost the summary its broadcast.
    """
    return with_destination(looked_up, routes, "profile_role").withColumnRenamed("destination", "profile_destination")


def classify_attempts(attempts: DataFrame, profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """Exactly one decision row per distinct attempt."""
    return decide(attempts, profiles, routes).select(*DECISION_COLUMNS)


def forced_signouts(decisions: DataFrame) -> DataFrame:
    """Decisions where an authenticated user was signed out again by the page."""
    return decisions.where(F.col("signed_out")).select(*DECISION_COLUMNS)


def outcome_messages(decisions: DataFrame, templates: DataFrame) -> DataFrame:
    """Each decision with the message the page would show.

    ``{detail}`` in the outcome's template is replaced by the detail, a NULL
    detail read as ''. The template table is broadcast after a size check.
    """
    t = templates.select(F.col("outcome").alias("_t_outcome"), F.col("template"))
    joined = decisions.join(t, F.col("outcome") == F.col("_t_outcome"), "left")
    message = F.replace(
        F.coalesce(F.col("template"), F.lit("")),
        F.lit("{detail}"),
        F.coalesce(F.col("detail"), F.lit("")),
    )
    return joined.select("attempt_id", "outcome", "detail", message.alias("message"))
