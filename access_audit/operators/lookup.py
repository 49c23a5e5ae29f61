"""At-most-one profile lookup for each attempt.

The sign-in page asks for the profile of the returned user and accepts zero
or one row; more than one is an error. A plain join would multiply attempts
and ``dropDuplicates`` would hide the fault, so the profile side is first
reduced to one summary row per id holding the number of rows and, when that
number is one, the row's values. The join is then many-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.operators.attempts import distinct_attempts, reaches_lookup, with_input_errors
from access_audit.schemas import ATTEMPT_COLUMNS

MATCH_COLUMNS = ["match_count", "profile_full_name", "profile_email", "profile_role"]


def profile_matches(profiles: DataFrame) -> DataFrame:
    """One row per non-NULL profile id: ``match_count`` and the single row's values.

    Values are NULL unless the id has exactly one row. Map-side partial
    aggregation keeps a hot id from shipping all its rows.
    """
    summary = (
        profiles.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.min(F.struct("full_name", "email", "role")).alias("_row"),
        )
    )
    single = F.col("match_count") == 1
    return summary.select(
        F.col("id").alias("_match_id"),
        "match_count",
        F.when(single, F.col("_row.full_name")).alias("profile_full_name"),
        F.when(single, F.col("_row.email")).alias("profile_email"),
        F.when(single, F.col("_row.role")).alias("profile_role"),
    )


def lookup_key(needs_lookup: F.Column) -> F.Column:
    """The join key of an attempt: its ``user_id`` when it needs a lookup, else a key unique to it.

    Attempts that need no lookup (most failures, whose ``user_id`` is NULL)
    would all hash to one shuffle partition under a NULL key; a key made from
    the ``attempt_id`` spreads them evenly. Joins must still test the
    lookup flag, so such a key never matches a profile.
    """
    spread_key = F.concat(F.lit("\u0000#"), F.col("attempt_id").cast("string"))
    return F.when(needs_lookup, F.col("user_id")).otherwise(spread_key)


def join_matches(
    attempts: DataFrame, matches: DataFrame, needs_lookup: F.Column, extra_condition: F.Column | None = None
) -> DataFrame:
    """Left-join ``matches`` onto the attempts for which ``needs_lookup`` holds.

    Attempts that need no lookup (most failures, whose ``user_id`` is NULL)
    would all hash to one shuffle partition under a NULL key. They get a
    distinct key made from their ``attempt_id`` instead, so they spread evenly;
    the extra join condition keeps them from ever matching. Their
    ``match_count`` is NULL; looked-up attempts without a match get 0.
    ``extra_condition`` narrows the candidates further (a validity interval);
    at most one candidate may satisfy it.
    """
    keyed = attempts.withColumn("_needs_lookup", needs_lookup).withColumn(
        "_lookup_key", lookup_key(F.col("_needs_lookup"))
    )
    condition = (F.col("_lookup_key") == F.col("_match_id")) & F.col("_needs_lookup")
    if extra_condition is not None:
        condition = condition & extra_condition
    joined = keyed.join(matches, condition, "left")
    return joined.withColumn(
        "match_count",
        F.when(F.col("_needs_lookup"), F.coalesce(F.col("match_count"), F.lit(0))).cast("long"),
    ).drop("_lookup_key", "_match_id", "_needs_lookup")


def lookup_profiles(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each attempt with ``match_count`` and the matched profile's values when it is 1.

    Never drops or multiplies attempts; a NULL ``user_id`` counts 0 matches.
    """
    ids = distinct_attempts(attempts, ["attempt_id", "user_id"])
    joined = join_matches(ids, profile_matches(profiles), F.col("user_id").isNotNull())
    return joined.select(
        "attempt_id",
        "user_id",
        F.coalesce(F.col("match_count"), F.lit(0)).cast("long").alias("match_count"),
        "profile_full_name",
        "profile_email",
        "profile_role",
    )


def missing_profiles(attempts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Authenticated attempts with no profile-request error whose user has no profile row."""
    checked = with_input_errors(distinct_attempts(attempts))
    candidates = checked.where(reaches_lookup() & F.col("profile_error").isNull())
    ids = profiles.select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull())
    return candidates.join(ids, F.col("user_id") == F.col("_pid"), "left_anti").select(*ATTEMPT_COLUMNS)
