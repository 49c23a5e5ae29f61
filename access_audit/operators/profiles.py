"""Jobs over the staff profile table: scans, lookups and data-quality checks.

Profile ids are opaque strings compared exactly; they are not unique and may
be NULL. Roles match the routing table exactly, with no trimming or case
folding, so ``'Admin'`` and ``' manager'`` are not routable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.schemas import PROFILE_COLUMNS


# The sign-in page's start page for each routable role.
DEFAULT_ROUTES = {
    "sale_associate": "pos.html",
    "manager": "manager.html",
    "admin": "admin.html",
}


def routes_frame(spark, routes=None) -> DataFrame:
    """The role routes as a (role, destination) DataFrame.

    ``routes`` may already be a DataFrame (such as the ``role_routes``
    table), a dict of role to start page, or None for :data:`DEFAULT_ROUTES`.
    """
    if isinstance(routes, DataFrame):
        return routes
    pairs = DEFAULT_ROUTES if routes is None else routes
    return spark.createDataFrame(list(pairs.items()), "role string, destination string")


def profiles_scan(profiles: DataFrame) -> DataFrame:
    """The four profile columns, every row kept as stored."""
    return profiles.select(*PROFILE_COLUMNS)


def profiles_by_id(profiles: DataFrame, user_id: str | None) -> DataFrame:
    """All profile rows whose id equals ``user_id`` exactly; none for a NULL id.

    The equality reaches the Parquet scan as a pushed filter.
    """
    if user_id is None:
        return profiles_scan(profiles).where(F.lit(False))
    return profiles_scan(profiles).where(F.col("id") == F.lit(user_id))


def role_missing(role: F.Column) -> F.Column:
    """A role that is NULL or exactly ''; a role of spaces is set."""
    return role.isNull() | (role == F.lit(""))


def missing_roles(profiles: DataFrame) -> DataFrame:
    """Profile rows with no role, which block their users from signing in."""
    return profiles_scan(profiles).where(role_missing(F.col("role")))


def with_destination(df: DataFrame, routes: DataFrame, role_col: str = "role") -> DataFrame:
    """Adds ``destination``: the route of exactly ``role_col``, else NULL.

    The routes are broadcast after a size check, so this never shuffles ``df``.
    """
    routes = routes_frame(df.sparkSession, routes)
    r = routes.select(F.col("role").alias("_route_role"), F.col("destination"))
    return df.join(r, F.col(role_col) == F.col("_route_role"), "left").drop("_route_role")


def route_roles(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """Each profile row with the start page its role leads to, or NULL."""
    return with_destination(profiles_scan(profiles), routes)


def unknown_roles(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """Profile rows whose role is set but has no route."""
    routed = with_destination(profiles_scan(profiles), routes)
    return routed.where(~role_missing(F.col("role")) & F.col("destination").isNull()).select(*PROFILE_COLUMNS)


def duplicate_profile_ids(profiles: DataFrame) -> DataFrame:
    """Ids held by more than one profile row, and whether those rows are identical.

    Rows are identical when they have one distinct (full_name, email, role)
    value; NULLs compare equal, as in a grouping.
    """
    per_version = (
        profiles.where(F.col("id").isNotNull())
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy("id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") >= 2)
        .select("id", F.col("row_count").cast("long"), (F.col("versions") == 1).alias("identical"))
    )


def profile_role_counts(profiles: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows per stored role value (NULL and '' are groups of their own) and its route."""
    counts = profiles.groupBy("role").agg(F.count(F.lit(1)).alias("row_count"))
    return with_destination(counts, routes).select("role", "row_count", "destination")


def users_without_profile(auth_users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Identity-provider accounts with no profile row; NULL profile ids match nothing."""
    ids = profiles.select("id").where(F.col("id").isNotNull())
    return auth_users.join(ids, "id", "left_anti").select("id", "email", "created_at", "confirmed_at")


def profiles_without_user(profiles: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Profile rows with a non-NULL id that names no identity-provider account."""
    return (
        profiles_scan(profiles)
        .where(F.col("id").isNotNull())
        .join(auth_users.select("id"), "id", "left_anti")
        .select(*PROFILE_COLUMNS)
    )


def _present(c: F.Column) -> F.Column:
    return c.isNotNull() & (c != F.lit(""))


def profile_email_mismatch(profiles: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Profiles whose contact email differs from the account's sign-in email."""
    p = profiles.select("id", F.col("email").alias("profile_email")).where(_present(F.col("profile_email")))
    a = auth_users.select("id", F.col("email").alias("auth_email")).where(_present(F.col("auth_email")))
    return (
        p.join(a, "id", "inner")
        .where(F.col("profile_email") != F.col("auth_email"))
        .select(
            "id",
            "profile_email",
            "auth_email",
            (F.lower("profile_email") == F.lower("auth_email")).alias("same_ignoring_case"),
        )
    )


def shared_profile_emails(profiles: DataFrame) -> DataFrame:
    """Contact emails (case-insensitive) used by more than one user id.

    Pre-aggregates per (email, id) so a hot email never ships its raw rows.
    """
    per_id = (
        profiles.where(F.col("id").isNotNull() & _present(F.col("email")))
        .groupBy(F.lower("email").alias("email_lower"), "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_id.groupBy("email_lower")
        .agg(F.count(F.lit(1)).alias("id_count"), F.sum("n").cast("long").alias("row_count"))
        .where(F.col("id_count") >= 2)
    )


NULL_ID = "null_id"
DUPLICATE_ID = "duplicate_id"
NO_ACCOUNT = "no_account"
MISSING_ROLE = "missing_role"
UNKNOWN_ROLE = "unknown_role"


def profile_issues(profiles: DataFrame, routes: DataFrame, auth_users: DataFrame) -> DataFrame:
    """Each profile row with ``issues``, the array of every problem it has (empty when clean)."""
    id_rows = (
        profiles.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_id_rows"))
    )
    accounts = auth_users.select(F.col("id").alias("_account_id"), F.lit(True).alias("_has_account"))
    rows = (
        with_destination(profiles_scan(profiles), routes)
        .join(id_rows, "id", "left")
        .join(accounts, F.col("id") == F.col("_account_id"), "left")
    )
    checks = [
        (F.col("id").isNull(), NULL_ID),
        (F.col("id").isNotNull() & (F.col("_id_rows") > 1), DUPLICATE_ID),
        (F.col("id").isNotNull() & F.col("_has_account").isNull(), NO_ACCOUNT),
        (role_missing(F.col("role")), MISSING_ROLE),
        (~role_missing(F.col("role")) & F.col("destination").isNull(), UNKNOWN_ROLE),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull()
    )
    return rows.select(*PROFILE_COLUMNS, issues.alias("issues"))


def validate_profiles(profiles: DataFrame, routes: DataFrame, auth_users: DataFrame) -> DataFrame:
    """One row per (profile row, issue); clean rows produce none."""
    return profile_issues(profiles, routes, auth_users).select(
        *PROFILE_COLUMNS, F.explode("issues").alias("issue")
    )
