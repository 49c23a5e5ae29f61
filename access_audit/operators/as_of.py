"""Decisions against the profiles in force at each attempt's own time.

The snapshot-based decision judges old attempts by the snapshot's roles. Here
an attempt at ``ts`` is matched against the snapshot with exactly the changes
whose ``changed_at <= ts`` applied: if its user has such a change, the last
one decides (an insert or update is one matching row, a delete none);
otherwise the snapshot rows of the user decide, as in the snapshot decision.

Finding "the last change at or before ts" is an as-of join, which Spark has
no operator for. It is done in linear time: the attempts and the changes are
put in one relation, cut by (user, hour), and a running "last change so far"
window walks each cut in time order. An attempt whose hour holds no earlier
change takes the last change of the user's previous hours from a narrow
one-row-per-(user, hour) carry table, which also brings the user's snapshot rows.
No attempt is ever paired with more than one change, however many changes one user
has, and a hot user is spread over one task per hour.

The attempts themselves move between machines once: the copies of an attempt have the same
user and hour, so they meet, and are removed, where the walk takes place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from access_audit.functions.time import MICROS_PER_HOUR, seconds_between
from access_audit.operators.attempts import ERROR_TEXTS, checked_copies, reaches_lookup
from access_audit.operators.changes import UPSERT_OPS, distinct_changes
from access_audit.operators.decisions import with_outcome, with_route
from access_audit.operators.lookup import lookup_key, profile_matches
from access_audit.runtime import deal, tasks_for
from access_audit.schemas import DECISION_COLUMNS

# The attempt columns that a full decision shows, besides those that every decision needs.
DECIDING_COLUMNS = ["client_id", *ERROR_TEXTS]

_CHANGE_FIELDS = ["changed_at", "change_id", "op", "full_name", "email", "role"]


def changes_per_instant(changes: DataFrame) -> DataFrame:
    """Distinct changes with one row per (id, changed_at): the one with the greatest change_id.

    Changes of one id at the same instant take effect together, so only the
    last of them can ever be in force.
    """
    latest = F.max(F.struct(*_CHANGE_FIELDS[1:])).alias("_c")
    return (
        distinct_changes(changes)
        .groupBy("id", "changed_at")
        .agg(latest)
        .select("id", "changed_at", *[F.col(f"_c.{c}").alias(c) for c in _CHANGE_FIELDS[1:]])
    )


def with_change_in_force(
    keyed: DataFrame,
    changes: DataFrame,
    matches: DataFrame | None = None,
    bucket_micros: int = MICROS_PER_HOUR,
    tasks: int | None = None,
) -> DataFrame:
    """Distinct rows of ``keyed`` with ``_in_force``: the last change of ``_key`` with changed_at <= ts, as a struct, or NULL.

    ``keyed`` holds the attempts with a ``_key`` column (the user id, or a
    key that matches no profile) and a ``_needs_lookup`` flag; ``changes``
    comes from :func:`changes_per_instant`. With ``matches``, from
    :func:`access_audit.operators.lookup.profile_matches`, each row also gets the match of its key.
    ``tasks`` is the number of partitions to work in, see :func:`access_audit.runtime.tasks_for`.
    """
    bucket = F.floor(F.unix_micros(F.col("_t")) / F.lit(bucket_micros)).cast("long")
    left = keyed.withColumn("_t", F.col("ts")).withColumn("_is_change", F.lit(False))
    right = changes.select(
        F.col("id").alias("_key"),
        F.col("changed_at").alias("_t"),
        F.lit(True).alias("_is_change"),
        F.struct(*_CHANGE_FIELDS).alias("_change"),
    )
    both = left.unionByName(right, allowMissingColumns=True).withColumn("_bucket", bucket)
    # Dealt out once, for removing copies, for the walk and for the join with what came before.
    both = deal(both, tasks, "_key", "_bucket").distinct()
    # At the same instant a change comes first: it applies to attempts with ts >= changed_at.
    so_far = (
        Window.partitionBy("_key", "_bucket")
        .orderBy(F.col("_t"), F.col("_is_change").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    walked = both.withColumn("_local", F.last("_change", ignorenulls=True).over(so_far))
    attempts_walked = walked.where(~F.col("_is_change"))

    last_of_bucket = right.withColumn("_bucket", bucket).groupBy("_key", "_bucket").agg(F.max("_change").alias("_last"))
    attempt_buckets = left.where(F.col("_needs_lookup")).select("_key", bucket.alias("_bucket"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        deal(last_of_bucket.unionByName(attempt_buckets, allowMissingColumns=True), tasks, "_key")
        .groupBy("_key", "_bucket")
        .agg(F.max("_last").alias("_last"))
        .select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    )
    brought = F.col("_carry").isNotNull()
    if matches is not None:
        carry = carry.join(matches.withColumnRenamed("_match_id", "_key"), "_key", "left")
        brought = brought | F.col("match_count").isNotNull()
    resolved = attempts_walked.join(carry.where(brought), ["_key", "_bucket"], "left")
    in_force = F.when(F.col("_needs_lookup"), F.coalesce("_local", "_carry"))
    return resolved.withColumn("_in_force", in_force).drop(
        "_t", "_is_change", "_change", "_bucket", "_local", "_carry"
    )


def _look_up(
    checked: DataFrame, profiles: DataFrame, changes: DataFrame, bucket_micros: int = MICROS_PER_HOUR, tasks: int | None = None
) -> DataFrame:
    """Distinct checked attempts with the snapshot's match of their user, and the change ``_in_force`` at their time."""
    keyed = checked.withColumn("_needs_lookup", reaches_lookup()).withColumn("_key", lookup_key(F.col("_needs_lookup")))
    joined = with_change_in_force(keyed, changes_per_instant(changes), profile_matches(profiles), bucket_micros, tasks)
    count = F.when(F.col("_needs_lookup"), F.coalesce(F.col("match_count"), F.lit(0))).cast("long")
    return joined.withColumn("match_count", count).drop("_key", "_needs_lookup")


def _apply_change_in_force(looked_up: DataFrame) -> DataFrame:
    """The match as of each attempt's time: that of the change in force, else the snapshot's."""
    changed = F.col("_in_force").isNotNull()
    exists = F.col("_in_force.op").isin(*UPSERT_OPS).cast("long")
    values = {f"profile_{c}": F.when(changed, F.col(f"_in_force.{c}")).otherwise(F.col(f"profile_{c}")) for c in ("full_name", "email", "role")}
    return looked_up.withColumns({"match_count": F.when(changed, exists).otherwise(F.col("match_count")), **values}).drop("_in_force")


def decide_as_of(
    attempts: DataFrame,
    profiles: DataFrame,
    changes: DataFrame,
    routes,
    bucket_micros: int = MICROS_PER_HOUR,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`access_audit.operators.decisions.decide`, with the profiles in force at each attempt."""
    checked = checked_copies(attempts, None if keep is None else ["ts", *keep])
    return decide_checked_as_of(checked, profiles, changes, routes, bucket_micros, tasks_for(attempts))


def decide_checked_as_of(
    checked: DataFrame,
    profiles: DataFrame,
    changes: DataFrame,
    routes,
    bucket_micros: int = MICROS_PER_HOUR,
    tasks: int | None = None,
) -> DataFrame:
    """Decide attempts whose ``input_error`` is known by the profiles in force at each; copies count once."""
    looked_up = _look_up(checked, profiles, changes, bucket_micros, tasks)
    return with_outcome(with_route(_apply_change_in_force(looked_up), routes))


def classify_attempts_as_of(attempts: DataFrame, profiles: DataFrame, changes: DataFrame, routes: DataFrame) -> DataFrame:
    """One decision per distinct attempt, judged by the profiles in force at its time."""
    return decide_as_of(attempts, profiles, changes, routes, keep=DECIDING_COLUMNS).select(*DECISION_COLUMNS)


def outcome_diff(attempts: DataFrame, profiles: DataFrame, changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Attempts whose outcome, detail or destination changes when the profiles of their own time decide, not the snapshot.

    Both decisions are taken on the same row, so the attempts are read and looked up once.
    Errors of the provider are the same in both, so their texts need not be moved.
    """
    decided = ["outcome", "detail", "destination"]
    looked_up = _look_up(checked_copies(attempts, ["ts", "profile_error"]), profiles, changes, tasks=tasks_for(attempts))
    snapshot = with_outcome(with_route(looked_up, routes)).withColumns({f"snapshot_{c}": F.col(c) for c in decided})
    as_of = with_outcome(with_route(_apply_change_in_force(snapshot.drop(*decided, "profile_destination")), routes))
    same = [F.col(c).eqNullSafe(F.col(f"snapshot_{c}")) for c in decided]
    return as_of.where(~(same[0] & same[1] & same[2])).select(
        "attempt_id", "ts", "user_id", "snapshot_outcome", F.col("outcome").alias("as_of_outcome"),
        "snapshot_detail", F.col("detail").alias("as_of_detail"),
    )


def time_to_first_sign_in(auth_users: DataFrame, decisions: DataFrame, span_start: str, span_end: str) -> DataFrame:
    """For accounts created in [span_start, span_end): first routed sign-in and the delay in seconds."""
    created = auth_users.where(
        (F.col("created_at") >= F.lit(span_start).cast("timestamp"))
        & (F.col("created_at") < F.lit(span_end).cast("timestamp"))
    ).select("id", "created_at")
    first = (
        decisions.where(F.col("outcome") == "routed")
        .groupBy("user_id")
        .agg(F.min("ts").alias("first_routed"))
    )
    joined = created.join(first, F.col("id") == F.col("user_id"), "left")
    return joined.select(
        "id", "created_at", "first_routed", seconds_between(F.col("first_routed"), F.col("created_at")).alias("seconds")
    )


def role_change_signins(escalations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each role escalation with the user's first routed sign-in at or after it, if there is one.

    Every sign-in is tied to the last escalation before it only; an escalation
    without a sign-in of its own takes the first one of the user's later
    escalations. ``known_client`` tells whether the user had been routed on that
    client before the change.
    """
    users = escalations.select(F.col("id").alias("user_id")).distinct()
    routed = decisions.where(F.col("outcome") == "routed").join(users, "user_id", "left_semi")
    # One row for each user and instant, in the form of a profile change without values.
    instants = escalations.groupBy("id", "changed_at").agg(F.max("change_id").alias("change_id")).select(
        "*", *[F.lit(None).cast("string").alias(c) for c in _CHANGE_FIELDS[2:]]
    )
    keyed = routed.withColumn("_key", F.col("user_id")).withColumn("_needs_lookup", F.lit(True))
    own = (
        with_change_in_force(keyed, instants)
        .where(F.col("_in_force").isNotNull())
        .groupBy(F.col("user_id").alias("id"), F.col("_in_force.changed_at").alias("changed_at"))
        .agg(F.min(F.struct("ts", "attempt_id", "client_id", "destination")).alias("_own"))
    )
    onwards = Window.partitionBy("id").orderBy("changed_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = escalations.join(own, ["id", "changed_at"], "left").withColumn("_first", F.min("_own").over(onwards))
    first_use = routed.groupBy(F.col("user_id").alias("id"), "client_id").agg(F.min("ts").alias("_first_use"))
    return (
        found.select("change_id", "id", "changed_at", "old_role", "new_role", "_first.attempt_id", "_first.ts", "_first.client_id", "_first.destination")
        .join(first_use, ["id", "client_id"], "left")
        .select(
            "change_id", "id", "changed_at", "old_role", "new_role", "attempt_id", "ts", "client_id", "destination",
            (F.col("_first_use") < F.col("changed_at")).alias("known_client"),
        )
    )
