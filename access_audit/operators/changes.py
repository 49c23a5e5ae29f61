"""The profile change feed: cleaning, merging into the snapshot, history.

A change carries the full row image after it (all NULL for a delete). For
each profile id the last change by (changed_at, change_id) decides the row:
after an insert or update exactly one row holds the change's values, after a
delete there is none. Snapshot rows of ids without changes, NULL-id rows
included, stay as they are with their repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.operators.sequence import ordered_neighbours
from access_audit.schemas import CHANGE_COLUMNS, PROFILE_COLUMNS

OPS = ["insert", "update", "delete"]
UPSERT_OPS = ["insert", "update"]

# Access level of each routable role; any other value is 0.
ROLE_LEVELS = {"sale_associate": 1, "manager": 2, "admin": 3}


def change_is_wellformed() -> F.Column:
    return (
        F.col("change_id").isNotNull()
        & F.col("changed_at").isNotNull()
        & F.col("id").isNotNull()
        & F.coalesce(F.col("op").isin(*OPS), F.lit(False))
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Well-formed changes, one row per ``change_id`` (redeliveries are identical copies)."""
    return changes.select(*CHANGE_COLUMNS).where(change_is_wellformed()).dropDuplicates(["change_id"])


def last_changes(changes: DataFrame) -> DataFrame:
    """Per id, the deciding change: greatest (changed_at, change_id).

    ``changes`` must already be distinct. A grouped maximum of a struct, so a
    hot id is reduced map-side.
    """
    latest = F.max(F.struct("changed_at", "change_id", "op", "full_name", "email", "role")).alias("_last")
    return changes.groupBy("id").agg(latest).select(
        "id", *[F.col(f"_last.{c}").alias(c) for c in ["changed_at", "change_id", "op", "full_name", "email", "role"]]
    )


def merge_changes(profiles: DataFrame, deciding: DataFrame) -> DataFrame:
    """The snapshot with each id's deciding change applied (a multiset of profile rows)."""
    changed_ids = deciding.select(F.col("id").alias("_changed_id"))
    untouched = profiles.select(*PROFILE_COLUMNS).join(
        changed_ids, F.col("id") == F.col("_changed_id"), "left_anti"
    )
    upserted = deciding.where(F.col("op").isin(*UPSERT_OPS)).select(*PROFILE_COLUMNS)
    return untouched.unionByName(upserted)


def apply_profile_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """The profile table brought up to date with the whole change feed."""
    return merge_changes(profiles, last_changes(distinct_changes(changes)))


def profiles_as_of(profiles: DataFrame, changes: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The profile table as it stood at ``at``: the snapshot plus changes with changed_at <= at."""
    upto = distinct_changes(changes).where(F.col("changed_at") <= F.lit(at).cast("timestamp"))
    return merge_changes(profiles, last_changes(upto))


def role_level(role: F.Column) -> F.Column:
    level = F.lit(0)
    for name, value in ROLE_LEVELS.items():
        level = F.when(role == F.lit(name), F.lit(value)).otherwise(level)
    return level


def role_escalations(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Inserts and updates that raise an id's access level to manager or above.

    The old role is the role of the id's previous change (NULL after a
    delete); before the first change it is the snapshot role when the
    snapshot holds exactly one row for the id.
    """
    walked = ordered_neighbours(
        distinct_changes(changes), keys=["id"], ts="changed_at", tiebreak="change_id", payload=["op", "role"]
    )
    single = (
        profiles.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("role").alias("_snap_role"))
        .select(F.col("id").alias("_snap_id"), F.when(F.col("_rows") == 1, F.col("_snap_role")).alias("_snap_role"))
    )
    firsts_need_snapshot = walked.join(
        single, (F.col("id") == F.col("_snap_id")) & F.col("_prev").isNull(), "left"
    )
    old_role = F.when(F.col("_prev").isNull(), F.col("_snap_role")).otherwise(F.col("_prev.role"))
    candidates = firsts_need_snapshot.where(F.col("op").isin(*UPSERT_OPS)).select(
        "change_id", "id", "changed_at", old_role.alias("old_role"), F.col("role").alias("new_role")
    )
    new_level = role_level(F.col("new_role"))
    return candidates.where((new_level >= 2) & (new_level > role_level(F.col("old_role"))))


SNAPSHOT_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def profile_history(profiles: DataFrame, changes: DataFrame, snapshot_time: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Every version of every profile with its validity interval.

    Version 0 is each snapshot row with a non-NULL id, valid from
    ``snapshot_time``; each distinct change is the next version of its id,
    valid from its ``changed_at``. A version is valid until the next one of
    the same id starts (NULL for the last).
    """
    walked = ordered_neighbours(
        distinct_changes(changes), keys=["id"], ts="changed_at", tiebreak="change_id", payload=[]
    )
    versions = walked.select(
        "id",
        F.col("_pos").cast("int").alias("version"),
        "change_id",
        "op",
        F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"),
        "full_name",
        "email",
        "role",
    )
    first_change = changes.where(change_is_wellformed()).groupBy("id").agg(
        F.min("changed_at").alias("_first_change")
    ).withColumnRenamed("id", "_fc_id")
    snapshot = (
        profiles.where(F.col("id").isNotNull())
        .join(first_change, F.col("id") == F.col("_fc_id"), "left")
        .select(
            "id",
            F.lit(0).alias("version"),
            F.lit(None).cast("long").alias("change_id"),
            F.lit("snapshot").alias("op"),
            F.lit(snapshot_time).cast("timestamp").alias("valid_from"),
            F.col("_first_change").alias("valid_to"),
            "full_name",
            "email",
            "role",
        )
    )
    return snapshot.unionByName(versions)
