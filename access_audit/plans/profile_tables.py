"""Stored profile tables: quality split, change merge and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.operators.changes import apply_profile_changes, distinct_changes, last_changes, profile_history
from access_audit.operators.profiles import profile_issues
from access_audit.plans.bucketed import merge_bucketed, read_merged
from access_audit.runtime import checkpoint
from access_audit.schemas import PROFILE_COLUMNS, VERSIONED_PROFILES


def split_profiles(
    profiles: DataFrame, routes: DataFrame, auth_users: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write rows with any issue to the quarantine table and the others as the clean table.

    The per-row issue list is computed once and materialised, then both
    tables are written from it. Returns one row per (profile row, issue).
    """
    issues = checkpoint(profile_issues(profiles, routes, auth_users))
    has_issue = F.size("issues") > 0
    issues.where(has_issue).write.mode("overwrite").parquet(quarantine_path)
    issues.where(~has_issue).select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(clean_path)
    return issues.select(*PROFILE_COLUMNS, F.explode("issues").alias("issue"))


def write_updated_profiles(profiles: DataFrame, changes: DataFrame, out_path: str) -> DataFrame:
    """Write the profile table with the whole change feed applied, and return it."""
    apply_profile_changes(profiles, changes).write.mode("overwrite").parquet(out_path)
    return profiles.sparkSession.read.parquet(out_path).select(*PROFILE_COLUMNS)


def write_profile_history(profiles: DataFrame, changes: DataFrame, out_path: str) -> DataFrame:
    """Write the full version history of every profile, and return it."""
    profile_history(profiles, changes).write.mode("overwrite").parquet(out_path)
    return profiles.sparkSession.read.parquet(out_path)


def _keep_deciding_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per id, the rows of its newest version by (changed_at, change_id).

    Snapshot rows carry no version and lose to any change; a change version
    is a single row (a tombstone for a delete). NULL-id rows stay as they are.
    """
    rows = current.unionByName(batch)
    no_id = rows.where(F.col("id").isNull())
    keyed = rows.where(F.col("id").isNotNull())
    newest = keyed.groupBy("id").agg(
        F.max(F.struct("_changed_at", "_change_id", "full_name", "email", "role", "_deleted")).alias("_w")
    )
    changed = newest.where(F.col("_w._change_id").isNotNull()).select(
        "id", "_w.full_name", "_w.email", "_w.role", "_w._changed_at", "_w._change_id", "_w._deleted"
    )
    snapshot_ids = newest.where(F.col("_w._change_id").isNull()).select("id")
    snapshot = keyed.where(F.col("_change_id").isNull()).join(snapshot_ids, "id", "left_semi")
    return no_id.unionByName(snapshot).unionByName(changed.select(*VERSIONED_PROFILES.fieldNames()))


def seed_profile_table(profiles: DataFrame, table_path: str) -> None:
    """Create the versioned profile table from the snapshot unless it already exists."""
    if not read_merged(profiles.sparkSession, table_path, VERSIONED_PROFILES).isEmpty():
        return
    seeded = profiles.select(
        *PROFILE_COLUMNS,
        F.lit(None).cast("timestamp").alias("_changed_at"),
        F.lit(None).cast("long").alias("_change_id"),
        F.lit(False).alias("_deleted"),
    )
    merge_bucketed(seeded, table_path, ["id"], lambda _, snapshot: snapshot)


def merge_profile_changes(changes: DataFrame, table_path: str) -> None:
    """Apply newly arrived changes to the versioned profile table.

    The table keeps, per id, the version that decided it (deletes as marked
    rows), so an older change arriving late never overrides a newer one and a
    repeated change is harmless.
    """
    deciding = last_changes(distinct_changes(changes)).select(
        "id",
        "full_name",
        "email",
        "role",
        F.col("changed_at").alias("_changed_at"),
        F.col("change_id").alias("_change_id"),
        (F.col("op") == "delete").alias("_deleted"),
    )
    merge_bucketed(deciding, table_path, ["id"], _keep_deciding_versions)


def read_profile_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current profile rows of a table kept by :func:`merge_profile_changes`."""
    return read_merged(spark, table_path, VERSIONED_PROFILES).where(~F.col("_deleted")).select(*PROFILE_COLUMNS)
