"""Decisions and profiles kept up to date from what newly arrived in two feeds.

The tables lie in one folder:

- ``changes``: every profile change seen so far, by hash bucket of the id;
- ``profiles``: the current profiles, see :mod:`access_audit.plans.profile_tables`;
- ``decisions``: one decision for each attempt, by UTC day, judged by the profiles in
  force at its time.

Attempts and changes may arrive in any order, late, repeatedly and in any portions, and a
stopped run may be repeated: every step replaces rows by their key with what follows
from all changes seen so far, so the tables always end the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.functions.time import utc_unix_day
from access_audit.operators.as_of import DECIDING_COLUMNS, decide_as_of, decide_checked_as_of
from access_audit.operators.attempts import ERROR_TEXTS, reaches_lookup
from access_audit.operators.changes import distinct_changes
from access_audit.operators.sequence import ordered_neighbours
from access_audit.plans.bucketed import bucket_of, current_copies, merge_bucketed, numbers_in, read_merged, replace_by_key
from access_audit.plans.profile_tables import merge_profile_changes, seed_profile_table
from access_audit.runtime import checkpoint
from access_audit.schemas import DECISION_COLUMNS, KEPT_DECISIONS, PROFILE_CHANGES

_DECIDED = ["outcome", "detail", "destination"]


def _merge_decisions(decisions: DataFrame, folder: str) -> None:
    rows = decisions.select(*KEPT_DECISIONS.fieldNames())
    merge_bucketed(rows, f"{folder}/decisions", ["attempt_id"], replace_by_key(["attempt_id"]), bucket=utc_unix_day(F.col("ts")))


def add_attempts(attempts: DataFrame, profiles: DataFrame, routes: DataFrame, folder: str) -> None:
    """Decide newly arrived ``attempts`` and store the decisions; ``profiles`` is the snapshot before all changes."""
    changes = read_merged(attempts.sparkSession, f"{folder}/changes", PROFILE_CHANGES)
    decided = decide_as_of(attempts, profiles, changes, routes, keep=DECIDING_COLUMNS)
    _merge_decisions(decided.withColumn("needs_profile", reaches_lookup() & F.col("profile_error").isNull()), folder)


def add_changes(changes: DataFrame, profiles: DataFrame, routes: DataFrame, folder: str) -> None:
    """Store newly arrived profile ``changes``, apply them to the profiles and correct the decisions they affect."""
    spark = changes.sparkSession
    seed_profile_table(profiles, f"{folder}/profiles")
    batch = checkpoint(distinct_changes(changes))
    merge_bucketed(
        batch, f"{folder}/changes", ["id"], lambda stored, new: stored.unionByName(new).dropDuplicates(["change_id"]), materialize=False
    )
    merge_profile_changes(batch, f"{folder}/profiles")
    correct_decisions(spark, batch, profiles, routes, folder)


def correct_decisions(spark: SparkSession, changes: DataFrame, profiles: DataFrame, routes: DataFrame, folder: str) -> None:
    """Decide stored attempts anew whose user's profile was in the state set by one of ``changes``.

    A change is in force until the next one of its id, so only the days between them
    are read, and only days on which a decision turns out different are written.
    """
    days = set(current_copies(spark, f"{folder}/decisions"))
    if not days:
        return
    ids = changes.select("id").distinct()
    known = read_merged(spark, f"{folder}/changes", PROFILE_CHANGES, numbers_in(ids.select(bucket_of(["id"]).alias("bucket"))))
    known = checkpoint(known.join(ids, "id", "left_semi"))
    spans = ordered_neighbours(known, ["id"], "changed_at", "change_id", []).join(changes.select("change_id"), "change_id", "left_semi")
    first = F.greatest(utc_unix_day(F.col("changed_at")), F.lit(min(days)))
    last = F.least(F.coalesce(utc_unix_day(F.col("_next.changed_at")), F.lit(max(days))), F.lit(max(days)))
    affected = numbers_in(spans.select(first.alias("first"), last.alias("last")).where("first <= last").select(F.explode(F.sequence("first", "last")).alias("bucket")))
    if not affected & days:
        return
    stored = read_merged(spark, f"{folder}/decisions", KEPT_DECISIONS, affected)
    stored = stored.where("needs_profile").join(ids.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    # These attempts passed every check before the lookup.
    checked = stored.select(
        "attempt_id", "ts", "client_id", "user_id", "needs_profile", *(F.col(c).alias(f"_old_{c}") for c in _DECIDED),
        *(F.lit(None).cast("string").alias(c) for c in ["input_error", *ERROR_TEXTS]),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in _DECIDED]
    _merge_decisions(decide_checked_as_of(checked, profiles, known, routes).where(~(same[0] & same[1] & same[2])), folder)


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The current decisions, one for each attempt seen so far."""
    return read_merged(spark, f"{folder}/decisions", KEPT_DECISIONS).select(*DECISION_COLUMNS)
