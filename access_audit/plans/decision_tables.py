"""Stored decision and session tables, and their maintenance.

The decisions table is partitioned by the UTC date of the attempt, so a range
of days can be recomputed and replaced with dynamic partition overwrite while
all other days stay untouched. The per-client sessions table is partitioned
by a hash bucket of ``client_id``, so a merge rewrites only the buckets its
batch touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.functions.time import utc_date
from access_audit.operators.decisions import decide
from access_audit.operators.sessions import latest_sessions, records_from_decided
from access_audit.plans.bucketed import DEFAULT_BUCKETS, merge_bucketed, read_merged
from access_audit.runtime import checkpoint
from access_audit.schemas import DECISION_COLUMNS, DECISIONS, DECISIONS_BY_DAY, SESSION_COLUMNS, SESSIONS

_DECIDED_COLUMNS = [
    *DECISION_COLUMNS,
    "user_email",
    "profile_email",
    "profile_full_name",
    "profile_role",
]


def write_decisions(
    attempts: DataFrame,
    profiles: DataFrame,
    routes: DataFrame,
    decisions_path: str,
    sessions_path: str,
) -> None:
    """Decide every attempt and store the decisions and the session records.

    Both tables come from one decided frame, materialised once in the shared
    checkpoint folder so the attempts are read and joined a single time.
    """
    decided = checkpoint(decide(attempts, profiles, routes).select(*_DECIDED_COLUMNS))
    (
        by_day(decided.select(*DECISION_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(decisions_path)
    )
    records_from_decided(decided).write.mode("overwrite").parquet(sessions_path)


def by_day(decisions: DataFrame) -> DataFrame:
    """Decisions with their UTC ``day``, rebalanced by day for a partitioned write.

    Each write task then holds one day (AQE splits a busy day over several
    tasks and packs quiet days together) and writes one folder, instead of
    one small file for every day it happens to hold.
    """
    return decisions.withColumn("day", utc_date(F.col("ts"))).hint("rebalance", "day")


def read_decisions(spark: SparkSession, decisions_path: str) -> DataFrame:
    return spark.read.schema(DECISIONS_BY_DAY).parquet(decisions_path).select(*DECISION_COLUMNS)


def _day_bounds(first_day: dt.date, last_day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(first_day, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return start, end


def reclassify_date_range(
    attempts: DataFrame,
    profiles: DataFrame,
    routes: DataFrame,
    decisions_path: str,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """Recompute the decisions of UTC days ``first_day``..``last_day`` and replace those days only.

    The day range becomes a ``ts`` range that reaches the Parquet scan of
    the attempts as a pushed filter. The write uses dynamic partition
    overwrite, so partitions outside the range are never touched, and
    running it again gives the same table. Returns the recomputed rows.
    """
    start, end = _day_bounds(first_day, last_day)
    in_range = attempts.where(
        (F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp"))
    )
    fresh = by_day(decide(in_range, profiles, routes).select(*DECISION_COLUMNS))
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(decisions_path)
    )
    spark = attempts.sparkSession
    # Dynamic overwrite leaves days without new rows alone; they must become empty too.
    filled = {row.day for row in in_range.select(utc_date(F.col("ts")).alias("day")).distinct().collect()}
    for offset in range((last_day - first_day).days + 1):
        day = first_day + dt.timedelta(days=offset)
        if day not in filled:
            (
                spark.createDataFrame([], DECISIONS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .parquet(f"{decisions_path}/day={day}")
            )
    stored = spark.read.schema(DECISIONS_BY_DAY).parquet(decisions_path)
    return stored.where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day))).select(
        *DECISION_COLUMNS
    )


def write_latest_sessions(records: DataFrame, table_path: str) -> DataFrame:
    """Store the last session record of each client as a new table and return it as written."""
    latest_sessions(records).write.mode("overwrite").parquet(table_path)
    return records.sparkSession.read.schema(SESSIONS).parquet(table_path)


def _keep_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    return latest_sessions(current.unionByName(batch))


def upsert_latest_sessions(
    sessions_batch: DataFrame, table_path: str, buckets: int = DEFAULT_BUCKETS, materialize: bool = True
) -> DataFrame:
    """Merge one batch of session records into the per-client sessions table.

    A client not yet present is inserted; a present client's row is replaced
    only by a record with a greater (ts, attempt_id). The merge is the same
    grouped maximum as :func:`latest_sessions`, so it is idempotent and the
    order of batches does not matter. Only the hash buckets of ``client_id``
    touched by the batch are read and rewritten. Returns the whole table
    after the merge.
    """
    merge_bucketed(
        sessions_batch.select(*SESSION_COLUMNS),
        table_path,
        ["client_id"],
        _keep_latest,
        buckets,
        materialize=materialize,
    )
    return read_sessions_table(sessions_batch.sparkSession, table_path)


def read_sessions_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_merged(spark, table_path, SESSIONS)
