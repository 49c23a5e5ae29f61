"""Structured Streaming versions of the audit jobs.

Every stream reads arriving Parquet files with the declared schema, keeps its
progress in a checkpoint location so a stop and restart neither loses nor
repeats work, and counts a redelivered attempt once through a streaming
deduplication on ``attempt_id``. Because copies and late rows may arrive at
any distance, no watermark is used: deduplication and aggregation state is
kept without expiry (use the RocksDB state store provider at scale, as
:data:`access_audit.runtime.RECOMMENDED_CONF` does).

Profiles and role routes are read once when a stream starts; restart the
stream to pick up a new profile snapshot.

Results that change as data arrives are merged into bucketed Parquet tables
(see :mod:`access_audit.plans.bucketed`) from ``foreachBatch``; every merge
is idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from access_audit import schemas
from access_audit.operators.decisions import decide
from access_audit.functions.time import MICROS_PER_HOUR, utc_date
from access_audit.operators.security import BRUTE_FORCE_THRESHOLD, burst_counts
from access_audit.operators.sessions import SESSION_INPUTS, latest_sessions, records_from_decided
from access_audit.plans.bucketed import bucket_of, merge_bucketed, numbers_in, read_merged, replace_by_key
from access_audit.plans.ingest import attempt_is_keyed
from access_audit.plans.profile_tables import merge_profile_changes, seed_profile_table
from access_audit.runtime import checkpoint

AVAILABLE_NOW = {"availableNow": True}


def snapshot_at_start(profiles: DataFrame) -> DataFrame:
    """The profiles as they are when a stream starts, materialised once.

    The static side of a stream-static join is otherwise re-read and
    re-aggregated in every micro-batch, which costs a full profile scan per
    batch and lets a running stream see profile files change under it.
    """
    return checkpoint(profiles.select(*schemas.PROFILE_COLUMNS))


def read_stream(spark: SparkSession, source_path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of table ``name`` with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def _start(writer, checkpoint_location: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint_location).trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for streams started with the available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def add_in_batches(
    arrived: DataFrame, add: Callable[[DataFrame], None], checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hand rows that newly arrived to ``add``, a batch at a time; a batch that was stopped is handed over again."""
    return _start(arrived.writeStream.outputMode("append").foreachBatch(lambda batch, _: add(batch)), checkpoint_dir, trigger)


# -- attempts ---------------------------------------------------------------


def ingest_attempts_stream(
    attempts: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Append keyed, first-seen attempts to the clean table; unkeyed rows to quarantine.

    The file sink and the deduplication state commit together with the
    stream's progress, so a restart neither loses nor doubles rows.
    """
    clean = attempts.where(attempt_is_keyed()).dropDuplicates(["attempt_id"])
    clean_q = _start(
        clean.writeStream.format("parquet").outputMode("append").option("path", clean_path),
        f"{checkpoint_dir}/clean",
        trigger,
    )
    quarantine_q = _start(
        attempts.where(~attempt_is_keyed()).writeStream.format("parquet").outputMode("append").option("path", quarantine_path),
        f"{checkpoint_dir}/quarantine",
        trigger,
    )
    return [clean_q, quarantine_q]


def classify_attempts_stream(
    attempts: DataFrame,
    profiles: DataFrame,
    routes: DataFrame,
    decisions_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append one decision per distinct attempt as attempts arrive.

    The same plan as the batch decision: streaming deduplication, then a
    stream-static join with the per-id profile summary.
    """
    profiles = snapshot_at_start(profiles)
    decisions = decide(attempts, profiles, routes).select(*schemas.DECISION_COLUMNS)
    return _start(
        decisions.writeStream.format("parquet").outputMode("append").option("path", decisions_path),
        checkpoint_dir,
        trigger,
    )


def latest_sessions_stream(
    attempts: DataFrame,
    profiles: DataFrame,
    routes: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the per-client latest session table current.

    The per-client maximum of (ts, attempt_id) is kept as streaming state
    (update mode); each batch's changed clients are merged into the table,
    where a row is only ever replaced by a later record.
    """
    profiles = snapshot_at_start(profiles)
    latest = latest_sessions(records_from_decided(decide(attempts, profiles, routes, keep=SESSION_INPUTS)))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_bucketed(batch, table_path, ["client_id"], lambda cur, b: latest_sessions(cur.unionByName(b)))

    return _start(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, trigger)


def failure_windows_stream(
    attempts: DataFrame, table_path: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count of provider-rejected attempts per client and ten-minute window.

    Windows start at multiples of ten minutes from the epoch. Late rows
    update their own window, since no watermark closes it.
    """
    rejected = attempts.dropDuplicates(["attempt_id"]).where(F.col("auth_error").isNotNull())
    counts = rejected.groupBy("client_id", F.window("ts", "10 minutes").alias("_w")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    rows = counts.select(
        "client_id",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "failures",
    )
    keys = ["client_id", "window_start"]

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_bucketed(batch, table_path, keys, replace_by_key(keys))

    return _start(rows.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, trigger)


def outcome_counts_stream(
    attempts: DataFrame,
    profiles: DataFrame,
    routes: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Live totals of decisions per outcome."""
    profiles = snapshot_at_start(profiles)
    totals = decide(attempts, profiles, routes, keep=[]).groupBy("outcome").agg(F.count(F.lit(1)).alias("attempts"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_bucketed(batch, table_path, ["outcome"], replace_by_key(["outcome"]), buckets=1)

    return _start(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, trigger)


def daily_active_users_stream(
    attempts: DataFrame,
    profiles: DataFrame,
    routes: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Distinct routed users per UTC day; a late row updates its own day.

    A streaming deduplication of (day, user) feeds a per-day count, which is
    the streaming form of a distinct count.
    """
    profiles = snapshot_at_start(profiles)
    routed = decide(attempts, profiles, routes, keep=["ts"]).where(F.col("outcome") == "routed")
    pairs = routed.select(utc_date(F.col("ts")).alias("day"), "user_id").dropDuplicates(["day", "user_id"])
    per_day = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("users"))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_bucketed(batch, table_path, ["day"], replace_by_key(["day"]), buckets=8)

    return _start(per_day.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, trigger)


def _hour_index(ts: F.Column) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("int")


def _error_partition(ts: F.Column, hours_per_partition: int, client_buckets: int) -> F.Column:
    """Storage partition of a stored error: its time slice, split further by a client hash bucket."""
    slice_index = F.floor(_hour_index(ts) / F.lit(hours_per_partition)).cast("int")
    return slice_index * F.lit(client_buckets) + bucket_of(["client_id"], client_buckets)


def brute_force_alerts_stream(
    attempts: DataFrame,
    profiles: DataFrame,
    routes: DataFrame,
    work_path: str,
    alerts_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    hours_per_partition: int = 24,
    client_buckets: int = 1,
) -> StreamingQuery:
    """Raise and keep current a brute-force alert per client, incrementally.

    A new error can only change the windows that start in its own hour or in
    the hour before. Each batch therefore (1) merges its provider errors into
    an error table partitioned by hour, (2) recomputes, for the touched
    (client, hour) pairs only, an hour summary (errors in the hour, the
    largest window count starting in it, the first window start reaching the
    threshold) from the errors of that hour and the next, and (3) rebuilds
    the alerts of the touched clients from their hour summaries, one small
    row per active hour. Late rows are handled like any other, and the cost
    of a batch follows the hours it touches, not the clients' history.

    The error table is partitioned by time slices of ``hours_per_partition``
    hours, each split into ``client_buckets`` hash buckets of the client; a
    batch reads only the partitions of the slices and clients it touches.
    Size both to the volume: a day and no split for a few million errors a
    day, an hour and dozens of buckets for billions.
    """
    profiles = snapshot_at_start(profiles)
    errors_path, hours_path = f"{work_path}/errors", f"{work_path}/hours"
    errors = (
        decide(attempts, profiles, routes, keep=["ts", "client_id"])
        .where(F.col("outcome") == "auth_error")
        .select("client_id", "attempt_id", "ts")
    )

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch feeds several steps; materialise it so the decision plan
        # behind it runs once.
        batch = checkpoint(batch)
        partition = _error_partition(F.col("ts"), hours_per_partition, client_buckets)
        merge_bucketed(
            batch,
            errors_path,
            ["attempt_id"],
            lambda cur, b: cur.unionByName(b).dropDuplicates(["attempt_id"]),
            bucket=partition,
            materialize=False,
        )
        hour = _hour_index(F.col("ts"))
        touched = batch.select("client_id", hour.alias("hour")).unionByName(
            batch.select("client_id", (hour - 1).alias("hour"))
        ).distinct()
        # Windows starting in a touched hour reach into the next hour.
        reach = touched.select("client_id", "hour").unionByName(
            touched.select("client_id", (F.col("hour") + 1).alias("hour"))
        )
        slice_of_hour = F.floor(F.col("hour") / F.lit(hours_per_partition)).cast("int")
        needed = numbers_in(
            reach.select((slice_of_hour * F.lit(client_buckets) + bucket_of(["client_id"], client_buckets)).alias("bucket"))
        )
        stored = read_merged(spark, errors_path, schemas.PROVIDER_ERRORS, needed).join(
            touched.select("client_id").distinct(), "client_id", "left_semi"
        )
        counted = burst_counts(stored.select("client_id", "ts")).withColumn("hour", _hour_index(F.col("ts")))
        summaries = (
            counted.join(touched, ["client_id", "hour"], "left_semi")
            .groupBy("client_id", "hour")
            .agg(
                F.count(F.lit(1)).alias("errors"),
                F.max("in_window").alias("max_in_10min"),
                F.min(F.when(F.col("in_window") >= BRUTE_FORCE_THRESHOLD, F.col("ts"))).alias("first_alert"),
            )
        )
        merge_bucketed(
            summaries,
            hours_path,
            ["client_id", "hour"],
            replace_by_key(["client_id", "hour"]),
            bucket=bucket_of(["client_id"]),
        )
        touched_clients = batch.select("client_id").distinct()
        needed = numbers_in(touched_clients.select(bucket_of(["client_id"]).alias("bucket")))
        per_client = (
            read_merged(spark, hours_path, schemas.ERROR_HOURS, needed)
            .join(touched_clients, "client_id", "left_semi")
            .groupBy("client_id")
            .agg(
                F.max("max_in_10min").alias("max_in_10min"),
                F.sum("errors").cast("long").alias("auth_errors"),
                F.min("first_alert").alias("first_alert"),
            )
            .where(F.col("max_in_10min") >= BRUTE_FORCE_THRESHOLD)
        )
        merge_bucketed(per_client, alerts_path, ["client_id"], replace_by_key(["client_id"]))

    return _start(errors.writeStream.outputMode("append").foreachBatch(on_batch), checkpoint_dir, trigger)


# -- profile changes --------------------------------------------------------

def apply_profile_changes_stream(
    profiles: DataFrame,
    changes: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply the change feed to the profile table as changes arrive.

    The table keeps, per id, the version that decided it (deletes as
    tombstones), so an older change arriving late never overrides a newer one
    and a repeated change is harmless.
    """
    seed_profile_table(profiles, table_path)

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_profile_changes(batch, table_path)

    return _start(changes.writeStream.outputMode("append").foreachBatch(on_batch), checkpoint_dir, trigger)
