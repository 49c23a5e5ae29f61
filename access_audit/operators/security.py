"""Abuse and shared-device detection over the decisions.

The per-client time walks here are split into time buckets so that a hot
client (a store kiosk, a credential-stuffing run) is processed by many tasks:
each bucket also receives a short "halo" copy of the neighbouring rows a
window can reach, which keeps the bucketed result exact.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from access_audit.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, seconds_between
from access_audit.runtime import deal

BURST_WINDOW_MICROS = 10 * MICROS_PER_MINUTE
BRUTE_FORCE_THRESHOLD = 20
RETRY_GAP_MICROS = 5 * MICROS_PER_MINUTE


def _with_halo(df: DataFrame, bucket_micros: int, reach_micros: int, forward: bool) -> DataFrame:
    """Each row tagged with its bucket (``_home``); rows near a bucket edge are copied into the neighbour.

    With ``forward`` a row in the first ``reach_micros`` of bucket b is also
    placed in bucket b - 1 (windows that look ahead); otherwise a row in the
    last ``reach_micros`` of bucket b is also placed in b + 1 (windows that
    look back). Copies have ``_home`` false. A bucket must be at least as
    long as the reach, so that one neighbouring bucket holds every row a
    window can see.
    """
    if reach_micros > bucket_micros:
        raise ValueError("a time bucket must be at least as long as the window it serves")
    m = F.unix_micros("ts")
    b = F.floor(m / F.lit(bucket_micros)).cast("long")
    offset = F.pmod(m, F.lit(bucket_micros))
    if forward:
        near, other = offset < F.lit(reach_micros), b - 1
    else:
        near, other = offset >= F.lit(bucket_micros - reach_micros), b + 1
    placements = F.array(
        F.struct(b.alias("_bucket"), F.lit(True).alias("_home")),
        F.when(near, F.struct(other.alias("_bucket"), F.lit(False).alias("_home"))),
    )
    placed = df.withColumn("_p", F.explode(F.filter(placements, lambda x: x.isNotNull())))
    return placed.withColumn("_bucket", F.col("_p._bucket")).withColumn("_home", F.col("_p._home")).drop("_p")


def burst_counts(errors: DataFrame, window_micros: int = BURST_WINDOW_MICROS, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """For each row (client_id, ts), the number of the client's rows in [ts, ts + window).

    Equal timestamps all count. Computed per (client, bucket) with a halo of
    the next bucket's first ``window`` of rows.
    """
    placed = _with_halo(errors.select("client_id", "ts"), bucket_micros, window_micros, forward=True)
    ahead = (
        Window.partitionBy("client_id", "_bucket")
        .orderBy(F.unix_micros("ts"))
        .rangeBetween(0, window_micros - 1)
    )
    counted = placed.withColumn("in_window", F.count(F.lit(1)).over(ahead))
    return counted.where(F.col("_home")).select("client_id", "ts", "in_window")


def brute_force_clients(decisions: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Clients with at least ``threshold`` provider errors within some ten-minute window."""
    return brute_force_from_errors(decisions.where(F.col("outcome") == "auth_error"), threshold)


def brute_force_from_errors(errors: DataFrame, threshold: int = BRUTE_FORCE_THRESHOLD) -> DataFrame:
    """Alert rows from provider errors (client_id, ts), one per distinct attempt.

    ``max_in_10min`` is the largest count over windows [t, t + 10 min) that
    start at one of the client's errors, ``auth_errors`` all its errors and
    ``first_alert`` the earliest window start reaching ``threshold``.
    """
    counted = burst_counts(errors)
    per_client = counted.groupBy("client_id").agg(
        F.max("in_window").alias("max_in_10min"),
        F.count(F.lit(1)).alias("auth_errors"),
        F.min(F.when(F.col("in_window") >= threshold, F.col("ts"))).alias("first_alert"),
    )
    return per_client.where(F.col("max_in_10min") >= threshold)


def retry_bursts(
    decisions: DataFrame, gap_micros: int = RETRY_GAP_MICROS, bucket_micros: int = MICROS_PER_HOUR, tasks: int | None = None
) -> DataFrame:
    """Each client's attempts grouped into retry bursts; copies of a decision count once.

    A burst is a maximal run, in (ts, attempt_id) order, where each attempt
    comes at most ``gap`` after the previous one. Per bucket, an attempt
    starts a burst when its predecessor (looked up in the bucket plus a halo
    of the previous bucket's last ``gap``) is missing or too early. The parts of bursts
    found in each bucket are then put together per client: bursts lie more than ``gap`` apart, so
    even a busy client has few. ``tasks`` is the number of partitions to work in,
    see :func:`access_audit.runtime.tasks_for`.
    """
    d = decisions.select("client_id", "attempt_id", "ts", (F.col("outcome") == "routed").alias("_ok"))
    placed = deal(_with_halo(d, bucket_micros, gap_micros, forward=False), tasks, "client_id", "_bucket").distinct()
    order = Window.partitionBy("client_id", "_bucket").orderBy("ts", "attempt_id")
    flagged = placed.withColumn("_prev_ts", F.lag("ts").over(order)).where(F.col("_home"))
    is_start = F.col("_prev_ts").isNull() | (
        (F.unix_micros("ts") - F.unix_micros("_prev_ts")) > F.lit(gap_micros)
    )
    flagged = flagged.withColumn("_start", F.when(is_start, F.struct("ts", "attempt_id")))
    # Rows before the bucket's first start continue a burst from an earlier bucket.
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_local_start", F.last("_start", ignorenulls=True).over(running))
    parts = flagged.groupBy("client_id", "_bucket", "_local_start").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_ok"), 0).otherwise(1)).alias("_failed"),
        F.max(F.struct("ts", "attempt_id", "_ok")).alias("_end"),
    )
    so_far = Window.partitionBy("client_id").orderBy("_bucket", F.col("_local_start").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    bursts = (
        deal(parts, tasks, "client_id")
        .withColumn("_burst", F.last("_local_start", ignorenulls=True).over(so_far))
        .groupBy("client_id", "_burst")
        .agg(F.sum("_n").cast("long").alias("attempts"), F.sum("_failed").cast("long").alias("failed"), F.max("_end").alias("_end"))
    )
    return bursts.select(
        "client_id",
        F.col("_burst.ts").alias("burst_start"),
        F.col("_end.ts").alias("burst_end"),
        "attempts",
        "failed",
        F.col("_end._ok").alias("ends_routed"),
        seconds_between(F.col("_end.ts"), F.col("_burst.ts")).alias("seconds"),
    )


def failed_then_routed_users(
    decided: DataFrame, gap_micros: int = RETRY_GAP_MICROS, bucket_micros: int = MICROS_PER_HOUR, tasks: int | None = None
) -> DataFrame:
    """Users whose first routed sign-in on a client directly follows failures there.

    ``decided`` holds attempt_id, ts, client_id, user_id, outcome and
    email_norm. A series of decisions on a client ends with a routed one or
    with a pause of more than ``gap``, so it holds at most one routed decision,
    its last. Series are found per (client, time bucket) with a halo, as in :func:`retry_bursts`, and
    counted by the email typed. Only the parts of series that reach over the edge of a
    bucket are put together per client. ``tasks`` as in :func:`retry_bursts`.
    """
    ok, rejected = F.col("outcome") == "routed", F.col("outcome") == "auth_error"
    email = F.translate("email_norm", string.ascii_uppercase, string.ascii_lowercase)
    rows = decided.select(
        "client_id", "attempt_id", "ts", F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok | rejected, email).alias("_email"), ok.alias("_ok"), rejected.alias("_rejected"),
    )
    placed = deal(_with_halo(rows, bucket_micros, gap_micros, forward=False), tasks, "client_id", "_bucket")
    order = Window.partitionBy("client_id", "_bucket").orderBy("ts", "attempt_id")
    walked = placed.withColumn("_prev", F.lag(F.struct("ts", "_ok")).over(order)).where("_home")
    pause = F.unix_micros("ts") - F.unix_micros("_prev.ts")
    starts = F.col("_prev").isNull() | F.col("_prev._ok") | (pause > gap_micros)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    series = ["client_id", "_bucket", "_series"]
    of_series = Window.partitionBy(*series)
    by_email = (
        walked.withColumn("_start", F.when(starts, F.struct("ts", "attempt_id")))
        .withColumn("_series", F.last("_start", ignorenulls=True).over(so_far))
        .groupBy(*series, "_email")
        .agg(
            F.max(F.when(F.col("_ok"), F.struct("ts", "attempt_id", "user_id", "_email"))).alias("_routed"),
            F.min(F.when(~F.col("_ok"), F.col("ts"))).alias("_failed_at"), F.max("ts").alias("_until"),
            F.count_if(~F.col("_ok")).alias("_failures"), F.count_if("_rejected").alias("_rejections"),
        )
        .withColumns({"_routed": F.max("_routed").over(of_series), "_until": F.max("_until").over(of_series)})
    )
    # A series without a start began in an earlier bucket; one that nobody's sign-in ended may go on in the next.
    near_edge = F.pmod(F.unix_micros("_until"), F.lit(bucket_micros)) >= bucket_micros - gap_micros
    crosses = F.col("_series").isNull() | (F.col("_routed").isNull() & near_edge)
    same_email = F.when(F.col("_email") == F.col("_routed._email"), F.col("_rejections")).otherwise(0)
    counts = [F.min("_failed_at").alias("_failed_at"), F.sum("_failures").alias("_failures"), F.sum("_rejections").alias("_rejections")]
    parts = (
        by_email.withColumn("_crosses", crosses).where("_crosses or _routed is not null")
        .withColumns({"_same": same_email, "_email": F.when(F.col("_crosses"), F.col("_email"))})
        .groupBy(*series, "_crosses", "_email").agg(F.max("_routed").alias("_routed"), F.sum("_same").alias("_same"), *counts)
        .withColumn("_routed", F.when(F.col("_crosses"), F.col("_routed")).otherwise(F.col("_routed").withField("_email", F.lit(None).cast("string"))))
        .withColumn("_part", F.when(~F.col("_crosses"), F.col("_bucket")))
    )
    earlier = Window.partitionBy("client_id", "_part").orderBy("_bucket", F.col("_series").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ended = (
        deal(parts, tasks, "client_id", "_part")
        .withColumn("_series", F.last("_series", ignorenulls=True).over(earlier))
        .withColumn("_routed", F.max("_routed").over(Window.partitionBy("client_id", "_part", "_series")))
        .where("_routed is not null")
        .withColumn("_same", F.when(F.col("_crosses"), same_email).otherwise(F.col("_same")))
        .groupBy("client_id", "_part", "_series").agg(F.max("_routed").alias("_routed"), F.sum("_same").alias("_same"), *counts)
    )
    first = F.min(F.struct("_routed.ts", "_routed.attempt_id", "_failed_at", "_failures", "_rejections", "_same")).alias("_first")
    return (
        ended.groupBy(F.col("_routed.user_id").alias("user_id"), "client_id").agg(first).where("_first._failures > 0")
        .select(
            "user_id", "client_id", "_first.attempt_id", "_first.ts", F.col("_first._failed_at").alias("burst_start"),
            F.col("_first._failures").alias("failures"), F.col("_first._rejections").alias("rejected"), F.col("_first._same").alias("same_email"),
        )
    )
