"""Cheap estimates for dashboards: sketches instead of exact distinct sets.

Each estimate is one aggregation whose per-task memory is fixed by the sketch
size, whatever the data volume, and whose partial sketches merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.functions.time import utc_date

# HyperLogLog++ relative standard deviation; 1% keeps every day well within
# a 10% error bound.
DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99]
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch: keeps about HEAVY_SKETCH_ITEMS counters, which bounds
# the count error near 3.5 n / HEAVY_SKETCH_ITEMS (about 0.0001 n).
HEAVY_SKETCH_ITEMS = 32_768
HEAVY_SHARE = 0.001
LIGHT_SHARE = 0.0005


def approx_daily_active_users(decisions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct routed users per UTC day."""
    routed = decisions.where(F.col("outcome") == "routed")
    return routed.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )


def approx_attempts_per_user_quantiles(per_user: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of ``attempts`` over the rows of ``per_user`` (one row per user)."""
    q = F.percentile_approx("attempts", list(quantiles), QUANTILE_ACCURACY).alias("_values")
    return per_user.agg(q).select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("_values").alias("attempts"))
        ).alias("_q")
    ).select(F.col("_q.quantile").alias("quantile"), F.col("_q.attempts").cast("long").alias("attempts"))


def approx_heavy_failing_emails(
    decided: DataFrame,
    heavy_share: float = HEAVY_SHARE,
    light_share: float = LIGHT_SHARE,
    sketch_items: int = HEAVY_SKETCH_ITEMS,
) -> DataFrame:
    """Normalised emails behind large shares of provider rejections, from a frequent-items sketch.

    Returns every email with at least ``heavy_share`` of the n rejections and
    none below ``light_share``: the sketch's count error is far below the gap,
    so cutting at the midpoint separates the two. At most 1 / heavy_share
    emails can be heavy; twice that many candidates are kept.
    """
    rejected = decided.where(F.col("outcome") == "auth_error")
    candidates = int(2 / heavy_share)
    summary = rejected.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(email_norm, {candidates}, {sketch_items})").alias("_top"),
    )
    cut = F.col("_n") * F.lit((heavy_share + light_share) / 2)
    items = summary.select("_n", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= cut).select(
        F.col("_item.item").alias("email_norm"), F.col("_item.count").cast("long").alias("failures_estimate")
    )
