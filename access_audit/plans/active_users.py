"""Weekly and monthly active users from one stored summary for each day.

A summary is a HyperLogLog sketch of the day's successfully signed-in users. Sketches
can be united, so the number of different users in any range of days follows from
them without reading attempts, with a standard error below 1 %. Copies and repeated runs
change nothing, since a sketch counts a user once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit.functions.time import utc_date
from access_audit.operators.decisions import decide
from access_audit.plans.bucketed import merge_bucketed, read_merged
from access_audit.schemas import DAILY_USERS

SKETCH_BITS = 14  # 2^14 registers: standard error 0.8 %


def _united(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day").agg(F.hll_union_agg("users").alias("users"))


def add_attempts(attempts: DataFrame, profiles: DataFrame, routes: DataFrame, table_path: str) -> None:
    """Add the users of newly arrived ``attempts`` to the summaries of their own days."""
    routed = decide(attempts, profiles, routes, keep=["ts"]).where(F.col("outcome") == "routed")
    per_day = routed.groupBy(utc_date(F.col("ts")).alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    # A folder for each month, so that a late attempt rewrites a few small rows.
    month = F.year("day") * 12 + F.month("day")
    merge_bucketed(per_day, table_path, ["day"], lambda stored, new: _united(stored.unionByName(new)), bucket=month)


def users_between(spark: SparkSession, table_path: str, first: dt.date, last: dt.date) -> float:
    """Estimated number of different users active from ``first`` to ``last``, both included."""
    days = read_merged(spark, table_path, DAILY_USERS).where(F.col("day").between(F.lit(first), F.lit(last)))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0)


def rolling_active_users(spark: SparkSession, table_path: str) -> DataFrame:
    """For every date from the first to the last with users: different users of the last 7 and 28 days."""
    days = read_merged(spark, table_path, DAILY_USERS)
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    # Each summary counts for its own day and the 27 after it.
    reach = days.select("users", F.posexplode(F.sequence("day", F.date_add("day", 27))).alias("age", "day"))

    def estimate(sketch: F.Column) -> F.Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")

    united = reach.groupBy("day").agg(
        F.hll_union_agg(F.when(F.col("age") < 7, F.col("users"))).alias("week"), F.hll_union_agg("users").alias("month")
    )
    return calendar.join(united, "day", "left").select("day", estimate(F.col("week")).alias("users_7d"), estimate(F.col("month")).alias("users_28d"))
