"""Batch loads of raw files into clean tables.

Raw files are read with the declared schema (no inference). Rows that cannot
be keyed go to a quarantine table; the rest are deduplicated on their id and
written as the clean table. Values are never cleaned: emails, error texts,
empty strings and NULLs stay exactly as recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_audit import schemas
from access_audit.functions.time import utc_date
from access_audit.operators.changes import change_is_wellformed
from access_audit.runtime import deal, tasks_for


def attempt_is_keyed() -> F.Column:
    return F.col("attempt_id").isNotNull() & F.col("ts").isNotNull() & F.col("client_id").isNotNull()


def ingest_attempts(spark: SparkSession, raw_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Load raw attempt files into a clean attempts table partitioned by UTC day.

    The quarantine pass scans only rows with a missing key: the NULL tests
    reach the Parquet reader, which skips row groups whose statistics show
    no NULLs, so it costs far less than materialising the raw input. Returns
    the clean table as written.
    """
    raw = spark.read.schema(schemas.ATTEMPTS).parquet(raw_path)
    raw.where(~attempt_is_keyed()).write.mode("overwrite").parquet(quarantine_path)
    keyed = raw.select(*schemas.ATTEMPT_COLUMNS).where(attempt_is_keyed()).withColumn("day", utc_date(F.col("ts")))
    # Copies are identical, so whole rows are compared, in as many tasks as the table's
    # size calls for: a task holds all its rows at once. Rebalancing by day then gives each
    # write task one or two day folders instead of a file for every day, with AQE splitting
    # a hot day over several tasks.
    clean = deal(keyed, tasks_for(raw), "attempt_id").distinct().hint("rebalance", "day")
    clean.write.mode("overwrite").partitionBy("day").parquet(clean_path)
    return read_clean_attempts(spark, clean_path)


def read_clean_attempts(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.schema(schemas.ATTEMPTS).parquet(clean_path).select(*schemas.ATTEMPT_COLUMNS)


def clean_profile_changes(raw: DataFrame) -> DataFrame:
    """Well-formed changes, one row per ``change_id``."""
    return raw.select(*schemas.CHANGE_COLUMNS).where(change_is_wellformed()).dropDuplicates(["change_id"])


def ingest_profile_changes(spark: SparkSession, raw_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Load the raw change feed: malformed changes quarantined, redeliveries dropped."""
    raw = spark.read.schema(schemas.PROFILE_CHANGES).parquet(raw_path)
    raw.where(~change_is_wellformed()).write.mode("overwrite").parquet(quarantine_path)
    clean_profile_changes(raw).write.mode("overwrite").parquet(clean_path)
    return spark.read.schema(schemas.PROFILE_CHANGES).parquet(clean_path)
