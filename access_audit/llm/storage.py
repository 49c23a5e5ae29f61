"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from access_audit.runtime import new_work_path


def store(df: DataFrame, name: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it from there.

    The result survives lost executors, is computed once however often it is
    used, and has a known size for Spark to plan joins with.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dealt(df: DataFrame, name: str, column: str) -> DataFrame:
    """Like ``store``, in buckets of ``column``: joins on it move only the other side.

    The table is in the catalog only until it has been looked up there; its files stay.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"dealt_{uuid.uuid4().hex}"
    df.repartition(buckets, column).write.bucketBy(buckets, column).option("path", new_work_path(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored
