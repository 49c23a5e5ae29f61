"""Keyed merges into Parquet tables partitioned by a hash bucket of the key.

Plain Parquet has no MERGE statement. Each merge therefore writes the buckets its
batch touches, combined with the batch, to a new folder ``merge=N`` of the table, and
never changes what is stored. It counts once Spark has written ``_SUCCESS`` there, so a
job that stops halfway leaves the table as it was, and running the batch again
completes it. The rows of a bucket are those of the last complete merge that holds it;
only these folders are read, so the cost of a merge grows with the batch, not with
the table or its past.

A table has one writer at a time. Its owner may delete bucket folders of which a later
complete merge holds a newer copy.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from access_audit.runtime import checkpoint

# Above 32 folders, Spark runs an extra job to list them.
DEFAULT_BUCKETS = 32


def bucket_of(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _merges(spark: SparkSession, table_path: str) -> dict[int, set[str]]:
    """Names in the folder of each merge, complete or not, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table_path).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(folder: str) -> list[str]:
        return [status.getPath().getName() for status in files.listStatus(path(folder))] if files.exists(path(folder)) else []

    numbers = sorted(int(name.removeprefix("merge=")) for name in names(table_path) if name.startswith("merge="))
    return {number: set(names(f"{table_path}/merge={number}")) for number in numbers}


def current_copies(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Folder of the current rows of each bucket."""
    current: dict[int, str] = {}
    for number, names in _merges(spark, table_path).items():
        if "_SUCCESS" in names:
            buckets = [name for name in names if name.startswith("bucket=")]
            current |= {int(name.removeprefix("bucket=")): f"{table_path}/merge={number}/{name}" for name in buckets}
    return current


def read_merged(
    spark: SparkSession, table_path: str, schema: StructType, buckets: Collection[int] | None = None
) -> DataFrame:
    """Current rows of a table kept by :func:`merge_bucketed`, of all or some ``buckets``; none before its first merge."""
    folders = [path for bucket, path in current_copies(spark, table_path).items() if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def numbers_in(df: DataFrame, column: str = "bucket") -> set[int]:
    """The distinct values of a column that holds bucket numbers."""
    return {row[0] for row in df.select(column).distinct().collect()}


def merge_bucketed(
    batch: DataFrame,
    table_path: str,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
    bucket: F.Column | None = None,
    materialize: bool = True,
) -> None:
    """Merge ``batch`` into the table at ``table_path``.

    Rows are placed by ``bucket`` (an integer expression over the batch
    columns), by default a hash bucket of ``keys``.

    ``combine(current, batch)`` receives the stored rows of the touched
    buckets and the batch and returns the rows those buckets must hold
    afterwards, at least one for each; mark deleted keys instead of dropping
    their rows. The batch is checkpointed first because it is used twice (to find
    the touched buckets and to merge); pass ``materialize=False`` when it is already
    cheap to read again, such as a filter over a checkpointed frame.
    """
    spark = batch.sparkSession
    if bucket is None:
        bucket = bucket_of(keys, buckets)
    if materialize:
        batch = checkpoint(batch)
    touched = numbers_in(batch.select(bucket.cast("int").alias("bucket")))
    if not touched:
        return
    merged = combine(read_merged(spark, table_path, batch.schema, touched), batch)
    # Rebalancing lets a write task hold whole buckets, and splits the large ones.
    (
        merged.withColumn("bucket", bucket.cast(IntegerType()))
        .hint("rebalance", "bucket")
        .write.partitionBy("bucket")
        .parquet(f"{table_path}/merge={max(_merges(spark, table_path), default=0) + 1}")
    )


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A combine step in which a batch row replaces the stored row with the same key."""

    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        kept = current.join(batch.select(*keys), list(keys), "left_anti")
        return kept.unionByName(batch)

    return combine
