"""Position, predecessor and successor of each row in a per-key time order.

Several audits walk one key's rows in time order: a client's sessions, a
profile's changes, a client's retries. A window partitioned by the key alone
would put every row of a hot key (a busy store terminal) into one task.
Instead the key's rows are cut into fixed time buckets and windowed per
(key, bucket); the few facts that cross a bucket boundary (how many rows came
before, the last row of the previous active bucket, the first row of the next
one) come from a one-row-per-(key, bucket) summary, which is small enough to
window per key. The result is exact, and no task sees more than one bucket of
one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from access_audit.functions.time import MICROS_PER_HOUR


def ordered_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    payload: Sequence[str],
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Adds ``_pos`` (1-based position in the key), ``_prev`` and ``_next``.

    Rows of each key are ordered by (``ts``, ``tiebreak``), which must be
    unique within a key. ``_prev`` and ``_next`` are structs of
    (``ts``, ``tiebreak``, *``payload``) for the neighbouring rows, NULL at
    either end.
    """
    keys = list(keys)
    fields = [ts, tiebreak, *payload]
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)).cast("long")
    rows = df.withColumn("_bucket", bucket).withColumn("_row", F.struct(*fields))

    local = Window.partitionBy(*keys, "_bucket").orderBy(ts, tiebreak)
    rows = (
        rows.withColumn("_local_pos", F.row_number().over(local))
        .withColumn("_local_prev", F.lag("_row").over(local))
        .withColumn("_local_next", F.lead("_row").over(local))
    )

    per_bucket = df.withColumn("_bucket", bucket).groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*fields)).alias("_first"),
        F.max(F.struct(*fields)).alias("_last"),
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_bucket_prev"),
        F.lead("_first").over(across).alias("_bucket_next"),
    )
    joined = rows.join(carry, [*keys, "_bucket"], "inner")
    return joined.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_local_pos")).alias("_pos"),
        F.coalesce("_local_prev", "_bucket_prev").alias("_prev"),
        F.coalesce("_local_next", "_bucket_next").alias("_next"),
    )
