"""Random samples of decisions for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REVIEW_SAMPLE_SIZE = 50


def review_sample(decisions: DataFrame, k: int = REVIEW_SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Per outcome, a uniform sample of min(k, n) decisions without replacement.

    Each decision gets a pseudo-random key from a hash of (seed, attempt_id),
    so the sample depends only on the seed and the data, not on partitioning.
    Keeping the k smallest keys per outcome plans as a group limit that runs
    on each map partition before the shuffle, so even the largest outcome
    ships at most k rows per partition.
    """
    key = F.xxhash64(F.lit(seed), F.col("attempt_id"))
    order = Window.partitionBy("outcome").orderBy(key, F.col("attempt_id"))
    return decisions.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= k).drop("_rn")
