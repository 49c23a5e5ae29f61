"""Unsupervised ranking of clients by how unusual their sign-in behaviour is.

Each client gets a small behaviour profile (failure shares, how many different
emails fail on it, how much of its traffic is at night). Every
feature is scaled by robust statistics learned from all clients (median and
median absolute deviation, both approximate quantiles over the distributed
per-client table), and the score is the root mean square of the robust
z-scores. How busy a client is does not count, so a store kiosk stays unsuspicious;
a credential-stuffing client stands out on several features at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.functions.time import utc_hour
from access_audit.runtime import checkpoint

FEATURES = [
    "failed_share",
    "auth_error_share",
    "input_error_share",
    "log_failing_emails",
    "night_share",
]
# MAD of a normal distribution is 0.6745 sigma.
MAD_TO_SIGMA = 1.4826
# Attempts at which a client's deviations count half; a share of two or three attempts says little.
HALF_WEIGHT_ATTEMPTS = 20
# The mean deviation of a normal distribution is 0.7979 sigma.
MEAN_DEVIATION_TO_SIGMA = 1.2533
QUANTILE_ACCURACY = 10_000


def client_features(decided: DataFrame) -> DataFrame:
    """Per-client behaviour profile from the decided attempts."""

    def share(cond: F.Column) -> F.Column:
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    outcome = F.col("outcome")
    per_client = decided.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        share(outcome != "routed").alias("failed_share"),
        share(outcome == "auth_error").alias("auth_error_share"),
        share(outcome.isin("invalid_email", "missing_credentials")).alias("input_error_share"),
        F.approx_count_distinct("user_id", 0.02).alias("users"),
        F.approx_count_distinct("email_norm", 0.02).alias("emails"),
        F.approx_count_distinct(F.when(outcome == "auth_error", F.col("email_norm")), 0.02).alias("failing_emails"),
        share(utc_hour(F.col("ts")) < 6).alias("night_share"),
    )
    return per_client.withColumn("log_failing_emails", F.log1p("failing_emails"))


def anomalous_client_scores(decided: DataFrame) -> DataFrame:
    """Clients with their features and robust anomaly ``score`` (higher is more unusual).

    The score orders clients for review; sort by it to read the ranking. No
    global rank column is attached, since numbering every client would move
    the whole client table into one task.
    """
    features = checkpoint(client_features(decided))
    medians = features.agg(
        *[F.percentile_approx(f, 0.5, QUANTILE_ACCURACY).alias(f) for f in FEATURES]
    ).first()
    deviations = features.agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.lit(medians[f])), 0.5, QUANTILE_ACCURACY).alias(f) for f in FEATURES],
        *[F.avg(F.abs(F.col(f) - F.lit(medians[f]))).alias(f"mean_{f}") for f in FEATURES],
    ).first()
    z_terms = []
    for f in FEATURES:
        spread = (deviations[f] or 0.0) * MAD_TO_SIGMA
        if spread <= 0:
            # Over half of all clients share one value; the mean deviation still tells the usual distance from it.
            spread = (deviations[f"mean_{f}"] or 0.0) * MEAN_DEVIATION_TO_SIGMA or 1.0
        z_terms.append(F.pow((F.col(f) - F.lit(medians[f])) / F.lit(spread), 2))
    evidence = F.col("attempts") / (F.col("attempts") + HALF_WEIGHT_ATTEMPTS)
    score = evidence * F.sqrt(sum(z_terms[1:], z_terms[0]) / F.lit(float(len(FEATURES))))
    return features.withColumn("score", score).select(
        "client_id",
        "score",
        "attempts",
        "failed_share",
        "auth_error_share",
        "input_error_share",
        "users",
        "emails",
        "night_share",
    )
