"""Users linked through the personal devices they share.

Two users are linked when both authenticated on the same client, counting
only clients with a bounded number of distinct users (store terminals would
otherwise link everyone). Groups are the connected components of that graph,
found by min-label propagation on the bipartite user-client graph: each round
gives every client the least label of its users and every user the least
label of its clients. Each round is two grouped aggregations; the loop on the
driver only reads how many labels changed, and every round's labels are
checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_audit.runtime import checkpoint

MAX_USERS_PER_DEVICE = 20


def device_links(authenticated: DataFrame, max_users: int = MAX_USERS_PER_DEVICE) -> DataFrame:
    """Distinct (user_id, client_id) pairs on clients with at most ``max_users`` users."""
    pairs = authenticated.select("user_id", "client_id").distinct()
    small = (
        pairs.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("_users"))
        .where(F.col("_users") <= max_users)
        .select("client_id")
    )
    return pairs.join(small, "client_id", "left_semi")


def connected_users(links: DataFrame) -> DataFrame:
    """Component label (least user id of its component) of every linked user.

    Each round moves labels one hop through the devices (a client takes the
    least label of its users, a user the least label of its clients) and then
    shortcuts them (a user takes its label's own label, pointer jumping), so
    long chains of shared devices need about logarithmically many rounds.
    Labels only ever fall to ids of the same component, so the fixpoint is
    the least id of each component.
    """
    links = checkpoint(links)
    labels = checkpoint(links.select("user_id").distinct().withColumn("label", F.col("user_id")))
    while True:
        client_label = links.join(labels, "user_id").groupBy("client_id").agg(F.min("label").alias("c_label"))
        proposed = links.join(client_label, "client_id").groupBy("user_id").agg(F.min("c_label").alias("proposed"))
        hopped = labels.join(proposed, "user_id", "left").select(
            "user_id", F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("hop"), "label"
        )
        jumps = hopped.select(F.col("user_id").alias("_via"), F.col("hop").alias("_via_label"))
        updated = checkpoint(
            hopped.join(jumps, F.col("hop") == F.col("_via"), "left").select(
                "user_id",
                F.least(F.col("hop"), F.coalesce(F.col("_via_label"), F.col("hop"))).alias("new_label"),
                "label",
            )
        )
        changed = updated.where(F.col("new_label") < F.col("label")).limit(1).count()
        labels = updated.select("user_id", F.col("new_label").alias("label"))
        if changed == 0:
            return labels


def shared_device_user_groups(authenticated: DataFrame, max_users: int = MAX_USERS_PER_DEVICE) -> DataFrame:
    """Users in components of two or more, with the component's least user id and size."""
    labels = connected_users(device_links(authenticated, max_users))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("user_id", F.col("label").alias("group_id"), "group_size")
    )
