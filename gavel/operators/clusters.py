"""Groups of bidders connected, directly or through others, by identities they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import cut_lineage


def connected_members(holders: DataFrame) -> DataFrame:
    """The smallest member that each ``member`` is connected with: ``member``, ``cluster_id``.

    ``holders`` has one row per ``member`` and ``identity``. Members never meet each
    other in pairs: each round, an identity takes the smallest cluster among its
    holders and hands it back to them, so one that very many share costs as many
    rows as it has holders. A cluster that is absorbed passes its new name to all of
    its members, and names are followed to their own cluster, so that the number of
    rounds grows with the logarithm of the longest chain.
    """
    holders = holders.select("member", "identity").where("member IS NOT NULL AND identity IS NOT NULL").distinct()
    # An identity with one holder connects nobody.
    shared = holders.groupBy("identity").agg(F.count("*").alias("n")).where("n > 1").select("identity")
    holders = cut_lineage(holders.join(shared, "identity", "left_semi"), "holders")
    names = cut_lineage(holders.select("member", F.col("member").alias("cluster_id")).distinct(), "clusters")
    while True:
        lowest = holders.join(names, "member").groupBy("identity").agg(F.min("cluster_id").alias("lowest"))
        offered = holders.join(lowest, "identity").groupBy("member").agg(F.min("lowest").alias("offered"))
        seen = cut_lineage(names.join(offered, "member"), "clusters")
        absorbed = seen.groupBy("cluster_id").agg(F.min("offered").alias("into"))
        moved = cut_lineage(seen.join(absorbed, "cluster_id").select(
            "member", F.col("cluster_id").alias("before"), F.least("offered", "into", "cluster_id").alias("cluster_id")), "clusters")
        follow = moved.select(F.col("member").alias("cluster_id"), F.col("cluster_id").alias("onward"))
        moved = cut_lineage(moved.join(follow, "cluster_id").select("member", "before", F.col("onward").alias("cluster_id")),
                            "clusters")
        names = moved.select("member", "cluster_id")
        if not moved.where(F.col("before") != F.col("cluster_id")).limit(1).count():
            return names


def cluster_summary(roster: DataFrame, names: DataFrame) -> DataFrame:
    """Every bidder of ``roster`` (bidder_id, role, outcome) with its cluster's size, bots and candidates."""
    rows = roster.join(names.withColumnRenamed("member", "bidder_id"), "bidder_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "bidder_id"))
    sizes = rows.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.count_if(F.col("outcome") == 1).alias("cluster_bots"),
        F.count_if(F.col("role") == "candidate").alias("cluster_candidates"))
    return rows.join(sizes, "cluster_id").select("bidder_id", "role", "outcome", "cluster_id", "cluster_size",
                                                 "cluster_bots", "cluster_candidates")
