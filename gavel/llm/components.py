"""Connected components of a graph given as links, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``. Each round, nodes take the smallest
    root around them and then the root of that root, which halves long chains, so
    the number of rounds grows with the logarithm of the longest one.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.where(F.col("a") != F.col("b")).distinct(), "links")
    roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                        .select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near")))
        # A node's old root may take the smaller one as well, and with it all who point there.
        hooks = (near.join(roots, near["a"] == roots["node"]).where(F.col("near") < F.col("root"))
                 .groupBy(F.col("root").alias("hooked")).agg(F.min("near").alias("onto")))
        lower = (roots.join(near, roots["node"] == near["a"], "left").join(hooks, roots["root"] == hooks["hooked"], "left")
                 .select("node", F.col("root").alias("old"), F.least("root", "near", "onto").alias("root")))
        lower = cut_lineage(lower, "roots")
        above = lower.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = lower.join(above, lower["root"] == above["up"], "left").select(
            "node", "old", F.least("root", "top").alias("root"))
        jumped = cut_lineage(jumped, "roots")
        if not jumped.where(F.col("old") != F.col("root")).limit(1).count():
            return jumped.select("node", "root")
        roots = jumped.select("node", "root")
