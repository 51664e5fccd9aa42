"""Shards of nearly equal bytes whose documents are alike, cut by a k-d tree over document metadata.

All shards start as one node. A node that is to become several shards is split
along the metadata dimension in which its documents differ most, at the weighted
median (for an odd number of shards, at the matching share of the bytes). The
cut is found by counting bytes in ranges of the dimension and looking closer at
the range that holds it, so no task ever sees a node as a whole. Equal texts move
as one group and share a shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import cut_lineage

OVERHEAD = 8  # bytes that a shard stores per document beside its text
RANGES = 1024
LOOKS = 4  # times the range holding the cut is refined: 1024 ** 4 ranges in all
SLOT_BUCKETS = 2048
DIMENSIONS = ("length", "source", "lang", "age")


def documents_with_keys(documents: DataFrame) -> DataFrame:
    """Size, checksum and text group of every row; rows keep their own number, so repeated ids stay apart."""
    text = F.coalesce("text", F.lit(""))
    present = [c if c in documents.columns else None for c in ("source", "lang")]
    extra = [(F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) if c else F.lit(0).cast("long")).alias(name)
             for c, name in zip(present, ("source", "lang"))]
    return documents.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), *extra)


def text_groups(keyed: DataFrame) -> DataFrame:
    """One row per distinct text: bytes of all its copies and its place in every dimension.

    A place is a whole number below 2**62: the metadata value in the upper half,
    and a hash below it that tells texts of equal metadata apart.
    """
    tie = F.shiftright(F.col("h1").bitwiseAND(F.lit((1 << 62) - 1)), 31)
    upper = {"length": F.min(F.least("size", F.lit((1 << 31) - 1))), "source": F.shiftright(F.min("source"), 1),
             "lang": F.shiftright(F.min("lang"), 1),
             "age": F.pmod(F.min(F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long"))), F.lit(1 << 31))}
    grouped = keyed.groupBy("h1", "h2").agg(F.sum("size").alias("weight"), *[v.alias(k) for k, v in upper.items()])
    return grouped.select("h1", "h2", "weight",
                          *[(F.shiftleft(F.col(d).cast("long"), 31) + tie).alias(d) for d in DIMENSIONS])


def _choose(cases: dict[int, Column], otherwise: Column) -> Column:
    return reduce(lambda rest, item: F.when(F.col("node") == item[0], item[1]).otherwise(rest), cases.items(), otherwise)


def find_cuts(placed: DataFrame, parts: dict[int, int], spread: dict[str, int]) -> dict[int, tuple[str, int]]:
    """For every node its widest dimension and the place where the left part's share of the bytes ends."""
    ends = [f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("lo", F.min), ("hi", F.max))]
    nodes = {r["node"]: r for r in placed.where(F.col("node").isin(*parts)).groupBy("node")
             .agg(F.sum("weight").alias("total"), *ends).collect()}
    widest = {n: max(DIMENSIONS, key=lambda d: (r[f"hi_{d}"] - r[f"lo_{d}"]) / spread[d]) for n, r in nodes.items()}
    low = {n: r[f"lo_{widest[n]}"] for n, r in nodes.items()}
    width = {n: r[f"hi_{widest[n]}"] - low[n] + 1 for n, r in nodes.items()}
    wanted = {n: r["total"] * (parts[n] // 2) / parts[n] for n, r in nodes.items()}
    for _ in range(LOOKS if nodes else 0):
        step = {n: -(-w // RANGES) for n, w in width.items()}
        none = F.lit(None).cast("long")
        at = _choose({n: F.col(widest[n]) - F.lit(low[n]) for n in nodes}, none)
        near = placed.select("node", "weight", at.alias("at")).where(
            (F.col("at") >= 0) & (F.col("at") < _choose({n: F.lit(w) for n, w in width.items()}, none)))
        sums = near.groupBy("node", F.floor(F.col("at") / _choose({n: F.lit(s) for n, s in step.items()}, F.lit(1)))
                            .alias("range")).agg(F.sum("weight").alias("bytes"))
        filled: dict[int, list] = {n: [] for n in nodes}
        for row in sums.collect():  # at most RANGES rows a node
            filled[row["node"]].append((row["range"], row["bytes"]))
        for n, ranges in filled.items():
            for number, size in sorted(ranges):
                if size >= wanted[n] or number == max(ranges)[0]:
                    low[n], width[n] = low[n] + number * step[n], step[n]
                    break
                wanted[n] -= size
    return {n: (widest[n], low[n] + (width[n] if wanted[n] > 0 else 0)) for n in nodes}


def assign_shards(groups: DataFrame, shards: int) -> DataFrame:
    """``groups`` with the column ``node``, their shard from 0 to ``shards`` - 1."""
    span = groups.agg(*[(F.max(d) - F.min(d) + 1).alias(d) for d in DIMENSIONS]).first()
    spread = {d: span[d] or 1 for d in DIMENSIONS}
    parts, placed = {0: shards}, groups.withColumn("node", F.lit(0))
    while max(parts.values()) > 1:
        wide = {n: k for n, k in parts.items() if k > 1}
        cuts = find_cuts(placed, wide, spread)
        right = {n: F.when(F.col(d) >= F.lit(at), n + wide[n] // 2).otherwise(n) for n, (d, at) in cuts.items()}
        placed = cut_lineage(placed.withColumn("node", _choose(right, F.col("node"))), "shard-level")
        parts = {m: k for n, p in parts.items() for m, k in
                 ([(n, p // 2), (n + p // 2, p - p // 2)] if p > 1 else [(n, p)])}
    return placed


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document.

    Returns ``doc_id``, ``size`` (bytes of the text plus 8), ``text_crc32``,
    ``law`` (``bytes``: shards hold nearly equal bytes), ``shard``, ``slot`` (its
    place in the shard, gapless from 0) and ``grown_shard`` (null: a k-d tree is cut
    anew for another number of shards). A null text counts as empty; repeated rows
    get slots of their own.
    """
    keyed = cut_lineage(documents_with_keys(documents), "shard-keys")
    placed = assign_shards(text_groups(keyed), shards).select("h1", "h2", F.col("node").alias("shard"))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).cast("int")
    rows = cut_lineage(keyed.join(placed, ["h1", "h2"]).withColumn("bucket", bucket)
                       .select("doc_id", "size", "text_crc32", "h1", "shard", "bucket"), "shard-rows")
    # Rows are numbered inside small buckets; a bucket starts where the shard's earlier buckets end.
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside) - 1).join(F.broadcast(starts), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
