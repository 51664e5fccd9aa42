"""Bounded-memory summaries of the bid log: distinct-count sketches, heavy hitters, approximate medians.

These trade exactness for memory that does not grow with the busiest group:

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
  across partitions and can be stored and unioned later;
* heavy hitters use the frequent-items sketch behind ``approx_top_k``, with far more counters than there can be
  heavy hitters, so an estimate is off by a few hundredths of a percent of all rows at most;
* medians use ``percentile_approx`` (a Greenwald-Khanna sketch): the result is
  a value of the set whose rank is within ``1 / accuracy`` of the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators import features as feat
from gavel.operators.ordered import DEFAULT_MAX_GROUP_ROWS
from gavel.schema import FEATURE_TYPES

HLL_LG_K = 12
HEAVY_HITTER_COUNTERS = 20_000
MEDIAN_ACCURACY = 1000
# Output names of the distinct-count columns.
PLURALS = {"auction": "auctions", "device": "devices", "country": "countries", "ip": "ips"}


def approx_distinct_counts(bids: DataFrame, key: str = "bidder_id",
                           columns=("auction", "device", "country", "ip"), lg_k: int = HLL_LG_K) -> DataFrame:
    """Per key: exact distinct bid_ids and a sketch estimate of each column's distinct non-null values.

    With ``lg_k`` 12 the relative standard error is about 1.6%; small sets are
    counted almost exactly, as the sketch stores few values in list form.
    """
    distinct = bids.dropDuplicates(["bid_id"])
    aggs = [F.count(F.lit(1)).alias("bids")]
    aggs += [F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(f"approx_{PLURALS.get(c, c + 's')}")
             for c in columns]
    out = distinct.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(c).cast("long") for c in out.columns if c != key])


def heavy_hitters(bids: DataFrame, key: str = "bidder_id", min_share: float = 0.01,
                  counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Keys that hold at least ``min_share`` of the distinct bids, from a frequent-items sketch.

    A key is reported when its estimate reaches 95% of the share, which leaves room
    for the sketch's error: every key with the full share appears, and none that is
    far below it. No more than ``1 / (0.9 * min_share)`` keys can hold 90% of it.
    """
    distinct = bids.dropDuplicates(["bid_id"]).select(F.col(key).cast("string").alias("key"))
    top = F.expr(f"approx_top_k(key, {int(1 / (0.9 * min_share)) + 1}, {counters})")
    found = distinct.agg(F.count(F.lit(1)).alias("_t"), top.alias("_top")).select("_t", F.inline("_top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= 0.95 * min_share * F.col("_t"))).select(
        F.col("item").alias(key), F.col("count").cast("long").alias("est_bids"),
        (F.col("count") / F.col("_t")).alias("share"))


def approx_profile_medians(bids: DataFrame, roster_ids: DataFrame, accuracy: int = MEDIAN_ACCURACY,
                           max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """bids_count and the three median features of every roster member from quantile sketches.

    Undefined medians take the approximate median of their column over members
    with bids; members without bids get 0. Sketches merge map-side, so neither a
    busy bidder nor a large roster is ever gathered in one task.
    """
    cols = [c for c in feat.SEQUENCE_COLUMNS if c in bids.columns]
    cohort = feat.cohort_rows(bids.select(*cols), roster_ids)
    skew = feat.detect_skew(cohort, roster_ids, max_group_rows)
    b = feat.bidder_sequence(cohort, skew).groupBy("bidder_id").agg(
        F.count(F.lit(1)).alias("bids_count"),
        F.percentile_approx(F.col("tdiff").cast("double"), 0.5, accuracy).alias("tdiff_median"))
    a = feat.auction_sequence(cohort, skew).groupBy("bidder_id").agg(
        F.percentile_approx(F.col("price_level").cast("double"), 0.5, accuracy).alias("price_median"),
        F.percentile_approx(F.col("response").cast("double"), 0.5, accuracy).alias("response_median"))
    active = b.join(a, "bidder_id", "inner")
    medians = ("tdiff_median", "price_median", "response_median")
    fill = active.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"_m_{c}") for c in medians])
    # One row of fill values.
    filled = active.crossJoin(F.broadcast(fill)).select(
        "bidder_id", "bids_count", *[F.coalesce(c, f"_m_{c}").alias(c) for c in medians])
    idle = roster_ids.join(active.select("bidder_id"), "bidder_id", "left_anti").select(
        "bidder_id", F.lit(0).alias("bids_count"), *[F.lit(0.0).alias(c) for c in medians])
    out = filled.unionByName(idle)
    return out.select("bidder_id", F.col("bids_count").cast(FEATURE_TYPES["bids_count"]),
                      *[F.col(c).cast("double") for c in medians])
