"""Ordered sequences on skewed groups, and the inputs that once upset them."""

from pyspark.sql import functions as F

from gavel.operators.ordered import deal_into_ranges, sequence

ROWS, BOUND = 20_000, 1_000


def skewed_bids(spark):
    """One bidder holds nearly all bids, one of them at a time far from the others; many bids share a time."""
    n = F.col("id")
    return spark.range(ROWS).select(
        n.alias("bid_id"), F.when(n % 50 == 0, F.concat(F.lit("b"), n % 7)).otherwise("busy").alias("bidder_id"),
        F.when(n == 1, F.lit(10**15)).when(n % 3 == 0, F.lit(5)).otherwise(n % 1000).alias("time"))


def test_ranges_are_even_despite_an_outlier_and_a_dominant_key(spark):
    dealt = deal_into_ranges(skewed_bids(spark), [F.col("bidder_id"), F.col("time"), F.col("bid_id")], BOUND)
    assert dealt.groupBy("_range").count().agg(F.max("count")).first()[0] <= 3 * BOUND


def test_split_groups_keep_positions_and_previous_rows(spark):
    bids = skewed_bids(spark)
    plain = sequence(bids, "bidder_id", carry=["bid_id"], chunked=False)
    split = sequence(bids, "bidder_id", carry=["bid_id"], max_group_rows=BOUND, chunked=True)
    names = ["bid_id", "bidder_id", "time", "_pos", "_prev_time", "_prev_bid_id"]
    assert sorted(map(str, split.select(names).collect())) == sorted(map(str, plain.select(names).collect()))
