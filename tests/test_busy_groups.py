"""One busy bidder and one busy auction: the same results, and only their own bids take the split plan."""

import pytest
from pyspark.sql import functions as F
from gavel.operators import features as feat

BUSY = ("busy", "full")
QUERIES = [
    "time_features",
    "device_features",
    "bidder_sequence",
    "diversity_features",
    "median_fill_values",
    "bidder_profiles",
    "labelled_profiles",
    "feature_vectors",
    "stratified_split",
    "split_summary",
    "class_weights",
    "scaler_statistics",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: a bidder with a third of all bids, an auction with a fifth, some bids delivered twice."""
    path = str(tmp_path_factory.mktemp("busy"))
    n = F.col("id")
    bids = spark.range(1500).select(
        n.alias("bid_id"), F.when(n % 3 == 0, "busy").otherwise(F.concat(F.lit("b"), n % 40)).alias("bidder_id"),
        F.when(n % 5 == 0, "full").otherwise(F.concat(F.lit("a"), n % 31)).alias("auction"), F.lit("toys").alias("merchandise"),
        F.concat(F.lit("d"), n % 11).alias("device"), (n * 7919 % 1000).alias("time"), F.lit("us").alias("country"),
        F.concat(F.lit("ip"), n % 13).alias("ip"), F.concat(F.lit("u"), n % 17).alias("url"),
        F.timestamp_seconds(n * 60).cast("timestamp_ntz").alias("received_at"))
    bids.union(bids.where("bid_id % 50 = 0")).write.parquet(
        f"{path}/bids.parquet")
    roster = spark.range(41).select(F.when(n == 40, "busy").otherwise(F.concat(F.lit("b"), n)).alias("bidder_id"),
                                    F.lit("p").alias("payment_account"), F.lit("x").alias("address"))
    roster.withColumn("outcome", F.when(F.xxhash64("bidder_id") % 4 == 0, 1.0).otherwise(0.0)).write.parquet(
        f"{path}/bidders.parquet")
    roster.write.parquet(f"{path}/candidates.parquet")
    spark.createDataFrame([("f1", 1, "bid_id,bidder_id,auction,merchandise,device,time,country,ip,url")],
                          "file_name string, line_no int, line string").write.parquet(f"{path}/bid_uploads.parquet")
    return path


def rounded(df):
    numbers = {c: F.round(c, 6) for c, kind in df.dtypes if kind == "double"}
    numbers |= {c: F.transform(c, lambda v: F.round(v, 6)) for c, kind in df.dtypes if kind == "array<double>"}
    return sorted(map(str, df.withColumns(numbers).collect()))


def test_bids_are_numbered_once_beside_a_busy_bidder(spark, folder, capsys):
    skew = feat.Skew(bidders=("busy",), max_group_rows=200)
    numbered = feat.auction_sequence(spark.read.parquet(f"{folder}/bids.parquet"), skew)
    plain = rounded(feat.positions(numbered))
    found = feat.positions(numbered, skew)
    found.explain()
    assert "windowspecdefinition(auction" not in capsys.readouterr().out
    assert rounded(found) == plain
