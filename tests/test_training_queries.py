"""Training preparation against reference SQL and its laws, and the model on a small budget."""

import pytest
from pyspark.sql import functions as F
from gavel.operators import prepare as prep
from gavel.plans import profiles as P
from gavel.plans import training as T
from gavel.plans import training_sql as S
from gavel.schema import FEATURE_NAMES
from tests.conftest import sf_dir
from tests.helpers import assert_same, sql_frame

CASES = [
    ("feature_vectors", S.FEATURE_VECTORS_SQL, ["bidder_id"]),
    ("split_summary", S.SPLIT_SUMMARY_SQL, ["split", "outcome"]),
    ("class_weights", S.CLASS_WEIGHTS_SQL, ["outcome"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, key):
    df = getattr(T, name)(spark, sf_dir(folder))
    assert_same(df, sql_frame(sf_dir(folder), sql), key, rel=1e-9)


def test_split_sizes_follow_the_rule(spark):
    rows = spark.createDataFrame([(f"h{i:04d}", 0) for i in range(1220)] + [(f"b{i:03d}", 1) for i in range(66)],
                                 "bidder_id string, outcome int")
    split = prep.stratified_split(rows, seed=1)
    got = {(r["split"], r["outcome"]): r["n"] for r in prep.split_summary(split).collect()}
    assert got == {("train", 0): 975, ("train", 1): 53, ("validation", 0): 245, ("validation", 1): 13}


def test_split_ignores_row_order_and_partitioning(spark):
    rows = spark.createDataFrame([(f"id{i}", i % 7 == 0) for i in range(500)], "bidder_id string, flag boolean")
    rows = rows.select("bidder_id", F.col("flag").cast("int").alias("outcome"))
    a = prep.stratified_split(rows, seed=3).select("bidder_id", "split")
    b = prep.stratified_split(rows.repartition(11).orderBy(F.rand(5)), seed=3).select("bidder_id", "split")
    c = prep.stratified_split(rows, seed=3, max_group_rows=13).select("bidder_id", "split")
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(c.collect())
    other = prep.stratified_split(rows, seed=4).select("bidder_id", "split")
    assert sorted(a.collect()) != sorted(other.collect())


def test_scaler_uses_training_rows_only(spark):
    p = T.prepare(spark, sf_dir("sf0.01"))
    stats = {r["feature"]: r for r in p.stats.collect()}
    assert [stats[c]["position"] for c in FEATURE_NAMES] == list(range(1, 25))
    poisoned = p.split.withColumn("bids_count", F.when(F.col("split") == "validation", F.lit(10 ** 9))
                                  .otherwise(F.col("bids_count")))
    again = prep.scaler_statistics(poisoned.where(F.col("split") == "train"))
    assert again.where(F.col("feature") == "bids_count").first()["mean"] == pytest.approx(stats["bids_count"]["mean"])
    scaled = p.scaled.where(F.col("split") == "train")
    n = scaled.count()
    for i in (0, 5, 23):
        e = F.element_at("features", i + 1)
        m = scaled.agg(F.avg(e).alias("m"), F.stddev_pop(e).alias("s")).first()
        assert m["m"] == pytest.approx(0.0, abs=1e-9)
        assert m["s"] == pytest.approx(1.0, abs=1e-9) or m["s"] == pytest.approx(0.0, abs=1e-12)
    assert n > 0


def test_balanced_rows_repeat_minority(spark):
    p = T.prepare(spark, sf_dir("sf0.01"))
    w = {r["outcome"]: r for r in p.weights.collect()}
    copies = {r["outcome"]: r["c"] for r in p.balanced.groupBy("outcome", "bidder_id").agg(
        F.max("copy").alias("c")).groupBy("outcome").agg(F.max("c").alias("c")).collect()}
    assert copies[0] == 1
    assert copies[1] == int(w[1]["weight"] / w[0]["weight"] + 0.5)
    train_ids = p.split.where(F.col("split") == "train").select("bidder_id").distinct().count()
    assert p.balanced.select("bidder_id").distinct().count() == train_ids


def test_labelled_profiles_feed_vectors(spark):
    folder = sf_dir("sf0.001")
    v = T.feature_vectors(spark, folder)
    assert v.count() == P.labelled_profiles(spark, folder).count()
    assert v.where(F.size("features") != 24).count() == 0
