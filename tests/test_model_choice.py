"""Choosing a model: cross-validation of families, and promotion of retrained models."""

import random

import pytest
from pyspark.sql import functions as F

from gavel.operators import evaluation as ev
from gavel.operators import prepare as prep
from gavel.plans import training as T
from gavel.schema import FEATURE_NAMES, FEATURE_TYPES
from tests.conftest import sf_dir

SMALL = {"hidden": (4,), "max_epochs": 2, "patience": 1}


def made_up_profiles(spark, humans, bots, signal=1.5, seed=2):
    """Profiles made up for the test; bots have a higher mean gap and bid count."""
    rng = random.Random(seed)
    rows = []
    for i in range(humans + bots):
        bot = int(i < bots)
        values = {f: rng.gauss(10, 1) for f in FEATURE_NAMES} | {"tdiff_mean": rng.gauss(10 + signal * bot, 1)}
        rows.append((f"b{i:04}", bot, *values.values()))
    raw = spark.createDataFrame(rows, "bidder_id string, outcome int, " + ", ".join(f"{f} double" for f in FEATURE_NAMES))
    return raw.select("bidder_id", *[F.col(f).cast(FEATURE_TYPES[f]) for f in FEATURE_NAMES], "outcome")


def test_folds_share_out_each_class(spark):
    rows = spark.createDataFrame([(f"id{i}", int(i < 13)) for i in range(130)], "bidder_id string, outcome int")
    dealt = prep.stratified_folds(rows, 5, seed=1)
    sizes = {(r["outcome"], r["fold"]): r["count"] for r in dealt.groupBy("outcome", "fold").count().collect()}
    assert [sizes[1, f] for f in range(1, 6)] == [3, 3, 3, 2, 2]
    assert [sizes[0, f] for f in range(1, 6)] == [24, 24, 23, 23, 23]
    again = prep.stratified_folds(rows.repartition(7), 5, seed=1, max_group_rows=9)
    assert sorted(dealt.select("bidder_id", "fold").collect()) == sorted(again.select("bidder_id", "fold").collect())


def test_fold_without_bots_has_no_ranking_metrics(spark):
    rows = spark.createDataFrame([("a", "x", 0.9, 0), ("a", "y", 0.1, 0)], "run_id string, bidder_id string, score double, outcome int")
    chosen = spark.createDataFrame([("a", 0.95), ("b", 0.5)], "run_id string, best_threshold double")
    found = {r["run_id"]: tuple(r)[1:] for r in ev.metrics_at(rows, chosen).collect()}
    assert found == {"a": (2, 0, None, None, 0.95, 0.0), "b": (0, 0, None, None, 0.5, 0.0)}


def test_network_ranks_real_bidders_above_the_floor(spark):
    run = T.train_bot_model(spark, sf_dir("sf0.1"), hidden=(32, 16), max_epochs=8, patience=4)
    assert max(r.val_auc for r in run.result.history) >= 0.75
