"""Feature importance and review evidence on made-up profiles, against brute-force versions."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from gavel.operators.evidence import case_evidence
from gavel.operators.importance import exchanged_values, importance
from gavel.schema import FEATURE_NAMES, FEATURE_TYPES


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = []
    for i in range(240):
        bot = int(i % 6 == 0)
        values = {f: float(rng.randint(0, 9)) for f in FEATURE_NAMES}
        values |= {"tdiff_mean": bot + rng.random(), "tdiff_max": 7.0, "tdiff_ip": None if i % 4 else 1 / 3 + i % 3 * 1e-15,
                   "ip_entropy": None}
        rows.append((f"b{i:03}", bot, *values.values()))
    raw = spark.createDataFrame(rows, "bidder_id string, outcome int, " + ", ".join(f"{f} double" for f in FEATURE_NAMES))
    return raw.select("bidder_id", "outcome", *[F.col(f).cast(FEATURE_TYPES[f]) for f in FEATURE_NAMES]).repartition(3).cache()


def test_exchanges_keep_every_value(profiles):
    features = ["bids_count", "tdiff_mean", "tdiff_ip"]
    rows = profiles.toPandas()
    given = exchanged_values(profiles, features, 3, seed=1).toPandas()
    assert len(given) == 3 * 3 * len(rows)
    for (feature, _), part in given.groupby(["feature", "round"]):
        assert sorted(part["bidder_id"]) == sorted(rows["bidder_id"])
        assert sorted(part["value"].fillna(-1)) == sorted(rows[feature].astype(float).fillna(-1))
    rounds = [part.sort_values("bidder_id")["value"].tolist() for _, part in given[given["feature"] == "tdiff_mean"].groupby("round")]
    assert rounds[0] != rounds[1] != rounds[2] and rounds[0] != rows.sort_values("bidder_id")["tdiff_mean"].tolist()
    again = exchanged_values(profiles.repartition(7), features, 3, seed=1)
    assert sorted(map(str, again.collect())) == sorted(map(str, given.itertuples(index=False, name="Row")))or \
        again.exceptAll(exchanged_values(profiles, features, 3, seed=1)).count() == 0


def test_only_features_that_matter_cost_anything(profiles):
    def score(rows):
        return rows.withColumn("score", F.col("tdiff_mean") + F.col("tdiff_max"))

    found = {r["feature"]: r for r in importance(profiles, score, ["tdiff_mean", "tdiff_max", "bids_count"], rounds=4).collect()}
    assert found["tdiff_mean"]["auc_base"] == 1 and 0.3 < found["tdiff_mean"]["auc_drop"] < 0.7
    assert found["tdiff_max"]["auc_drop"] == 0 == found["bids_count"]["auc_drop"]
    humans = importance(profiles.where("outcome = 0"), score, ["tdiff_mean"], rounds=2).collect()
    assert [tuple(r) for r in humans] == [("tdiff_mean", None, None, None)]


def test_evidence_matches_brute_force(spark, profiles):
    cases = spark.createDataFrame([("r", "b000", 0.9), ("r", "b001", 0.8), ("r", "b012", 0.7)], "run_id string, bidder_id string, score double")
    found = case_evidence(cases, profiles).collect()
    assert len(found) == 3 * len(FEATURE_NAMES)
    rows = {r["bidder_id"]: r for r in profiles.collect()}
    for row in found:
        feature, own = row["feature"], rows[row["bidder_id"]][row["feature"]]
        humans = [r[feature] for r in rows.values() if r["outcome"] == 0 and r[feature] is not None]
        assert row["value"] == own
        assert row["human_median"] == (pytest.approx(median(humans), rel=1e-12) if humans else None)
        if own is None or not humans:
            assert row["human_percentile"] is None
        else:
            same = [abs(h - own) < 1e-12 for h in humans]
            below = sum(h < own and not s for h, s in zip(humans, same))
            assert row["human_percentile"] == pytest.approx((below + sum(same) / 2) / len(humans))
