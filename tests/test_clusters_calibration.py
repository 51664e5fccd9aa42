"""Clusters and calibrated scores against brute-force versions on made-up rows."""

import random

import pytest

from gavel.operators.calibration import calibrated_scores, compare_auc
from gavel.operators.clusters import connected_members


def brute_clusters(holders):
    name = {m: m for m, _ in holders}
    changed = True
    while changed:
        changed = False
        for identity in {i for _, i in holders}:
            members = [m for m, i in holders if i == identity]
            lowest = min(name[m] for m in members)
            for m in members:
                changed, name[m] = changed or name[m] != lowest, lowest
    return name


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    chain = [(f"c{i:03}", f"link{j}") for i in range(60) for j in (i, i + 1)]  # a chain, in order
    order = rng.sample(range(60), 60)
    mixed = [(f"m{order[i]:03}", f"knot{j}") for i in range(60) for j in (i, i + 1)]  # and one in random order
    loose = [(f"x{rng.randint(0, 80):03}", f"id{rng.randint(0, 60)}") for _ in range(90)]
    common = [(f"h{i:04}", "shared by very many") for i in range(2000)] + [("h0007", "link60")]
    holders = chain + mixed + loose + common + loose[:10]
    rows = spark.createDataFrame(holders + [("alone", None), (None, "id1")], "member string, identity string")
    got = {r["member"]: r["cluster_id"] for r in connected_members(rows).collect()}
    expected = brute_clusters(sorted(set(holders)))
    assert {m: got.get(m, m) for m in expected} == expected
    assert connected_members(rows.limit(0)).count() == 0


def pooled(counts):
    """Plain pool-adjacent-violators over (score, n, bots) in ascending order."""
    blocks = []
    for score, n, bots in sorted(counts):
        blocks.append([n, bots, [score]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, bots, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + bots, blocks[-1][2] + scores]
    return {score: bots / n for n, bots, scores in blocks for score in scores}


@pytest.mark.parametrize("size", [1, 3, 10, 100_000])
def test_calibration_matches_plain_pooling(spark, size):
    rng = random.Random(2)
    rows = [("r1", f"b{i}", s := round(rng.random(), 2), int(rng.random() < s * s)) for i in range(500)]
    rows += [("r2", f"b{i}", i / 50, int(i > 30)) for i in range(50)]  # already rising
    rows += [("r3", f"b{i}", i / 50, int(i < 30)) for i in range(50)]  # ranked the wrong way round
    rows += [("r4", "b1", 0.5, 1), ("r5", "b1", 0.5, 0)]
    rows += [("r6", f"b{i}", (i + 1) / 10, i % 2) for i in range(4)]
    got = calibrated_scores(spark.createDataFrame(rows, "run_id string, bidder_id string, score double, outcome int"), size).collect()
    for run in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == run]
        counts = [(s, sum(r[2] == s for r in own), sum(r[3] for r in own if r[2] == s)) for s in {r[2] for r in own}]
        found = {r["score"]: r for r in got if r["run_id"] == run}
        assert {(s, r["n"], r["bots"]) for s, r in found.items()} == set(counts)
        assert {s: pytest.approx(r["calibrated"], abs=1e-12) for s, r in found.items()} == pooled(counts)
    assert [r["calibrated"] for r in sorted(got) if r["run_id"] == "r6"] == [0, 0.5, 0.5, 1]


def test_comparison_without_a_class_or_a_change(spark):
    rows = [(run, f"b{i}", i / 10, int(i > 3 and run != "r0")) for run in ("r0", "r1", "r2", "r3") for i in range(6)]
    rows = [r for r in rows if r[0] != "r3"] + [("r3", "b1", 0.1, 0)]
    got = {r["run_id"]: r for r in compare_auc(spark.createDataFrame(
        rows, "run_id string, bidder_id string, score double, outcome int")).collect()}
    assert (got["r0"]["auc"], got["r0"]["std_error"], got["r0"]["z"]) == (None, None, None)
    assert (got["r1"]["auc"], got["r1"]["difference"], got["r1"]["std_error"], got["r1"]["z"]) == (1, 0, 0, None)
    assert (got["r2"]["n_pos"], got["r2"]["n_neg"], got["r2"]["difference"]) == (0, 1, None)
