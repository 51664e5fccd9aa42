"""Analysis jobs: exact summaries against reference SQL, sketches against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from gavel.operators import features as feat_mod
from gavel.operators import sketches
from gavel.plans import analysis as A
from gavel.plans import analysis_sql as S
from gavel.plans import profiles as P
from tests.conftest import sf_dir
from tests.helpers import assert_same, sql_frame

CASES = [
    ("feature_class_summary", S.FEATURE_CLASS_SUMMARY_SQL, ["feature", "outcome"], ["odd"]),
    ("roster_feature_skew", S.ROSTER_FEATURE_SKEW_SQL, ["feature"], ["odd"]),
    ("bot_bid_share_by_auction", S.BOT_BID_SHARE_BY_AUCTION_SQL, ["auction"], ["sf0.01", "odd"]),
    ("auction_bot_pressure_by_hour", S.AUCTION_BOT_PRESSURE_BY_HOUR_SQL, ["auction", "hour_start"], ["sf0.01", "odd"]),
    ("auction_summary", S.AUCTION_SUMMARY_SQL, ["auction"], ["sf0.01", "odd"]),
    ("shared_account_rings", S.SHARED_ACCOUNT_RINGS_SQL, ["kind", "value"], ["sf0.01", "odd"]),
    ("linked_bidder_clusters", S.LINKED_BIDDER_CLUSTERS_SQL, ["bidder_id"], ["sf0.1", "odd"]),
    ("candidate_account_links", S.CANDIDATE_ACCOUNT_LINKS_SQL, ["bidder_id", "kind", "value"], ["sf0.1", "odd"]),
    ("bidder_hourly_rhythm", S.BIDDER_HOURLY_RHYTHM_SQL, ["bidder_id"], ["sf0.01", "odd"]),
    ("shared_ip_bidders", S.SHARED_IP_BIDDERS_SQL, ["ip"], ["sf0.01", "odd"]),
    ("bot_bid_share_by_merchandise", S.BOT_BID_SHARE_BY_MERCHANDISE_SQL, ["merchandise"], ["sf0.01", "odd"]),
]


@pytest.mark.parametrize("name,sql,key,folder",
                         [(n, s, k, f) for n, s, k, fs in CASES for f in fs],
                         ids=[f"{n}-{f}" for n, _, _, fs in CASES for f in fs])
def test_matches_reference_sql(spark, name, sql, key, folder):
    df = getattr(A, name)(spark, sf_dir(folder))
    assert_same(df, sql_frame(sf_dir(folder), sql), key, rel=1e-9)


EXACT_DISTINCT = """
WITH d AS (SELECT DISTINCT ON (bid_id) * FROM bids)
SELECT bidder_id, COUNT(*) AS bids, COUNT(DISTINCT auction) AS auctions, COUNT(DISTINCT device) AS devices,
       COUNT(DISTINCT country) AS countries, COUNT(DISTINCT ip) AS ips
FROM d GROUP BY bidder_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sketches_within_error(spark, folder):
    got = A.approx_distinct_counts(spark, sf_dir(folder)).toPandas()
    exact = sql_frame(sf_dir(folder), EXACT_DISTINCT)
    m = got.merge(exact, on="bidder_id", how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["bids_x"] == m["bids_y"]).all()
    for c in ("auctions", "devices", "countries", "ips"):
        est, true = m[f"approx_{c}"].astype(float), m[c].astype(float)
        err = (est - true).abs()
        ok = (err <= 0.05 * true) | ((true < 20) & (err <= 1))
        assert ok.mean() >= 0.99, c
        assert (err <= 0.15 * true.clip(lower=1)).all(), c


EXACT_BIDDER_COUNTS = "SELECT bidder_id, COUNT(DISTINCT bid_id) AS n FROM bids GROUP BY bidder_id"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_meet_bounds(spark, folder):
    got = A.heavy_hitter_bidders(spark, sf_dir(folder)).toPandas()
    exact = sql_frame(sf_dir(folder), EXACT_BIDDER_COUNTS)
    t = exact["n"].sum()
    heavy = set(exact.loc[exact["n"] >= 0.01 * t, "bidder_id"])
    light = set(exact.loc[exact["n"] < 0.009 * t, "bidder_id"])
    reported = set(got["bidder_id"])
    assert heavy <= reported and not (reported & light)
    m = got.merge(exact, on="bidder_id")
    assert ((m["est_bids"] - m["n"]).abs() <= 0.001 * t).all()
    assert (m["share"] - m["est_bids"] / t).abs().max() < 1e-12


def test_heavy_hitter_at_exactly_the_share(spark):
    # A made-up log: one key holds a third of the rows, one exactly 1%, one half of that, and the rest are rare.
    keys = ["hot"] * 33_000 + ["edge"] * 1000 + ["light"] * 500 + [f"k{i}" for i in range(65_500)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "bid_id long, bidder_id string")
    got = {r["bidder_id"]: r["est_bids"] for r in sketches.heavy_hitters(rows.repartition(4)).collect()}
    assert set(got) == {"hot", "edge"}
    assert abs(got["hot"] - 33_000) <= 100 and abs(got["edge"] - 1000) <= 100


def _rank_ok(value, values) -> bool:
    """True when ``value`` is in the sorted list and its rank is within 1% (at least one) of the middle."""
    n = len(values)
    if value not in values:
        return False
    lo = values.index(value)
    hi = n - 1 - values[::-1].index(value)
    slack = max(1.0, 0.01 * n)
    mid_lo, mid_hi = (n - 1) // 2, n // 2
    return lo - slack <= mid_hi and hi + slack >= mid_lo


def test_approx_medians_within_rank_error(spark):
    from gavel.operators import features as feat
    from gavel.sources.tables import read_bids
    folder = sf_dir("sf0.01")
    approx = A.approx_profile_medians(spark, folder).toPandas().set_index("bidder_id")
    exact = P.bidder_profiles(spark, folder).toPandas().set_index("bidder_id")
    assert set(approx.index) == set(exact.index)
    assert (approx["bids_count"] == exact.loc[approx.index, "bids_count"]).all()
    idle = exact.index[exact["bids_count"] == 0]
    assert (approx.loc[idle, ["tdiff_median", "price_median", "response_median"]] == 0).all().all()
    roster = P.labelled_roster(spark, folder)
    cohort = feat.cohort_rows(read_bids(spark, folder, feat.SEQUENCE_COLUMNS), roster)
    sets = {}
    for name, seq, col in (("tdiff_median", feat.bidder_sequence(cohort), "tdiff"),
                           ("price_median", feat.auction_sequence(cohort), "price_level"),
                           ("response_median", feat.auction_sequence(cohort), "response")):
        grouped = seq.where(F.col(col).isNotNull()).groupBy("bidder_id").agg(
            F.sort_array(F.collect_list(F.col(col).cast("double"))).alias("v"))
        sets[name] = {r["bidder_id"]: list(r["v"]) for r in grouped.collect()}
    checked = 0
    for name, per_bidder in sets.items():
        for bidder, values in per_bidder.items():
            assert _rank_ok(approx.loc[bidder, name], values), (name, bidder)
            checked += 1
    assert checked > 0


def test_hourly_rhythm_on_built_rows(spark):
    from datetime import datetime
    rows = [(1, "a", 100, datetime(2026, 1, 1, 3, 5)), (1, "a", 100, datetime(2026, 1, 1, 3, 5)),
            (2, "a", 100, datetime(2026, 1, 1, 3, 50)), (3, "a", 100, datetime(2026, 1, 2, 4, 0)),
            (4, "a", 200, None), (5, "b", 7, None)]
    bids = spark.createDataFrame(rows, "bid_id long, bidder_id string, time long, received_at timestamp_ntz")
    got = {r.bidder_id: r.asDict() for r in feat_mod.hourly_rhythm(bids).collect()}
    a = got["a"]
    assert (a["bids"], a["active_hours"], a["longest_zero_gap_run"]) == (4, 2, 3)
    assert a["peak_hour_share"] == pytest.approx(2 / 3)
    assert a["hour_entropy"] == pytest.approx(-(2 / 3) * math.log(2 / 3) - (1 / 3) * math.log(1 / 3))
    b = got["b"]
    assert (b["bids"], b["active_hours"], b["peak_hour_share"], b["hour_entropy"], b["longest_zero_gap_run"]) == (
        1, 0, None, 0.0, 1)
