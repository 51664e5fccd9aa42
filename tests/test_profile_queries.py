"""Profile jobs against their reference SQL on the test tables."""

import pytest

from gavel.plans import profile_sql as S
from gavel.plans import profiles as P
from tests.conftest import sf_dir
from tests.helpers import assert_same, sql_frame

CASES = [
    ("cohort_bids", S.COHORT_BIDS_SQL, ["bid_id"]),
    ("inactive_bidders", S.INACTIVE_BIDDERS_SQL, ["bidder_id"]),
    ("rebased_bids", S.REBASED_BIDS_SQL, ["bid_id"]),
    ("bidder_sequence", S.BIDDER_SEQUENCE_SQL, ["bid_id"]),
    ("auction_sequence", S.AUCTION_SEQUENCE_SQL, ["bid_id"]),
    ("activity_features", S.ACTIVITY_FEATURES_SQL, ["bidder_id"]),
    ("device_features", S.DEVICE_FEATURES_SQL, ["bidder_id"]),
    ("diversity_features", S.DIVERSITY_FEATURES_SQL, ["bidder_id"]),
    ("time_features", S.TIME_FEATURES_SQL, ["bidder_id"]),
    ("price_features", S.PRICE_FEATURES_SQL, ["bidder_id"]),
    ("response_features", S.RESPONSE_FEATURES_SQL, ["bidder_id"]),
    ("median_fill_values", S.MEDIAN_FILL_VALUES_SQL, ["column_name"]),
    ("bidder_profiles", S.BIDDER_PROFILES_SQL, ["bidder_id"]),
    ("candidate_profiles", S.CANDIDATE_PROFILES_SQL, ["bidder_id"]),
    ("labelled_profiles", S.LABELLED_PROFILES_SQL, ["bidder_id"]),
    ("profile_coverage", S.PROFILE_COVERAGE_SQL, []),
    ("grouped_entropy", S.GROUPED_ENTROPY_SQL, ["bidder_id", "column_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, key):
    df = getattr(P, name)(spark, sf_dir(folder))
    assert_same(df, sql_frame(sf_dir(folder), sql), key, rel=1e-9)


@pytest.mark.parametrize("name", ["bidder_sequence", "auction_sequence", "bidder_profiles", "rebased_bids"])
def test_split_plan_equals_plain_plan(spark, name):
    """A tiny row bound forces the range-split plans; results must not change."""
    folder = sf_dir("sf0.001")
    plain = getattr(P, name)(spark, folder)
    split = getattr(P, name)(spark, folder, max_group_rows=7)
    key = ["bidder_id"] if name == "bidder_profiles" else ["bid_id"]
    assert_same(split, plain.toPandas(), key, rel=1e-9)
