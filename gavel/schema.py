"""Column names and types shared across the package."""

from __future__ import annotations

from pyspark.sql import types as T

BID_COLUMNS = (
    "bid_id", "bidder_id", "auction", "merchandise", "device",
    "time", "country", "ip", "url", "received_at",
)

BID_TYPES = {
    "bid_id": T.LongType(),
    "bidder_id": T.StringType(),
    "auction": T.StringType(),
    "merchandise": T.StringType(),
    "device": T.StringType(),
    "time": T.LongType(),
    "country": T.StringType(),
    "ip": T.StringType(),
    "url": T.StringType(),
    "received_at": T.TimestampNTZType(),
}

# The 24 profile features in the order a model reads them, with their types.
PROFILE_FEATURES = (
    ("bids_count", T.LongType()),
    ("auction_count", T.LongType()),
    ("mean_bids_per_auction", T.DoubleType()),
    ("tdiff_max", T.DoubleType()),
    ("tdiff_min", T.DoubleType()),
    ("tdiff_mean", T.DoubleType()),
    ("tdiff_median", T.DoubleType()),
    ("tdiff_std", T.DoubleType()),
    ("tdiff_zeros", T.LongType()),
    ("tdiff_ip", T.DoubleType()),
    ("country_cnt", T.LongType()),
    ("ip_entropy", T.DoubleType()),
    ("url_entropy", T.DoubleType()),
    ("price_max", T.DoubleType()),
    ("price_min", T.DoubleType()),
    ("price_mean", T.DoubleType()),
    ("price_median", T.DoubleType()),
    ("price_std", T.DoubleType()),
    ("response_max", T.DoubleType()),
    ("response_min", T.DoubleType()),
    ("response_mean", T.DoubleType()),
    ("response_median", T.DoubleType()),
    ("response_std", T.DoubleType()),
    ("device_cnt", T.LongType()),
)

FEATURE_NAMES = tuple(name for name, _ in PROFILE_FEATURES)
FEATURE_TYPES = dict(PROFILE_FEATURES)

# Features that take their column's median when undefined for a bidder with bids.
MEDIAN_FILLED = (
    "tdiff_max", "tdiff_min", "tdiff_mean", "tdiff_median", "tdiff_ip",
    "price_max", "price_min", "price_mean", "price_median",
    "response_max", "response_min", "response_mean", "response_median",
)

# Sample deviations that become 0 when fewer than two values exist.
ZERO_FILLED = ("tdiff_std", "price_std", "response_std")

PROFILE_SCHEMA = T.StructType(
    [T.StructField("bidder_id", T.StringType())]
    + [T.StructField(n, t) for n, t in PROFILE_FEATURES]
)
