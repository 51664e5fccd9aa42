"""Profile jobs over a folder of auction tables (``<folder>/<table>.parquet``).

Each function takes a session and the folder and returns a DataFrame; nothing is
collected. They cover the bid log views (cohort, ordered sequences, rebased log),
each feature family, the full labelled and candidate profiles, and coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.expressions import as_label, normalise_id, ratio
from gavel.operators import features as feat
from gavel.operators.ordered import DEFAULT_MAX_GROUP_ROWS, has_big_groups, sequence
from gavel.schema import BID_COLUMNS, FEATURE_NAMES, MEDIAN_FILLED
from gavel.session import configure, cut_lineage
from gavel.sources.tables import read_bidders, read_bids, read_candidates

TIME_FILLED = ("tdiff_max", "tdiff_min", "tdiff_mean", "tdiff_median", "tdiff_ip")
PRICE_FILLED = ("price_max", "price_min", "price_mean", "price_median")
RESPONSE_FILLED = ("response_max", "response_min", "response_mean", "response_median")


def labelled_roster(spark: SparkSession, folder: str) -> DataFrame:
    return feat.roster_members(read_bidders(spark, folder))


def candidate_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct candidate ids after trimming white space and lower-casing."""
    c = read_candidates(spark, folder)
    return c.select(normalise_id("bidder_id").alias("bidder_id")).where(
        F.col("bidder_id").isNotNull() & (F.length("bidder_id") > 0)).distinct()


def _cohort(spark, folder, roster=None, max_group_rows=DEFAULT_MAX_GROUP_ROWS):
    configure(spark)
    roster = labelled_roster(spark, folder) if roster is None else roster
    bids = read_bids(spark, folder, feat.SEQUENCE_COLUMNS)
    cohort = feat.cohort_rows(bids, roster)
    return cohort, roster


def cohort_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bids placed by labelled roster members, columns of the bid log unchanged."""
    configure(spark)
    bids = read_bids(spark, folder)
    return feat.distinct_bids(feat.cohort_rows(bids, labelled_roster(spark, folder)))


def inactive_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled roster members with no bid in the log, as all-zero profile rows."""
    configure(spark)
    bidders_seen = read_bids(spark, folder, ["bidder_id"])
    idle = labelled_roster(spark, folder).join(bidders_seen, "bidder_id", "left_anti")
    return feat.zero_profiles(idle)


def rebased_bids(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """The distinct bid log in global (time, bid_id) order, time rebased to the log's minimum.

    The global position is a sequence over one constant key, so the range-split
    plan spreads it over many tasks when the log is large.
    """
    configure(spark)
    bids = read_bids(spark, folder, [c for c in BID_COLUMNS if c not in ("merchandise", "received_at")])
    keyed = bids.withColumn("_all", F.lit(0))
    s = sequence(keyed, "_all", max_group_rows=max_group_rows,
                 chunked=has_big_groups(keyed, ["_all"], max_group_rows))
    start = bids.agg(F.min("time").alias("_t0"))
    out = s.crossJoin(F.broadcast(start))
    return out.select("bid_id", F.col("_pos").alias("seq"), (F.col("time") - F.col("_t0")).alias("rel_time"),
                      "bidder_id", "auction", "device", "country", "ip", "url")


def bidder_sequence(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)
    s = feat.bidder_sequence(cohort, skew)
    return s.select("bid_id", "bidder_id", "time", "is_first", "tdiff", "ip_changed", "tdiff_ip")


def auction_sequence(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)
    s = feat.auction_sequence(cohort, skew)
    return s.select("bid_id", "auction", "bidder_id", "time", "price_level", "response")


def activity_features(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)

    def activity(bids: DataFrame, _: feat.Skew) -> DataFrame:
        counts = bids.groupBy("bidder_id").agg(F.count(F.lit(1)).alias("bids_count"))
        return counts.join(feat.spread_features(bids).select("bidder_id", "auction_count"), "bidder_id")

    return feat.per_bidder(cohort, skew, activity).select("bidder_id", "bids_count", "auction_count",
                      ratio("bids_count", "auction_count").alias("mean_bids_per_auction"))


def device_features(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)
    spread = feat.per_bidder(cohort, skew, lambda bids, _: feat.spread_features(bids))
    return spread.select("bidder_id", "device_cnt")


def diversity_features(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)
    spread = feat.per_bidder(cohort, skew, lambda bids, _: feat.spread_features(bids))
    return spread.select("bidder_id", "country_cnt", "ip_entropy", "url_entropy")


def time_features(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)
    r = cut_lineage(feat.per_bidder(cohort, skew, feat.rhythm), "rhythm")
    r = feat.median_fill(r, TIME_FILLED, skew)
    return feat.typed_profile_columns(r, feat.TIME_COLUMNS)


def price_features(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)
    p = feat.positions(feat.auction_sequence(cohort, skew), skew)
    p = feat.median_fill(cut_lineage(p.select("bidder_id", *feat.PRICE_COLUMNS), "prices"), PRICE_FILLED, skew)
    return feat.typed_profile_columns(p, feat.PRICE_COLUMNS)


def response_features(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    cohort, roster = _cohort(spark, folder)
    skew = feat.detect_skew(cohort, roster, max_group_rows)
    p = feat.positions(feat.auction_sequence(cohort, skew), skew)
    p = feat.median_fill(cut_lineage(p.select("bidder_id", *feat.RESPONSE_COLUMNS), "responses"), RESPONSE_FILLED, skew)
    return feat.typed_profile_columns(p, feat.RESPONSE_COLUMNS)


def median_fill_values(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """The 13 fill medians over labelled bidders with bids, and how many values each fills."""
    cohort, roster = _cohort(spark, folder)
    parts = feat.profile_parts(read_bids(spark, folder, feat.SEQUENCE_COLUMNS), roster, max_group_rows)
    return feat.fill_report(cut_lineage(parts.unfilled, "active-profiles"), MEDIAN_FILLED, parts.skew)


def profiles_for(spark: SparkSession, folder: str, roster: DataFrame,
                 max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    configure(spark)
    bids = read_bids(spark, folder, feat.SEQUENCE_COLUMNS)
    return feat.build_profiles(bids, roster, max_group_rows)


def bidder_profiles(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """The 24-feature profile of every labelled roster member (zeros for members who never bid), as a stored table."""
    return cut_lineage(profiles_for(spark, folder, labelled_roster(spark, folder), max_group_rows), "bidder-profiles")


def candidate_profiles(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """The same profile for every distinct normalised candidate id, on the candidates' own cohort, as a stored table."""
    return cut_lineage(profiles_for(spark, folder, candidate_roster(spark, folder), max_group_rows), "candidate-profiles")


def with_labels(profiles: DataFrame, bidders: DataFrame) -> DataFrame:
    labels = bidders.select("bidder_id", as_label("outcome").alias("outcome"))
    return profiles.join(labels, "bidder_id", "inner").select("bidder_id", *FEATURE_NAMES, "outcome")


def labelled_profiles(spark: SparkSession, folder: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Profiles of labelled bidders with their integer review label (1 bot, 0 human)."""
    return with_labels(bidder_profiles(spark, folder, max_group_rows), read_bidders(spark, folder))


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One row of coverage counts: roster size, profiles, active and inactive members, cohort size."""
    configure(spark)
    bidders = read_bidders(spark, folder)
    roster = feat.roster_members(bidders)
    bids = read_bids(spark, folder, ["bid_id", "bidder_id"])
    member = roster.withColumn("_member", F.lit(True))
    tagged = bids.join(member, "bidder_id", "left")
    per_bid = tagged.groupBy("bid_id").agg(F.max(F.coalesce("_member", F.lit(False))).alias("_m"))
    bid_counts = per_bid.agg(
        F.count(F.when(F.col("_m"), 1)).alias("cohort_bids"),
        F.count(F.when(~F.col("_m"), 1)).alias("outside_bids"))
    # Every member has a profile, an active one if any bid is theirs.
    bidding = roster.join(bids.select("bidder_id").distinct().withColumn("_active", F.lit(1)), "bidder_id", "left")
    prof = bidding.agg(F.count(F.lit(1)).alias("profiles"), F.count("_active").alias("active"),
                       F.count_if(F.col("_active").isNull()).alias("inactive"))
    sizes = bidders.agg(F.count(F.lit(1)).alias("roster_rows"),
                        F.count_distinct("bidder_id").alias("roster_members"))
    return sizes.crossJoin(prof).crossJoin(bid_counts).select(
        "roster_rows", "roster_members", "profiles", "active", "inactive", "cohort_bids", "outside_bids")


def grouped_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Per bidder (all bidders) and categorical column: non-null values, distinct values, entropy."""
    configure(spark)
    bids = feat.distinct_bids(read_bids(spark, folder))
    return feat.value_spread(bids, ("auction", "merchandise", "device", "country", "ip", "url"))
