"""Analysis jobs for reviewers and operators: sketches over the whole log and feature summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import clusters
from gavel.operators import evaluation as ev
from gavel.operators import features as feat
from gavel.operators import sketches, summaries
from gavel.operators.evidence import case_evidence
from gavel.plans import profiles as prof
from gavel.session import configure, cut_lineage
from gavel.sources import rosters
from gavel.sources.tables import read_bidders, read_bids, read_bot_scores, read_candidates


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per bidder over the whole log: exact distinct bids and sketch estimates of distinct auctions,
    devices, countries and IPs."""
    configure(spark)
    return sketches.approx_distinct_counts(read_bids(spark, folder, ["bid_id", "bidder_id", "auction", "device",
                                                                     "country", "ip"]))


def heavy_hitter_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Bidders placing at least 1% of all distinct bids, with estimated counts and shares."""
    configure(spark)
    return sketches.heavy_hitters(read_bids(spark, folder, ["bid_id", "bidder_id"]))


def approx_profile_medians(spark: SparkSession, folder: str) -> DataFrame:
    """bids_count and the three median features of labelled bidders from quantile sketches."""
    configure(spark)
    return sketches.approx_profile_medians(read_bids(spark, folder, feat.SEQUENCE_COLUMNS),
                                           prof.labelled_roster(spark, folder))


def stored(df: DataFrame) -> DataFrame:
    """A profile table cut from its lineage, as the summaries read it several times
    (statistics, size check, medians)."""
    return cut_lineage(df, "profiles")


def feature_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile feature and label: count, mean, median and sample deviation."""
    return summaries.feature_class_summary(stored(prof.labelled_profiles(spark, folder)))


def roster_feature_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile feature: median and mean over labelled and over candidate profiles."""
    return summaries.roster_feature_skew(stored(prof.bidder_profiles(spark, folder)),
                                         stored(prof.candidate_profiles(spark, folder)))


def bot_bid_share_by_auction(spark: SparkSession, folder: str) -> DataFrame:
    """Per auction: bids, bidders, bids by labelled bidders and by bots, and the bot share."""
    configure(spark)
    return summaries.bot_bid_share(read_bids(spark, folder, ["bid_id", "bidder_id", "auction"]),
                                   read_bidders(spark, folder))


def auction_bot_pressure_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per auction and hour of arrival: bids by labelled bots and by labelled humans, to see when bots crowd in."""
    configure(spark)
    return summaries.bot_pressure_by_hour(read_bids(spark, folder, ["bid_id", "bidder_id", "auction", "received_at"]),
                                          read_bidders(spark, folder))


def auction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per auction over all distinct bids: bids, bidders, time span, zero and median responses."""
    configure(spark)
    return summaries.auction_summary(read_bids(spark, folder, ["bid_id", "bidder_id", "auction", "time"]))


def shared_account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Payment accounts and addresses shared by several labelled bidders, with bot counts and bids."""
    configure(spark)
    return summaries.shared_account_rings(read_bidders(spark, folder),
                                          read_bids(spark, folder, ["bid_id", "bidder_id"]))


def candidate_account_links(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates sharing a payment account or address with labelled bots, with the bot share of that value."""
    configure(spark)
    return summaries.candidate_account_links(read_candidates(spark, folder), read_bidders(spark, folder))


def bidder_hourly_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Per bidder in the log: spread of bids over hours of arrival and the longest zero-gap run."""
    configure(spark)
    return feat.hourly_rhythm(read_bids(spark, folder, ["bid_id", "bidder_id", "time", "received_at"]))


def shared_ip_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """IPs used by several bidders, with labelled bidders, bots, bot share and bids."""
    configure(spark)
    return summaries.shared_ip_bidders(read_bids(spark, folder, ["bid_id", "bidder_id", "ip"]),
                                       read_bidders(spark, folder))


def bot_bid_share_by_merchandise(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchandise category: bids, bidders, bids by labelled bidders and by bots, and the bot share."""
    configure(spark)
    return summaries.bot_bid_share(read_bids(spark, folder, ["bid_id", "bidder_id", "merchandise"]),
                                   read_bidders(spark, folder), key="merchandise")


def linked_bidder_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every bidder of both rosters with the cluster it belongs to through shared accounts and addresses."""
    configure(spark)
    entries = rosters.roster_entries(read_bidders(spark, folder), read_candidates(spark, folder))
    names = clusters.connected_members(rosters.identity_holders(entries))
    return clusters.cluster_summary(rosters.roster_table(entries), names)


def review_case_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For the latest run's review list, how each profile feature compares with those of labelled humans."""
    configure(spark)
    rows = ev.evaluation_rows(read_bot_scores(spark, folder), read_bidders(spark, folder))
    latest = rows.agg(F.max("run_id").alias("run_id"))
    rows = cut_lineage(rows.join(F.broadcast(latest), "run_id"), "latest-run")
    flagged = ev.flagged(rows, ev.best_threshold(ev.threshold_sweep(rows)))
    return case_evidence(flagged.select("run_id", "bidder_id", "score"), prof.labelled_profiles(spark, folder))
