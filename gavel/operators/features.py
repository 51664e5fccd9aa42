"""Behavioural bidder profiles: 24 features per roster member.

The profile is built from *cohort bids*: distinct bids (copies of a re-delivered
bid count once) placed by members of the roster. Bids of anyone else are removed
before any ordering, so they take no auction position and cause no response.

Plan shape (no hot groups): the cohort is shuffled once by bidder for the
bidder sequence, whose aggregates (rhythm, value spread) reuse that partitioning,
and once by auction for positions and responses, whose per-bidder aggregates are
combined map-side before their shuffle. The 13 fill medians form a one-row table
that is broadcast. The bids of bidders or auctions above ``max_group_rows`` are
taken apart and go through the range-split plans of :mod:`gavel.operators.ordered`;
all others keep the plan above, so one busy bidder does not make the rest dearer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.expressions import changed, entropy_from_counts, ratio, sample_std_or_zero
from gavel.operators.ordered import DEFAULT_MAX_GROUP_ROWS, among, big_groups, group_medians, sequence
from gavel.schema import FEATURE_NAMES, FEATURE_TYPES, MEDIAN_FILLED
from gavel.session import cut_lineage

SEQUENCE_COLUMNS = ("bid_id", "bidder_id", "auction", "device", "time", "country", "ip", "url")
SPREAD_COLUMNS = ("auction", "device", "country", "ip", "url")
TIME_COLUMNS = ("tdiff_max", "tdiff_min", "tdiff_mean", "tdiff_median", "tdiff_std", "tdiff_zeros", "tdiff_ip")
PRICE_COLUMNS = ("price_max", "price_min", "price_mean", "price_median", "price_std")
RESPONSE_COLUMNS = ("response_max", "response_min", "response_mean", "response_median", "response_std")


@dataclass(frozen=True)
class Skew:
    """Bidders and auctions above the row bound, and whether the roster is (decides the plan, never the result)."""
    bidders: tuple = ()
    auctions: tuple = ()
    roster: bool = False
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS


def detect_skew(cohort: DataFrame, roster_ids: DataFrame,
                max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> Skew:
    """Check the cohort's bidder and auction group sizes and the roster size."""
    return Skew(
        bidders=big_groups(cohort, "bidder_id", max_group_rows),
        auctions=big_groups(cohort, "auction", max_group_rows),
        roster=roster_ids.count() > max_group_rows,
        max_group_rows=max_group_rows,
    )


def roster_members(roster: DataFrame, key: str = "bidder_id") -> DataFrame:
    """Distinct ids of a roster, compared exactly."""
    return roster.select(F.col(key).alias("bidder_id")).where(F.col("bidder_id").isNotNull()).distinct()


def cohort_rows(bids: DataFrame, roster_ids: DataFrame) -> DataFrame:
    """Bids of roster members (left semi join; copies not yet removed)."""
    return bids.join(roster_ids, "bidder_id", "left_semi")


def distinct_bids(bids: DataFrame) -> DataFrame:
    """One row per bid_id; rows equal in bid_id are copies, so any one is kept."""
    return bids.dropDuplicates(["bid_id"])


def bidder_sequence(cohort: DataFrame, skew: Skew = Skew()) -> DataFrame:
    """Each bidder's distinct bids in (time, bid_id) order with gap and IP-change columns.

    Adds is_first, tdiff (time since the bidder's previous bid, exact), ip_changed
    (true on the first bid, or when ip differs from the previous bid's or either is
    null) and tdiff_ip (tdiff where the ip changed, not on a first bid).
    """
    cols = [c for c in SEQUENCE_COLUMNS if c in cohort.columns]
    s = sequence(cohort.select(*cols), "bidder_id", carry=["ip"],
                 max_group_rows=skew.max_group_rows, big=skew.bidders)
    is_first = F.col("_pos") == 1
    tdiff = F.col("time") - F.col("_prev_time")
    ip_changed = changed("ip", "_prev_ip", is_first)
    return (s.withColumn("is_first", is_first)
             .withColumn("tdiff", tdiff)
             .withColumn("ip_changed", ip_changed)
             .withColumn("tdiff_ip", F.when(F.col("ip_changed") & ~F.col("is_first"), F.col("tdiff")))
             .drop("_pos", "_prev_time", "_prev_ip"))


def per_bidder(cohort: DataFrame, skew: Skew, build: Callable[[DataFrame, Skew], DataFrame]) -> DataFrame:
    """What ``build`` makes of the bidder sequence, one row per bidder.

    The busiest bidders, whose bids are split over many tasks, are built on their
    own, so that all others are grouped where their sequence already lies.
    """
    if not skew.bidders:
        return build(bidder_sequence(cohort, skew), skew)
    busy, others = among("bidder_id", skew.bidders), replace(skew, bidders=())
    return build(bidder_sequence(cohort.where(~busy), others), others).unionByName(
        build(bidder_sequence(cohort.where(busy), skew), skew))


def auction_sequence(cohort: DataFrame, skew: Skew = Skew()) -> DataFrame:
    """Each auction's distinct cohort bids in (time, bid_id) order.

    price_level is the 1-based position (ties on time still get distinct
    positions); response is the time since the auction's previous cohort bid,
    whoever placed it, null on the auction's first.
    """
    s = sequence(cohort.select("bid_id", "auction", "bidder_id", "time"), "auction",
                 max_group_rows=skew.max_group_rows, big=skew.auctions)
    return (s.withColumn("price_level", F.col("_pos"))
             .withColumn("response", F.col("time") - F.col("_prev_time"))
             .drop("_pos", "_prev_time"))


def _median(value: Column, skew: Skew) -> Column:
    """The median per bidder; null for the busiest bidders, who get theirs from :func:`_with_medians`."""
    return F.median(F.when(~among("bidder_id", skew.bidders), value) if skew.bidders else value).cast("double")


def _stats(value: str, prefix: str, skew: Skew) -> list:
    v = F.col(value).cast("double")
    return [F.max(v).alias(f"{prefix}_max"), F.min(v).alias(f"{prefix}_min"), F.avg(v).alias(f"{prefix}_mean"),
            _median(v, skew).alias(f"{prefix}_median"), sample_std_or_zero(v).alias(f"{prefix}_std")]


def _with_medians(rows: DataFrame, agg: DataFrame, values: Mapping[str, str], skew: Skew) -> DataFrame:
    """Fill in the busiest bidders' medians; ``values`` names the column behind each median column."""
    if not skew.bidders:
        return agg
    busy = rows.where(among("bidder_id", skew.bidders)).select(
        "bidder_id", *[F.col(value).alias(f"_{median}") for median, value in values.items()])
    med = group_medians(busy, ["bidder_id"], [f"_{median}" for median in values],
                        max_group_rows=skew.max_group_rows, chunked=True)
    out = agg.join(F.broadcast(med), "bidder_id", "left")  # one row per busy bidder
    return out.withColumns({median: F.coalesce(median, f"_{median}") for median in values}).drop(
        *[f"_{median}" for median in values])


def rhythm(seq_b: DataFrame, skew: Skew = Skew()) -> DataFrame:
    """Per bidder: bids_count and the unfilled time features."""
    agg = seq_b.groupBy("bidder_id").agg(
        F.count(F.lit(1)).alias("bids_count"),
        *_stats("tdiff", "tdiff", skew),
        F.count(F.when(F.col("tdiff") == 0, 1)).alias("tdiff_zeros"),
        F.avg(F.col("tdiff_ip").cast("double")).alias("tdiff_ip"),
    )
    return _with_medians(seq_b, agg, {"tdiff_median": "tdiff"}, skew)


def value_spread(rows: DataFrame, columns: Sequence[str], key: str = "bidder_id") -> DataFrame:
    """Per key and categorical column: non-null values, distinct values and entropy (nats).

    Values are counted per (key, column, value) first, which combines map-side, so
    a busy key never has to gather its rows in one place.
    """
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    long = rows.select(key, stack.alias("_s")).select(key, "_s.column_name", "_s.value")
    counts = long.groupBy(key, "column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    nn = F.when(F.col("value").isNotNull(), F.col("_n"))
    agg = counts.groupBy(key, "column_name").agg(
        F.coalesce(F.sum(nn), F.lit(0)).cast("long").alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(nn.cast("double") * F.log(nn.cast("double"))), F.lit(0.0)).alias("_snlogn"),
    )
    return agg.select(key, "column_name", "non_null", "distinct_values",
                      entropy_from_counts(F.col("distinct_values"), F.col("non_null"), F.col("_snlogn"))
                      .alias("entropy"))


def spread_features(seq_b: DataFrame) -> DataFrame:
    """Per bidder: auction_count, country_cnt, device_cnt, ip_entropy, url_entropy."""
    sp = value_spread(seq_b, SPREAD_COLUMNS)
    return sp.groupBy("bidder_id").agg(
        F.max(F.when(F.col("column_name") == "auction", F.col("distinct_values"))).alias("auction_count"),
        F.max(F.when(F.col("column_name") == "country", F.col("distinct_values"))).alias("country_cnt"),
        F.max(F.when(F.col("column_name") == "device", F.col("distinct_values"))).alias("device_cnt"),
        F.max(F.when(F.col("column_name") == "ip", F.col("entropy"))).alias("ip_entropy"),
        F.max(F.when(F.col("column_name") == "url", F.col("entropy"))).alias("url_entropy"),
    )


def positions(seq_a: DataFrame, skew: Skew = Skew()) -> DataFrame:
    """Per bidder: the unfilled price (auction position) and response features."""
    if skew.bidders:
        # The busiest bidders' medians read the positions once more, and numbering them shuffles every bid.
        seq_a = cut_lineage(seq_a.select("bidder_id", "price_level", "response"), "positions")
    agg = seq_a.groupBy("bidder_id").agg(
        *_stats("price_level", "price", skew),
        *_stats("response", "response", skew),
    )
    return _with_medians(seq_a, agg, {"price_median": "price_level", "response_median": "response"}, skew)


def column_medians(df: DataFrame, columns: Sequence[str], skew: Skew = Skew()) -> DataFrame:
    """One row: the exact median of each column's non-null values (null if none)."""
    return group_medians(df, [], list(columns), max_group_rows=skew.max_group_rows, chunked=skew.roster)


def median_fill(df: DataFrame, columns: Sequence[str], skew: Skew = Skew()) -> DataFrame:
    """Replace nulls in ``columns`` with the column's median over the rows of ``df``.

    The medians form a one-row table, broadcast to every task.
    """
    med = column_medians(df, columns, skew).select(*[F.col(c).alias(f"_med_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(med))
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}")))
    return out.drop(*[f"_med_{c}" for c in columns])


def typed_profile(df: DataFrame) -> DataFrame:
    return df.select("bidder_id", *[F.col(n).cast(FEATURE_TYPES[n]).alias(n) for n in FEATURE_NAMES])


@dataclass
class ProfileParts:
    """Intermediate tables of a profile build, kept for the component queries."""
    cohort: DataFrame
    seq_a: DataFrame
    unfilled: DataFrame
    skew: Skew


def profile_parts(bids: DataFrame, roster_ids: DataFrame,
                  max_group_rows: int = DEFAULT_MAX_GROUP_ROWS, skew: Skew | None = None) -> ProfileParts:
    """Build the unfilled active-bidder feature table and the sequences behind it."""
    cols = [c for c in SEQUENCE_COLUMNS if c in bids.columns]
    cohort = cohort_rows(bids.select(*cols), roster_ids)
    if skew is None:
        skew = detect_skew(cohort, roster_ids, max_group_rows)
    seq_a = auction_sequence(cohort, skew)
    active = per_bidder(cohort, skew, bidder_aggregates).join(positions(seq_a, skew), "bidder_id", "inner")
    active = active.withColumn("mean_bids_per_auction", ratio("bids_count", "auction_count"))
    return ProfileParts(cohort, seq_a, active, skew)


RHYTHM = "_rhythm"
RHYTHM_STATS = ("tdiff_max", "tdiff_min", "tdiff_mean", "tdiff_median", "tdiff_std", "tdiff_zeros", "tdiff_ip")


def bidder_aggregates(seq_b: DataFrame, skew: Skew = Skew()) -> DataFrame:
    """Per bidder, in one pass over the bidder sequence: bids_count, the unfilled time features,
    auction_count, country_cnt, device_cnt, ip_entropy and url_entropy.

    Each bid becomes one rhythm row (its gap and IP-change gap) and one row per
    categorical column (its value); one aggregation by (bidder, column, value)
    then gives the gap statistics and the value counts together. That grouping
    is satisfied by the sequence's partitioning by bidder, so the cohort is
    shuffled by bidder once; the second, per-bidder fold reads a small table.
    """
    structs = [F.struct(F.lit(RHYTHM).alias("column_name"), F.lit(None).cast("string").alias("value"),
                        F.col("tdiff").cast("double").alias("t"), F.col("tdiff_ip").cast("double").alias("t_ip"))]
    structs += [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                         F.lit(None).cast("double").alias("t"), F.lit(None).cast("double").alias("t_ip"))
                for c in SPREAD_COLUMNS]
    long = seq_b.select("bidder_id", F.explode(F.array(*structs)).alias("_s")).select("bidder_id", "_s.*")
    t = F.col("t")
    aggs = [F.count(F.lit(1)).alias("_n"), F.max(t).alias("tdiff_max"), F.min(t).alias("tdiff_min"),
            F.avg(t).alias("tdiff_mean"), _median(t, skew).alias("tdiff_median"),
            sample_std_or_zero(t).alias("tdiff_std"), F.count(F.when(t == 0, 1)).alias("tdiff_zeros"),
            F.avg("t_ip").alias("tdiff_ip")]
    g = long.groupBy("bidder_id", "column_name", "value").agg(*aggs)

    is_r = F.col("column_name") == RHYTHM
    folds = [F.max(F.when(is_r, F.col("_n"))).alias("bids_count")]
    folds += [F.max(F.when(is_r, F.col(s))).alias(s) for s in RHYTHM_STATS]
    for c in SPREAD_COLUMNS:
        here = (F.col("column_name") == c) & F.col("value").isNotNull()
        n = F.col("_n").cast("double")
        folds += [F.count(F.when(here, 1)).alias(f"_d_{c}"),
                  F.coalesce(F.sum(F.when(here, F.col("_n"))), F.lit(0)).alias(f"_t_{c}"),
                  F.coalesce(F.sum(F.when(here, n * F.log(n))), F.lit(0.0)).alias(f"_s_{c}")]
    f = g.groupBy("bidder_id").agg(*folds)
    out = f.select("bidder_id", "bids_count", *RHYTHM_STATS,
                   F.col("_d_auction").alias("auction_count"), F.col("_d_country").alias("country_cnt"),
                   F.col("_d_device").alias("device_cnt"),
                   *[entropy_from_counts(F.col(f"_d_{c}"), F.col(f"_t_{c}"), F.col(f"_s_{c}")).alias(f"{c}_entropy")
                     for c in ("ip", "url")])
    return _with_medians(seq_b, out, {"tdiff_median": "tdiff"}, skew)


def zero_profiles(ids: DataFrame) -> DataFrame:
    """All-zero profile rows for the given bidder ids."""
    return ids.select("bidder_id", *[F.lit(0).cast(FEATURE_TYPES[n]).alias(n) for n in FEATURE_NAMES])


def build_profiles(bids: DataFrame, roster_ids: DataFrame,
                   max_group_rows: int = DEFAULT_MAX_GROUP_ROWS, skew: Skew | None = None) -> DataFrame:
    """The 24-feature profile of every roster member, zeros for members without cohort bids.

    ``bids`` is the raw log (copies allowed); ``roster_ids`` holds one column,
    bidder_id, compared exactly with the log's ids.
    """
    parts = profile_parts(bids, roster_ids, max_group_rows, skew)
    # One row per active member: stored once, then read by the median fill and
    # the no-bid check instead of rebuilding the features for each.
    return complete_profiles(cut_lineage(parts.unfilled, "active-profiles"), roster_ids, parts.skew)


def complete_profiles(unfilled: DataFrame, roster_ids: DataFrame, skew: Skew = Skew()) -> DataFrame:
    """Fill undefined features of active bidders with medians and add zero rows for members without bids."""
    active = typed_profile(median_fill(unfilled, MEDIAN_FILLED, skew))
    inactive = zero_profiles(roster_ids.join(unfilled.select("bidder_id"), "bidder_id", "left_anti"))
    return active.unionByName(inactive)


def typed_profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``bidder_id`` and the given profile columns, cast to their profile types."""
    return df.select("bidder_id", *[F.col(n).cast(FEATURE_TYPES[n]).alias(n) for n in columns])


def fill_report(unfilled: DataFrame, columns: Sequence[str], skew: Skew = Skew()) -> DataFrame:
    """One row per filled column: its median over the rows and how many nulls it fills."""
    med = column_medians(unfilled, columns, skew)
    nulls = unfilled.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])

    def long_form(df: DataFrame, value: str, cast: str) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias(value)) for c in columns])).alias("_s")
        ).select("_s.column_name", f"_s.{value}")

    return long_form(med, "median_value", "double").join(
        long_form(nulls, "undefined", "long"), "column_name", "inner")


def hourly_rhythm(bids: DataFrame) -> DataFrame:
    """Per bidder over distinct bids: how bids spread over the 24 hours of arrival, and bursts.

    Columns: bids, active_hours (distinct hours of day of ``received_at``, a time
    without zone), peak_hour_share (share of bids in the busiest hour),
    hour_entropy (nats over the hour-of-day counts) and longest_zero_gap_run. Sorted by time, bids with
    zero gaps between them are exactly the bids that share one ``time`` value, so
    the longest such run is the largest number of bids at a single time; no
    ordered pass is needed. Bids without an arrival time are left out of the
    hour columns only.

    Hour and time are stacked into one (bidder, kind, value) count, so the log is
    read and de-duplicated once and both parts share one shuffle; the counts
    combine map-side, so a bidder with a third of all bids never gathers them in
    one task.
    """
    rows = distinct_bids(bids.select("bid_id", "bidder_id", "time", "received_at"))
    stack = F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.hour("received_at").cast("long").alias("value")),
        F.struct(F.lit(1).alias("kind"), F.col("time").cast("long").alias("value"))))
    counts = rows.select("bidder_id", stack.alias("_s")).select("bidder_id", "_s.kind", "_s.value").groupBy(
        "bidder_id", "kind", "value").agg(F.count(F.lit(1)).alias("_n"))
    timed = (F.col("kind") == 0) & F.col("value").isNotNull()
    at_time = F.col("kind") == 1
    agg = counts.groupBy("bidder_id").agg(
        F.sum(F.when(at_time, F.col("_n"))).alias("bids"),
        F.max(F.when(at_time, F.col("_n"))).alias("longest_zero_gap_run"),
        F.count(F.when(timed, 1)).alias("active_hours"),
        F.sum(F.when(timed, F.col("_n"))).alias("_timed"),
        F.max(F.when(timed, F.col("_n"))).alias("_peak"),
        F.sum(F.when(timed, F.col("_n").cast("double") * F.log(F.col("_n").cast("double")))).alias("_snlogn"))
    return agg.select(
        "bidder_id", F.col("bids").cast("long"), F.col("active_hours").cast("long"),
        ratio("_peak", "_timed").alias("peak_hour_share"),
        F.coalesce(entropy_from_counts(F.col("active_hours"), F.col("_timed"), F.col("_snlogn")),
                   F.lit(0.0)).alias("hour_entropy"),
        F.col("longest_zero_gap_run").cast("long"))
