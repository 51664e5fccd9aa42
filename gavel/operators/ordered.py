"""Ordered sequences inside groups that may be heavily skewed.

Bid features need a position and the previous row inside each bidder's or each
auction's bids, ordered by ``(time, bid_id)``. A plain window partitioned by the
group puts a whole group into one task, and in a bid log one bidder or one
auction can hold a large share of all rows. These operators therefore check the
group sizes first:

* Groups of up to ``max_group_rows`` rows use one window per group, the cheapest
  plan (a single shuffle, one sort).
* The rows of larger groups, and only those, are dealt into ranges of
  ``(group, order)`` with about ``max_group_rows`` rows each. The ranges come from a sample of the rows, so they
  are even in row count whatever the values look like: neither an outlier nor a
  heavy run of equal times fills one task. Each range is ranked on its own, and
  the totals of a group's ranges are carried over from one to the next.

All results are exact; the row bound only changes how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import cut_lineage

DEFAULT_MAX_GROUP_ROWS = 1_000_000
UNBOUNDED = Window.unboundedPreceding


def has_big_groups(df: DataFrame, group: Sequence[str], max_group_rows: int) -> bool:
    """True when some group of ``df`` holds more than ``max_group_rows`` rows."""
    over = df.groupBy(*group).count().where(F.col("count") > max_group_rows)
    return len(over.limit(1).collect()) > 0


def big_groups(df: DataFrame, key: str, max_group_rows: int) -> tuple:
    """Keys of the groups of ``df`` that hold more than ``max_group_rows`` rows; of these there can only be few."""
    over = df.groupBy(key).count().where(F.col("count") > max_group_rows)
    return tuple(row[0] for row in over.collect())


def among(key: str, groups: Sequence) -> Column:
    """Whether a row belongs to one of ``groups``; null is a group like any other."""
    found = F.coalesce(F.col(key).isin([g for g in groups if g is not None]), F.lit(False))
    return found | F.col(key).isNull() if None in groups else found


def deal_into_ranges(df: DataFrame, order: Sequence[Column], max_rows: int) -> DataFrame:
    """A stored copy with the number ``_range`` of each row's range in ``order``, of about ``max_rows`` rows each.

    Bounds are sampled anew whenever the plan runs, so the numbers are stored before anything uses them twice.
    """
    ranges = max(2, -(-df.count() // max_rows))
    return cut_lineage(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def _repeats(order: Sequence[str], window) -> Column:
    """Whether a row equals the one before it in all of ``order``."""
    return F.coalesce(F.lag(F.struct(*order)).over(window) == F.struct(*order), F.lit(False))


def _ranked_in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                      weights: Sequence[str], max_group_rows: int, descending: bool = False,
                      dedupe: bool = False) -> DataFrame:
    """As :func:`ranked`, over ranges of about ``max_group_rows`` rows that may split any group.

    With ``dedupe``, of rows equal in group and order only one is kept.
    """
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    x = deal_into_ranges(df, [*[F.col(c) for c in group], *sort], max_group_rows)

    w = Window.partitionBy("_range", *group).orderBy(*sort)
    if dedupe:
        x = x.withColumn("_copy", _repeats(order, w)).where(~F.col("_copy")).drop("_copy")  # copies share a range
    local = x.withColumn("_rank", F.row_number().over(w).cast("long"))
    for wt in weights:
        local = local.withColumn(f"_before_{wt}", F.coalesce(
            F.sum(wt).over(w.rowsBetween(UNBOUNDED, -1)), F.lit(0)).cast("long"))
    for c in carry:
        local = local.withColumn(f"_prev_{c}", F.lag(c).over(w))

    last = F.min_by if descending else F.max_by
    totals = x.groupBy("_range", *group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(wt).alias(f"_sum_{wt}") for wt in weights],
        last(F.struct(F.lit(1).alias("_one"), *carry), F.struct(*order)).alias("_last"))
    over = Window.partitionBy(*group).orderBy("_range")
    earlier = over.rowsBetween(UNBOUNDED, -1)
    offsets = totals.select(
        F.col("_range").alias("_at"), *[F.col(c).alias(f"_of_{c}") for c in group],
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
        *[F.coalesce(F.sum(f"_sum_{wt}").over(earlier), F.lit(0)).alias(f"_sum_{wt}") for wt in weights],
        F.lag("_last").over(over).alias("_last"))
    same = F.col("_range") == F.col("_at")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    first = F.col("_rank") == 1
    added = {f"_before_{wt}": (F.col(f"_before_{wt}") + F.col(f"_sum_{wt}")).cast("long") for wt in weights}
    added |= {f"_prev_{c}": F.when(first, F.col("_last")[c]).otherwise(F.col(f"_prev_{c}")) for c in carry}
    added["_rank"] = (F.col("_rank") + F.col("_n")).cast("long")
    return local.join(offsets, same).select(*df.columns, *[value.alias(name) for name, value in added.items()])


def ranked(df: DataFrame, group: Sequence[str], order: str, *,
           carry: Sequence[str] = (), weights: Sequence[str] = (),
           max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
           descending: bool = False) -> DataFrame:
    """Rank rows inside each group by ``order``, a column unique within the group.

    Adds ``_rank`` (1-based position), ``_before_<w>`` (sum of weight ``w`` over
    the earlier rows, 0 on the first) and ``_prev_<c>`` (``c`` on the previous
    row, null on the first).
    """
    if has_big_groups(df, group, max_group_rows):
        return _ranked_in_ranges(df, group, [order], carry, weights, max_group_rows, descending)
    w = Window.partitionBy(*group).orderBy(F.col(order).desc() if descending else F.col(order).asc())
    out = df.withColumn("_rank", F.row_number().over(w).cast("long"))
    for wt in weights:
        out = out.withColumn(f"_before_{wt}", F.coalesce(
            F.sum(wt).over(w.rowsBetween(UNBOUNDED, -1)), F.lit(0)).cast("long"))
    for c in carry:
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    return out


def sequence(df: DataFrame, key: str, *, time: str = "time", tiebreak: str = "bid_id",
             carry: Sequence[str] = (), dedupe: bool = True,
             max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
             chunked: bool | None = None, big: Sequence | None = None) -> DataFrame:
    """Order each ``key`` group by ``(time, tiebreak)`` and add position and lags.

    Adds ``_pos`` (1-based position), ``_prev_time`` and ``_prev_<c>`` for every
    carried column (values of the previous row, null on the first). With
    ``dedupe`` rows equal in ``tiebreak`` are copies of one event and count once.
    The groups named in ``big``, by default those above ``max_group_rows``, are split
    over many tasks; ``chunked`` does so for all groups or for none.
    """
    carry = [c for c in carry if c != time]
    if chunked is None:
        big = big_groups(df, key, max_group_rows) if big is None else big
        if big:
            parts = [(~among(key, big), False), (among(key, big), True)]
            usual, split = (sequence(df.where(rows), key, time=time, tiebreak=tiebreak, carry=carry, dedupe=dedupe,
                                     max_group_rows=max_group_rows, chunked=chunked) for rows, chunked in parts)
            return usual.unionByName(split)

    if not chunked:
        w = Window.partitionBy(key).orderBy(F.col(time).asc(), F.col(tiebreak).asc())
        if dedupe:
            # Copies share key, time and tie-break, so they sit next to each other.
            same = F.lag(tiebreak).over(w) == F.col(tiebreak)
            df = df.withColumn("_copy", F.coalesce(same, F.lit(False))).where(~F.col("_copy")).drop("_copy")
        out = df.withColumn("_pos", F.row_number().over(w).cast("long")).withColumn("_prev_time", F.lag(time).over(w))
        for c in carry:
            out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
        return out

    out = _ranked_in_ranges(df, [key], [time, tiebreak], [time, *carry], [], max_group_rows, dedupe=dedupe)
    out = out.withColumnRenamed("_rank", "_pos")
    # The split plan reads its input several times and feeds several aggregates;
    # a stored copy in the shared folder cuts that lineage once.
    return cut_lineage(out, "sequence")


def group_medians(df: DataFrame, group: Sequence[str], values: Sequence[str], *,
                  max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
                  chunked: bool | None = None) -> DataFrame:
    """Exact medians (mean of the two middle values for an even count) per group.

    Nulls are skipped; a group without values gives null. Without big groups this
    is Spark's ``median``. Otherwise each value column is reduced to value counts
    (combined map-side), the counts are accumulated in value order with
    :func:`ranked`, and the two middle ranks are picked, so no task ever holds
    more than a bounded range of one group's distinct values.
    """
    group = list(group)
    values = list(values)
    if chunked is None:
        chunked = has_big_groups(df, group, max_group_rows)
    if not chunked:
        return df.groupBy(*group).agg(*[F.median(v).cast("double").alias(v) for v in values])

    stack = F.explode(F.array(*[
        F.struct(F.lit(v).alias("_col"), F.col(v).cast("double").alias("_v")) for v in values]))
    long = df.select(*group, stack.alias("_s")).select(*group, "_s._col", "_s._v")
    # Stored, as the counts are read several times and the work behind them can be large.
    stored = cut_lineage(long.groupBy(*group, "_col", "_v").agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    counts = stored.where(F.col("_v").isNotNull())
    keys = [*group, "_col"]
    run = ranked(counts, keys, "_v", weights=["_c"], max_group_rows=max_group_rows)
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_total"))
    run = run.join(totals, keys, "inner")
    lo_rank = F.floor((F.col("_total") - 1) / 2)
    hi_rank = F.floor(F.col("_total") / 2)

    def covers(rank: Column) -> Column:
        return (F.col("_before__c") <= rank) & (rank < F.col("_before__c") + F.col("_c"))

    mids = run.groupBy(*keys).agg(
        F.max(F.when(covers(lo_rank), F.col("_v"))).alias("_lo_v"),
        F.max(F.when(covers(hi_rank), F.col("_v"))).alias("_hi_v"))
    mids = mids.withColumn("_m", F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) / 2)
    wide = mids.groupBy(*group).pivot("_col", values).agg(F.first("_m"))
    if not group:
        return wide.select(*[F.col(v).cast("double").alias(v) for v in values])
    present = stored.select(*group).distinct()
    return present.join(wide, group, "left").select(*group, *[F.col(v).cast("double").alias(v) for v in values])
