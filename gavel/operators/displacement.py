"""Out-of-order arrival: for each bid, how many bids of its auction were placed after it but arrived before it.

Such bids shift later positions and responses once the late bid lands. The
count is a two-dimensional dominance count inside each auction: with the
placement rank ``pl`` (order of ``(time, bid_id)``) and the arrival rank
``ar`` (order of ``(received_at, bid_id)``), bid b is displaced by every c with
``pl(c) > pl(b)`` and ``ar(c) < ar(b)``.

Inside a group of bounded size the counts come from :func:`earlier_greater`, a
vectorised divide-and-conquer pass in NumPy (log n levels, each one sort and two
binary searches), run by ``applyInPandas``. An auction above ``max_group_rows``
is cut into bounded chunks of placement rank (index i) and of arrival rank
(index a), and the count of b in cell (i, a) splits exactly into

* c in later placement chunks and earlier arrival chunks: a prefix sum over
  the small grid of cell counts;
* c in later placement chunks and the same arrival chunk: counted inside that
  arrival chunk;
* c in the same placement chunk: counted inside that placement chunk;

so no task ever holds more than ``max_group_rows`` bids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.ordered import DEFAULT_MAX_GROUP_ROWS, has_big_groups, sequence


def earlier_greater(values: np.ndarray) -> np.ndarray:
    """For each position k, the number of positions j < k with values[j] > values[k] (non-negative ints)."""
    v = np.asarray(values, dtype=np.int64)
    n = len(v)
    out = np.zeros(n, dtype=np.int64)
    if n < 2:
        return out
    span = int(v.max()) + 1
    idx = np.arange(n, dtype=np.int64)
    s = 1
    while s < n:
        block = idx // (2 * s)
        right = (idx // s) % 2 == 1
        left_keys = np.sort(block[~right] * span + v[~right])
        rb, rv = block[right], v[right]
        upto_block_end = np.searchsorted(left_keys, rb * span + (span - 1), side="right")
        upto_value = np.searchsorted(left_keys, rb * span + rv, side="right")
        out[right] += upto_block_end - upto_value
        s *= 2
    return out


def _count_in_group(value_col: str):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ar", kind="stable")
        return pd.DataFrame({"bid_id": pdf["bid_id"].to_numpy(),
                             "n": earlier_greater(pdf[value_col].to_numpy())})
    return count


def arrival_ticks(c: str = "received_at"):
    """Microseconds since 1970 of a timestamp without time zone, exact and order-preserving."""
    at = F.col(c)
    seconds = F.unix_date(F.to_date(at)) * F.lit(86_400).cast("long") + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")


def displaced_bids(bids: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """One row per distinct bid with at least one displacing bid: bid_id, auction, displaced."""
    rows = bids.dropDuplicates(["bid_id"]).select(
        "bid_id", "auction", "time", arrival_ticks().alias("_arr"))
    chunked = has_big_groups(rows, ["auction"], max_group_rows)
    if not chunked:
        by_time = Window.partitionBy("auction").orderBy("time", "bid_id")
        by_arrival = Window.partitionBy("auction").orderBy("_arr", "bid_id")
        ranks = rows.select("bid_id", "auction", F.row_number().over(by_time).alias("pl"),
                            F.row_number().over(by_arrival).alias("ar"))
        counts = ranks.select("bid_id", "auction", "pl", "ar").groupBy("auction").applyInPandas(
            _count_in_group("pl"), "bid_id long, n long")
        out = counts.join(rows.select("bid_id", "auction"), "bid_id")
        return out.where(F.col("n") > 0).select("bid_id", "auction", F.col("n").alias("displaced"))

    m = int(max_group_rows)
    pl = sequence(rows, "auction", time="time", tiebreak="bid_id", dedupe=False,
                  max_group_rows=max_group_rows, chunked=True).select("bid_id", "auction", F.col("_pos").alias("pl"))
    ar = sequence(rows, "auction", time="_arr", tiebreak="bid_id", dedupe=False,
                  max_group_rows=max_group_rows, chunked=True).select("bid_id", F.col("_pos").alias("ar"))
    ranks = pl.join(ar, "bid_id").withColumn("ci", ((F.col("pl") - 1) / m).cast("long")) \
        .withColumn("ca", ((F.col("ar") - 1) / m).cast("long"))
    same_pl = ranks.select("bid_id", "auction", "ci", "pl", "ar").groupBy("auction", "ci").applyInPandas(
        _count_in_group("pl"), "bid_id long, n long").withColumnRenamed("n", "_same_pl")
    same_ar = ranks.select("bid_id", "auction", "ca", "ci", "ar").groupBy("auction", "ca").applyInPandas(
        _count_in_group("ci"), "bid_id long, n long").withColumnRenamed("n", "_same_ar")

    cells = ranks.groupBy("auction", "ci", "ca").agg(F.count(F.lit(1)).alias("g"))
    k = cells.groupBy("auction").agg((F.greatest(F.max("ci"), F.max("ca")) + 1).alias("_k"))
    axis = F.sequence(F.lit(0).cast("long"), F.col("_k") - 1)
    grid = k.select("auction", F.explode(axis).alias("ci"), axis.alias("_as")) \
        .select("auction", "ci", F.explode("_as").alias("ca"))
    grid = grid.join(cells, ["auction", "ci", "ca"], "left").withColumn("g", F.coalesce("g", F.lit(0)))
    later_pl = Window.partitionBy("auction", "ca").orderBy(F.col("ci").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    grid = grid.withColumn("_r", F.coalesce(F.sum("g").over(later_pl), F.lit(0)))
    earlier_ar = Window.partitionBy("auction", "ci").orderBy("ca").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("_cross", F.coalesce(F.sum("_r").over(earlier_ar), F.lit(0)))

    out = (ranks.select("bid_id", "auction", "ci", "ca")
           .join(grid.select("auction", "ci", "ca", "_cross"), ["auction", "ci", "ca"])
           .join(same_pl, "bid_id").join(same_ar, "bid_id"))
    total = F.col("_cross") + F.col("_same_pl") + F.col("_same_ar")
    return out.select("bid_id", "auction", total.cast("long").alias("displaced")).where(F.col("displaced") > 0)
