"""Loading the labelled and candidate rosters into one validated bidder table.

Ids are normalised (surrounding white space removed, ASCII letters lower-cased).
A labelled row needs a label of exactly 0 or 1; any row needs a non-empty id.
Rows failing either check go to a quarantine with a reason. Both rosters are
unioned and grouped once by normalised id, so repeated rows and ids found on
both rosters resolve in one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.expressions import as_label, normalise_id


def roster_entries(bidders: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every roster row: source table, raw id, normalised id, role, label, account, address, reason (null when valid)."""
    lab = bidders.select(
        F.lit("bidders").alias("source"), F.col("bidder_id").alias("raw_id"),
        normalise_id("bidder_id").alias("bidder_id"), F.lit("labelled").alias("role"),
        as_label("outcome").alias("outcome"), F.col("outcome").cast("string").alias("raw_outcome"),
        "payment_account", "address")
    cand = candidates.select(
        F.lit("candidates").alias("source"), F.col("bidder_id").alias("raw_id"),
        normalise_id("bidder_id").alias("bidder_id"), F.lit("candidate").alias("role"),
        F.lit(None).cast("int").alias("outcome"), F.lit(None).cast("string").alias("raw_outcome"),
        "payment_account", "address")
    rows = lab.unionByName(cand)
    bad_id = F.col("bidder_id").isNull() | (F.col("bidder_id") == "")
    bad_label = (F.col("role") == "labelled") & F.col("outcome").isNull()
    reason = F.when(bad_id, F.lit("empty_id")).when(bad_label, F.lit("bad_label"))
    return rows.withColumn("reason", reason)


def roster_table(entries: DataFrame) -> DataFrame:
    """One row per normalised id: role 'labelled' if any valid labelled row has it, else 'candidate'.

    Repeated rows count once. Should two labelled rows of one id disagree, the
    bot label wins, so the bidder stays on the review side.
    """
    ok = entries.where(F.col("reason").isNull())
    agg = ok.groupBy("bidder_id").agg(
        F.max((F.col("role") == "labelled").cast("int")).alias("_lab"),
        F.max(F.when(F.col("role") == "labelled", F.col("outcome"))).alias("outcome"))
    return agg.select("bidder_id",
                      F.when(F.col("_lab") == 1, F.lit("labelled")).otherwise(F.lit("candidate")).alias("role"),
                      F.col("outcome").cast("int"))


def roster_quarantine(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("reason").isNotNull()).select("source", "raw_id", "raw_outcome", "reason")


def identity_holders(entries: DataFrame) -> DataFrame:
    """Which valid bidder (``member``) holds which payment account or address (``identity``); empty text is none."""
    kinds = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("payment_account", "address")]))
    rows = entries.where(F.col("reason").isNull()).select(F.col("bidder_id").alias("member"), kinds.alias("identity"))
    return rows.where("identity.value <> ''")
