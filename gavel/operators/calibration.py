"""Turning scores into probabilities that never fall as the score rises, and comparing how well two runs rank.

The best such fit (isotonic regression) follows the upper hull of the curve of
bots found against bidders looked at, from the top score down: a score's
probability is the slope of the hull above it. A curve is cut into ranges whose
hulls are taken in parallel and then joined. Its coordinates are whole numbers, so
a hull over n bidders has fewer than about 4 * n^(2/3) corners, and joining those
of one run is a small task however long the run is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators import evaluation as ev
from gavel.operators.ordered import ranked

RANGE_SCORES = 100_000  # distinct scores in one range of the curve


def upper_hull(seen: np.ndarray, found: np.ndarray) -> list[int]:
    """Positions of the corners of the upper hull of points in ascending order of ``seen``, straight runs left out."""
    corners: list[int] = []
    seen, found = seen.tolist(), found.tolist()  # whole numbers of any size, so that products are exact
    for i, (x, y) in enumerate(zip(seen, found)):
        while len(corners) > 1:
            a, b = corners[-2:]
            if (found[b] - found[a]) * (x - seen[a]) > (y - found[a]) * (seen[b] - seen[a]):
                break
            corners.pop()
        corners.append(i)
    return corners


def calibrated_scores(rows: DataFrame, range_scores: int = RANGE_SCORES) -> DataFrame:
    """Per run and distinct score of the evaluation rows: ``n``, ``bots`` and the ``calibrated`` probability."""
    points = ranked(ev.score_counts(rows), ["run_id"], "score", descending=True).select(
        "run_id", "score", (F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("bots"),
        (F.col("tp") + F.col("fp")).alias("seen"), F.col("tp").alias("found"),
        F.floor((F.col("_rank") - 1) / range_scores).alias("range"))

    def corners(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("seen")
        return part.iloc[upper_hull(part["seen"], part["found"])]

    def slopes(part: pd.DataFrame) -> pd.DataFrame:
        """The corners of the whole hull with the slope that leads to them, and per range the next one after it."""
        start = pd.DataFrame({"run_id": part["run_id"].iloc[:1], "seen": [0], "found": [0], "range": [-1]})
        whole = corners(pd.concat([start, part], ignore_index=True))
        slope = np.diff(whole["found"]) / np.diff(whole["seen"])
        whole = whole.iloc[1:].assign(slope=slope)
        ranges = np.unique(part["range"])
        after = np.searchsorted(whole["range"], ranges, side="right")
        inside = after < len(whole)
        return pd.concat([whole, whole.iloc[after[inside]].assign(range=ranges[inside])])[["run_id", "range", "seen", "slope"]]

    def assign(part: pd.DataFrame, hull: pd.DataFrame) -> pd.DataFrame:
        hull = hull.sort_values("seen")
        at = np.searchsorted(hull["seen"], part["seen"])
        return part[["run_id", "score", "n", "bots"]].assign(calibrated=hull["slope"].to_numpy()[at])

    run = rows.schema["run_id"].dataType.simpleString()
    hulls = points.select("run_id", "seen", "found", "range").groupBy("run_id", "range").applyInPandas(
        corners, f"run_id {run}, seen long, found long, range long")
    hull = hulls.groupBy("run_id").applyInPandas(slopes, f"run_id {run}, range long, seen long, slope double")
    return points.groupBy("run_id", "range").cogroup(hull.groupBy("run_id", "range")).applyInPandas(
        assign, f"run_id {run}, score double, n long, bots long, calibrated double")


def compare_auc(rows: DataFrame) -> DataFrame:
    """Each run against the next by run_id, on the bidders that both scored: ROC AUC, difference, standard error and z.

    A bot's placement is the share of humans that score lower, a human's the share
    of bots that score higher, ties counting half. The error of the difference
    follows from how much placements change between the runs within each class.
    """
    runs = rows.select("run_id").distinct()
    runs = runs.withColumn("next_run_id", F.lead("run_id").over(Window.orderBy("run_id"))).dropna()  # one row per run
    after = rows.select(F.col("run_id").alias("next_run_id"), "bidder_id", F.col("score").alias("next_score"))
    both = rows.join(F.broadcast(runs), "run_id").join(after, ["next_run_id", "bidder_id"])
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("score").alias("score")),
                              F.struct(F.lit(1).alias("side"), F.col("next_score").alias("score"))))
    scored = both.select("run_id", "bidder_id", "outcome", sides.alias("s")).select(
        F.struct("run_id", "s.side").alias("run_id"), "bidder_id", "outcome", "s.score")
    counts = ev.score_counts(scored)
    totals = both.groupBy("run_id").agg(F.sum("outcome").alias("n_pos"), F.sum(1 - F.col("outcome")).alias("n_neg"))

    placed = scored.join(counts, ["run_id", "score"]).select("run_id.run_id", "run_id.side", "bidder_id", "outcome", "pos", "neg", "tp", "fp")
    placed = placed.join(F.broadcast(totals), "run_id")
    lower = F.try_divide(F.col("n_neg") - F.col("fp") + F.col("neg") / 2, F.col("n_neg"))
    higher = F.try_divide(F.col("tp") - F.col("pos") / 2, F.col("n_pos"))
    placement = F.when(F.col("outcome") == 1, lower).otherwise(higher)
    change = placed.groupBy("run_id", "bidder_id", "outcome").agg(
        *[F.sum(F.when(F.col("side") == side, placement)).alias(name) for side, name in enumerate(("first", "next"))])
    moved = F.col("next") - F.col("first")
    bot = F.col("outcome") == 1
    result = change.groupBy("run_id").agg(
        F.avg(F.when(bot, F.col("first"))).alias("auc"), F.avg(F.when(bot, F.col("next"))).alias("next_auc"),
        F.var_samp(F.when(bot, moved)).alias("v1"), F.var_samp(F.when(~bot, moved)).alias("v0"))
    result = runs.join(totals, "run_id", "left").join(result, "run_id", "left")
    result = result.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_pos", "n_neg")})
    error = F.when((F.col("n_pos") > 1) & (F.col("n_neg") > 1), F.sqrt(F.col("v1") / F.col("n_pos") + F.col("v0") / F.col("n_neg")))
    difference = F.col("next_auc") - F.col("auc")
    return result.select("run_id", "next_run_id", "n_pos", "n_neg", "auc", "next_auc", difference.alias("difference"),
                         error.alias("std_error"), F.try_divide(difference, error).alias("z"))
