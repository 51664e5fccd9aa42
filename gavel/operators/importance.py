"""Which features a scorer relies on: the ranking quality it loses when one feature's values are exchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators import evaluation as ev
from gavel.operators.ordered import ranked

ROUNDS = 10


def exchanged_values(rows: DataFrame, features: Sequence[str], rounds: int, seed: int) -> DataFrame:
    """Per feature and round, the value that each bidder gets from another: ``feature``, ``round``, ``bidder_id``, ``value``.

    In every round each value is handed on exactly once: the bidder that comes n-th
    by a seeded hash gives its value to the one that comes n-th by id. All rounds of
    all features are ordered side by side.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    turns = F.explode(F.sequence(F.lit(1), F.lit(rounds)))
    givers = rows.select("bidder_id", values.alias("v")).select("bidder_id", "v.*").withColumn("round", turns)
    givers = givers.withColumn("_order", F.struct(F.xxhash64(F.lit(seed), "feature", "round", "bidder_id"), "bidder_id"))
    givers = ranked(givers.drop("bidder_id"), ["feature", "round"], "_order").select("feature", "round", "value", "_rank")
    takers = ranked(rows.select("bidder_id", F.lit(0).alias("_all")), ["_all"], "bidder_id").select("bidder_id", "_rank")
    return givers.join(takers, "_rank").select("feature", "round", "bidder_id", "value")


def importance(rows: DataFrame, score: Callable[[DataFrame], DataFrame], features: Sequence[str], rounds: int = ROUNDS,
               seed: int = 1) -> DataFrame:
    """Per feature the ROC AUC of ``score`` on ``rows``, the mean one with that feature exchanged, and the loss.

    ``rows`` hold ``bidder_id``, ``outcome`` and the features; ``score`` adds a column
    ``score`` and keeps ``run_id``, ``bidder_id`` and ``outcome``.
    """
    given = exchanged_values(rows, features, rounds, seed)
    types = dict(rows.dtypes)
    exchanged = {f: F.when(F.col("feature") == f, F.col("value")).otherwise(F.col(f)).cast(types[f]) for f in features}
    changed = given.join(rows, "bidder_id").withColumns(exchanged).select(
        F.struct("feature", "round").alias("run_id"), *rows.columns)
    unchanged = rows.select(F.struct(F.lit("").alias("feature"), F.lit(0).alias("round")).alias("run_id"), *rows.columns)
    scored = score(changed.unionByName(unchanged)).select("run_id", "bidder_id", "outcome", "score")
    auc = ev.roc_auc(ev.score_counts(scored)).select("run_id.*", "auc")
    base = auc.where("round = 0").select(F.col("auc").alias("auc_base"))  # one row
    return auc.where("round > 0").crossJoin(F.broadcast(base)).groupBy("feature").agg(
        F.first("auc_base").alias("auc_base"), F.avg("auc").alias("auc_shuffled"),
        F.avg(F.col("auc_base") - F.col("auc")).alias("auc_drop"))
