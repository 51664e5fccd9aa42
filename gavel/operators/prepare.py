"""Training-set preparation: feature vectors, stratified hold-out, scaling, class balance.

All operators take *labelled profiles*: ``bidder_id``, the 24 profile features and
an integer ``outcome``. Per-class and per-feature statistics are one-row or
one-row-per-class tables, so they are broadcast; row-level work never leaves the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.ordered import DEFAULT_MAX_GROUP_ROWS, has_big_groups, sequence
from gavel.schema import FEATURE_NAMES

VALIDATION_FRACTION_PERCENT = 20
DEFAULT_SEED = 1


def feature_array(columns: Sequence[str] = FEATURE_NAMES) -> Column:
    """The profile columns as one array of doubles, in profile order (nulls kept)."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def feature_vectors(profiles: DataFrame, columns: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    return profiles.select("bidder_id", "outcome", feature_array(columns).alias("features"))


def split_quotas(profiles: DataFrame, validation_percent: int = VALIDATION_FRACTION_PERCENT) -> DataFrame:
    """Training rows per class: proportional shares of N - ceil(p N), largest remainder.

    One row per class (outcome, n, train_quota). Shares are computed in exact
    integer arithmetic; rows still missing after rounding down go one each to the
    classes with the largest remainders, the lower label first on a tie.
    """
    per_class = profiles.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the window below runs over a handful of rows.
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("n").over(everything)
    x = per_class.withColumn("_N", total)
    train_total = F.col("_N") - F.ceil(F.col("_N") * validation_percent / F.lit(100)).cast("long")
    x = x.withColumn("_T", train_total.cast("long"))
    x = x.withColumn("_base", F.floor(F.col("n") * F.col("_T") / F.col("_N")).cast("long"))
    x = x.withColumn("_rem", (F.col("n") * F.col("_T")) % F.col("_N"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_rem").desc(), F.col("outcome").asc())
    x = x.withColumn("_missing", F.col("_T") - F.sum("_base").over(everything))
    x = x.withColumn("_order", F.row_number().over(order))
    extra = F.when(F.col("_order") <= F.col("_missing"), 1).otherwise(0)
    return x.select("outcome", "n", (F.col("_base") + extra).cast("long").alias("train_quota"))


def split_hash(seed: int) -> Column:
    """A seeded 64-bit hash of the key: the order in which a class fills its training quota."""
    return F.xxhash64(F.lit(int(seed)), F.col("bidder_id"))


def _in_hash_order(profiles: DataFrame, seed: int, max_group_rows: int) -> DataFrame:
    """The input rows with ``_pos``, their 1-based position in their class by :func:`split_hash`, ties by id.

    The order depends only on the seed and the ids, never on row order or
    partitioning. A class holds most rows, so its ordering uses the range-split
    sequence when it is larger than ``max_group_rows``.
    """
    keyed = profiles.withColumn("_h", split_hash(seed))
    chunked = has_big_groups(keyed.select("outcome"), ["outcome"], max_group_rows)
    return sequence(keyed, "outcome", time="_h", tiebreak="bidder_id", dedupe=False,
                    max_group_rows=max_group_rows, chunked=chunked).drop("_h", "_prev_time")


def stratified_split(profiles: DataFrame, seed: int = DEFAULT_SEED,
                     validation_percent: int = VALIDATION_FRACTION_PERCENT,
                     max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """The input rows with a ``split`` column, 'train' or 'validation'.

    Within each class rows are ordered by a seeded hash of bidder_id and the
    first ``train_quota`` rows train.
    """
    quotas = split_quotas(profiles, validation_percent).select("outcome", "train_quota")
    out = _in_hash_order(profiles, seed, max_group_rows).join(F.broadcast(quotas), "outcome")
    split = F.when(F.col("_pos") <= F.col("train_quota"), F.lit("train")).otherwise(F.lit("validation"))
    return out.withColumn("split", split).drop("_pos", "train_quota")


def stratified_folds(profiles: DataFrame, folds: int, seed: int = DEFAULT_SEED,
                     max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """The input rows with a ``fold`` from 1 to ``folds``, dealt in turn within each class.

    The folds of a class differ by one row at most, the first ones being the
    larger.
    """
    fold = ((F.col("_pos") - 1) % folds + 1).cast("int")
    return _in_hash_order(profiles, seed, max_group_rows).withColumn("fold", fold).drop("_pos")


def split_summary(split: DataFrame) -> DataFrame:
    """Rows per split and class, and each class's share of its split; empty cells show 0."""
    counts = split.groupBy("split", "outcome").agg(F.count(F.lit(1)).alias("_n"))
    # At most one row per class and two splits.
    classes = split.select("outcome").distinct()
    splits = F.explode(F.array(F.lit("train"), F.lit("validation"))).alias("split")
    cells = classes.select(splits, "outcome")
    x = cells.join(counts, ["split", "outcome"], "left").withColumn("n", F.coalesce("_n", F.lit(0)).cast("long"))
    share = F.try_divide(F.col("n").cast("double"), F.sum("n").over(Window.partitionBy("split")).cast("double"))
    return x.select("split", "outcome", "n", share.alias("share"))


def scaler_statistics(train: DataFrame, columns: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """One row per feature: position, mean and population deviation (1.0 when 0) of training rows.

    A feature with a null in any training row gets null statistics.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_m{i}"), F.stddev_pop(v).alias(f"_s{i}")]
    one = train.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        complete = F.col(f"_n{i}") == F.col("_rows")
        scale = F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}"))
        parts.append(F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                              F.when(complete, F.col(f"_m{i}")).alias("mean"),
                              F.when(complete, scale).alias("scale")))
    return one.select(F.explode(F.array(*parts)).alias("_s")).select(
        "_s.feature", "_s.position", "_s.mean", "_s.scale")


def scaler_arrays(stats: DataFrame) -> DataFrame:
    """The statistics as one row of two arrays, in feature position order."""
    return stats.agg(F.sort_array(F.collect_list(F.struct("position", "mean", "scale"))).alias("_st")).select(
        F.transform("_st", lambda s: s["mean"]).alias("_means"),
        F.transform("_st", lambda s: s["scale"]).alias("_scales"))


def standardise(rows: DataFrame, stats: DataFrame, columns: Sequence[str] = FEATURE_NAMES,
                keep: Sequence[str] = ("bidder_id", "outcome", "split")) -> DataFrame:
    """Replace the profile columns by ``features``: (x_i - mean_i) / scale_i as an array."""
    arrays = F.broadcast(scaler_arrays(stats))
    x = rows.crossJoin(arrays)
    scaled = F.transform(feature_array(columns),
                         lambda v, i: (v - F.element_at("_means", i + 1)) / F.element_at("_scales", i + 1))
    return x.select(*[c for c in keep if c in rows.columns], scaled.alias("features"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights T / (K n) per class of the training rows."""
    per = train.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    # One row per class.
    everything = Window.partitionBy(F.lit(0))
    t = F.sum("n").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return per.select("outcome", "n", (t / (k * F.col("n"))).alias("weight"))


def balanced_rows(train_scaled: DataFrame, weights: DataFrame) -> DataFrame:
    """Each training row repeated round(weight / smallest weight) times, halves up.

    weight / smallest weight equals (largest class size) / (class size), computed
    from the counts so that no rounding error moves a half.
    """
    everything = Window.partitionBy(F.lit(0))
    copies = weights.select("outcome", F.floor(F.max("n").over(everything) / F.col("n") + 0.5)
                            .cast("int").alias("_copies"))
    x = train_scaled.join(F.broadcast(copies), "outcome")
    return x.select("bidder_id", "outcome", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"),
                    "features")
