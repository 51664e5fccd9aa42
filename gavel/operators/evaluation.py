"""Evaluation of bot scores: exact ranking metrics, curves, thresholds and reports.

Every operator takes *evaluation rows* ``(run_id, bidder_id, score, outcome)``:
one scored, labelled bidder per model run. Ranking metrics share one count
table, the positives and negatives per distinct score with their running totals
from the top score down; the running totals come from :func:`ranked`, which
splits a run with very many distinct scores into ranges instead of sorting it in
one task. Threshold metrics aggregate with map-side combining; per-run tables
(a handful of rows per model run) are the only things joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.expressions import as_label
from gavel.operators.ordered import DEFAULT_MAX_GROUP_ROWS, ranked

# Decision thresholds tried when tuning: k / 100 for k = 10, 15, ..., 85.
THRESHOLD_GRID = tuple(k / 100 for k in range(10, 90, 5))
DEFAULT_THRESHOLD = 0.5
CLIP = 1e-7
BINNED_THRESHOLDS = 200


def evaluation_rows(scores: DataFrame, bidders: DataFrame) -> DataFrame:
    """Scored labelled bidders per run: non-null scores, one row per (run_id, bidder_id)."""
    s = scores.where(F.col("score").isNotNull()).select("run_id", "bidder_id", "score")
    s = s.dropDuplicates(["run_id", "bidder_id"])
    labels = bidders.select("bidder_id", as_label("outcome").alias("outcome")).where(F.col("outcome").isNotNull())
    return s.join(labels, "bidder_id", "inner").select("run_id", "bidder_id", "score", "outcome")


def score_counts(rows: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Per run and distinct score: pos, neg, and tp, fp = positives, negatives with score >= it."""
    per_score = rows.groupBy("run_id", "score").agg(
        F.sum("outcome").cast("long").alias("pos"),
        F.sum(1 - F.col("outcome")).cast("long").alias("neg"))
    r = ranked(per_score, ["run_id"], "score", weights=["pos", "neg"], descending=True,
               max_group_rows=max_group_rows)
    return r.select("run_id", "score", "pos", "neg",
                    (F.col("_before_pos") + F.col("pos")).alias("tp"),
                    (F.col("_before_neg") + F.col("neg")).alias("fp"))


def class_totals(rows: DataFrame) -> DataFrame:
    """Per run: n rows, n_pos positives, n_neg negatives."""
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("outcome").cast("long").alias("n_pos"),
        F.sum(1 - F.col("outcome")).cast("long").alias("n_neg"))


def roc_auc(counts: DataFrame) -> DataFrame:
    """Exact ROC AUC per run, ties counted half; null when a class is missing."""
    agg = counts.groupBy("run_id").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select("run_id", F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def average_precision(counts: DataFrame) -> DataFrame:
    """Step-wise area under the precision-recall curve per run; null when P is 0."""
    agg = counts.groupBy("run_id").agg(
        F.sum("pos").alias("_P"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_s"))
    return agg.select("run_id", F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))


def roc_curve(counts: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """ROC points per distinct score, collinear interior points dropped, plus the origin."""
    up = ranked(counts, ["run_id"], "score", carry=["pos", "neg"], max_group_rows=max_group_rows)
    tot = counts.groupBy("run_id").agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    x = up.join(tot, "run_id")
    top = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    bottom = F.col("_prev_pos").isNull()
    same_as_lower = (F.col("pos") == F.col("_prev_pos")) & (F.col("neg") == F.col("_prev_neg"))
    kept = x.where(top | bottom | ~same_as_lower).select(
        "run_id", F.col("score").alias("threshold"),
        F.when(F.col("_N") > 0, F.col("fp") / F.col("_N")).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("tpr"))
    origin = tot.select("run_id", F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return kept.unionByName(origin)


def pr_curve(counts: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (recall 0, precision 1)."""
    tot = counts.groupBy("run_id").agg(F.sum("pos").alias("_P"))
    pts = counts.join(tot, "run_id").select(
        "run_id", F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("recall"))
    end = tot.select("run_id", F.lit(None).cast("double").alias("threshold"),
                     F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def prevalence(rows: DataFrame) -> DataFrame:
    t = class_totals(rows)
    return t.select("run_id", "n", F.col("n_pos").alias("positives"), (F.col("n_pos") / F.col("n")).alias("prevalence"))


def log_loss(rows: DataFrame) -> DataFrame:
    """Mean cross-entropy per run, plain and with balanced class weights n / (2 n_class)."""
    p = F.least(F.greatest(F.col("score"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col("outcome").cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    per_class = rows.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("_nc"), F.sum(loss).alias("_loss"))
    agg = per_class.groupBy("run_id").agg(
        F.sum("_nc").alias("_n"), F.sum("_loss").alias("_sum"),
        F.count(F.lit(1)).alias("_classes"),
        F.collect_list(F.struct("_nc", "_loss")).alias("_parts"))
    weighted = F.aggregate(
        "_parts", F.lit(0.0),
        lambda acc, s: acc + (F.col("_n") / (2.0 * s["_nc"])) * s["_loss"])
    return agg.select("run_id", (F.col("_sum") / F.col("_n")).alias("log_loss"),
                      F.when(F.col("_classes") == 2, weighted / F.col("_n")).alias("weighted_log_loss"))


def grid_frame(spark) -> DataFrame:
    return spark.createDataFrame([(t,) for t in THRESHOLD_GRID], "threshold double")


def threshold_sweep(rows: DataFrame) -> DataFrame:
    """Bot-class F1 per run at each grid threshold; a row is predicted bot when score > threshold."""
    grid = F.array(*[F.lit(k).cast("double") / 100.0 for k in range(10, 90, 5)])
    x = rows.select("run_id", "score", "outcome", F.explode(grid).alias("threshold"))
    pred = F.col("score") > F.col("threshold")
    agg = x.groupBy("run_id", "threshold").agg(
        F.count(F.when(pred & (F.col("outcome") == 1), 1)).alias("tp"),
        F.count(F.when(pred & (F.col("outcome") == 0), 1)).alias("fp"),
        F.count(F.when(~pred & (F.col("outcome") == 1), 1)).alias("fn"))
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(den > 0, (2 * F.col("tp")) / den).otherwise(F.lit(0.0))
    return agg.select("run_id", "threshold", "tp", "fp", "fn", f1.alias("f1"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Per run: the grid threshold with the highest F1 > 0 (lowest on a tie), else 0.5 with F1 0."""
    runs = sweep.select("run_id").distinct()
    pos = sweep.where(F.col("f1") > 0).groupBy("run_id").agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("_b"))
    out = runs.join(pos, "run_id", "left")
    return out.select("run_id",
                      F.coalesce(F.col("_b.threshold"), F.lit(DEFAULT_THRESHOLD)).alias("best_threshold"),
                      F.coalesce(F.col("_b.f1"), F.lit(0.0)).alias("best_f1"))


def with_threshold(rows: DataFrame, best: DataFrame) -> DataFrame:
    """Evaluation rows with their run's threshold and the 0/1 prediction (score strictly above)."""
    # One row per model run, so the table is tiny whatever the size of the scores.
    x = rows.join(F.broadcast(best.select("run_id", "best_threshold")), "run_id")
    return x.withColumn("predicted", (F.col("score") > F.col("best_threshold")).cast("int"))


def flagged(rows: DataFrame, best: DataFrame) -> DataFrame:
    x = with_threshold(rows, best)
    return x.where(F.col("predicted") == 1).select("run_id", "bidder_id", "score", "outcome")


def confusion_matrix(rows: DataFrame, best: DataFrame) -> DataFrame:
    """Four rows per run: counts per (actual, predicted), empty cells shown as 0."""
    x = with_threshold(rows, best)
    counts = x.groupBy("run_id", F.col("outcome").alias("actual"), "predicted").agg(
        F.count(F.lit(1)).alias("n"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                for a in (0, 1) for p in (0, 1)]))
    grid = best.select("run_id", cells.alias("_c")).select("run_id", "_c.actual", "_c.predicted")
    out = grid.join(counts, ["run_id", "actual", "predicted"], "left")
    return out.select("run_id", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _div0(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per run: precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    c = confusion.groupBy("run_id").agg(
        *[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(name)
          for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    tn, fp, fn, tp = (F.coalesce(F.col(x), F.lit(0)) for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)

    def f1(p, r):
        return _div0(2 * p * r, p + r)

    c = c.select("run_id", p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 (tn + fp).alias("s0"), (tp + fn).alias("s1"), (tn + fp + fn + tp).alias("n"),
                 _div0(tp + tn, tn + fp + fn + tp).alias("acc"))
    c = c.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))

    def row(label, precision, recall, f, support):
        return c.select("run_id", F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    n = F.col("n")

    def w(a, b):
        return _div0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    parts = [
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), n),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluation_summary(rows: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    counts = score_counts(rows, max_group_rows)
    best = best_threshold(threshold_sweep(rows))
    out = (prevalence(rows).join(roc_auc(counts).select("run_id", "auc"), "run_id", "left")
           .join(average_precision(counts), "run_id", "left").join(best, "run_id", "left"))
    return out.select("run_id", "n", "auc", "average_precision", "prevalence", "best_threshold", "best_f1")


def metrics_at(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Sizes, ranking metrics and bot-class F1 of runs whose threshold was chosen on other rows.

    ``chosen`` has one row per run: ``run_id``, ``best_threshold`` and any columns to
    keep. A run without rows gets sizes of 0; F1 is 0 where it is undefined.
    """
    counts = score_counts(rows)
    hit = F.count_if((F.col("predicted") == 1) & (F.col("outcome") == 1))
    f1 = with_threshold(rows, chosen).groupBy("run_id").agg(
        _div0(2 * hit, F.sum("predicted") + F.sum("outcome")).alias("f1"))
    out = chosen
    for part in (class_totals(rows), roc_auc(counts).select("run_id", "auc"), average_precision(counts), f1):
        out = out.join(part, "run_id", "left")
    return out.select(*[c for c in chosen.columns if c != "best_threshold"], F.coalesce("n", F.lit(0)).alias("n"),
                      F.coalesce("n_pos", F.lit(0)).alias("n_bots"), "auc", "average_precision",
                      F.col("best_threshold").alias("threshold"), F.coalesce("f1", F.lit(0.0)).alias("f1"))


def review_queue(rows: DataFrame, k: int = 100) -> DataFrame:
    """Per run, the k highest scores (ties by bidder_id) as a ranked review queue.

    ``row_number() <= k`` lets Spark keep at most k rows per run in each task
    before the shuffle, so a large run is never sorted in one place.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("score").desc(), F.col("bidder_id").asc())
    ranked_rows = rows.withColumn("rank", F.row_number().over(w))
    return ranked_rows.where(F.col("rank") <= k).select("run_id", "rank", "bidder_id", "score", "outcome")


def run_flag_agreement(rows: DataFrame, best: DataFrame) -> DataFrame:
    """For each run and the next run (by run_id): bidders scored in both and how their flags agree."""
    x = with_threshold(rows, best).select("run_id", "bidder_id", "predicted")
    # The run list is one row per model run.
    runs = best.select("run_id").distinct()
    nxt = runs.withColumn("next_run_id", F.lead("run_id").over(Window.orderBy("run_id"))).where(
        F.col("next_run_id").isNotNull())
    a = x.join(F.broadcast(nxt), "run_id")
    b = x.select(F.col("run_id").alias("next_run_id"), "bidder_id", F.col("predicted").alias("_pn"))
    j = a.join(b, ["next_run_id", "bidder_id"], "inner")
    agg = j.groupBy("run_id", "next_run_id").agg(
        F.count(F.lit(1)).alias("common"),
        F.count(F.when((F.col("predicted") == 1) & (F.col("_pn") == 1), 1)).alias("both"),
        F.count(F.when((F.col("predicted") == 1) & (F.col("_pn") == 0), 1)).alias("only_first"),
        F.count(F.when((F.col("predicted") == 0) & (F.col("_pn") == 1), 1)).alias("only_next"))
    out = nxt.join(agg, ["run_id", "next_run_id"], "left")
    return out.select("run_id", "next_run_id",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("common", "both", "only_first", "only_next")])


def _binned_threshold(i):
    """Threshold i of the 200-point grid: i / 199, the ends pushed out by 1e-7."""
    t = i.cast("double") / float(BINNED_THRESHOLDS - 1)
    return F.when(i == 0, F.lit(-CLIP)).when(i == BINNED_THRESHOLDS - 1, F.lit(1 + CLIP)).otherwise(t)


def approx_auc_binned(rows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """ROC AUC from 200 fixed thresholds (trapezoids), beside the exact AUC.

    Each score is mapped to the number of grid thresholds below it, so the work is
    one aggregation into at most 201 buckets per run; no row is repeated.
    """
    s = F.col("score")
    i0 = F.floor(s * (BINNED_THRESHOLDS - 1)).cast("int")
    # Thresholds below i0 - 1 are certainly under the score, above i0 + 2 certainly not.
    cand = [i0 + d for d in (-1, 0, 1, 2)]
    below = F.greatest(F.least(i0 - 1, F.lit(BINNED_THRESHOLDS)), F.lit(0))
    for c in cand:
        inside = (c >= 0) & (c < BINNED_THRESHOLDS) & (c >= i0 - 1)
        below = below + F.when(inside & (_binned_threshold(c) < s), 1).otherwise(0)
    buckets = rows.select("run_id", "outcome", below.alias("k")).groupBy("run_id", "k").agg(
        F.sum("outcome").alias("pos"), F.sum(1 - F.col("outcome")).alias("neg"))
    idx = F.explode(F.sequence(F.lit(0), F.lit(BINNED_THRESHOLDS - 1))).alias("i")
    # At threshold i, a row is predicted positive when i < k.
    pts = buckets.select("run_id", "k", "pos", "neg", idx).groupBy("run_id", "i").agg(
        F.sum(F.when(F.col("k") > F.col("i"), F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("k") > F.col("i"), F.col("neg")).otherwise(0)).alias("fp"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = pts.withColumn("tpr", F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double"))) \
             .withColumn("fpr", F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")))
    w = Window.partitionBy("run_id").orderBy(F.col("i").desc())
    seg = pts.withColumn("_pf", F.lag("fpr").over(w)).withColumn("_pt", F.lag("tpr").over(w))
    area = seg.groupBy("run_id").agg(
        F.sum((F.col("fpr") - F.col("_pf")) * (F.col("tpr") + F.col("_pt")) / 2.0).alias("_a"),
        F.max("P").alias("P"), F.max("N").alias("N"))
    counts = score_counts(rows) if counts is None else counts
    exact = roc_auc(counts).select("run_id", "auc")
    out = area.join(exact, "run_id", "left")
    return out.select("run_id", F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a")).alias("auc_binned"),
                      F.col("auc").alias("auc_exact"))


def approx_score_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of each run's scores per class from mergeable quantile sketches."""
    qs = [q / 10 for q in range(1, 10)]
    agg = rows.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", qs, accuracy).alias("_q"))
    return agg.select("run_id", "outcome", F.posexplode("_q").alias("_i", "score_q"), "n").select(
        "run_id", "outcome", ((F.col("_i") + 1) / 10.0).alias("q"), "n", "score_q")
