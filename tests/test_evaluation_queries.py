"""Evaluation jobs against their reference SQL, and the operators on a hand-checked example."""

import pytest

from gavel.operators import evaluation as ev
from gavel.plans import evaluation as E
from gavel.plans import evaluation_sql as S
from tests.conftest import sf_dir
from tests.helpers import assert_same, sql_frame

CASES = [
    ("score_counts", S.SCORE_COUNTS_SQL, ["run_id", "score"]),
    ("roc_auc", S.ROC_AUC_SQL, ["run_id"]),
    ("average_precision", S.AVERAGE_PRECISION_SQL, ["run_id"]),
    ("roc_curve", S.ROC_CURVE_SQL, ["run_id", "threshold"]),
    ("pr_curve", S.PR_CURVE_SQL, ["run_id", "threshold"]),
    ("prevalence", S.PREVALENCE_SQL, ["run_id"]),
    ("log_loss", S.LOG_LOSS_SQL, ["run_id"]),
    ("threshold_sweep", S.THRESHOLD_SWEEP_SQL, ["run_id", "threshold"]),
    ("best_threshold", S.BEST_THRESHOLD_SQL, ["run_id"]),
    ("flagged_bidders", S.FLAGGED_BIDDERS_SQL, ["run_id", "bidder_id"]),
    ("confusion_matrix", S.CONFUSION_MATRIX_SQL, ["run_id", "actual", "predicted"]),
    ("classification_report", S.CLASSIFICATION_REPORT_SQL, ["run_id", "label"]),
    ("evaluation_summary", S.EVALUATION_SUMMARY_SQL, ["run_id"]),
    ("review_queue_topk", S.REVIEW_QUEUE_TOPK_SQL, ["run_id", "rank"]),
    ("score_calibration", S.SCORE_CALIBRATION_SQL, ["run_id", "score"]),
    ("run_auc_comparison", S.RUN_AUC_COMPARISON_SQL, ["run_id"]),
    ("run_flag_agreement", S.RUN_FLAG_AGREEMENT_SQL, ["run_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, key):
    df = getattr(E, name)(spark, sf_dir(folder))
    assert_same(df, sql_frame(sf_dir(folder), sql), key, rel=1e-9)


EXAMPLE = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.6, 1), (0.4, 0), (0.2, 0), (0.05, 0)]


@pytest.fixture()
def example_rows(spark):
    return spark.createDataFrame(
        [("r1", f"b{i}", s, y) for i, (s, y) in enumerate(EXAMPLE)],
        "run_id string, bidder_id string, score double, outcome int")


def test_ranking_metrics_on_example(example_rows):
    counts = ev.score_counts(example_rows)
    assert ev.roc_auc(counts).first()["auc"] == pytest.approx(0.766667, abs=1e-6)
    assert ev.average_precision(counts).first()["average_precision"] == pytest.approx(0.7)
    kept = {r["threshold"] for r in ev.roc_curve(counts).collect()}
    assert 0.4 not in kept and 0.2 not in kept and None in kept and 0.05 in kept and 0.9 in kept


def test_threshold_sweep_on_example(example_rows):
    f1 = {round(r["threshold"], 2): r["f1"] for r in ev.threshold_sweep(example_rows).collect()}
    assert len(f1) == 16
    expect = {0.10: 0.6, 0.15: 0.6, 0.20: 0.666667, 0.35: 0.666667, 0.40: 0.75, 0.55: 0.75,
              0.60: 0.571429, 0.65: 0.571429, 0.70: 0.4, 0.75: 0.4, 0.80: 0.5, 0.85: 0.5}
    for t, v in expect.items():
        assert f1[t] == pytest.approx(v, abs=1e-6)
    best = ev.best_threshold(ev.threshold_sweep(example_rows)).first()
    assert best["best_threshold"] == pytest.approx(0.40) and best["best_f1"] == pytest.approx(0.75)


def test_report_on_published_confusion(spark):
    confusion = spark.createDataFrame(
        [("r", 0, 0, 352), ("r", 0, 1, 30), ("r", 1, 0, 6), ("r", 1, 1, 15)],
        "run_id string, actual int, predicted int, n bigint")
    rep = {r["label"]: r for r in ev.classification_report(confusion).collect()}
    assert rep["1"]["precision"] == pytest.approx(0.333333, abs=1e-6)
    assert rep["1"]["recall"] == pytest.approx(0.714286, abs=1e-6)
    assert rep["1"]["f1"] == pytest.approx(0.454545, abs=1e-6)
    assert rep["0"]["f1"] == pytest.approx(0.951351, abs=1e-6)
    assert rep["accuracy"]["f1"] == pytest.approx(0.910670, abs=1e-6)
    assert rep["accuracy"]["precision"] is None


def test_auc_is_rank_invariant(spark, example_rows):
    from pyspark.sql import functions as F
    squashed = example_rows.withColumn("score", F.col("score") * F.col("score") * 0.5)
    a = ev.roc_auc(ev.score_counts(example_rows)).first()["auc"]
    b = ev.roc_auc(ev.score_counts(squashed)).first()["auc"]
    assert a == pytest.approx(b)


def test_split_ranking_equals_plain(spark):
    folder = sf_dir("sf0.01")
    rows = E._rows(spark, folder)
    plain = ev.score_counts(rows)
    split = ev.score_counts(rows, max_group_rows=5)
    assert_same(split, plain.toPandas(), ["run_id", "score"])
    curve_plain = ev.roc_curve(plain)
    curve_split = ev.roc_curve(split, max_group_rows=5)
    assert_same(curve_split, curve_plain.toPandas(), ["run_id", "threshold"])


def test_binned_auc_is_close(spark):
    out = E.approx_auc_binned(spark, sf_dir("sf0.01")).collect()
    assert out
    for r in out:
        assert abs(r["auc_binned"] - r["auc_exact"]) <= 0.01


def test_score_deciles_are_ranks_within_tolerance(spark):
    folder = sf_dir("sf0.01")
    q = E.approx_score_quantiles(spark, folder).toPandas()
    rows = E._rows(spark, folder).toPandas()
    for (run, y), g in q.groupby(["run_id", "outcome"]):
        scores = sorted(rows[(rows.run_id == run) & (rows.outcome == y)].score)
        n = len(scores)
        assert (g.n == n).all()
        tol = max(1, 0.01 * n)
        for _, r in g.iterrows():
            lo = sum(s < r.score_q for s in scores)
            hi = sum(s <= r.score_q for s in scores)
            assert lo - tol <= r.q * n <= hi + tol
