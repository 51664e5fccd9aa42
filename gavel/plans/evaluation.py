"""Evaluation jobs over stored model runs (``bot_scores``) and the labelled roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import calibration
from gavel.operators import evaluation as ev
from gavel.session import configure
from gavel.sources.tables import read_bidders, read_bot_scores


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return ev.evaluation_rows(read_bot_scores(spark, folder), read_bidders(spark, folder))


def _best(rows: DataFrame) -> DataFrame:
    return ev.best_threshold(ev.threshold_sweep(rows))


def score_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.score_counts(_rows(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(ev.score_counts(_rows(spark, folder)))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return ev.average_precision(ev.score_counts(_rows(spark, folder)))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_curve(ev.score_counts(_rows(spark, folder)))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.pr_curve(ev.score_counts(_rows(spark, folder)))


def prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prevalence(_rows(spark, folder))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return ev.log_loss(_rows(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_sweep(_rows(spark, folder))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return _best(_rows(spark, folder))


def flagged_bidders(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return ev.flagged(rows, _best(rows))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return ev.confusion_matrix(rows, _best(rows))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return ev.classification_report(ev.confusion_matrix(rows, _best(rows)))


def evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ev.evaluation_summary(_rows(spark, folder))


def review_queue_topk(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return ev.review_queue(_rows(spark, folder), k)


def run_flag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return ev.run_flag_agreement(rows, _best(rows))


def approx_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_auc_binned(_rows(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_score_quantiles(_rows(spark, folder))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and score: bidders, bots and the bot probability that the score stands for."""
    return calibration.calibrated_scores(_rows(spark, folder))


def run_auc_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each run against the next: whether it ranks bots better by more than chance explains."""
    return calibration.compare_auc(_rows(spark, folder))
