"""Training and screening jobs over a folder of auction tables.

The preparation jobs (vectors, split, scaler, weights, balanced rows) are pure
DataFrame plans. The model jobs share one training run per session, folder and
settings: :func:`train_bot_model` builds the labelled profiles once (cut from
their lineage with a reliable checkpoint), fits the network in epochs, tunes the
threshold on validation scores, saves the screening model and writes its
evaluation tables under a fresh folder of the session's shared root.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import evaluation as ev
from gavel.operators import model as mdl
from gavel.operators import prepare as prep
from gavel.operators.importance import ROUNDS, importance
from gavel.plans import profiles as prof
from gavel.schema import FEATURE_NAMES
from gavel.session import configure, cut_lineage, new_work_folder
from gavel.sources.tables import read_table

VALIDATION_RUN = "validation"
ROWS_PER_TASK = 5_000


@dataclass
class Prepared:
    """The prepared tables of one labelled roster."""
    split: DataFrame       # labelled profiles with split
    stats: DataFrame       # scaler statistics of the training rows
    scaled: DataFrame      # bidder_id, outcome, split, features (array)
    weights: DataFrame     # class weights of the training rows
    balanced: DataFrame    # repeated training rows


def prepare(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED, checkpoint: bool = False) -> Prepared:
    configure(spark)
    split = prep.stratified_split(prof.labelled_profiles(spark, folder), seed)
    return prepare_split(cut_lineage(split, "split") if checkpoint else split)


def prepare_split(split: DataFrame) -> Prepared:
    """Scaling, class weights and balanced rows of labelled profiles that carry their ``split``."""
    train = split.where(F.col("split") == "train")
    stats = prep.scaler_statistics(train)
    scaled = prep.standardise(split, stats)
    weights = prep.class_weights(train)
    balanced = prep.balanced_rows(scaled.where(F.col("split") == "train"), weights)
    return Prepared(split, stats, scaled, weights, balanced)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled profile as bidder_id, outcome and an array of its 24 features."""
    configure(spark)
    return prep.feature_vectors(prof.labelled_profiles(spark, folder))


def stratified_split(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return prepare(spark, folder, seed).split.select("bidder_id", "outcome", "split")


def split_summary(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return prep.split_summary(prepare(spark, folder, seed).split)


def scaler_statistics(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return prepare(spark, folder, seed).stats


def scaled_features(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return prepare(spark, folder, seed).scaled


def class_weights(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return prepare(spark, folder, seed).weights


def balanced_training_set(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED) -> DataFrame:
    return prepare(spark, folder, seed).balanced


@dataclass
class TrainedModel:
    """A finished training run: where its model lives and what it learned."""
    model_path: str
    reports_path: str
    model: PipelineModel
    result: mdl.TrainingResult
    threshold: float
    prepared: Prepared


_RUNS: dict = {}


def _files_read(spark: SparkSession, folder: str) -> tuple:
    """Rows and latest file change of the tables that training reads."""
    return tuple(tuple(read_table(spark, folder, name).agg(
        F.count(F.lit(1)), F.max("_metadata.file_modification_time")).first()) for name in ("bids", "bidders"))


def train_bot_model(spark: SparkSession, folder: str, seed: int = prep.DEFAULT_SEED,
                    hidden=mdl.HIDDEN_LAYERS, max_epochs: int = mdl.MAX_EPOCHS,
                    patience: int = mdl.PATIENCE, target: str | None = None) -> TrainedModel:
    """Profiles, split, scaling, balancing, training with early stopping, tuning, saving.

    The model and its reports go to ``target``, a folder that must not hold a
    model yet, or else to a new one in the shared folder. Runs once per session,
    tables and settings; later calls reuse the saved run until the tables change.
    """
    key = (spark.sparkContext.applicationId, folder, _files_read(spark, folder), seed, tuple(hidden), max_epochs,
           patience, target)
    if key in _RUNS:
        return _RUNS[key]
    base = target.rstrip("/") if target else new_work_folder(spark, "bot-model")
    p = prepare(spark, folder, seed, checkpoint=True)
    _RUNS[key] = fit_bot_model(spark, p, base, seed, hidden, max_epochs, patience)
    return _RUNS[key]


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt evenly over tasks of about ``ROWS_PER_TASK``.

    Prepared rows are small, so they arrive in very few partitions, but every solver
    step passes the whole network over all of them.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(tasks) if tasks > 1 else rows


@contextmanager
def training_vectors(p: Prepared) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Balanced, training and validation rows with their feature vectors, kept in memory meanwhile."""
    tables = tuple(mdl.as_vectors(spread(rows)).persist() for rows in (
        p.balanced, p.scaled.where(F.col("split") == "train"), p.scaled.where(F.col("split") == "validation")))
    try:
        yield tables
    finally:
        for rows in tables:
            rows.unpersist()


def tuned_threshold(scores: DataFrame) -> float:
    """The grid threshold with the best F1 for the scores of one run."""
    return float(ev.best_threshold(ev.threshold_sweep(scores)).first()["best_threshold"])


def fit_bot_model(spark: SparkSession, p: Prepared, base: str, seed: int = prep.DEFAULT_SEED, hidden=mdl.HIDDEN_LAYERS,
                  max_epochs: int = mdl.MAX_EPOCHS, patience: int = mdl.PATIENCE) -> TrainedModel:
    """Train on prepared tables and save the model and its reports under ``base``."""
    with training_vectors(p) as (balanced, train, validation):
        result = mdl.train_network(balanced, train, validation, hidden=hidden,
                                   max_epochs=max_epochs, patience=patience, seed=seed)
        val_scores = mdl.bot_probability(result.network, validation, ["bidder_id", "outcome"]).withColumn(
            "run_id", F.lit(VALIDATION_RUN))
        threshold = tuned_threshold(val_scores)
        # The scaler statistics are one row per feature.
        model = mdl.screening_model(p.stats.collect(), result.network, threshold)
        model_path, reports = f"{base}/model", f"{base}/reports"
        model.write().save(model_path)
        write_reports(spark, val_scores, reports, result)
    return TrainedModel(model_path, reports, model, result, threshold, p)


def write_reports(spark: SparkSession, val_scores: DataFrame, path: str, result: mdl.TrainingResult) -> None:
    """Validation curves, sweep, report, confusion matrix and history as Parquet tables."""
    rows = val_scores.select("run_id", "bidder_id", "score", "outcome")
    counts = ev.score_counts(rows)
    best = ev.best_threshold(ev.threshold_sweep(rows))
    confusion = ev.confusion_matrix(rows, best)
    tables = {
        "roc_curve": ev.roc_curve(counts),
        "pr_curve": ev.pr_curve(counts),
        "threshold_sweep": ev.threshold_sweep(rows),
        "confusion_matrix": confusion,
        "classification_report": ev.classification_report(confusion),
        "evaluation_summary": ev.evaluation_summary(rows),
        "training_history": mdl.history_frame(spark, result),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")


def bot_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled bidder with its split and the kept model's bot probability."""
    run = train_bot_model(spark, folder)
    scored = mdl.score_profiles(run.model, run.prepared.split, keep=("bidder_id", "outcome", "split"))
    return scored.select("bidder_id", "outcome", "split", "score")


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    run = train_bot_model(spark, folder)
    return spark.read.parquet(f"{run.reports_path}/training_history")


def early_stopping_selection(spark: SparkSession, folder: str) -> DataFrame:
    return mdl.early_stopping(training_history(spark, folder))


def classifier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation bidders scored by the kept network."""
    run = train_bot_model(spark, folder)
    val = run.prepared.split.where(F.col("split") == "validation")
    return mdl.score_profiles(run.model, val, keep=("bidder_id", "outcome")).select("bidder_id", "outcome", "score")


def feature_importance(spark: SparkSession, folder: str, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Per feature the validation AUC that the trained model loses when the feature's values are exchanged."""
    run = train_bot_model(spark, folder)
    rows = run.prepared.split.where(F.col("split") == "validation").select("bidder_id", "outcome", *FEATURE_NAMES)
    return importance(rows, lambda df: mdl.score_profiles(run.model, df, keep=("run_id", "bidder_id", "outcome")),
                      FEATURE_NAMES, rounds, seed)


def model_reload_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the model in memory beside those of the model reloaded in a new session."""
    run = train_bot_model(spark, folder)
    reloaded = _load_in_new_session(spark, run.model_path)
    rows = run.prepared.split.select("bidder_id", *FEATURE_NAMES)
    first = mdl.score_profiles(run.model, rows, keep=("bidder_id", *FEATURE_NAMES)).withColumnRenamed(
        "score", "score_trained").drop("flagged")
    both = mdl.score_profiles(reloaded, first, keep=("bidder_id", "score_trained")).withColumnRenamed(
        "score", "score_reloaded")
    return both.select("bidder_id", "score_trained", "score_reloaded",
                       F.lit(run.threshold).alias("threshold_trained"),
                       F.lit(mdl.model_threshold(reloaded)).alias("threshold_reloaded"))


def _load_in_new_session(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model through a fresh session (own SQL settings and views, same cluster)."""
    return PipelineModel.read().session(spark.newSession()).load(path)


def candidate_screening(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every distinct candidate scored by the saved model; the flagged rows are the review list.

    ``model_path`` names a model saved earlier (``<target>/model`` of a training
    run); without it, one is trained on the folder's labelled roster. Writes the scored list and the review list next to the model and returns the
    scored list as stored.
    """
    model = PipelineModel.load(model_path or train_bot_model(spark, folder).model_path)
    profiles = prof.candidate_profiles(spark, folder)
    scored = mdl.score_profiles(model, profiles)
    out = new_work_folder(spark, "screening")
    scored.write.mode("errorifexists").parquet(f"{out}/scored")
    stored = spark.read.parquet(f"{out}/scored")
    stored.where(F.col("flagged")).write.mode("errorifexists").parquet(f"{out}/review_list")
    return stored
