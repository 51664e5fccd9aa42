"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on every document that the
stage before it kept. :func:`run` stores each result and hands it on, so a stage
never repeats the work of earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import bpe, decontamination, language, similarity, toxicity
from gavel.llm.vocabulary import read_tokenizer
from gavel.session import cut_lineage
from gavel.sources.tables import read_table

TOXIC = 0.7


def packed(docs: DataFrame) -> DataFrame:
    """The documents as ``text`` and a struct ``others`` of their other columns, whose names then clash with nothing."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns])


def judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The documents for which ``keep`` holds on what ``judge`` returns.

    A judge hands key and text back as they came, so nothing is joined and each text travels once.
    """
    kept = judge(packed(docs).withColumnRenamed("others", "doc_id")).where(keep)
    return unpacked(kept.withColumnRenamed("doc_id", "others"), docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """A stored, packed copy with a number per row as ``doc_id``, as the documents' own ids may repeat or be missing."""
    return cut_lineage(packed(docs).withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a recognisable language; texts without a letter, and null ones, go.

    If no document names its language, there is nothing to learn from, and every text with a letter stays.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return judged(docs, lambda rows: language.label_languages(rows, model, spans=False, texts_too=True),
                  F.col("lang_pred") != language.UNKNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the threshold."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return judged(docs, lambda rows: toxicity.score_toxicity(rows, model, texts_too=True), F.col("score") < TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = numbered(docs)
    copies = similarity.jaccard_components(rows.select("doc_id", "text")).where(F.col("doc_id") != F.col("component_id"))
    return unpacked(rows.join(copies.select("doc_id"), "doc_id", "left_anti"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.find_leaks(rows.select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    return unpacked(rows.join(leaks.select("doc_id"), "doc_id", "left_anti"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens`` and ``ids``, packed as unsigned 32-bit integers."""
    encoded = bpe.encode_texts(docs, read_tokenizer("byte_bpe_50k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
