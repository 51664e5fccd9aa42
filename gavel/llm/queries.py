"""The text operators applied to a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import (bpe, decontamination, language, lexical, neighbours, quality, sharding, similarity,
                       token_counts, toxicity, warc)
from gavel.llm.texts import fold
from gavel.llm.vocabulary import read_tokenizer
from gavel.session import new_work_folder
from gavel.sources.tables import read_table


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside one fold of five."""
    documents = read_table(spark, folder, "documents")
    model = quality.fit_quality(documents, read_table(spark, folder, "labels"), folds=5, held_out=0)
    scores = quality.score_quality(documents, model)
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside one fold of three."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, folder, "labels"), folds=3, held_out=1)
    scores = toxicity.score_toxicity(documents, model)
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "word")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language passages of every document, learned from documents outside one fold of four."""
    documents = read_table(spark, folder, "documents")
    model = language.fit_languages(documents, folds=4, held_out=2)
    labelled = language.label_languages(documents, model)
    return labelled.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded text."""
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode_texts(read_table(spark, folder, "documents"), tokenizer)
    decoded = bpe.decode_ids(encoded, tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, whether it exceeds 2,048 tokens, and how many bytes fit into those."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"),
                                       budget=2048, prefixes=False)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"),
                         "fitting_bytes")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal bytes; equal texts share a shard."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), shards=24)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, from all others."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), every=100, k=10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return similarity.jaccard_components(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that appear in documents, whole or reworded."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back; pages with equal html are stored once."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), new_work_folder(spark, "warc"))
    pages = warc.read_archives(archives, payloads=False)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"), "intact")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return lexical.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)
