"""Reading the auction tables from a folder of Parquet or headed CSV files.

Each table lives at ``<folder>/<name>.parquet`` or, where there is none, at
``<folder>/<name>.csv``. Columns are selected and cast by name, in CSV files by each
file's own header, so extra columns or another column order do not matter.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.expressions import as_label, label_text
from gavel.schema import BID_COLUMNS, BID_TYPES
from gavel.sources.headed_csv import read_headed_csv


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path pattern for streaming ``<folder>/<name>.parquet``.

    A file stream watches a folder; the pattern matches exactly the table,
    whether it is one file or a folder of parts.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table; a CSV table has text columns named by its headers, and empty fields are null."""
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_headed_csv(spark, f"{folder.rstrip('/')}/{name}.csv")


def read_bids(spark: SparkSession, folder: str, columns=BID_COLUMNS) -> DataFrame:
    """The raw bid log, typed; copies of re-delivered bids are kept.

    A log without ``received_at``, as CSV exports often are, has nulls there.
    """
    df = read_table(spark, folder, "bids")
    if "received_at" not in df.columns:
        df = df.withColumn("received_at", F.lit(None))
    return df.select(*[F.col(c).cast(BID_TYPES[c]).alias(c) for c in columns])


def read_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled roster: bidder_id, payment_account, address, outcome (double).

    Labels written as text are 1 or 0 in whole or decimal notation; other text is null.
    """
    df = read_table(spark, folder, "bidders")
    if dict(df.dtypes)["outcome"] == "string":
        df = df.withColumn("outcome", label_text("outcome"))
    return df.select(
        F.col("bidder_id").cast("string"), F.col("payment_account").cast("string"),
        F.col("address").cast("string"), F.col("outcome").cast("double"))


def read_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The unlabelled roster to screen, ids as typed (not yet normalised)."""
    df = read_table(spark, folder, "candidates")
    return df.select(F.col("bidder_id").cast("string"), F.col("payment_account").cast("string"),
                     F.col("address").cast("string"))


def read_bot_scores(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "bot_scores")
    return df.select(F.col("run_id").cast("string"), F.col("bidder_id").cast("string"),
                     F.col("score").cast("double"), F.col("scored_at"))


def read_bid_uploads(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "bid_uploads")
    return df.select(F.col("file_name").cast("string"), F.col("line_no").cast("int"),
                     F.col("line").cast("string"))


def read_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of both rosters as it is stored: roster ('labelled' or 'candidates'), bidder_id, payment_account,
    address and outcome (1, 0 or null)."""
    labelled = read_bidders(spark, folder).withColumn("outcome", as_label("outcome"))
    candidates = read_candidates(spark, folder).withColumn("outcome", F.lit(None).cast("int"))
    rows = labelled.withColumn("roster", F.lit("labelled")).unionByName(candidates.withColumn("roster", F.lit("candidates")))
    return rows.select("roster", "bidder_id", "payment_account", "address", "outcome")
