"""Folders of headed CSV files whose columns may differ in order and number.

Spark takes the column names of a CSV read from one file and binds the others by
position, so files with another column order would swap values without an error.
Here each file's header line is read first. Files with the same header are read
together, and the groups are united by column name.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = str(1 << 50)  # a split size that keeps every file whole and alone in its task


def literal_path(uri: str) -> str:
    """A file's encoded URI as a path that readers take literally, not as a pattern."""
    return re.sub(r"([*?{}\[\]\\])", r"\\\1", unquote(uri))


def header_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file at ``path``: ``file``, its encoded URI, and ``header``.

    Each file is a task of its own that stops after one row, so the files are not read through.
    """
    probe = spark.newSession()
    probe.conf.set("spark.sql.files.maxPartitionBytes", WHOLE)
    probe.conf.set("spark.sql.files.openCostInBytes", WHOLE)
    lines = probe.read.text(path).select("_metadata.file_path", "value")

    def first(rows):
        for row in rows:
            yield row["file_path"], row["value"]
            return

    return spark.createDataFrame(lines.rdd.mapPartitions(first), "file string, header string")


def column_names(header: str) -> list[str]:
    """The names in a header line; a repeated or empty name gets its position, so that the first one keeps its own."""
    names, seen = [], set()
    for i, name in enumerate(next(csv.reader([header.removeprefix("\ufeff")]), [])):
        name = name if name and name.lower() not in seen else f"{name}_{i}"
        seen.add(name.lower())
        names.append(name)
    return names


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """All records of the CSV file or folder at ``path`` as text columns, bound by each file's own header line.

    A column that a file lacks is null there. Fields may be quoted, and then hold
    commas, line breaks and doubled quotes. Text is kept as it is, white space,
    backslashes and words such as ``null`` included; an empty field is null.
    """
    # One row per distinct header; file names are all that reaches the driver, which lists the files anyway.
    groups = header_lines(spark, path).groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    parts = []
    for group in groups.orderBy("header").collect():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in column_names(group["header"])])
        parts.append(reader.schema(schema).csv([literal_path(file) for file in group["files"]]))
    if not parts:
        raise ValueError(f"no CSV file with a header at {path}")
    table = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)
    quoted = {name: F.col(f"`{name.replace('`', '``')}`") for name in table.columns}
    return table.select(*[F.nullif(column, F.lit("")).alias(name) for name, column in quoted.items()])
