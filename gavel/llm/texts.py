"""Shared steps of the text operators: reading texts in bounded batches, folds, samples and summed tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.session import new_work_folder

BATCH_BYTES = 4 << 20  # text handled at once inside a task; one longer document is handled alone
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WORD_BLOCK = 1 << 13  # new words described at a time
SUM_TASKS = 16  # tasks that add up the arrays of all others, before one adds up theirs
MAX_VOCABULARY = 300_000  # distinct words a task remembers before it starts afresh


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key as text, modulo ``folds``. A null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Row slices of at most ``limit`` bytes of text (or one row), each with its texts as bytes; null reads as empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1])
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield _slice(batch, column, start, i)
                start, held = i, 0
            held += int(size)
        if len(batch) > start:
            yield _slice(batch, column, start, len(batch))


def _slice(batch, column, start: int, end: int):
    return batch.slice(start, end - start), [t or b"" for t in column.slice(start, end - start).to_pylist()]


def map_texts(df: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` (record batches in, record batches out) over ``df`` inside its own partitions.

    Batches are bounded in bytes as well as rows, unless the session has a bound of its own.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BYTES, None) is None:
        conf.set(ARROW_BYTES, str(BATCH_BYTES))
    return df.mapInArrow(work, schema)


def word_blocks(words: list) -> Iterator[list]:
    """The words in blocks, so that what is worked out per letter stays small; one empty block if there are none."""
    for start in range(0, max(len(words), 1), WORD_BLOCK):
        yield words[start:start + WORD_BLOCK]


class Vocabulary(dict):
    """Numbers words in the order they are first looked up; ``fresh`` holds those not yet described."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def word_hash(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


END_HASH = word_hash(b"")  # no word is empty


class HashReader:
    """Numbers words within a task and keeps their hashes; number 0 is the end of a text."""

    def __init__(self):
        self.words, self.hashes = Vocabulary(), np.empty(0, np.int64)
        self.words.numbers([b""])

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat word numbers with an end after each text, and the positions behind those ends."""
        numbers = [self.words.numbers([*text.lower().split(), b""]) for text in texts]
        fresh = np.array([word_hash(w) for w in self.words.fresh], np.int64)
        self.hashes = np.concatenate([self.hashes, fresh])
        self.words.fresh.clear()
        return np.concatenate([*numbers, np.empty(0, np.int64)]), np.cumsum([len(n) for n in numbers])


def segment_sums(table: np.ndarray, rows: np.ndarray, ends: np.ndarray, step: int = 1 << 17) -> np.ndarray:
    """Sum of ``table[rows]`` over consecutive segments that stop at ``ends``, in blocks of bounded size."""
    out = np.zeros((len(ends), table.shape[1]), np.float32)
    segment = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    for at in range(0, len(rows), step):
        part = segment[at:at + step]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        out[part[first]] += np.add.reduceat(table[rows[at:at + step]], first, axis=0)
    return out


def summed(parts: DataFrame, shape: tuple[int, ...], dtype=np.float64) -> np.ndarray:
    """Add up one fixed-size array per task (column ``values``, binary) in a tree; only the total reaches the caller.

    Every level is a stage of its own, so that a core never keeps two Python workers, one feeding the other.
    """
    size = int(np.prod(shape))

    def add(batches):
        total = np.zeros(size, dtype)
        for batch in batches:
            for values in batch.column(0):
                total += np.frombuffer(values.as_buffer(), dtype)
        yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})

    for tasks in (SUM_TASKS, 1):
        parts = map_texts(parts.select("values").repartition(tasks), add, "values binary")
    total = parts.first()
    return (np.frombuffer(total["values"], dtype) if total else np.zeros(size, dtype)).reshape(shape)


def hash_sample(df: DataFrame, key: str, limit: int, total: int, salt: int = 0) -> DataFrame:
    """About ``limit`` of ``total`` rows, chosen by a hash of their key, so the choice never depends on row order."""
    if total <= limit:
        return df
    share = int(limit / total * 1_000_000)
    return df.where(F.pmod(F.xxhash64(F.lit(salt), F.col(key)), F.lit(1_000_000)) < share)


def labelled_texts(documents: DataFrame, labels: DataFrame, column: str, folds: int, held_out: int,
                   limit: int) -> DataFrame:
    """Texts of about ``limit`` labelled documents outside the held-out fold: ``doc_id``, ``text``, ``label``.

    Labels other than 0 and 1 are ignored; if a document carries both, the larger
    counts. The chosen labels are at most a few megabytes, so they are broadcast
    and the documents are read in place.
    """
    known = (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out))
             .groupBy("doc_id").agg(F.max(column).cast("int").alias("label")))
    chosen = hash_sample(known, "doc_id", limit, known.count())
    return (documents.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id"))


def store_by_key(df: DataFrame, key: str, name: str = "stage") -> tuple[DataFrame, Callable[[], None]]:
    """Store ``df`` in the shared folder in buckets of ``key``, so that joins by it do not shuffle the table.

    Spark keeps the bucketing in the session's catalogue. The second value takes
    the entry out again once no plan reads the table any more; the files stay.
    """
    spark = df.sparkSession
    table = f"gavel_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.format("parquet").bucketBy(buckets, key)
     .option("path", new_work_folder(spark, name)).saveAsTable(table))
    return spark.table(table), lambda: spark.sql(f"DROP TABLE IF EXISTS {table}") and None
