"""Hard negatives: for an anchor and a row of its own label, the rows of other labels that score almost as high.

Every anchor is scored against every row, block by block. The first pass finds
each anchor's positives. The second keeps, of every block, the rows that could be
among an anchor's negatives. These pairs are shuffled by anchor and sorted by
descending score on the way (a secondary sort), so that one walk over a sorted
partition opens a window at each positive and hands out the negatives that fall
into it. Nothing is held per anchor but its open windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import cut_lineage

BLOCK = 4096  # rows, and anchors, that are scored against each other at a time
EXACT = 2.0 ** 53  # whole numbers below this are exact as doubles
PACKED = "ids binary, labels binary, vectors binary"


def usable_rows(embeddings: DataFrame) -> DataFrame:
    """Rows with a label and a whole, finite vector, as ``vec_id``, ``label`` and ``vector`` in whole numbers.

    A component ``x`` becomes ``floor(256 * x)``.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             vector.alias("vector"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.dropna(subset=["vec_id", "label", "vector"]).where(whole)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256))))


def packed_blocks(rows: DataFrame, dims: int) -> DataFrame:
    """Rows packed into blocks of up to ``BLOCK``, one row per block; shorter vectors end in zeros."""

    def pack(batches):
        held = []
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                held.append(batch.slice(start, BLOCK))
                if sum(map(len, held)) >= BLOCK:
                    yield block(held)
                    held = []
        if held:
            yield block(held)

    def block(parts):
        vectors = np.zeros((sum(map(len, parts)), dims), np.int64)
        own = [v for part in parts for v in part.column(2).to_numpy(zero_copy_only=False)]
        for row, values in zip(vectors, own):
            row[:len(values)] = values
        ids, labels = (np.concatenate([part.column(c).to_numpy() for part in parts]) for c in (0, 1))
        return pa.record_batch({"ids": [ids.tobytes()], "labels": [labels.tobytes()], "vectors": [vectors.tobytes()]})

    return rows.select("vec_id", "label", "vector").mapInArrow(pack, PACKED)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact whole-number products of all rows; by floating point only where that cannot round."""
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def first_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def unpack(ids: bytes, labels: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, dims)


def best_positives(pairs: DataFrame, dims: int, k: int) -> DataFrame:
    """Each anchor's ``k`` highest-scoring other rows of its label: ``anchor_id``, ``vec_id``, ``score``."""

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, vectors = unpack(row["ids"], row["labels"], row["vectors"], dims)
                anchors, kinds, places = unpack(row["anchor_ids"], row["anchor_labels"], row["anchor_vectors"], dims)
                parts = []
                for anchor, kind, scores in zip(anchors, kinds, inner_products(places, vectors)):
                    own = np.flatnonzero((labels == kind) & (ids != anchor))
                    own = own[first_rows(scores[own], ids[own], k)]
                    parts.append((np.full(len(own), anchor), ids[own], scores[own]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts)], ["anchor_id", "vec_id", "score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(score, "anchor_id long, vec_id long, score long")
    return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def emit_negatives(pairs: Iterable[tuple], k: int, low: int) -> Iterator[tuple]:
    """Walk over keys ``(anchor, -score, is negative, id)`` in order and yield every window's first ``k`` negatives.

    At equal scores positives come first, so that their windows are open for the negatives.
    """
    anchor, windows = None, []
    for (own, minus, negative, vec_id), _ in pairs:
        if own != anchor:
            anchor, windows = own, []
        score = -minus
        windows = [w for w in windows if w[2] < k and low * w[1] <= 100 * score]
        if not negative:
            windows.append([vec_id, score, 0])
            continue
        for window in windows:
            if window[2] < k and low * window[1] <= 100 * score:
                window[2] += 1
                yield own, window[0], window[2], vec_id, window[1], score


def mine_hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                        low: int = 80) -> DataFrame:
    """The hardest negatives of each anchor and positive, one row each, ``rank`` from 1.

    Anchors are the rows whose id is divisible by ``every``. An anchor's positives
    are the first ``positives`` other rows of its label; a positive's negatives are
    the first ``negatives`` rows of other labels that score no higher than it and at
    least ``low`` percent of it. Higher inner products come first, ties by smaller id.
    Rows lacking an id, a label or a whole finite vector take no part. Repeated rows
    count one by one, but a repeated anchor once, and never against its own id.
    Scores have to fit into 64 bits.
    """
    spark = embeddings.sparkSession
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = usable_rows(embeddings)
    anchors = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = cut_lineage(anchors.select("vec_id", "row.*"), "anchors")
    count, dims = anchors.count(), rows.agg(F.max(F.size("vector"))).first()[0]
    if not count or not dims:
        return spark.createDataFrame([], columns)

    blocks = cut_lineage(packed_blocks(rows, dims), "row-blocks")
    packed = packed_blocks(anchors.repartition(-(-count // BLOCK)), dims).toDF("anchor_ids", "anchor_labels", "anchor_vectors")
    packed = cut_lineage(packed, "anchor-blocks")
    found = cut_lineage(best_positives(blocks.crossJoin(packed), dims, positives), "positives")

    # Each block of anchors with its windows: a positive's score bounds the negatives that can matter.
    windows = found.groupBy("anchor_id").agg(F.sort_array(F.collect_set("score")).alias("scores"))
    wanted = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select("vec_id", "label", "vector", "scores")
    wanted = cut_lineage(_with_windows(wanted.repartition(-(-count // BLOCK)), dims, positives), "anchor-windows")

    def candidates(row) -> Iterator[tuple]:
        ids, labels, vectors = unpack(row["ids"], row["labels"], row["vectors"], dims)
        anchors, kinds, places = unpack(row["anchor_ids"], row["anchor_labels"], row["anchor_vectors"], dims)
        limits = np.frombuffer(row["windows"], np.int64).reshape(len(anchors), positives)
        for anchor, kind, own, scores in zip(anchors, kinds, limits, inner_products(places, vectors)):
            others = np.flatnonzero((labels != kind) & (ids != anchor))
            values, chosen = scores[others], set()
            for limit in set(own.tolist()):
                inside = np.flatnonzero((values <= limit) & (values >= -(-low * limit // 100)))
                chosen.update(inside[first_rows(values[inside], ids[others[inside]], negatives)].tolist())
            for i in chosen:
                yield (int(anchor), -int(values[i]), 1, int(ids[others[i]])), None

    pairs = blocks.crossJoin(wanted).rdd.flatMap(candidates)
    opened = found.rdd.map(lambda row: ((row["anchor_id"], -row["score"], 0, row["vec_id"]), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = pairs.union(opened).repartitionAndSortWithinPartitions(parts, lambda key: portable_hash(key[0]))
    return spark.createDataFrame(ordered.mapPartitions(lambda part: emit_negatives(part, negatives, low)), columns)


def _with_windows(anchors: DataFrame, dims: int, positives: int) -> DataFrame:
    """Anchors packed as blocks, with the scores of their positives (the last one repeated to fill the row)."""

    def pack(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                vectors, windows = np.zeros((len(part), dims), np.int64), np.zeros((len(part), positives), np.int64)
                for i, (own, scores) in enumerate(zip(part.column(2).to_pylist(), part.column(3).to_pylist())):
                    vectors[i, :len(own)] = own
                    windows[i] = (scores + scores[-1:] * positives)[:positives]
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                yield pa.record_batch({"anchor_ids": [ids.tobytes()], "anchor_labels": [labels.tobytes()],
                                       "anchor_vectors": [vectors.tobytes()], "windows": [windows.tobytes()]})

    return anchors.mapInArrow(pack, "anchor_ids binary, anchor_labels binary, anchor_vectors binary, windows binary")
