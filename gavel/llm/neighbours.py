"""Nearest neighbours from several shifted Hilbert curves.

Vectors are projected onto the directions in which they vary most, and turned
and shifted differently for each curve. Vectors near each other in space mostly
lie near each other on some of the curves. Every curve is cut into ranges of
equal size, or larger where many vectors share one place; a query opens its own
range and those next to it, compares itself with every vector in them by exact
distance, and the best of all curves are merged.

How many ranges a query opens is a share of the curve, not a number of rows, so
recall does not change with the size of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.hilbert import hilbert_keys
from gavel.llm.texts import hash_sample
from gavel.session import cut_lineage

MAX_FIT = 20_000  # vectors that the projection is fitted on
TASK_ROWS = 20_000  # vectors, and queries, that one task compares at a time


@dataclass(frozen=True)
class Curves:
    centre: np.ndarray
    turns: list[np.ndarray]  # projection of each curve
    low: np.ndarray
    width: np.ndarray
    shifts: np.ndarray
    bits: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Position of every vector on every curve."""
        out = []
        for turn, low, width, shift in zip(self.turns, self.low, self.width, self.shifts):
            place = ((vectors - self.centre) @ turn - low) / width
            cells = (np.clip(place, 0, 1) + shift) / 2 * ((1 << self.bits) - 1)
            out.append(hilbert_keys(cells, self.bits))
        return np.stack(out, 1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with a vector that can be compared: no nulls, finite, not all zero, of the commonest length.

    ``same`` identifies equal vectors.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("dims", F.size("vector"))
    common = rows.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).limit(1).select("dims")
    return rows.join(F.broadcast(common), "dims").select("vec_id", "vector", F.xxhash64("vector").alias("same"))


def fit_curves(vectors: DataFrame, curves: int, dims: int, top: int, bits: int, seed: int = 1) -> Curves:
    """Fit the projection on about ``MAX_FIT`` vectors and draw a random turn and shift for each curve."""
    sample = hash_sample(vectors, "vec_id", MAX_FIT, vectors.count()).toPandas().sort_values("vec_id")
    x = np.stack(sample["vector"].to_numpy())
    rng, centre = np.random.default_rng(seed), x.mean(0)
    _, _, axes = np.linalg.svd((x - centre).T @ (x - centre))
    axes = axes[:top].T
    turns = [axes @ np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0][:, :dims] for _ in range(curves)]
    places = [(x - centre) @ turn for turn in turns]
    low = np.stack([p.min(0) for p in places])
    width = np.maximum(np.stack([p.max(0) for p in places]) - low, 1e-12)
    return Curves(centre, turns, low, width, rng.random((curves, turns[0].shape[1])), bits)


def _ranges_below(cuts: list[int], key: Column) -> Column:
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < key))


def nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` to each query by Euclidean distance, ties to the smaller id."""
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy())
    order = np.argsort(ids)
    ids, x = ids[order], x[order]
    norms, out = (x * x).sum(1), []
    for query, q in zip(queries["vec_id"].to_numpy(), queries["vector"].to_numpy()):
        rough = norms - 2 * (x @ q)
        rough[ids == query] = np.inf
        near = np.arange(len(ids))
        if len(ids) > k + 1:  # the margin covers the rounding of the quick formula
            near = np.flatnonzero(rough <= np.partition(rough, k)[k] + 1e-9 * (1 + q @ q + norms.max()))
        near = near[ids[near] != query]
        exact = np.sqrt(((x[near] - q) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": exact[best]}))
    return pd.concat(out)


def nearest_neighbours(embeddings: DataFrame, every: int = 100, k: int = 10, curves: int = 16, dims: int = 10,
                       top: int = 16, bits: int = 5, ranges: int = 50, reach: int = 3) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Queries are the rows whose id is divisible by ``every``. Each of ``curves``
    curves is cut into ``ranges`` ranges, and a query opens its own and ``reach``
    more on either side. Vectors that are null, zero, or hold null or non-finite
    parts take no part; of a repeated id one row counts.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = embeddings.sparkSession
    usable = cut_lineage(usable_vectors(embeddings), "vectors")
    if usable.limit(2).count() < 2:
        return spark.createDataFrame([], schema)
    # Of equal vectors, only those with the smallest ids can be among the nearest: k of them beside the query.
    by_id = Window.partitionBy("same").orderBy("vec_id")
    smallest = usable.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).drop("n")
    model = fit_curves(usable, curves, dims, top, bits)

    def place(batches):
        for batch in batches:
            x = np.stack(batch.column(1).to_numpy(zero_copy_only=False)) if len(batch) else np.empty((0, 1))
            keys = model.keys(x) if len(batch) else np.empty((0, curves), np.int64)
            yield pa.record_batch({"vec_id": batch.column(0), "vector": batch.column(1),
                                   "keys": pa.array(list(keys), pa.list_(pa.int64()))})

    shape = "vec_id long, vector array<double>, keys array<long>"
    rows = cut_lineage(smallest.select("vec_id", "vector").mapInArrow(place, shape), "curve-rows")
    queries = cut_lineage(usable.where(F.col("vec_id") % every == 0).select("vec_id", "vector")
                          .dropDuplicates(["vec_id"]).mapInArrow(place, shape), "curve-queries")
    shares = [i / ranges for i in range(1, ranges)]
    quantiles = rows.agg(*[F.percentile_approx(F.col("keys")[c], shares, 10_000).alias(str(c)) for c in range(curves)]).first()
    cuts = [sorted(set(own)) for own in quantiles]  # a place that many vectors share is cut once, so no range is empty

    def on_curves(df: DataFrame, *columns: str) -> DataFrame:
        """One row per vector and curve with the range it falls into."""
        keys = [F.col("keys")[c] for c in range(curves)]
        found = F.array(*[F.struct(F.lit(c).alias("curve"), _ranges_below(cuts[c], key).alias("range"))
                          for c, key in enumerate(keys)])
        return df.select(*columns, F.inline(found))

    def tasks(df: DataFrame, reach: int) -> Column:
        """Into how many pieces of about ``TASK_ROWS`` the vectors within ``reach`` of a row's range are split."""
        sizes = np.zeros((curves, ranges + 2 * reach), np.int64)
        for row in on_curves(df).groupBy("curve", "range").count().collect():
            sizes[row["curve"], row["range"]:row["range"] + 2 * reach + 1] += row["count"]
        pieces = np.maximum(-(-sizes[:, reach:reach + ranges] // TASK_ROWS), 1)
        return F.get(F.lit(pieces.ravel().tolist()), F.col("curve") * ranges + F.col("range"))

    def split(df: DataFrame, own: str, pieces: Column, other: str, copies: Column) -> DataFrame:
        """Deal the rows into pieces, and copy each to every piece of the other side."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), pieces).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), (copies - 1).cast("int")))))

    row_pieces, query_pieces = tasks(rows, 0), tasks(queries, reach)
    stored = split(on_curves(rows, "vec_id", "vector"), "piece", row_pieces, "query_piece", query_pieces)
    near = F.explode(F.sequence(F.col("range") - reach, F.col("range") + reach))
    opened = on_curves(queries, "vec_id", "vector").withColumn("range", near).where(F.col("range").between(0, ranges - 1))
    opened = split(opened, "query_piece", query_pieces, "piece", row_pieces)
    group = ["curve", "range", "piece", "query_piece"]

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(left.drop_duplicates("vec_id"), right, k)

    found = stored.groupBy(*group).cogroup(opened.groupBy(*group)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
