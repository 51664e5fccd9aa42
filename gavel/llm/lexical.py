"""Ranked lexical search: the best documents for each item, by an exact inner product over a tree of documents.

A document is a vector of term impacts, which grow with a term's occurrences and
fall with the document's length; an item is a vector of term weights. Documents
are split into a binary tree by likeness. Each subtree keeps its centroid and, as
its radius, how far any of its documents rises above the centroid in each term. A
single radius for all terms is far too wide in so many dimensions: on invented
prose it left every leaf open, the radius per term about a third of them.

A search opens the subtree with the highest bound first and stops once no bound
reaches the k-th best score so far. Bounds are rounded upwards and leaves scored
in whole numbers, so the result is that of scoring every document.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gavel.llm.texts import summed, text_slices
from gavel.session import cut_lineage

ITEM_TERMS = 8192  # items are searched in blocks of about this many distinct terms, one pass over the documents each
TREE_CELLS = 4 << 20  # documents times terms in one tree
LEAF = 8  # documents in a leaf

# ASCII letters and digits and every byte of a non-ASCII letter stay, with A-Z lower-cased; all else parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Items:
    """A block of items: their ids, their terms as columns of ``columns``, and how often each term occurs."""
    ids: list
    columns: dict[bytes, int]
    places: list[np.ndarray]
    counts: list[np.ndarray]


def item_blocks(rows: Iterable[Row]) -> Iterator[Items]:
    """Items in blocks of about ``ITEM_TERMS`` distinct terms; a longer item is a block of its own."""
    block = Items([], {}, [], [])
    for row in rows:
        words = terms((row["text"] or "").encode())
        if block.ids and len(block.columns) + len(set(words) - block.columns.keys()) > ITEM_TERMS:
            yield block
            block = Items([], {}, [], [])
        numbers = [block.columns.setdefault(word, len(block.columns)) for word in words]
        places, counts = np.unique(np.array(numbers, np.int64), return_counts=True)
        block.ids.append(row["item_id"])
        block.places.append(places)
        block.counts.append(counts)
    if block.columns:
        yield block


def count_terms(documents: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which of ``columns`` occur how often (``terms``, ``counts``)."""

    def count(batches):
        width = len(columns)
        for rows, texts in text_slices(batches):
            lengths, found = [], []
            for i, text in enumerate(texts):
                words = terms(text)
                lengths.append(len(words))
                own = [c for c in map(columns.get, words) if c is not None]
                found.append(np.array(own, np.int64) + i * width)
            cells, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = np.searchsorted(cells, np.arange(1, len(texts)) * width)
            yield pa.record_batch({
                "doc_id": rows.column(0), "n": pa.array(lengths, pa.int64()),
                "terms": pa.array([c.astype(np.int32).tobytes() for c in np.split(cells % width, ends)], pa.binary()),
                "counts": pa.array([c.astype(np.int32).tobytes() for c in np.split(counts, ends)], pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms binary, counts binary")


def documents_with_term(counted: DataFrame, width: int) -> np.ndarray:
    """In how many documents each column occurs."""

    def add(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=width)
        yield pa.record_batch({"values": [total.tobytes()]})

    return summed(counted.select("terms").mapInArrow(add, "values binary"), (width,), np.int64)


class Tree:
    """A tree over the rows of ``impacts``, split along the line between two rows far apart."""

    def __init__(self, impacts: np.ndarray, stretch: np.ndarray):
        self.rows, self.children, tops = [], [], []
        waiting = [(np.arange(len(impacts)), None)]
        while waiting:
            rows, parent = waiting.pop()
            number, own = len(tops), impacts[rows]
            centroid = own.mean(0)
            tops.append(centroid + (own - centroid).max(0))
            self.rows.append(rows)
            self.children.append([])
            if parent is not None:
                self.children[parent].append(number)
            if len(rows) > LEAF:
                apart = (own - centroid) * stretch
                one = apart[np.argmax(np.einsum("ij,ij->i", apart, apart))]
                away = apart - one
                other = apart[np.argmax(np.einsum("ij,ij->i", away, away))]
                order = np.argsort(apart @ (one - other), kind="stable")
                waiting += [(rows[half], number) for half in np.array_split(order, 2)]
        self.tops = np.stack(tops)

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """For every item and subtree a score that no document in the subtree exceeds, whatever was rounded."""
        return (weights @ self.tops.T).astype(np.float64) * (1 + (weights.shape[1] + 8) * 2.0 ** -22) + 1


def search(batches: Iterable[pa.RecordBatch], items: Items, weights: np.ndarray, total: int, words: int, k: int
           ) -> list[list[tuple]]:
    """The ``k`` best documents of the batches for each item, as ``(-score, order of the id, id)``."""
    width = len(weights)
    dense = np.zeros((len(items.ids), width), np.float32)
    own = [counts * weights[places] for places, counts in zip(items.places, items.counts)]
    for row, places, values in zip(dense, items.places, own):
        row[places] = values
    best: list[list[tuple]] = [[] for _ in items.ids]
    step, stretch = max(LEAF, TREE_CELLS // width), np.sqrt(weights).astype(np.float32)
    for batch in batches:
        for start in range(0, len(batch), step):
            ids, lengths, places, counts = (c.to_pylist() for c in batch.slice(start, step).columns)
            impacts = np.zeros((len(ids), width), np.int32)
            for row, n, at, count in zip(impacts, lengths, places, counts):
                occurs = np.frombuffer(count, np.int32).astype(np.int64)
                row[np.frombuffer(at, np.int32)] = 10**9 * occurs // (1000 * occurs + 8 * (25 + 75 * n * total // words))
            tree = Tree(impacts.astype(np.float32), stretch)
            bounds = tree.bounds(dense)
            for item, found in enumerate(best):
                limits = bounds[item]
                opened = [(-limits[0], 0)]
                while opened:
                    bound, node = heapq.heappop(opened)
                    if -bound < (-found[-1][0] if len(found) == k else 1):
                        break
                    for child in tree.children[node]:
                        heapq.heappush(opened, (-limits[child], child))
                    if not tree.children[node]:
                        rows = tree.rows[node]
                        scores = impacts[np.ix_(rows, items.places[item])].astype(np.int64) @ own[item]
                        least = -found[-1][0] if len(found) == k else 1
                        for row in np.flatnonzero(scores >= least):
                            doc = ids[rows[row]]
                            insort(found, (-int(scores[row]), (doc is not None, doc), doc))
                        del found[k:]
    return best


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Only documents that share a weighted term with the item are returned, so null
    and empty texts give no rows. Equal scores are ranked by ``doc_id``, a missing
    one first. Rows that repeat an id count one by one; a repeated item counts
    once. Only the columns named here are read.
    """
    spark = documents.sparkSession
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((items, "item_id"), (documents, "doc_id"))]
    result = spark.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")
    for block in item_blocks(items.select("item_id", "text").distinct().toLocalIterator()):
        counted = cut_lineage(count_terms(documents, block.columns), "term-counts")
        total, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not total:
            continue
        frequency = documents_with_term(counted, len(block.columns))
        weights = np.floor(1000 * np.log((2 * total + 2) / (2 * frequency + 1))).astype(np.int64)
        result = result.unionAll(_best_of_block(counted, block, weights, total, words, k, kinds))
    return result


def _best_of_block(counted: DataFrame, block: Items, weights: np.ndarray, total: int, words: int, k: int,
                   kinds: list[str]) -> DataFrame:
    def find(batches):
        first = next(batches, None)
        if first is None:
            return
        best = search(chain([first], batches), block, weights, total, words, k)
        rows = [(item, doc, -score) for item, found in enumerate(best) for score, _, doc in found]
        columns = list(zip(*rows)) or [(), (), ()]
        types = [pa.int32(), first.schema.field(0).type, pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["item", "doc_id", "score"])

    found = counted.mapInArrow(find, f"item int, doc_id {kinds[1]}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = counted.sparkSession.createDataFrame(list(enumerate(block.ids)), f"item int, item_id {kinds[0]}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
