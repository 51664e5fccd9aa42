"""Benchmark items found inside documents, word for word or reworded.

Items become TF-IDF vectors, weighted by how rare each word is in the documents.
A randomised singular value decomposition, summed up in Spark, finds the latent
directions that tell the items apart. Every document is cut into overlapping
windows, and windows whose latent vector points the same way as an item's are
candidates. A candidate is a leak if the item's words appear around the window in
the item's order (longest common subsequence), and its rarest words, which carry
the answer, are among them. An item much shorter than a window leaves little trace
in its vector, and is also a leak wherever it stands word for word. As no leak can lack the answer, only windows with
enough of its words around them get a latent vector.
"""

from __future__ import annotations

from collections import Counter
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gavel.llm.texts import MAX_VOCABULARY, Vocabulary, map_texts, segment_sums, summed, text_slices

BUCKETS = 1 << 16  # hashed words
DIRECTIONS = 96
STEP = 12  # words; a window is two steps long
SHORT = 16  # words; items below this are also searched for word for word
SIMILAR = 0.5  # latent cosine that makes a window a candidate
IN_ORDER = 0.6  # share of an item's words that must appear in order
ANSWER_SHARE = 0.25  # rarest words of an item that count as its answer
ANSWER_FOUND = 0.5
ITEM_BLOCK = 10_000  # items that the tasks hold at a time
CELLS = 1 << 22


def clean_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def bucket(word: bytes) -> int:
    return crc32(word.strip(b".,;:!?\"'()")) % BUCKETS


class BucketReader:
    """Buckets of the words of texts, remembering those of words already seen in the task."""

    def __init__(self):
        self.words, self.buckets = Vocabulary(), np.empty(0, np.int64)

    def read(self, texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        if len(self.words) > MAX_VOCABULARY:
            self.__init__()
        numbers = [self.words.numbers(clean_words(text)) for text in texts]
        self.buckets = np.concatenate([self.buckets, np.array([bucket(w) for w in self.words.fresh], np.int64)])
        self.words.fresh.clear()
        return [self.buckets[n] for n in numbers], np.cumsum([len(n) for n in numbers])


def word_rarity(documents: DataFrame) -> np.ndarray:
    """Weight of each bucket: the logarithm of how rarely its words occur in all documents, never 0."""

    def count(batches):
        reader, total = BucketReader(), np.zeros(BUCKETS)
        for _, texts in text_slices(batches):
            found, _ = reader.read(texts)
            total += np.bincount(np.concatenate([*found, np.empty(0, np.int64)]), minlength=BUCKETS)
        yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})

    total = summed(map_texts(documents.select("text"), count, "values binary"), (BUCKETS,))
    return np.log1p((total.sum() + 1) / (total + 1))


def latent_directions(items: DataFrame, rarity: np.ndarray, rounds: int = 3, seed: int = 4) -> np.ndarray:
    """Main directions of the items' TF-IDF vectors: a (buckets, directions) table, zero where no item has a word.

    Each round multiplies the current directions by the items' vectors and back,
    task by task, and makes the sum orthogonal again.
    """

    def used(batches):
        reader, seen = BucketReader(), np.zeros(BUCKETS)
        for _, texts in text_slices(batches):
            seen[np.concatenate([*reader.read(texts)[0], np.empty(0, np.int64)])] = 1
        yield pa.record_batch({"values": pa.array([seen.tobytes()], pa.binary())})

    words = np.flatnonzero(summed(map_texts(items, used, "values binary"), (BUCKETS,)))
    place = np.zeros(BUCKETS, np.int64)
    place[words] = np.arange(len(words))
    width = min(DIRECTIONS, len(words))
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(words), width)))[0]
    for _ in range(rounds if width else 0):

        def multiply(batches, basis=basis):
            reader, total = BucketReader(), np.zeros(basis.shape)
            for _, texts in text_slices(batches):
                for found in reader.read(texts)[0]:
                    row, weight = place[found], rarity[found]
                    np.add.at(total, row, np.outer(weight, weight @ basis[row]))
            yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})

        basis = np.linalg.qr(summed(map_texts(items, multiply, "values binary"), basis.shape))[0]
    table = np.zeros((BUCKETS, width), np.float32)
    table[words] = basis
    return table


def common_subsequence(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence; each bit of one number stands for a word of the item."""
    where: dict[bytes, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        match = row & where.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whole numbers counted up from each start, as many as its length says."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class ItemIndex:
    """Latent vectors and words of a block of items, ready to be compared with documents."""

    def __init__(self, ids: list, texts: list[bytes], table: np.ndarray, rarity: np.ndarray):
        self.ids, self.words = ids, [clean_words(t) for t in texts]
        self.rarity = rarity.astype(np.float32)
        self.rows = np.flatnonzero(table.any(1))  # only these are sent to the tasks; the last row stands for the rest
        self.weighted = np.vstack([table[self.rows] * rarity[self.rows, None], np.zeros((1, table.shape[1]))])
        self.weighted = self.weighted.astype(np.float32)
        place = self.places()
        rows = [place[[bucket(w) for w in own]] for own in self.words]
        vectors = np.stack([self.weighted[row].sum(0) for row in rows])
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        self.answers = []
        for own in self.words:
            rare = sorted(set(own), key=lambda w: (-rarity[bucket(w)], w))
            self.answers.append(set(rare[:max(1, round(ANSWER_SHARE * len(rare)))]))
        self.lengths = np.array([len(own) for own in self.words])
        self.needed = np.array([ceil(ANSWER_FOUND * len(answer)) for answer in self.answers])
        pairs = np.array(sorted({(bucket(w), i) for i, answer in enumerate(self.answers) for w in answer}))
        self.answer_items = pairs[:, 1]  # in the order of their buckets
        self.answer_ends = np.cumsum(np.bincount(pairs[:, 0], minlength=BUCKETS))

    def places(self) -> np.ndarray:
        place = np.full(BUCKETS, len(self.rows), np.int32)
        place[self.rows] = np.arange(len(self.rows))
        return place

    def near_answers(self, flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, step and item of every window with enough of the item's answer words around it to be a leak."""
        n_items = np.diff(self.answer_ends, prepend=0)
        at = np.flatnonzero(n_items[flat])
        times = n_items[flat[at]]
        item = self.answer_items[_runs(self.answer_ends[flat[at]] - times, times)]
        at = np.repeat(at, times)
        order = np.lexsort((at, item))
        at, item = at[order], item[order]
        # The first and last of as many answer words of one item, in one text, as a leak needs.
        last = np.arange(len(at)) + self.needed[item] - 1
        first = np.flatnonzero(last < len(at))
        last = last[first]
        text = np.searchsorted(ends, at[first], "right")
        some = (item[first] == item[last]) & (at[last] < ends[text])
        first, last, text = first[some], last[some], text[some]
        item, start = item[first], np.concatenate([[0], ends[:-1]])[text]
        reach = self.lengths[item]
        low = np.maximum((at[last] - start - 2 * STEP - reach) // STEP + 1, 0)
        high = np.minimum((at[first] - start + reach) // STEP, (ends[text] - start - 1) // STEP)
        times = np.maximum(high - low + 1, 0)
        found = np.stack([np.repeat(text, times), _runs(low, times), np.repeat(item, times)])
        return tuple(np.unique(found, axis=1))

    def candidates(self, found: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, first word and item of every window that points the way of an item, or is near a short one's answer.

        The last array says which of the two it is.
        """
        flat = np.concatenate([*found, np.empty(0, np.int64)])
        if len(found) > 1 and np.diff(self.answer_ends, prepend=0)[flat].sum() > CELLS:
            half = len(found) // 2
            left, right = self.candidates(found[:half], place), self.candidates(found[half:], place)
            return tuple(np.concatenate([a, b]) for a, b in zip(left, (right[0] + half, *right[1:])))
        ends = np.cumsum([len(f) for f in found])
        text, step, item = self.near_answers(flat, ends)
        if not len(text):
            return text, step, item, np.empty(0, bool)
        # A window is a step and the one after it, if that belongs to the same text.
        start = (ends - [len(f) for f in found])[text] + step * STEP
        starts, window = np.unique(start, return_inverse=True)
        sizes = np.minimum(starts + 2 * STEP, ends[np.searchsorted(ends, starts, "right")]) - starts
        vectors = segment_sums(self.weighted, place[flat[_runs(starts, sizes)]], np.cumsum(sizes))
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        size = max(1, CELLS // vectors.shape[1])
        cosine = np.concatenate([np.einsum("ij,ij->i", vectors[window[low:low + size]], self.vectors[item[low:low + size]])
                                 for low in range(0, len(window), size)])
        similar = cosine >= SIMILAR
        some = similar | (self.lengths[item] < SHORT)
        return text[some], step[some] * STEP, item[some], similar[some]

    def leak(self, text: list[bytes], start: int, item: int, similar: bool) -> float:
        """Share of the item's words found in order around the window, or 0 if its answer is not there.

        Around a window that is not ``similar`` only the whole item counts, word for word.
        """
        own = self.words[item]
        near = text[max(0, start - len(own)):start + 2 * STEP + len(own)]
        if not similar:
            return float(any(near[i] == own[0] and near[i:i + len(own)] == own for i in range(len(near) - len(own) + 1)))
        if len(self.answers[item].intersection(near)) < ANSWER_FOUND * len(self.answers[item]):
            return 0.0
        share = common_subsequence(own, near) / len(own)
        return share if share >= IN_ORDER else 0.0


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id`` and ``overlap``, the share of the item's words found.

    There is one row per document row and item. Items without words, and null or
    empty documents, match nothing. Large benchmarks are handled in blocks of
    ``ITEM_BLOCK`` items, each with a pass of its own over the documents.
    """
    spark: SparkSession = documents.sparkSession
    items = benchmark.select("item_id", "text").where(F.length(F.trim("text")) > 0)
    kinds = documents.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = "doc_id {}, item_id {}, overlap double".format(*kinds)
    blocks = -(-items.count() // ITEM_BLOCK)
    rarity = word_rarity(documents) if blocks else None
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r["item_id"], r["text"].encode()) for r in own.orderBy("item_id", "text").collect()]
        rows = [r for r in rows if clean_words(r[1])]
        if rows:
            index = ItemIndex([r[0] for r in rows], [r[1] for r in rows], latent_directions(own, rarity), rarity)
            found = found.union(_search(documents, index, schema, items.schema["item_id"].dataType))
    return found


def _search(documents: DataFrame, index: ItemIndex, schema: str, item_type) -> DataFrame:
    item_arrow = to_arrow_type(item_type)

    def work(batches):
        reader, place = BucketReader(), index.places()
        for batch, texts in text_slices(batches):
            buckets, _ = reader.read(texts)
            best: Counter = Counter()
            words: dict[int, list[bytes]] = {}
            for text, start, item, similar in zip(*(x.tolist() for x in index.candidates(buckets, place))):
                if text not in words:
                    words = {text: clean_words(texts[text])}
                if best[text, item] < 1:
                    best[text, item] = max(best[text, item], index.leak(words[text], start, item, similar))
            hits = [(text, item, share) for (text, item), share in sorted(best.items()) if share]
            ids = batch.column(batch.schema.get_field_index("doc_id"))
            yield pa.record_batch({"doc_id": ids.take(pa.array([h[0] for h in hits], pa.int64())),
                                   "item_id": pa.array([index.ids[h[1]] for h in hits], item_arrow),
                                   "overlap": pa.array([h[2] for h in hits], pa.float64())})

    return map_texts(documents.select("doc_id", "text"), work, schema)
