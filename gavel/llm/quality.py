"""Text quality: random-indexing word vectors, pooled per document, scored by a small calibrated network.

Every word is described by two terms: its letters (hashed into a fixed number of
buckets) and its written form (case and punctuation, or "same as the word
before"). Each term has a fixed sparse random index vector. A term's meaning
vector is the sum of the index vectors found around it, over all documents. A
document is the mean of its terms' vectors, and a two-layer network learns from
labelled documents which means belong to good text. Its probabilities are
calibrated by one temperature, fitted on documents that the weights never saw.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.texts import MAX_VOCABULARY, Vocabulary, labelled_texts, map_texts, segment_sums, summed, text_slices

WORD_BUCKETS = 8192
FORM_BUCKETS = 1024
TERMS = WORD_BUCKETS + FORM_BUCKETS + 1
REPEATED = WORD_BUCKETS  # the form of a word that repeats the one before it
PAD = TERMS - 1  # separates documents; its index vector is zero
DIMS = 32
NEIGHBOURS = (1, 2)
MAX_LABELLED = 20_000
PUNCTUATION = bytes(c for c in range(33, 128) if not chr(c).isalnum())
# Written form of a byte: capital, small (also beyond ASCII), digit, or the sign itself.
FORM = bytes(65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else 97 if 97 <= c <= 122 or c > 127 else c
             for c in range(256))


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray  # terms x dimensions
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))

    def logits(self, features: np.ndarray) -> np.ndarray:
        layer = np.tanh((features - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return layer @ self.output + self.output_bias


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two positions and signs per term; together they are the term's sparse random index vector."""
    rng = np.random.default_rng(11)
    signs = rng.choice([-1.0, 1.0], (TERMS, 2))
    signs[PAD] = 0
    return rng.integers(0, DIMS, (TERMS, 2)), signs


class TermReader:
    """Turns texts into flat term numbers, remembering the words seen so far in the task."""

    def __init__(self):
        self.words, self.described = Vocabulary(), np.empty((0, 2), np.int64)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word terms, form terms and the end position of each text."""
        if len(self.words) > MAX_VOCABULARY:
            self.__init__()
        numbers = [self.words.numbers(text.split()) for text in texts]
        if self.words.fresh:
            fresh = np.array([self._terms(word) for word in self.words.fresh])
            self.described = np.concatenate([self.described, fresh])
            self.words.fresh.clear()
        ends = np.cumsum([len(n) for n in numbers])
        flat = np.concatenate([*numbers, np.empty(0, np.int64)])
        word, form = self.described[flat, 0], self.described[flat, 1]
        again = np.flatnonzero(flat[1:] == flat[:-1]) + 1
        form[again[~np.isin(again, ends)]] = REPEATED
        return word, form, ends

    @staticmethod
    def _terms(word: bytes) -> tuple[int, int]:
        form = word.translate(FORM)
        return (crc32(word.strip(PUNCTUATION).lower()) % WORD_BUCKETS,
                WORD_BUCKETS + 1 + crc32(form[:2] + form[-3:]) % (FORM_BUCKETS - 1))


def term_vectors(documents: DataFrame) -> np.ndarray:
    """Meaning vectors of all terms from every document; the table has a fixed size whatever the input."""

    def count(batches):
        place, sign = index_vectors()
        total, reader = np.zeros(TERMS * (DIMS + 1)), TermReader()
        for _, texts in text_slices(batches):
            word, form, ends = reader.read(texts)
            gaps = np.repeat(ends, max(NEIGHBOURS))
            word, form = np.insert(word, gaps, PAD), np.insert(form, gaps, PAD)
            for terms in (word, form):
                total += np.bincount(terms * (DIMS + 1) + DIMS, minlength=len(total))
                for apart in NEIGHBOURS:
                    for near, far in ((terms[apart:], terms[:-apart]), (terms[:-apart], terms[apart:])):
                        for k in range(2):
                            total += np.bincount(near * (DIMS + 1) + place[far, k], sign[far, k], len(total))
        yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})

    table = summed(map_texts(documents.select("text"), count, "values binary"), (TERMS, DIMS + 1))
    counts, vectors = table[:, DIMS].copy(), table[:, :DIMS]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    counts[PAD] = 0
    rarity = 1e-3 / (1e-3 + counts / max(counts.sum(), 1))  # frequent terms say less about a document
    vectors[PAD] = 0
    return (vectors * rarity[:, None]).astype(np.float32)


def pooled(vectors: np.ndarray, reader: TermReader, texts: list[bytes]) -> np.ndarray:
    """One feature row per text: mean word vector, mean form vector, share of repeats, length."""
    word, form, ends = reader.read(texts)
    length = np.maximum(np.diff(ends, prepend=0), 1)[:, None]
    repeats = segment_sums((np.arange(TERMS) == REPEATED)[:, None].astype(np.float32), form, ends)
    return np.hstack([segment_sums(vectors, word, ends) / length, segment_sums(vectors, form, ends) / length,
                      repeats / length, np.log(length)])


def fit_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Term vectors from all texts; network and temperature from about ``max_labelled`` labelled documents.

    Documents of the held-out fold lend their text to the term vectors but never
    a label. Without labelled documents every score is 0.5.
    """
    vectors = term_vectors(documents)

    def features(batches):
        reader = TermReader()
        for batch, texts in text_slices(batches):
            rows = pooled(vectors, reader, texts).astype(np.float32)
            yield pa.record_batch({"label": batch.column(batch.schema.get_field_index("label")),
                                   "values": pa.array([row.tobytes() for row in rows], pa.binary())})

    sample = labelled_texts(documents, labels, "quality", folds, held_out, max_labelled)
    rows = map_texts(sample, features, "label int, values binary").toPandas()
    width = 2 * DIMS + 2
    x = np.frombuffer(b"".join(rows["values"]), np.float32).reshape(-1, width).astype(np.float64)
    return train_network(vectors, x, rows["label"].to_numpy(np.float64))


def train_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40,
                  steps: int = 2000, seed: int = 5) -> QualityModel:
    """Fit the two layers with Adam on four fifths of the rows and the temperature on the rest.

    Few rows are gone through more often, until at least ``steps`` steps are made.
    """
    rng, width = np.random.default_rng(seed), x.shape[1]
    order = np.lexsort(x.T)  # the order in which rows arrive must not matter
    order = order[rng.permutation(len(x))]
    x, y = x[order], y[order]
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
    layers = [rng.normal(0, 1 / np.sqrt(width), (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    cut, step = len(x) - len(x) // 5, 0
    batches = max(1, cut // 128)
    epochs = max(epochs, steps // batches)
    z = (x - mean) / scale
    for _ in range(epochs if len(set(y)) > 1 else 0):
        for rows in np.array_split(rng.permutation(cut), batches):
            a, target = z[rows], y[rows]
            h = np.tanh(a @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30))) - target) / len(rows)
            back = np.outer(error, layers[2]) * (1 - h * h)
            grads = [a.T @ back + 1e-4 * layers[0], back.sum(0), h.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(layers, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 3e-3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, mean, scale, layers[0], layers[1], layers[2], float(layers[3][0]), 1.0)
    if cut < len(x) and step:
        logits, truth = model.logits(x[cut:]), 2 * y[cut:] - 1
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.logaddexp(0, -truth * logits / t).mean() for t in choices]
        model = QualityModel(**{**model.__dict__, "temperature": float(choices[int(np.argmin(loss))])})
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better text) for every row; null and empty texts score as empty."""

    def score(batches):
        reader = TermReader()
        for batch, texts in text_slices(batches):
            yield pa.record_batch({
                "doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                "score": pa.array(model.probability(pooled(model.vectors, reader, texts)), pa.float64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", "text"), score, f"doc_id {kind}, score double")
