"""Toxic documents found by a subsequence string kernel and a support vector machine.

Two words are alike when they share many subsequences of four characters, each
worth less the more characters lie between them. An insult with an inserted,
dropped or spaced-out letter therefore stays close to the plain one. The machine
works on Nystroem coordinates: similarities to a fixed number of landmark words.
As these are linear in a word's subsequences, the trained machine folds into one
weight per (hashed) subsequence, and a word is scored without touching the
landmarks again.

Labels belong to documents, and mostly one or two words make a document toxic.
Training therefore looks for each labelled document's most telling words, learns
from those, and repeats the search with what it has learned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gavel.llm.texts import MAX_VOCABULARY, Vocabulary, labelled_texts, map_texts, summed, text_slices, word_blocks
from gavel.session import cut_lineage

FEATURES = 1 << 18
DECAY = 0.6  # worth of a subsequence per character that it skips
# Offsets of four characters inside a window of six.
PATTERNS = tuple((0, *rest) for rest in combinations(range(1, 6), 3))
LANDMARKS = 384
MAX_LABELLED = 20_000
WORDS_PER_DOCUMENT = 3
LOWEST = -1.0  # margin of a word that is not there
MAX_WORD = 64  # longer words are scored in overlapping pieces of this many characters
STRETCHED = re.compile(r"(.)\1{2,}")
SPACED = re.compile(rb"(?<!\S)(?:[^\s\x80-\xff]\s+){2,}[^\s\x80-\xff](?!\S)")


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per hashed subsequence
    bias: float
    slopes: tuple[float, float]  # of the highest and the second highest word
    offset: float

    def chance(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Probability that a text is toxic from the margins of its two highest words."""
        value = self.slopes[0] * (first + self.bias) + self.slopes[1] * np.maximum(second + self.bias, LOWEST)
        return 1 / (1 + np.exp(-np.clip(value + self.offset, -30, 30)))


def plain_word(word: bytes) -> str:
    """Letters and digits of a word in lower case, none more than twice in a row."""
    return STRETCHED.sub(r"\1\1", "".join(filter(str.isalnum, word.decode("utf-8", "replace").lower())))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed subsequences of all words: word number, feature and worth, scaled so that each word has length one."""
    padded = [f"^{word}$" for word in words]
    lengths = np.array([len(p) for p in padded], np.int64)
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(padded)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))  # characters from here to the word's end
    where, feature, worth = [], [], []
    for pattern in PATTERNS:
        start = np.flatnonzero(left > pattern[-1])
        key = np.zeros(len(start), np.uint64)
        for offset in pattern:
            key = (key + codes[start + offset] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        where.append(owner[start])
        feature.append((key % np.uint64(FEATURES)).astype(np.int64))
        worth.append(np.full(len(start), DECAY ** (pattern[-1] - 3)))
    where, feature, worth = np.concatenate(where), np.concatenate(feature), np.concatenate(worth)
    length = np.sqrt(np.bincount(where, worth * worth, len(words)))
    return where, feature, worth / np.maximum(length, 1e-9)[where]


def word_margins(words: list[str], weights: np.ndarray) -> np.ndarray:
    parts = []
    for block in word_blocks(words):
        where, feature, worth = subsequences(block)
        parts.append(np.bincount(where, worth * weights[feature], len(block)))
    return np.concatenate(parts)


class WordReader:
    """Scores the words of texts, remembering those already scored in the task."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.restart()

    def restart(self):
        self.words, self.plain, self.margins = Vocabulary(), [], np.empty(0)

    def read(self, text: bytes) -> np.ndarray:
        """Numbers of the distinct words of a text; letters spaced out one by one also count as one word."""
        found = text.lower().split()
        found += [b"".join(run.split()) for run in SPACED.findall(text.lower())]
        return np.unique(self.words.numbers(found))

    def score(self) -> None:
        """Score the words met since the last call."""
        if self.words.fresh:
            plain = [plain_word(w) for w in self.words.fresh]
            self.plain += [p[:MAX_WORD] for p in plain]
            fresh = word_margins(self.plain[len(self.margins):], self.weights)
            for i, word in enumerate(plain):
                if len(word) > MAX_WORD:
                    pieces = [word[at:at + MAX_WORD] for at in range(0, len(word), MAX_WORD // 2)]
                    fresh[i] = word_margins(pieces, self.weights).max()
            self.margins = np.concatenate([self.margins, fresh])
            self.words.fresh.clear()

    def slices(self, batches):
        for batch, texts in text_slices(batches):
            if len(self.words) > MAX_VOCABULARY:
                self.restart()
            numbers = [self.read(text) for text in texts]
            self.score()
            yield batch, numbers


def subsequence_odds(sample: DataFrame) -> np.ndarray:
    """How much more often each subsequence occurs in toxic than in clean documents, as a log ratio."""

    def count(batches):
        total = np.zeros((2, FEATURES + 1))
        for batch, texts in text_slices(batches):
            for label, text in zip(batch.column(batch.schema.get_field_index("label")).to_pylist(), texts):
                words = [plain_word(w)[:MAX_WORD] for w in set(text.lower().split())]
                total[label, np.unique(subsequences(words)[1]) if words else []] += 1
                total[label, FEATURES] += 1
        yield pa.record_batch({"values": pa.array([total.tobytes()], pa.binary())})

    clean, toxic = summed(map_texts(sample, count, "values binary"), (2, FEATURES + 1))
    odds = np.log((toxic + 0.5) / (toxic[-1] + 1)) - np.log((clean + 0.5) / (clean[-1] + 1))
    return np.where(toxic + clean >= 2, odds, 0)[:FEATURES]


def telling_words(sample: DataFrame, weights: np.ndarray) -> pd.DataFrame:
    """The highest-scored words of each labelled document and one word at random.

    Columns are ``label``, ``word``, ``rank`` (0 is the highest) and ``after``, the next word down.
    """

    def pick(batches):
        reader = WordReader(weights)
        for batch, numbers in reader.slices(batches):
            labels, words, ranks, after = [], [], [], []
            for label, own in zip(batch.column(batch.schema.get_field_index("label")).to_pylist(), numbers):
                top = own[np.argsort(-reader.margins[own], kind="stable")[:WORDS_PER_DOCUMENT]]
                other = own[crc32(str(len(own)).encode()) % len(own):][:1] if len(own) else own
                for rank, number in enumerate([*top, *other]):
                    labels.append(label)
                    words.append(reader.plain[number])
                    ranks.append(rank if rank < len(top) else WORDS_PER_DOCUMENT)
                    after.append(reader.plain[top[rank + 1]] if rank + 1 < len(top) else None)
            yield pa.record_batch({"label": pa.array(labels, pa.int32()), "word": pa.array(words, pa.string()),
                                   "rank": pa.array(ranks, pa.int32()), "after": pa.array(after, pa.string())})

    rows = map_texts(sample, pick, "label int, word string, rank int, after string").toPandas()
    return rows.sort_values(["label", "word", "rank", "after"])


def with_inserted_letters(words: np.ndarray, seed: int = 6) -> np.ndarray:
    """Each word with one letter of another word put in somewhere, as people do to get past a filter."""
    rng = np.random.default_rng(seed)
    letters = "".join(words) or "x"
    places = [int(rng.integers(1, max(len(word), 2))) for word in words]
    return np.array([w[:at] + letters[int(rng.integers(len(letters)))] + w[at:] for w, at in zip(words, places)], object)


def train_machine(words: np.ndarray, labels: np.ndarray, seed: int = 3) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine on Nystroem coordinates, folded into subsequence weights and a bias."""
    rng = np.random.default_rng(seed)
    sides = [np.unique(words[labels == side]) for side in (0, 1)]
    landmarks = list(np.concatenate([rng.permutation(s)[:LANDMARKS // 2] for s in sides]))
    where, feature, worth = subsequences(landmarks)
    used, column = np.unique(feature, return_inverse=True)
    basis = np.zeros((len(landmarks), len(used)))
    np.add.at(basis, (where, column), worth)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])  # inverse square root of the landmarks' similarities

    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    distinct, number = np.unique(words, return_inverse=True)
    # The coordinates are the largest table that the driver holds, so they have single precision.
    project, z = basis.T @ root, np.empty((len(distinct), root.shape[1]), np.float32)
    for at in range(0, len(distinct), 128):
        where, feature, worth = subsequences(list(distinct[at:at + 128]))
        dense, inside = np.zeros((min(128, len(distinct) - at), len(used))), place[feature] >= 0
        np.add.at(dense, (where[inside], place[feature[inside]]), worth[inside])
        z[at:at + 128] = dense @ project
    weight = np.zeros((2, len(distinct)))
    np.add.at(weight, (labels, number), 1)
    weight /= np.maximum(weight.sum(1, keepdims=True), 1)
    u, bias, pace = np.zeros(z.shape[1]), 0.0, 0.5
    for _ in range(600):
        margin = z @ u.astype(np.float32) + bias
        pull = weight[1] * np.maximum(0, 1 - margin) - weight[0] * np.maximum(0, 1 + margin)
        u += pace * (z.T @ pull.astype(np.float32) - 1e-4 * u)
        bias += pace * pull.sum()
    weights = np.zeros(FEATURES)
    weights[used] = project @ u
    return weights, bias


def fit_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                 max_labelled: int = MAX_LABELLED, passes: int = 3) -> ToxicityModel:
    """Learn from about ``max_labelled`` labelled documents outside the held-out fold.

    Without labelled documents of both kinds every score is 0.
    """
    sample = cut_lineage(labelled_texts(documents, labels, "toxic", folds, held_out, max_labelled), "toxicity-sample")
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(np.zeros(FEATURES), 0.0, (0.0, 0.0), -30.0)
    weights, bias = subsequence_odds(sample), 0.0
    seen_words, seen_labels = np.empty(0, object), np.empty(0, np.int64)
    for _ in range(passes):
        rows = telling_words(sample, weights)
        label, word, rank = (rows[c].to_numpy() for c in ("label", "word", "rank"))
        # Every word of a clean document is clean; of a toxic one, only the most telling word is surely toxic.
        use = (label == 0) | (rank == 0)
        old = seen_labels == 0
        seen_words, seen_labels = np.r_[seen_words[old], word[use]], np.r_[seen_labels[old], label[use]]
        disguised = with_inserted_letters(seen_words[seen_labels == 1])
        weights, bias = train_machine(np.r_[seen_words, disguised], np.r_[seen_labels, np.ones(len(disguised), int)])
    rows = telling_words(sample, weights)
    rows = rows[rows["rank"] == 0]
    toxic = rows[rows["label"] == 1]
    rows = pd.concat([rows, toxic.assign(word=with_inserted_letters(toxic["word"].to_numpy(object), seed=7))])
    first = word_margins(list(rows["word"]), weights) + bias
    second = np.where(rows["after"].isna(), LOWEST, word_margins(list(rows["after"].fillna("")), weights) + bias)
    *slopes, offset = logistic(np.stack([first, np.maximum(second, LOWEST)], 1), rows["label"].to_numpy())
    return ToxicityModel(weights, bias, tuple(slopes), offset)


def logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Slopes and offset of the probability of label 1, by Newton steps with a little shrinkage."""
    a = np.column_stack([x, np.ones(len(x))])
    shrink = np.array([0.05] * x.shape[1] + [1e-3])
    theta = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ theta, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + np.diag(shrink)
        theta += np.clip(np.linalg.solve(hessian, a.T @ (y - p) - shrink * theta), -2, 2)
    return theta.tolist()


def score_toxicity(documents: DataFrame, model: ToxicityModel, texts_too: bool = False) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the ``word`` that decided it, for every row.

    A text without words, or a null one, scores by the offset alone and has no deciding word.
    With ``texts_too``, column ``text`` is handed back as well.
    """
    weights = model.weights.astype(np.float32)

    def score(batches):
        reader = WordReader(weights)
        for batch, numbers in reader.slices(batches):
            first, second = np.full((2, len(numbers)), LOWEST - model.bias)
            top = np.full(len(numbers), -1)
            for i, own in enumerate(numbers):
                if len(own):
                    margins = reader.margins[own]
                    top[i] = own[margins.argmax()]
                    first[i] = margins.max()
                if len(own) > 1:
                    second[i] = np.partition(margins, -2)[-2]
            chance = model.chance(first, second)
            out = {"doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                   "score": pa.array(chance, pa.float64()),
                   "word": pa.array([reader.plain[t] if t >= 0 else None for t in top], pa.string())}
            if texts_too:
                out["text"] = batch.column(batch.schema.get_field_index("text"))
            yield pa.record_batch(out)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", "text"), score,
                     f"doc_id {kind}, score double, word string" + (", text string" if texts_too else ""))
