"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The distinct pieces of a batch of texts lie in one flat array of symbols. In
each round every piece finds its lowest-ranked neighbouring pair, by binary
search over the sorted keys of all known pairs, and merges each occurrence of
it. Pieces without a mergeable pair leave the array. Texts are then put together
from the finished pieces.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gavel.llm.texts import MAX_VOCABULARY, Vocabulary, map_texts, text_slices
from gavel.llm.vocabulary import NONE, load_merges

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# Contractions, words, numbers and signs, each with one leading space, then white space.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                       rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
ROUND_PIECES = 100_000


class Encoder:
    def __init__(self, tokenizer: bytes):
        merges = load_merges(tokenizer)
        self.special, self.token_bytes = merges.special, merges.token_bytes
        self.first = np.array([merges.inner[bytes([b])] for b in range(256)], np.int64)
        self.size = max(merges.token_bytes) + 1
        keys = np.array([a * self.size + b for a, b in merges.rank], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.fromiter(merges.rank.values(), np.int64)[order], NONE)
        self.results = np.append(np.fromiter(merges.result.values(), np.int64)[order], 0)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.restart()

    def restart(self) -> None:
        self.pieces = Vocabulary()
        self.tokens, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def pair_rows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the sorted pair table; the last row stands for pairs that never merge."""
        key = left * self.size + right
        row = np.searchsorted(self.keys, key)
        return np.where(self.keys[row] == key, row, len(self.keys) - 1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in a row, and the number of tokens of each."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        symbol = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        row = np.full(len(symbol), len(self.keys) - 1)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        row[inside] = self.pair_rows(symbol[inside], symbol[inside + 1])
        done_symbols, done_owners = [], []
        while len(symbol):
            rank = self.ranks[row]
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, start), np.diff(start, append=len(owner)))
            over = lowest == NONE
            if over.any():
                done_symbols.append(symbol[over])
                done_owners.append(owner[over])
                symbol, owner, row, rank, lowest = (x[~over] for x in (symbol, owner, row, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                continue
            # Equal symbols in a row overlap; every second pair of such a run merges, from the left.
            run = np.flatnonzero(np.diff(at, prepend=-9) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbol[at] = self.results[row[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbol, owner, row = symbol[keep], owner[keep], row[keep]
            for changed in (at, at[at > 0] - 1):
                last = changed + 1 >= len(symbol)
                after = np.where(last, 0, changed + 1)
                joined = ~last & (owner[after] == owner[changed])
                row[changed] = np.where(joined, self.pair_rows(symbol[changed], symbol[after]), len(self.keys) - 1)
        owners = np.concatenate([*done_owners, np.empty(0, np.int64)])
        order = np.argsort(owners, kind="stable")
        return (np.concatenate([*done_symbols, np.empty(0, np.int64)])[order],
                np.bincount(owners, minlength=len(pieces)))

    def numbers(self, text: str) -> np.ndarray:
        """Piece numbers of a text; special strings are pieces of their own."""
        if self.split is None or not self.split.search(text):
            return self.pieces.numbers(PIECES.findall(text))
        found = []
        for i, part in enumerate(self.split.split(text)):
            found += [self.special[part]] if i % 2 else PIECES.findall(part)
        return self.pieces.numbers(found)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of every text."""
        if len(self.pieces) > MAX_VOCABULARY:
            self.restart()
        numbers = [self.numbers(text.decode("utf-8", "replace")) for text in texts]
        fresh = self.pieces.fresh
        for at in range(0, len(fresh), ROUND_PIECES):
            part = fresh[at:at + ROUND_PIECES]
            # A special string is kept as its id, which needs no merging.
            tokens, counts = self.merge([p.encode() if isinstance(p, str) else b" " for p in part])
            starts = np.cumsum(counts) - counts
            for i, piece in enumerate(part):
                if not isinstance(piece, str):
                    tokens[starts[i]] = piece
            self.tokens = np.concatenate([self.tokens, tokens])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        fresh.clear()
        return [self.put_together(n) for n in numbers]

    def put_together(self, numbers: np.ndarray) -> np.ndarray:
        start = self.ends[numbers]
        length = self.ends[numbers + 1] - start
        stop = np.cumsum(length)
        return self.tokens[np.repeat(start - stop + length, length) + np.arange(stop[-1] if len(stop) else 0)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(tokenizer: bytes) -> Encoder:
    """One encoder per worker process, so pieces met in earlier tasks stay known."""
    return Encoder(tokenizer)


def encode_texts(documents: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: token ids packed as little-endian unsigned 32-bit integers.

    Special strings inside a text become their own tokens. Null reads as empty
    text, which has no tokens.
    """

    def work(batches):
        own = encoder(tokenizer)
        for batch, texts in text_slices(batches):
            yield pa.record_batch({"doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                                   "ids": pa.array([i.astype("<u4").tobytes() for i in own.encode(texts)], pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", "text"), work, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the packed ids stand for; null ids read as none."""

    def work(batches):
        own = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = part.column(1).to_pylist()
                texts = [own.decode(np.frombuffer(i or b"", "<u4")) for i in ids]
                yield pa.record_batch({"doc_id": part.column(0), "ids": part.column(1),
                                       "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(work, f"doc_id {kind}, ids binary, text string")
