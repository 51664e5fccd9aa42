"""Exact token counts at every prefix of a text, for budgets and truncation without encoding again.

For a word-end BPE vocabulary, the encoding of a word's prefix is the encoding
of a shorter prefix plus one token, and only one last token fits: the one whose
neighbour on the left would not have merged with it differently. A table filled
from left to right therefore holds the exact count at each position. Counts of
words then add up along a text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gavel.llm.bpe import SPACE
from gavel.llm.texts import MAX_VOCABULARY, Vocabulary, map_texts, text_slices
from gavel.llm.vocabulary import NONE, load_merges

PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
MAX_PAIRS = 1_000_000


def joined_characters(text: str) -> list[str]:
    """The text in groups of characters that normalisation may join or reorder; mostly single characters."""
    if unicodedata.is_normalized("NFC", text):
        return list(text)
    groups: list[list[str]] = []
    for char in text:
        if groups:
            before = "".join(groups[-1])
            if unicodedata.combining(char) or unicodedata.normalize("NFC", before + char) != (
                    unicodedata.normalize("NFC", before) + unicodedata.normalize("NFC", char)):
                groups[-1].append(char)
                continue
        groups.append([char])
    return ["".join(group) for group in groups]


class PrefixCounter:
    def __init__(self, tokenizer: bytes):
        merges = load_merges(tokenizer)
        self.inner, self.final, self.rank, self.parts = merges.inner, merges.final, merges.rank, merges.parts
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.special = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")")
        self.fits: dict[tuple[int, int], bool] = {}
        self.restart()

    def restart(self) -> None:
        self.words, self.counts = Vocabulary(), np.empty(0, np.int64)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stood at one edge of ``token`` while it was built, each with the rank that absorbed it."""
        found, absorbed = [(token, NONE)], NONE
        while token in self.parts:
            absorbed = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, absorbed))
        return found

    def neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side, that is, no merge across their border would have come first."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > MAX_PAIRS:
                self.fits.clear()
            known = not any((r := self.rank.get((a, b), NONE)) < until_a and r <= until_b and r < NONE
                            for a, until_a in self.edge(left, 1) for b, until_b in self.edge(right, 0))
            self.fits[left, right] = known
        return known

    def piece_counts(self, piece: bytes, ends: Sequence[int]) -> list[int]:
        """Tokens of the piece's prefixes of the given lengths, in ascending order, as words of their own."""
        last, count, out = [-1] * (len(piece) + 1), [0] * (len(piece) + 1), []
        wanted = set(ends)
        for end in range(1, ends[-1] + 1):
            if end in wanted:
                out.append(self._step(self.final, piece, end, last, count)[1])
            if end < ends[-1]:
                last[end], count[end] = self._step(self.inner, piece, end, last, count)
        return out

    def _step(self, tokens, piece, end, last, count) -> tuple[int, int]:
        for start in range(max(0, end - self.longest), end):
            token = tokens.get(piece[start:end])
            if token is not None and (not start or self.neighbours(last[start], token)):
                return token, count[start] + 1
        raise ValueError("the vocabulary lacks single bytes")

    @staticmethod
    def plain(text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def word_count(self, word: str) -> int:
        """Tokens of a text without ASCII white space; special strings count as one each."""
        total = 0
        for i, part in enumerate(self.special.split(word)):
            total += 1 if i % 2 else sum(self.whole_count(p.encode()) for p in PIECES.findall(self.plain(part)))
        return total

    def whole_count(self, piece: bytes) -> int:
        return self.piece_counts(piece, (len(piece),))[0]

    def letter_counts(self, piece: str) -> list[int]:
        """Tokens of a piece cut after each of its characters."""
        counts = self.piece_counts(piece.encode(), list(accumulate(len(c.encode()) for c in piece)))
        if len(piece) == 3 and piece[0] == "'" and piece[1:].isalpha():
            # Half a contraction is none: the apostrophe and the letter are pieces of their own.
            counts[1] = counts[0] + self.whole_count(piece[1].encode())
        return counts

    def plain_counts(self, text: str) -> tuple[list[int], list[int]]:
        """As :meth:`prefix_counts`, for text whose special strings count as ordinary text."""
        groups = joined_characters(text)
        joined = [self.plain(group) for group in groups]
        plain = "".join(joined)
        counts, total = [0], 0
        for match in PIECES.finditer(plain):
            counts += [total] * (match.start() + 1 - len(counts))  # white space before the piece has no tokens
            counts += [total + c for c in self.letter_counts(match.group())]
            total = counts[-1]
        counts += [total] * (len(plain) + 1 - len(counts))
        return list(accumulate(map(len, groups))), [counts[end] for end in accumulate(map(len, joined))]

    def prefix_counts(self, word: str) -> tuple[list[int], list[int]]:
        """Lengths at which a word can be cut, and the tokens of each such prefix, in one pass over the word.

        A cut never parts characters that normalisation joins, such as a letter and
        its accent.
        """
        parts = self.special.split(word)
        cuts, counts, length, total = [0], [0], 0, 0
        for text, special in zip(parts[::2], [*parts[1::2], ""]):
            # A special string that is cut short is ordinary text.
            at, found = self.plain_counts(text + special[:-1])
            cuts += [length + a for a in at]
            counts += [total + c for c in found]
            if special:
                length += len(text) + len(special)
                total += 1 + (found[at.index(len(text))] if text else 0)
                cuts.append(length)
                counts.append(total)
        return cuts, counts

    def prefix_of(self, word: bytes, budget: int) -> int:
        """Bytes of the word's longest prefix that has at most ``budget`` tokens."""
        text = word.decode("utf-8", "replace")
        return len(text[:max(cut for cut, count in zip(*self.prefix_counts(text)) if count <= budget)].encode())

    def read(self, texts: list[bytes]) -> list[np.ndarray]:
        """Running token count after every word of every text."""
        if len(self.words) > MAX_VOCABULARY:
            self.restart()
        numbers = [self.words.numbers(text.split()) for text in texts]
        fresh = [self.word_count(w.decode("utf-8", "replace")) for w in self.words.fresh]
        self.counts = np.concatenate([self.counts, np.array(fresh, np.int64)])
        self.words.fresh.clear()
        return [np.cumsum(self.counts[n]) for n in numbers]


@lru_cache(maxsize=1)
def counter(tokenizer: bytes) -> PrefixCounter:
    """One counter per worker process, so words met in earlier tasks stay known."""
    return PrefixCounter(tokenizer)


def longest_prefix(own: PrefixCounter, text: bytes, running: np.ndarray, budget: int) -> int:
    """Bytes of the longest prefix of ``text`` with at most ``budget`` tokens, read off the stored counts."""
    fits = int(np.searchsorted(running, budget, "right"))
    if fits == len(running):
        return len(text)
    before = int(running[fits - 1]) if fits else 0
    rest = text.split(None, fits)[fits]  # the text from the first word that no longer fits
    return len(text) - len(rest) + own.prefix_of(rest.split(None, 1)[0], budget - before)


def count_tokens(documents: DataFrame, tokenizer: bytes, budget: int, prefixes: bool = True) -> DataFrame:
    """Token counts of every row: ``doc_id``, ``n_bytes``, ``n_tokens``, ``fitting_bytes`` and ``running``.

    ``fitting_bytes`` is the length of the longest prefix within ``budget``
    tokens; it never parts a letter from its accent. With ``prefixes``, ``running`` holds the count after each word, which
    answers the same question for any other budget. Null reads as empty text.
    """

    def work(batches):
        own = counter(tokenizer)
        for batch, texts in text_slices(batches):
            running = own.read(texts)
            out = {"doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                   "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                   "n_tokens": pa.array([int(r[-1]) if len(r) else 0 for r in running], pa.int64()),
                   "fitting_bytes": pa.array([longest_prefix(own, t, r, budget) for t, r in zip(texts, running)],
                                             pa.int64())}
            if prefixes:
                out["running"] = pa.array(running, pa.list_(pa.int64()))
            yield pa.record_batch(out)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, fitting_bytes long" + ", running array<long>" * prefixes
    return map_texts(documents.select("doc_id", "text"), work, schema)
