"""Merge rules of a byte-level BPE tokenizer, read from its JSON file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

NONE = 1 << 40  # rank of a pair that never merges


def byte_letters() -> dict[str, int]:
    """Letter that stands for each byte in the file: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    others = [b for b in range(256) if b not in plain]
    return letters | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Token ids, their bytes, the merge of every pair, and the strings that are tokens of their own."""

    def __init__(self, text: bytes):
        file = json.loads(text)
        letters, model = byte_letters(), file["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        vocabulary = model["vocab"]
        self.token_bytes: dict[int, bytes] = {i: s.encode() for s, i in self.special.items()}
        self.inner: dict[bytes, int] = {}  # tokens inside a word
        self.final: dict[bytes, int] = {}  # tokens that end a word, where the file marks those
        for name, number in vocabulary.items():
            ends = bool(self.suffix) and name.endswith(self.suffix) and name != self.suffix
            raw = bytes(letters[c] for c in (name.removesuffix(self.suffix) if ends else name))
            (self.final if ends else self.inner)[raw] = number
            self.token_bytes.setdefault(number, raw)
        self.rank, self.result, self.parts = {}, {}, {}
        for rank, (a, b) in enumerate(tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]):
            pair, whole = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            self.rank[pair], self.result[pair] = rank, whole
            self.parts.setdefault(whole, (*pair, rank))


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """The tokenizer file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_merges(text: bytes) -> Merges:
    return Merges(text)
