"""Language of every word of a text, and of the text as a whole, also where languages are mixed.

A word's script narrows the languages it can belong to; short character
sequences, counted in documents of known language, say how well each of those
fits. A Viterbi pass over the words of a text then finds the best sequence of
languages, where every change of language costs a fixed penalty, so single odd
words do not break a passage apart.

Some languages put no spaces between words, so a whole paragraph can look like
one word. Words are therefore cut where the script changes and after a number of
letters, and each piece counts as a word of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.texts import MAX_VOCABULARY, Vocabulary, fold, hash_sample, map_texts, text_slices, word_blocks

UNKNOWN = "und"
BUCKETS = 1 << 15
MAX_LABELLED = 20_000
SWITCH_PENALTY = 12.0  # in nats: about the evidence of three clear words
MAX_PIECE = 32  # letters; few words of spaced languages are longer
# First and last code point of the scripts that decide between languages; everything else counts as one script.
SCRIPTS = {
    "Latin": (0x0041, 0x024F), "Greek": (0x0370, 0x03FF), "Cyrillic": (0x0400, 0x052F), "Armenian": (0x0530, 0x058F),
    "Hebrew": (0x0590, 0x05FF), "Arabic": (0x0600, 0x077F), "Devanagari": (0x0900, 0x097F),
    "Bengali": (0x0980, 0x09FF), "Tamil": (0x0B80, 0x0BFF), "Thai": (0x0E00, 0x0E7F), "Georgian": (0x10A0, 0x10FF),
    "Kana": (0x3040, 0x30FF), "Han": (0x4E00, 0x9FFF), "Hangul": (0xAC00, 0xD7AF),
}
STARTS = np.array([low for low, _ in SCRIPTS.values()])
STOPS = np.array([high for _, high in SCRIPTS.values()])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (buckets, languages): log probability of a character sequence
    allowed: np.ndarray  # (scripts + 1, languages): whether the language is written in the script


def letters_of(words: list[bytes]) -> list[str]:
    return ["".join(filter(str.isalpha, w.decode("utf-8", "replace").lower())) for w in words]


def sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed sequences of two to four characters, word ends included: word number and bucket."""
    padded = [f" {word} " for word in words]
    lengths = np.array([len(p) for p in padded], np.int64)
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(padded)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    key, where, bucket = codes * np.uint64(0x9E3779B97F4A7C15), [], []
    for more in (1, 2, 3):
        key = (key[:-1] ^ (key[:-1] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + codes[more:]
        start = np.flatnonzero(left[:len(key)] > more)
        mixed = (key[start] ^ (key[start] >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        where.append(owner[start])
        bucket.append((mixed >> np.uint64(49)).astype(np.int64))
    return np.concatenate(where), np.concatenate(bucket)


def cut_words(words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Pieces of at most ``MAX_PIECE`` letters of one script, the script number of each, and how many each word has.

    A letter of none of the ``SCRIPTS`` goes with its neighbours; a piece of such
    letters alone gets the last number. A word without letters is one empty piece.
    """
    text = "".join(f"{word} " for word in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.array([len(word) + 1 for word in words], np.int64)
    at, ends = np.arange(len(codes)), np.cumsum(lengths)
    first, end = np.repeat(ends - lengths, lengths), np.repeat(ends, lengths)
    number = np.searchsorted(STARTS, codes, "right") - 1
    script = np.where((number >= 0) & (codes <= STOPS[number]), number, len(SCRIPTS))
    known = script < len(SCRIPTS)
    before = np.maximum.accumulate(np.where(known, at, -1))
    after = np.minimum.accumulate(np.where(known, at, len(at))[::-1])[::-1]
    script = script[np.where(before >= first, before, np.where(after < end, after, at))]
    new = at == first
    new[1:] |= script[1:] != script[:-1]
    run = np.maximum.accumulate(np.where(new, at, 0))
    letter = at < end - 1
    starts = np.flatnonzero((at == first) | letter & ((at - run) % MAX_PIECE == 0))
    pieces = [text[a:b].rstrip(" ") for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(text)])]
    return pieces, script[starts], np.diff(np.searchsorted(starts, ends), prepend=0)


def fit_languages(documents: DataFrame, folds: int = 4, held_out: int = 2, max_labelled: int = MAX_LABELLED,
                  smoothing: float = 0.5) -> LanguageModel:
    """Count character sequences per language in about ``max_labelled`` documents outside the held-out fold.

    The counts have a fixed number of buckets per language, so what reaches the
    driver depends on the number of languages alone.
    """
    known = documents.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold("doc_id", folds) != held_out))
    sample = hash_sample(known, "doc_id", max_labelled, known.count(), salt=7)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch, texts in text_slices(batches):
            for lang, text in zip(batch.column(batch.schema.get_field_index("lang")).to_pylist(), texts):
                words = [w for w in letters_of(text.split()) if w]
                if words:
                    pieces, scripts, _ = cut_words(words)
                    total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1))
                    total[:BUCKETS] += np.bincount(sequences(pieces)[1], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS) + 1)
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(cells), pa.string()),
                                   "cell": pa.array(cells, pa.int32()), "n": pa.array(total[cells], pa.float64())})

    rows = (map_texts(sample, count, "lang string, cell int, n double").groupBy("lang", "cell")
            .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[rows["cell"], rows["lang"].map({lang: i for i, lang in enumerate(languages)})] = rows["n"]
    counts, scripts = table[:BUCKETS] + smoothing, table[BUCKETS:]
    allowed = scripts > 0.01 * scripts.sum(0, keepdims=True)
    allowed[~allowed.any(1)] = True  # a script never seen rules nothing out
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), allowed)


def word_scores(model: LanguageModel, words: list[str], scripts: np.ndarray) -> np.ndarray:
    """Score of every word in every language, relative to its best one; words without letters say nothing."""
    where, bucket = sequences(words)
    scores = np.stack([np.bincount(where, model.weights[bucket, k], len(words)) for k in range(len(model.languages))], 1)
    scores = np.where(model.allowed[scripts], scores, -1e3)
    scores -= scores.max(1, keepdims=True)
    scores[[not word for word in words]] = 0
    return np.maximum(scores, -50).astype(np.float32)


def best_paths(scores: np.ndarray, flat: np.ndarray, ends: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language of every word, for many texts side by side.

    ``flat`` numbers the words of all texts in a row and ``ends`` says where each
    text stops. Step ``t`` handles word ``t`` of every text that is long enough.
    """
    lengths = np.diff(ends, prepend=0)
    order = np.argsort(-lengths, kind="stable")
    starts, sorted_lengths = (ends - lengths)[order], -lengths[order]
    path = np.zeros(len(flat), np.int8 if scores.shape[1] < 128 else np.int16)
    came = np.zeros((len(flat), scores.shape[1]), bool)  # whether the best way here changed language
    source = np.zeros(len(flat), path.dtype)  # from which language a change came
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    live = np.searchsorted(sorted_lengths, -np.arange(1, int(lengths.max(initial=0)) + 1), "right")
    for t, n in enumerate(live):
        at, now = starts[:n] + t, best[:n]
        top = now.argmax(1)
        change = now[np.arange(n), top][:, None] - penalty
        came[at], source[at] = change > now, top
        best[:n] = np.maximum(now, change) + scores[flat[at]]
    state = best.argmax(1)
    for t in range(len(live) - 1, -1, -1):
        n = live[t]
        at = starts[:n] + t
        path[at] = state[:n]
        state[:n] = np.where(came[at, state[:n]], source[at], state[:n])
    return path


def label_languages(documents: DataFrame, model: LanguageModel, spans: bool = True, texts_too: bool = False) -> DataFrame:
    """Main language of every row and, with ``spans``, where each language begins.

    Returns ``doc_id``, ``lang_pred``, ``score`` (share of the text's letters in
    that language) and ``spans``: first word, last word and language of each
    passage. A word in which the language changes belongs to the passages on both
    sides. A null text or one without letters is ``und`` with score 0 and no
    spans. With ``texts_too``, column ``text`` is handed back as well.
    """
    languages = np.array([*model.languages, UNKNOWN], object)

    def label(batches):
        words, scores, letters = Vocabulary(), np.empty((0, len(model.languages)), np.float32), np.empty(0, np.int64)
        stops = np.zeros(1, np.int64)  # where the pieces of each word end, after a leading 0
        for batch, texts in text_slices(batches):
            if len(scores) > MAX_VOCABULARY:
                words, scores, letters, stops = Vocabulary(), scores[:0], letters[:0], stops[:1]
            numbers = [words.numbers(text.split()) for text in texts]
            for fresh in word_blocks(words.fresh) if words.fresh else ():
                pieces, scripts, counts = cut_words(letters_of(fresh))
                scores = np.concatenate([scores, word_scores(model, pieces, scripts)])
                letters = np.concatenate([letters, [len(p) for p in pieces]])
                stops = np.concatenate([stops, stops[-1] + np.cumsum(counts)])
            words.fresh.clear()
            flat = np.concatenate([*numbers, np.empty(0, np.int64)])
            counts = stops[flat + 1] - stops[flat]
            last = np.cumsum(counts)
            word_ends = np.cumsum([len(n) for n in numbers])
            ends = np.concatenate([[0], last])[word_ends]
            word = np.repeat(np.arange(len(flat)), counts)
            flat = np.arange(len(word)) + np.repeat(stops[flat + 1] - last, counts)
            path = best_paths(scores, flat, ends)
            owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
            share = np.bincount(owner * len(languages) + path, letters[flat], len(texts) * len(languages))
            share = share.reshape(len(texts), -1)
            total = share.sum(1)
            top = np.where(total > 0, share.argmax(1), len(languages) - 1)
            out = {"doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                   "lang_pred": pa.array(languages[top], pa.string()),
                   "score": pa.array(share.max(1) / np.maximum(total, 1), pa.float64())}
            if spans:
                word -= np.repeat(np.concatenate([[0], word_ends[:-1]]), np.diff(ends, prepend=0))
                out["spans"] = pa.array([_spans(part, own, languages) if some else [] for part, own, some in
                                         zip(np.split(path, ends[:-1]), np.split(word, ends[:-1]), total > 0)], SPANS)
            if texts_too:
                out["text"] = batch.column(batch.schema.get_field_index("text"))
            yield pa.record_batch(out)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double"
    if spans:
        schema += ", spans array<struct<first_word: int, last_word: int, lang: string>>"
    if texts_too:
        schema += ", text string"
    if not model.languages:
        empty = F.lit(None).cast("array<struct<first_word: int, last_word: int, lang: string>>")
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                                *([empty.alias("spans")] if spans else []), *(["text"] if texts_too else []))
    return map_texts(documents.select("doc_id", "text"), label, schema)


SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())]))


def _spans(path: np.ndarray, word: np.ndarray, languages: np.ndarray) -> list[dict]:
    starts = np.flatnonzero(np.diff(path, prepend=-1))
    stops = np.append(starts[1:], len(path)) - 1
    return [{"first_word": int(word[a]), "last_word": int(word[b]), "lang": languages[path[a]]} for a, b in zip(starts, stops)]
