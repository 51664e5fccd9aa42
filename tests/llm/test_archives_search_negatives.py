"""Web archives, lexical search and hard negatives, against brute-force versions on small made-up rows."""

import base64
import gzip
import hashlib
import io
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gavel.llm import lexical, negatives, warc
from gavel.session import new_work_folder

SYLLABLES = ["ba", "ko", "ri", "mu", "ten", "sol", "vi", "dra", "pel", "on"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


# --- web archives -------------------------------------------------------------------------------------------------

def pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, record_type string")


def archived(spark, rows, **options):
    archives = warc.write_archives(pages(spark, rows), new_work_folder(spark, "test-warc"), **options)
    return archives, warc.read_archives(archives).collect()


def test_archives_return_every_page(spark):
    rng = random.Random(1)
    shared = ["<p>shared</p>", "", "é漢🙂", "x" * 300_000]
    rows = [(i, f"http://example.org/{i} a\r\nb", rng.choice(shared) if i % 3 else prose(rng, 50)) for i in range(200)]
    rows += [(200, None, None), (201, "http://example.org/é", "\r\n\r\nWARC/1.1\r\n\r\n")]
    _, found = archived(spark, rows)
    by_payload = {}
    for page, _, html in rows:
        by_payload[html or ""] = max(page, by_payload.get(html or "", page))
    assert len(found) == len(rows)
    got = {row["page_id"]: row for row in found}
    for page, _, html in rows:
        data, first, row = (html or "").encode(), by_payload[html or ""], got[str(page)]
        assert row["payload_bytes"] == len(data) and row["intact"]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["record_type"] == ("response" if page == first else "revisit")
        assert row["refers_to"] == (None if page == first else str(first))
        assert row["payload"] == (data if page == first else None)
    assert got["0"]["url"] == "http://example.org/0%20a%0D%0Ab"


def test_small_payloads_are_not_matched(spark):
    _, found = archived(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], least=3)
    assert {r["page_id"]: r["refers_to"] for r in found} == {"1": None, "2": None, "3": "4", "4": None}


def test_pages_without_id_and_repeated_pages(spark):
    _, found = archived(spark, [(None, "u", "a"), (5, "u", "a"), (5, "u", "a"), (None, None, "b"), (None, None, "b")])
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in found) == {
        (None, "revisit", "5"): 1, ("5", "response", None): 2, (None, "response", None): 2}


def test_no_pages(spark):
    assert archived(spark, [])[1] == []


def test_records_are_gzip_members_and_damage_is_noticed():
    def packed(payload, digest):
        return warc.record("7", "http://example.org", payload, len(payload), digest, None, "2024-01-01T00:00:00Z")

    good = packed(b"payload", hashlib.sha1(b"payload").digest())
    assert gzip.decompress(good + good).count(b"WARC/1.1\r\n") == 2
    records = list(warc.read_records(io.BytesIO(good + packed(b"payload", hashlib.sha1(b"other").digest()))))
    assert [r["intact"] for r in records] == [True, False]
    for cut in (20, len(good) // 2, len(good) - 3):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(good[:cut])))
    longer = gzip.compress(gzip.decompress(good).replace(b"payload\r\n\r\n", b"payload and more\r\n\r\n"))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(longer)))


# --- lexical search -----------------------------------------------------------------------------------------------

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(documents, items, k):
    """Every document scored for every item."""
    words = [(doc, terms_of(text)) for doc, text in documents]
    words = [(doc, own) for doc, own in words if own]
    total, length = len(words), sum(len(own) for _, own in words)
    frequency = Counter(w for _, own in words for w in set(own))
    out = {}
    for item, text in items:
        scores = []
        for doc, own in words:
            counts, m = Counter(own), 25 + 75 * len(own) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[w] + 1)))
                        * (10**9 * counts[w] // (1000 * counts[w] + 8 * m)) for w in terms_of(text))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(2)
    documents = [(i, prose(rng, rng.randint(1, 60))) for i in range(600)]
    documents += [(600 + i, t) for i, t in enumerate([None, "", "...", "É-漢字 BA ba", "ba " * 5000, "ri mu", "ri mu", "RI;mu"])]
    items = [(i, prose(rng, rng.randint(1, 25))) for i in range(30)] + [(30, "漢字 É"), (31, None), (32, "nowhere"), (33, "ri mu")]
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, rank string, n int").repartition(5)
    asked = spark.createDataFrame([(*i, "y") for i in items + items[:2]], "item_id long, text string, score string")
    expected = ranked(documents, items, 10)
    for block in (lexical.ITEM_TERMS, 40):  # one block of items, then several
        monkeypatch.setattr(lexical, "ITEM_TERMS", block)
        found = lexical.rank_documents(docs, asked, 10).collect()
        assert len(found) == len(expected)
        assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == expected


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, None), (2, "ba")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "ba")], "item_id string, text string")
    assert lexical.rank_documents(docs.where("doc_id = 1"), items).count() == 0
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0


# --- hard negatives -----------------------------------------------------------------------------------------------

def mined(rows, every, positives, count, low):
    """Every row scored against every anchor."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, kind, vector in {u[0]: u for u in usable if u[0] % every == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in usable if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == kind][:positives]:
            near = [(-m, i) for m, i, label in scored if label != kind and -m <= -minus and 100 * -m >= low * -minus]
            out |= {(anchor, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(near[:count], 1)}
    return out


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")


@pytest.mark.parametrize("block", [negatives.BLOCK, 7])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    rng = np.random.default_rng(3)
    places = np.round(rng.normal(size=(300, 4)), 1).astype(np.float32)  # coarse, so that scores tie
    rows = [(i, [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(places)]
    rows[10] = (10, None, 1)
    rows[20] = (20, [0.0] * 4, 1)
    rows[30] = (30, [1.0, None, 1.0, 1.0], 1)
    rows[40] = (40, [1.0, float("nan"), 1.0, 1.0], 1)
    rows[50] = (50, [1.0, float("inf"), 1.0, 1.0], 1)
    rows[60] = (60, [1.0] * 4, None)
    rows[70] = (None, [1.0] * 4, 1)
    rows[80] = (80, [1.0, 0.5], 1)
    found = negatives.mine_hard_negatives(vectors(spark, rows).repartition(3), every=10, positives=5, negatives=5, low=80)
    found = [tuple(r) for r in found.collect()]
    assert len(found) > 100 and len(found) == len(set(found))
    assert set(found) == mined(rows, 10, 5, 5, 80)


def test_negatives_of_large_components(spark):
    rows = [(0, [3e6, 1.0], 0), (1, [3e6, 2.0], 0), (2, [3e6, 1.5], 1), (3, [3e6, 1.25], 1)]
    found = {tuple(r) for r in negatives.mine_hard_negatives(vectors(spark, rows)).collect()}
    assert found == mined(rows, 100, 5, 5, 80) and len(found) == 2


def test_no_anchor(spark):
    assert negatives.mine_hard_negatives(vectors(spark, [(1, [1.0], 0)])).count() == 0
    assert negatives.mine_hard_negatives(vectors(spark, [])).count() == 0
