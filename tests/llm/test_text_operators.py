"""Text operators on small made-up rows: brute-force versions, exact round trips, odd input."""

import hashlib
import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gavel.llm import (bpe, decontamination, language, neighbours, quality, sharding, similarity,
                       token_counts, toxicity)
from gavel.llm.components import components
from gavel.llm.hilbert import hilbert_keys
from gavel.llm.vocabulary import read_tokenizer

# Invented words, so that no test text can be taken for real writing.
SYLLABLES = ["ba", "ko", "ri", "mu", "ten", "sol", "vi", "dra", "pel", "on"]
ODD_TEXTS = [None, "", " \t\n", "a", "...", "word " * 3000, "x" * 5000, "É ñ 　 漢字 한국 🙂", "same text", "same text"]


def prose(rng, n, syllables=SYLLABLES):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def documents(spark, texts, **columns):
    """Rows with ids from 0 and extra columns whose names clash with those of results."""
    names = ["doc_id", "text", "score", "n_tokens", "label", *columns]
    rows = [(i, t, "x", "y", "z", *[c[i] for c in columns.values()]) for i, t in enumerate(texts)]
    types = "doc_id long, text string, score string, n_tokens string, label string"
    return spark.createDataFrame(rows, types + "".join(f", {c} {'string' if c == 'lang' else 'int'}" for c in names[5:]))


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(1)
    good = [i % 2 for i in range(400)]
    texts = [prose(rng, 60) if g else " ".join([prose(rng, 1).upper() + "!!"] * 40) for g in good]
    docs = documents(spark, texts)
    model = quality.fit_quality(docs, labels(spark, [(i, g, None) for i, g in enumerate(good)] + [(None, 1, 1), (3, None, 7)]))
    scores = by_id(quality.score_quality(docs, model))
    assert all((scores[i]["score"] >= 0.3) == bool(g) for i, g in enumerate(good))


def test_toxicity_finds_disguised_insults(spark):
    # "grobnik" is an invented insult.
    rng = random.Random(2)
    toxic = [int(i % 3 == 0) for i in range(300)]
    texts = [prose(rng, 20) + (" grobnik " if t else " ") + prose(rng, 20) for t in toxic]
    model = toxicity.fit_toxicity(documents(spark, texts), labels(spark, [(i, None, t) for i, t in enumerate(toxic)]))
    tried = [prose(rng, 30) + " " + w for w in ("grobnik", "GROBNIK!", "groxbnik", "g r o b n i k", "gro-bnik", "solvi")]
    scores = by_id(toxicity.score_toxicity(documents(spark, tried), model))
    assert [scores[i]["score"] >= 0.7 for i in range(6)] == [True] * 5 + [False]
    assert scores[0]["word"] == "grobnik"


def test_language_spans_of_mixed_text(spark):
    rng = random.Random(3)
    kinds = {"aa": SYLLABLES, "bb": ["esh", "qua", "yil", "zor", "wek", "fip"]}
    langs = [("aa", "bb")[i % 2] for i in range(100)]
    model = language.fit_languages(documents(spark, [prose(rng, 40, kinds[g]) for g in langs], lang=langs))
    mixed = prose(rng, 30, kinds["aa"]) + " " + prose(rng, 12, kinds["bb"])
    found = by_id(language.label_languages(documents(spark, [mixed, None, "12 !!"]), model))
    assert [(s["first_word"], s["last_word"], s["lang"]) for s in found[0]["spans"]] == [(0, 29, "aa"), (30, 41, "bb")]
    assert found[0]["lang_pred"] == "aa"
    assert [(found[i]["lang_pred"], found[i]["score"], found[i]["spans"]) for i in (1, 2)] == [("und", 0.0, [])] * 2


def test_languages_without_spaces(spark):
    # Random letters of each script stand for languages; "cc" and "dd" share one.
    rng = random.Random(14)
    kinds = {"aa": SYLLABLES, "cc": [chr(0x4E00 + i) for i in range(40)], "dd": [chr(0x5E00 + i) for i in range(40)]}

    def unspaced(lang, n):
        return "".join(rng.choices(kinds[lang], k=n))

    langs = [("aa", "cc", "dd")[i % 3] for i in range(120)]
    texts = [prose(rng, 40) if g == "aa" else unspaced(g, 200) for g in langs]
    model = language.fit_languages(documents(spark, texts, lang=langs))
    tried = ["ba " + unspaced("cc", 96) + unspaced("dd", 320), "bakori" + unspaced("cc", 300)]
    found = by_id(language.label_languages(documents(spark, tried), model))
    assert [found[i]["lang_pred"] for i in (0, 1)] == ["dd", "cc"]
    assert [(s["first_word"], s["last_word"], s["lang"]) for s in found[0]["spans"]][-2:] == [(1, 1, "cc"), (1, 1, "dd")]
    assert math.isclose(found[0]["score"], 320 / 418)


def test_words_are_cut_at_scripts_and_length():
    pieces, scripts, counts = language.cut_words(["việt", "", "ab漢字々かな", "x" * 64, "ấn"])
    assert pieces == ["việt", "", "ab", "漢字々", "かな", "x" * 32, "x" * 32, "ấn"]
    assert counts.tolist() == [1, 1, 3, 2, 1]
    names = [*language.SCRIPTS, None]
    assert [names[i] for i in scripts] == ["Latin", None, "Latin", "Han", "Kana", "Latin", "Latin", "Latin"]


def test_viterbi_matches_trying_every_path():
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 5, (6, 3)).astype(np.float32)
    texts = [rng.integers(0, 6, n) for n in (5, 0, 1, 6)]
    path = language.best_paths(scores, np.concatenate(texts), np.cumsum([len(t) for t in texts]), penalty=3.0)

    def value(text, states):
        return sum(scores[w, s] for w, s in zip(text, states)) - 3.0 * sum(a != b for a, b in zip(states, states[1:]))

    at = 0
    for text in texts:
        own = path[at:at + len(text)].tolist()
        best = max(value(text, [k // 3 ** j % 3 for j in range(len(text))]) for k in range(3 ** len(text)))
        assert math.isclose(value(text, own), best, abs_tol=1e-4)
        at += len(text)


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(6)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = prose(rng, rng.choice([3, 20, 60])).split()
        for _ in range(rng.randint(1, 8)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = by_id(similarity.jaccard_components(documents(spark, texts)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_family_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Copies of one made-up text with one to three changed words, and others with six, which are similar to none.
    rng = random.Random(31)
    words = prose(rng, 150).split()
    texts = []
    for i in range(300):
        copy = list(words)
        for place in rng.sample(range(5, 145, 10), 6 if i % 3 == 0 else rng.randint(1, 3)):
            copy[place] = f"changed{i}at{place}"
        texts.append(" ".join(copy))
    compared = []
    verified = similarity._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(similarity, "_verified", counted)
    got = by_id(similarity.jaccard_components(documents(spark, texts)))
    assert [got[i]["component_id"] for i in range(300)] == [i if i % 3 == 0 else 1 for i in range(300)]
    assert sum(compared) < 12 * len(texts)


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(5, 5), (29, 3)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, *range(7, 30)]}


def test_bpe_round_trip_equals_the_library(spark):
    raw = read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(raw.decode())
    texts = [*ODD_TEXTS, "a<|endoftext|>b", "don't  stop\r\n\n 12½", "é ǅ \x1c\x85\x00"]
    got = by_id(bpe.decode_ids(bpe.encode_texts(documents(spark, texts), raw), raw))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["text"] == (text or "")


def test_token_counts_of_every_prefix_equal_the_library(spark):
    raw = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(raw.decode())
    texts = [*ODD_TEXTS, "Unbelievable, isn't it?", "x<|endoftext|>y", "ΑΣ é İ ﬁ", "They'll re-encode 1234 words"]
    got = by_id(token_counts.count_tokens(documents(spark, texts), raw, budget=4))

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    for i, text in enumerate(texts):
        text = text or ""
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len(text.encode()), count(text))
        if len(text) < 100:
            fitting = max(k for k in range(len(text) + 1) if count(text[:k]) <= 4)
            cut = text.encode()[:got[i]["fitting_bytes"]].decode()
            assert cut.rstrip() == text[:fitting].rstrip()


def test_one_pass_over_a_word_counts_all_its_prefixes():
    raw = read_tokenizer("word_bpe_49k.json")
    library, own = Tokenizer.from_str(raw.decode()), token_counts.PrefixCounter(raw)
    rng = random.Random(5)
    # Signs that change with their neighbours: contractions, accents, joined syllables, special strings.
    signs = ["a", "re", "'", "'re", "'ll", "'s", "Σ", "İ", "é", "e\u0301", "か\u3099", "漢", "한", "\u1112\u1161\u11ab", "🙂", "1", "!",
             "<|endoftext|>", "<|", "|>", "\u3000", "ﬁ", "\u0338", "the"]
    for _ in range(300):
        word = "".join(rng.choices(signs, k=rng.randint(1, 9)))
        cuts, counts = own.prefix_counts(word)
        assert cuts[0] == 0 and cuts[-1] == len(word) and cuts == sorted(cuts)
        assert counts == [len(library.encode(word[:cut], add_special_tokens=False).ids) for cut in cuts]
    assert own.prefix_counts("e\u0301x")[0] == [0, 2, 3]


def test_budget_cut_of_long_unspaced_text_takes_one_pass(monkeypatch):
    own = token_counts.PrefixCounter(read_tokenizer("word_bpe_49k.json"))
    steps, step = [], own._step
    monkeypatch.setattr(own, "_step", lambda *args: steps.append(1) or step(*args))
    text = "".join(chr(0x4e00 + i * 7 % 5000) for i in range(3000)).encode()
    assert 0 < own.prefix_of(text, 1000) < len(text)
    assert len(steps) < 2 * len(text)


def test_hilbert_curve_visits_each_cell_once_and_moves_by_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.argsort(hilbert_keys(cells, 3))
    assert len(set(hilbert_keys(cells, 3))) == 512
    assert np.abs(np.diff(cells[order], axis=0)).sum(1).max() == 1


def test_nearest_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 12)).astype(np.float32).astype(float)
    x[300:340] = x[0]  # many equal vectors, one of them a query
    odd = [(1000, None), (1100, [0.0] * 12), (1200, [float("nan")] * 12), (1300, [None] * 12), (1400, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=50)
    hits = 0
    for query in range(0, 600, 50):
        own = sorted((r for r in found.collect() if r["query_id"] == query), key=lambda r: r["rank"])
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(600), distance))[:10].tolist()))
        assert all(math.isclose(r["score"], distance[r["vec_id"]], abs_tol=1e-12) for r in own) and len(own) == 10
    assert hits >= 0.9 * 120
    assert {r["query_id"] for r in found.collect()} == set(range(0, 600, 50))


def test_nearest_neighbours_in_one_tight_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 50)
    rng = np.random.default_rng(15)
    x = rng.normal(size=(900, 12))
    x[rng.permutation(900)[:300]] *= 1e-6  # a third of the vectors, none equal to another
    x[::30] = 0.3 * rng.normal(size=(30, 12))  # queries beside the cluster, which holds their nearest vectors
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, every=30, curves=4).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(own["vec_id"]) & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 300


def test_leaks_whole_and_reworded(spark):
    rng = random.Random(9)
    items = [prose(rng, 25) for _ in range(30)]
    reworded = items[3].split()
    for at in (4, 11, 18):
        reworded[at] = prose(rng, 1)
    texts = [prose(rng, 200) for _ in range(100)]
    texts[5] += " " + items[2].upper() + " " + prose(rng, 50)
    texts[6] = prose(rng, 70) + " " + " ".join(reworded) + " " + texts[6]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, " ")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts + ODD_TEXTS), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(5, 2), (6, 3)}


def test_leaks_in_a_third_of_the_documents(spark):
    rng = random.Random(13)
    items = [prose(rng, 25), " ".join(rng.choices(SYLLABLES, k=30)), *(prose(rng, 25) for _ in range(10))]
    texts = [prose(rng, 100) for _ in range(300)]
    for i in range(100):
        texts[i] += " " + items[0] + " " + prose(rng, 10)
    texts[200] += " " + items[1]  # every word of this item is frequent in all documents
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), bench).where("overlap = 1").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 0) for i in range(100)} | {(200, 1)}


def test_copies_of_any_length_are_found(spark):
    rng = random.Random(14)
    lengths = [n for n in (1, 2, 3, 4, 6, 8, 11, 12, 15, 16, 25, 60, 400) for _ in range(25)]
    items = ["".join(rng.choices("abcdefghijk", k=7)) + " " * (n > 1) + prose(rng, n - 1) for n in lengths]
    texts = [f"{prose(rng, rng.randint(0, 90))} {item} {prose(rng, rng.randint(0, 90))}" for item in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), bench).where("overlap = 1").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(len(items))}


def test_longest_common_subsequence():
    rng = random.Random(10)
    for _ in range(50):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_subsequence(a, b) == table[-1][-1]


def test_shards_are_even_whole_and_gapless(spark):
    rng = random.Random(11)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(1500)] + ODD_TEXTS * 3
    rows = sharding.shard_documents(documents(spark, texts), shards=7).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() < 1.5 * sizes.min() + 2 * rows["size"].max()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()


@pytest.mark.parametrize("lang", ["aa", None])
def test_pipeline_keeps_clean_documents(spark, tmp_path, lang):
    import corpus_pipeline

    # "grobnik" is an invented insult.
    rng = random.Random(12)
    texts = [prose(rng, 60) for _ in range(200)]
    toxic = [int(i % 5 == 0) for i in range(200)]
    texts = [t + " grobnik" * bad for t, bad in zip(texts, toxic)]
    item = prose(rng, 30)
    texts += [texts[1], texts[1] + " ba", texts[2] + " " + item, None, "123"]
    docs = documents(spark, texts, lang=[lang] * len(texts))  # with columns named like those of results
    docs.selectExpr("*", "1 AS others", "2 AS _row", "3 AS spans").write.parquet(str(tmp_path / "documents.parquet"))
    labels(spark, [(i, 1, t) for i, t in enumerate(toxic)]).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    clean = {i for i in range(200) if not toxic[i]}
    assert len(kept) == len(clean)
    assert clean - set(kept) <= {1} and len(set(kept) & {1, 200, 201}) == 1


def test_pipeline_without_documents(spark, tmp_path):
    import corpus_pipeline

    documents(spark, [], lang=[]).write.parquet(str(tmp_path / "documents.parquet"))
    labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["quality_scores", "document_languages", "toxicity_scores", "encoded_documents"])
def test_queries_on_stored_tables(spark, name):
    from gavel.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = getattr(queries, name)(spark, folder).toPandas()
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).toPandas().set_index("doc_id")
    assert sorted(rows["doc_id"]) == sorted(documents.index)
    if name == "encoded_documents":
        for row in rows.itertuples():
            assert row.decoded_sha256 == hashlib.sha256(documents.loc[row.doc_id, "text"].encode()).hexdigest()
