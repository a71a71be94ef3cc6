"""Corpus operators against brute-force versions, round trips and held-out accuracy on rows made up here."""

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from procura.llm import byte_bpe, embedding_dedup, language_id, line_dedup, lm_scoring, ngram_join, packing, quality_classifier, quality_rules, token_counts
from procura.llm.packing import default_tokenizer
from procura.llm.word_ids import WordEncoder

ODD = [None, "", "   ", "\n \n", "one", "a b c d e", "Größe №5 ΟΔΟΣ 中文 🙂 it's", "word " * 30_000, "x" * 5_000]
SCHEMA = "doc_id long, text string"


def odd_documents(spark):
    """Odd texts, twice the same row, a null id and columns that operators use inside."""
    rows = [(i, t) for i, t in enumerate(ODD)] + [(4, "one"), (None, "no id")]
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own")).withColumn("a", F.lit(1)).withColumn("set_id", F.lit(2))


def grouped(links, ids):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_quality_rules_count_and_judge(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, prose), (2, prose + "\nAll rights reserved."), (3, "home | news | shop | help | about | jobs | legal | more"), (4, "ab cd ef gh ij " * 6)], SCHEMA)
    rows = {r["doc_id"]: r for r in quality_rules.assess_documents(docs).collect()}
    assert [rows[i]["kept"] for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert rows[4]["n_repeat_words"] == 30 and rows[4]["base_failed"] and not rows[3]["base_failed"]
    assert {r["doc_id"]: r["text"] for r in quality_rules.clean_documents(docs).collect()} == {1: prose, 2: prose}


def test_repeated_window_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 25))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality_rules.repeated_window_words(words) == len(covered)


def test_classifier_learns_and_ranks_held_out(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["tree", "house", "river", "stone"]) for _ in range(rng.randint(20, 400))) + "." for _ in range(80)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    docs = spark.createDataFrame(list(enumerate(good + bad)), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 4], "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    rows = quality_classifier.score_documents(docs.where("doc_id % 4 = 0"), model).collect()
    assert all(r["predicted"] == int(r["doc_id"] < 80) for r in rows)
    assert quality_classifier.score_documents(odd_documents(spark), model).where("score BETWEEN 0 AND 1").count() == len(ODD) + 2


def test_language_of_held_out_texts(spark):
    words = {"aa": ["thing", "where", "other", "which"], "bb": ["nicht", "schon", "immer", "unter"]}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(60)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    found = language_id.predict_languages(docs.where("doc_id >= 40"), language_id.learn_languages(docs.where("doc_id < 40"))).collect()
    assert all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] for r in found)
    odd = language_id.predict_languages(odd_documents(spark), {}).collect()
    assert {r["lang_pred"] for r in odd} == {"und"} and len(odd) == len(ODD) + 2


def test_language_samples_count_copies_once(spark):
    texts = [f"text number {i} of this language" for i in range(4)]
    copies = spark.range(2_000).select(F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 4 + 1).cast("int")).alias("text"), F.lit("aa").alias("lang"))
    near = spark.range(2_000).select(F.concat(F.lit("same opening " * 40), F.col("id").cast("string")).alias("text"), F.lit("aa").alias("lang"))
    learned = language_id.learn_languages(copies.union(near), language_id.LanguageSamples(texts=5))
    found = learned["aa"].decode().split("\n")
    (other,) = set(found).difference(texts)
    assert len(found) == 5 and len(other) == 500 and other in "same opening " * 40


def test_language_samples_reach_beyond_openings(spark):
    rng = random.Random(7)
    rows = [(i, f"licence {i} of this page " * 25 + " ".join(rng.choice(["nicht", "schon", "immer", "unter"]) for _ in range(2_000)), "bb") for i in range(40)]
    learned = language_id.learn_languages(spark.createDataFrame(rows, SCHEMA + ", lang string"))["bb"].decode().split()
    assert sum(word in ("nicht", "schon", "immer", "unter") for word in learned) > 0.7 * len(learned)


def test_language_model_prefers_target_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["sun", "sea", "sky"] if i % 2 else ["tax", "law", "fee"]) for _ in range(50))) for i in range(60)]
    docs = spark.createDataFrame(rows + [(100, None), (101, "")], SCHEMA)
    scores = {r["doc_id"]: r for r in lm_scoring.score_documents(docs, lm_scoring.learn_models(docs, docs.where("doc_id % 2 = 1 AND doc_id < 40"))).collect()}
    assert all(scores[i]["score"] < 0 < scores[i - 1]["score"] for i in range(41, 60, 2))
    assert scores[100]["n_tokens"] == 0 and scores[101]["n_tokens"] == 0


def test_language_models_keep_words_and_bigrams_of_any_share(spark):
    """Scores equal a plain version of the models, whether tasks hold the terms or join them."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 60))) for _ in range(80)] + ["rare words here a b"] * 4 + ["once b a", "a b " * 300_000]
    docs, target = spark.createDataFrame(list(enumerate(texts)), SCHEMA), {i for i in range(len(texts)) if i % 3 == 0}
    split = [t.split() for t in texts]
    chosen = [[split[i] for i in sorted(target)], split]
    words, pairs = [Counter(w for t in m for w in t) for m in chosen], [Counter(p for t in m for p in pairwise(t)) for m in chosen]
    kept, linked = {w for w, n in words[1].items() if n >= 3}, {p for p, n in pairs[1].items() if n >= 3}

    def loss(m, text):
        def word_p(w):
            count = words[m][w] if w in kept else sum(n for v, n in words[m].items() if v not in kept)
            return (count + 0.5) / (words[m].total() + 0.5 * (len(kept) + 1))

        def pair_p(a, b):
            return max(0, pairs[m][a, b] - 0.5) / max(1, words[m][a]) if (a, b) in linked else 0

        left = {a: max(1e-6, 1 - sum(pair_p(a, b) for b in kept)) for a in set(text)}
        return -sum(np.log([word_p(text[0])] + [left[a] * word_p(b) + pair_p(a, b) for a, b in pairwise(text)])) / len(text)

    for common in (1, 20, 2**20):
        models = lm_scoring.learn_models(docs, docs.where("doc_id % 3 = 0"), common)
        found = {r["doc_id"]: (r["target_loss"], r["background_loss"]) for r in lm_scoring.score_documents(docs, models).collect()}
        assert all(found[i] == pytest.approx((loss(0, t), loss(1, t))) for i, t in enumerate(split))


def test_trie_counts_equal_separate_words():
    pieces = {"▁": -3.0, "▁a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -5.5, "c": -4.0, "bc": -4.5, "abc": -6.0}
    words = ["ab", "abc", "abcab", "a", "ba", "x", "xéy", "abx", "cab"]

    def best(text):
        table = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(table[end - 1][0] - 20.0 * size, table[end - 1][1] + size)]
            options += [(table[s][0] + pieces[text[s:end]], table[s][1] + 1) for s in range(end) if text[s:end] in pieces]
            table.append(max(options, key=lambda o: o[0]))
        return table[-1][1]

    counter = token_counts.TrieCounter(pieces, unknown=-20.0)
    assert counter.count_texts(words) == [best("▁" + w) for w in words]


def test_byte_bpe_chunks_and_round_trip(spark):
    encoder = byte_bpe.ByteEncoder.of(default_tokenizer("byte_bpe_50k.tiktoken"))
    rng = random.Random(5)
    for text in ["".join(rng.choice("ab'  \n\t.1s’é中") for _ in range(2000)) for _ in range(30)] + [" " * 900, "a" * 900]:
        pieces = encoder.pieces(text, 100, 16)
        assert [i for p in pieces for i in encoder.encoding.encode_ordinary(p)] == encoder.encoding.encode_ordinary(text)
    rows = byte_bpe.round_trip_digests(odd_documents(spark), default_tokenizer("byte_bpe_50k.tiktoken")).collect()
    want = {hashlib.sha256((t or "").encode()).hexdigest() for t in [*ODD, "no id"]}
    assert {r["decoded_sha256"] for r in rows} == want


def test_packing_is_gapless_and_tight(spark):
    path = default_tokenizer("word_bpe_49k.json")
    docs = odd_documents(spark).unionByName(spark.range(100, 400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("tree "), F.col("id").cast("int")).alias("text")), allowMissingColumns=True).repartition(20)
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r["length"] for r in rows)
    assert total == sum(len(WordEncoder.of(path).encode(t["text"] or "")) // 4 + 1 for t in docs.collect())
    assert len(by_sequence) <= 1.15 * total / 512 + 1


def test_jaccard_groups_equal_brute_force(spark):
    rng, docs = random.Random(6), []
    for n in (3, 7, 8, 9, 12, 30, 130, 140, 180) * 3:
        base = [f"w{rng.randint(0, 999)}" for _ in range(n)]
        for _ in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.randint(0, 1 + n // 25)):
                text[rng.randrange(n)] = f"x{rng.randint(0, 999)}"
            docs.append((len(docs), " ".join(text)))
    docs += [(900, None), (901, ""), (902, " ")]
    sets = {}
    for i, text in docs:
        w = (text or "").split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = grouped(links, sets)
    rows = ngram_join.jaccard_components(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), want[i]) for i in sets}


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(scale=0.12, size=16)).tolist(), int(i % 40) % 3) for i in range(400)]
    rows += [(500 + i, rows[0][1], 0) for i in range(30)] + [(600, [0.0] * 16, 1), (601, None, 1), (602, [None] * 16, 1), (603, [float("nan")] * 16, 1), (604, rows[0][1], None)]
    unit = {}
    for i, v, label in rows:
        x = np.array([np.nan if c is None else c for c in v or []], float)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            unit[i] = (x / np.linalg.norm(x), label)
    links = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98]
    want, count = grouped(links, [r[0] for r in rows]), dict.fromkeys([r[0] for r in rows], 0)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (count[i], want[i]) for i in want}


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(12)]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 25)))) for i in range(50)] + [(60, None), (61, "")]
    first, want = {}, {}
    runs = [(d, i, e, tuple(t.split("\n")[i : e + 1])) for d, t in docs if t for i in range(t.count("\n") + 1) for e in range(i, t.count("\n") + 1)]
    runs = [r for r in runs if sum(len(line.split()) for line in r[3]) >= 8]
    for d, i, _, run in runs:
        first.setdefault(run, (d, i))
    gone = {(d, k) for d, i, e, run in runs if first[run] != (d, i) for k in range(i, e + 1)}
    want = {d: t and "\n".join(line for k, line in enumerate(t.split("\n")) if (d, k) not in gone) for d, t in docs}
    found = line_dedup.remove_repeated_runs(spark.createDataFrame(docs, SCHEMA), min_words=8).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want


@pytest.mark.parametrize("empty", [True, False])
def test_scores_and_token_counts_take_odd_and_empty_tables(spark, empty):
    docs = odd_documents(spark).where(F.lit(not empty))
    found = [
        lm_scoring.score_documents(docs, lm_scoring.learn_models(docs, docs.where("doc_id = 5"))),
        token_counts.count_tokens(docs, default_tokenizer("piece_bpe_32k.model")),
        byte_bpe.round_trip_digests(docs, default_tokenizer("byte_bpe_50k.tiktoken")),
    ]
    assert [len(f.collect()) for f in found] == [0 if empty else len(ODD) + 2] * 3
