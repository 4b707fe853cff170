"""Text operators against brute force, exact round trips and reference implementations.

All texts here are made up for the tests, among them words that stand for insults.
"""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies
from paysentry.llm import toxicity
from paysentry.llm import jaccard_join, mixing
from paysentry.llm.jaccard_join import near_duplicates
from paysentry.llm.licence_scan import NOTICES, scan_licences
from paysentry.llm.mixing import exponent, mix_sources
from paysentry.llm.piece_transducer import PieceTransducer, decoder, encode_documents
from paysentry.llm.quality import quality_model
from paysentry.llm.shingles import word_hashes
from paysentry.llm.token_counts import context_totals, token_counter
from paysentry.llm.toxicity import toxicity_model

DOCS = "doc_id long, text string, source string, doc long, component string"
ODD_TEXTS = [None, "", "   ", "\n\n", "one", "a b c d e", "A B C D E", "ünïcode ² ▁ 日本 😀 \\<|", "x" * 5000, "long " * 40_000]


def _frame(spark, texts, start=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", 1, "x") for i, t in enumerate(texts, start)], DOCS)


def _components(sets, threshold):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [root(i) for i in range(len(sets))]


def _edited(rng, n):
    """Texts of which most are edits of earlier ones, at all sizes from no word to hundreds."""
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.7:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.choice([0, 1])] = rng.choice([[], ["new"], [rng.choice("abc")]])
        else:
            words = [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.choice([0, 1, 4, 7, 9, 12, 20, 60, 300]))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("threshold", [80, 60])
def test_near_duplicates_equal_brute_force(spark, threshold):
    texts = _edited(random.Random(threshold), 400)
    shingles = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := t.split()) else set() for t in texts]
    want = _components(shingles, threshold)
    got = {r.doc_id: r for r in near_duplicates(spark, _frame(spark, texts).repartition(5), threshold).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in shingles]


@pytest.mark.parametrize(("few", "crowd"), [(8, 1024), (2, 5), (1, 1)])
def test_near_duplicates_among_shared_passages(spark, monkeypatch, few, crowd):
    monkeypatch.setattr(jaccard_join, "FEW", few)
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    rng = random.Random(few)
    passage = [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(40)}" for _ in range(rng.choice([8, 30, 60]))) for _ in range(6)]
    texts = []
    for _ in range(500):  # most of a text is a passage, with words of its own in and around it
        words = " ".join(rng.sample(passage, rng.choice([1, 1, 1, 2]))).split()
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[(at := rng.randrange(len(words))) : at + rng.choice([0, 1])] = [f"own{rng.randrange(10**6)}"]
        texts.append(" ".join(words + [f"end{rng.randrange(10**6)}" for _ in range(rng.choice([0, 0, 3, 8, 15]))]))
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for t in texts for w in [t.split()]]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark, _frame(spark, texts).repartition(2)).collect()}
    want = _components(shingles, 80)
    assert [got[i] for i in range(len(texts))] == want
    assert 50 < len(set(want)) < 450


def test_only_pairs_that_may_be_similar_leave_a_group():
    """Three made-up sets of 5,000 shingles: two share nine tenths, the third nothing.  All their
    parity sketches are full."""
    x = jaccard_join.mix(np.arange(1, 10_501, dtype=np.uint64))
    sets = [x[:5000], x[500:5500], x[5500:]]
    odd = [np.bincount((s >> np.uint64(54)).astype(int), minlength=1024).astype(np.uint8) & 1 for s in sets]
    group = {
        "doc_id": [3, 1, 2], "component": [3, 1, 2], "n": [5000] * 3,
        "sketch": [np.packbits(bits).view(np.int64) for bits in odd],
        "counts": pa.array([np.bincount((s >> np.uint64(55)).astype(int), minlength=512) for s in sets], pa.list_(pa.int8())),
    }
    assert jaccard_join._compared(80)(pa.table(group)).to_pylist() == [{"a": 1, "b": 3}]


def test_near_duplicates_of_odd_rows(spark):
    docs = _frame(spark, ODD_TEXTS)
    docs = docs.unionByName(docs).unionByName(docs.limit(5).withColumn("doc_id", F.lit(None).cast("long")))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark, docs).where("doc_id is not null").collect()}
    assert got == {i: 5 if i == 6 else i for i in range(len(ODD_TEXTS))}
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_blocks():
    words = ["w%d" % (i % 977) for i in range(400_000)]
    hashes = word_hashes(" ".join(words))
    assert len(hashes) == len(words) and np.array_equal(hashes[:977], hashes[977 : 2 * 977])


def _piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_transducer_equals_sentencepiece(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() if r.text]
    texts += [t for t in ODD_TEXTS if t and len(t) < 1000] + ["aaaaaaaaaaaa", "  two  blanks \t tab", "don't re-enter x**2 3.14", "².²"]
    model, theirs = PieceTransducer(_piece_model()), sentencepiece.SentencePieceProcessor(model_file=_piece_model())
    for text in texts:
        assert model.encode(text).tolist() == theirs.encode(text)


def test_tokens_decode_to_their_texts(spark):
    rows = encode_documents(_frame(spark, [t for t in ODD_TEXTS if not t or "▁" not in t]), _piece_model())
    back = rows.withColumn("back", decoder(_piece_model())("token_ids")).join(_frame(spark, [t for t in ODD_TEXTS if not t or "▁" not in t]), "doc_id")
    assert all(r.restored and r.back == (r.text or "") for r in back.collect())
    assert encode_documents(_frame(spark, []), _piece_model()).count() == 0


def test_context_totals_by_hand(spark):
    lengths = [0, 3, 3, 10, 2000, 2000, 5000]
    rows = context_totals(spark.createDataFrame([(x,) for x in lengths], "length long")).collect()
    assert {r.context_length for r in rows} == set(lengths)
    for r in rows:
        limit = r.context_length
        assert r.tokens_kept == sum(min(x, limit) for x in lengths) and r.tokens_total == sum(lengths)
        assert (r.docs_within, r.docs_cut, r.docs) == (sum(x <= limit for x in lengths), sum(x > limit for x in lengths), lengths.count(limit))
    assert context_totals(spark.createDataFrame([], "length long")).count() == 0


def test_context_totals_of_lengths_that_no_document_has(spark):
    lengths = spark.createDataFrame([(3,), (3,), (9000,), (None,)], "length long")
    rows = {r.context_length: (r.docs, r.docs_within, r.docs_cut, r.tokens_kept) for r in context_totals(lengths, [3, 4096, 10_000]).collect()}
    assert rows == {3: (2, 2, 1, 9), 4096: (0, 2, 1, 4102), 9000: (1, 3, 0, 9006), 10_000: (0, 3, 0, 9006)}
    assert [r.quantile for r in context_totals(lengths.limit(0), [512]).collect()] == [None]


def test_token_counts_of_odd_texts(spark):
    count = token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = _frame(spark, ODD_TEXTS[:9]).select("doc_id", count("text").alias("n")).orderBy("doc_id").collect()
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [r.n for r in got] == [len(theirs.encode(text or "", add_special_tokens=False)) for text in ODD_TEXTS[:9]]


def test_mixture_keeps_every_row_and_meets_its_weights(spark):
    sizes = {"big": 600, "mid": 200, "low": 60, None: 60}
    rows = [(i, "w " * 20, s, 1, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(spark, docs, repeats=4.0, block_tokens=4000).cache()
    assert mixed.select("doc_id").distinct().count() == len(rows) and mixed.columns[:5] == docs.columns
    times = {r.source: r["count"] / sizes[r.source] for r in mixed.groupBy("source").count().collect()}
    power = 1 - np.log(4) / np.log(10)
    for source, size in sizes.items():
        assert times[source] == pytest.approx((600 / size) ** (1 - power), rel=0.1)
    assert mix_sources(spark, docs.limit(0), repeats=2.0).count() == 0


def test_every_block_has_each_sources_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_RANGE", 100)
    rng = random.Random(9)
    longest = {"big": 900, "small": 2000, "tiny": 40}
    rows = [(i, "w " * rng.randrange(longest[s]), s, 1, "x") for i, s in enumerate(["big"] * 2500 + ["small"] * 300 + ["tiny"] * 500)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(spark, docs, repeats=3.0, block_tokens=60_000)
    held: dict[str, dict[int, int]] = {}
    for r in mixed.select("source", "mix_block", (F.length("text") / 2 + 1).cast("long").alias("n")).collect():
        held.setdefault(r.source, {}).setdefault(r.mix_block, 0)
        held[r.source][r.mix_block] += r.n
    blocks = len(held["big"])
    assert blocks > 10
    for source, of in held.items():
        budget = sum(of.values()) / blocks
        assert max(abs(of.get(k, 0) - budget) for k in range(blocks)) <= longest[source] + 1


def test_exponent_meets_a_target_entropy(spark):
    tokens = np.array([900.0, 90.0, 10.0])
    power = exponent(spark.createDataFrame([(int(t),) for t in tokens], "tokens long"), entropy=0.8)
    weights = tokens**power / (tokens**power).sum()
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.8, abs=1e-4)


def test_licence_notices_are_named_and_others_left_alone(spark, sf001):
    prose = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(150).collect()]
    plain = ["\n".join(line for line in (t or "").split("\n") if "icen" not in line and "rights" not in line) for t in prose]
    known = [(family, text) for family, texts in NOTICES.items() for text in texts]
    texts = [f"{plain[i]}\n{text.upper() if i % 2 else text}" for i, (_, text) in enumerate(known)] + plain + ODD_TEXTS
    texts.append("The committee refused to license the new rights to the station.")
    got = {r.doc_id: r.family for r in scan_licences(spark, _frame(spark, texts)).collect()}
    assert got == {i: family for i, (family, _) in enumerate(known)}
    assert scan_licences(spark, _frame(spark, [])).count() == 0


def _labelled(spark, texts, labels):
    return _frame(spark, texts), spark.createDataFrame([(i, y, y) for i, y in enumerate(labels)], "doc_id long, quality int, toxic int")


def test_toxicity_finds_stretched_and_inflected_insults(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ta", "ri", "no", "el", "su", "ka"]) for _ in range(rng.randint(1, 4)))
    texts, labels = [], []
    for i in range(600):
        words = [word() for _ in range(40)]
        if i % 4 == 0:  # made-up insults with random endings
            words[rng.randrange(40)] = rng.choice(["grobblef", "zwuxim"]) + word()
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    docs, known = _labelled(spark, texts, labels)
    score = toxicity_model(docs, known, F.lit(True))
    clean = " ".join(word() for _ in range(30))
    probes = [f"{clean} {x} {clean}" for x in ("grobblefurt", "GROBBLEF!", "gro.bb-lef", "grobxblef", "z w u x i m", clean, "tarinoel")]
    got = [r.s for r in _frame(spark, probes + ODD_TEXTS).select("doc_id", score(F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert all(s >= 0.5 for s in got[:5]) and all(s < 0.5 for s in got[5:])


@pytest.mark.parametrize(("label", "model", "folds", "fold"), [("toxic", toxicity_model, 5, 0), ("quality", quality_model, 3, 1)])
def test_held_out_accuracy(spark, label, model, folds, fold):
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    scored = docs.select("doc_id", model(docs, labels, ~held_out)(F.col("text")).alias("score")).join(labels.where(held_out), "doc_id")
    rows = [(r.score, r[label]) for r in scored.collect() if r[label] is not None]
    high, low = ([s for s, y in rows if y == value] for value in (1, 0))
    area = np.mean([(a > b) + 0.5 * (a == b) for a in high for b in low])
    assert area > 0.9 and all(0 <= s <= 1 for s, _ in rows)


@pytest.mark.parametrize("model", [toxicity_model, quality_model])
def test_models_without_examples_of_both_classes(spark, model):
    docs, labels = _labelled(spark, ["a b", None], [1, 1])
    assert [r[0] for r in docs.select(model(docs, labels, F.lit(True))(F.col("text"))).collect()] == [1.0, 1.0]
    assert [r[0] for r in docs.select(model(docs, labels, F.lit(False))(F.col("text"))).collect()] == [0.5, 0.5]


def test_landmarks_skip_what_clean_documents_share():
    texts = [{"common", "badword"} for _ in range(30)] + [{"common", "fine"} for _ in range(300)]
    assert all("comm" not in x for x in toxicity.choose_landmarks(texts, np.array([1] * 30 + [0] * 300)))


def test_only_near_copies_count_once():
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    texts = [" ".join(["longestword", *(f"v{rng.randrange(10**6)}" for _ in range(60))]) for _ in range(5)]
    texts += [" ".join(base), " ".join([*base, "more"]), " ".join([*base, "insult"]), "", ""]
    assert toxicity.without_copies(texts, np.array([1, 1, 1, 0, 0, 0, 0, 1, 0, 0])) == [0, 1, 2, 3, 4, 5, 7, 8, 9]


def test_toxic_documents_are_found_in_every_language(spark):
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    score = toxicity_model(docs, labels, ~held_out)
    toxic = docs.join(labels.where(held_out & (F.col("toxic") == 1)), "doc_id").select("lang", score(F.col("text")).alias("score"))
    found = {r.lang: r.found for r in toxic.groupBy("lang").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("found")).collect()}
    assert set(found) == {"de", "en", "es", "fr"} and min(found.values()) > 0.6


def test_near_copies_are_dropped_by_row(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(3))
    rows = [(None, a), (None, b), (None, b), (1, a), (1, a), (2, b), (2, c), (3, a + " more"), (4, None), (4, None), (5, "")]
    kept = lambda rows: sorted(map(tuple, drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()), key=str)
    assert kept(rows) == sorted([(None, a), (None, b), (None, b), (1, a), (2, b), (2, c), (4, None), (5, "")], key=str)
    assert kept([(3, a), (4, a + " more"), (5, b), (None, b)]) == sorted([(3, a), (5, b), (None, b)], key=str)
    assert kept([(3, a), (3, a)]) == [(3, a)]


def test_wrapped_licence_notices_are_found(spark, sf001):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    prose = "The river was high in spring.\nNobody crossed it before May."
    texts = [gpl, mpl, f"{prose}\n\n{gpl}\n\n{mpl}", f"{prose}\n{mpl}\n{prose}", f"{prose}\nReleased under the MIT License.\n{prose}", prose]
    corpus = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    rows = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = scan_licences(spark, corpus.unionByName(rows)).where("doc_id < 0").collect()
    assert sorted((-1 - r.doc_id, r.paragraph, r.family) for r in found) == [
        (0, 0, "gpl"), (1, 0, "mpl"), (2, 3, "gpl"), (2, 8, "mpl"), (3, 2, "mpl"), (4, 2, "mit")
    ]


def test_related_and_denied_licences_get_no_wrong_name(spark, sf001):
    lines = {
        "Licensed under the GNU Lesser General Public License, version 2.1.": "lgpl",
        "This work is licensed under the GNU Affero General Public License, version 3 or later.": "agpl",
        "Licensed under CC BY-ND 3.0.": "cc-by-nd",
        "This text is licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "Licensed under the Eclipse Public License, version 1.0.": "epl",
        "Released under GPLv3.": "gpl",
        "Alle Rechte vorbehalten.": "proprietary",
        "Licensed under the Zorblax License, Version 2.0.": None,  # made up for this test
        "This work is not licensed under the Apache License, Version 2.0.": None,
    }
    corpus = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    rows = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(lines)], "doc_id long, text string")
    found = {-1 - r.doc_id: r.family for r in scan_licences(spark, corpus.unionByName(rows)).where("doc_id < 0").collect()}
    assert found == {i: family for i, family in enumerate(lines.values()) if family}


def test_narrow_and_neighbouring_licence_notices_are_all_found(spark, sf001):
    narrow = "\n".join("This work is licensed under the GNU Lesser General Public License, version 3.".split())
    prose = "The river was high in spring.\nNobody crossed it before May."
    texts = [f"{prose}\n{narrow}\n{prose}", "Code: Released under the MIT License. Texts: Licensed under the Apache License, Version 2.0.", prose]
    corpus = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    rows = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = scan_licences(spark, corpus.unionByName(rows)).where("doc_id < 0").collect()
    assert sorted((-1 - r.doc_id, r.paragraph, r.family) for r in found) == [(0, 2, "lgpl"), (1, 0, "apache"), (1, 0, "mit")]
