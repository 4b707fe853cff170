"""Matches of test items against a plain search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

from paysentry.llm import decontamination
from paysentry.llm.decontamination import contamination, match_finder, without_benchmarks


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            test = plain_words(item)
            span = min(window, len(test))
            grams = {tuple(test[i : i + span]) for i in range(len(test) - span + 1)} if test else set()
            for i in range(len(words) - span + 1):
                if tuple(words[i : i + span]) in grams:
                    hit.update(range(i, i + span))
                    found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def test_every_window_is_found(spark, monkeypatch):
    draw = random.Random(4)
    vocabulary = ["a", "B", "c1", "ñu", "été", "Δ", "zz", "0"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", "\n", "-", ", ", "\x1c", "_"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 3, 4, 5, 6, 9, 30]))) for i in range(25)]
    items += [(100, items[0][1]), (3, items[3][1]), (101, None), (102, " .,"), (103, "")]
    docs = [(i, text(draw.choice([0, 2, 5, 40, 300]))) for i in range(60)]
    docs += [(i + 100, text(5) + items[i][1] + text(5)) for i in range(25)] + [(7, None), (7, None), (None, items[9][1])]
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, n_words string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    usual = by_hand(docs, items, 5)
    assert sum(row[-1] for row in usual) > 10
    assert sorted(map(tuple, contamination(frame, tests, 5).collect()), key=str) == usual
    assert without_benchmarks(frame, tests, 5).count() == sum(not row[-1] for row in usual)
    # Small shards, and items in several blocks, give the same.
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 50)
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 100)
    assert sorted(map(tuple, contamination(frame, tests, 5).collect()), key=str) == usual


def test_longest_match_and_its_place(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([("zero two three four five. One TWO three; four five six eight",)], "text string")
    tests = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = docs.select(match_finder(tests, 4)("text").alias("f")).first()["f"]
    assert [tuple(m) for m in found["items"]] == [("q", 5, 6)]
    assert [tuple(s) for s in found["spans"]] == [(1, 11)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in contamination(docs, none).collect()] == [(1, 2, 0, 0)]
    assert contamination(docs.limit(0), none).count() == 0
