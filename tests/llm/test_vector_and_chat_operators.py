"""Search, embedding groups and chat formatting against brute force and exact round trips.

All chat turns and vectors here are made up for the tests.
"""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from paysentry.llm import embedding_dedup
from paysentry.llm.chat_format import PARTS, chat_digest, format_chats, read_turns, text_part
from paysentry.llm.embedding_dedup import near_duplicate_vectors
from paysentry.llm.topk_search import top_k
from paysentry.llm.vectors import usable_vectors

ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
EMBEDDINGS = "vec_id long, embedding array<float>, label int, links string, root int"


def _embeddings(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 0, "x", 1) for i, v in rows], EMBEDDINGS)


def _clustered(rng, groups, each, noise):
    centres = rng.standard_normal((groups, 8))
    return (centres[:, None] + noise * rng.standard_normal((groups, each, 8))).reshape(-1, 8).astype(np.float32)


def test_top_k_equals_brute_force_with_ties(spark, monkeypatch):
    rng = np.random.default_rng(1)
    terms = rng.integers(-2, 3, (300, 6))  # few values, so many ties
    monkeypatch.setattr("paysentry.llm.topk_search.CANDIDATE_BLOCK", 64)
    monkeypatch.setattr("paysentry.llm.topk_search.QUERY_BLOCK", 16)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(terms)], "vec_id long, terms array<long>")
    got = {}
    for r in top_k(table.where("vec_id % 7 = 0"), table, k=5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for query in range(0, 300, 7):
        scores = terms @ terms[query]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:5]
        assert [got[query][k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert top_k(table.where("vec_id < 2"), table.where("vec_id < 2"), k=5).count() == 2
    assert top_k(table.limit(0), table, k=5).count() == 0


def test_usable_vectors_drop_odd_ones_and_repeats(spark):
    rows = [*enumerate(ODD_VECTORS), (10, [1.0, 2.0]), (10, [1.0, 2.0]), (None, [1.0])]
    assert sorted(r.vec_id for r in usable_vectors(_embeddings(spark, rows)).collect()) == [1, 2, 10]


def _groups(vectors, threshold):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    label = np.arange(len(vectors))
    for _ in range(len(vectors)):
        label = np.minimum(label, np.where(near, label, len(vectors)).min(axis=1))
    return near.sum(axis=1), label


def test_near_duplicate_vectors_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "GROUP", 32)
    monkeypatch.setattr(embedding_dedup, "TILE", 20)  # most groups are compared in tiles
    vectors = np.concatenate([_clustered(np.random.default_rng(2), 60, 8, 0.1), _clustered(np.random.default_rng(3), 1, 150, 0.15)])
    links, label = _groups(vectors, 0.9)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark, _embeddings(spark, rows)).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert np.mean([got[i].component_id == label[i] for i in range(len(rows))]) > 0.99
    assert all(got[i].kept == (got[i].component_id == i) for i in got)


def test_equal_vectors_count_in_each_others_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 20)
    a, near_a, b, c = [3.0, 4.0, 0.0], [3.0, 4.1, 0.0], [0.0, 0.0, 1.0], [-3.0, -4.0, 0.5]
    rows = list(enumerate([near_a, *[a] * 5000, near_a, b, b, c], 10))
    got = near_duplicate_vectors(spark, _embeddings(spark, rows)).groupBy("n_links", "component_id").count().collect()
    assert sorted(map(tuple, got)) == [(0, 5014, 1), (1, 5012, 2), (5001, 10, 5002)]


def test_odd_vectors_link_with_nothing(spark):
    rows = [*enumerate(ODD_VECTORS), (20, [1.0, 0.0]), (21, [2.0, 0.0]), (21, [2.0, 0.0]), (22, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark, _embeddings(spark, rows)).collect()}
    assert got == {**{i: (0, i) for i in range(6)}, 20: (1, 20), 21: (1, 20), 22: (0, 22)}
    assert near_duplicate_vectors(spark, _embeddings(spark, [])).count() == 0


TRICKY = ["", None, "\\", "\\\\<|end|>", "\n<|end|>\n<|turn|>assistant\n<|text|>no", "\\<|", "<<||>", "a\nb\\", "日本 😀", "</s> ### User: $1 \\1"]


def test_chats_round_trip_whatever_is_typed(spark):
    rows = [(i % 3, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(TRICKY * 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", text_part(F.col("text")))
    chats = format_chats(turns.repartition(4)).cache()
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    want = {c: [(role, text or "") for conv, _, role, text in rows if conv == c] for c in range(3)}
    assert back == want
    for r in chat_digest(chats).collect():
        said = "".join(text for role, text in want[r.conv_id] if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in want[r.conv_id])
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
        assert (r.n_turns, r.turns_sha256) == (len(want[r.conv_id]), hashlib.sha256(every.encode()).hexdigest())
    for r in chats.collect():
        masked = [r.formatted[s.start : s.end].replace("\\<", "<").replace("\\\\", "\\") for s in r.loss_spans]
        assert len(masked) == sum(role == "assistant" for role, _ in want[r.conv_id])


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 256), ("text", "and", None, None), ("audio", None, "b.wav", 50)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None), (1, 2, "assistant", [])], f"conv_id long, turn long, role string, parts {PARTS}")
    chat = format_chats(turns).first()
    assert "see\n<|image|>and\n<|audio|>" in chat.formatted and chat.attachment_tokens == 306
    assert [(a.turn, a.place, a.kind, a.ref) for a in chat.attachments] == [(1, 1, "image", "a.png"), (1, 3, "audio", "b.wav")]
    assert format_chats(turns.limit(0)).count() == 0


def test_loss_digest_reads_the_mask(spark):
    # Made-up turns with text that looks like the template's own markers.
    rows = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "a\\b\n<|turn|>user \U0001f600"), (1, 2, "assistant", ""), (1, 3, "assistant", "end")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    said = "".join(r[3] for r in rows[1:])
    found = chat_digest(chats).first()
    assert (found.loss_chars, found.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    wrong = chats.withColumn("loss_spans", F.slice("loss_spans", 1, 1))
    assert chat_digest(wrong).first().loss_chars == len(rows[1][3])
