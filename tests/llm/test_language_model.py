"""Text scores against plain counting, and whether the model foresees texts it hasn't seen."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.llm import jobs, language_model


def lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def words(text):
    return lower(text).translate({i: " " for i in range(9, 14)}).split(" ")


def texts(n=300):
    rng = random.Random(4)
    known = ["The", "the", "cat", "naïve", "É", "\xa0x", "a\x1cb", "日本", *[f"w{i}" for i in range(60)]]
    made = [rng.choice(" \n\t").join(rng.choices(known, k=rng.randrange(25))) for _ in range(n)]
    return [*made, None, "", " \n", "once only here", made[0], made[0], "long text " * 100_000]


def test_counts_and_base_score_match_plain_counting(spark, monkeypatch):
    rows = [(i, t, i % 5 != 0, "x") for i, t in enumerate(texts())] + [(0, "repeated id", False, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, words string").repartition(3)
    tokens = {i: [*(w for w in words(t) if w), None] for i, t, *_ in rows[:-1]}
    counts = Counter(w for i, t, learn, _ in rows[:-1] if learn for w in tokens[i])
    total, types = sum(counts.values()), len(counts)
    first = language_model.score_texts(docs, F.col("learn")).collect()
    got = {r["doc_id"]: r for r in first if not (r["doc_id"] == 0 and r["n_tokens"] == 3)}
    assert len(first) == len(rows) and set(got) == set(tokens)
    for i, found in tokens.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(w in counts for w in found), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in found), rel=1e-9)
        assert -math.inf < r["score"] < 0
    # Neither the size of chunks nor that of buckets matters.
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 500)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 30_000)
    again = {(r["doc_id"], r["n_tokens"]): r["score"] for r in language_model.score_texts(docs, F.col("learn")).collect()}
    assert again == {(r["doc_id"], r["n_tokens"]): pytest.approx(r["score"], rel=1e-6) for r in first}


def test_next_tokens_have_a_probability_of_one():
    """After a known word, all known words, the end and a new word add up to one, whatever the weight of the arcs."""
    words = [language_model.END, b"a", b"b", b"c", b"new"]
    counts, after_a = np.array([3, 6, 5, 1, 0]), {0: 1, 1: 2, 2: 3, 3: 0, 4: 0}
    # One-word texts: "a" and then each word in turn.
    ids = np.array([i for w in range(5) for i in (1, w)])
    chunk = language_model.Chunk(ids, words, np.ones(10, int), np.zeros(10, bool))
    pairs = np.array([after_a[r] if left == 1 else 0 for left, r in zip(chunk.left, chunk.right)])
    stats = {"tokens": 15, "types": 4, "once": 1}
    logs = language_model.score_chunk(chunk, counts, pairs, stats)["scores"].reshape(10, -1, len(language_model.WEIGHTS))
    assert (10 ** logs[1::2].sum(axis=1)).sum(axis=0) == pytest.approx(np.ones(len(language_model.WEIGHTS)))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(docs, F.lit(True)).count() == 0


def test_foresees_held_out_documents_better_than_single_words(spark, sf001):
    got = jobs.document_log_probabilities(spark, sf001).filter("held_out AND n_tokens > 20").collect()
    better = sum(r["score"] > r["base_score"] for r in got)
    assert better > 0.95 * len(got)
    assert sum(r["score"] for r in got) > 0.95 * sum(r["base_score"] for r in got)
