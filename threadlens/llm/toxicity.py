"""Toxic documents and their offending sentences, learnt from document labels alone.

A document is a bag of sentences. Each sentence has a probability of being
toxic, a logistic function of its words, and a document is toxic if any of its
sentences is (noisy-or): ``P = 1 - prod(1 - p_sentence)``. Fitting that to
document labels teaches the sentence scores, which then point out the
sentences that offend.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import written
from threadlens.llm.texts import WordTable, map_texts

#: Labelled documents the model is fitted on at most, and the features it may weigh.
TRAINING_DOCS, FEATURES = 20_000, 4_000
#: A feature must occur in this many toxic documents of the sample.
FEWEST_DOCS = 4
#: Word beginnings that count as features beside the whole word.
STEM_LETTERS = range(4, 9)
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*\n*|[.!?\n]+")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[str]:
    """A word in lower case without the marks around it, and its beginnings, each alone and with the number of letters left.

    Beginnings let an inflected form count that the labelled documents lack.
    """
    word = EDGES.sub("", word).lower()
    stems = [word[:n] for n in STEM_LETTERS if n < len(word)]
    return [word + "$", *stems, *(f"{s}+{len(word) - len(s)}" for s in stems)] if word else []


@dataclass
class Model:
    """Weights of word features and the score of a sentence without any."""

    bias: float
    weights: dict[str, float]

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def fit(labels: np.ndarray, sentences: np.ndarray, bags: list[tuple[int, list[int]]], names: list[str], steps: int = 600, penalty: float = 2e-4) -> Model:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    ``sentences`` counts each document's sentences; ``bags`` lists, for those
    with features, the document and the features. Weights are never negative
    and shrink towards zero, so a word counts only if it tells toxic documents
    from others.
    """
    doc = np.array([d for d, _ in bags], np.int64)
    row = np.repeat(np.arange(len(bags)), [len(f) for _, f in bags])
    column = np.array([i for _, f in bags for i in f], np.int64)
    plain = sentences - np.bincount(doc, minlength=len(labels))
    bias, weights = -6.0, np.full(len(names), 0.5)
    toxic = labels > 0
    # Both classes weigh the same.
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    m, v = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, weights[column], minlength=len(bags))
        total = plain * softplus(np.array(bias)) + np.bincount(doc, softplus(z), minlength=len(labels))
        # d(-log P)/d(total): 1 for clean documents, -exp(-t) / (1 - exp(-t)) for toxic ones.
        pull = share * np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-9), 1.0)
        by_sentence = pull[doc] / (1 + np.exp(-z))
        slope = np.append(np.bincount(column, by_sentence[row], minlength=len(names)) + penalty, by_sentence.sum() + (pull * plain).sum() / (1 + math.exp(-bias)))
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    return Model(float(bias), {n: float(w) for n, w in zip(names, weights) if w > 1e-3})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit the model on at most ``TRAINING_DOCS`` labelled documents, chosen by a hash of their id.

    Word features are counted on the workers; the driver receives the sampled
    documents' chosen features only. Without toxic documents every score is
    near zero.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    chosen = chosen.groupBy(id_col).agg(F.max("label").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_DOCS)
    texts = docs.join(F.broadcast(chosen), id_col).select("label", F.coalesce(text_col, F.lit("")).alias("text"))

    texts = written(texts.repartition(8, F.xxhash64("text")), "training-texts")

    def count_docs(label: int, among: frozenset[str] | None = None) -> DataFrame:
        """In how many documents with a label each feature occurs; the empty name counts the documents."""

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    held = {f for w in set(text.split()) for f in features(w)}
                    found.update(held if among is None else held & among)
                    found[""] += 1
            yield pa.RecordBatch.from_pydict({"feature": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

        return texts.where(F.col("label") == label).select("text").mapInArrow(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))

    # Features are chosen by the toxic documents first, then counted in every clean one.
    toxic = {r.feature: r.n for r in count_docs(1).where((F.col("n") >= FEWEST_DOCS) | (F.col("feature") == "")).collect()}
    n_toxic = toxic.pop("", 0)
    if not n_toxic:
        return Model(-20.0, {})
    clean = {r.feature: r.n for r in count_docs(0, frozenset(toxic)).collect()}
    n_clean = clean.pop("", 0)
    shares = {f: ((n + 0.5) / (n_toxic + 1), (clean.get(f, 0) + 0.5) / (n_clean + 1)) for f, n in toxic.items()}
    told = {f: a * math.log(a / b) for f, (a, b) in shares.items() if a > 3 * b}
    names = sorted(told, key=lambda f: (-told[f], f))[:FEATURES]
    number = {f: i for i, f in enumerate(names)}

    def bag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, bags = [], []
            for text in batch.column(1).to_pylist():
                sentences = SENTENCE.findall(text)
                held = [[number[f] for w in s.split() for f in features(w) if f in number] for s in sentences]
                counts.append(len(sentences))
                bags.append([h for h in held if h])
            yield pa.RecordBatch.from_pydict({"label": batch.column(0), "sentences": pa.array(counts, pa.int64()), "bags": pa.array(bags, pa.list_(pa.list_(pa.int32())))})

    rows = texts.mapInArrow(bag, "label int, sentences long, bags array<array<int>>").collect()
    return fit(np.array([r.label for r in rows]), np.array([r.sentences for r in rows]), [(i, b) for i, r in enumerate(rows) for b in r.bags], names)


def score(docs: DataFrame, model: Model, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text and the sentences that cause it.

    Returns the id column, ``score`` (0 to 1), ``predicted`` (1 from
    ``threshold`` on) and ``offending``: start, stop (in characters) and score
    of each sentence that is more likely toxic than not. Null and empty texts
    have no sentences and score 0. Repeated rows stay.
    """

    def make():
        table = WordTable(lambda words: map(model.word_weight, words))
        plain = float(softplus(np.array(model.bias)))

        def one(text: str) -> tuple[float, list[dict]]:
            sentences = SENTENCE.findall(text)
            total, at, offending = 0.0, 0, []
            for sentence, weights in zip(sentences, table.look_up([s.split() for s in sentences]), strict=True):
                weight = sum(weights)
                if weight:
                    z = model.bias + weight
                    total += max(z, 0) + math.log1p(math.exp(-abs(z)))
                    if z > 0:
                        offending.append({"start": at, "stop": at + len(sentence), "score": 1 / (1 + math.exp(-z))})
                else:
                    total += plain
                at += len(sentence)
            return -math.expm1(-total), offending

        def compute(texts: list[str]) -> list[list]:
            found = [one(t) for t in texts]
            return [[s for s, _ in found], [int(s >= threshold) for s, _ in found], [o for _, o in found]]

        return compute

    return map_texts(docs, make, "score double, predicted int, offending array<struct<start: long, stop: long, score: double>>", (id_col,), text_col)


def held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document's labels are kept from training: the CRC-32 of its id as text decides."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))
