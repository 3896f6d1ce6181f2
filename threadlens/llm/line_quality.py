"""Quality rules for documents: counts, repetition, and a line labeller that tells content from boilerplate.

Every line of a document is labelled as content or boilerplate by a
linear-chain conditional random field: the labels that fit the lines' features
and each other best are found by Viterbi decoding. A document is kept when
enough of its words stand in content lines.

The field is trained from document labels. Lines of good documents count as
content and lines of bad ones as boilerplate at first; then the bad documents'
lines are labelled anew by the field itself, so the sound lines among them
stop counting against their kind.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.texts import map_texts

#: Labelled documents the field is fitted on at most, and the lines of the sequences that long ones are cut into.
TRAINING_DOCS, SEQUENCE_LINES = 1_600, 60
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Share of a document's words that must stand in content lines.
CONTENT_SHARE = 0.5
WINDOW = 8
CONTENT, BOILERPLATE = 0, 1

DIGITS, CAPITALS, SMALL = re.compile(r"\d"), re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"[a-zß-öø-ÿ]")
SHOUTED = re.compile(r"!!|\?\?|\.\.\.\.")
LIST_MARK = re.compile(r"(?:^|\s)[|•·»>*-](?=\s|$)")
ATTACHED = re.compile(r"[#*$%&|<>]{2,}")
FEATURES = 13


def line_features(line: str, words: list[bytes], repeated: bool) -> list[float]:
    """What a line looks like, each as 0 or 1; the first is always 1."""
    n, size = len(words), max(1, len(line))
    symbols = len(ATTACHED.findall(line))
    capitals, small = len(CAPITALS.findall(line)), len(SMALL.findall(line))
    return [
        1.0, n < 3, n < 8, 3 * sum(map(bytes.__eq__, words, words[1:])) > n, repeated, 10 * symbols > n, 2 * symbols > n,
        2 * capitals > small + capitals, 10 * len(SHOUTED.findall(line)) > n, 10 * len(LIST_MARK.findall(line)) > n,
        10 * len(DIGITS.findall(line)) > 3 * size, size > 12 * n, 2 * size < 7 * n,
    ]


@dataclass
class Field:
    """Weights of line features per label (features x 2), and of neighbouring labels (2 x 2)."""

    lines: np.ndarray
    steps: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a document's lines (Viterbi)."""
        scores = (features @ self.lines).tolist()
        (cc, cb), (bc, bb) = self.steps.tolist()
        content, boiler = scores[0]
        back = []
        for c, b in scores[1:]:
            from_c, from_b = content + cc >= boiler + bc, content + cb >= boiler + bb
            back.append((CONTENT if from_c else BOILERPLATE, CONTENT if from_b else BOILERPLATE))
            content, boiler = c + (content + cc if from_c else boiler + bc), b + (content + cb if from_b else boiler + bb)
        label = CONTENT if content >= boiler else BOILERPLATE
        labels = [label]
        for before in reversed(back):
            label = before[label]
            labels.append(label)
        return np.array(labels[::-1])


def fit(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, field: Field, weights: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> Field:
    """Raise the likelihood of the labels by gradient steps over forward-backward marginals.

    ``features`` is documents x lines x features, padded after each document's
    ``lengths`` lines; ``weights`` says how much each document counts.
    """
    n, most, _ = features.shape
    real = np.arange(most)[None, :] < lengths[:, None]
    share = weights / weights.sum()
    flat = features.reshape(n * most, -1)
    hot = np.eye(2)[labels] * real[..., None]
    pairs = np.einsum("nti,ntj->nij", hot[:, :-1], hot[:, 1:])
    seen_lines, seen_steps = flat.T @ (hot * share[:, None, None]).reshape(-1, 2), np.tensordot(share, pairs, 1)
    theta = [field.lines.copy(), field.steps.copy()]
    momentum = [np.zeros_like(t) for t in theta]
    squares = [np.zeros_like(t) for t in theta]
    for step in range(1, steps + 1):
        score = features @ theta[0]
        ahead, behind = np.empty((n, most, 2)), np.zeros((n, most, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, most):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, 0, None] + theta[1][0], ahead[:, t - 1, 1, None] + theta[1][1]) + score[:, t]
        for t in range(most - 2, -1, -1):
            after = score[:, t + 1] + behind[:, t + 1]
            onward = np.logaddexp(theta[1][:, 0] + after[:, 0, None], theta[1][:, 1] + after[:, 1, None])
            behind[:, t] = np.where((t + 1 < lengths)[:, None], onward, 0.0)
        whole = np.logaddexp(*ahead[np.arange(n), lengths - 1].T)
        # Log probabilities; those of padding may exceed 0 and are masked.
        marginal = np.exp(np.minimum(ahead + behind - whole[:, None, None], 0)) * real[..., None]
        joint = np.exp(np.minimum(ahead[:, :-1, :, None] + theta[1] + (score + behind)[:, 1:, None, :] - whole[:, None, None, None], 0)) * real[:, 1:, None, None]
        slopes = [
            flat.T @ (marginal * share[:, None, None]).reshape(-1, 2) - seen_lines + penalty * theta[0],
            np.tensordot(share, joint.sum(axis=1), 1) - seen_steps + penalty * theta[1],
        ]
        for k, slope in enumerate(slopes):
            momentum[k] = 0.9 * momentum[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope**2
            theta[k] = theta[k] - 0.1 * (momentum[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return Field(*theta)


def lines_of(text: str) -> tuple[list[int], list[list[float]], int]:
    """Word counts and features of the lines that have words, and how many of them repeat an earlier one."""
    sizes, rows, seen = [], [], set()
    repeats = 0
    for line in text.split("\n"):
        words = line.encode().split()
        if words:
            again = line in seen
            repeats += again
            seen.add(line)
            sizes.append(len(words))
            rows.append(line_features(line, words, again))
    return sizes, rows, repeats


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Field:
    """Fit the field on at most ``TRAINING_DOCS`` labelled documents, chosen by a hash of their id.

    All their lines teach the field; long documents are cut into sequences of
    ``SEQUENCE_LINES`` lines. Every document weighs the same. Without labelled
    documents of both kinds every line is content.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).cast("int").alias("label"))
    # As many bad documents as good ones, so far as there are any.
    order = chosen.orderBy(F.xxhash64(id_col), id_col)
    sample = order.where("label = 0").limit(TRAINING_DOCS // 2).unionByName(order.where("label <> 0").limit(TRAINING_DOCS // 2))
    texts = docs.join(F.broadcast(sample), id_col).select("label", text_col)

    def make():
        return lambda found: [[r for _, r, _ in map(lines_of, found)]]

    rows = [r for r in map_texts(texts, make, "rows array<array<double>>", ("label",), text_col).collect() if r.rows]
    good_docs = sum(r.label != 0 for r in rows)
    parts = [(r.label != 0, len(r.rows), r.rows[at : at + SEQUENCE_LINES]) for r in rows for at in range(0, len(r.rows), SEQUENCE_LINES)]
    good = np.array([p[0] for p in parts], bool)
    empty = Field(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    if good.all() or not good.any():
        return empty
    lengths = np.array([len(lines) for _, _, lines in parts])
    features = np.zeros((len(parts), lengths.max(), FEATURES))
    for i, (_, _, lines) in enumerate(parts):
        features[i, : lengths[i]] = lines
    weights = np.where(good, 0.5 / good_docs, 0.5 / (len(rows) - good_docs)) / np.array([n for _, n, _ in parts])
    found = np.where(good[:, None], CONTENT, BOILERPLATE) * np.ones((1, lengths.max()), np.int64)
    field = fit(features, lengths, found, empty, weights)
    for _ in range(2):
        for i in np.nonzero(~good)[0]:
            found[i, : lengths[i]] = field.decode(features[i, : lengths[i]])
        field = fit(features, lengths, found, field, weights, steps=60)
    return field


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words covered by windows of ``width`` words that occur at least twice in the text.

    Windows are compared by a 64-bit hash first; those that seem to repeat are
    compared word by word.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = (total ^ ids[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    ranked = np.sort(total)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    at = np.nonzero(np.isin(total, twice))[0].tolist()
    count: dict[tuple, int] = {}
    for i in at:
        key = tuple(words[i : i + width])
        count[key] = count.get(key, 0) + 1
    edges = np.zeros(len(words) + 1, np.int64)
    for i in at:
        if count[tuple(words[i : i + width])] > 1:
            edges[i] += 1
            edges[i + width] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def judge(docs: DataFrame, field: Field, content_share: float = CONTENT_SHARE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every whole text and whether its document is kept.

    Words are separated by ASCII white space. Returns the id column,
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in windows of eight that repeat), ``base_failed``
    (under 20 words, or over 30 % of them repeated), ``content_share`` (of the
    words, in lines labelled content) and ``kept``. Null and empty texts have
    no words and are not kept. Repeated rows stay.
    """

    def one(text: str) -> tuple:
        words = text.encode().split()
        n = len(words)
        chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        repeat = repeated_words(words)
        sizes, rows, repeats = lines_of(text)
        failed = n < 20 or 100 * repeat > 30 * n
        share = float(np.array(sizes)[field.decode(np.array(rows, float)) == CONTENT].sum() / n) if n else 0.0
        return n, chars, sum(map(text.count, SYMBOLS)), repeats, repeat, failed, share, not failed and share >= content_share

    def make():
        return lambda texts: [list(c) for c in zip(*map(one, texts))]

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"
    return map_texts(docs, make, fields, (id_col,), text_col)
