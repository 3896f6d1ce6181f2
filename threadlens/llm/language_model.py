"""Log-probabilities of texts under a backing-off word model learnt from the corpus itself.

The model is an automaton. Its states are the words just read; an arc leads on
for every word that followed one in training, weighted by how often it did. A
state's failure arc leads to the shared state of single words, whose failure arc
stands for any word that the training texts don't hold. An arc's weight is
mixed with what the failure arc leads to, so every text has a probability. A text is read once from left to right, for all texts of a
chunk together: the state before a word is the word to its left.

Neither the words nor the pairs of a large corpus fit into a task. So texts are
held in chunks, each with a table of its own words, and a chunk asks for the
counts of just the words and pairs it holds. The questions go to buckets by
hash, packed into one row per chunk and bucket. A bucket adds up what all
chunks report, and answers each chunk in the order of its questions. A word as
frequent as ``the`` is one question a chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import written

#: Bytes of text per chunk and tokens per bucket, about.
CHUNK_BYTES, BUCKET_TOKENS = 8_000_000, 3_000_000
#: Ends a text and stands before the next one; no word is a space.
END = b" "
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: States are weighted alike when the counts of their words lie between the same two of these.
CLASSES = np.array([1, 2, 4, 16, 256, 4096])
#: Weights tried for the arcs of a class, against its failure arcs.
WEIGHTS = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9])
#: Bytes of a pair's hash that tell it from the others of its bucket.
PAIR_BYTES = 6


def pack(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


class Chunk:
    """The tokens of some texts as numbers of the chunk's own words."""

    def __init__(self, ids: np.ndarray, words: list[bytes], sizes: np.ndarray, train: np.ndarray):
        self.ids, self.words, self.sizes = ids, words, sizes
        self.train = np.repeat(train, sizes)
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8").reshape(-1, 2)
        self.hashes = hashes
        # Token pairs: a text's first word follows the end of the text before.
        before = np.concatenate([[words.index(END)], ids[:-1]]).astype(np.int64)
        pairs, self.pair = np.unique(before * len(words) + ids, return_inverse=True)
        self.left, self.right = pairs // len(words), pairs % len(words)
        mixed = (hashes[self.left, 0] ^ (hashes[self.left, 0] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[self.right, 0]
        self.pair_hashes = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)

    def buckets(self, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The words and pairs that each bucket answers for."""
        parts = []
        for hashes in (self.hashes[:, 1], self.pair_hashes >> np.uint64(8)):
            bucket = (hashes % np.uint64(n)).astype(np.int64)
            parts.append(np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=n))[:-1]))
        for b, (words, pairs) in enumerate(zip(*parts)):
            if len(words) or len(pairs):
                yield b, words, pairs


def read_chunk(row: dict) -> Chunk:
    planes = np.frombuffer(unpack(row["ids"]), np.uint8).reshape(4, -1)
    ids = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
    return Chunk(ids, unpack(row["words"]).split(b"\n"), np.asarray(row["sizes"]), np.frombuffer(row["train"], bool))


def chunks_of(docs: DataFrame, train: Column, id_col: str, text_col: str) -> DataFrame:
    """Texts as rows of some million bytes: ids, sizes in tokens, packed tokens and words."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33
        keys: list = []
        trained: list[bool] = []
        sizes: list[int] = []
        tokens: list[bytes] = []
        size = 0

        def row() -> pa.RecordBatch:
            counts = dict.fromkeys(tokens)
            words = list(counts)
            for i, word in enumerate(words):
                counts[word] = i
            ids = np.fromiter(map(counts.__getitem__, tokens), "<u4", len(tokens))
            planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T)
            # Words hold no white space, so line breaks can part them.
            values = [place, keys, sizes, np.array(trained).tobytes(), pack(planes.tobytes()), pack(b"\n".join(words)), len(tokens)]
            types = [pa.int64(), pa.list_(key_type), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=CHUNK)

        for batch in batches:
            key_type = batch.column(0).type
            for key, is_train, text in zip(*[c.to_pylist() for c in batch.columns[:2]], batch.column(2).cast(pa.binary()).to_pylist()):
                if keys and size + len(text) > CHUNK_BYTES:
                    yield row()
                    place, size = place + 1, 0
                    for held in (keys, trained, sizes, tokens):
                        held.clear()
                found = text.translate(LOWER).split()
                tokens += found
                tokens.append(END)
                keys.append(key)
                trained.append(is_train)
                sizes.append(len(found) + 1)
                size += len(text)
        if keys:
            yield row()

    columns = f"chunk long, keys array<{kind}>, sizes array<int>, train binary, ids binary, words binary, tokens long"
    return docs.select(id_col, train, F.coalesce(text_col, F.lit(""))).mapInArrow(run, columns)


CHUNK = ["chunk", "keys", "sizes", "train", "ids", "words", "tokens"]


def ask(chunks: DataFrame, buckets: int) -> DataFrame:
    """What each chunk holds of each bucket's words and pairs, with their counts in its training texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            chunk = read_chunk(row)
            counts = np.bincount(chunk.ids[chunk.train], minlength=len(chunk.words)).astype("<u4")
            pairs = np.bincount(chunk.pair[chunk.train], minlength=len(chunk.left)).astype("<u4")
            short = chunk.pair_hashes.view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES]
            rows = [
                (b, row["chunk"], chunk.hashes[w].tobytes(), counts[w].tobytes(), short[p].tobytes(), pairs[p].tobytes()) for b, w, p in chunk.buckets(buckets)
            ]
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["bucket", "chunk", "words", "word_counts", "pairs", "pair_counts"])

    asked = chunks.select("chunk", "sizes", "train", "ids", "words")
    return asked.mapInArrow(run, "bucket int, chunk long, words binary, word_counts binary, pairs binary, pair_counts binary")


def answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts that all chunks report to a bucket and give each chunk the sums in its own order."""

    def summed(keys: np.ndarray, column: str) -> tuple[np.ndarray, list[bytes]]:
        counts = np.frombuffer(b"".join(rows[column]), "<u4")
        order = np.lexsort(keys.T)
        new = np.ones(len(order), bool)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
        group = np.cumsum(new) - 1
        totals = np.bincount(group, counts[order]).astype("<i8")
        each = np.empty(len(order), "<i8")
        each[order] = totals[group]
        return totals, [pack(x.tobytes()) for x in np.split(each, np.cumsum([len(c) // 4 for c in rows[column]])[:-1])]

    totals, words = summed(np.frombuffer(b"".join(rows["words"]), "<u8").reshape(-1, 2), "word_counts")
    short = np.frombuffer(b"".join(rows["pairs"]), np.uint8).reshape(-1, PAIR_BYTES)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :PAIR_BYTES] = short
    pairs = summed(wide.view("<u8"), "pair_counts")[1]
    out = pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "words": words, "pairs": pairs})
    stats = {"tokens": totals.sum(), "types": np.count_nonzero(totals), "once": np.count_nonzero(totals == 1)}
    for name, value in stats.items():
        out[name] = 0
        out.loc[out.index[0], name] = int(value)
    return out


def score_chunk(chunk: Chunk, words: np.ndarray, pairs: np.ndarray, stats: dict) -> dict[str, np.ndarray]:
    """Counts, base score and, per class of states and weight of arcs, the score of each text.

    ``words`` and ``pairs`` are the training counts of the chunk's words and
    pairs. ``left_out`` holds the scores of the training tokens when each is
    taken out of the counts: the best weights are those that foresee it.
    """
    total, types = stats["tokens"], stats["types"]
    # Every known word gives a part of a count to new words. Together that is how many words training holds only once.
    discount = min(0.95, max(0.05, stats["once"] / max(1, types)))
    new = discount * types / total if total else 1.0

    def single(counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, (counts - discount) / max(1, total), new)

    text = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
    n = len(chunk.sizes)
    kind = np.searchsorted(CLASSES, words[chunk.left], side="right")
    cell = text * (len(CLASSES) + 1) + kind[chunk.pair]
    follows = pairs / np.maximum(words[chunk.left], 1)
    alone = single(words)[chunk.right]
    # A training token taken out leaves one pair and one word less.
    follows_less = np.maximum(pairs - 1, 0) / np.maximum(words[chunk.left] - 1, 1)
    alone_less = single(words - 1)[chunk.right]
    trained = np.bincount(chunk.pair[chunk.train], minlength=len(pairs))
    scores, left_out = np.empty((n, len(CLASSES) + 1, len(WEIGHTS))), np.empty((len(CLASSES) + 1, len(WEIGHTS)))
    for i, weight in enumerate(WEIGHTS):
        # States without a count have no arcs.
        own = np.where(kind > 0, weight, 0.0)
        logs = np.log10(own * follows + (1 - own) * alone)
        scores[:, :, i] = np.bincount(cell, logs[chunk.pair], n * (len(CLASSES) + 1)).reshape(n, -1)
        left_out[:, i] = np.bincount(kind, trained * np.log10(own * follows_less + (1 - own) * alone_less), len(CLASSES) + 1)
    base = np.log10((words + 1) / (total + types + 1))[chunk.ids]
    return {
        "n_tokens": chunk.sizes, "n_known": np.bincount(text, words[chunk.ids] > 0, n).astype(np.int64),
        "base_score": np.bincount(text, base, n), "scores": scores.reshape(n, -1), "left_out": left_out.ravel(),
    }


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text under a model learnt from the texts that ``train`` marks.

    Tokens are the words between ASCII white space, A-Z in lower case, and an
    end. Returns the id column, ``n_tokens``, ``n_known`` (tokens that occur in
    the training texts), ``train_tokens``, ``base_score`` (by add-one counts of
    single words) and ``score``, both as log10 of the text's probability, where
    all words that training doesn't hold count as one. Null
    and empty texts hold their end only; repeated rows are scored each, and
    count each in training. An empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    chunks = written(chunks_of(docs, train, id_col, text_col), "texts")
    tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    buckets = 1 + tokens // BUCKET_TOKENS
    answers = ask(chunks, buckets).groupBy("bucket")
    numbers = ["tokens", "types", "once"]
    answers = written(answers.applyInPandas(answer, "chunk long, bucket int, words binary, pairs binary, " + ", ".join(f"{n} long" for n in numbers)), "counts")
    stats = {k: v or 0 for k, v in answers.agg(*[F.sum(n).alias(n) for n in numbers]).first().asDict().items()}

    def score(texts: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        row = texts.iloc[0]
        chunk = read_chunk(row)
        words, pairs = np.zeros(len(chunk.words), np.int64), np.zeros(len(chunk.left), np.int64)
        found = counted.set_index("bucket")
        for b, w, p in chunk.buckets(buckets):
            words[w] = np.frombuffer(unpack(found.at[b, "words"]), "<i8")
            pairs[p] = np.frombuffer(unpack(found.at[b, "pairs"]), "<i8")
        result = score_chunk(chunk, words, pairs, stats)
        out = pd.DataFrame({"id": row["keys"], **{c: result[c] for c in ("n_tokens", "n_known", "base_score")}, "scores": list(result["scores"])})
        out["left_out"] = [result["left_out"], *[None] * (len(out) - 1)]
        return out

    columns = f"id {kind}, n_tokens long, n_known long, base_score double, scores array<double>, left_out array<double>"
    asked = chunks.select("chunk", "keys", "sizes", "train", "ids", "words")
    scored = written(asked.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "words", "pairs").groupBy("chunk")).applyInPandas(score, columns), "scores")

    foreseen = scored.filter("left_out IS NOT NULL").select(F.posexplode("left_out").alias("i", "s")).groupBy("i").agg(F.sum("s").alias("s"))
    sums = np.zeros((len(CLASSES) + 1) * len(WEIGHTS))
    for r in foreseen.collect():
        sums[r["i"]] = r["s"]
    best = sums.reshape(-1, len(WEIGHTS)).argmax(axis=1) + np.arange(len(CLASSES) + 1) * len(WEIGHTS)
    score_sum = sum((F.col("scores")[int(i)] for i in best), F.lit(0.0))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(stats["tokens"]).cast("long").alias("train_tokens"), "base_score", score_sum.alias("score"))
