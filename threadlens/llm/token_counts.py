"""Token counts of whole texts without shuffling their words.

Two tiers answer a word's token count: a table of the corpus's most frequent
words, sent to every worker, and what the worker has learnt about other words
from the tokenizer. Words are counted where the texts lie; only short lists of
each task's most frequent words leave it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.texts import WordTable, map_texts, slices, spaced_words

#: Entries of the table of frequent words; about 1 MB when sent.
FREQUENT_WORDS = 65_536


class PieceLengths:
    """Token counts of words under a SentencePiece model whose pieces never span a word start."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def of(self, words: list[str]) -> list[int]:
        """Tokens of each word with the space before it, or with the line break it starts with.

        An empty word still stands for its space. A line break is a token of
        its own with no space before it.
        """
        ids = self.pieces.encode(words, num_threads=1)
        return [len(i) - (w[0] == "\n") if w else 1 for i, w in zip(ids, words, strict=True)]


def prefixed_words(text: str) -> list[str]:
    """Words of a text that is encoded with a space put before it.

    The first word of each later line starts with the line break. The model
    writes a space as the mark U+2581, so the mark itself counts as one.
    """
    if not text:
        return []
    first, *later = text.replace("\u2581", " ").split("\n")
    words = spaced_words(" " + first)[1:]
    for line in later:
        head, *rest = spaced_words(line)
        words.append("\n" + head)
        words += rest
    return words


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words of the corpus, at most ``most``.

    Each task counts its words and hands over its ``most`` most frequent ones;
    their sums decide. The list only speeds counting up and never changes it.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part in slices([t or "" for t in batch.column(0).to_pylist()]):
                for text in part:
                    counts.update(prefixed_words(text))
                if len(counts) > 8 * most:
                    counts = Counter(dict(counts.most_common(4 * most)))
        top = [(w, n) for w, n in counts.most_common(most) if n > 1]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    found = docs.select(text_col).mapInArrow(count, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [r.word for r in top.select("word").collect()]


@lru_cache(maxsize=1)
def worker_table(model: bytes, frequent: tuple[tuple[str, int], ...]) -> WordTable:
    """Both tiers as a worker keeps them from task to task."""
    return WordTable(PieceLengths(model).of, dict(frequent))


def count_tokens(docs: DataFrame, model: bytes, max_tokens: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text under a SentencePiece model.

    Returns the id column, ``n_bytes``, ``n_tokens`` (no begin or end tokens)
    and ``over_limit`` (more than ``max_tokens`` tokens). A null or empty text
    has no bytes and no tokens. Repeated rows stay; an empty table gives none.
    """
    words = frequent_words(docs, text_col)
    frequent = tuple(zip(words, PieceLengths(model).of(words), strict=True))

    def make():
        table = worker_table(model, frequent)

        def compute(texts: list[str]) -> list[list]:
            counts = [sum(values) for values in table.look_up([prefixed_words(t) for t in texts])]
            return [[len(t.encode()) for t in texts], counts, [n > max_tokens for n in counts]]

        return compute

    return map_texts(docs, make, "n_bytes long, n_tokens long, over_limit boolean", (id_col,), text_col)
