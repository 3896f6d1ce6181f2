"""Running a function over whole texts in Arrow batches, cutting texts into pieces, and per-worker word tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string
from tokenizers import Tokenizer

#: Characters of text handled at once inside a batch; longer texts go alone.
SLICE_CHARS = 1_000_000
#: Words a worker remembers before it forgets the learnt ones.
LEARNT_WORDS = 900_000

#: The kind of each UTF-8 byte; bytes of other characters than ASCII have none.
SPACE, LINE_BREAK, LETTER, MARK = 1, 2, 3, 4
_KINDS = np.array([0 if b > 126 or b < 32 and b != 10 else LINE_BREAK if b == 10 else SPACE if b == 32 else LETTER if chr(b).isalnum() else MARK for b in range(256)], np.uint8)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The library's encoder for whole texts. It runs on one thread, as Spark gives a task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], list[list]]],
    fields: str,
    id_cols: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """One result row per input row: the id columns and the named result fields.

    ``make`` runs once per task and returns a function from a list of texts to
    one list of values per field. A null text is passed as the empty text.
    Only the id and text columns are read, so further columns of ``docs``,
    whatever their names, don't matter.
    """
    out = StructType([StructField(c, docs.schema[c].dataType) for c in id_cols] + _parse_datatype_string(fields).fields)
    n_ids = len(id_cols)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(out)
        compute = make()
        for batch in batches:
            columns: list[list] = [[] for _ in range(len(schema) - n_ids)]
            for part in slices([t or "" for t in batch.column(n_ids).to_pylist()]):
                for column, values in zip(columns, compute(part), strict=True):
                    column.extend(values)
            made = [pa.array(c, type=schema.field(n_ids + i).type) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_ids], *made], names=schema.names)

    return docs.select(*id_cols, text_col).mapInArrow(run, out)


def slices(texts: list[str], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cut a list of texts into runs of at most ``most`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


class WordTable(dict):
    """What a worker has learnt about words: word -> value, never None.

    Values of words not seen before are computed in one call. The table starts
    from ``fixed`` and returns to it when it has learnt more than ``limit``
    words, so its memory stays bounded while results don't change.
    """

    def __init__(self, values_of: Callable[[list[str]], Iterable], fixed: dict | None = None, limit: int = LEARNT_WORDS):
        super().__init__(fixed or {})
        self.values_of, self.fixed, self.limit = values_of, fixed or {}, limit

    def look_up(self, texts: list[list[str]]) -> list[list]:
        """The values of the words of each text."""
        found = [list(map(self.get, words)) for words in texts]
        new = list({w for words, values in zip(texts, found) if None in values for w, v in zip(words, values) if v is None})
        if new:
            learnt = dict(zip(new, self.values_of(new), strict=True))
            for words, values in zip(texts, found):
                if None in values:
                    values[:] = [learnt[w] if v is None else v for w, v in zip(words, values)]
            if len(self) + len(new) > self.limit + len(self.fixed):
                self.clear()
                self.update(self.fixed)
            self.update(learnt)
        return found


def cut_texts(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts as UTF-8, each distinct one held once, and where each text's pieces start and end.

    Texts are cut before a space that follows something else, around lone line
    breaks, and between a Latin letter or digit and the ASCII punctuation after it.
    """
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    edges = np.cumsum([0, *map(len, encoded)])
    kinds = _KINDS[data]
    # Two-byte characters that start with C3 are letters, but for the signs of multiplication and division.
    kinds[1:][(data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)] = LETTER
    before, after = kinds[:-1], kinds[1:]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((after == SPACE) & (before != SPACE)) | ((before == LETTER) & (after == MARK))
    cut[edges] = True
    breaks = np.nonzero(kinds == LINE_BREAK)[0]
    at_edge = np.zeros(len(cut), bool)
    at_edge[edges] = True
    breaks = breaks[~at_edge[breaks] & ~at_edge[breaks + 1]]
    lone = breaks[~np.isin(kinds[breaks - 1], (SPACE, LINE_BREAK)) & ~np.isin(kinds[breaks + 1], (SPACE, LINE_BREAK))]
    cut[lone] = cut[lone + 1] = True
    at = np.nonzero(cut)[0]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
    return pieces.dictionary_encode(), np.searchsorted(at, edges)


def joined_values(texts: list[str], table: WordTable) -> list[bytes]:
    """The values of each text's pieces (:func:`cut_texts`), joined. ``table`` gives bytes for a piece's UTF-8."""
    pieces, edges = cut_texts(texts)
    if not len(pieces):
        return [b""] * len(texts)
    [values] = table.look_up([pieces.dictionary.to_numpy(zero_copy_only=False).tolist()])
    joined = pa.array(values, pa.large_binary()).take(pieces.indices)
    _, offsets, data = joined.buffers()
    stops = np.frombuffer(offsets, np.int64)[edges].tolist()
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(stops, stops[1:])]


def spaced_words(text: str) -> list[str]:
    """Split at single spaces, keeping runs of spaces.

    The first entry is what stands before the first space. Every later entry
    stands for one space and what follows it; further spaces of a run stay at
    its front, those at the end of the text form an entry of their own.
    """
    words = text.split(" ")
    if "" not in words:
        return words
    out, run = [words[0]], 0
    for word in words[1:]:
        if word:
            out.append(" " * run + word)
            run = 0
        else:
            run += 1
    if run:
        out.append(" " * (run - 1))
    return out
