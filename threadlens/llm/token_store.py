"""Token ids on disk, compressed by pair grammars that allow random access.

The corpus lies in Parquet files in ascending id order, one row per shard of
about a million tokens. A shard is compressed by Re-Pair: frequent pairs of
neighbouring symbols are replaced by new symbols, again and again. The row
stores what is left (``symbols``), the pair behind each new symbol (``rules``)
and how many ids each stands for (``lengths``), so any range of ids can be
decoded without the ids before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.llm.bpe import UNUSUAL, WordEndBpe
from threadlens.llm.texts import WordTable, joined_values, load_tokenizer, slices

#: Tokens per shard, about; a longer document has a shard of its own.
SHARD_TOKENS = 1_000_000
#: Symbols are stored as 16-bit numbers.
SYMBOLS = 1 << 16
#: New symbols per round, and the fewest times a pair must occur to get one.
ROUND_RULES, FEWEST = 4096, 8
HASH_BITS = 18


def frequent_pairs(symbols: np.ndarray, most: int, fewest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where one of about ``most`` frequent pairs starts, and the number of that pair.

    Pairs are counted by a hash; the pair that a hash value stands for is
    checked symbol by symbol, and others with the same value wait for a later
    round.
    """
    left, right = symbols[:-1], symbols[1:]
    key = (left * np.uint32(2654435761) + right * np.uint32(2246822519)) >> np.uint32(32 - HASH_BITS)
    counts = np.bincount(key, minlength=1 << HASH_BITS)
    least = max(fewest, int(np.partition(counts, -most)[-most]))
    number = np.full(len(counts), -1, np.int32)
    chosen = np.nonzero(counts >= least)[0][:most]
    number[chosen] = np.arange(len(chosen))
    at = np.nonzero(number[key] >= 0)[0]
    pair = number[key[at]]
    example = np.zeros(len(chosen), np.int64)
    example[pair] = at
    same = (left[at] == left[example[pair]]) & (right[at] == right[example[pair]])
    return at[same], pair[same]


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: the symbols left, and the rules as rows ``(left, right)``.

    Rule ``k`` defines the symbol ``vocabulary + k``. Ends when no pair occurs
    ``FEWEST`` times or all 16-bit symbols are in use.
    """
    symbols, rules = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)]
    free = vocabulary
    while free < SYMBOLS and len(symbols) > 1:
        at, pair = frequent_pairs(symbols, min(ROUND_RULES, SYMBOLS - free), FEWEST)
        if not len(at):
            break
        # Of pairs that overlap, the first, third, ... are replaced.
        index = np.arange(len(at))
        starts = np.concatenate([[True], np.diff(at) != 1])
        taken = (index - np.maximum.accumulate(np.where(starts, index, 0))) % 2 == 0
        at, pair = at[taken], pair[taken]
        used = np.bincount(pair) > 0
        pair = (np.cumsum(used) - 1)[pair]
        made = np.empty((np.count_nonzero(used), 2), np.uint32)
        made[pair] = np.stack([symbols[at], symbols[at + 1]], axis=1)
        rules.append(made)
        symbols[at] = free + pair
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        free += len(made)
    return symbols.astype(np.uint16), np.concatenate(rules).astype(np.uint16)


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(vocabulary + len(rules), np.uint32)
    for k, (a, b) in enumerate(rules.tolist(), vocabulary):
        lengths[k] = lengths[a] + lengths[b]
    return lengths[vocabulary:]


class Shard:
    """Random access to the ids of one stored shard."""

    def __init__(self, symbols: bytes, rules: bytes, lengths: bytes, vocabulary: int):
        self.symbols = np.frombuffer(symbols, "<u2")
        pairs = np.frombuffer(rules, "<u2").reshape(-1, 2)
        self.lengths = np.concatenate([np.ones(vocabulary, np.int64), np.frombuffer(lengths, "<u4").astype(np.int64)])
        # The ids behind every symbol, one after the other.
        self.first = np.cumsum(self.lengths) - self.lengths
        self.ids = np.empty(int(self.lengths.sum()), "<u4")
        self.ids[:vocabulary] = np.arange(vocabulary)
        first, size = self.first.tolist(), self.lengths.tolist()
        for k, (a, b) in enumerate(pairs.tolist(), vocabulary):
            at = first[k]
            self.ids[at : at + size[a]] = self.ids[first[a] : first[a] + size[a]]
            self.ids[at + size[a] : at + size[k]] = self.ids[first[b] : first[b] + size[b]]
        self.ends = np.cumsum(self.lengths[self.symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, expanding only the symbols that hold them."""
        if start >= stop:
            return np.empty(0, "<u4")
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        found = self.symbols[low : high + 1]
        size = self.lengths[found]
        before = np.cumsum(size) - size
        ids = self.ids[np.arange(int(size.sum())) + np.repeat(self.first[found] - before, size)]
        skip = start - int(self.ends[low] - size[0])
        return ids[skip : skip + stop - start]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str):
    """A function from texts to their ids as little-endian 32-bit integers.

    A worker keeps it, with the pieces it has learnt, from task to task. Every
    distinct piece of the texts is encoded once per worker by the tokenizers
    library, which gets the words of new pieces in long lines; a word's last id
    ends in the word-end mark. Pieces with unusual characters and texts with
    special strings go to the library as they are.
    """
    library = load_tokenizer(tokenizer_json)
    rules = WordEndBpe(tokenizer_json)
    ends = np.array([rules.strings.get(i, "").endswith(rules.suffix) for i in range(max(rules.strings) + 1)])

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]

    def ids_of(words: list[str]) -> list[bytes]:
        lines = [" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
        ids = np.array([i for e in library.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], "<u4")
        stops = (np.nonzero(ends[ids])[0] + 1).tolist()
        data = ids.tobytes()
        return [data[4 * a : 4 * b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]

    def values_of(pieces: list[bytes]) -> list[bytes]:
        texts = [p.decode() for p in pieces]
        unusual = {i: t for i, t in enumerate(texts) if UNUSUAL.search(t)}
        words = [[] if i in unusual else rules.split(t) for i, t in enumerate(texts)]
        ids = dict(zip(new := list({w for ws in words for w in ws}), ids_of(new), strict=True))
        found = [b"".join(map(ids.__getitem__, ws)) for ws in words]
        for i, data in zip(unusual, whole(list(unusual.values()))):
            found[i] = data
        return found

    table = WordTable(values_of)

    def encode(texts: list[str]) -> list[bytes]:
        special = {i: t for i, t in enumerate(texts) if any(s in t for s in rules.special)}
        # Case doesn't matter, so fewer pieces differ; beside unusual characters it may.
        plain = [t if UNUSUAL.search(t) else rules.lower(t) for t in texts]
        found = joined_values(["" if i in special else t for i, t in enumerate(plain)], table)
        for i, data in zip(special, whole(list(special.values()))):
            found[i] = data
        return found

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each ended by ``end_id``, in ascending id order.

    A null or empty text is stored as its end id alone; rows without an id
    come first, and repeated rows are stored each. The vocabulary must leave
    room for new symbols below 65,536.
    """
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    if vocabulary >= SYMBOLS:
        raise ValueError(f"a vocabulary of {vocabulary} ids doesn't fit 16-bit symbols")
    end = end_id.to_bytes(4, "little")
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        to_ids = word_encoder(tokenizer_json)
        keys: list = []
        data: list[bytes] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data), "<u4")
            symbols, rules = compress(ids, vocabulary)
            lengths = expansion_lengths(rules, vocabulary)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([vocabulary], pa.int32()), pa.array([len(ids)], pa.int64()),
                    pa.array([keys], pa.list_(batch_type)), pa.array([[len(x) // 4 for x in data]], pa.list_(pa.int64())),
                    pa.array([symbols.tobytes()], pa.binary()), pa.array([rules.tobytes()], pa.binary()), pa.array([lengths.astype("<u4").tobytes()], pa.binary()),
                ],
                names=["part", "shard", "vocabulary", "n_tokens", "ids", "counts", "symbols", "rules", "lengths"],
            )

        size = 0
        for batch in batches:
            batch_type = batch.column(0).type
            found = batch.column(0).to_pylist()
            texts = [t or "" for t in batch.column(1).to_pylist()]
            at = 0
            for some in slices(texts):
                for key, ids in zip(found[at : at + len(some)], to_ids(some)):
                    if data and size + len(ids) // 4 + 1 > SHARD_TOKENS:
                        yield row()
                        keys, data, size, shard = [], [], 0, shard + 1
                    keys.append(key)
                    data.append(ids + end)
                    size += len(ids) // 4 + 1
                at += len(some)
        if data:
            yield row()

    rows = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    schema = f"part int, shard int, vocabulary int, n_tokens long, ids array<{kind}>, counts array<long>, symbols binary, rules binary, lengths binary"
    rows.mapInArrow(encode, schema).write.parquet(path)


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Place, number and checksum of every document's ids, decoded from the files.

    Returns the id column, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers).
    """
    shards = spark.read.parquet(path)
    # Ids before each shard: those before its file's first shard, and those before it in the file.
    sizes = shards.select("part", "shard", "n_tokens")
    files = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_file"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    offsets = sizes.withColumn("within", within).join(files, "part").select("part", "shard", (F.col("within") + F.col("before_file")).alias("before"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = {name: batch.column(name)[i] for name in batch.schema.names}
                shard = Shard(one["symbols"].as_py(), one["rules"].as_py(), one["lengths"].as_py(), one["vocabulary"].as_py())
                counts = one["counts"].as_py()
                stops = np.cumsum(counts)
                starts = (stops - counts).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        one["ids"].values, pa.array([one["part"].as_py()] * len(counts), pa.int32()), pa.array([one["shard"].as_py()] * len(counts), pa.int32()),
                        pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array([zlib.crc32(shard.read(a, b).tobytes()) for a, b in zip(starts, stops.tolist())], pa.int64()),
                    ],
                    names=[id_col, "part", "shard", "start", "n_tokens", "ids_crc32"],
                )

    kind = shards.schema["ids"].dataType.elementType.simpleString()
    docs = shards.drop("n_tokens").mapInArrow(decode, f"{id_col} {kind}, part int, shard int, start long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, ["part", "shard"]).select(id_col, (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
