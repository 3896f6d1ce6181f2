"""Best-fit packing of documents into fixed-length training sequences.

The plan is made over the histogram of piece lengths, not over documents: all
pieces of one length are placed in few steps, from the longest down, each into
the fullest sequences that still have room. Pieces then take the planned slots
by their rank among the pieces of their length.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from threadlens.llm.graph import written
from threadlens.llm.texts import WordTable, joined_values, load_tokenizer, map_texts

#: Rows of one length that are ranked together in a task, about.
RANKED_TOGETHER = 200_000

#: White space other than spaces and line breaks, next to more of any kind. Such runs merge across their spaces.
MIXED_SPACE = re.compile(r"[^\S \n]\s|\s[^\S \n]")

OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def has_mixed_space(text: str) -> bool:
    """Whether such a run occurs. Most texts hold no other white space, which is quick to see."""
    return any(map(text.__contains__, OTHER_SPACES)) and MIXED_SPACE.search(text) is not None


class ByteLevelIds:
    """Ids of whole texts under a byte-level BPE file, as little-endian 32-bit integers.

    Byte-level encoders never merge across the cuts of ``cut_texts``, so each
    distinct piece is encoded once. Texts with mixed white space or special
    strings go to the library as they are.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        strings = self.tokenizer.get_vocab(with_added_tokens=True)
        # Every character of a byte-level token stands for one byte.
        self.sizes = np.zeros(max(strings.values()) + 1, np.int64)
        self.sizes[list(strings.values())] = [len(s) for s in strings]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table = WordTable(self.values_of)

    def values_of(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece. Those that start with a space and end without go to the library in long lines."""
        encode = self.tokenizer.encode_batch_fast
        texts = [p.decode() for p in pieces]
        joined = [w for w in texts if w[0] == " " and not w[-1].isspace()]
        lines = ["".join(joined[i : i + 1000]) for i in range(0, len(joined), 1000)]
        ids = np.array([i for e in encode(lines, add_special_tokens=False) for i in e.ids], "<u4")
        stops = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in joined])) + 1
        data, stops = ids.tobytes(), stops.tolist()
        found = {w: data[4 * a : 4 * b] for w, a, b in zip(joined, [0, *stops], stops)}
        rest = [w for w in texts if w not in found]
        found |= {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(rest, encode(rest, add_special_tokens=False), strict=True)}
        return [found[w] for w in texts]

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = {i: t for i, t in enumerate(texts) if has_mixed_space(t) or any(s in t for s in self.special)}
        found = joined_values(["" if i in whole else t for i, t in enumerate(texts)], self.table)
        for i, e in zip(whole, self.tokenizer.encode_batch_fast(list(whole.values()), add_special_tokens=False)):
            found[i] = np.array(e.ids, "<u4").tobytes()
        return found


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> ByteLevelIds:
    """The worker's encoder, which keeps the words it has learnt from task to task."""
    return ByteLevelIds(tokenizer_json)


def cut_points(n: int, most: int) -> list[int]:
    """Where to cut ``n`` ids into pieces of ``most``, the first of which may be shorter."""
    return [0, *range(n % most or most, n + 1, most)] if n else [0]


def token_pieces(docs: DataFrame, tokenizer_json: str, most: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``most`` ids of each document with its end id: place, length and checksum."""

    def make():
        encode = worker_encoder(tokenizer_json)
        end = end_id.to_bytes(4, "little")

        def compute(texts: list[str]) -> list[list]:
            found = []
            for ids in encode(texts):
                ids += end
                cuts = cut_points(len(ids) // 4, most)
                found.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a : 4 * b])} for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])
            return [found]

        return compute

    pieces = map_texts(docs, make, "p array<struct<piece: int, start: long, length: long, ids_crc32: long>>", (id_col,), text_col)
    return pieces.select(id_col, F.explode("p").alias("p")).select(id_col, "p.*")


def plan(counts: dict[int, int], room: int) -> dict[int, list[tuple[int, int, int]]]:
    """Best fit of ``counts[length]`` pieces into sequences of ``room``, longest first.

    Gives per length runs ``(rank, sequence, offset)``: from that rank on,
    pieces take consecutive sequences at that offset. A run of sequences with
    equal free room is filled at once, so the plan's size depends on the
    number of different lengths and not on the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    open_rooms = 0  # bit r is set when sequences with r free places exist
    runs: dict[int, list[tuple[int, int, int]]] = {}
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left, out = 0, counts[length], []
        while left:
            fits = open_rooms >> length
            if fits:
                space = length + (fits & -fits).bit_length() - 1
                first, n = free[space].pop()
                if n > left:
                    free[space].append((first + left, n - left))
                    n = left
                if not free[space]:
                    open_rooms &= ~(1 << space)
            else:
                space, first, n = room, sequences, left
                sequences += n
            out.append((rank, first, room - space))
            rank, left = rank + n, left - n
            if space > length:
                free[space - length].append((first, n))
                open_rooms |= 1 << (space - length)
        runs[length] = out
    return runs


def pack(docs: DataFrame, tokenizer_json: str, most: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``most`` tokens.

    Each document's ids end with ``end_id``. Only documents longer than
    ``most`` are cut, into pieces of ``most`` of which the first may be
    shorter. Returns one row per piece: the id column, ``piece``, ``start``
    (the document's ids before it), ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. The pieces of a sequence lie gapless from offset 0. A null
    or empty text is one piece that holds the end id. Repeated rows are packed
    each; an empty table gives no rows.
    """
    pieces = written(token_pieces(docs, tokenizer_json, most, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = {k: tuple(np.array(x, np.int64) for x in zip(*v)) for k, v in plan(counts, most).items()}

    # Ranks within a length: numbered within hash groups, plus what the groups before hold.
    groups = max(1, -(-max(counts.values(), default=1) // RANKED_TOGETHER))
    grouped = pieces.withColumn("g", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "g").agg(F.count("*").alias("n"))
    before = sizes.select("length", "g", (F.sum("n").over(Window.partitionBy("length").orderBy("g")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "g").orderBy(id_col, "piece", "ids_crc32"))
    ranked = grouped.withColumn("within", within - 1).join(before, ["length", "g"]).withColumn("rank", F.col("within") + F.col("before"))

    names = [id_col, "piece", "start", "length", "ids_crc32"]
    schema = StructType([pieces.schema[c] for c in names] + _parse_datatype_string("sequence_id long, offset long").fields)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(schema)
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = lengths == length
                first, start, at = runs[int(length)]
                run = np.searchsorted(first, ranks[rows], side="right") - 1
                sequence[rows] = start[run] + ranks[rows] - first[run]
                offset[rows] = at[run]
            yield pa.RecordBatch.from_arrays([batch.column(c).cast(out.field(c).type) for c in names] + [pa.array(sequence), pa.array(offset)], schema=out)

    return ranked.select(*names, "rank").mapInArrow(place, schema)
