"""Removal of long passages that occur more than once in a corpus.

Every byte is removed that lies in a string of ``length`` bytes which also
starts somewhere else, in the same document or another. The result is exact.

A suffix array of the whole corpus would do, but can't be spread over tasks.
Instead each window of ``length`` bytes is assigned to its *anchor*, the short
gram with the smallest hash inside it. Equal windows have equal anchors, so
only text around grams that occur at least twice has to be compared. The
neighbouring windows of one anchor form a *piece*.

Pieces that share an anchor are compared by a positional Burrows-Wheeler
transform, built column by column: with their anchors aligned, each round adds
one byte of every piece, re-sorts the pieces by what they have read so far,
last byte first, and updates how much each has in common with the one before
it. A piece whose common part reaches ``length`` bytes holds a repeated window.
Pieces that are equal throughout enter the transform once.

Under a frequent anchor, such as a line that many documents have in different
surroundings, there may be more pieces than one task can hold. Their windows
are compared one by one instead, by hashes that spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import written

#: Bytes of a repeated passage, and of the grams that anchor it.
LENGTH, GRAM = 200, 32
#: Window starts that are searched for anchors at once.
BLOCK = 1 << 21
#: Pieces compared at once. Anchors with more of them have their windows compared one by one.
TOGETHER = 50_000
#: Stands for no byte; it never occurs in UTF-8.
NOTHING = 0xFF

BASE, INVERSE = np.uint64(0x5851F42D4C957F2D), np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


UP, DOWN = powers(BASE, BLOCK + LENGTH), powers(INVERSE, BLOCK + LENGTH)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes that start at each place."""
    n = len(data)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * UP[:n])])
    found = (sums[gram:] - sums[:-gram]) * DOWN[: n - gram + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(29)
    return found


def pieces_of(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of window starts with one anchor: first start, number of starts, anchor and its hash.

    ``ends`` gives for each byte the end of its document; no window crosses it.
    """
    width = length - gram + 1
    place = np.uint64((1 << 22) - 1)
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        part = data[at : at + BLOCK + length - 1]
        hashes = gram_hashes(part, gram)
        # The smallest hash in each window, and its first place.
        least, step = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * step <= width:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        n = len(part) - length + 1
        least = np.minimum(least[:n], least[width - step : width - step + n])
        starts = np.nonzero(ends[at : at + n] >= np.arange(at + length, at + length + n))[0]
        if not len(starts):
            continue
        anchor = (least[starts] & place).astype(np.int64)
        first = np.nonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))[0]
        count = np.diff(np.append(first, len(starts)))
        yield starts[first] + at, count, anchor[first] + at, hashes[anchor[first]].view(np.int64)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Identifies a document's text even when ids repeat."""
    return [F.col(id_col).alias("id"), F.hash(F.coalesce(text_col, F.lit(""))).alias("mark")]


def find_pieces(docs: DataFrame, length: int, gram: int, id_col: str, text_col: str) -> DataFrame:
    """All pieces of all documents: where they start, their number of windows, and hashes of their anchor and bytes."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column(2).to_pylist()]
            at = 0
            while at < len(texts):
                stop, size = at, 0
                while stop < len(texts) and (stop == at or size + len(texts[stop]) <= BLOCK):
                    size += len(texts[stop])
                    stop += 1
                joined = b"".join(texts[at:stop])
                sizes = np.array([len(t) for t in texts[at:stop]])
                bounds = np.cumsum(sizes)
                data = np.frombuffer(joined, np.uint8)
                ends = np.repeat(bounds, sizes)
                for first, count, anchor, grams in pieces_of(data, ends, length, gram):
                    digest = xxhash.xxh3_64_intdigest
                    hashes = np.array([digest(joined[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())], np.uint64)
                    doc = np.searchsorted(bounds, first, side="right")
                    rows = pa.array(doc + at)
                    starts = first - (bounds - sizes)[doc]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts), pa.array(count.astype(np.int32)), pa.array((anchor - first).astype(np.int32)), pa.array(grams), pa.array(hashes.view(np.int64))],
                        names=["id", "mark", "start", "windows", "anchor", "gram", "piece"],
                    )
                at = stop

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.where(F.octet_length(text_col) >= length).select(*document_key(id_col, text_col), text_col)
    return keyed.mapInArrow(find, f"id {kind}, mark int, start long, windows int, anchor int, gram long, piece long")


def range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of ``values[low..high]`` for each pair of bounds."""
    size = high - low + 1
    out = np.empty(len(low), values.dtype)
    table, width = values, 1
    while True:
        now = (size >= width) & (size < 2 * width)
        if now.any():
            a, b = low[now], high[now] - width + 1
            out[now] = np.minimum(table[a], table[b])
        if not (size >= 2 * width).any():
            return out
        table = np.minimum(table[:-width], table[width:])
        width *= 2


def repeated_windows(pieces: list[bytes], anchors: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Which windows of distinct pieces also occur in another piece, as pieces x window starts.

    Column 0 stands for the start farthest left of an aligned anchor.
    """
    left, n = length - gram, len(pieces)
    columns = np.full((n, left + length), NOTHING, np.uint8)
    for i, (piece, anchor) in enumerate(zip(pieces, anchors.tolist(), strict=True)):
        columns[i, left - anchor : left - anchor + len(piece)] = np.frombuffer(piece, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    repeated = np.zeros((left + 1, n), bool)
    order, common = np.arange(n), np.zeros(n, np.int32)
    for k, column in enumerate(columns):
        symbols = column[order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.nonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != NOTHING))[0] + 1
        # With its new neighbour a piece shares the least that all between them shared, and this byte.
        updated = np.zeros(n, np.int32)
        updated[same] = range_minima(common, moved[same - 1] + 1, moved[same]) + 1
        order, common = order[moved], updated
        if k >= length - 1:
            hit = np.nonzero(common >= length)[0]
            repeated[k - length + 1, order[hit]] = True
            repeated[k - length + 1, order[hit - 1]] = True
    return repeated.T


def compare_pieces(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of repeated windows inside each distinct piece.

    Beside its anchor a repeated window has at least ``(length - gram) / 2``
    bytes on one side, so pieces meet under the anchor with that many bytes to
    its left, and to its right. This keeps frequent grams apart.
    """
    side = (length - gram) // 2

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, anchors = batch.column("data").to_pylist(), batch.column("anchor").to_pylist()
            rows, keys = [], []
            for i, (piece, a) in enumerate(zip(data, anchors, strict=True)):
                for low, high in ((a - side, a + gram), (a, a + gram + side)):
                    if low >= 0 and high <= len(piece):
                        rows.append(i)
                        keys.append(xxhash.xxh3_64_intdigest(piece[low:high], low == a) - (1 << 63))
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *taken.columns], names=["key", *taken.schema.names])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def found(rows: list[tuple]) -> pa.RecordBatch:
            keys = [r[0] for r in rows]
            shared = [r for r, a, b in zip(rows, [None, *keys[:-1]], [*keys[1:], None], strict=True) if r[0] in (a, b)]
            out = []
            if shared:
                anchors = np.array([r[3] for r in shared])
                # A piece meets itself under its two keys.
                distinct = {(r[1], r[2]): i for i, r in enumerate(shared)}
                chosen = np.array(list(distinct.values()))
                hits = repeated_windows([shared[i][4] for i in chosen], anchors[chosen], length, gram)
                for i, hit in zip(chosen.tolist(), hits, strict=True):
                    edges = np.nonzero(np.diff(np.concatenate([[0], hit, [0]])))[0] - (length - gram - anchors[i])
                    out += [(shared[i][1], shared[i][2], a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
            columns = list(zip(*out)) or [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["gram", "piece", "first", "n"])

        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("key", "gram", "piece", "anchor", "data"))))
            if len(waiting) + len(rows) > TOGETHER and waiting:
                # Keys come in order; the last one may go on.
                last = waiting[-1][0]
                cut = next((i for i in range(len(waiting) - 1, -1, -1) if waiting[i][0] != last), -1) + 1
                if cut:
                    yield found(waiting[:cut])
                    waiting = waiting[cut:]
            waiting += rows
        if waiting:
            yield found(waiting)

    keyed = pieces.select("gram", "piece", "anchor", "data").mapInArrow(meet, "key long, gram long, piece long, anchor int, data binary")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "gram long, piece long, first int, n int")


def compare_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated windows of distinct pieces, like ``compare_pieces``, for anchors with any number of pieces.

    A piece holds a window at most once, so a hash that occurs twice under an
    anchor stands in two pieces.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A piece has at most a few hundred windows; few pieces at a time keep the batches small.
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                windows = [[xxhash.xxh3_64_intdigest(d[i : i + length]) - (1 << 63) for i in range(len(d) - length + 1)] for d in part.column("data").to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(part)), [len(w) for w in windows]))
                first = pa.array([i for w in windows for i in range(len(w))], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("gram").take(rows), part.column("piece").take(rows), first, pa.array([h for w in windows for h in w], pa.int64())], names=["gram", "piece", "first", "window"]
                )

    windows = pieces.select("gram", "piece", "data").mapInArrow(hashed, "gram long, piece long, first int, window long")
    repeated = windows.groupBy("gram", "window").agg(F.count("*").alias("n")).where("n > 1").select("gram", "window")
    return windows.join(repeated, ["gram", "window"]).select("gram", "piece", "first", F.lit(1).alias("n"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Start and stop, in bytes, of repeated windows per document: ``id``, ``mark`` and ``spans``.

    Spans may touch or overlap. Documents without any have no row.
    """
    # Finding the pieces again costs less than keeping a row for every hundred bytes of text.
    pieces = find_pieces(docs, length, gram, id_col, text_col)
    anchors = pieces.groupBy("gram").agg(F.count("*").alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high")).where("n > 1")
    shared = written(pieces.join(anchors, "gram").withColumn("alike", F.expr("low = high")).drop("n", "low", "high"), "shared-pieces")

    # Of pieces that differ around a shared anchor, one of each kind is compared.
    one = F.min_by(F.struct("id", "mark", "start", "windows", "anchor"), F.struct("id", "mark", "start")).alias("one")
    kinds = written(shared.where("not alike").groupBy("gram", "piece").agg(F.count("*").alias("n"), one), "piece-kinds")
    asked = kinds.select("one.id", "one.mark", F.struct("one.start", F.expr("one.windows + " + str(length - 1)).alias("size"), "one.anchor", "gram", "piece").alias("p"))
    asked = asked.groupBy("id", "mark").agg(F.collect_list("p").alias("asked"))
    keyed = docs.where(F.octet_length(text_col) >= length).select(*document_key(id_col, text_col), F.encode(text_col, "UTF-8").alias("data"))
    joined = keyed.alias("t").join(asked.alias("a"), F.expr("t.id <=> a.id and t.mark = a.mark"))
    p = F.explode("asked").alias("p")
    cut = joined.select("data", p).select("p.gram", "p.piece", "p.anchor", F.expr("substring(data, cast(p.start + 1 as int), p.size)").alias("data"))
    distinct = cut.dropDuplicates(["gram", "piece"])
    crowded = written(kinds.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > TOGETHER).select("gram"), "crowded-anchors")
    if crowded.isEmpty():
        runs = compare_pieces(distinct, length, gram)
    else:
        distinct = written(distinct, "distinct-pieces")
        runs = compare_pieces(distinct.join(crowded, "gram", "left_anti"), length, gram).unionByName(compare_windows(distinct.join(crowded, "gram", "left_semi"), length))

    whole = shared.where("alike").select("id", "mark", F.col("start").alias("from"), F.expr(f"start + windows + {length - 1}").alias("to"))
    again = kinds.where("n > 1").select("gram", "piece", F.lit(0).alias("first"), F.col("one.windows").alias("n"))
    differ = shared.where("not alike").join(again.unionByName(runs), ["gram", "piece"])
    part = differ.select("id", "mark", F.expr("start + first").alias("from"), F.expr(f"start + first + n + {length - 1}").alias("to"))
    return whole.unionByName(part).groupBy("id", "mark").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def remove_repeated(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """Every document less the bytes of passages of ``length`` bytes that occur more than once.

    All occurrences go, the first as well, judged on the text as given.
    Returns the id column, the columns named in ``carry``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes
    that remain, or with ``as_text`` their text without characters that were
    cut through. A null text counts as empty; a text that repeats as a whole
    and has at least ``length`` bytes is removed whole. Repeated rows stay and
    repeat each other.
    """
    spans = written(repeated_spans(docs, length, gram, id_col, text_col), "repeated-spans")
    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in (id_col, *carry)]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data, kept, at, runs = (text or "").encode(), [], 0, 0
                for low, high in sorted((s["from"], s["to"]) for s in found or ()):
                    if low > at or not runs:
                        kept.append(data[at:low])
                        runs += 1
                    at = max(at, high)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), runs, left.decode(errors="ignore") if as_text else left))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            made = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *made], names=[id_col, *carry, "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.select(*document_key(id_col, text_col), text_col, *[F.col(c).alias(f"carry_{i}") for i, c in enumerate((id_col, *carry))])
    joined = keyed.alias("t").join(spans.alias("s"), F.expr("t.id <=> s.id and t.mark = s.mark"), "left")
    return joined.select(F.col(f"t.{text_col}"), "s.spans", *[f"t.carry_{i}" for i in range(len(kinds))]).mapInArrow(cut, ", ".join(kinds) + ", n_bytes long, n_removed long, n_spans long, kept " + ("string" if as_text else "binary"))
