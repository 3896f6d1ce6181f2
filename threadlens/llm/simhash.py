"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's fingerprint has one bit per position that is set in most of its
shingle hashes. Fingerprints at most ``radius`` bits apart are linked, and
linked documents form components.

Links come from covering locality-sensitive hashing. Each of the 64 positions
gets a random vector of ``radius + 1`` bits; each non-zero vector ``v`` of
that length gives a mask of the positions whose vector has an odd product
with ``v``. For any ``radius`` positions some ``v`` has an even product with
all of them, so two fingerprints that differ only there agree under that
mask: every pair within the radius meets in at least one of the
``2 ** (radius + 1) - 1`` tables.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import components, written
from threadlens.llm.texts import map_texts

#: Words per shingle and greatest bit distance of linked fingerprints.
SHINGLE_WORDS, RADIUS = 3, 2
#: The bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: ASCII letters lower-cased, words split at ASCII white space.

    Shingles of ``width`` words, repeats included, are hashed with XXH64 (seed
    42). A shorter text is one shingle; a text without words gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], stops[:-1]])
    stops = stops[min(width, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_digest
    data = b"".join([digest(line[a:b], 42) for a, b in zip(starts.tolist(), stops.tolist())])
    hashes = np.frombuffer(data, np.uint8).reshape(-1, 8)
    # The digest's first byte holds the highest bits.
    value = 0
    for column in range(8):
        ones = np.bincount(hashes[:, column], minlength=256) @ BYTE_BITS
        value = value << 8 | int(np.packbits(2 * ones > len(hashes), bitorder="little")[0])
    return value


def covering_masks(radius: int = RADIUS, seed: int = 1) -> list[int]:
    """Bit masks such that any ``radius`` positions lie outside at least one of them."""
    draw = random.Random(seed)
    vectors = [draw.randrange(1, 2 ** (radius + 1)) for _ in range(64)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_pairs(prints: np.ndarray, free: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct fingerprints at most ``radius`` bits apart that differ only in ``free`` bits.

    Few fingerprints are compared with each other. Of many, each looks up the
    values that it would have with up to ``radius`` free bits changed, so the
    work stays in proportion to their number.
    """
    n = len(prints)
    if n <= 512:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
        return np.nonzero(np.triu(near, 1))
    order = np.argsort(prints)
    ranked = prints[order]
    bits = [1 << i for i in range(64) if free >> i & 1]
    changes, last = set(), {0}
    for _ in range(radius):
        last = {c | b for c in last for b in bits if not c & b}
        changes |= last
    left, right = [], []
    for change in changes:
        wanted = prints ^ np.uint64(change)
        at = np.minimum(np.searchsorted(ranked, wanted), n - 1)
        hit = np.nonzero((ranked[at] == wanted) & (wanted > prints))[0]
        left.append(hit)
        right.append(order[at[hit]])
    return np.concatenate(left), np.concatenate(right)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``n`` indexes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column ``fingerprint`` of distinct 64-bit values. Each
    bucket of each table yields at most one link per member, to the first
    fingerprint it is connected to there, not all pairs.
    """
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key")) for i, m in enumerate(masks)]))
    rows = prints.select("fingerprint", tables.alias("x")).select("x.t", "x.key", "fingerprint")

    def linked(t: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = close_pairs(found, ~masks[t] & (1 << 64) - 1, radius)
        root = local_roots(len(found), a, b)
        member = np.nonzero(root != np.arange(len(found)))[0]
        return found[member], found[root[member]]

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3
        for batch in _with_end(batches):
            if batch is not None:
                kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns, strict=True)]
            t, key, value = kept
            if not len(t):
                continue
            first = np.nonzero(np.concatenate([[True], (t[1:] != t[:-1]) | (key[1:] != key[:-1])]))[0]
            # The last bucket may go on in the next batch.
            ends = np.concatenate([first[1:], [len(t)]])
            whole = len(first) - (batch is not None)
            out = [linked(int(t[i]), value[i:j].view(np.uint64)) for i, j in zip(first[:whole], ends[:whole]) if j - i > 1]
            rest = first[-1] if batch is not None else len(t)
            kept = [k[rest:] for k in kept]
            a, b = (np.concatenate([o[i] for o in out]).view(np.int64) if out else np.empty(0, np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return rows.repartition("t", "key").sortWithinPartitions("t", "key").mapInArrow(link, "a long, b long")


def _with_end(batches: Iterable) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Returns the id column, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id among the documents connected through fingerprints at most
    ``radius`` bits apart; a document connected to no other has its own. Null
    texts count as empty, and texts without words share the zero fingerprint,
    which links like any other. Null ids get a row but never name a component
    that has another id. Repeated rows stay.
    """

    def make():
        return lambda texts: [[signed(fingerprint(t, width)) for t in texts]]

    prints = written(map_texts(docs, make, "fingerprint long", (id_col,), text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    roots = components(fingerprint_links(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
