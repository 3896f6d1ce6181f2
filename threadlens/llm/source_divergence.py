"""How the words of a corpus differ between its sources, language by language.

Every source's word counts form a segment tree over the language's terms: a
leaf holds the count of one term, an inner node a pair of subtrees. Equal
subtrees are stored once for all sources (hash-consing); most of them hold
zeros only. Two sources are compared by walking down both trees at once. A
pair of nodes that occurs in several places is followed once, with the number
of its places, so a comparison costs as much as the sources have different
parts, not as much as the language has terms.

The terms are dealt to blocks, each the subtree of some thousand terms, so that
many tasks share the work on a language of any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.graph import written

#: Terms per block, about, and word entries a task holds before it hands them on.
BLOCK_TERMS, HELD_TERMS = 4096, 400_000
#: Shares are whole numbers in billionths.
UNIT = 1_000_000_000

# Letters stay, A-Z in lower case; other ASCII characters part the terms; bytes of other characters stay.
TO_TERMS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """Occurrences and documents of each term per language and source, summed per task.

    Each group also has a row for the empty term, so groups without terms stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple, Counter] = {}
        docs_with: dict[tuple, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for group, counts in words.items():
                terms, documents = list(counts), docs_with[group]
                columns = [
                    pa.array([group[0]] * len(terms), pa.string()), pa.array([group[1]] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()), pa.array(map(documents.__getitem__, terms), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            groups = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for group, data in zip(groups, batch.column(2).cast(pa.binary()).to_pylist()):
                if group not in words:
                    words[group], docs_with[group] = Counter({b"": 0}), Counter()
                found = data.translate(TO_TERMS).split()
                words[group].update(found)
                docs_with[group].update(set(found))
            if sum(map(len, words.values())) > HELD_TERMS:
                yield from rows()
                words.clear()
                docs_with.clear()
        yield from rows()

    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)])
    return plain.mapInArrow(run, "lang string, source string, term string, n long, documents long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (n + 2) / (total + 2 * terms))`` in exact whole numbers."""
    return 1 + F.call_function("div", F.lit(UNIT).cast("decimal(12,0)") * (n + 2), (total + 2 * terms).cast("decimal(20,0)"))


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Segment trees over the columns of ``counts``, one per row, that share equal nodes.

    Returns the roots, the leaf values (-1 stands for no term) and, from the
    leaves up, the two children of every node.
    """
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    padded = np.full((len(counts), width), -1, np.int64)
    padded[:, : counts.shape[1]] = counts
    values, nodes = np.unique(padded, return_inverse=True)
    nodes, levels = nodes.reshape(padded.shape), []
    while nodes.shape[1] > 1:
        base = int(nodes.max()) + 1
        pairs, up = np.unique(nodes[:, ::2] * base + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack([pairs // base, pairs % base], axis=1))
        nodes = up.reshape(len(counts), -1)
    return nodes[:, 0], values, levels


def leaf_pairs(a: int, b: int, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of leaves that two trees hold in equal places, and how often each occurs."""
    left, right, times = np.array([a]), np.array([b]), np.array([1])
    for children in reversed(levels):
        left, right = children[left].ravel(), children[right].ravel()
        base = int(max(left.max(), right.max())) + 1
        pairs, place = np.unique(left * base + right, return_inverse=True)
        times = np.bincount(place, np.repeat(times, 2)).astype(np.int64)
        left, right = pairs // base, pairs % base
    return left, right, times


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """What the terms of one block add to the divergence of every two sources of a language."""
    heads = rows[rows["term"].isna()].sort_values("source")
    leaves = rows[rows["term"].notna()]
    sources, totals, terms = heads["source"].tolist(), heads["n"].tolist(), int(heads["terms"].iloc[0])
    places = pd.factorize(leaves["term"], sort=True)[0]
    counts = np.zeros((len(sources), int(places.max(initial=-1)) + 1), np.int64)
    counts[np.searchsorted(heads["source"].to_numpy(), leaves["source"].to_numpy()), places] = leaves["n"]
    roots, values, levels = shared_trees(counts)
    # Python's whole numbers, as counts times a billion exceed 64 bits in a large corpus.
    shares = [np.array([0 if v < 0 else 1 + UNIT * (v + 2) // (n + 2 * terms) for v in values.tolist()], np.int64) for n in totals]
    out = []
    for i in range(len(sources)):
        for j in range(i + 1, len(sources)):
            left, right, times = leaf_pairs(roots[i], roots[j], levels)
            p, q = shares[i][left], shares[j][right]
            out.append((sources[i], sources[j], int(((p - q) ** 2 // np.maximum(p + q, 1) * times).sum())))
    made = pd.DataFrame(out, columns=["source", "item", "value"])
    made.insert(0, "lang", heads["lang"].iloc[0])
    return made


def divergences(docs: DataFrame, least: int = 10, top: int = 10, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Compare the sources of each language by the terms that at least ``least`` of its documents use.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` ranks the other sources of the language by their divergence
    from the source. Part ``term`` names the ``top`` terms that the source uses
    most above the language's average. Ties go to the smaller item. Null texts,
    languages and sources count as empty; a source without terms is compared
    too, a language with one source has no pairs, and an empty table gives no
    rows. Long texts are counted whole, repeated rows each.
    """
    counted = count_terms(docs, lang, source, text).repartition("lang", "term").groupBy("lang", "source", "term")
    of_term = Window.partitionBy("lang", "term")
    kept = (
        counted.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumn("in_documents", F.sum("documents").over(of_term))
        .filter((F.col("in_documents") >= least) | (F.col("term") == ""))
        .select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("n_lang"), (F.min("source").over(of_term) == F.col("source")).alias("_one"))
    )
    kept = written(kept, "terms")
    is_term = F.col("term") != ""
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count_if(is_term & F.col("_one")).alias("terms"), F.sum("n").alias("total_lang"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS))
    # One short row per language; a shuffle by language would put a large one in one task.
    langs = F.broadcast(langs)
    terms = kept.filter(is_term).join(langs, "lang")

    leaves = terms.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "n", "terms")
    heads = groups.join(langs, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), F.col("total").alias("n"), "terms"
    )
    priced = leaves.unionByName(heads).groupBy("lang", "block").applyInPandas(compare_block, "lang string, source string, item string, value long")
    pairs = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", "value", both.alias("b")).select("lang", "b.source", F.lit("pair").alias("part"), "b.item", "value")

    p, q = F.col("p"), F.col("q")
    own = terms.filter("n > 0").join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"),
    )
    own = own.filter(p > q).select("lang", "source", F.lit("term").alias("part"), "item", F.call_function("div", (p - q) * (p - q), p + q).alias("value"))

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(own.withColumn("rank", order).filter(F.col("rank") <= top))
