"""Term analysis as long tables: documents -> (document, term) rows -> statistics.

Text is never turned into a dense matrix. A document's terms are exploded
into ``(key, p, q, term)`` rows (``p`` the white-space piece, ``q`` the term
within it), which keeps order for the jobs that need it and lets every
statistic be a grouped aggregate. The lookup tables (stems, stop words) are
joined, broadcast only when their size is checked to be small; the
vocabulary is bounded by its size parameter, so it is always broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import TERM_PATTERN, pieces


def stop_list(stop_words: DataFrame) -> DataFrame:
    """Stop words trimmed and lower-cased, one row per word."""
    return stop_words.select(F.lower(F.trim("word")).alias("term")).distinct()


def stem_lookup(stems: DataFrame) -> DataFrame:
    """``(piece, stem)`` pairs, one per token."""
    return stems.select(F.col("token").alias("piece"), "stem").dropDuplicates(["piece"])


def stemmed_pieces(
    docs: DataFrame, key: str, text: str, stems: DataFrame | None, protected: DataFrame | None = None
) -> DataFrame:
    """``(key, p, piece)``: each white-space piece lower-cased and replaced by its stem.

    Pieces keep attached punctuation, so ``word,`` is looked up as is.
    ``protected`` (one column ``word``, e.g. the stop words) lists pieces
    left whole even when the stem table has them.
    """
    exploded = docs.select(key, F.posexplode(pieces(text)).alias("p", "raw"))
    exploded = exploded.select(key, "p", F.lower("raw").alias("piece"))
    if stems is None:
        return exploded
    lookup = stem_lookup(stems)
    if protected is not None:
        keep = protected.select(F.lower(F.trim("word")).alias("piece")).distinct()
        lookup = lookup.join(keep, "piece", "left_anti")
    joined = exploded.join(lookup, "piece", "left")
    return joined.select(key, "p", F.coalesce("stem", "piece").alias("piece"))


def stemmed_text(
    docs: DataFrame, key: str, text: str, stems: DataFrame | None, protected: DataFrame | None = None
) -> DataFrame:
    """Per document: stemmed pieces joined by single spaces ('' when empty)."""
    sp = stemmed_pieces(docs, key, text, stems, protected)
    g = sp.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("p", "piece"))).alias("_s"))
    joined = docs.select(key).join(g, key, "left")
    return joined.select(
        key, F.coalesce(F.array_join(F.transform("_s", lambda x: x["piece"]), " "), F.lit("")).alias("stemmed")
    )


def term_rows(
    docs: DataFrame,
    key: str,
    text: str,
    stems: DataFrame | None = None,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """``(key, p, q, term)`` for every term occurrence, stemmed, stop words removed."""
    sp = stemmed_pieces(docs, key, text, stems)
    t = sp.select(key, "p", F.posexplode(F.regexp_extract_all("piece", F.lit(TERM_PATTERN), 0)).alias("q", "term"))
    if stop_words is not None:
        t = t.join(stop_list(stop_words), "term", "left_anti")
    return t


def token_lists(docs: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """Per document: its terms in order (empty list for a document without terms)."""
    g = rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("p", "q", "term"))).alias("_t"))
    joined = docs.select(key).join(g, key, "left")
    empty = F.array().cast("array<string>")
    return joined.select(key, F.coalesce(F.transform("_t", lambda x: x["term"]), empty).alias("tokens"))


def counts(rows: DataFrame, key: str, term: str = "term") -> DataFrame:
    """``(key, term, n)``: occurrences of each term in each document."""
    return rows.groupBy(key, term).agg(F.count(F.lit(1)).alias("n"))


def vocabulary(doc_counts: DataFrame, size: int = 3000, term: str = "term") -> DataFrame:
    """The ``size`` terms with most occurrences (ties by term), indexed alphabetically.

    The top-k is a bounded ``TakeOrderedAndProject``; the index window runs
    over at most ``size`` rows.
    """
    totals = doc_counts.groupBy(term).agg(F.sum("n").alias("occurrences"))
    top = totals.orderBy(F.col("occurrences").desc(), F.col(term)).limit(size)
    w = Window.partitionBy(F.lit(0)).orderBy(term)
    return top.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def in_vocabulary(doc_counts: DataFrame, vocab: DataFrame, term: str = "term") -> DataFrame:
    """Document-term counts restricted to the vocabulary (a broadcast semi-join)."""
    return doc_counts.join(F.broadcast(vocab.select(term)), term, "left_semi")


def rates(vocab_counts: DataFrame, key: str, per: float = 1000.0) -> DataFrame:
    """Occurrences per ``per`` in-vocabulary terms of the same document."""
    w = Window.partitionBy(key)
    return vocab_counts.select(key, "term", (F.lit(per) * F.col("n") / F.sum("n").over(w)).alias("rate"))


def presence(vocab_counts: DataFrame, key: str) -> DataFrame:
    """1 for each (document, term) that occurs; absence has no row."""
    return vocab_counts.select(key, "term", F.lit(1).alias("present"))


def unit_weights(doc_counts: DataFrame, key: str) -> DataFrame:
    """Term frequencies scaled so each document's squared weights sum to 1."""
    w = Window.partitionBy(key)
    norm = F.sqrt(F.sum(F.col("n") * F.col("n")).over(w))
    return doc_counts.select(key, "term", (F.col("n") / norm).alias("weight"))


def class_sizes(docs: DataFrame, label: str) -> DataFrame:
    """Documents per class, all documents counted."""
    return docs.groupBy(label).agg(F.count(F.lit(1)).alias("_docs"))


def class_means(weights: DataFrame, docs: DataFrame, key: str, label: str, vocab: DataFrame, weight: str) -> DataFrame:
    """Mean weight of every vocabulary term in every class present, zeros included.

    The mean divides by the class's number of documents, so documents
    without the term count as zero without ever being materialised. The
    class sizes are one small list, computed inside the query.
    """
    labelled = weights.join(docs.select(key, label), key)
    sums = labelled.groupBy("term", label).agg(F.sum(weight).alias("_sum"))
    sizes = class_sizes(docs, label).agg(F.collect_list(F.struct(label, "_docs"))).scalar()
    grid = vocab.select("term", sizes.alias("_classes")).select("term", F.explode("_classes").alias("_c"))
    out = grid.select("term", f"_c.{label}", "_c._docs").join(sums, ["term", label], "left")
    return out.select(
        "term", label, (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("_docs")).cast("double").alias("mean")
    )


def exact_sum(c: Column) -> Column:
    """A sum in decimals, the same whatever the order of the rows, so that equal scores tie."""
    return F.sum(c.cast("decimal(38,18)"))


def chi2_scores(weights: DataFrame, docs: DataFrame, key: str, label: str, weight: str) -> DataFrame:
    """Chi-squared of each term's summed weight per class against the class shares.

    For term t, O_c is its summed weight in class c, W = sum of O_c, and p_c
    the share of documents in class c: chi2 = sum_c (O_c - W p_c)^2 / (W p_c).
    The class shares are one row, computed inside the query.
    """
    labelled = weights.join(docs.select(key, label), key)
    sums = labelled.groupBy("term").pivot(label, [False, True]).agg(exact_sum(F.col(weight)))
    sums = sums.select(
        "term",
        F.coalesce(F.col("false").cast("double"), F.lit(0.0)).alias("o0"),
        F.coalesce(F.col("true").cast("double"), F.lit(0.0)).alias("o1"),
    )
    n = F.count(F.lit(1))
    shares = docs.agg(
        F.struct(
            F.try_divide(F.count_if(~F.col(label)), n).alias("p0"), F.try_divide(F.count_if(F.col(label)), n).alias("p1")
        )
    )
    sums = sums.withColumn("_share", shares.scalar())
    total = F.col("o0") + F.col("o1")

    def part(o: str, share: str):
        e = total * F.col(f"_share.{share}")
        return F.when(e > 0, (F.col(o) - e) * (F.col(o) - e) / e).otherwise(F.lit(0.0))

    return sums.select("term", (part("o0", "p0") + part("o1", "p1")).alias("chi2"))


def ranked(df: DataFrame, score: str, k: int, term: str = "term", by: str | None = None) -> DataFrame:
    """Top ``k`` rows by ``score`` descending, ties by ``term``, numbered 1..k.

    Without ``by`` the top k is taken first (a bounded top-k), so the
    numbering window sees at most k rows. With ``by`` the rows are numbered
    within each group, which must be bounded (classes over a vocabulary).
    """
    order = [F.col(score).desc(), F.col(term)]
    if by is None:
        top = df.orderBy(*order).limit(k)
        w = Window.partitionBy(F.lit(0)).orderBy(*order)
        return top.withColumn("rank", F.row_number().over(w).cast("int"))
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def bigrams(tokens: DataFrame, key: str) -> DataFrame:
    """``(key, term)`` for every adjacent pair of terms, joined by one space."""
    t = F.col("tokens")
    pairs = F.zip_with(
        F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))),
        F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return tokens.select(key, F.explode(F.when(F.size(t) > 1, pairs).otherwise(F.array().cast("array<string>"))).alias("term"))


def term_vectors(docs: DataFrame, rows: DataFrame, key: str, vocab: Sequence[str]) -> DataFrame:
    """``docs`` with ``features``: how many of its ``rows`` hold each term of ``vocab``, as a sparse vector.

    ``vocab`` is a bounded list, such as the terms of :func:`vocabulary`. A document without any has an empty vector.
    """
    known = in_vocabulary(rows, docs.sparkSession.createDataFrame([(t,) for t in vocab], "term string"))
    lists = docs.join(known.groupBy(key).agg(F.collect_list("term").alias("_terms")), key, "left")
    return list_vectors(lists.withColumn("_terms", F.coalesce("_terms", F.array().cast("array<string>"))), "_terms", vocab)


def list_vectors(lists: DataFrame, terms: str, vocab: Sequence[str]) -> DataFrame:
    """``lists`` with the term list ``terms`` replaced by ``features``: how often it holds each term of ``vocab``."""
    return CountVectorizerModel.from_vocabulary(list(vocab), inputCol=terms, outputCol="features").transform(lists).drop(terms)
