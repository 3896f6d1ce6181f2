"""Political leaning of first comments: outside class scores and keyword weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from threadlens.functions.columns import argmax_label
from threadlens.functions.text import TERM_PATTERN
from threadlens.operators.text import exact_sum

# The four leanings of the class scores; Conservative is the baseline level.
LEANINGS = ["Conservative", "Green", "Liberal", "Libertarian"]
BASELINE = "Conservative"


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per ``comment_id``: the score row with the greatest ``scored_at``."""
    w = Window.partitionBy("comment_id").orderBy(F.col("scored_at").desc())
    return scores.withColumn("_k", F.row_number().over(w)).filter("_k = 1").drop("_k")


def leaning_winner(scores: DataFrame) -> DataFrame:
    """Latest score map of each comment reduced to its most likely leaning."""
    return latest_scores(scores).select("comment_id", "scored_at", argmax_label("scores").alias("leaning"))


def attach_leaning(firsts: DataFrame, winners: DataFrame) -> DataFrame:
    """Leaning of each author's first comment, joined by comment key (never by position)."""
    w = winners.select(F.col("comment_id").alias("first_post_id"), "leaning")
    return firsts.join(w, "first_post_id", "left").select("author", "first_post_id", "leaning")


def leaning_dummies(df: DataFrame, levels=("Liberal", "Libertarian", "Green")) -> DataFrame:
    """0/1 columns ``is_<level>``; the baseline and null give all zeros."""
    cols = [F.when(F.col("leaning") == F.lit(v), 1).otherwise(0).alias(f"is_{v.lower()}") for v in levels]
    return df.select("author", *cols)


def lexicon_scores(docs: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """Per document and leaning: summed keyword weight over the document's tokens.

    Tokens are lower-cased runs of two or more letters, digits or
    underscores, repeats kept. The lexicon (trimmed, lower-cased terms) is
    joined to per-document token counts, so each distinct token of a
    document is looked up once.
    """
    lex = lexicon.select(F.lower(F.trim("term")).alias("token"), "leaning", "weight")
    lex = lex.groupBy("token", "leaning").agg(exact_sum(F.col("weight")).cast("double").alias("weight"))
    tokens = docs.select(
        key, F.explode(F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TERM_PATTERN), 0)).alias("token")
    )
    counts = tokens.groupBy(key, "token").agg(F.count(F.lit(1)).alias("n"))
    scored = counts.join(lex, "token")
    return scored.groupBy(key, "leaning").agg(exact_sum(F.col("n") * F.col("weight")).cast("double").alias("score"))


def keyword_leaning(docs: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """The leaning with the highest positive keyword score per document, ties alphabetical.

    Documents without a positive score get null.
    """
    s = lexicon_scores(docs, key, text, lexicon).filter(F.col("score") > 0)
    best = s.groupBy(key).agg(F.min(F.struct((-F.col("score")).alias("neg"), "leaning")).alias("_b"))
    best = best.select(key, F.col("_b.leaning").alias("leaning"))
    return docs.join(best, key, "left")


def score_in_batches(
    docs: DataFrame,
    text: str,
    scorer: Callable[[list[str]], list[dict[str, float]]],
    batch_size: int = 1000,
) -> DataFrame:
    """Call ``scorer`` on texts in batches of ``batch_size`` and add its class scores.

    ``scorer`` takes a list of texts and returns one ``{class: probability}``
    map per text, which is how a hosted classifier is called: one request per
    batch. It runs in the executors through ``mapInPandas`` (Arrow batches),
    so the calls are spread over all tasks; the last batch of each task may
    be short. Adds ``scores`` and ``leaning``, the class with the highest
    score (ties alphabetical).
    """
    out_schema = StructType([*docs.schema.fields, StructField("scores", MapType(StringType(), DoubleType()))])

    # Nested so that it ships to the Python workers by value.
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def scored(frame: pd.DataFrame) -> pd.DataFrame:
            texts = ["" if t is None else str(t) for t in frame[text].tolist()]
            out = frame.copy()
            out["scores"] = [dict(m) if m is not None else None for m in scorer(texts)]
            return out

        pending: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            pending.append(frame)
            size += len(frame)
            while size >= batch_size:
                whole = pd.concat(pending, ignore_index=True)
                head, rest = whole.iloc[:batch_size], whole.iloc[batch_size:]
                yield scored(head)
                pending, size = [rest], len(rest)
        if size:
            yield scored(pd.concat(pending, ignore_index=True))

    out = docs.mapInPandas(run, out_schema)
    return out.withColumn("leaning", argmax_label("scores"))


def lexicon_scorer(lexicon_rows: list[tuple[str, str, float]]) -> Callable[[list[str]], list[dict[str, float]]]:
    """A stand-in classifier from keyword weights: scores normalised to probabilities.

    Texts with no keyword get an even split over the leanings.
    """
    import regex

    weights: dict[str, dict[str, float]] = {}
    for term, leaning, weight in lexicon_rows:
        t = term.strip().lower()
        weights.setdefault(t, {})
        weights[t][leaning] = weights[t].get(leaning, 0.0) + float(weight)
    levels = sorted({lv for _, lv, _ in lexicon_rows} | set(LEANINGS))
    pattern = regex.compile(r"[\p{L}\p{N}_]{2,}")

    def score(texts: list[str]) -> list[dict[str, float]]:
        out = []
        for t in texts:
            totals = dict.fromkeys(levels, 0.0)
            for tok in pattern.findall(t.lower()):
                for lv, w in weights.get(tok, {}).items():
                    totals[lv] += w
            s = sum(totals.values())
            out.append({lv: (v / s if s > 0 else 1.0 / len(levels)) for lv, v in totals.items()})
        return out

    return score
