"""How replies change the chance of posting again: a Cox model whose reply terms start when the reply arrives.

At any age an author is *at risk* until they return or the dump ends. The
partial likelihood compares each returning author with all authors at risk at
that age, in the state each of them has then. The sums over those at risk are
running sums from the highest age down: an author is added at the age they
leave, and at a change of state the old state is added and the new one taken
away. Rows are sorted by age over the cluster once. A step then takes two
passes: one for each part's total, one that starts from the totals of all
higher parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.features import LONG_WORDS, author_base, retention_features
from threadlens.operators.logit import Z_95
from threadlens.operators.threads import posts, replies
from threadlens.session import reliable_checkpoint

TERMS = ["date", "long_post", "is_response", "has_short_response", "has_long_response"]
MAX_STEPS, LONGEST_STEP, CONVERGED = 50, 4.0, 1e-9
#: An average curvature this small in some direction shows that no unique finite optimum exists.
FLAT = 1e-11


def return_spells(versions: DataFrame, long_words: int = LONG_WORDS) -> DataFrame:
    """Per author: ``age`` at which they returned or were last watched, ``returned``, and the ages at their first replies.

    Ages are seconds since the first post. ``answered`` is the age at the first
    reply and ``answered_long`` at the first one of over ``long_words`` words;
    replies without a valid time arrive at no age. ``versions`` carry ``words``.
    """
    p = posts(versions)
    end = p.agg(F.max("created_secs")).scalar()
    by_time = Window.partitionBy("author").orderBy("created_secs", "id")
    second = p.select("author", "created_secs", "id").withColumn("_k", F.row_number().over(by_time)).filter("_k = 2")
    second = second.select("author", F.col("created_secs").alias("_second"))
    arrivals = replies(versions).groupBy(F.col("reply_to").alias("first_post_id")).agg(
        F.min("created_secs").alias("_reply"), F.min(F.when(F.col("words") > long_words, F.col("created_secs"))).alias("_long")
    )
    first = retention_features(author_base(versions), long_words, keep=["first_post_id", "first_post_secs"])
    first = first.select("first_post_id", "first_post_secs", "author", *TERMS[:3])
    a = first.join(second, "author", "left").join(arrivals, "first_post_id", "left")
    start = F.col("first_post_secs")
    return a.select(
        "author", *TERMS[:3],
        (F.coalesce("_second", end) - start).alias("age"),
        F.col("_second").isNotNull().alias("returned"),
        (F.col("_reply") - start).alias("answered"),
        (F.col("_long") - start).alias("answered_long"),
    )


def risk_marks(spells: DataFrame) -> DataFrame:
    """Rows to add up from the highest age down, see the module's text: ``age``, ``sign`` and the terms.

    A return is a row with ``sign`` 0 that comes after all other rows of its
    age. A reply counts from the second after it arrived.
    """
    age, reply, long = F.col("age"), F.col("answered"), F.col("answered_long")
    has_reply, has_long = F.coalesce(reply < age, F.lit(False)), F.coalesce(long < age, F.lit(False))
    none, short, lengthy = (0, 0), (1, 0), (0, 1)

    def mark(when, at, sign: int, state):
        short_now, long_now = state
        return F.when(when, F.struct(at.alias("age"), F.lit(sign).alias("sign"), *[F.lit(s).cast("int").alias(t) for s, t in zip((short_now, long_now), TERMS[3:])]))

    last = ((has_reply & ~has_long), has_long)
    at_once = has_long & (long == reply)
    later_reply, later_long = has_reply & (reply >= 0), has_long & (long >= 0) & ~at_once
    marks = [
        mark(F.lit(True), age, 1, last),
        mark(F.col("returned"), age, 0, last),
        mark(later_reply, reply, 1, none),
        mark(later_reply & at_once, reply, -1, lengthy),
        mark(later_reply & ~at_once, reply, -1, short),
        mark(later_long, long, 1, short),
        mark(later_long, long, -1, lengthy),
    ]
    one = spells.select(*TERMS[:3], F.explode(F.array_compact(F.array(*marks))).alias("_m"))
    return one.select("_m.age", "_m.sign", F.array(*[F.col(t).cast("double") for t in [*TERMS[:3], *[f"_m.{t}" for t in TERMS[3:]]]]).alias("x"))


def _weighted(frame: pd.DataFrame, beta: np.ndarray, mean: np.ndarray, scale: np.ndarray):
    """The rows' terms in standard units, and what each adds to the sums over those at risk."""
    x = (np.stack(frame["x"].to_numpy()) - mean) / scale
    i, j = np.triu_indices(len(beta))
    weight = frame["sign"].to_numpy() * np.exp(x @ beta)
    return x, weight[:, None] * np.column_stack([np.ones(len(x)), x, x[:, i] * x[:, j]])


def _totals(*fit):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, total = None, 0.0
        for frame in frames:
            if len(frame):
                part, total = int(frame["part"].iloc[0]), total + _weighted(frame, *fit)[1].sum(axis=0)
        if part is not None:
            yield pd.DataFrame({"part": [part], "sums": [total.tolist()]})

    return run


def _scores(above: dict[int, np.ndarray], *fit):
    """Per part: the log-likelihood's value, gradient and information, and the number of returns."""
    k = len(fit[0])
    i, j = np.triu_indices(k)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, total = None, 0.0, 0.0
        for frame in frames:
            if not len(frame):
                continue
            if part is None:
                part = int(frame["part"].iloc[0])
                held = above[part]
            x, added = _weighted(frame, *fit)
            at_risk = held + np.cumsum(added, axis=0)
            held = at_risk[-1]
            returns = frame["sign"].to_numpy() == 0
            s, x = at_risk[returns], x[returns]
            mean = s[:, 1 : k + 1] / s[:, :1]
            spread = s[:, k + 1 :] / s[:, :1] - mean[:, i] * mean[:, j]
            value = x @ fit[0] - np.log(s[:, 0])
            total = total + np.concatenate([[value.sum()], (x - mean).sum(axis=0), spread.sum(axis=0), [len(x)]])
        if part is not None:
            yield pd.DataFrame({"part": [part], "sums": [total.tolist()]})

    return run


def fit_hazard(spells: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients of :data:`TERMS` and their standard errors, or None without a unique finite optimum.

    Returns at equal ages are handled by Breslow's method. The driver holds one
    short row per part of the sorted rows.
    """
    marks = risk_marks(spells).repartitionByRange("age").sortWithinPartitions(F.col("age").desc(), F.col("sign") == 0)
    # A checkpoint keeps the parts and the order of their rows.
    marks = reliable_checkpoint(marks.withColumn("part", F.spark_partition_id()))
    k = len(TERMS)
    moments = marks.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(k)], F.count_if(F.col("sign") == 0)).first()
    if not moments[-1]:
        return None
    mean, scale = np.array(moments[:k]), np.array([s or 1.0 for s in moments[k : 2 * k]])
    beta = np.zeros(k)
    for _ in range(MAX_STEPS):
        fit = (beta, mean, scale)
        totals = {r["part"]: np.array(r["sums"]) for r in marks.mapInPandas(_totals(*fit), "part int, sums array<double>").collect()}
        above, running = {}, np.zeros(1 + k + k * (k + 1) // 2)
        for part in sorted(totals, reverse=True):
            above[part], running = running, running + totals[part]
        sums = sum(np.array(r["sums"]) for r in marks.mapInPandas(_scores(above, *fit), "part int, sums array<double>").collect())
        information = np.zeros((k, k))
        information[np.triu_indices(k)] = sums[k + 1 : -1]
        information += np.triu(information, 1).T
        if np.linalg.eigvalsh(information / sums[-1])[0] < FLAT:
            return None
        inverse = np.linalg.inv(information)
        step = inverse @ sums[1 : k + 1]
        longest = float(np.abs(step).max())
        if longest < CONVERGED * (1 + np.abs(beta).max()):
            return (beta + step) / scale, np.sqrt(np.diag(inverse)) / scale
        beta = beta + step * min(1.0, LONGEST_STEP / longest)
    return None


def hazard_terms(spells: DataFrame) -> DataFrame:
    """One row per term: coefficient, error, p-value and hazard ratio with its 95% interval; null without an optimum."""
    found = fit_hazard(reliable_checkpoint(spells))
    rows = [(t, *[None] * 6) for t in TERMS]
    if found is not None:
        rows = [
            (t, b, se, math.erfc(abs(b / se) / math.sqrt(2)), math.exp(b), math.exp(b - Z_95 * se), math.exp(b + Z_95 * se))
            for t, b, se in zip(TERMS, *(v.tolist() for v in found), strict=True)
        ]
    schema = "term string, coefficient double, std_error double, p_value double, hazard_ratio double, ci_low double, ci_high double"
    return spells.sparkSession.createDataFrame(rows, schema)
