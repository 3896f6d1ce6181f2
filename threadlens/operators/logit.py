"""Unpenalised logistic regressions by Newton's method, one or very many at once.

A pass over the rows adds up each fit's gradient and information matrix: every
task sums its own rows per fit, and only these sums are shuffled. So thousands
of fits take as many passes as one, and a fit that holds a large share of all
rows is spread over all tasks.

Not every data set has a unique finite optimum: a constant feature, a single
class, or features that separate the classes leave none. Then the information
matrix is singular, or Newton's steps go on in a direction that makes no row's
outcome less likely. The statistics of such a fit are null.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.session import reliable_checkpoint

# Two-sided 95% quantile of the standard normal.
Z_95 = 1.959964
MAX_STEPS, LONGEST_STEP = 50, 4.0
#: A step this small ends a fit. An average curvature this small in some direction shows that no optimum exists, and so
#: does a step that lowers no row's margin by more than this share of the largest gain.
CONVERGED, FLAT, HARMLESS = 1e-9, 1e-13, 1e-6
#: Fits whose sums a task holds before it hands them on.
HELD_FITS = 5_000

_FIT = ["fit", "mean", "scale", "beta", "move", "log_likelihood", "covariance", "state"]
_FIT_TYPES = "mean array<double>, scale array<double>, beta array<double>, move array<double>, log_likelihood double, covariance array<double>, state string"


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sums of two sets of rows. The last two entries are the least and the largest change of a margin."""
    return np.concatenate([a[:-2] + b[:-2], [min(a[-2], b[-2]), max(a[-1], b[-1])]])


def _sums(features: int):
    """Sum gradient, information matrix and log-likelihood per fit, over the rows of a task."""
    upper = np.triu_indices(features + 1)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"fit": list(held), "sums": [s.tolist() for s in held.values()]})

        for frame in frames:
            fit, names = pd.factorize(frame["fit"], use_na_sentinel=False)
            first = np.unique(fit, return_index=True)[1]
            beta, move, mean, scale = (np.stack(frame[c].to_numpy()[first]) for c in ("beta", "move", "mean", "scale"))
            x = (np.stack(frame["x"].to_numpy()) - mean[fit]) / scale[fit]
            x = np.column_stack([x, np.ones(len(x))])
            sign = np.where(frame["y"].to_numpy(bool), 1.0, -1.0)
            margin = sign * (x * beta[fit]).sum(axis=1)
            # Written so that tiny residuals of well separated rows keep their digits.
            wrong = np.exp(-np.logaddexp(0, margin))
            weight = wrong * np.exp(-np.logaddexp(0, -margin))
            columns = [sign * wrong * x[:, i] for i in range(features + 1)]
            columns += [weight * x[:, i] * x[:, j] for i, j in zip(*upper)]
            columns += [-np.logaddexp(0, -margin), np.ones(len(x))]
            sums = np.stack([np.bincount(fit, c, len(names)) for c in columns], axis=1)
            gains = pd.Series(sign * (x * move[fit]).sum(axis=1)).groupby(fit).agg(["min", "max"])
            for name, one in zip(names, np.column_stack([sums, gains])):
                held[name] = merged(held[name], one) if name in held else one
            if len(held) > HELD_FITS:
                yield rows()
                held.clear()
        if held:
            yield rows()

    return run


def newton_step(sums: np.ndarray, beta: np.ndarray) -> tuple[np.ndarray, float, list[float] | None, str]:
    """The next coefficients, the log-likelihood and inverse information at ``beta``, and how the fit stands."""
    k = len(beta)
    gradient, rest, (log_likelihood, n, loss, gain) = sums[:k], sums[k:-4], sums[-4:].tolist()
    information = np.zeros((k, k))
    information[np.triu_indices(k)] = rest
    information += np.triu(information, 1).T
    if np.linalg.eigvalsh(information / n)[0] < FLAT or (gain > 0 and loss >= -HARMLESS * gain):
        return beta, log_likelihood, None, "none"
    inverse = np.linalg.inv(information)
    step = inverse @ gradient
    longest = float(np.abs(step).max())
    state = "done" if longest < CONVERGED * (1 + np.abs(beta).max()) else "open"
    return beta + step * min(1.0, LONGEST_STEP / max(longest, 1e-300)), log_likelihood, inverse.ravel().tolist(), state


def _statistics(features: int):
    """Turn finished fits back to the features' own units, with errors and p-values."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for r in frame.itertuples(index=False):
                if r.state != "done":
                    out.append((r.fit, None, None, None, None))
                    continue
                back = np.diag([*(1 / np.asarray(r.scale)), 1.0])
                back[-1, :-1] = -np.asarray(r.mean) / np.asarray(r.scale)
                b = back @ np.asarray(r.beta)
                se = np.sqrt(np.diag(back @ np.asarray(r.covariance).reshape(features + 1, -1) @ back.T))
                p = [math.erfc(abs(z) / math.sqrt(2)) for z in b / se]
                out.append((r.fit, b.tolist(), se.tolist(), p, r.log_likelihood))
            yield pd.DataFrame(out, columns=["fit", "coefficients", "std_errors", "p_values", "log_likelihood"])

    return run


def fit_logits(rows: DataFrame, by: str, label: str, features: Sequence[str]) -> DataFrame:
    """A logistic regression of ``label`` on ``features``, with an intercept, for every value of ``by``.

    Returns ``by`` and, in the order of the features with the intercept last,
    the arrays ``coefficients``, ``std_errors`` and ``p_values``, and the
    ``log_likelihood``; all null where no unique finite optimum exists. The
    rows are read once per step, so hand in a stored table.
    """
    k = len(features)
    kind = rows.schema[by].dataType.simpleString()
    data = rows.select(F.col(by).alias("fit"), F.col(label).alias("y"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    stats = rows.groupBy(F.col(by).alias("fit")).agg(
        F.array(*[F.avg(F.col(f).cast("double")) for f in features]).alias("mean"),
        F.array(*[F.stddev_pop(F.col(f).cast("double")) for f in features]).alias("scale"),
        F.array(*[F.min(f) != F.max(f) for f in [label, *features]]).alias("_varies"),
    )
    fits = stats.select(
        "fit", "mean", "scale",
        F.array_repeat(F.lit(0.0), k + 1).alias("beta"),
        F.array_repeat(F.lit(0.0), k + 1).alias("move"),
        F.lit(None).cast("double").alias("log_likelihood"),
        F.lit(None).cast("array<double>").alias("covariance"),
        F.when(F.array_contains("_varies", False), "none").otherwise("open").alias("state"),
    )
    fits = reliable_checkpoint(fits)

    def improve(key, sums: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        r = old.iloc[0]
        beta, log_likelihood, inverse, state = newton_step(reduce(merged, sums["sums"]), r["beta"])
        return pd.DataFrame([(r["fit"], r["mean"], r["scale"], beta, beta - r["beta"], log_likelihood, inverse, state)], columns=_FIT)

    finished = [fits.filter("state <> 'open'")]
    for _ in range(MAX_STEPS):
        fits = fits.filter("state = 'open'")
        if fits.isEmpty():
            break
        sums = data.join(fits.select("fit", "beta", "move", "mean", "scale"), "fit").mapInPandas(_sums(k), f"fit {kind}, sums array<double>")
        fits = reliable_checkpoint(sums.groupBy("fit").cogroup(fits.groupBy("fit")).applyInPandas(improve, f"fit {kind}, {_FIT_TYPES}"))
        finished.append(fits.filter("state <> 'open'"))
    finished.append(fits.filter("state = 'open'"))
    every = finished[0]
    for more in finished[1:]:
        every = every.unionByName(more)
    arrays = "coefficients array<double>, std_errors array<double>, p_values array<double>, log_likelihood double"
    return every.mapInPandas(_statistics(k), f"fit {kind}, {arrays}").withColumnRenamed("fit", by)


def fit_one(rows: DataFrame, label: str, features: Sequence[str]):
    """One regression over all rows: coefficients, errors, p-values and log-likelihood, or None without a unique finite optimum.

    Each task's sums are added on the driver: one short row per task and step.
    """
    columns = [F.col(f).cast("double") for f in features]
    varies = rows.agg(*[F.min(f) != F.max(f) for f in [label, *features]]).first()
    if not all(varies):
        return None
    k = len(features)
    moments = rows.agg(F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))).first()
    mean, scale = map(np.asarray, moments)
    data = rows.select(F.lit(0).alias("fit"), F.col(label).alias("y"), F.array(*columns).alias("x"))
    beta = move = np.zeros(k + 1)
    for _ in range(MAX_STEPS):
        known = {"beta": beta, "move": move, "mean": mean, "scale": scale}
        asked = data.select("*", *[F.array(*[F.lit(float(v)) for v in vs]).alias(c) for c, vs in known.items()])
        parts = [np.asarray(r["sums"]) for r in asked.mapInPandas(_sums(k), "fit int, sums array<double>").collect()]
        new, log_likelihood, inverse, state = newton_step(reduce(merged, parts), beta)
        beta, move = new, new - beta
        if state != "open":
            break
    fit = pd.DataFrame([(0, mean, scale, beta, move, log_likelihood, inverse, state)], columns=_FIT)
    found = next(iter(_statistics(k)([fit]))).iloc[0]
    return None if found["coefficients"] is None else found
