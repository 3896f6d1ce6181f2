"""Reproducible sampling, class balancing, hold-out splits and folds.

Every draw is a pure function of a key, :func:`unit_hash`, so a sample is
the same under any partitioning, row order or rerun, and is a plain filter
that Spark evaluates inside the scan's stage. Only tables with one row per
class (at most a handful of rows) are ever broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.columns import unit_hash


def bernoulli_sample(
    df: DataFrame, key: str | None, fraction: float, salt: str = "sample", seed: int = 42
) -> DataFrame:
    """Rows whose key hashes below ``fraction``: a Bernoulli sample by key.

    Without a key, Spark's seeded row sampler is used; that sample depends
    on the partitioning, a keyed one does not.
    """
    if key is None:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return df.filter(unit_hash(salt, key) < F.lit(float(fraction)))


def stratified_sample(
    df: DataFrame, key: str | None, label: str, rates: Mapping[object, float], salt: str = "stratified", seed: int = 42
) -> DataFrame:
    """Rows kept at a fixed rate per class of ``label``; classes not listed are dropped.

    Without a key, Spark's seeded ``sampleBy`` is used.
    """
    if key is None:
        return df.sampleBy(label, {k: float(v) for k, v in rates.items()}, seed=seed)
    u = unit_hash(salt, key)
    cond = F.lit(False)
    for cls, rate in rates.items():
        cond = cond | ((F.col(label) == F.lit(cls)) & (u < F.lit(float(rate))))
    return df.filter(cond)


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Class sizes and the keep rate ``smallest / size`` that would balance them.

    The window runs over the grouped table, one row per class.
    """
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("authors"))
    smallest = F.min("authors").over(Window.partitionBy(F.lit(0)))
    return sizes.withColumn("keep_rate", smallest / F.col("authors"))


def balanced_sample(df: DataFrame, key: str, label: str, classes: int = 2, salt: str = "balance") -> DataFrame:
    """Keep the smaller class whole and thin the others to its size in expectation.

    With fewer than ``classes`` classes present nothing is kept. The class
    sizes come from one grouped count and are broadcast (one row per class).
    """
    rates = (
        class_balance(df, label)
        .withColumn("_classes", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
        .select(
            label,
            F.when(F.col("_classes") >= classes, F.col("keep_rate")).otherwise(F.lit(0.0)).alias("_rate"),
        )
    )
    kept = df.join(F.broadcast(rates), label).filter(unit_hash(salt, key) < F.col("_rate"))
    return kept.drop("_rate")


def hash_split(df: DataFrame, key: str, test: float = 0.3, salt: str = "split") -> DataFrame:
    """Add ``is_test``: the key hashes below ``test`` (a share in expectation)."""
    return df.withColumn("is_test", unit_hash(salt, F.col(key).cast("string")) < F.lit(float(test)))


def stratified_folds(
    df: DataFrame, key: str, label: str, k: int = 5, salt: str = "fold", buckets: int = 4096
) -> DataFrame:
    """Add ``fold``: within each class, rows ordered by (u, key), numbered from 0, mod ``k``.

    The numbering is exact without a window over a whole class. The hash
    ``u`` is uniform, so its range is cut into ``buckets`` slices of about
    equal size; rows are numbered within (class, slice) and shifted by the
    rows of the same class in earlier slices. The per-slice counts are a
    table of at most ``classes * buckets`` rows, so their running sum and
    the broadcast back are bounded whatever the input size.
    """
    u = unit_hash(salt, key)
    keyed = df.withColumn("_u", u).withColumn(
        "_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int")
    )
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(label, "_b").orderBy("_u", key)
    numbered = keyed.withColumn("_i", F.row_number().over(local) - 1)
    out = numbered.join(F.broadcast(offsets), [label, "_b"])
    return out.withColumn("fold", F.pmod(F.col("_off") + F.col("_i"), F.lit(k)).cast("int")).drop(
        "_u", "_b", "_i", "_off"
    )
