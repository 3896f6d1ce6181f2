"""Reports over the per-author tables: rates, crosstabs, bins and histograms.

Every report is a grouped aggregate over one row per author. Group counts
are combined map-side, and the small per-group totals needed for shares are
computed with a window over the already-aggregated rows, never over authors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.columns import cut

# Right-closed bin edges of first-comment length in words.
WORD_EDGES = [0, 50, 100, 150, 200, 800]
# Right-closed bin edges of first-comment upvotes.
UPS_EDGES = [-100, -0.5, 0.5, 10, 100, 1000]


def return_by_class(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """One-time and returning counts, total and return rate per group.

    ``rows`` has a boolean ``returning`` column and the ``by`` columns.
    """
    return (
        rows.groupBy(*by)
        .agg(
            F.count_if(~F.col("returning")).alias("one_time"),
            F.count_if(F.col("returning")).alias("returning"),
        )
        .withColumn("authors", F.col("one_time") + F.col("returning"))
        .withColumn("return_rate", F.col("returning") / F.col("authors"))
    )


def retention_by_response(classified: DataFrame) -> DataFrame:
    """Share of authors who return, by the reply class of their first comment."""
    return return_by_class(classified, ["response_class"])


def label_crosstab(rows: DataFrame, row: str, label: str = "multi_post") -> DataFrame:
    """Counts of every (row value, label value) cell, empty cells as 0, with row shares.

    Both label values appear for every row value that occurs.
    """
    g = rows.groupBy(row).agg(
        F.count_if(~F.col(label)).alias("_f"), F.count_if(F.col(label)).alias("_t")
    )
    cells = g.select(
        row,
        F.explode(
            F.array(
                F.struct(F.lit(False).alias(label), F.col("_f").alias("authors")),
                F.struct(F.lit(True).alias(label), F.col("_t").alias("authors")),
            )
        ).alias("_c"),
        (F.col("_f") + F.col("_t")).alias("_total"),
    )
    return cells.select(
        row,
        F.col(f"_c.{label}").alias(label),
        F.col("_c.authors").alias("authors"),
        (F.col("_c.authors") / F.col("_total")).alias("_share"),
    )


def binned_label_share(rows: DataFrame, column: str, edges: Sequence[float], label: str = "multi_post") -> DataFrame:
    """Label shares within right-closed bins of ``column``; values outside every bin are left out."""
    binned = rows.withColumn("bin", cut(column, edges)).filter(F.col("bin").isNotNull())
    cells = label_crosstab(binned, "bin", label).withColumnRenamed("_share", "share")
    bounds = _bin_bounds(edges)
    return cells.join(F.broadcast(bounds(rows.sparkSession)), "bin").select(
        "bin", "lo", "hi", label, "authors", "share"
    )


def _bin_bounds(edges: Sequence[float]):
    def make(spark):
        rows = [(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))]
        return spark.createDataFrame(rows, "bin int, lo double, hi double")

    return make


def response_share_by_bin(rows: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Per right-closed bin of ``column``: authors, those with replies, and their share."""
    binned = rows.withColumn("bin", cut(column, edges)).filter(F.col("bin").isNotNull())
    g = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("authors"),
        F.count_if(F.col("responses_total") > 0).alias("with_responses"),
    )
    bounds = _bin_bounds(edges)(rows.sparkSession)
    return g.join(F.broadcast(bounds), "bin").select(
        "bin",
        "lo",
        "hi",
        "authors",
        "with_responses",
        (F.col("with_responses") / F.col("authors")).alias("response_share"),
    )


def flag_rates(features: DataFrame) -> DataFrame:
    """Share of authors with each first-comment flag, and of any reply (short + long)."""
    g = features.agg(
        F.avg("has_ups").alias("has_ups"),
        F.avg(F.when(F.col("responses_total") > 0, 1).otherwise(0)).alias("has_responses"),
        F.avg("has_short_response").alias("has_short_response"),
        F.avg("has_long_response").alias("has_long_response"),
        F.avg("long_post").alias("long_post"),
        F.avg("is_response").alias("is_response"),
    )
    return g.select(
        "has_ups",
        "has_responses",
        "has_short_response",
        "has_long_response",
        (F.col("has_short_response") + F.col("has_long_response")).alias("any_response"),
        "long_post",
        "is_response",
    )


def upvote_rate_by_flag(features: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Share of first comments with an upvote, for each value of each flag.

    The flags are unpivoted into (flag, value) rows so one grouped aggregate
    serves all of them.
    """
    stacked = features.select(
        "has_ups",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("int").alias("flag_value")) for f in flags])
        ).alias("_f"),
    )
    return stacked.groupBy(F.col("_f.flag").alias("flag"), F.col("_f.flag_value").alias("flag_value")).agg(
        F.count(F.lit(1)).alias("authors"), F.avg("has_ups").alias("has_ups_share")
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max], the last bin closed.

    A constant column is widened to [v - 0.5, v + 0.5]. The range is one row,
    computed inside the query; every bin, empty ones included, is reported,
    and a table without values has none.
    """
    low, high = F.min(column).cast("double"), F.max(column).cast("double")
    margin = F.when(low == high, 0.5).otherwise(0.0)
    span = values.agg(F.struct((low - margin).alias("lo"), (high + margin).alias("hi"))).scalar()
    start, width = F.col("_span.lo"), (F.col("_span.hi") - F.col("_span.lo")) / bins
    idx = F.least(F.floor((F.col(column) - start) / width) + 1, F.lit(bins)).cast("int")
    counted = values.withColumn("_span", span).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("authors"))
    grid = values.sparkSession.range(1, bins + 1, numPartitions=1).select(F.col("id").cast("int").alias("bin"), span.alias("_span"))
    grid = grid.filter(start.isNotNull()).select(
        "bin",
        (start + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_span.hi")).otherwise(start + F.col("bin") * width).alias("hi"),
    )
    return grid.join(counted, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("authors", F.lit(0)).cast("long").alias("authors")
    )


def crosstab(df: DataFrame, row: str, col: str, values: Sequence | None = None) -> DataFrame:
    """Contingency counts of ``row`` against ``col``, 0 in empty cells.

    Pass ``values`` (the column levels) when known, so Spark need not find
    them with an extra job.
    """
    g = df.groupBy(row)
    g = g.pivot(col, list(values)) if values is not None else g.pivot(col)
    out = g.count()
    return out.fillna(0, [c for c in out.columns if c != row])


def preview(df: DataFrame, n: int = 20, order: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, score: str, k: int = 30, key: str | None = None) -> DataFrame:
    """The ``k`` rows with the highest ``score``, ties broken by ``key``."""
    order = [F.col(score).desc()] + ([F.col(key)] if key else [])
    return df.orderBy(*order).limit(k)


def union_cohorts(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates; missing columns are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def attach_labels(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Add externally computed labels by key (left join), never by row position."""
    return df.join(labels, key, "left")
