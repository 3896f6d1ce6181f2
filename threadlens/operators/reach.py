"""How many different people communities reach, from stored monthly sketches.

A sketch keeps a fixed-size summary of a community's authors in one month.
Sketches merge without counting anyone twice, so new comments are added to the
stored ones, and spans of months are answered, without reading old comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.columns import epoch_seconds, seconds_to_timestamp
from threadlens.sources.tables import merge_by_key

# 2^14 registers: estimates are off by 0.8 % on average. Small counts are exact.
SKETCH_BITS = 14


def monthly_sketches(comments: DataFrame) -> DataFrame:
    """``(subreddit, month, authors)``: a sketch of the authors with a valid comment time in each month."""
    month = F.trunc(seconds_to_timestamp(epoch_seconds("created_utc")), "month")
    active = comments.select("subreddit", month.alias("month"), "author").filter("month IS NOT NULL AND author IS NOT NULL")
    return active.groupBy("subreddit", "month").agg(F.hll_sketch_agg("author", F.lit(SKETCH_BITS)).alias("authors"))


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("subreddit", "month").agg(F.hll_union_agg("authors").alias("authors"))


def add_comments(spark: SparkSession, path: str, comments: DataFrame, update: str | None = None) -> None:
    """Merge a batch of comments into the sketches stored at ``path``. The order of batches and repeats don't matter."""
    merge_by_key(spark, path, monthly_sketches(comments), "subreddit", _merged, update=update)


def reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated different authors of each community within the ``months`` up to each month with an active author."""
    spread = sketches.select("subreddit", F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month"), "authors")
    spread = spread.join(sketches.select("subreddit", "month"), ["subreddit", "month"], "left_semi")
    counts = _merged(spread).select("subreddit", "month", F.hll_sketch_estimate("authors").alias(f"authors_{months}m"))
    return counts.withColumn("month", F.date_format("month", "yyyy-MM"))
