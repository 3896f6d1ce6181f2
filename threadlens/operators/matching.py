"""Comparison of authors with the most similar ones who differ in one respect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECS = 86400


def nearest_controls(rows: DataFrame, treated: str, same: Sequence[str], at: str, fields: Sequence[str]) -> DataFrame:
    """For each row with ``treated`` = 1, the row with 0 that agrees in ``same`` and is nearest in ``at``.

    ``at`` holds whole seconds. Ties go to the earlier row, then to the smaller
    ``fields``. Returns the treated rows with ``match``, a struct of ``at`` and
    ``fields``, or null where no row agrees. A row may be the match of many.

    There may be very few different values of ``same``, so no task takes all
    rows that agree. One control is kept per second, and seconds are compared
    within days; what lies nearest outside a day comes from one row per day.
    """
    keys = [*same, "_day"]
    control = F.min(F.when(F.col(treated) == 0, F.struct(F.col(at), *fields)))
    seconds = rows.withColumn("_day", F.floor(F.col(at) / BUCKET_SECS)).groupBy(*keys, at).agg(control.alias("_c"), F.max(treated).alias("_asked"))

    days = seconds.groupBy(*keys).agg(F.min("_c").alias("_first"), F.max("_c").alias("_last"))
    by_day = Window.partitionBy(*same).orderBy("_day")
    days = days.select(
        *keys,
        F.last("_last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    by_second = Window.partitionBy(*keys).orderBy(at)
    near = seconds.select(
        *keys, at, "_asked",
        F.last("_c", ignorenulls=True).over(by_second.rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
        F.first("_c", ignorenulls=True).over(by_second.rowsBetween(0, Window.unboundedFollowing)).alias("_after"),
    )
    near = near.filter("_asked = 1").join(days, keys)
    before, after = F.coalesce("_before", "_earlier"), F.coalesce("_after", "_later")
    take_after = before.isNull() | (after[at] - F.col(at) < F.col(at) - before[at])
    found = near.select(*same, at, F.when(take_after, after).otherwise(before).alias("match"))
    return rows.filter(F.col(treated) == 1).join(found, [*same, at], "left")
