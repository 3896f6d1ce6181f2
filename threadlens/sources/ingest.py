"""Loading raw comment dumps: fixed schema, validation and a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.columns import epoch_seconds, seconds_to_timestamp
from threadlens.sources.files import read_comments

INGEST_COLUMNS = [
    "id",
    "retrieved_on",
    "author",
    "created_ts",
    "subreddit",
    "link_id",
    "parent_id",
    "ups",
    "downs",
    "body",
    "problem",
]


# Column holding the text of a dump line that is not a JSON object.
RAW_LINE = "_raw_line"


def validate_comments(raw: DataFrame) -> DataFrame:
    """One row per (id, retrieved_on) with ``created_ts`` and a ``problem`` reason.

    Exact repeated rows collapse. ``problem`` is ``bad_time`` when the
    creation time is not a plain epoch, else ``no_author`` when the author
    is missing, else null (the row is usable). Lines that did not parse
    (text in ``_raw_line``) are kept one by one with ``malformed``.
    """
    created = seconds_to_timestamp(epoch_seconds("created_utc"))
    keys, broken = ["id", "retrieved_on"], F.lit(False)
    if RAW_LINE in raw.columns:
        # A number of its own keeps each broken line apart, so that one pass reads and checks all lines.
        broken = F.col(RAW_LINE).isNotNull()
        raw = raw.withColumn("_line", F.when(broken, F.monotonically_increasing_id()))
        keys.append("_line")
    # Repeats are rare: dealing out the rows first saves sorting them before the shuffle as well as after it.
    rows = raw.repartition(*keys).dropDuplicates(keys).drop("_line")
    rows = rows.withColumn("created_ts", F.when(~broken, created))
    problem = (
        F.when(broken, F.lit("malformed"))
        .when(F.col("created_ts").isNull(), F.lit("bad_time"))
        .when(F.col("author").isNull(), F.lit("no_author"))
    )
    return rows.withColumn("problem", problem)


def ingest_comments(
    spark: SparkSession, paths: str | Sequence[str], output: str
) -> DataFrame:
    """Read dump files (plain or compressed JSON lines), validate, and write them in one pass.

    Usable rows go to ``output/usable=true`` and the others, with their
    reason, to ``output/usable=false`` (both Parquet, all source columns kept;
    a line that is not JSON keeps its text). Returns the parsed records of
    both parts read back, in the ingest columns.
    """
    checked = validate_comments(read_comments(spark, paths, raw_line_column=RAW_LINE))
    checked = checked.withColumn("usable", F.col("problem").isNull())
    checked.write.mode("errorifexists").partitionBy("usable").parquet(output)
    stored = spark.read.schema(checked.schema).parquet(output)
    return stored.filter(F.coalesce("problem", F.lit("")) != "malformed").select(*INGEST_COLUMNS)
