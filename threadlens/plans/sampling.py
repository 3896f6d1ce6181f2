"""Sampling jobs: reproducible author samples, class balance, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from threadlens.operators import sampling, threads
from threadlens.plans.common import THREAD_COLUMNS, base_sql, features_sql, versions
from threadlens.schemas import USERS
from threadlens.session import new_work_dir, read_table, use_utc
from threadlens.sources.files import read_users, write_by_class

# Keep rates per class of the stratified sample: one-time, returning.
STRATIFIED_RATES = {False: 0.0996, True: 0.0432}


def author_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per author with a post: ``total_posts`` and ``multi_post`` (a number comparison)."""
    p = threads.posts(versions(spark, folder, ["author"]))
    g = p.groupBy("author").agg(F.count(F.lit(1)).alias("total_posts"))
    return g.withColumn("multi_post", F.col("total_posts") > 1)


def user_sample(spark: SparkSession, folder: str, fraction: float = 0.10) -> DataFrame:
    """A 10% Bernoulli sample of authors, the same under any partitioning or rerun."""
    s = sampling.bernoulli_sample(author_totals(spark, folder), "author", fraction, salt="sample")
    return s.select("author", "total_posts", "multi_post")


def stratified_user_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Authors kept at 9.96% if one-time and 4.32% if returning."""
    s = sampling.stratified_sample(
        author_totals(spark, folder), "author", "multi_post", STRATIFIED_RATES, salt="stratified"
    )
    return s.select("author", "total_posts", "multi_post")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the one-time and returning classes and the keep rate that balances them."""
    return sampling.class_balance(author_totals(spark, folder), "multi_post").select(
        "multi_post", "authors", "keep_rate"
    )


def balanced_users(spark: SparkSession, folder: str, fraction: float = 0.10) -> DataFrame:
    """Kept authors: a 10% sample, the larger class thinned to the smaller one."""
    sampled = sampling.bernoulli_sample(author_totals(spark, folder), "author", fraction, salt="sample")
    return sampling.balanced_sample(sampled, "author", "multi_post", salt="balance")


def balanced_user_sample(
    spark: SparkSession, folder: str, output: str | None = None, fraction: float = 0.10
) -> DataFrame:
    """Write the kept users' full records, one folder per class, and return the kept authors.

    ``output`` defaults to a fresh folder under the session's checkpoint
    root. The returned rows are read back from the written files, so the
    result is what was stored.
    """
    output = output or new_work_dir(spark, "balanced_user_sample")
    kept = balanced_users(spark, folder, fraction).select("author", "multi_post")
    users = threads.user_pivot(versions(spark, folder, THREAD_COLUMNS), only=kept)
    records = users.withColumn("multi_post", F.col("total_posts") > 1)
    write_by_class(records, "multi_post", output)
    back = read_users(spark, output, StructType([*USERS.fields, StructField("multi_post", BooleanType())]))
    return back.select("author", "multi_post", "total_posts")


def train_test_split(spark: SparkSession, folder: str, test: float = 0.3) -> DataFrame:
    """70/30 hold-out of the labelled corpus by a hash of each id."""
    use_utc(spark)
    corpus = read_table(spark, folder, "sentiment_corpus").select("id", "polarity").dropDuplicates(["id"])
    split = sampling.hash_split(corpus, "id", test, salt="split")
    return split.select("id", "polarity", (F.col("polarity") == 4).alias("pos"), "is_test")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every author of the model table in one of ``k`` folds, balanced within each class."""
    return sampling.stratified_folds(author_totals(spark, folder), "author", "multi_post", k, salt="fold").select(
        "author", "multi_post", "fold"
    )


# ---------------------------------------------------------------- SQL checks


def u_sql(salt: str, key: str) -> str:
    """The keyed hash in SQL: first 8 hex digits of md5(salt:key) over 2^32."""
    return f"(('0x' || substr(md5('{salt}:' || {key}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


_TOTALS = base_sql() + """,
totals AS (SELECT author, count(*) AS total_posts, count(*) > 1 AS multi_post FROM posts GROUP BY author)
"""

USER_SAMPLE_SQL = _TOTALS + f"""
SELECT author, total_posts, multi_post FROM totals WHERE {u_sql('sample', 'author')} < 0.10
"""

STRATIFIED_USER_SAMPLE_SQL = _TOTALS + f"""
SELECT author, total_posts, multi_post FROM totals
WHERE {u_sql('stratified', 'author')} < CASE WHEN multi_post THEN 0.0432 ELSE 0.0996 END
"""

CLASS_BALANCE_SQL = _TOTALS + """
SELECT multi_post, count(*) AS authors,
       min(count(*)) OVER () / count(*) AS keep_rate
FROM totals GROUP BY multi_post
"""

BALANCED_USER_SAMPLE_SQL = _TOTALS.rstrip() + f""",
sampled AS (SELECT * FROM totals WHERE {u_sql('sample', 'author')} < 0.10),
sizes AS (SELECT multi_post, count(*) AS n FROM sampled GROUP BY multi_post),
rates AS (
  SELECT multi_post,
         CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN 0.0
              ELSE (SELECT min(n) FROM sizes) / n END AS rate
  FROM sizes
)
SELECT s.author, s.multi_post, s.total_posts
FROM sampled s JOIN rates r USING (multi_post)
WHERE {u_sql('balance', 's.author')} < r.rate
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT id, polarity, polarity = 4 AS pos, {u_sql('split', 'CAST(id AS VARCHAR)')} < 0.3 AS is_test
FROM (SELECT DISTINCT id, polarity FROM sentiment_corpus)
"""

STRATIFIED_FOLDS_SQL = features_sql(
    f"""SELECT author, multi_post,
       CAST((row_number() OVER (PARTITION BY multi_post ORDER BY {u_sql('fold', 'author')}, author) - 1) % 5
            AS INTEGER) AS fold
FROM feat"""
)
