"""Shared inputs of the named jobs, and the SQL building blocks of their checks.

A job takes the folder holding the Parquet tables and returns a DataFrame.
The ``*_SQL`` constants next to each job state the same result in plain SQL
(DuckDB dialect) over views named after the tables; the test suite runs both
and compares them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import threads
from threadlens.session import read_table, use_utc


def comments(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "comments")


def versions(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every comment, pruned to ``columns``, with parsed times."""
    return threads.comment_versions(comments(spark, folder), columns)


# Columns most per-author jobs need from the dump.
THREAD_COLUMNS = ["author", "subreddit", "link_id", "parent_id", "ups", "downs", "body"]


def base_sql(*ctes: str) -> str:
    """``WITH`` clause of the shared comment CTEs followed by extra ones."""
    return "WITH " + ",\n".join([CTE_LATEST, CTE_TIMED, CTE_POSTS, CTE_FIRSTS, CTE_REPLY, *ctes])


# Latest crawl of each comment.
CTE_LATEST = """latest AS (
  SELECT * FROM comments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
)"""

# Epoch seconds: trimmed text of digits only, else null.
CTE_TIMED = """timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(created_utc), '[0-9]+')
              THEN TRY_CAST(trim(created_utc) AS BIGINT) END AS secs
  FROM latest
)"""

CTE_POSTS = """posts AS (
  SELECT * FROM timed WHERE author IS NOT NULL AND secs IS NOT NULL
)"""

CTE_FIRSTS = """firsts AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY author ORDER BY secs, id) = 1
)"""

CTE_REPLY = """reply AS (
  SELECT *, substr(parent_id, 4) AS reply_to FROM timed WHERE starts_with(parent_id, 't1_')
)"""

# Word count: runs of characters other than Unicode white space and 0x1c-0x1f.
WC = "len(regexp_extract_all(coalesce({0}, ''), '[^\\t\\n\\x0b\\f\\r \\x{{85}}\\pZ\\x1c-\\x1f]+'))"


def wc(expr: str) -> str:
    return WC.format(expr)


def ts(expr: str) -> str:
    """SQL timestamp (UTC wall clock) of an epoch-seconds expression."""
    return f"make_timestamp(({expr}) * 1000000)"


# Per author: first post, reply statistics, post count and the 19 features.
CTE_FEATURES = (
    """totals AS (SELECT author, count(*) AS total_posts FROM posts GROUP BY author),
rstats AS (
  SELECT reply_to, count(*) AS n, avg(ups) AS avg_ups, avg(w) AS avg_words, max(w) AS max_words
  FROM (SELECT reply_to, ups, """
    + wc("body")
    + """ AS w FROM reply) GROUP BY reply_to
),
feat AS (
  SELECT f.author,
         t.total_posts > 1 AS multi_post,
         coalesce(f.ups, 0) AS ups,
         CASE WHEN coalesce(f.ups, 0) > 0 THEN 1 ELSE 0 END AS has_ups,
         (f.secs - 1167609600) / 86400.0 AS date,
         CASE WHEN isodow("""
    + ts("f.secs")
    + """) = 2 THEN 1 ELSE 0 END AS tues,
         CASE WHEN isodow("""
    + ts("f.secs")
    + """) = 3 THEN 1 ELSE 0 END AS wed,
         CASE WHEN isodow("""
    + ts("f.secs")
    + """) = 4 THEN 1 ELSE 0 END AS thurs,
         CASE WHEN isodow("""
    + ts("f.secs")
    + """) = 5 THEN 1 ELSE 0 END AS fri,
         CASE WHEN isodow("""
    + ts("f.secs")
    + """) = 6 THEN 1 ELSE 0 END AS sat,
         CASE WHEN isodow("""
    + ts("f.secs")
    + """) = 7 THEN 1 ELSE 0 END AS sun,
         CAST(hour("""
    + ts("f.secs")
    + """) * 60 + minute("""
    + ts("f.secs")
    + """) AS INTEGER) AS time_of_day,
         CAST(dayofyear("""
    + ts("f.secs")
    + """) AS INTEGER) AS day_of_year,
         coalesce(s.n, 0) AS responses_total,
         coalesce(s.avg_ups, 0.0) AS responses_ups_avg,
         coalesce(s.avg_words, 0.0) AS responses_avg_word_ct,
         CASE WHEN s.n > 0 AND s.max_words <= 20 THEN 1 ELSE 0 END AS has_short_response,
         CASE WHEN s.n > 0 AND s.max_words > 20 THEN 1 ELSE 0 END AS has_long_response,
         CAST("""
    + wc("f.body")
    + """ AS INTEGER) AS word_count,
         CASE WHEN """
    + wc("f.body")
    + """ > 20 THEN 1 ELSE 0 END AS long_post,
         CASE WHEN substr(f.parent_id, 1, 2) = 't1' THEN 1 ELSE 0 END AS is_response,
         CASE WHEN s.n IS NULL THEN 'none' WHEN s.max_words <= 20 THEN 'short' ELSE 'long' END
           AS response_class,
         f.secs AS first_secs, f.subreddit AS first_subreddit, f.id AS first_post_id,
         f.body AS first_post_body, f.ups AS first_post_ups, t.total_posts
  FROM firsts f JOIN totals t USING (author) LEFT JOIN rstats s ON s.reply_to = f.id
)"""
)


def features_sql(select: str) -> str:
    """SQL over the per-author feature CTE ``feat``."""
    return base_sql(CTE_FEATURES) + "\n" + select
