"""Political leaning of each author's first comment.

Two sources: an outside scorer's class-score maps (``leaning_scores``), and a
keyword scorer over ``leaning_lexicon``. Labels are always joined by the
comment key, never by row position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import leaning, threads
from threadlens.plans.common import base_sql, versions
from threadlens.session import new_work_dir, read_table, use_utc
from threadlens.sources.files import read_csv, write_csv


def _firsts(spark: SparkSession, folder: str, fields=("body",), latest: DataFrame | None = None) -> DataFrame:
    p = threads.posts(versions(spark, folder, ["author", *fields]) if latest is None else latest)
    return threads.author_summary(p, fields=list(fields))


def leaning_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's latest score map reduced to its most likely leaning."""
    use_utc(spark)
    return leaning.leaning_winner(read_table(spark, folder, "leaning_scores"))


def users_with_leaning(spark: SparkSession, folder: str) -> DataFrame:
    """The outside scorer's leaning of each author's first comment, by comment key."""
    firsts = _firsts(spark, folder, fields=()).select("author", "first_post_id")
    return leaning.attach_leaning(firsts, leaning_winner(spark, folder))


def leaning_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 leaning columns per author, Conservative the omitted baseline."""
    return leaning.leaning_dummies(users_with_leaning(spark, folder))


def political_leaning(spark: SparkSession, folder: str, output: str | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Keyword-weight leaning of each first comment, exported as CSV with the author key.

    ``output`` defaults to a fresh folder under the checkpoint root; the
    result is read back from the exported file. ``latest`` are the current
    comment versions, if the caller has them already.
    """
    firsts = _firsts(spark, folder, latest=latest).select("author", "first_post_id", F.col("first_post_body").alias("body"))
    labelled = leaning.keyword_leaning(firsts, "author", "body", read_table(spark, folder, "leaning_lexicon"))
    labels = labelled.select("author", "first_post_id", "leaning")
    output = output or new_work_dir(spark, "political_leaning")
    write_csv(labels, output)
    return read_csv(spark, output, "author string, first_post_id string, leaning string")


def hosted_leaning_scores(spark: SparkSession, folder: str, scorer: Callable[[list[str]], list[dict[str, float]]], batch_size: int = 1000) -> DataFrame:
    """Class scores of each first comment from a batch classifier, 1,000 texts per call.

    ``scorer`` takes a list of texts and returns one ``{leaning: probability}``
    map per text, as a hosted classifier's client would.
    """
    firsts = _firsts(spark, folder).select("author", "first_post_id", F.col("first_post_body").alias("body"))
    scored = leaning.score_in_batches(firsts, "body", scorer, batch_size)
    return scored.select("author", "first_post_id", "scores", "leaning")


# ---------------------------------------------------------------- SQL checks

_WINNER = """winner AS (
  SELECT comment_id, scored_at,
         (SELECT k FROM (SELECT unnest(map_keys(scores)) AS k, unnest(map_values(scores)) AS v)
          WHERE v IS NOT NULL ORDER BY v DESC, k LIMIT 1) AS leaning
  FROM leaning_scores
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY scored_at DESC) = 1
)"""

LEANING_WINNER_SQL = "WITH " + _WINNER + "\nSELECT comment_id, scored_at, leaning FROM winner"

USERS_WITH_LEANING_SQL = base_sql(_WINNER) + """
SELECT f.author, f.id AS first_post_id, w.leaning FROM firsts f LEFT JOIN winner w ON w.comment_id = f.id
"""

LEANING_DUMMIES_SQL = base_sql(_WINNER) + """
SELECT f.author,
       CASE WHEN w.leaning = 'Liberal' THEN 1 ELSE 0 END AS is_liberal,
       CASE WHEN w.leaning = 'Libertarian' THEN 1 ELSE 0 END AS is_libertarian,
       CASE WHEN w.leaning = 'Green' THEN 1 ELSE 0 END AS is_green
FROM firsts f LEFT JOIN winner w ON w.comment_id = f.id
"""

POLITICAL_LEANING_SQL = base_sql(
    """lex AS (SELECT lower(trim(term)) AS token, leaning, sum(CAST(weight AS DECIMAL(38,18))) AS weight FROM leaning_lexicon GROUP BY 1, 2)""",
    """toks AS (SELECT author, unnest(regexp_extract_all(lower(coalesce(body, '')), '[\\pL\\pN_]{2,}')) AS token
         FROM firsts)""",
    """sc AS (SELECT t.author, l.leaning, sum(l.weight) AS score FROM toks t JOIN lex l USING (token) GROUP BY 1, 2)""",
    """best AS (SELECT author, leaning FROM sc WHERE score > 0
              QUALIFY row_number() OVER (PARTITION BY author ORDER BY score DESC, leaning) = 1)""",
) + """
SELECT f.author, f.id AS first_post_id, b.leaning FROM firsts f LEFT JOIN best b USING (author)
"""
