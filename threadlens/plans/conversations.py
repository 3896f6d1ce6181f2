"""Jobs over whole conversations: reply trees, who greets newcomers, which threads draw them, and whose words others take up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import conversations, influence
from threadlens.plans.common import base_sql, versions
from threadlens.session import read_table


def conversation_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Where each comment's conversation began, how deep the comment sits and how much it set off."""
    return conversations.conversation_trees(versions(spark, folder, ["parent_id"]))


def newcomer_greeters(spark: SparkSession, folder: str) -> DataFrame:
    """Members who answer first comments, and how many of those they greeted posted again."""
    return conversations.newcomer_greeters(versions(spark, folder, ["author", "parent_id"]))


def newcomer_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Threads by the first comments they drew, and the share of those authors who posted again."""
    return conversations.newcomer_threads(versions(spark, folder, ["author", "link_id"]), read_table(spark, folder, "links"))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Members around whom discussion turns: replies from influential members count for more."""
    return influence.author_influence(versions(spark, folder, ["author", "parent_id"]))


# ---------------------------------------------------------------- SQL checks

# A chain longer than the table runs in a circle.
CONVERSATION_TREES_SQL = """WITH RECURSIVE latest AS (
  SELECT id, parent_id FROM comments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
ups AS (
  SELECT c.id, p.id AS up, coalesce(starts_with(c.parent_id, 't3_'), false) AS thread
  FROM latest c LEFT JOIN latest p ON starts_with(c.parent_id, 't1_') AND p.id = substr(c.parent_id, 4)
),
tree AS (
  SELECT id, id AS top_id, 0 AS depth, thread AS complete FROM ups WHERE up IS NULL
  UNION ALL
  SELECT u.id, t.top_id, t.depth + 1, t.complete FROM ups u JOIN tree t ON u.up = t.id
),
above AS (
  SELECT t.id, u.up FROM tree t JOIN ups u USING (id) WHERE u.up IS NOT NULL
  UNION ALL
  SELECT a.id, u.up FROM above a JOIN ups u ON u.id = a.up WHERE u.up IS NOT NULL
),
below AS (SELECT up AS id, count(*) AS descendants FROM above GROUP BY up)
SELECT l.id, t.top_id, CAST(t.depth AS BIGINT) AS depth,
       CASE WHEN t.id IS NOT NULL THEN coalesce(b.descendants, 0) END AS descendants, t.complete
FROM latest l LEFT JOIN tree t USING (id) LEFT JOIN below b USING (id)"""

NEWCOMER_GREETERS_SQL = base_sql(
    """lasts AS (SELECT author, max(secs) AS last_secs FROM posts GROUP BY author),
ties AS (
  SELECT p.author AS greeter, f.author AS newcomer, min(p.secs) AS greeted, any_value(l.last_secs) AS last_secs
  FROM posts p JOIN firsts f ON p.parent_id = 't1_' || f.id JOIN lasts l ON l.author = f.author
  WHERE p.author <> f.author GROUP BY 1, 2
)"""
) + """
SELECT greeter, count(*) AS newcomers, count(*) FILTER (WHERE last_secs > greeted) AS returned,
       count(*) FILTER (WHERE last_secs > greeted) / count(*) AS return_rate
FROM ties GROUP BY greeter"""

NEWCOMER_THREADS_SQL = base_sql(
    """totals AS (SELECT author, count(*) AS n FROM posts GROUP BY author),
news AS (
  SELECT link_id, count(*) AS newcomers, count(*) FILTER (WHERE n > 1) AS returned
  FROM firsts JOIN totals USING (author) GROUP BY link_id
),
titles AS (SELECT id, any_value(title) AS title FROM links GROUP BY id)"""
) + """
SELECT c.link_id, t.title, c.comments, coalesce(n.newcomers, 0) AS newcomers, coalesce(n.returned, 0) AS returned,
       n.returned / n.newcomers AS return_rate
FROM (SELECT link_id, count(*) AS comments FROM timed GROUP BY link_id) c
LEFT JOIN news n USING (link_id) LEFT JOIN titles t ON 't3_' || t.id = c.link_id"""
