"""Jobs that turn the comment dump into per-author and per-parent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import threads
from threadlens.plans.common import THREAD_COLUMNS, base_sql, comments, ts, versions
from threadlens.session import new_work_dir, read_table
from threadlens.sources.files import read_users, write_json_lines

COMMUNITY = "townhall"
AUTHOR = "quotewrangler"


def _stored(spark: SparkSession, table: DataFrame, output: str) -> DataFrame:
    """Write a users table as JSON lines and read it back."""
    write_json_lines(table, output)
    return read_users(spark, output, table.schema)


def users(spark: SparkSession, folder: str) -> DataFrame:
    """One record per author, not stored."""
    return threads.user_pivot(versions(spark, folder, THREAD_COLUMNS))


def community_users(spark: SparkSession, folder: str, community: str = COMMUNITY) -> DataFrame:
    """One record per author of a community, not stored."""
    c = comments(spark, folder).filter(F.col("subreddit") == F.lit(community))
    return threads.user_pivot(threads.comment_versions(c, THREAD_COLUMNS), with_communities=False)


def user_pivot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One record per author: first comment, its direct replies, whole history.

    The table is written as JSON lines to ``output`` (a fresh folder under the
    checkpoint root by default) and returned as stored.
    """
    return _stored(spark, users(spark, folder), output or new_work_dir(spark, "users"))


def community_user_pivot(
    spark: SparkSession, folder: str, community: str = COMMUNITY, output: str | None = None
) -> DataFrame:
    """The users table of one community: first post, history and return count only there.

    The community filter comes before any aggregation, so replies from other
    communities and posts elsewhere never enter. Written and returned like
    :func:`user_pivot`.
    """
    return _stored(spark, community_users(spark, folder, community), output or new_work_dir(spark, "community_users"))


def first_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's earliest comment, the smaller id winning a tied first second."""
    p = threads.posts(versions(spark, folder, ["author", "subreddit", "parent_id"]))
    f = threads.first_posts(p, fields=["subreddit", "parent_id"])
    return f.select(
        "author",
        "first_post_id",
        "first_post_datetime",
        F.col("first_post_subreddit").alias("subreddit"),
        F.substring("first_post_parent_id", 1, 2).alias("parent_type"),
    )


def reply_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per parent id (thread or comment): direct replies, their count and mean votes."""
    return threads.reply_rollup(versions(spark, folder, ["parent_id", "body", "ups", "downs"]))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: first and last comment time and number of comments."""
    return threads.author_activity(threads.posts(versions(spark, folder, ["author"])))


def author_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's comments as aligned arrays ordered by (time, id)."""
    cols = ["author", "subreddit", "link_id", "parent_id", "ups", "body"]
    return threads.author_history(threads.posts(versions(spark, folder, cols)))


def author_history_long(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's comments as one row each, with their position in (time, id) order.

    The long form of the history: positions are computed without gathering an
    author in one task, so it stays balanced for placeholder accounts that
    hold a large share of the dump.
    """
    cols = ["author", "subreddit", "link_id", "parent_id", "ups", "body"]
    return threads.author_history_long(threads.posts(versions(spark, folder, cols)))


def community_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct communities each author commented in."""
    return threads.community_breadth(threads.posts(versions(spark, folder, ["author", "subreddit"])))


def distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct author values over every dump row, null counted as one."""
    return threads.distinct_authors(comments(spark, folder))


def repeat_authors(spark: SparkSession, folder: str, min_posts: int = 2) -> DataFrame:
    """Authors with at least ``min_posts`` comments."""
    return threads.repeat_authors(threads.posts(versions(spark, folder, ["author"])), min_posts)


def author_posts(spark: SparkSession, folder: str, author: str = AUTHOR) -> DataFrame:
    """All comments of one author with times and bodies.

    The author is matched on the latest version of each comment, so a comment
    whose later crawl shows another author (for example ``[deleted]``) is not
    listed under the old name. Only comments with at least one crawl under
    that name can qualify, so those ids are found first with a filter pushed
    into the scan, and only their crawls are de-duplicated.
    """
    raw = comments(spark, folder).select("id", "author", "created_utc", "retrieved_on", "body")
    candidates = threads.filter_author(raw, author).select("id").distinct()
    v = threads.comment_versions(raw.join(candidates, "id", "left_semi"))
    return threads.author_posts(v, author)


def community_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per community: comments, distinct authors and active period."""
    return threads.community_activity(versions(spark, folder, ["author", "subreddit"]))


def busy_parents(spark: SparkSession, folder: str, min_replies: int = 2) -> DataFrame:
    """Parents with at least ``min_replies`` direct replies, split into kind and key."""
    return threads.busy_parents(versions(spark, folder, ["parent_id"]), min_replies)


def comments_with_replies(spark: SparkSession, folder: str, community: str = COMMUNITY) -> DataFrame:
    """Comments of one community that drew a direct reply, with the replies."""
    c = comments(spark, folder).filter(F.col("subreddit") == F.lit(community))
    v = threads.comment_versions(c, ["author", "parent_id", "ups", "body"])
    return threads.comments_with_replies(v)


def author_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All of each author's bodies and the epoch of their earliest comment."""
    return threads.author_corpus(threads.posts(versions(spark, folder, ["author", "body"])))


def user_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: every comment with thread title, day number, votes and replies."""
    v = versions(spark, folder, ["author", "link_id", "parent_id", "ups", "downs", "body"])
    links = read_table(spark, folder, "links")
    return threads.user_timelines(v, links)


# ---------------------------------------------------------------- SQL checks

_REPLY_LISTS = """rl AS (
  SELECT reply_to,
         list(body ORDER BY secs IS NULL, secs, id) AS responses,
         list(ups ORDER BY secs IS NULL, secs, id) AS response_ups,
         list(downs ORDER BY secs IS NULL, secs, id) AS response_downs,
         count(*) AS total_responses, avg(ups) AS avg_ups, avg(downs) AS avg_downs
  FROM reply GROUP BY reply_to
)"""

_HIST = """hist AS (
  SELECT author, count(*) AS total_posts, max(secs) AS last_secs,
         list(id ORDER BY secs, id) AS post_ids,
         list({ts} ORDER BY secs, id) AS post_datetimes,
         list(subreddit ORDER BY secs, id) AS subreddits,
         count(DISTINCT subreddit) AS total_subreddits
  FROM posts GROUP BY author
)""".format(ts=ts("secs"))

USER_PIVOT_SQL = base_sql(_REPLY_LISTS, _HIST) + f"""
SELECT f.author, f.id AS first_post_id, f.body AS first_post_body,
       f.subreddit AS first_post_subreddit, f.ups AS first_post_ups, f.downs AS first_post_downs,
       f.link_id AS first_post_link_id,
       r.responses AS first_post_responses, r.response_ups AS first_post_response_ups,
       r.response_downs AS first_post_response_downs,
       r.total_responses AS first_post_total_responses,
       r.avg_ups AS first_post_avg_response_ups, r.avg_downs AS first_post_avg_response_downs,
       substr(f.parent_id, 1, 2) AS parent_type,
       {ts("f.secs")} AS first_post_datetime, {ts("h.last_secs")} AS last_post_datetime,
       h.post_ids, h.post_datetimes, h.subreddits, h.total_subreddits, h.total_posts
FROM firsts f JOIN hist h USING (author) LEFT JOIN rl r ON r.reply_to = f.id
"""

COMMUNITY_USER_PIVOT_SQL = (
    USER_PIVOT_SQL.replace("SELECT * FROM comments", f"SELECT * FROM comments WHERE subreddit = '{COMMUNITY}'")
    .replace("       f.subreddit AS first_post_subreddit,", "      ")
    .replace(", h.subreddits, h.total_subreddits, h.total_posts", ", h.total_posts")
)

FIRST_POSTS_SQL = base_sql() + f"""
SELECT author, id AS first_post_id, {ts("secs")} AS first_post_datetime, subreddit,
       substr(parent_id, 1, 2) AS parent_type
FROM firsts
"""

REPLY_ROLLUP_SQL = base_sql() + """
SELECT parent_id,
       list(body ORDER BY secs IS NULL, secs, id) AS responses,
       list(ups ORDER BY secs IS NULL, secs, id) AS response_ups,
       list(downs ORDER BY secs IS NULL, secs, id) AS response_downs,
       count(*) AS total_responses, avg(ups) AS avg_response_ups, avg(downs) AS avg_response_downs
FROM timed GROUP BY parent_id
"""

AUTHOR_ACTIVITY_SQL = base_sql() + f"""
SELECT author, {ts("min(secs)")} AS first_post_datetime, {ts("max(secs)")} AS last_post_datetime,
       count(*) AS total_posts
FROM posts GROUP BY author
"""

AUTHOR_HISTORY_SQL = base_sql() + f"""
SELECT author, list(id ORDER BY secs, id) AS post_ids,
       list({ts("secs")} ORDER BY secs, id) AS post_datetimes,
       list(subreddit ORDER BY secs, id) AS subreddits,
       list(link_id ORDER BY secs, id) AS link_ids,
       list(parent_id ORDER BY secs, id) AS parent_ids,
       list(ups ORDER BY secs, id) AS ups,
       list(body ORDER BY secs, id) AS bodies
FROM posts GROUP BY author
"""

AUTHOR_HISTORY_LONG_SQL = base_sql() + f"""
SELECT author, row_number() OVER (PARTITION BY author ORDER BY secs, id) - 1 AS position, id AS post_id,
       {ts("secs")} AS post_datetime, subreddit, link_id, parent_id, ups, body
FROM posts
"""

COMMUNITY_BREADTH_SQL = base_sql() + """
SELECT author, count(DISTINCT subreddit) AS total_subreddits FROM posts GROUP BY author
"""

DISTINCT_AUTHORS_SQL = """
SELECT count(*) AS distinct_authors FROM (SELECT DISTINCT author FROM comments)
"""

REPEAT_AUTHORS_SQL = base_sql() + """
SELECT author, count(*) AS posts FROM posts GROUP BY author HAVING count(*) >= 2
"""

AUTHOR_POSTS_SQL = base_sql() + f"""
SELECT id, {ts("secs")} AS created_datetime, body FROM timed WHERE author = '{AUTHOR}'
"""

COMMUNITY_ACTIVITY_SQL = base_sql() + f"""
SELECT subreddit, count(*) AS comments, count(DISTINCT author) AS authors,
       {ts("min(secs)")} AS first_datetime, {ts("max(secs)")} AS last_datetime
FROM timed GROUP BY subreddit
"""

BUSY_PARENTS_SQL = base_sql() + """
SELECT parent_id, substr(parent_id, 1, 2) AS parent_type, substr(parent_id, 4) AS parent_key,
       count(*) AS total_responses
FROM timed GROUP BY parent_id HAVING count(*) >= 2
"""

COMMENTS_WITH_REPLIES_SQL = base_sql(
    """rl AS (
  SELECT reply_to, list(body ORDER BY secs IS NULL, secs, id) AS reply_bodies,
         list(ups ORDER BY secs IS NULL, secs, id) AS reply_ups, count(*) AS total_replies
  FROM reply GROUP BY reply_to
)"""
).replace("SELECT * FROM comments", f"SELECT * FROM comments WHERE subreddit = '{COMMUNITY}'") + """
SELECT t.id, t.author, t.body, r.reply_bodies, r.reply_ups, r.total_replies
FROM timed t JOIN rl r ON r.reply_to = t.id
"""

AUTHOR_CORPUS_SQL = base_sql() + """
SELECT author, coalesce(list(body ORDER BY secs, id) FILTER (WHERE body IS NOT NULL), []) AS bodies,
       min(secs) AS first_epoch
FROM posts GROUP BY author
"""

USER_TIMELINES_SQL = base_sql(
    """rl AS (
  SELECT reply_to,
         list({'body': body, 'ups': ups, 'downs': downs} ORDER BY secs IS NULL, secs, id) AS responses
  FROM reply GROUP BY reply_to
)""",
    """titles AS (SELECT DISTINCT id, title FROM links)""",
    """pf AS (SELECT author, min(secs) AS first_secs FROM posts GROUP BY author)""",
) + """
SELECT p.author AS username,
       list({'link_name': t.title, 'link_id': p.link_id, 'body': p.body,
             'day': CAST(floor((p.secs - pf.first_secs) / 86400) + 1 AS INTEGER),
             'ups': p.ups, 'downs': p.downs,
             'responses': coalesce(r.responses, [])} ORDER BY p.secs, p.id) AS comments
FROM posts p JOIN pf USING (author)
LEFT JOIN rl r ON r.reply_to = p.id
LEFT JOIN titles t ON t.id = substr(p.link_id, 4)
GROUP BY p.author
"""
