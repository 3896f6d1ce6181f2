"""Thread operators: from raw comment records to per-author and per-parent tables.

The dump holds one record per crawl, so every job starts from
:func:`comment_versions`, which keeps the latest crawl of each comment and
parses its time once. A *post* is a version with an author and a valid time.

Skew: one author (``[deleted]``) or one thread can hold a large share of all
rows. Counts, minima, maxima and means are declared as aggregates, so Spark
combines them map-side before the shuffle and a hot key costs one row per map
task. Only the jobs whose output *is* a per-author or per-parent list collect
lists, and those lists are exactly the requested result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.columns import (
    epoch_seconds,
    parent_key,
    parent_kind,
    reply_key,
    seconds_to_timestamp,
)


def latest_versions(comments: DataFrame, keys: Sequence[str] = ("id",), ties: str | None = None) -> DataFrame:
    """One row per comment id: the crawl with the greatest ``retrieved_on``.

    Rows equal in id and ``retrieved_on`` are copies, so the winner is unique.
    ``max_by`` over one struct of the record keeps only the best crawl of each
    id in every map task before the shuffle, and because Catalyst cannot drop
    fields from inside the aggregate, every branch of a job that reads the
    same versions sees the same exchange, which Spark then runs once and
    reuses. ``keys`` may add columns that depend on the id, by which the rows
    are already dealt; the column ``ties`` decides between equal times.
    """
    rest = [c for c in comments.columns if c not in keys]
    # A crawl without a time counts as older than any other.
    crawled = F.coalesce("retrieved_on", F.lit(-(2**63)))
    crawled = F.struct(crawled, ties) if ties else crawled
    g = comments.groupBy(*keys).agg(F.max_by(F.struct(*rest), crawled).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest])


def with_times(versions: DataFrame) -> DataFrame:
    """Add ``created_secs`` (epoch seconds, null when invalid) and ``created_ts``."""
    secs = epoch_seconds("created_utc")
    return versions.withColumn("created_secs", secs).withColumn(
        "created_ts", seconds_to_timestamp("created_secs")
    )


def comment_versions(comments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of each comment with its parsed time.

    ``columns`` prunes the record to what a job needs before the shuffle;
    ``id``, ``retrieved_on`` and ``created_utc`` are always kept.
    """
    if columns is not None:
        keep = ["id", "retrieved_on", "created_utc"]
        keep += [c for c in columns if c not in keep]
        comments = comments.select(*keep)
    return with_times(latest_versions(comments))


def posts(versions: DataFrame, exclude_authors: Sequence[str] = ()) -> DataFrame:
    """Versions that count as posts: an author and a valid time.

    Authors are case-sensitive and placeholder names such as ``[deleted]``
    are posts like any other unless listed in ``exclude_authors``.
    """
    out = versions.filter(F.col("author").isNotNull() & F.col("created_secs").isNotNull())
    if exclude_authors:
        out = out.filter(~F.col("author").isin(list(exclude_authors)))
    return out


def replies(versions: DataFrame) -> DataFrame:
    """Versions that answer a comment, with the answered id as ``reply_to``.

    A ``t3_`` parent is a thread, never a comment, even when the thread id
    equals some comment id. Replies of any author or time count.
    """
    return versions.withColumn("reply_to", reply_key("parent_id")).filter(
        F.col("reply_to").isNotNull()
    )


def _ordered_replies(
    rows: DataFrame, key: str, fields: Sequence[str], means: Sequence[str] = ()
) -> DataFrame:
    """Per ``key``: the rows' ``fields`` as one sorted list of structs, count and means.

    Order is by time then id, invalid times last; null fields stay in place.
    ``means`` names the vote columns averaged (nulls ignored) as
    ``avg_response_<column>``.
    """
    item = F.struct(
        F.col("created_secs").isNull().alias("_late"),
        F.col("created_secs").alias("_secs"),
        F.col("id").alias("_id"),
        *[F.col(f) for f in fields],
    )
    return rows.groupBy(key).agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.count(F.lit(1)).alias("total_responses"),
        *[F.avg(m).alias(f"avg_response_{m}") for m in means],
    )


def reply_rollup(versions: DataFrame, key: str = "parent_id") -> DataFrame:
    """Per parent: reply bodies, ups and downs in one shared order, count and means.

    With ``key="parent_id"`` every distinct parent id counts, threads included;
    with ``key="reply_to"`` (on :func:`replies` output) only comment parents.
    """
    g = _ordered_replies(versions, key, ["body", "ups", "downs"], means=["ups", "downs"])
    return g.select(
        key,
        F.transform("_items", lambda x: x["body"]).alias("responses"),
        F.transform("_items", lambda x: x["ups"]).alias("response_ups"),
        F.transform("_items", lambda x: x["downs"]).alias("response_downs"),
        "total_responses",
        "avg_response_ups",
        "avg_response_downs",
    )


_FIRST_FIELDS = ["body", "subreddit", "ups", "downs", "link_id", "parent_id"]


def _first_post_struct(fields: Sequence[str]) -> Column:
    # min over (time, id, ...) is the earliest post with the smallest id on ties.
    return F.min(F.struct("created_secs", "id", *fields)).alias("_first")


def filter_community(comments: DataFrame, name: str) -> DataFrame:
    """Comments of one community (exact, case-sensitive), before any aggregation."""
    return comments.filter(F.col("subreddit") == F.lit(name))


def filter_author(comments: DataFrame, name: str) -> DataFrame:
    """Comments of one author (exact, case-sensitive)."""
    return comments.filter(F.col("author") == F.lit(name))


def first_posts(
    posts_df: DataFrame, fields: Sequence[str] = ("subreddit", "parent_id"), ties: str = "first"
) -> DataFrame:
    """Each author's earliest post, ties in the first second to the smaller id.

    Returns ``author``, ``first_post_id``, ``first_post_secs``,
    ``first_post_datetime`` and ``first_post_<field>`` for each requested field.
    ``ties="all"`` instead keeps every post of the author's first second, one
    row each (the group limit keeps only those rows per map task before the
    shuffle).
    """
    if ties == "all":
        w = Window.partitionBy("author").orderBy("created_secs")
        r = posts_df.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1)
        return r.select(
            "author",
            F.col("id").alias("first_post_id"),
            F.col("created_secs").alias("first_post_secs"),
            seconds_to_timestamp("created_secs").alias("first_post_datetime"),
            *[F.col(f).alias(f"first_post_{f}") for f in fields],
        )
    if ties != "first":
        raise ValueError("ties must be 'first' or 'all'")
    g = posts_df.groupBy("author").agg(_first_post_struct(fields))
    return g.select(
        "author",
        F.col("_first.id").alias("first_post_id"),
        F.col("_first.created_secs").alias("first_post_secs"),
        seconds_to_timestamp("_first.created_secs").alias("first_post_datetime"),
        *[F.col(f"_first.{f}").alias(f"first_post_{f}") for f in fields],
    )


def author_activity(posts_df: DataFrame) -> DataFrame:
    """Per author: first and last post time and number of posts."""
    return posts_df.groupBy("author").agg(
        seconds_to_timestamp(F.min("created_secs")).alias("first_post_datetime"),
        seconds_to_timestamp(F.max("created_secs")).alias("last_post_datetime"),
        F.count(F.lit(1)).alias("total_posts"),
    )


def author_summary(posts_df: DataFrame, fields: Sequence[str] = _FIRST_FIELDS) -> DataFrame:
    """First post (all ``fields``), activity span and post count per author, no lists.

    This is the bounded-state core of the users table: every aggregate here
    combines map-side, so it is safe for authors of any size.
    """
    g = posts_df.groupBy("author").agg(
        _first_post_struct(fields),
        F.max("created_secs").alias("_last"),
        F.count(F.lit(1)).alias("total_posts"),
    )
    return g.select(
        "author",
        F.col("_first.id").alias("first_post_id"),
        F.col("_first.created_secs").alias("first_post_secs"),
        *[F.col(f"_first.{f}").alias(f"first_post_{f}") for f in fields],
        seconds_to_timestamp("_first.created_secs").alias("first_post_datetime"),
        seconds_to_timestamp("_last").alias("last_post_datetime"),
        "total_posts",
    )


def first_post_replies(versions: DataFrame, first_ids: DataFrame) -> DataFrame:
    """Reply lists of the first posts only.

    Replies are semi-joined to the first-post ids before grouping, so replies
    to later posts never reach the list aggregation, and the grouping reuses
    the join's partitioning on the reply key.
    """
    r = replies(versions)
    keep = r.join(first_ids.select(F.col("first_post_id").alias("reply_to")), "reply_to", "left_semi")
    return reply_rollup(keep, key="reply_to")


def user_pivot(
    versions: DataFrame,
    with_communities: bool = True,
    exclude_authors: Sequence[str] = (),
    only: DataFrame | None = None,
) -> DataFrame:
    """The users table: one record per author with a post, or per such author in ``only``.

    First post and its direct replies (null reply fields without replies), and
    the author's history as parallel arrays ordered by (time, id).
    ``with_communities=False`` gives the one-community form without
    ``first_post_subreddit``, ``subreddits`` and ``total_subreddits``.
    """
    p = posts(versions, exclude_authors)
    if only is not None:
        p = p.join(only, "author", "left_semi")
    hist_fields = ["created_secs", "id"] + (["subreddit"] if with_communities else [])
    aggs = [
        _first_post_struct(_FIRST_FIELDS),
        F.max("created_secs").alias("_last"),
        F.count(F.lit(1)).alias("total_posts"),
        F.sort_array(F.collect_list(F.struct(*hist_fields))).alias("_hist"),
    ]
    if with_communities:
        aggs.append(F.size(F.collect_set("subreddit")).cast("long").alias("total_subreddits"))
    g = p.groupBy("author").agg(*aggs)
    firsts = g.select("*", F.col("_first.id").alias("first_post_id"))
    rolled = first_post_replies(versions, firsts)
    joined = firsts.join(rolled, firsts["first_post_id"] == rolled["reply_to"], "left")
    cols = [
        "author",
        "first_post_id",
        F.col("_first.body").alias("first_post_body"),
    ]
    if with_communities:
        cols.append(F.col("_first.subreddit").alias("first_post_subreddit"))
    cols += [
        F.col("_first.ups").alias("first_post_ups"),
        F.col("_first.downs").alias("first_post_downs"),
        F.col("_first.link_id").alias("first_post_link_id"),
        F.col("responses").alias("first_post_responses"),
        F.col("response_ups").alias("first_post_response_ups"),
        F.col("response_downs").alias("first_post_response_downs"),
        F.col("total_responses").alias("first_post_total_responses"),
        F.col("avg_response_ups").alias("first_post_avg_response_ups"),
        F.col("avg_response_downs").alias("first_post_avg_response_downs"),
        parent_kind("_first.parent_id").alias("parent_type"),
        seconds_to_timestamp("_first.created_secs").alias("first_post_datetime"),
        seconds_to_timestamp("_last").alias("last_post_datetime"),
        F.transform("_hist", lambda x: x["id"]).alias("post_ids"),
        F.transform("_hist", lambda x: F.timestamp_seconds(x["created_secs"])).alias(
            "post_datetimes"
        ),
    ]
    if with_communities:
        cols += [
            F.transform("_hist", lambda x: x["subreddit"]).alias("subreddits"),
            "total_subreddits",
        ]
    cols.append("total_posts")
    return joined.select(*cols)


def author_history(posts_df: DataFrame) -> DataFrame:
    """Each author's posts as aligned arrays ordered by (time, id).

    One sorted list of structs is collected and then projected, so position i
    of every array describes the same post and null votes or bodies stay put.
    """
    item = F.struct("created_secs", "id", "subreddit", "link_id", "parent_id", "ups", "body")
    g = posts_df.groupBy("author").agg(F.sort_array(F.collect_list(item)).alias("_h"))
    return g.select(
        "author",
        F.transform("_h", lambda x: x["id"]).alias("post_ids"),
        F.transform("_h", lambda x: F.timestamp_seconds(x["created_secs"])).alias("post_datetimes"),
        F.transform("_h", lambda x: x["subreddit"]).alias("subreddits"),
        F.transform("_h", lambda x: x["link_id"]).alias("link_ids"),
        F.transform("_h", lambda x: x["parent_id"]).alias("parent_ids"),
        F.transform("_h", lambda x: x["ups"]).alias("ups"),
        F.transform("_h", lambda x: x["body"]).alias("bodies"),
    )


def author_corpus(posts_df: DataFrame) -> DataFrame:
    """Each author's non-null bodies in (time, id) order and earliest epoch second."""
    item = F.struct("created_secs", "id", "body")
    g = posts_df.groupBy("author").agg(
        F.sort_array(F.collect_list(item)).alias("_h"),
        F.min("created_secs").alias("first_epoch"),
    )
    return g.select(
        "author",
        F.filter(F.transform("_h", lambda x: x["body"]), lambda b: b.isNotNull()).alias("bodies"),
        "first_epoch",
    )


def community_breadth(posts_df: DataFrame) -> DataFrame:
    """Exact number of distinct communities per author."""
    return posts_df.groupBy("author").agg(
        F.count_distinct("subreddit").cast("long").alias("total_subreddits")
    )


def repeat_authors(posts_df: DataFrame, min_posts: int = 2) -> DataFrame:
    """Authors with at least ``min_posts`` posts and their count."""
    return (
        posts_df.groupBy("author")
        .agg(F.count(F.lit(1)).alias("posts"))
        .filter(F.col("posts") >= min_posts)
    )


def distinct_authors(comments: DataFrame) -> DataFrame:
    """Number of distinct author values over all rows; null counts as one value."""
    return comments.select("author").distinct().agg(F.count(F.lit(1)).alias("distinct_authors"))


def author_posts(versions: DataFrame, author: str) -> DataFrame:
    """Every comment of one author (exact, case-sensitive) with time and body."""
    return versions.filter(F.col("author") == F.lit(author)).select(
        "id", F.col("created_ts").alias("created_datetime"), "body"
    )


def community_activity(versions: DataFrame) -> DataFrame:
    """Per community: comments, distinct non-null authors, first and last valid time."""
    return versions.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").cast("long").alias("authors"),
        seconds_to_timestamp(F.min("created_secs")).alias("first_datetime"),
        seconds_to_timestamp(F.max("created_secs")).alias("last_datetime"),
    )


def busy_parents(versions: DataFrame, min_replies: int = 2) -> DataFrame:
    """Parent ids with at least ``min_replies`` direct replies, split into kind and key."""
    g = versions.groupBy("parent_id").agg(F.count(F.lit(1)).alias("total_responses"))
    return g.filter(F.col("total_responses") >= min_replies).select(
        "parent_id",
        parent_kind("parent_id").alias("parent_type"),
        parent_key("parent_id").alias("parent_key"),
        "total_responses",
    )


def comments_with_replies(versions: DataFrame) -> DataFrame:
    """Comments that drew at least one direct reply, with the replies' bodies and ups."""
    rolled = _ordered_replies(replies(versions), "reply_to", ["body", "ups"])
    base = versions.select("id", "author", "body")
    joined = base.join(rolled, base["id"] == rolled["reply_to"], "inner")
    return joined.select(
        "id",
        "author",
        "body",
        F.transform("_items", lambda x: x["body"]).alias("reply_bodies"),
        F.transform("_items", lambda x: x["ups"]).alias("reply_ups"),
        F.col("total_responses").alias("total_replies"),
    )


def user_timelines(versions: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Nested per-user view: every post with thread title, day number, votes, replies.

    ``day`` is 1 plus the whole 24-hour periods since the author's first post.
    A post without replies has an empty ``responses`` list; without a links
    table, ``link_name`` is null.
    """
    p = posts(versions).select("author", "created_secs", "id", "body", "ups", "downs", "link_id")
    rolled = _ordered_replies(replies(versions), "reply_to", ["body", "ups", "downs"]).select(
        "reply_to",
        F.transform(
            "_items", lambda x: F.struct(x["body"].alias("body"), x["ups"].alias("ups"), x["downs"].alias("downs"))
        ).alias("responses"),
    )
    p = p.join(rolled, p["id"] == rolled["reply_to"], "left").drop("reply_to")
    if links is not None:
        titles = links.select(F.col("id").alias("_link_key"), F.col("title").alias("link_name")).dropDuplicates(
            ["_link_key"]
        )
        p = p.withColumn("_link_key", F.substring("link_id", 4, 1 << 30))
        p = p.join(titles, "_link_key", "left").drop("_link_key")
    else:
        p = p.withColumn("link_name", F.lit(None).cast("string"))
    empty = F.array().cast("array<struct<body:string,ups:bigint,downs:bigint>>")
    item = F.struct(
        "created_secs",
        "id",
        "link_name",
        "link_id",
        "body",
        "ups",
        "downs",
        F.coalesce("responses", empty).alias("responses"),
    )
    g = p.groupBy("author").agg(F.sort_array(F.collect_list(item)).alias("_c"))
    first = F.col("_c")[0]["created_secs"]
    return g.select(
        F.col("author").alias("username"),
        F.transform(
            "_c",
            lambda x: F.struct(
                x["link_name"].alias("link_name"),
                x["link_id"].alias("link_id"),
                x["body"].alias("body"),
                (F.floor((x["created_secs"] - first) / 86400) + 1).cast("int").alias("day"),
                x["ups"].alias("ups"),
                x["downs"].alias("downs"),
                x["responses"].alias("responses"),
            ),
        ).alias("comments"),
    )


def author_history_long(posts_df: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Each author's posts as rows with their 0-based ``position`` in (time, id) order.

    The long form of :func:`author_history`, safe for an author who holds a
    large share of all posts: positions are exact, yet no task ever holds a
    whole author. Posts are cut into time slices of ``slice_seconds``; rows
    are numbered within (author, slice) and shifted by the author's posts in
    earlier slices, taken from a table of one row per (author, slice).
    """
    keyed = posts_df.withColumn("_s", F.floor(F.col("created_secs") / F.lit(slice_seconds)))
    counts = keyed.groupBy("author", "_s").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("author").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("author", "_s", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("author", "_s").orderBy("created_secs", "id")
    numbered = keyed.withColumn("_i", F.row_number().over(local) - 1)
    out = numbered.join(offsets, ["author", "_s"])
    return out.select(
        "author",
        (F.col("_off") + F.col("_i")).cast("long").alias("position"),
        F.col("id").alias("post_id"),
        seconds_to_timestamp("created_secs").alias("post_datetime"),
        "subreddit",
        "link_id",
        "parent_id",
        "ups",
        "body",
    )
