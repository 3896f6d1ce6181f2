"""The model table: the return label and features of each author's first comment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.columns import parent_kind, seconds_to_timestamp
from threadlens.operators.threads import author_summary, posts, replies

# Features are measured from this origin, in fractional days.
DATE_ORIGIN = "2007-01-01 00:00:00"
DATE_ORIGIN_SECS = 1167609600

# Replies and first comments of more than this many words count as long.
LONG_WORDS = 20

WEEKDAY_FLAGS = ["tues", "wed", "thurs", "fri", "sat", "sun"]

# The full feature set, in model-table order.
FEATURES = [
    "ups",
    "has_ups",
    "date",
    *WEEKDAY_FLAGS,
    "time_of_day",
    "day_of_year",
    "responses_total",
    "responses_ups_avg",
    "responses_avg_word_ct",
    "has_short_response",
    "has_long_response",
    "word_count",
    "long_post",
    "is_response",
]

REDUCED = ["date", "long_post", "has_short_response", "has_long_response", "is_response"]
PREDICTIVE = REDUCED + ["has_ups"]


def reply_stats(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per replied-to comment (and the columns in ``within``): reply count, mean reply ups, mean and longest reply length.

    Every statistic is an aggregate that combines map-side, so a hot parent
    costs one partial row per task and no reply list is ever built. Stats
    are kept for every parent and joined to the first posts afterwards: a
    semi-join to the first-post ids first would need a third pass over the
    dump to build those ids, which costs more than the small per-parent
    rows it saves.
    """
    return replies(versions).groupBy(*within, "reply_to").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("ups").alias("_avg_ups"),
        F.avg("words").alias("_avg_words"),
        F.max("words").alias("_max_words"),
    )


def flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def response_class(n: Column, max_words: Column, long_words: int = LONG_WORDS) -> Column:
    """``none`` without replies, ``short`` if the longest has at most 20 words, else ``long``."""
    return (
        F.when(F.coalesce(n, F.lit(0)) == 0, F.lit("none"))
        .when(max_words <= long_words, F.lit("short"))
        .otherwise(F.lit("long"))
    )


def author_base(versions: DataFrame, exclude_authors: Sequence[str] = ()) -> DataFrame:
    """Per author: first post (words, ups, parent, time), post count and reply statistics.

    ``versions`` carry ``words``, the word count of the body, so that no text is shuffled.
    """
    summary = author_summary(
        posts(versions, exclude_authors), fields=["words", "ups", "parent_id", "subreddit"]
    )
    stats = reply_stats(versions)
    return summary.join(stats, summary["first_post_id"] == stats["reply_to"], "left").drop(
        "reply_to"
    )


def community_author_base(versions: DataFrame) -> DataFrame:
    """:func:`author_base` within every community at once: first posts, post counts and replies count only there."""
    fields = ["words", "ups", "parent_id"]
    g = posts(versions).groupBy("subreddit", "author").agg(
        F.min(F.struct("created_secs", "id", *fields)).alias("_first"), F.count(F.lit(1)).alias("total_posts")
    )
    summary = g.select(
        "subreddit", "author", "total_posts",
        F.col("_first.id").alias("reply_to"),
        F.col("_first.created_secs").alias("first_post_secs"),
        seconds_to_timestamp("_first.created_secs").alias("first_post_datetime"),
        *[F.col(f"_first.{f}").alias(f"first_post_{f}") for f in fields],
    )
    return summary.join(reply_stats(versions, ["subreddit"]), ["subreddit", "reply_to"], "left")


def author_base_strict(versions: DataFrame, exclude_authors: Sequence[str] = ()) -> DataFrame:
    """:func:`author_base` with replies that can leak the label left out.

    A reply by the author themself, or one made after the author's second
    post, says more about an author who returned than about the feedback
    that brought them back. Only replies by someone else made no later
    than the second post count (all of them when there is no second post; a
    reply with an invalid time counts only then). The second post time comes
    from the two earliest posts per author, a group limit before the shuffle.
    """
    p = posts(versions, exclude_authors)
    summary = author_summary(p, fields=["words", "ups", "parent_id", "subreddit"])
    w = Window.partitionBy("author").orderBy("created_secs", "id")
    second = (
        p.select("author", "created_secs", "id")
        .withColumn("_k", F.row_number().over(w))
        .filter(F.col("_k") == 2)
        .select("author", F.col("created_secs").alias("_second"))
    )
    firsts = summary.join(second, "author", "left").select(
        F.col("first_post_id").alias("reply_to"), F.col("author").alias("_first_author"), "_second"
    )
    r = replies(versions).join(firsts, "reply_to")
    kept = r.filter(
        (F.col("author").isNull() | (F.col("author") != F.col("_first_author")))
        & (F.col("_second").isNull() | (F.col("created_secs") <= F.col("_second")))
    )
    stats = kept.groupBy("reply_to").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("ups").alias("_avg_ups"),
        F.avg("words").alias("_avg_words"),
        F.max("words").alias("_max_words"),
    )
    return summary.join(stats, summary["first_post_id"] == stats["reply_to"], "left").drop("reply_to")


def days_since(secs: Column, origin_secs: int = DATE_ORIGIN_SECS) -> Column:
    """Fractional days from an origin (2007-01-01 00:00 UTC by default) to an epoch second."""
    return (secs - F.lit(origin_secs)) / F.lit(86400.0)


def weekday_dummies(ts: Column, weekend: bool = False) -> list[Column]:
    """``tues`` .. ``sun`` as 0/1 (Monday the baseline), UTC; optionally ``weekend``."""
    wd = F.weekday(ts)
    cols = [flag(wd == i + 1).alias(name) for i, name in enumerate(WEEKDAY_FLAGS)]
    if weekend:
        cols.append(flag(wd >= 5).alias("weekend"))
    return cols


def time_cycles(ts: Column) -> list[Column]:
    """``time_of_day`` in minutes after midnight and ``day_of_year`` (1-366)."""
    return [
        (F.hour(ts) * 60 + F.minute(ts)).cast("int").alias("time_of_day"),
        F.dayofyear(ts).cast("int").alias("day_of_year"),
    ]


def vote_flags(ups: Column, negative: bool = False) -> list[Column]:
    """``has_ups`` (ups > 0); optionally ``neg_ups`` (ups < 0). Flags are 0/1."""
    cols = [flag(ups > 0).alias("has_ups")]
    if negative:
        cols.append(flag(ups < 0).alias("neg_ups"))
    return cols


def post_length(words: Column, long_words: int = LONG_WORDS) -> list[Column]:
    """``word_count`` of a post and ``long_post`` when it has over ``long_words`` words."""
    return [words.alias("word_count"), flag(words > long_words).alias("long_post")]


def reply_flags(n: Column, max_words: Column, long_words: int = LONG_WORDS) -> list[Column]:
    """``has_short_response`` (longest reply at most ``long_words``) and ``has_long_response``."""
    return [
        flag((n > 0) & (max_words <= long_words)).alias("has_short_response"),
        flag((n > 0) & (max_words > long_words)).alias("has_long_response"),
    ]


def is_response(parent_id: Column) -> Column:
    """1 when the comment answers a comment (parent kind ``t1``)."""
    return flag(parent_kind(parent_id) == "t1").alias("is_response")


def fill_reply_stats(users: DataFrame) -> DataFrame:
    """Users table with the reply count and mean votes of posts without replies as 0."""
    cols = ["first_post_total_responses", "first_post_avg_response_ups", "first_post_avg_response_downs"]
    return users.fillna(0, subset=[c for c in cols if c in users.columns])


def retention_features(base: DataFrame, long_words: int = LONG_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """The model table from :func:`author_base`: ``author``, ``multi_post`` and 19 features, after the columns in ``keep``.

    Columns that reveal the label (later posts) and the empty downvote
    columns are left out. Flags are 0/1 integers.
    """
    ts = F.col("first_post_datetime")
    ups = F.coalesce(F.col("first_post_ups"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    cols = [
        *keep,
        "author",
        (F.col("total_posts") > 1).alias("multi_post"),
        ups.alias("ups"),
        *vote_flags(ups),
        days_since(F.col("first_post_secs")).alias("date"),
        *weekday_dummies(ts),
        *time_cycles(ts),
        n.alias("responses_total"),
        F.coalesce(F.col("_avg_ups"), F.lit(0.0)).alias("responses_ups_avg"),
        F.coalesce(F.col("_avg_words"), F.lit(0.0)).alias("responses_avg_word_ct"),
        *reply_flags(n, F.col("_max_words"), long_words),
        *post_length(F.col("first_post_words"), long_words),
        is_response(F.col("first_post_parent_id")),
    ]
    return base.select(*cols)


def with_response_class(base: DataFrame, long_words: int = LONG_WORDS) -> DataFrame:
    """Add ``response_class`` and ``returning`` to :func:`author_base` rows."""
    return base.withColumn(
        "response_class", response_class(F.col("_n"), F.col("_max_words"), long_words)
    ).withColumn("returning", F.col("total_posts") > 1)
