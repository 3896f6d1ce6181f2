"""Conversations: reply trees of any depth, and who answers newcomers where."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.columns import parent_kind, reply_key
from threadlens.operators.threads import author_summary, posts, replies
from threadlens.session import reliable_checkpoint


def conversation_trees(versions: DataFrame) -> DataFrame:
    """For each comment: the top of its chain of parents, its depth and all comments below it.

    Returns ``id``, ``top_id``, ``depth``, ``descendants`` and ``complete``
    (the top comment answers a thread rather than a comment that is missing).
    The four are null for comments whose chain of parents runs in a circle.

    Chains are followed by pointer doubling. After round ``k`` a comment knows
    its ancestor ``2^k`` steps up (``jump``), the highest one found on the way
    (``top``), and the comments less than ``2^k`` steps below itself
    (``size``). A round hands each comment what its jump target knows, and
    each target the summed sizes of those that jump to it, so the number of
    rounds grows with the logarithm of the depth. Comments that no one jumps
    to and that have reached their top are final and leave the loop, so later
    rounds only carry the deep chains.
    """
    known = versions.select("id", reply_key("parent_id").alias("_up"), (parent_kind("parent_id") == "t3").alias("complete"))
    ids = versions.select(F.col("id").alias("_up"), F.lit(True).alias("_known"))
    state = known.join(ids, "_up", "left").select(
        "id",
        F.when(F.col("_known"), F.col("_up")).alias("jump"),
        F.col("id").alias("top"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.lit(0).cast("long").alias("depth"),
        F.lit(1).cast("long").alias("size"),
    )
    state = reliable_checkpoint(state)
    final, step, climbing = [], 1, None
    while True:
        still = state.filter("jump IS NOT NULL").count()
        if not still or still == climbing:
            # Every round some comment of a finite chain reaches its top, so what climbs on is in a circle or below one.
            break
        climbing = still
        below = state.filter("jump IS NOT NULL").groupBy("jump").agg(F.sum("size").alias("_below"))
        below = below.withColumnRenamed("jump", "id")
        above = state.select(F.col("id").alias("jump"), *[F.col(c).alias(f"_{c}") for c in ("jump", "top", "complete", "depth")])
        moved = state.join(above, "jump", "left").join(below, "id", "left")
        up = F.col("jump").isNotNull()
        state = reliable_checkpoint(
            moved.select(
                "id",
                F.col("_jump").alias("jump"),
                F.when(up, F.col("_top")).otherwise(F.col("top")).alias("top"),
                F.when(up, F.col("_complete")).otherwise(F.col("complete")).alias("complete"),
                F.when(up, F.col("_depth") + step).otherwise(F.col("depth")).alias("depth"),
                (F.col("size") + F.coalesce("_below", F.lit(0))).alias("size"),
                (~up & F.col("_below").isNull()).alias("_final"),
            )
        )
        final.append(state.filter("_final").drop("_final"))
        state = state.filter("NOT _final").drop("_final")
        step *= 2
    ended = F.col("jump").isNull()
    return reduce(DataFrame.unionByName, [*final, state]).select(
        "id",
        F.when(ended, F.col("top")).alias("top_id"),
        F.when(ended, F.col("depth")).alias("depth"),
        F.when(ended, F.col("size") - 1).alias("descendants"),
        F.when(ended, F.col("complete")).alias("complete"),
    )


def newcomer_greeters(versions: DataFrame) -> DataFrame:
    """Per author who answered newcomers' first posts: how many newcomers, and how many posted again afterwards.

    A greeting is a post that answers another author's first post. A newcomer
    counts once per greeter, as returned when they have a post later than the
    greeter's earliest greeting to them.
    """
    p = posts(versions)
    newcomers = p.groupBy("author").agg(F.min(F.struct("created_secs", "id")).alias("_first"), F.max("created_secs").alias("_last"))
    newcomers = newcomers.select(F.col("author").alias("_newcomer"), F.col("_first.id").alias("reply_to"), "_last")
    greetings = replies(p).join(newcomers, "reply_to").filter(F.col("author") != F.col("_newcomer"))
    ties = greetings.groupBy("author", "_newcomer").agg(F.min("created_secs").alias("_greeted"), F.first("_last").alias("_last"))
    g = ties.groupBy(F.col("author").alias("greeter")).agg(
        F.count(F.lit(1)).alias("newcomers"), F.count_if(F.col("_last") > F.col("_greeted")).alias("returned")
    )
    return g.withColumn("return_rate", F.col("returned") / F.col("newcomers"))


def newcomer_threads(versions: DataFrame, links: DataFrame) -> DataFrame:
    """Per thread: its title, comments, authors whose first post is in it, and how many of those posted again."""
    comments = versions.groupBy("link_id").agg(F.count(F.lit(1)).alias("comments"))
    newcomers = author_summary(posts(versions), fields=["link_id"]).groupBy(F.col("first_post_link_id").alias("link_id"))
    newcomers = newcomers.agg(F.count(F.lit(1)).alias("newcomers"), F.count_if(F.col("total_posts") > 1).alias("returned"))
    titles = links.groupBy(F.concat(F.lit("t3_"), "id").alias("link_id")).agg(F.first("title").alias("title"))
    out = comments.join(newcomers, "link_id", "left").join(titles, "link_id", "left").fillna(0, ["newcomers", "returned"])
    rate = F.try_divide(F.col("returned"), F.col("newcomers"))
    return out.select("link_id", "title", "comments", "newcomers", "returned", rate.alias("return_rate"))
