"""Influence of authors by who replies to whom: PageRank over replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.threads import posts, replies
from threadlens.session import reliable_checkpoint

DAMPING = 0.85
#: Steps planned as one Spark job, and the largest relative change at which the influences stand.
STEPS_PER_JOB, CONVERGED, MAX_JOBS = 6, 1e-10, 40


def reply_ties(versions: DataFrame) -> DataFrame:
    """``(src, dst, n)``: how many posts of ``src`` answer posts of another author ``dst``."""
    owners = versions.select(F.col("id").alias("reply_to"), F.col("author").alias("dst"))
    answers = replies(versions).select(F.col("author").alias("src"), "reply_to")
    # Answers to one comment by one author are counted first, so a comment with very many replies joins as few rows.
    answers = answers.groupBy("src", "reply_to").agg(F.count(F.lit(1)).alias("n"))
    ties = answers.join(owners, "reply_to").filter(F.col("src") != F.col("dst"))
    return ties.groupBy("src", "dst").agg(F.sum("n").alias("n"))


def author_influence(versions: DataFrame, exclude_authors: tuple[str, ...] = ("[deleted]",), damping: float = DAMPING) -> DataFrame:
    """Influence of each author, with the replies they received and from how many authors.

    A reply hands on a share of its author's influence, and authors who answer
    nobody spread theirs evenly over all. That even part only scales the
    result, so it is left out of the steps and put back by dividing by the
    total: with ``x = 1 + damping * (what arrives)``, influence is ``x`` over
    its sum. Steps only pass over ties whose receiver hands influence on;
    everyone else gets theirs once, at the end. Returns ``author``,
    ``influence`` (positive, adds up to 1), ``replies_received`` and
    ``repliers``. Placeholder names in ``exclude_authors`` take no part.
    """
    p = posts(versions, exclude_authors).select("id", "author", "parent_id")
    authors = p.select("author").distinct()
    ties = reliable_checkpoint(reply_ties(p))
    given = ties.groupBy("src").agg(F.sum("n").alias("_given"))
    shares = reliable_checkpoint(ties.join(given, "src").select("src", "dst", (damping * F.col("n") / F.col("_given")).alias("share")))
    inner = reliable_checkpoint(shares.join(given.select(F.col("src").alias("dst")), "dst", "left_semi"))

    def arrived(x: DataFrame | None, over: DataFrame) -> DataFrame:
        """One step. Authors without a row in ``x`` stand at 1 and no longer change."""
        if x is None:
            return over.groupBy("dst").agg((1 + F.sum("share")).alias("x"), F.sum("share").alias("change"))
        known = over.join(x.withColumnRenamed("dst", "src"), "src", "left")
        x_new = 1 + F.sum(F.col("share") * F.coalesce("x", F.lit(1.0)))
        return known.groupBy("dst").agg(x_new.alias("x"), F.sum(F.col("share") * F.coalesce("change", F.lit(0.0))).alias("change"))

    x = None
    for _ in range(MAX_JOBS):
        for _ in range(STEPS_PER_JOB):
            x = arrived(x, inner)
        x = reliable_checkpoint(x)
        if (x.agg(F.max(F.col("change") / F.col("x"))).first()[0] or 0.0) < CONVERGED:
            break
    received = ties.groupBy(F.col("dst").alias("author")).agg(F.sum("n").alias("replies_received"), F.count(F.lit(1)).alias("repliers"))
    reached = arrived(x, shares).select(F.col("dst").alias("author"), "x")
    every = authors.join(reached, "author", "left").join(received, "author", "left").fillna({"x": 1.0, "replies_received": 0, "repliers": 0})
    every = reliable_checkpoint(every)
    return every.select("author", (F.col("x") / every.agg(F.sum("x")).scalar()).alias("influence"), "replies_received", "repliers")
