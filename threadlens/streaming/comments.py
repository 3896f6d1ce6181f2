"""Structured Streaming ingest of the comment dump into current-version tables.

New dump files are read as a file stream. Each micro-batch is merged into
the current-version table by id (latest crawl wins) through ``foreachBatch``,
and the per-author and per-parent tables that depend on it are updated from
the batch's changes only:

* the versions the batch replaces are read from the table's state before
  the upsert, from the id ranges of the batch only, and the versions it brings
  in from the state after it, both without the texts;
* each change becomes a delta per key: a new comment adds to its author and
  parent, a re-crawl retracts the old version and adds the new one, so a
  re-crawl that changes an author or votes moves the comment between keys
  instead of counting it twice;
* counts and vote sums merge by addition. A first or last time needs a look
  at the current versions only when a retraction removes a key's current
  first or last post, which is rare; only those keys are recomputed.

Every table records which micro-batches it holds, so replaying one after a
failure changes nothing. A rollup chosen later starts from all current
versions. Nothing is dropped for
lateness: the tables are exact for every row seen. Progress lives in the
stream checkpoint; a restart resumes from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from threadlens.functions.columns import epoch_seconds, seconds_to_timestamp
from threadlens.schemas import COMMENTS
from threadlens.sources.ingest import RAW_LINE
from threadlens.sources.tables import (
    append_rows,
    bucket_of,
    is_published,
    publish,
    read_keyed,
    read_versions_of,
    snapshot,
    upsert_latest_versions,
)

VERSION_COLUMNS = [f.name for f in COMMENTS.fields]
# What the rollups need of a comment; texts stay where they are.
ROLLUP_COLUMNS = ["id", "retrieved_on", "author", "created_utc", "parent_id", "ups", "downs"]


def _posts(versions: DataFrame) -> DataFrame:
    """``(id, author, secs)`` of the versions that are posts (author and valid time)."""
    p = versions.select("id", "author", epoch_seconds("created_utc").alias("secs"))
    return p.filter(F.col("author").isNotNull() & F.col("secs").isNotNull())


def changes(prior: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(removed, added): the versions a batch replaced, and the versions it brought in."""
    n = new.select("id", F.col("retrieved_on").alias("_new_r"))
    p = prior.select("id", F.col("retrieved_on").alias("_old_r"))
    removed = prior.join(n, "id").filter(F.col("retrieved_on") != F.col("_new_r")).drop("_new_r")
    added = new.join(p, "id", "left").filter(
        F.col("_old_r").isNull() | (F.col("_old_r") != F.col("retrieved_on"))
    ).drop("_old_r")
    return removed, added


def _merge(
    spark: SparkSession,
    path: str,
    key: str,
    delta: DataFrame,
    update: str,
    values: list[tuple[str, Column]],
    keep: Column,
    again: Column | None = None,
    rebuild: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge per-key deltas into the rollup table at ``path`` (hash buckets of ``key``).

    ``values`` are the stored columns computed from the existing row
    (``e_<column>``) and the delta (``d_<column>``). Keys where ``again``
    holds are rebuilt with ``rebuild``, and rows failing ``keep`` (nothing
    left) are removed.
    """
    base = snapshot(spark, path)
    d = delta.select(key, *[F.col(c).alias(f"d_{c}") for c in delta.columns if c != key])
    d = d.filter(F.col(key).isNotNull()).withColumn("_d", F.lit(True)).persist()
    try:
        hit = [r[0] for r in d.select(bucket_of(key)).distinct().collect()]
        existing = base.read(spark, hit)
        existing = existing.select(key, *[F.col(c).alias(f"e_{c}") for c in existing.columns if c != key])
        fresh = F.col("_d").isNotNull()
        redo = F.coalesce(fresh & again, F.lit(False)) if again is not None else F.lit(False)
        out = existing.join(d, key, "full_outer").select(
            key, *[F.when(fresh, v).otherwise(F.col(f"e_{n}")).alias(n) for n, v in values], redo.alias("_again")
        )
        result = out.filter(~F.col("_again")).filter(keep).drop("_again")
        if rebuild is not None:
            result = result.unionByName(rebuild(out.filter(F.col("_again")).select(key)))
        publish(result.withColumn("bucket", bucket_of(key)), path, base, hit, update)
    finally:
        d.unpersist()


# ---------------------------------------------------------------- rollups


def _reply_rollup(spark, path, removed, added, update, current) -> None:
    """Per parent id: reply count and sums and counts of non-null votes."""

    def contrib(df: DataFrame, sign: int) -> DataFrame:
        s = F.lit(sign).cast("long")
        return df.filter(F.col("parent_id").isNotNull()).select(
            "parent_id",
            s.alias("total_responses"),
            (F.coalesce("ups", F.lit(0)) * s).alias("sum_ups"),
            (F.col("ups").isNotNull().cast("long") * s).alias("n_ups"),
            (F.coalesce("downs", F.lit(0)) * s).alias("sum_downs"),
            (F.col("downs").isNotNull().cast("long") * s).alias("n_downs"),
        )

    stored = ["total_responses", "sum_ups", "n_ups", "sum_downs", "n_downs"]

    def totals(c: DataFrame) -> DataFrame:
        return c.groupBy("parent_id").agg(*[F.sum(x).alias(x) for x in stored])

    if snapshot(spark, path) is None:
        publish(totals(contrib(current, 1)).withColumn("bucket", bucket_of("parent_id")), path, None, [], update)
        return
    delta = totals(contrib(added, 1).unionByName(contrib(removed, -1)))
    values = [(s, F.coalesce(F.col(f"e_{s}"), F.lit(0)) + F.coalesce(F.col(f"d_{s}"), F.lit(0))) for s in stored]
    _merge(spark, path, "parent_id", delta, update, values, F.col("total_responses") > 0)


def _author_delta(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Per author: posts added and retracted, with their times; same-author same-time re-crawls cancel."""
    r, a = _posts(removed), _posts(added)
    r, a = r.join(a, ["id", "author", "secs"], "left_anti"), a.join(r, ["id", "author", "secs"], "left_anti")
    adds = a.groupBy("author").agg(
        F.count(F.lit(1)).alias("na"),
        F.min("secs").alias("mina"),
        F.max("secs").alias("maxa"),
        F.min(F.struct("secs", "id")).alias("firsta"),
    )
    rems = r.groupBy("author").agg(
        F.count(F.lit(1)).alias("nr"),
        F.min("secs").alias("minr"),
        F.max("secs").alias("maxr"),
        F.min(F.struct("secs", "id")).alias("firstr"),
    )
    return adds.join(rems, "author", "full_outer")


def _activity_rows(p: DataFrame) -> DataFrame:
    return p.groupBy("author").agg(
        F.min("secs").alias("first_secs"), F.max("secs").alias("last_secs"), F.count(F.lit(1)).alias("total_posts")
    )


def _first_rows(p: DataFrame) -> DataFrame:
    g = p.groupBy("author").agg(F.min(F.struct("secs", "id")).alias("_f"))
    return g.select("author", F.col("_f.secs").alias("first_secs"), F.col("_f.id").alias("first_post_id"))


def _author_table(name: str, rows: Callable[[DataFrame], DataFrame]):
    def merge(spark, path, removed, added, update, current) -> None:
        delta = _author_delta(removed, added)

        def rebuild(keys: DataFrame) -> DataFrame:
            return rows(_posts(current).join(keys, "author", "left_semi"))

        if snapshot(spark, path) is None:
            publish(rows(_posts(current)).withColumn("bucket", bucket_of("author")), path, None, [], update)
            return
        nr = F.coalesce(F.col("d_nr"), F.lit(0))
        if name == "author_activity":
            values = [
                ("first_secs", F.least(F.col("e_first_secs"), F.col("d_mina"))),
                ("last_secs", F.greatest(F.col("e_last_secs"), F.col("d_maxa"))),
                (
                    "total_posts",
                    (F.coalesce(F.col("e_total_posts"), F.lit(0)) + F.coalesce(F.col("d_na"), F.lit(0)) - nr).cast(
                        "long"
                    ),
                ),
            ]
            keep = F.col("total_posts") > 0
            # A retraction at either end of the span needs a fresh look at the author's posts.
            again = (nr > 0) & ((F.col("d_minr") <= F.col("e_first_secs")) | (F.col("d_maxr") >= F.col("e_last_secs")))
        else:
            current_first = F.when(
                F.col("e_first_post_id").isNotNull(),
                F.struct(F.col("e_first_secs").alias("secs"), F.col("e_first_post_id").alias("id")),
            )
            best = F.least(current_first, F.col("d_firsta"))
            values = [("first_secs", best["secs"]), ("first_post_id", best["id"])]
            keep = F.col("first_post_id").isNotNull()
            # No retracted post is earlier than the first, so the earliest of them tells whether it was the first.
            again = (nr > 0) & (F.col("d_firstr") <= current_first)
        _merge(spark, path, "author", delta, update, values, keep, again, rebuild)

    return merge


def _replier_rows(versions: DataFrame) -> DataFrame:
    """Per replied-to comment: the replies, those without an author, and the least and greatest name among the others."""
    return versions.filter(F.col("parent_id").startswith("t1_")).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("author").isNull()).alias("nameless"), F.min("author").alias("low"), F.max("author").alias("high")
    )


def _repliers(spark, path, removed, added, update, current) -> None:
    """Keep :func:`_replier_rows`. Two names are enough to tell whether anyone but a given author replied."""
    if snapshot(spark, path) is None:
        publish(_replier_rows(current).withColumn("bucket", bucket_of("parent_id")), path, None, [], update)
        return
    # A new crawl that changes neither author nor parent changes nothing here.
    same = [F.col("o.id") == F.col("n.id"), F.col("o.author").eqNullSafe(F.col("n.author")), F.col("o.parent_id").eqNullSafe(F.col("n.parent_id"))]
    gone = _replier_rows(removed.alias("o").join(added.alias("n"), same, "left_anti"))
    new = _replier_rows(added.alias("n").join(removed.alias("o"), same, "left_anti"))
    delta = new.join(gone.select("parent_id", *[F.col(c).alias(f"gone_{c}") for c in ("total", "nameless", "low", "high")]), "parent_id", "full_outer")
    values = [
        (c, F.coalesce(F.col(f"e_{c}"), F.lit(0)) + F.coalesce(F.col(f"d_{c}"), F.lit(0)) - F.coalesce(F.col(f"d_gone_{c}"), F.lit(0)))
        for c in ("total", "nameless")
    ]
    values += [("low", F.least("e_low", "d_low")), ("high", F.greatest("e_high", "d_high"))]
    # Without one of the two names, the next one has to be looked up.
    again = (F.col("d_gone_low") <= F.col("e_low")) | (F.col("d_gone_high") >= F.col("e_high"))
    _merge(
        spark, path, "parent_id", delta, update, values, F.col("total") > 0, again,
        lambda keys: _replier_rows(current.join(keys, "parent_id", "left_semi")),
    )


# Rollup name -> merge of one micro-batch's changes.
ROLLUPS: dict[str, Callable] = {
    "author_activity": _author_table("author_activity", _activity_rows),
    "reply_rollup": _reply_rollup,
    "first_posts": _author_table("first_posts", _first_rows),
    "repliers": _repliers,
}

#: The rollups that :func:`unanswered_newcomers` reads.
UNANSWERED = ["author_activity", "first_posts", "repliers"]


def merge_batch(
    spark: SparkSession, batch: DataFrame, table_dir: str, rollups: list[str] = (), epoch_id: int = 0, stream: str = ""
) -> None:
    """Merge one micro-batch into ``table_dir/versions`` and bring the named rollups up to date.

    Rows without an id, such as lines that are not JSON, go to
    ``table_dir/quarantine``. ``stream`` tells apart streams that number their
    batches alike. A batch that was cut off can be merged again: tables that
    already hold it stay as they are, the others catch up.
    """
    update = f"{hashlib.sha256(stream.encode()).hexdigest()[:16]}-{epoch_id}"
    versions = f"{table_dir}/versions"
    batch = batch.persist()
    try:
        append_rows(batch.filter(F.col("id").isNull()), f"{table_dir}/quarantine", update)
        usable = batch.filter(F.col("id").isNotNull()).select(*VERSION_COLUMNS)
        upsert_latest_versions(spark, usable, versions, update=update)
        late = [name for name in rollups if not is_published(spark, f"{table_dir}/{name}", update)]
        if not late:
            return
        ids = usable.select("id").distinct()
        # All rollups look up posts here, so the latest crawls are told apart once.
        current = read_keyed(spark, versions, ROLLUP_COLUMNS).persist()
        # Both kinds of changes need the replaced versions, so the older crawls are gone through once.
        prior = read_versions_of(spark, versions, ids, before=update, columns=ROLLUP_COLUMNS).persist()
        removed, added = (x.persist() for x in changes(prior, current.join(ids, "id", "left_semi")))
        try:
            for name in late:
                ROLLUPS[name](spark, f"{table_dir}/{name}", removed, added, update, current)
        finally:
            removed.unpersist()
            added.unpersist()
            prior.unpersist()
            current.unpersist()
    finally:
        batch.unpersist()


def start_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    rollups: list[str] = (),
    source_format: str = "json",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream from dump files under ``source`` into tables under ``table_dir``.

    ``rollups`` names derived tables to keep current (keys of
    :data:`ROLLUPS`). With ``available_now`` the query processes what is
    there and stops; otherwise it keeps running. Returns the streaming query.
    """
    reader = spark.readStream.schema(StructType([*COMMENTS.fields, StructField(RAW_LINE, StringType())]))
    reader = reader.format(source_format).option("columnNameOfCorruptRecord", RAW_LINE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(source)
    chosen = list(rollups)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, table_dir, chosen, epoch_id, checkpoint)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-version table maintained by the stream, in dump column order."""
    return read_keyed(spark, f"{table_dir}/versions").select(*VERSION_COLUMNS)


def rollup_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """A derived table maintained by the stream, in its reporting columns."""
    t = read_keyed(spark, f"{table_dir}/{name}")
    if name == "author_activity":
        return t.select(
            "author",
            seconds_to_timestamp("first_secs").alias("first_post_datetime"),
            seconds_to_timestamp("last_secs").alias("last_post_datetime"),
            "total_posts",
        )
    if name == "first_posts":
        return t.select("author", "first_post_id", seconds_to_timestamp("first_secs").alias("first_post_datetime"))
    if name == "repliers":
        return t.select("parent_id", "total", "nameless", "low", "high")
    return t.select(
        "parent_id",
        "total_responses",
        F.try_divide(F.col("sum_ups").cast("double"), F.col("n_ups")).alias("avg_response_ups"),
        F.try_divide(F.col("sum_downs").cast("double"), F.col("n_downs")).alias("avg_response_downs"),
    )


def unanswered_newcomers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Authors whose first post has no reply by anyone else, as of the last merged batch.

    Joins the kept tables named in :data:`UNANSWERED`; the comments themselves
    are only read for the community and thread of the first posts on the list.
    A reply that arrived before the comment it answers counts as soon as that
    comment does, and an author's late, earlier post takes the first one's place.
    """
    firsts = rollup_table(spark, table_dir, "first_posts").join(rollup_table(spark, table_dir, "author_activity").select("author", "total_posts"), "author")
    answers = rollup_table(spark, table_dir, "repliers").withColumn("first_post_id", F.substring("parent_id", 4, 1 << 30))
    f = firsts.join(answers, "first_post_id", "left")
    answered = (F.col("nameless") > 0) | (F.col("low") != F.col("author")) | (F.col("high") != F.col("author"))
    waiting = f.filter(~F.coalesce(answered, F.lit(False)))
    places = read_keyed(spark, f"{table_dir}/versions", ["id", "retrieved_on", "subreddit", "link_id"])
    places = places.select(F.col("id").alias("first_post_id"), "subreddit", "link_id")
    return waiting.join(places, "first_post_id").select("author", "first_post_id", "first_post_datetime", "subreddit", "link_id", "total_posts")
