"""Exact duplicates by a minimal perfect hash over the digests already known.

A *history* holds one entry per distinct digest seen before: its winner (the
largest id) and how many documents had it. ``build_index`` lays the entries
out by a minimal perfect hash, in which every digest has a slot of its own
and no slot is empty. Digests fall into shards and, within a shard, into small
buckets; each bucket stores the first pilot number that sends all its digests
to free slots.

A document finds its slot from its digest and its bucket's pilot. The hash
gives some slot to a digest outside the history too, so the slot's full digest
is compared. Documents outside the history are grouped by digest among
themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import written

#: Digests per shard and per bucket, about.
SHARD_DIGESTS, BUCKET_DIGESTS = 50_000, 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lower-cased, in lower-case hex; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def digest_word(digest: Column, k: int) -> Column:
    """The ``k``-th group of 12 hex digits of a digest as a number."""
    return F.conv(F.substring(digest, 12 * k + 1, 12), 16, 10).cast("long")


def slots_of(words: np.ndarray, others: np.ndarray, pilots: np.ndarray | int, size: int) -> np.ndarray:
    """Slot of each digest, given by two of its 48-bit words, under its bucket's pilot.

    The pilot weighs the two words differently, so digests that agree in one of
    them still part under some pilot. Uses 31-bit factors, so the sum of
    products stays exact in 64 bits here and in SQL.
    """
    mixed = (words % 2147483629) * (2 * pilots + 1) + (others % 2147483629) * (pilots + 1) + pilots
    return mixed % 2147483647 % size


def slot_column(word: Column, other: Column, pilot: Column, size: Column) -> Column:
    """``slots_of`` as a column expression."""
    return (word % 2147483629 * (2 * pilot + 1) + other % 2147483629 * (pilot + 1) + pilot) % 2147483647 % size


def find_pilots(words: np.ndarray, others: np.ndarray, buckets: np.ndarray, n_buckets: int) -> np.ndarray:
    """A pilot for each bucket such that all digests take different slots of ``len(words)``.

    Buckets are placed from the fullest down; one that finds no free slots
    among the first pilots goes on with later ones.
    """
    size = len(words)
    order = np.argsort(buckets, kind="stable")
    bounds = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    taken = np.zeros(size, bool)
    pilots = np.zeros(n_buckets, np.int64)
    for bucket in np.argsort(-np.diff(bounds), kind="stable"):
        own = order[bounds[bucket] : bounds[bucket + 1]]
        if not len(own):
            break
        first, step = 0, 64
        while True:
            tried = np.arange(first, first + step)
            slots = slots_of(words[own][None, :], others[own][None, :], tried[:, None], size)
            free = ~taken[slots].any(axis=1)
            if len(own) > 1:
                ranked = np.sort(slots, axis=1)
                free &= (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if free.any():
                k = int(np.argmax(free))
                pilots[bucket] = tried[k]
                taken[slots[k]] = True
                break
            first, step = first + step, min(2 * step, 65_536)
    return pilots


def build_index(history: DataFrame) -> DataFrame:
    """Slots of a minimal perfect hash over distinct digests.

    ``history`` has ``digest`` and the columns to find by it, such as the
    winner. The result has one row per slot: ``shard``, ``slot``, the full
    ``digest`` with its columns, and the ``bucket`` and ``pilot`` that lead
    there with the shard's number of ``slots`` and ``buckets``. A shard holds about ``SHARD_DIGESTS``
    digests however large the history is, so no task grows with it.
    """
    history = written(history, "digest-history")
    shards = max(1, -(-history.count() // SHARD_DIGESTS))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        n_buckets = -(-len(group) // BUCKET_DIGESTS)
        words, others = group["word"].to_numpy(np.int64), group["other"].to_numpy(np.int64)
        buckets = group["spread"].to_numpy(np.int64) % n_buckets
        pilots = find_pilots(words, others, buckets, n_buckets)[buckets]
        return group.assign(bucket=buckets, pilot=pilots, slots=len(group), buckets=n_buckets, slot=slots_of(words, others, pilots, len(group)))[names]

    stored = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in history.schema)
    names = ["shard", "slot", "slots", "bucket", "buckets", "pilot", *history.columns]
    digest = F.col("digest")
    return (
        history.select("*", (digest_word(digest, 0) % shards).alias("shard"), digest_word(digest, 1).alias("spread"), digest_word(digest, 2).alias("word"), digest_word(digest, 3).alias("other"))
        .groupBy("shard")
        .applyInPandas(place, f"shard long, slot long, slots long, bucket long, buckets long, pilot long, {stored}")
    )


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Add the history's columns to rows with a ``digest``; null where it isn't in the history."""
    index = written(index, "digest-index")
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    shards = index.groupBy("shard").agg(F.first("slots").alias("slots"), F.first("buckets").alias("buckets"))
    pilots = index.select("shard", "bucket", "pilot").distinct()
    stored = [c for c in index.columns[6:] if c != "digest"]
    slots = index.select("shard", "slot", F.col("digest").alias("stored"), *stored)
    digest = F.col("digest")
    found = (
        digests.withColumn("shard", digest_word(digest, 0) % n_shards)
        .join(shards, "shard", "left")
        .withColumn("bucket", digest_word(digest, 1) % F.col("buckets"))
        .join(pilots, ["shard", "bucket"], "left")
        .withColumn("slot", slot_column(digest_word(digest, 2), digest_word(digest, 3), F.col("pilot"), F.col("slots")))
        .join(slots, ["shard", "slot"], "left")
    )
    same = F.col("stored") == digest
    return found.select(*digests.columns, *[F.when(same, F.col(c)).alias(c) for c in stored])


def group_by_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document that stays for every document, by texts equal but for the case of A-Z.

    The history is the corpus's own: one entry per text that occurs more than
    once. Documents found in it repeat each other; the others are grouped by
    digest among themselves. Returns the id column, ``keep_id`` (the largest
    id among the equal texts), ``group_size``, ``kept`` and ``text_sha256``.
    Exactly one row of a group is kept, also when rows repeat with their id.
    Null texts equal empty ones; a null id is smaller than any other.
    """
    numbered = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    digests = written(numbered, "digests")
    winner = F.max(F.struct("id", "row")).alias("w")
    entry = ["digest", F.col("w.id").alias("winner"), F.col("w.row").alias("winner_row"), "size"]
    grouped = digests.groupBy("digest").agg(winner, F.count("*").alias("size"))
    found = written(look_up(digests, build_index(grouped.where("size > 1").select(*entry))), "digest-members")
    new = found.where("winner_row is null").select("id", "digest", "row")
    own = new.groupBy("digest").agg(winner, F.count("*").alias("size")).select(*entry)
    rows = found.where("winner_row is not null").unionByName(new.join(own, "digest"))
    return rows.select(
        F.col("id").alias(id_col), F.col("winner").alias("keep_id"), F.col("size").alias("group_size"), (F.col("row") == F.col("winner_row")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def text_history(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One entry per distinct text of documents that were kept earlier: ``digest`` and ``winner``, the largest id.

    ``build_index`` turns it into a table that can be stored and looked up for every later batch.
    """
    return docs.groupBy(text_digest(F.col(text_col)).alias("digest")).agg(F.max(id_col).alias("winner"), F.lit(True).alias("known"))


def new_documents(batch: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents of a batch bring a text that the history behind ``index`` lacks.

    A known text stays with its earlier document. Only the others are grouped,
    and the largest id of each group is kept. Returns the id column,
    ``keep_id``, ``kept`` and ``text_sha256``, one row per row of the batch.
    Nulls and repeated rows are treated as in :func:`group_by_text`; with an
    empty history every text is new.
    """
    numbered = batch.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    found = written(look_up(written(numbered, "batch-digests"), index), "batch-members")
    new = found.where("known is null").select("id", "digest", "row")
    winners = new.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("w"))
    fresh = new.join(winners, "digest").select("id", F.col("w.id").alias("keep_id"), (F.col("row") == F.col("w.row")).alias("kept"), "digest")
    repeats = found.where("known").select("id", F.col("winner").alias("keep_id"), F.lit(False).alias("kept"), "digest")
    return repeats.unionByName(fresh).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})
