"""Keyed Parquet tables that take upserts and survive a stop at any point.

A table's rows are spread over buckets computed from their key. An update
writes the buckets its keys fall in to a new folder below ``data`` and then
publishes a small numbered manifest below ``manifests``, which names the
current folder of every bucket. Readers use the newest complete manifest, so
an update that was cut off leaves the table as it was, and repeating it
starts from the same state. Nothing is overwritten or deleted: folders that
only older manifests name can be removed once no reader uses them.
One writer at a time may update a table.

The current-version table is only added to: a bucket keeps the crawls of its
last updates in a folder each, and readers take the latest crawl of each id.
A bucket is written anew once it has :data:`FOLDERS` of them, so an update
mostly writes its own rows, not all that the table already holds.

Derived tables use hash buckets. The current-version table uses ranges of the
comment id: ids are issued in sequence, so a batch of new comments falls in
the newest ranges and only those are touched, however large the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.operators.threads import latest_versions

BUCKETS = 64
# Comment ids per partition of the current-version table.
ID_RANGE = 1_000_000
# Parts of a range of ids that tasks sort and write on their own; small ones still share a task.
PARTS = 16
# Folders of a bucket from which on the next update writes it anew.
FOLDERS = 8


def bucket_of(key: str, buckets: int = BUCKETS):
    """Hash bucket of a key, 0 .. buckets-1."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("long")


def id_range_of(key: str, width: int = ID_RANGE, buckets: int = BUCKETS):
    """Range of a base-36 id (``width`` ids per range), from 0 upwards.

    Keys that are not short base-36 numbers fall in negative hash buckets,
    so every key has a place; only locality, never correctness, depends on
    the id format.
    """
    k = F.col(key)
    n = F.conv(k, 36, 10).cast("long")
    return (
        F.when(k.rlike("^[0-9a-z]{1,12}$"), F.floor(n / F.lit(width)))
        .otherwise(F.lit(-1) - F.pmod(F.xxhash64(k), F.lit(buckets)))
        .cast("long")
    )


@dataclass(frozen=True)
class Snapshot:
    """One published state of a table: its columns and the folders of each bucket, oldest first, joined by commas."""

    path: str
    schema: StructType
    folders: dict[int, str]

    def read(self, spark: SparkSession, buckets: Collection[int] | None = None, columns: Collection[str] | None = None) -> DataFrame:
        """The rows of the given buckets, or of all, with the given columns, or all.

        Of comments in several folders of a bucket the latest crawl counts,
        and of equally late ones the one that came first; ``columns`` must
        then hold ``id`` and ``retrieved_on``.
        """
        wanted = self.folders if buckets is None else self.folders.keys() & set(buckets)
        names = list(columns or self.schema.names)
        whole: list[str] = []
        parts: dict[int, list[str]] = {}
        for b in wanted:
            paths = [f"{self.path}/{folder}/bucket={b}" for folder in self.folders[b].split(",")]
            if len(paths) == 1:
                whole += paths
            else:
                for age, path in enumerate(paths):
                    parts.setdefault(age, []).append(path)
        stored = spark.read.schema(self.schema)
        found = [stored.parquet(*whole).select(*names)] if whole else []
        if parts:
            crawls = [stored.parquet(*paths).select(*names, F.lit(-age).alias("_age")) for age, paths in parts.items()]
            found.append(latest_versions(reduce(DataFrame.unionByName, crawls), ties="_age").select(*names))
        return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], self.schema).select(*names)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def _published(spark: SparkSession, path: str, update: str) -> str | None:
    """The complete manifest of the named update, if there is one."""
    found = [m for m in _names(spark, f"{path}/manifests") if m.partition("-")[2] == update]
    return next((m for m in found if "_SUCCESS" in _names(spark, f"{path}/manifests/{m}")), None)


def is_published(spark: SparkSession, path: str, update: str) -> bool:
    """Whether the table holds the named update."""
    return _published(spark, path, update) is not None


def snapshot(spark: SparkSession, path: str, before: str | None = None) -> Snapshot | None:
    """The table's newest state, or the one that the update ``before`` started from; None if never written."""
    limit = _published(spark, path, before) if before else None
    for manifest in reversed(_names(spark, f"{path}/manifests")):
        if limit and manifest >= limit or "_SUCCESS" not in _names(spark, f"{path}/manifests/{manifest}"):
            continue
        row = spark.read.schema("columns string, folders map<long,string>").parquet(f"{path}/manifests/{manifest}").first()
        return Snapshot(path, StructType.fromJson(json.loads(row["columns"])), row["folders"])
    return None


def write_data(rows: DataFrame, path: str) -> str:
    """Write rows that are gathered by their ``bucket`` to a new data folder of the table; returns its name."""
    folder = f"data/{uuid.uuid4().hex}"
    rows.write.partitionBy("bucket").parquet(f"{path}/{folder}")
    return folder


def publish(
    rows: DataFrame,
    path: str,
    base: Snapshot | None,
    touched: Collection[int],
    update: str | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
    part: Column | None = None,
) -> None:
    """Make ``rows`` the content of the ``touched`` buckets, and add those of other buckets to what ``base`` has there.

    ``combine`` is applied to the rows once each bucket is in one place, or
    each ``part`` of a bucket, which is then a column ``part`` to group by.
    """
    spark = rows.sparkSession
    rows = rows.repartition("bucket") if part is None else rows.withColumn("part", part).repartition("bucket", "part")
    rows = combine(rows) if combine else rows
    rows = rows if part is None else rows.drop("part")
    folder = write_data(rows, path)
    kept = {b: f for b, f in base.folders.items() if b not in touched} if base else {}
    written = [int(n.partition("=")[2]) for n in _names(spark, f"{path}/{folder}") if n.startswith("bucket=")]
    new = {b: f"{kept[b]},{folder}" if b in kept else folder for b in written}
    last = max((int(m.partition("-")[0]) for m in _names(spark, f"{path}/manifests")), default=0)
    state = [(rows.drop("bucket").schema.json(), kept | new)]
    manifest = spark.createDataFrame(state, "columns string, folders map<long,string>").coalesce(1)
    manifest.write.parquet(f"{path}/manifests/{last + 1:012d}-{update or uuid.uuid4().hex}")


def read_keyed(spark: SparkSession, path: str, columns: Collection[str] | None = None) -> DataFrame:
    """The table's current rows, with the given columns (see :meth:`Snapshot.read`) or all."""
    state = snapshot(spark, path)
    if state is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return state.read(spark, columns=columns)


def merge_by_key(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
    buckets: int = BUCKETS,
    partition=None,
    update: str | None = None,
) -> None:
    """Bring ``rows`` into the table: for every bucket they touch, the new
    content is ``combine(existing rows of that bucket + rows)``.

    ``combine`` must return one row per key (for example, the latest version
    of each key). ``partition`` maps the key column name to the bucket column
    (hash buckets by default). An ``update`` with a name is applied once:
    repeating it after it was published changes nothing.
    """
    if update and is_published(spark, path, update):
        return
    part = partition or (lambda k: bucket_of(k, buckets))
    base = snapshot(spark, path)
    touched: list[int] = []
    if base:
        touched = [r[0] for r in rows.select(part(key)).distinct().collect()]
        rows = base.read(spark, touched).unionByName(rows, allowMissingColumns=True)
    publish(combine(rows).withColumn("bucket", part(key)), path, base, touched, update)


def upsert_latest_versions(
    spark: SparkSession, batch: DataFrame, path: str, width: int = ID_RANGE, update: str | None = None
) -> None:
    """Merge comment crawls into the current-version table: the greatest ``retrieved_on`` wins.

    Applying batches in any order, or one batch twice, gives the same table.
    The table is partitioned by id range (``width`` ids each). A batch is
    added to the ranges of its ids, of which only those with many folders are
    written anew.
    """
    if update and is_published(spark, path, update):
        return
    base = snapshot(spark, path)
    full = [b for b, folders in base.folders.items() if folders.count(",") + 1 >= FOLDERS] if base else []
    if full:
        place = id_range_of("id", width)
        full = [r[0] for r in batch.select(place.alias("b")).filter(F.col("b").isin(full)).distinct().collect()]
    rows = base.read(spark, full).unionByName(batch, allowMissingColumns=True) if base else batch
    rows = rows.withColumn("bucket", id_range_of("id", width))
    publish(rows, path, base, full, update, lambda gathered: latest_versions(gathered, keys=("bucket", "part", "id")), F.pmod(F.hash("id"), F.lit(PARTS)))


def read_versions_of(
    spark: SparkSession,
    path: str,
    ids: DataFrame,
    width: int = ID_RANGE,
    before: str | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Current versions of the given ids, or those that the update ``before`` met, reading only their id ranges."""
    state = snapshot(spark, path, before)
    if state is None:
        return read_keyed(spark, path, columns).limit(0)
    ranges = [r[0] for r in ids.select(id_range_of("id", width)).distinct().collect()]
    return state.read(spark, ranges, columns).join(ids.select("id"), "id", "left_semi")


def append_rows(rows: DataFrame, path: str, update: str) -> None:
    """Add rows to a table without keys, once for each named update."""
    spark = rows.sparkSession
    if rows.isEmpty() or is_published(spark, path, update):
        return
    base = snapshot(spark, path)
    bucket = 1 + max(base.folders, default=0) if base else 0
    publish(rows.withColumn("bucket", F.lit(bucket).cast("long")), path, base, [], update)
