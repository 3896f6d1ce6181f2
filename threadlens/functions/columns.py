"""Column -> Column helpers built only from Spark's native functions.

Everything here stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that Spark's timestamp type can hold.
MAX_EPOCH_SECONDS = 9223372036854

# Runs of characters that are not white space. Java's Unicode classes treat a
# no-break space as white space; the control separators 0x1c-0x1f are added so
# that the count agrees with a plain whitespace split in Python.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds from text: trimmed, digits only, else null."""
    t = F.trim(_col(c))
    secs = t.try_cast("long")
    return F.when(t.rlike("^[0-9]+$") & (secs <= F.lit(MAX_EPOCH_SECONDS)), secs)


def seconds_to_timestamp(secs: Column | str) -> Column:
    """UTC timestamp of an epoch-seconds column (null stays null)."""
    return F.timestamp_seconds(_col(secs))


def word_count(c: Column | str) -> Column:
    """Number of white-space separated words; a null text has none."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(WORD_PATTERN)).cast("int")


def words(c: Column | str) -> Column:
    """The white-space separated pieces of a text, in order (empty for null)."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_PATTERN), 0)


def parent_kind(c: Column | str) -> Column:
    """Kind prefix of a parent id: ``t1`` for a comment, ``t3`` for a thread."""
    return F.substring(_col(c), 1, 2)


def parent_key(c: Column | str) -> Column:
    """Bare id of a parent, the text from the fourth character on."""
    return F.substring(_col(c), 4, 1 << 30)


def reply_key(parent_id: Column | str) -> Column:
    """The comment id a reply answers, or null when the parent is not a comment."""
    p = _col(parent_id)
    return F.when(p.startswith("t1_"), F.substring(p, 4, 1 << 30))


def unit_hash(salt: str, key: Column | str) -> Column:
    """Reproducible uniform number in [0, 1) for a key.

    The first 8 hex digits of ``md5(salt + ':' + key)`` read as an unsigned
    integer, over 2**32. It depends only on the key, so a sample or split built
    from it is the same under any partitioning, order or rerun. Use a different
    salt for each step so that chained draws stay independent.
    """
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def cut(c: Column | str, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed bin ``(edges[i-1], edges[i]]``, null outside."""
    x = _col(c)
    expr = None
    for i in range(1, len(edges)):
        cond = (x > F.lit(float(edges[i - 1]))) & (x <= F.lit(float(edges[i])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def argmax_label(scores: Column | str) -> Column:
    """Key with the largest non-null value of a map; ties go to the smallest key.

    A null or empty map, or one whose values are all null, gives null.
    """
    entries = F.filter(F.map_entries(_col(scores)), lambda e: e["value"].isNotNull())
    ranked = F.transform(
        entries, lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("key"))
    )
    best = F.array_min(ranked)
    return F.when(F.size(entries) > 0, best["key"])


def weekday_index(ts: Column | str) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(ts))


def parse_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss[.S]") -> Column:
    """Text such as ``2009-01-05 00:00:00.0`` to a timestamp; null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_timestamps(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss[.S]") -> Column:
    """An array of texts to an array of timestamps."""
    return F.transform(_col(c), lambda v: F.try_to_timestamp(v, F.lit(fmt)))


def nth_post(c: Column | str, n: int) -> Column:
    """Element ``n`` (0-based) of an array; null past the end."""
    return F.get(_col(c), n)


def days_to_second_post(times: Column | str) -> Column:
    """Whole 24-hour periods between the two earliest timestamps of an array.

    Null with fewer than two. Calendar midnights are not counted, so 23:50
    to 00:10 the next day is 0.
    """
    t = F.sort_array(F.filter(_col(times), lambda x: x.isNotNull()))
    first = F.unix_seconds(F.try_element_at(t, F.lit(1)))
    second = F.unix_seconds(F.try_element_at(t, F.lit(2)))
    return F.floor((second - first) / 86400).cast("long")


def dummies(c: Column | str, levels: Sequence[str], baseline: str | None = None) -> list[Column]:
    """One 0/1 column ``is_<level>`` per level except the baseline (null gives zeros)."""
    x = _col(c)
    return [
        F.when(x == F.lit(v), 1).otherwise(0).alias(f"is_{v.lower()}") for v in levels if v != baseline
    ]


def log_positive(c: Column | str) -> Column:
    """Natural log where the value is positive, else null."""
    x = _col(c)
    return F.when(x > 0, F.log(x.cast("double")))
