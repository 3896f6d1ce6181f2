"""Column -> Column text helpers: cleaning, splitting and term extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.columns import WORD_PATTERN, _col

# A term: a run of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# One ASCII punctuation character: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"

REPLACEMENT_CHAR = "�"


def pieces(c: Column | str) -> Column:
    """White-space separated pieces (Unicode white space), empty for null."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_PATTERN), 0)


def terms(c: Column | str) -> Column:
    """Runs of two or more letters, digits or underscores, in order, repeats kept."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TERM_PATTERN), 0)


def clean_text(c: Column | str) -> Column:
    """Drop mentions, tags, links and punctuation tokens; trim one trailing mark.

    Pieces starting with ASCII punctuation (``@name``, ``#tag``, ``:P``) or
    with lower-case ``http`` are dropped, one trailing ASCII punctuation
    mark is removed from the rest, and they are joined by single spaces. A
    text holding the replacement character (a bad byte) becomes empty.
    """
    x = F.coalesce(_col(c), F.lit(""))
    kept = F.filter(
        pieces(x),
        lambda p: ~F.substring(p, 1, 1).rlike("^" + ASCII_PUNCT + "$") & ~p.startswith("http"),
    )
    trimmed = F.transform(kept, lambda p: F.regexp_replace(p, ASCII_PUNCT + "$", ""))
    return F.when(F.instr(x, REPLACEMENT_CHAR) > 0, F.lit("")).otherwise(F.array_join(trimmed, " "))
