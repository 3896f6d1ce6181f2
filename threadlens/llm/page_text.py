"""Main text of web pages, by their structure and by what a host repeats.

A page is cut into blocks of text. Blocks inside its article (or main part)
are content; text in menus, footers, adverts, forms and the like is not.
Class names such as ``has-sidebar`` also stand on wrappers around whole pages,
so an element that only looks like furniture loses neither an article in it
nor, if it holds most of the text, the text itself.
For all text outside an article the host decides: the words there form one
token stream per page, and what many different pages of the host share is
boilerplate, if it is a long run of the stream or a whole block. Shorter runs
inside a block are common phrases and stay. Repeats are found in suffix arrays:
all places of the streams sorted by the words that follow, so that equal runs
stand side by side. A large host has an array for each part of its pages, and
the runs of all parts are counted together, so it spreads over all tasks. Copies
of one page, such as an article under two addresses, count as one page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import written

#: Words in the shortest repeated run that counts as boilerplate inside a block.
RUN_WORDS = 20
#: So many different pages share boilerplate, or all of a smaller host, and this share of a large one.
SHARING_PAGES, SHARING_PART = 5, 0.01
#: Pages whose longest blocks are the same up to this share of their words are copies.
COPY_PART = 0.9
#: Words outside articles, for each part of a host's pages whose suffixes are sorted together.
PART_WORDS = 250_000

# What follows a tag's name. A quoted value may hold "<" if white space or the tag's end follows it. A tag whose quotes
# don't close ends at the next ">" or before the next "<". No part looks further than the next quote, so that broken
# pages of any length are read in one go.
REST = (
    r"(?P<{0}>(?:\"[^\"<]*+\"|'[^'<]*+'|\"[^\"]*+\"(?=[\s/>])|'[^']*+'(?=[\s/>])|[^'\"<>])*+)>"
    r"|[^'\"<>]*+['\"][^<>]*+(?:>|(?=<)|\Z)"
)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?!(?:svg|object)\b[^<>]*+(?<=/)>)(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|object|title)\b"
    rf"(?:{REST.format('ignored')}).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/<>\"']*+)(?:{REST.format('attributes')})",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
#: Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_TAGS = frozenset(["article", "main"])
CHROME_TAGS = frozenset("nav header footer aside form menu dialog button".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar form".split())
#: Of these, the ones that never hold the page's own article.
SECTION_TAGS = frozenset("nav footer aside menu dialog button".split())
SECTION_ROLES = frozenset("navigation contentinfo complementary".split())
#: Words in a class or id that mark an element as no part of the article.
CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert newsletter "
    "subscribe subscription signup login sidebar sidenav menu nav navbar navigation breadcrumb breadcrumbs pagination footer header masthead comment comments "
    "disqus respond replies share sharing social related recommended popup modal overlay widget toolbar skip".split()
)
#: Words for sections with texts by others, and whole class names of sections beside the article.
OTHERS_NAMES = frozenset("comment comments disqus respond replies related recommended".split())
SECTION_NAMES = frozenset("nav navbar navigation menu footer sidebar sidenav".split())
#: With one of these a class tells what a page has, as in ``has-comments`` or ``comments-open``.
STATE_NAMES = frozenset("has no with without is open closed enabled disabled on off".split())
#: What may stand open when one of these elements starts, and then ends.
ENDED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

CONTENT, CHROME, OPEN = 0, 1, 2
#: Where text stands: its zone, and the elements around it that may be furniture or wrappers.
Place = tuple[int, tuple[int, ...]]


def furniture(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element looks like no part of a page's article, and whether it surely is none."""
    if tag in SECTION_TAGS:
        return True, True
    looks = tag in CHROME_TAGS
    if not attributes or tag in ("html", "body") or tag in CONTENT_TAGS:
        return looks, False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id"):
            for part in value.split():
                words = set(re.split(r"[-_]+", part))
                if part in SECTION_NAMES or words & OTHERS_NAMES and not words & STATE_NAMES:
                    return True, True
                looks = looks or not words.isdisjoint(CHROME_NAMES)
        elif name == "role" and value in SECTION_ROLES:
            return True, True
        elif name == "role" and value in CHROME_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
            looks = True
    return looks, False


def blocks_of(page: str) -> list[tuple[int, str]]:
    """The page's blocks in order, each with where it stands and its text with single spaces."""
    blocks: list[tuple[Place, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, Place]] = [("", (OPEN, ()))]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append((stack[-1][1], text))

    def place_in(tag: str, attributes: str, at: int) -> Place:
        zone, around = stack[-1][1]
        looks, surely = furniture(tag, attributes)
        if zone == CHROME or surely:
            return CHROME, ()
        # An article in another one's furniture is a teaser.
        if tag in CONTENT_TAGS and not (around and tag == "article" and any(t == "article" for t, _ in stack)):
            return CONTENT, ()
        return zone, (*around, at) if looks else around

    at = 0
    for match in TOKEN.finditer(page):
        parts.append(page[at : match.start()])
        at = match.end()
        if match["data"]:
            parts.append(html.escape(match["data"]))
        if not match["tag"]:
            continue
        tag, attributes = match["tag"].lower(), match["attributes"] or ""
        if tag == "br":
            parts.append(" ")
            continue
        if match["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if tag in BLOCK_TAGS or depth and stack[depth][1] != stack[depth - 1][1]:
                end_block()
            # Closing tags of inline elements never end a block around them.
            if depth and (tag in BLOCK_TAGS or not any(t in BLOCK_TAGS for t, _ in stack[depth + 1 :])):
                del stack[depth:]
            continue
        if tag in VOID_TAGS:
            if tag in BLOCK_TAGS:
                end_block()
            continue
        new = place_in(tag, attributes, at)
        if tag in BLOCK_TAGS or new != stack[-1][1]:
            end_block()
        if tag in BLOCK_TAGS:
            ended = ENDED_BY.get(tag, {"p"})
            while stack[-1][0] in ended or stack[-1][0] and stack[-1][0] not in BLOCK_TAGS and any(t in ended for t, _ in stack[-8:]):
                stack.pop()
            new = place_in(tag, attributes, at)
        if not attributes.endswith("/"):
            stack.append((tag, new))
    parts.append(page[at:])
    end_block()
    # What holds most of the text is a wrapper, whatever its name.
    total, held = Counter(), Counter()
    for (zone, around), text in blocks:
        total[zone] += len(text)
        held.update(dict.fromkeys(((zone, i) for i in around), len(text)))
    return [(CHROME if any(2 * held[zone, i] <= total[zone] for i in around) else zone, text) for (zone, around), text in blocks]


def word_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The places of a stream, sorted by all that follows from there to its end.

    Places are ranked by their first word, then by twice as many words with
    every step, until no two places rank the same.
    """
    rank, known = codes, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-known] = rank[known:] + 1
        ranks, rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)
        if len(ranks) == len(rank):
            return np.argsort(rank)
        known *= 2


def runs_of(streams: list[list[str]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places that ``width`` words or more follow, in the order of their suffixes.

    Returns for each place its stream, the words before it there, and the
    number of its run: neighbours whose suffixes begin with the same ``width``
    words share one. So a longer repeat shows as one run after the other.
    """
    numbers: dict[str, int] = {}
    sizes = np.array([len(s) + 1 for s in streams])
    starts = np.cumsum(sizes) - sizes
    codes = np.empty(sizes.sum(), np.int64)
    for start, stream in zip(starts.tolist(), streams, strict=True):
        codes[start : start + len(stream)] = [numbers.setdefault(w, len(numbers)) for w in stream]
    # Every stream ends in a mark of its own, so no two suffixes are alike beyond the end of a stream.
    codes[starts + sizes - 1] = len(numbers) + np.arange(len(streams))
    order = suffix_order(codes)
    stream = np.repeat(np.arange(len(streams)), sizes)
    order = order[(starts + sizes - 1)[stream[order]] - order >= width]
    new = np.zeros(len(order), bool)
    for i in range(width):
        word = codes[order + i]
        new[1:] |= word[1:] != word[:-1]
    return stream[order], order - starts[stream[order]], np.cumsum(new)


def core_of(blocks: list[str]) -> int:
    """A hash of a page's longest blocks, which copies of the page have as well."""
    sizes = {block: len(block.split()) for block in blocks}
    left, core = COPY_PART * sum(sizes.values()), []
    for block in sorted(sizes, key=lambda b: (-sizes[b], b)):
        if left <= 0:
            break
        core.append(block)
        left -= sizes[block]
    return word_hash("\n".join(core))


def repeats_in(pages: pa.Table, width: int) -> pa.Table:
    """Each block and each run of ``width`` words in some pages of a host, with all places where it stands.

    ``at`` counts the words before a run, and is -1 less the blocks before a
    block. Where these are all pages of the host, what only one page and its
    copies have is left out.
    """
    texts = pages["outside"].to_pylist()
    row, core = pages["row"].to_numpy(), pages["core"].to_numpy()
    numbers: dict[str, int] = {}
    blocks = [(p, -1 - i, numbers.setdefault(b, len(numbers))) for p, page in enumerate(texts) for i, b in enumerate(page)]
    streams = [[w for b in page for w in b.split()] for page in texts]
    page, at, run = (np.concatenate(c) for c in zip(np.array(blocks, np.int64).reshape(-1, 3).T, runs_of(streams, width), strict=True))
    run[len(blocks) :] += len(numbers)
    if pages["parts"][0].as_py() == 1:
        several = np.bincount(np.unique(np.stack([run, core[page]]), axis=1)[0], minlength=run.max(initial=0) + 1) > 1
        page, at, run = (c[several[run]] for c in (page, at, run))
    found, first, run = np.unique(run, return_index=True, return_inverse=True)
    # A line break keeps a block apart from a run of the same words.
    names = [word_hash("\n" + texts[p][-1 - i] if i < 0 else " ".join(streams[p][i : i + width])) for p, i in zip(page[first].tolist(), at[first].tolist(), strict=True)]
    host = pa.array([pages["host"][0].as_py()] * len(run), pa.string())
    return pa.table({"host": host, "run": np.array(names, np.int64)[run], "core": core[page], "row": row[page], "at": at})


def without_shared(blocks: list[str], is_open: list[bool], shared: list[int], width: int) -> str:
    """The open blocks less what is shared: whole blocks, and runs of at least ``width`` words in a block.

    ``shared`` holds places as :func:`repeats_in` gives them.
    """
    whole = {-1 - i for i in shared if i < 0}
    hit = np.zeros(sum(len(b.split()) for b in blocks), bool)
    for i in shared:
        if i >= 0:
            hit[i : i + width] = True
    kept, at = [], 0
    for i, (block, stays) in enumerate(zip(blocks, is_open, strict=True)):
        words = block.split()
        own = hit[at : at + len(words)]
        at += len(words)
        if not stays or i in whole or own.all():
            continue
        # A run that began in the block before may share its next few words by chance.
        edges = np.nonzero(np.diff(np.concatenate([[0], own, [0]])))[0].reshape(-1, 2).tolist()
        start, left = 0, []
        for low, high in edges:
            if high - low >= width:
                left += words[start:low]
                start = high
        kept.append(" ".join(left + words[start:]))
    return "\n\n".join(k for k in kept if k)


def extract(pages: DataFrame, width: int = RUN_WORDS, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, from its whole HTML.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A page without an article
    or main element keeps the text that stands in no menu, advert or the like,
    less the blocks and the runs of at least ``width`` words that many different
    pages of its host have as well.
    Returns the id and url columns, ``text`` (empty if there is none, also for
    null HTML) and ``n_chars``. Repeated rows stay; pages with a null url count
    as one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    kinds = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url_col)}

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, outside, is_open, undecided, cores = [], [], [], [], []
            for page in batch.column(3).to_pylist():
                blocks = blocks_of(page or "")
                has_article = any(zone == CONTENT for zone, _ in blocks)
                text.append("\n\n".join(t for zone, t in blocks if zone == CONTENT))
                around = [(t, zone == OPEN) for zone, t in blocks if zone != CONTENT]
                outside.append([t for t, _ in around])
                is_open.append([o for _, o in around])
                # Beside an article nothing is kept, so only its host learns from that text.
                undecided.append(not has_article and any(is_open[-1]))
                cores.append(core_of([t for zone, t in blocks if zone != CHROME]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(text, pa.string()), pa.array(outside, pa.list_(pa.string())), pa.array(is_open, pa.list_(pa.bool_())), pa.array(undecided, pa.bool_()), pa.array(cores, pa.int64())],
                names=["id", "url", "host", "text", "outside", "open", "undecided", "core"],
            )

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), html_col).mapInArrow(
        parse, f"id {kinds[id_col]}, url {kinds[url_col]}, host string, text string, outside array<string>, open array<boolean>, undecided boolean, core long"
    )
    parsed = written(rows.withColumn("row", F.monotonically_increasing_id()), "page-blocks")

    # Only hosts with pages that lack an article are asked what their pages share.
    undecided = parsed.where("undecided")
    words = F.aggregate("outside", F.lit(0).cast("long"), lambda n, block: n + F.size(F.split(block, " ")))
    hosts = parsed.groupBy("host").agg(F.bool_or("undecided").alias("asked"), F.count_distinct("core").alias("pages"), F.sum(words).alias("words")).where("asked")
    hosts = hosts.select("host", "pages", F.ceil(F.greatest(F.col("words"), F.lit(1)) / PART_WORDS).alias("parts"))
    asked = parsed.join(hosts, "host").select("host", "parts", F.pmod(F.xxhash64("row"), "parts").alias("part"), "row", "core", "outside")
    # The join deals the pages by host alone, which would leave all parts of a large one in one task.
    repeats = asked.repartition("host", "part").groupBy("host", "part").applyInArrow(lambda pages: repeats_in(pages, width), "host string, run long, core long, row long, at long")
    repeats = written(repeats, "page-repeats")
    needed = F.greatest(F.lit(2), F.least("pages", F.lit(SHARING_PAGES)), F.ceil(F.col("pages") * SHARING_PART))
    sharing = repeats.select("host", "run", "core").distinct().groupBy("host", "run").agg(F.count("*").alias("n")).where("n > 1")
    shared = sharing.join(hosts, "host").where(F.col("n") >= needed).select("host", "run")
    covered = repeats.join(shared, ["host", "run"]).join(undecided.select("row"), "row", "left_semi").groupBy("row").agg(F.collect_list("at").alias("shared"))

    def keep_unique(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("outside", "open", "shared")]
            texts = [without_shared(blocks, is_open, found or [], width) for blocks, is_open, found in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    whole = parsed.where("not undecided").select("id", "url", "text")
    cut = undecided.join(covered, "row", "left").select("id", "url", "outside", "open", "shared").mapInArrow(keep_unique, f"id {kinds[id_col]}, url {kinds[url_col]}, text string")
    return whole.unionByName(cut).select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
