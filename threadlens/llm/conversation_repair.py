"""Cheapest repair of conversations whose turns are missing, empty, doubled, cut off or wrongly attributed.

A repaired conversation is empty or an optional system turn followed by user
and assistant turns in pairs. Each turn is kept (cost 0), given the other role
(1) or deleted (2); an empty turn can be inserted anywhere (5). Blank turns and
duplicates must go, and a turn that breaks off costs 5 more if it stays.

The cheapest edits come from a Viterbi search whose states are the role of the
turn before. A conversation of any length is cut into chunks of turns, and the
chunks are searched in parallel, backwards, each from a guessed vector of
costs. A fix-up pass then hands every chunk its true vector and reruns the
chunk from there, but only until the true and the guessed vector differ by a
constant: from that turn on, the guess has led to the same edits. With the true
costs every chunk traces its edits for each state it may be entered in, and the
traces are put together from the first chunk on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from threadlens.llm.graph import written

#: Turns per chunk.
CHUNK_TURNS = 128
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A turn's code: its role (system, user, assistant or another) and its first fault.
ROLES = {"s": 0, "u": 1, "a": 2}
OTHER, TRUNCATED, BLANK, DUPLICATE = 3, 4, 8, 16

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads from each state, by role, and where an inserted or renamed one leads.
KEPT = [(SYSTEM, None, None, None), (USER, USER, None, USER), (None, None, ASSISTANT, None), (None,) * 4]
FREE = (USER, USER, ASSISTANT, USER)
INSERT, DELETE, RENAME, BROKEN = 5, 2, 1, 5
LEGAL = np.zeros((4, 4), bool)
LEGAL[[0, 1, 2], [1, 2, 1]] = True


def with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs to go when turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[FREE[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: Costs to go from each state after the last turn.
END = with_inserts([0, float("inf"), float("inf"), 0])


def edits(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in a state, with their costs and the states they lead to, in the order of their letters."""
    yield "D", DELETE, state
    if code < BLANK:
        stays = BROKEN if code & TRUNCATED else 0
        kept = KEPT[code & 3][state]
        if kept is not None:
            yield "K", stays, kept
        yield "R", RENAME + stays, FREE[state]


@lru_cache(maxsize=100_000)
def before(code: int, costs: tuple[float, ...]) -> tuple[float, ...]:
    """Costs to go before a turn from those after it, less their minimum: vectors that differ by a constant are equal."""
    found = with_inserts([min(c + costs[t] for _, c, t in edits(code, s)) for s in range(4)])
    least = min(found)
    return tuple(c - least for c in found)


@lru_cache(maxsize=100_000)
def trace(code: int, costs: tuple[float, ...], state: int) -> tuple[str, int, int]:
    """The least letters among the cheapest edits at a turn, the state after them and their cost."""
    ahead = with_inserts([min(c + costs[t] for _, c, t in edits(code, s)) for s in range(4)])
    letters, spent = "", 0
    while True:
        best = [("I", INSERT, FREE[state], ahead)] + [(*e, costs) for e in edits(code, state)]
        letter, cost, state, then = min(e for e in best if e[1] + e[3][e[2]] == ahead[state])
        letters, spent = letters + letter, spent + cost
        if letter != "I":
            return letters, state, spent


def closing_inserts(state: int) -> int:
    """Turns to insert after the last one."""
    return int(END[state]) // INSERT


def coded(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in short form: keys, a digest of the text, and the code of role and first fault."""
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    plain = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    plain = plain.withColumn("digest", F.unhex(F.sha2("text", 256)))
    first = F.substring("role", 1, 1)
    kind = F.coalesce(*[F.when(first == r, n) for r, n in ROLES.items()], F.lit(OTHER))
    return plain.withColumn("code", kind + F.when(trimmed == "", BLANK).when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0))


def cut(rows: Iterator[dict]) -> Iterator[dict]:
    """Chunks of consecutive turns of one conversation, with the costs to go that a guess at their end leads to."""
    place = TaskContext.get().partitionId() << 33
    for conv, turns in conversations(rows):
        while some := list(islice(turns, CHUNK_TURNS)):
            codes, guess = bytes(r["code"] for r in some), END
            for code in reversed(codes):
                guess = before(code, guess)
            known = [r["turn"] for r in some if r["turn"] is not None] or [None]
            yield {
                "conv": conv, "place": place, "codes": codes, "guess": guess,
                "first_turn": known[0], "last_turn": known[-1], "turns": len(set(known) - {None}),
            }
            place += 1


def map_rows(df: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], columns: str, size: int = 2_000) -> DataFrame:
    """Run a function over the rows of each partition, as they come."""
    schema = _parse_datatype_string(columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = iter(function(r for b in batches for r in b.to_pylist()))
        while some := list(islice(made, size)):
            yield pa.RecordBatch.from_pylist(some, to_arrow_schema(schema))

    return df.mapInArrow(run, schema)


def conversations(rows: Iterator[dict]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of each conversation of a sorted partition, one conversation after the other."""
    return groupby(rows, key=lambda r: r["conv"])


def fix_up(chunks: Iterable[dict]) -> Iterator[dict]:
    """Give each chunk of a conversation, from the last to the first, the true costs to go at its end."""
    true = END
    for chunk in chunks:
        yield chunk | {"costs": list(true)}
        guess = END
        for code in reversed(chunk["codes"]):
            if true == guess:
                true = tuple(chunk["guess"])
                break
            true, guess = before(code, true), before(code, guess)


def traces(chunk: dict) -> dict:
    """A chunk's edits for every state it may be entered in."""
    costs, ahead = tuple(chunk["costs"]), []
    for code in reversed(chunk["codes"]):
        ahead.append(costs)
        costs = before(code, costs)
    found = []
    for state in range(4):
        letters, spent = [], 0
        for code, costs in zip(chunk["codes"], reversed(ahead)):
            more, state, cost = trace(code, costs, state)
            letters.append(more)
            spent += cost
        found.append({"audit": "".join(letters), "state": state, "cost": spent})
    return chunk | {"traces": found}


def put_together(conv: object, chunks: Iterable[dict]) -> dict:
    """Counts, cost and edits of a conversation from its chunks in order."""
    state, cost, audit, before_role = START, 0, [], None
    faults, illegal, turns, first, last = np.zeros(3, np.int64), 0, 0, None, None
    for chunk in chunks:
        taken = chunk["traces"][state]
        audit.append(taken["audit"])
        state, cost = taken["state"], cost + taken["cost"]
        codes = np.frombuffer(chunk["codes"], np.uint8)
        faults += [np.count_nonzero(codes & fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        roles = codes & 3 if before_role is None else np.append(before_role, codes & 3)
        illegal += int(np.count_nonzero(~LEGAL[roles[:-1], roles[1:]]))
        before_role = roles[-1]
        if chunk["turns"]:
            turns += chunk["turns"] - (chunk["first_turn"] == last)
            first, last = chunk["first_turn"] if first is None else first, chunk["last_turn"]
    inserts = closing_inserts(state)
    gaps = 0 if first is None else last - first + 1 - turns
    blank, duplicate, truncated = faults.tolist()
    return {
        "conv": conv, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated,
        "illegal": illegal, "cost": cost + INSERT * inserts, "audit": "".join(audit) + "I" * inserts,
    }


def repairs(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that repair it.

    Turns are taken in the order of ``turn``, nulls first; turns with equal
    numbers by role, then by a digest of their text. Returns ``conv`` and

    - ``gaps``: numbers missing between the first and the last turn
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault
      (nothing but white space; role and text as in an earlier turn; the last
      character is none of ``.!?``)
    - ``illegal``: neighbours other than system-user, user-assistant, assistant-user
    - ``cost`` and ``audit``: the edits (Delete, Insert, Keep, Rename) in
      order; of equally cheap ones the first in the alphabet

    Null roles and texts count as empty. An empty table gives no rows.
    """
    kind = turns.schema[conv].dataType.simpleString()
    short = coded(turns, conv, turn, role, text).drop("text")
    earlier = F.expr("row_number() OVER (PARTITION BY conv, role, digest ORDER BY turn)")
    short = short.withColumn("copy", earlier)
    code = F.when((F.col("copy") > 1) & (F.col("code") < BLANK), F.col("code").bitwiseAND(3) + DUPLICATE).otherwise(F.col("code"))
    order = ["conv", "turn", "role", "digest", "copy"]
    ordered = short.withColumn("code", code).repartitionByRange(*order).sortWithinPartitions(*order)
    chunk_types = f"conv {kind}, place long, codes binary, guess array<double>, first_turn long, last_turn long, turns long"
    chunks = written(map_rows(ordered.select("conv", F.col("turn").cast("long"), "code"), cut, chunk_types), "chunks")

    fixed = f"{chunk_types}, costs array<double>"
    traced = f"{fixed}, traces array<struct<audit: string, state: int, cost: long>>"
    result = f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

    backwards = chunks.repartition("conv").sortWithinPartitions("conv", F.desc("place"))
    true = map_rows(backwards, lambda rows: (r for _, some in conversations(rows) for r in fix_up(some)), fixed)
    edited = map_rows(true.repartition("place"), lambda rows: map(traces, rows), traced)
    forwards = edited.repartition("conv").sortWithinPartitions("conv", "place")
    return map_rows(forwards, lambda rows: (put_together(*c) for c in conversations(rows)), result).withColumnRenamed("conv", conv)


def repaired_turns(turns: DataFrame, found: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: the conversation, ``position`` from 0, ``role`` and ``text``.

    ``found`` is the result of :func:`repairs` for the same turns. A partition
    holds whole conversations in order. They are streamed past their edits, so
    memory doesn't grow with the length of a conversation.
    """
    kind = turns.schema[conv].dataType.simpleString()
    texts = coded(turns, conv, turn, role, text).drop("code").withColumn("audit", F.lit(None).cast("string"))
    audits = found.select(F.col(conv).alias("conv"), "audit")
    both = texts.unionByName(audits, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "digest").select("conv", "audit", "role", "text")

    def apply(rows: Iterator[dict]) -> Iterator[tuple[str, str]]:
        letters, state = iter(next(rows)["audit"]), START
        for row in rows:
            while (letter := next(letters)) == "I":
                state = FREE[state]
                yield ("user" if state == USER else "assistant"), ""
            if letter == "K":
                state = KEPT[ROLES[row["role"][0]]][state]
                yield row["role"], row["text"]
            elif letter == "R":
                state = FREE[state]
                yield ("user" if state == USER else "assistant"), row["text"]
        for _ in letters:
            state = FREE[state]
            yield ("user" if state == USER else "assistant"), ""

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for c, some in conversations(rows):
            yield from ({"conv": c, "position": i, "role": r, "text": t} for i, (r, t) in enumerate(apply(some)))

    return map_rows(both, run, f"conv {kind}, position long, role string, text string").withColumnRenamed("conv", conv)


def digests(repaired: DataFrame, conv: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line breaks.

    Takes the result of :func:`repaired_turns` as it is: partitions of whole conversations in order.
    """
    kind = repaired.schema[conv].dataType.simpleString()

    def digest(rows: Iterable[dict]) -> str:
        found = hashlib.sha256()
        for row in rows:
            found.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
        return found.hexdigest()

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        return ({"conv": c, "repaired_sha256": digest(some)} for c, some in conversations(rows))

    return map_rows(repaired.withColumnRenamed(conv, "conv"), run, f"conv {kind}, repaired_sha256 string").withColumnRenamed("conv", conv)
