"""Conversation repair against a search over all edits. All chat turns here are made up for the test."""

import hashlib
import heapq
import random

import pytest

from threadlens.llm import conversation_repair as repair

LEGAL = {"su", "ua", "au"}


def plain_repair(rows):
    """Cheapest edits by a search over (cost, letters), without any of the operator's tables."""
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, made = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))

        def go(more, letter, to, role, text):
            if (last + role[:1] in LEGAL) if last else role[:1] in ("s", "u"):
                heapq.heappush(queue, (cost + more, audit + letter, to, role[:1], (*made, (role, text))))

        for role in ("user", "assistant"):
            go(5, "I", i, role, "")
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, made))
            if faults[i] in ("", "truncated"):
                stays = 5 if faults[i] else 0
                go(stays, "K", i + 1, role, text)
                for other in ("user", "assistant"):
                    go(1 + stays, "R", i + 1, other, text)
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in LEGAL for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest() if made else None
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role.encode(), hashlib.sha256(text.encode()).digest())


@pytest.mark.parametrize("chunk", [1, 3, 128])
def test_matches_a_full_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK_TURNS", chunk)
    rng = random.Random(chunk)
    talks = {}
    for conv in range(150):
        roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool", ""]])
        texts = ["Yes.", "No!", "cut off", "", " \n", "Naïve?\n", "end.\xa0", f"only {conv}."] + [f"t{i}{rng.choice('.x')}" for i in range(9)]
        talks[conv] = [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 14))]
    talks[1000] = [(i, "user", f"unended {i}") for i in range(40)] + [(99, "assistant", "Done.")]
    talks[1001] = [(0, "user", "same.")] * 30
    talks[1002] = [(0, "user", "long " * 300_000 + "."), (1, "assistant", "ok.")]
    turns = spark.createDataFrame([(c, *t, "x") for c, ts in talks.items() for t in ts], "conv_id long, turn long, role string, text string, conv string")
    found = repair.repairs(turns)
    digests = repair.digests(repair.repaired_turns(turns, found))
    got = {r["conv_id"]: tuple(r)[1:] for r in found.join(digests, "conv_id", "left").collect()}
    assert set(got) == set(talks)
    for conv, rows in talks.items():
        assert got[conv] == plain_repair(sorted(rows, key=order)), rows[:20]


def test_nulls_and_no_rows(spark):
    kind = "conv_id string, turn int, role string, text string"
    found = repair.repairs(spark.createDataFrame([("a", None, None, None), (None, 1, "user", "Hi.")], kind))
    assert {r["conv_id"]: r["audit"] for r in found.collect()} == {"a": "D", None: "D"}
    none = repair.repairs(spark.createDataFrame([], kind))
    assert none.count() == 0 and repair.repaired_turns(spark.createDataFrame([], kind), none).count() == 0
