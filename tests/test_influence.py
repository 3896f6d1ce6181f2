"""Author influence against a dense solution of the defining equations."""

import numpy as np
import pytest

from threadlens.operators.influence import author_influence

SCHEMA = "id string, author string, created_secs long, parent_id string"


def _dense(rows, damping=0.85):
    """Solve influence = (1 - damping) / N + damping * (arriving shares + even share of those who answer nobody)."""
    posts = [r for r in rows if r[1] not in (None, "[deleted]") and r[2] is not None]
    names = sorted({r[1] for r in posts})
    at, owner, n = {a: i for i, a in enumerate(names)}, {r[0]: r[1] for r in posts}, len(names)
    w = np.zeros((n, n))
    for _, author, _, parent in posts:
        other = owner.get(parent[3:]) if parent and parent.startswith("t1_") else None
        if other and other != author:
            w[at[author], at[other]] += 1
    given = w.sum(axis=1, keepdims=True)
    step = np.where(given > 0, w / np.maximum(given, 1), 1 / n)
    x = np.linalg.solve(np.eye(n) - damping * step.T, np.full(n, (1 - damping) / n))
    return {a: (x[i], int(w[:, i].sum()), int((w[:, i] > 0).sum())) for a, i in at.items()}


def _check(spark, rows):
    got = author_influence(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _dense(rows)
    assert {r["author"] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        influence, received, repliers = want[r["author"]]
        assert r["influence"] == pytest.approx(influence, rel=1e-8)
        assert (r["replies_received"], r["repliers"]) == (received, repliers)
    assert sum(r["influence"] for r in got) == pytest.approx(1)


def test_random_replies_match_the_dense_solution(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        # Made-up comments; low author numbers write more, and some authors never answer anyone.
        author = int(30 * rng.random() ** 2)
        parent = f"t1_c{rng.integers(0, i)}" if i and author % 3 else "t3_x"
        rows.append((f"c{i}", f"a{author}", i, parent))
    _check(spark, rows)


def test_circle_self_replies_placeholders_and_missing_parents(spark):
    # Made-up comments: ann and bo answer each other, cy answers cy, and some rows have no author, time or known parent.
    rows = [
        ("1", "ann", 1, "t1_2"), ("2", "bo", 2, "t1_1"), ("3", "cy", 3, "t1_3"), ("4", "[deleted]", 4, "t1_1"), ("5", None, 5, "t1_1"),
        ("6", "dee", None, "t1_1"), ("7", "eve", 7, "t1_gone"), ("8", "fay", 8, "t1_4"), ("9", "gus", 9, None), ("10", "gus", 9, "t3_1"), ("11", "bo", 11, "t1_3"),
    ]
    _check(spark, rows)


def test_no_replies_and_no_rows(spark):
    _check(spark, [("1", "ann", 1, "t3_x"), ("2", "bo", 2, "t3_x")])
    assert author_influence(spark.createDataFrame([], SCHEMA)).count() == 0
