"""The reply hazard model against a direct evaluation of the partial likelihood."""

import numpy as np
import pytest

from threadlens.operators.hazard import TERMS, hazard_terms, return_spells

SCHEMA = "date double, long_post int, is_response int, age long, returned boolean, answered long, answered_long long"


def _state(row, t):
    """An author's terms at age ``t``: a reply counts once it is earlier than that."""
    date, long_post, is_response, _, _, answered, answered_long = row
    long = answered_long is not None and answered_long < t
    return [date, long_post, is_response, int(answered is not None and answered < t and not long), int(long)]


def _newton(rows):
    risk = []
    for r in rows:
        if r[4]:
            risk.append((np.array(_state(r, r[3]), float), np.array([_state(o, r[3]) for o in rows if o[3] >= r[3]], float)))
    beta = np.zeros(len(TERMS))
    for _ in range(30):
        gradient, information = np.zeros(5), np.zeros((5, 5))
        for own, others in risk:
            w = np.exp(others @ beta)
            w /= w.sum()
            mean = w @ others
            gradient += own - mean
            information += (others - mean).T @ (w[:, None] * (others - mean))
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def _rows(n, seed):
    """Made-up authors. Ages are few, so many tie with each other and with replies; some replies come before age 0."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        answered = int(rng.integers(-2, 30)) if rng.random() < 0.7 else None
        long = None if answered is None or rng.random() < 0.5 else answered + int(rng.integers(0, 8))
        rows.append((float(rng.normal()), int(rng.random() < 0.4), int(rng.random() < 0.5), int(rng.integers(0, 40)), bool(rng.random() < 0.6), answered, long))
    return rows


def test_matches_a_direct_fit(spark):
    rows = _rows(250, 1)
    beta, se = _newton(rows)
    got = {r["term"]: r for r in hazard_terms(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert list(got) == TERMS
    for t, b, s in zip(TERMS, beta, se):
        assert got[t]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-8)
        assert got[t]["std_error"] == pytest.approx(s, rel=1e-6)
        assert got[t]["hazard_ratio"] == pytest.approx(np.exp(b), rel=1e-6)


def test_null_without_a_unique_finite_optimum(spark):
    rows = _rows(60, 2)
    constant = [(*r[:1], 1, *r[2:]) for r in rows]
    nobody_returns = [(*r[:4], False, *r[5:]) for r in rows]
    # No author with a long first comment returns, so that term's likelihood rises for ever.
    separated = [(*r[:4], r[4] and not r[1], *r[5:]) for r in rows]
    for case in (constant, nobody_returns, separated, []):
        got = hazard_terms(spark.createDataFrame(case, SCHEMA)).collect()
        assert len(got) == len(TERMS) and all(v is None for r in got for v in tuple(r)[1:])


def test_spells_of_a_small_dump(spark):
    # Made-up comments: ann returns at age 10 after a short and a long reply, bo never does, and one reply has no time.
    rows = [
        ("a1", "ann", 100, 3, 0, "t3_x"), ("a2", "ann", 110, 3, 0, "t3_x"), ("b1", "bo", 104, 5, 0, "t1_a1"), ("c1", None, 107, 30, 0, "t1_a1"),
        ("d1", "dee", None, 40, 0, "t1_b1"), ("e1", "[deleted]", 130, 1, 0, "t3_x"),
    ]
    v = spark.createDataFrame(rows, "id string, author string, created_secs long, words int, ups long, parent_id string")
    v = v.selectExpr("*", "'s' as subreddit", "timestamp_seconds(created_secs) as created_ts")
    got = {r["author"]: (r["age"], r["returned"], r["answered"], r["answered_long"]) for r in return_spells(v).collect()}
    assert got == {"ann": (10, True, 4, 7), "bo": (26, False, None, None), "[deleted]": (0, False, None, None)}
