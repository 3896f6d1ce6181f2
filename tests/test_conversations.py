"""Reply trees, greetings and survival on small made-up dumps."""

import random

from pyspark.sql import functions as F

from threadlens.operators import conversations


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, parent_id string")


def test_long_chain_circle_and_missing_parent(spark, monkeypatch):
    # Made-up comments: a chain of 1,000 replies, a circle with a comment below it, a reply to itself, and a lost parent.
    chain = [("c0", "t3_x")] + [(f"c{i}", f"t1_c{i - 1}") for i in range(1, 1001)]
    circle = [("o1", "t1_o3"), ("o2", "t1_o1"), ("o3", "t1_o2"), ("under", "t1_o2"), ("self", "t1_self")]
    lost = [("l1", "t1_gone"), ("l2", "t1_l1"), ("x", "t3_c5"), ("none", None)]
    rounds = []
    keep = conversations.reliable_checkpoint
    monkeypatch.setattr(conversations, "reliable_checkpoint", lambda df: rounds.append(1) or keep(df))
    got = {r["id"]: tuple(r)[1:] for r in conversations.conversation_trees(_rows(spark, chain + circle + lost)).collect()}
    assert len(got) == len(chain) + len(circle) + len(lost)
    assert len(rounds) <= 13
    for i in (0, 1, 499, 1000):
        assert got[f"c{i}"] == ("c0", i, 1000 - i, True)
    assert all(got[c[0]] == (None, None, None, None) for c in circle)
    assert got["l1"] == ("l1", 0, 1, False) and got["l2"] == ("l1", 1, 0, False)
    assert got["x"] == ("x", 0, 0, True) and got["none"] == ("none", 0, 0, False)


def test_random_trees_match_a_plain_walk(spark):
    rng = random.Random(5)
    parent = {i: (rng.randrange(max(0, i - 6), i) if i and rng.random() < 0.95 else None) for i in range(400)}
    rows = [(f"n{i}", "t3_x" if p is None else f"t1_n{p}") for i, p in parent.items()]
    below, want = dict.fromkeys(parent, 0), {}
    for i in parent:
        top, depth = i, 0
        while parent[top] is not None:
            top, depth = parent[top], depth + 1
            below[top] += 1
        want[i] = (top, depth)
    got = conversations.conversation_trees(_rows(spark, rows)).collect()
    assert {(r["id"], r["top_id"], r["depth"], r["descendants"]) for r in got} == {(f"n{i}", f"n{t}", d, below[i]) for i, (t, d) in want.items()}


def test_empty_dump(spark):
    assert conversations.conversation_trees(_rows(spark, [])).count() == 0


def test_greeter_counts_a_newcomer_once_and_only_later_posts_as_return(spark):
    # Made-up comments: bo answers ann twice and cy once; only ann posts after bo's first answer.
    rows = [
        ("a1", "ann", 10, "t3_x"), ("b1", "bo", 20, "t1_a1"), ("b2", "bo", 40, "t1_a1"), ("a2", "ann", 30, "t3_x"),
        ("c1", "cy", 15, "t3_x"), ("c2", "cy", 50, "t1_c1"), ("b3", "bo", 50, "t1_c1"), ("n1", None, 60, "t1_a1"),
    ]
    v = spark.createDataFrame(rows, "id string, author string, created_secs long, parent_id string")
    assert [tuple(r) for r in conversations.newcomer_greeters(v).collect()] == [("bo", 2, 1, 0.5)]


def test_survival_never_rises(spark, sf001):
    from threadlens.plans import reports

    for r in reports.return_survival(spark, sf001).groupBy("response_class").agg(F.sort_array(F.collect_list(F.struct("days", "not_returned"))).alias("c")).collect():
        shares = [x["not_returned"] for x in r["c"]]
        assert shares == sorted(shares, reverse=True) and 0 <= shares[-1] <= shares[0] <= 1
