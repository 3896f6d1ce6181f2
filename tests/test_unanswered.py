"""The list of unanswered newcomers, kept over batches in any order."""

import random

from threadlens.schemas import COMMENTS
from threadlens.streaming import comments as stream


def _batch(spark, rows):
    names = ["id", "author", "created_utc", "parent_id", "retrieved_on", "subreddit", "link_id"]
    filled = [{**dict.fromkeys(f.name for f in COMMENTS.fields), **dict(zip(names, r))} for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in COMMENTS.fields) for r in filled], COMMENTS)


def _plain(rows):
    """The same list from all crawls at once."""
    latest = {}
    for r in sorted(rows, key=lambda r: r[4]):
        latest[r[0]] = r
    posts = {}
    for r in latest.values():
        if r[1] is not None and r[2].isdigit():
            posts.setdefault(r[1], []).append((int(r[2]), r[0]))
    out = set()
    for author, own in posts.items():
        first = min(own)[1]
        if all(r[3] != f"t1_{first}" or r[1] == author for r in latest.values()):
            out.add((author, first, latest[first][5], latest[first][6], len(own)))
    return out


def _current(spark, folder):
    return {(r["author"], r["first_post_id"], r["subreddit"], r["link_id"], r["total_posts"]) for r in stream.unanswered_newcomers(spark, folder).collect()}


def test_late_replies_earlier_posts_and_changed_crawls(spark, tmp_dir):
    # Made-up comments: the reply to a1 comes first; ann's earlier post a0 comes last and is unanswered; a second
    # crawl of the reply to b1 has lost its author, then moves to another parent.
    batches = [
        [("r1", "bo", "50", "t1_a1", 1, "s", "t"), ("b2", "bo", "60", "t1_r1", 1, "s", "t")],
        [("a1", "ann", "40", "t3_x", 1, "s", "t"), ("r2", "cy", "70", "t1_r1", 1, "s", "t")],
        [("a0", "ann", "30", "t3_x", 1, "u", "v"), ("r2", None, "70", "t1_r1", 2, "s", "t")],
        [("r2", None, "70", "t1_a0", 3, "s", "t")],
    ]
    seen = []
    for i, rows in enumerate(batches):
        seen += rows
        stream.merge_batch(spark, _batch(spark, rows), tmp_dir, stream.UNANSWERED, i)
        assert _current(spark, tmp_dir) == _plain(seen), i


def test_random_crawls_in_any_order(spark, tmp_dir):
    rng = random.Random(8)
    rows = []
    for i in range(160):
        for crawl in range(1, 2 + (rng.random() < 0.4)):
            author = rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"])
            rows.append((f"{i}", author, rng.choice([str(rng.randrange(90)), "soon"]), f"t1_{rng.randrange(160)}", crawl, "s", f"t{i}"))
    rng.shuffle(rows)
    for i in range(4):
        stream.merge_batch(spark, _batch(spark, rows[i::4]), tmp_dir, stream.UNANSWERED, i)
    want = _plain(rows)
    assert want and _current(spark, tmp_dir) == want
