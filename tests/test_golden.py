"""Small inputs built in the test, with the answers worked out by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from threadlens.functions.columns import argmax_label, cut, unit_hash, word_count
from threadlens.functions.text import clean_text
from threadlens.operators import models, sampling, text


def test_clean_text_example(spark):
    df = spark.createDataFrame(
        [("@sam Great day!! #fun :P http://x.y HTTP://X.Y -- cats, running.",), ("ok � bad byte",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == ["Great day! HTTP://X.Y cats running", "", ""]


def test_terms_example(spark):
    docs = spark.createDataFrame([("a", "Été don't a_b x 42")], "k string, body string")
    rows = text.term_rows(docs, "k", "body")
    assert text.token_lists(docs, "k", rows).first()["tokens"] == ["été", "don", "a_b", "42"]


def test_word_count_treats_no_break_space_as_space(spark):
    df = spark.createDataFrame([("a b  c",), ("",), (None,), (" a b ",)], "t string")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [3, 0, 0, 2]


def test_unit_hash_matches_md5(spark):
    df = spark.createDataFrame([("alice",), ("Bob",)], "k string")
    got = [r[0] for r in df.select(unit_hash("sample", "k")).collect()]
    want = [int(hashlib.md5(f"sample:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in ("alice", "Bob")]
    assert got == pytest.approx(want, abs=1e-15)


def test_cut_is_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (50.5,), (800.0,), (801.0,)], "x double")
    got = [r[0] for r in df.select(cut("x", [0, 50, 100, 150, 200, 800])).collect()]
    assert got == [None, 1, 2, 5, None]


def test_argmax_ties_go_to_smallest_key(spark):
    df = spark.createDataFrame(
        [({"Liberal": 0.4, "Green": 0.4, "Conservative": 0.2},), ({},), (None,), ({"Green": None, "Liberal": 0.1},)],
        "m map<string,double>",
    )
    assert [r[0] for r in df.select(argmax_label("m")).collect()] == ["Green", None, None, "Liberal"]


def test_chi2_example(spark):
    # Class 1 docs {a}, {a,b}, {a}; class 0 doc {b}.
    docs = spark.createDataFrame([("d1", True), ("d2", True), ("d3", True), ("d4", False)], "k string, y boolean")
    w = spark.createDataFrame(
        [("d1", "a", 1), ("d2", "a", 1), ("d2", "b", 1), ("d3", "a", 1), ("d4", "b", 1)], "k string, term string, w int"
    )
    got = {r["term"]: r["chi2"] for r in text.chi2_scores(w, docs, "k", "y", "w").collect()}
    assert got["a"] == pytest.approx(1.0)
    assert got["b"] == pytest.approx(0.666667, abs=1e-6)


def test_odds_2x2_example(spark):
    rows = [(False, False)] * 30 + [(False, True)] * 10 + [(True, False)] * 20 + [(True, True)] * 40
    r = models.odds_2x2(spark.createDataFrame(rows, "x boolean, y boolean"), "x", "y").first()
    assert r["intercept"] == pytest.approx(-1.0986, abs=1e-4)
    assert r["slope"] == pytest.approx(1.7918, abs=1e-4)
    assert r["std_error"] == pytest.approx(0.4564, abs=1e-4)
    assert r["odds_ratio"] == pytest.approx(6.0)
    assert r["aic"] == pytest.approx(125.3685, abs=1e-4)


def test_odds_2x2_zero_cell_is_null(spark):
    rows = [(False, False), (True, True), (False, True)]
    r = models.odds_2x2(spark.createDataFrame(rows, "x boolean, y boolean"), "x", "y").first()
    assert all(v is None for v in r)


def test_folds_are_exact_and_balanced(spark):
    n = 1003
    df = spark.createDataFrame([(f"u{i}", i % 3 == 0) for i in range(n)], "author string, y boolean")
    f = sampling.stratified_folds(df, "author", "y", k=5, buckets=16).collect()
    assert len(f) == n and len({r["author"] for r in f}) == n
    for cls in (False, True):
        sizes = [sum(1 for r in f if r["y"] == cls and r["fold"] == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    # Same numbering as a plain sort by (u, author) within each class.
    import hashlib as h

    for cls in (False, True):
        keys = sorted(
            (int(h.md5(f"fold:{r['author']}".encode()).hexdigest()[:8], 16), r["author"]) for r in f if r["y"] == cls
        )
        want = {a: i % 5 for i, (_, a) in enumerate(keys)}
        assert all(r["fold"] == want[r["author"]] for r in f if r["y"] == cls)


def test_folds_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"u{i}", i % 2 == 0) for i in range(400)], "author string, y boolean")
    a = {r["author"]: r["fold"] for r in sampling.stratified_folds(df, "author", "y").collect()}
    b = {r["author"]: r["fold"] for r in sampling.stratified_folds(df.repartition(7), "author", "y").collect()}
    assert a == b


def test_balanced_sample_with_one_class_keeps_nothing(spark):
    df = spark.createDataFrame([(f"u{i}", True) for i in range(50)], "author string, y boolean")
    assert sampling.balanced_sample(df, "author", "y").count() == 0


def test_class_balance_rates(spark):
    df = spark.createDataFrame([(f"u{i}", i < 30) for i in range(100)], "author string, y boolean")
    got = {r["y"]: (r["authors"], r["keep_rate"]) for r in sampling.class_balance(df, "y").collect()}
    assert got == {True: (30, 1.0), False: (70, pytest.approx(30 / 70))}


def test_histogram_of_constant_column(spark):
    from threadlens.operators.reports import equal_width_histogram

    df = spark.createDataFrame([(3,), (3,)], "v int")
    rows = equal_width_histogram(df, "v", 10).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["authors"] for r in rows) == 2
    assert rows[0]["lo"] == 2.5 and rows[-1]["hi"] == 3.5


def test_first_posts_keep_all_ties_on_request(spark):
    from threadlens.operators.threads import first_posts

    df = spark.createDataFrame(
        [("a", "x2", 10), ("a", "x1", 10), ("a", "x3", 11), ("b", "y", 5)], "author string, id string, created_secs long"
    )
    first = {(r["author"], r["first_post_id"]) for r in first_posts(df, fields=[]).collect()}
    every = {(r["author"], r["first_post_id"]) for r in first_posts(df, fields=[], ties="all").collect()}
    assert first == {("a", "x1"), ("b", "y")}
    assert every == {("a", "x1"), ("a", "x2"), ("b", "y")}


def test_crosstab_fills_empty_cells(spark):
    from threadlens.operators.reports import crosstab

    df = spark.createDataFrame([("none", True), ("none", False), ("long", True)], "c string, y boolean")
    got = {r["c"]: (r["false"], r["true"]) for r in crosstab(df, "c", "y", [False, True]).collect()}
    assert got == {"none": (1, 1), "long": (0, 1)}


def test_array_time_helpers(spark):
    import datetime as dt

    from threadlens.functions.columns import days_to_second_post, nth_post, parse_timestamps

    df = spark.createDataFrame(
        [(["2009-01-02 00:10:00.0", "2009-01-01 23:50:00.0", "bad"],), (["2009-01-01 00:00:00.0"],)], "t array<string>"
    )
    out = df.select(parse_timestamps("t").alias("ts")).select(
        "ts", days_to_second_post("ts").alias("d"), nth_post("ts", 0).alias("first")
    ).collect()
    assert out[0]["ts"][2] is None and out[0]["first"] == dt.datetime(2009, 1, 2, 0, 10)
    assert [r["d"] for r in out] == [0, None]


def test_dummies_leave_out_the_baseline(spark):
    from threadlens.functions.columns import dummies

    df = spark.createDataFrame([("Green",), ("Conservative",), (None,)], "l string")
    cols = dummies("l", ["Conservative", "Green", "Liberal"], baseline="Conservative")
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert df.select(*cols).columns == ["is_green", "is_liberal"]
    assert got == [(1, 0), (0, 0), (0, 0)]


def test_union_cohorts_keeps_duplicates(spark):
    from threadlens.operators.reports import union_cohorts

    a = spark.createDataFrame([("x", 1)], "author string, n int")
    b = spark.createDataFrame([("x",)], "author string")
    got = sorted((tuple(r) for r in union_cohorts(a, b, a).collect()), key=repr)
    assert got == [("x", 1), ("x", 1), ("x", None)]


def test_long_history_positions_are_exact_across_slices(spark):
    from threadlens.operators.threads import author_history_long

    # Made-up posts: one busy author over many slices, ties within a second.
    rows = [("hot", f"p{i:03d}", 1000 + (i * 7) % 95, "s", "t3_x", "t3_x", 1, "b") for i in range(300)]
    rows += [("calm", "c1", 50, "s", "t3_x", "t3_x", 1, "b"), ("calm", "c0", 50, "s", "t3_x", "t3_x", 1, "b")]
    df = spark.createDataFrame(
        rows,
        "author string, id string, created_secs long, subreddit string, link_id string, parent_id string, "
        "ups long, body string",
    )
    got = {(r["author"], r["post_id"]): r["position"] for r in author_history_long(df, slice_seconds=10).collect()}
    for author in ("hot", "calm"):
        order = sorted((s, i) for a, i, s, *_ in rows if a == author)
        assert [got[(author, i)] for _, i in order] == list(range(len(order)))


def test_batch_scorer_calls_in_batches_of_a_thousand(spark):
    from threadlens.operators.leaning import score_in_batches

    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2500)], "k int, body string").coalesce(1)

    def scorer(texts):
        # Reports the size of the call it was given, as a made-up class score.
        return [{"Green": float(len(texts))} for _ in texts]

    got = score_in_batches(docs, "body", scorer, batch_size=1000).select(F.col("scores")["Green"].alias("n"))
    sizes = sorted(r["n"] for r in got.collect())
    assert sizes.count(1000.0) == 2000 and sizes.count(500.0) == 500


def test_protected_words_are_not_stemmed(spark):
    docs = spark.createDataFrame([("d", "Running was Fun")], "k string, body string")
    stems = spark.createDataFrame([("running", "run"), ("was", "wa"), ("fun", "fun")], "token string, stem string")
    stop = spark.createDataFrame([(" Was ",)], "word string")
    assert text.stemmed_text(docs, "k", "body", stems).first()["stemmed"] == "run wa fun"
    assert text.stemmed_text(docs, "k", "body", stems, stop).first()["stemmed"] == "run was fun"


def test_feature_helpers(spark):
    import datetime as dt

    from threadlens.operators.features import days_since, fill_reply_stats, vote_flags, weekday_dummies
    from threadlens.operators.reports import attach_labels

    df = spark.createDataFrame(
        [(dt.datetime(2009, 1, 4, 12, 0), 1167609600 + 86400 * 3, -2)], "ts timestamp, secs long, ups long"
    )
    r = df.select(*weekday_dummies(F.col("ts"), weekend=True), *vote_flags(F.col("ups"), negative=True),
                  days_since(F.col("secs")).alias("date")).first()
    assert (r["sun"], r["sat"], r["weekend"], r["has_ups"], r["neg_ups"], r["date"]) == (1, 0, 1, 0, 1, 3.0)
    users = spark.createDataFrame([("a", None, None), ("b", 2, 1.5)], "author string, first_post_total_responses long, "
                                  "first_post_avg_response_ups double")
    filled = {r["author"]: (r[1], r[2]) for r in fill_reply_stats(users).collect()}
    assert filled == {"a": (0, 0.0), "b": (2, 1.5)}
    labels = spark.createDataFrame([("b", "Green")], "author string, leaning string")
    got = {r["author"]: r["leaning"] for r in attach_labels(users, labels, "author").collect()}
    assert got == {"a": None, "b": "Green"}
