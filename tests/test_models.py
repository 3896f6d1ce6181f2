"""Model fits against closed forms and small NumPy calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.operators import models, sentiment, threads
from threadlens.plans import models as plans


def _data(n=600, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.integers(0, 2, n)
    x2 = rng.normal(0, 1, n)
    logit = -0.3 + 1.1 * x1 - 0.7 * x2
    y = rng.random(n) < 1 / (1 + np.exp(-logit))
    return x1, x2, y


def _newton(X, y, penalty=0.0):
    b = np.zeros(X.shape[1])
    pen = np.diag([penalty] * (X.shape[1] - 1) + [0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (y - p) - pen @ b
        H = X.T @ (X * (p * (1 - p))[:, None]) + pen
        b = b + np.linalg.solve(H, g)
    p = 1 / (1 + np.exp(-X @ b))
    H = X.T @ (X * (p * (1 - p))[:, None]) + pen
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return b, np.sqrt(np.diag(np.linalg.inv(H))), ll


def test_logit_matches_newton(spark):
    x1, x2, y = _data()
    df = spark.createDataFrame(
        [(bool(a), int(b), float(c)) for a, b, c in zip(y, x1, x2)], "y boolean, x1 int, x2 double"
    )
    fit = models.fit_logit(df, "y", ["x1", "x2"])
    X = np.column_stack([x1, x2, np.ones(len(y))])
    b, se, ll = _newton(X, y.astype(float))
    got = [fit.coefficients[t] for t in ["x1", "x2", "intercept"]]
    assert got == pytest.approx(b.tolist(), abs=1e-6)
    assert [fit.std_errors[t] for t in ["x1", "x2", "intercept"]] == pytest.approx(se.tolist(), abs=1e-6)
    assert fit.log_likelihood == pytest.approx(ll, abs=1e-6)
    assert fit.aic == pytest.approx(2 * 3 - 2 * ll, abs=1e-6)


def test_penalised_logit_matches_newton(spark):
    x1, x2, y = _data(seed=5)
    df = spark.createDataFrame(
        [(bool(a), int(b), float(c)) for a, b, c in zip(y, x1, x2)], "y boolean, x1 int, x2 double"
    )
    model = models.penalised_logit(df, "y", ["x1", "x2"], c=1.0)
    X = np.column_stack([x1, x2, np.ones(len(y))])
    b, _, _ = _newton(X, y.astype(float), penalty=1.0)
    got = [*model.coefficients.toArray().tolist(), model.intercept]
    assert got == pytest.approx(b.tolist(), abs=1e-4)


def test_exact_auc_counts_ties_half(spark):
    rows = [(3.0, True), (3.0, False), (1.0, False), (2.0, True), (2.0, False), (5.0, True)]
    df = spark.createDataFrame(rows, "s double, y boolean")
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert models.exact_auc(df, "s", "y") == pytest.approx(want)
    assert models.exact_auc(df.filter("y"), "s", "y") is None


def test_metrics_undefined_ratio_is_zero(spark):
    df = spark.createDataFrame([(False, False), (True, False)], "y boolean, p boolean")
    m = models.classification_metrics(df, "y", "p").first()
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.5, 0.0, 0.0)


def test_naive_bayes_saved_model_predicts_the_same(spark, tmp_dir):
    # Made-up labelled texts for the test.
    texts = [
        (1, "great happy day love it", True),
        (2, "love this great thing", True),
        (3, "sad bad awful day", False),
        (4, "awful sad thing hate it", False),
        (5, "happy love", True),
        (6, "hate bad", False),
    ]
    df = spark.createDataFrame(texts, "id long, text string, pos boolean")
    model = sentiment.NaiveBayesText.fit(df, "id", "text", "pos", None, k=5)
    path = f"{tmp_dir}/model"
    model.save(path)
    again = sentiment.train_or_load(spark, path, lambda: pytest.fail("a saved model must be reused"))
    a = model.predict(df, "id", "text").orderBy("id").collect()
    b = again.predict(df, "id", "text").orderBy("id").collect()
    assert a == b
    assert [r["predicted"] for r in a] == [t[2] for t in texts]


def test_naive_bayes_matches_formula(spark):
    texts = [(1, "aa bb", True), (2, "aa cc", False), (3, "bb bb dd", True), (4, "", False)]
    df = spark.createDataFrame(texts, "id long, text string, pos boolean")
    model = sentiment.NaiveBayesText.fit(df, "id", "text", "pos", None, k=800)
    w = {1: {"aa": 1 / 2**0.5, "bb": 1 / 2**0.5}, 2: {"aa": 1 / 2**0.5, "cc": 1 / 2**0.5},
         3: {"bb": 2 / 5**0.5, "dd": 1 / 5**0.5}, 4: {}}
    terms = ["aa", "bb", "cc", "dd"]
    s = {c: {t: sum(w[i].get(t, 0) for i, _, y in texts if y == c) for t in terms} for c in (False, True)}
    lt = {c: {t: np.log((s[c][t] + 1) / (sum(s[c].values()) + 4)) for t in terms} for c in (False, True)}
    lp = {False: np.log(3 / 6), True: np.log(3 / 6)}
    got = {r["id"]: r["prob_pos"] for r in model.predict(df, "id", "text").collect()}
    for i, _, _ in texts:
        s0 = lp[False] + sum(v * lt[False][t] for t, v in w[i].items())
        s1 = lp[True] + sum(v * lt[True][t] for t, v in w[i].items())
        assert got[i] == pytest.approx(1 / (1 + np.exp(s0 - s1)))


def test_random_forest_importances_sum_to_one(spark):
    x1, x2, y = _data(n=300)
    df = spark.createDataFrame(
        [(bool(a), int(b), float(c)) for a, b, c in zip(y, x1, x2)], "y boolean, x1 int, x2 double"
    )
    model = models.random_forest(df, "y", ["x1", "x2"])
    imp = models.importances(model, ["x1", "x2"], spark).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert [r["rank"] for r in imp] == [1, 2]
    assert df.select(F.count("*")).first()[0] == 300


def _table(spark, parts):
    rows = [(name, bool(y), float(a), float(b)) for name, (xs, ys) in parts.items() for (a, b), y in zip(xs, ys)]
    return spark.createDataFrame(rows, "part string, y boolean, a double, b double")


def test_many_logits_match_newton_and_are_null_without_an_optimum(spark):
    from threadlens.operators import logit

    rng = np.random.default_rng(11)
    good = {}
    for name, n, shift in [("one", 300, 0.0), ("two", 900, 1200.0)]:
        x = np.column_stack([rng.integers(0, 2, n), rng.normal(shift, 3, n)])
        good[name] = (x, rng.random(n) < 1 / (1 + np.exp(0.4 - x[:, 0] - 0.2 * (x[:, 1] - shift))))
    x = rng.normal(0, 1, (80, 2))
    bad = {
        "separated": (x, x[:, 0] > 0.1),
        "partly separated": (np.column_stack([np.arange(80) % 8 == 0, x[:, 1]]), (np.arange(80) % 8 == 0) | (rng.random(80) < 0.5)),
        "constant feature": (np.column_stack([np.ones(80), x[:, 1]]), rng.random(80) < 0.5),
        "same feature twice": (np.column_stack([x[:, 0], 2 * x[:, 0]]), rng.random(80) < 0.5),
        "single class": (x, np.ones(80, bool)),
    }
    df = _table(spark, good | bad).persist()
    got = {r["part"]: r for r in logit.fit_logits(df, "part", "y", ["a", "b"]).collect()}
    assert set(got) == set(good | bad)
    for name, (x, y) in good.items():
        centre = np.array([0, x[:, 1].mean()])
        b, se, ll = _newton(np.column_stack([x - centre, np.ones(len(y))]), y.astype(float))
        assert got[name]["coefficients"] == pytest.approx([b[0], b[1], b[2] - b[1] * centre[1]], abs=1e-6)
        assert got[name]["std_errors"][:2] == pytest.approx(se[:2].tolist(), abs=1e-6)
        assert got[name]["log_likelihood"] == pytest.approx(ll, abs=1e-6)
    for name in bad:
        assert tuple(got[name])[1:] == (None,) * 4, name
        fit = models.fit_logit(df.filter(F.col("part") == name), "y", ["a", "b"])
        assert fit.aic is None and set(fit.coefficients.values()) == {None}, name
        assert all(tuple(r)[1:] == (None,) * 7 for r in fit.table(spark).collect())


def test_newcomers_are_scored_by_a_model_that_never_saw_them(spark, sf001, tmp_dir):
    from pyspark.ml.classification import LogisticRegressionModel

    from threadlens.operators.features import PREDICTIVE
    from threadlens.plans import models as jobs
    from threadlens.plans.reports import retention_features

    path = f"{tmp_dir}/model"
    got = {r["author"]: r["prob_return"] for r in jobs.newcomer_return_scores(spark, sf001, model_path=path).collect()}
    known = {r["author"] for r in retention_features(spark, sf001, before=jobs.CUTOFF).select("author").collect()}
    everyone = retention_features(spark, sf001)
    assert got and not known & set(got) and known | set(got) == {r["author"] for r in everyone.select("author").collect()}
    again = models.predict_proba(LogisticRegressionModel.load(path), everyone, ["author"], "multi_post", PREDICTIVE)
    assert {r["author"]: r["prob"] for r in again.collect() if r["author"] in got} == got
    assert {r["prob_return"] for r in jobs.newcomer_return_scores(spark, sf001, cutoff=0).collect()} == {None}


def test_community_logits_match_single_fits(spark, sf001):
    from threadlens.operators.features import REDUCED
    from threadlens.plans import models as jobs
    from threadlens.plans.common import comments

    got = jobs.retention_logit_by_community(spark, sf001, least=3).filter("coefficient IS NOT NULL").collect()
    name = got[0]["subreddit"]
    one = comments(spark, sf001).filter(F.col("subreddit") == name)
    from threadlens.functions.columns import word_count
    from threadlens.operators import features, threads

    base = features.author_base(threads.comment_versions(one.withColumn("words", word_count("body")), ["author", "subreddit", "parent_id", "ups", "words"]))
    fit = models.fit_logit(features.retention_features(base), "multi_post", REDUCED)
    for r in got:
        if r["subreddit"] == name:
            assert r["coefficient"] == pytest.approx(fit.coefficients[r["term"]], abs=1e-6)
            assert r["std_error"] == pytest.approx(fit.std_errors[r["term"]], abs=1e-6)


def test_equal_scores_tie_whatever_the_order_of_rows(spark):
    from threadlens.operators import text

    rng = np.random.default_rng(2)
    w = rng.random(300) / 3
    rows = [(int(i), t, float(w[i])) for t in ("b", "a", "c") for i in rng.permutation(300)]
    docs = spark.createDataFrame([(i, i % 3 == 0) for i in range(300)], "id long, y boolean")
    for parts in (1, 7):
        weights = spark.createDataFrame(rows, "id long, term string, w double").repartition(parts)
        got = text.ranked(text.chi2_scores(weights, docs, "id", "y", "w"), "chi2", 3).orderBy("rank").collect()
        assert [r["term"] for r in got] == ["a", "b", "c"] and len({r["chi2"] for r in got}) == 1


def test_leaning_model_shares_the_tone_model_and_the_current_comments(spark, tmp_dir, monkeypatch):
    # Made-up comments: every third author posts twice, and others answer some first comments.
    words = ["good river", "bad road", "tax vote", "green park"]
    comments = [(f"c{i}", f"a{i % 40}", str(1_200_000_000 + i), "town", f"t1_c{i - 40}" if i > 40 else "t3_x", "t3_x", i % 3, 0, words[i % 4], 1_300_000_000) for i in range(54)]
    tables = {
        "comments": (comments, "id string, author string, created_utc string, subreddit string, parent_id string, link_id string, ups long, downs long, body string, retrieved_on long"),
        "sentiment_corpus": ([(i, 4 * (i % 2), words[1 - i % 2]) for i in range(40)], "id long, polarity int, text string"),
        "stems": ([("roads", "road")], "token string, stem string"),
        "leaning_lexicon": ([("tax", "Liberal", 1.0), ("green", "Green", 1.0)], "term string, leaning string, weight double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    fits, passes = [], []
    fit, latest = sentiment.NaiveBayesText.fit, threads.latest_versions
    monkeypatch.setattr(sentiment.NaiveBayesText, "fit", staticmethod(lambda *a, **k: fits.append(1) or fit(*a, **k)))
    monkeypatch.setattr(threads, "latest_versions", lambda *a, **k: passes.append(1) or latest(*a, **k))
    got = plans.sentiment_leaning_logit(spark, tmp_dir).collect()
    assert {r["term"] for r in got} >= {"sentiment", "responses_sentiment", "is_green", "intercept"} and len(got) == 11
    assert len(fits) == 1 and len(passes) == 1
