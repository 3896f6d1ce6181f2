"""Jobs without a SQL statement, against separate calculations in NumPy and pandas."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest

from threadlens.operators import sampling
from threadlens.operators.features import FEATURES, PREDICTIVE, REDUCED
from threadlens.plans import models, reports, sentiment, threads


@pytest.fixture(scope="module")
def table(spark, sf001):
    return reports.retention_features(spark, sf001).toPandas()


def newton_fit(table, features):
    """Coefficients and log-likelihood of an unpenalised logit, fitted on standardised columns."""
    x, y = table[features].to_numpy(float), table["multi_post"].to_numpy(float)
    spread = x.std(axis=0)
    z = np.column_stack([(x - x.mean(axis=0)) / spread, np.ones(len(x))])
    b = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ b))
        b += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]), z.T @ (y - p))
    p = 1 / (1 + np.exp(-z @ b))
    return dict(zip(features, b / np.append(spread, 1))), np.sum(np.log(np.where(y > 0, p, 1 - p)))


def test_logit_jobs_equal_a_newton_fit(spark, sf001, table):
    reduced, full = newton_fit(table, REDUCED)[0], newton_fit(table, FEATURES)[0]
    got = {r.term: r.coefficient for r in models.retention_logit(spark, sf001).collect()}
    assert {f: got[f] for f in REDUCED} == pytest.approx(reduced, abs=1e-5)
    fits = {r.model: r.log_likelihood for r in models.logit_model_comparison(spark, sf001).collect()}
    want = {"full": FEATURES, "reduced": REDUCED, "predictive": PREDICTIVE}
    assert fits == pytest.approx({name: newton_fit(table, f)[1] for name, f in want.items()}, abs=1e-3)
    odds = {r.contrast: r.odds_ratio for r in models.contrast_odds(spark, sf001).collect()}
    any_reply = (reduced["has_short_response"] + reduced["has_long_response"]) / 2
    assert odds == pytest.approx({"any_response": np.exp(any_reply), "per_10_words": np.exp(10 * full["word_count"])}, rel=1e-4)


def test_guessing_baseline_equals_its_definition(spark, sf001):
    folded = sampling.stratified_folds(reports.retention_features(spark, sf001), "author", "multi_post", 5, salt="fold")
    t = folded.select("author", "multi_post", "fold").toPandas()
    draw = t["author"].map(lambda a: int(hashlib.md5(f"dummy:{a}".encode()).hexdigest()[:8], 16) / 2**32)
    for r in models.dummy_baseline(spark, sf001).collect():
        prior = t.loc[t["fold"] != r.fold, "multi_post"].mean()
        test = t["fold"] == r.fold
        assert r.prior == pytest.approx(prior)
        assert r.accuracy == pytest.approx(((draw < prior) == t["multi_post"])[test].mean())


def test_cross_validated_models_cover_all_authors(spark, sf001, table):
    forest = models.random_forest_cv(spark, sf001).toPandas()
    assert forest["test_rows"].sum() == len(table)
    most = max(table["multi_post"].mean(), 1 - table["multi_post"].mean())
    assert (forest["accuracy"] > most - 0.1).all()
    scores = models.retention_classifier_cv(spark, sf001).toPandas().set_index("fold")
    assert scores.loc["mean"].tolist() == pytest.approx(scores.drop("mean").mean().tolist())


@pytest.fixture(scope="module")
def latest(sf001):
    comments = pd.read_parquet(os.path.join(sf001, "comments.parquet"), columns=["id", "parent_id", "subreddit", "body", "retrieved_on"])
    return comments.sort_values("retrieved_on").drop_duplicates("id", keep="last")


def test_word_count_quantiles_lie_near_the_exact_ranks(spark, sf001, latest):
    words = latest["body"].map(lambda b: len(re.findall(r"\S+", b or "")))
    for r in reports.approx_word_count_quantiles(spark, sf001).collect():
        own = words[latest["subreddit"] == r.subreddit]
        assert r.n == len(own)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (own < value).mean() <= share + 0.001 and (own <= value).mean() >= share - 0.001


def test_comment_sentiment_counts_every_reply(spark, sf001, latest):
    first = {r.author: r.first_post_id for r in threads.first_posts(spark, sf001).collect()}
    replies = latest["parent_id"].value_counts()
    for r in sentiment.reply_sentiment(spark, sf001).collect():
        assert r.pos_replies + r.neg_replies == replies.get(f"t1_{first[r.author]}", 0)
    scored = sentiment.first_post_sentiment(spark, sf001).collect()
    assert {r.author for r in scored} == set(first)
    assert all(r.positive == (r.prob_positive > 0.5) for r in scored)
