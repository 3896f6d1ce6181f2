"""Return models: logit summaries, contrasts, exact AUC, cross-validation, forests.

All fits read the model table of :mod:`threadlens.plans.reports` (one row
per author). Fold assignment is exact and reproducible
(:func:`threadlens.operators.sampling.stratified_folds`), so a fold's
training rows never include its test rows.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.columns import unit_hash, word_count
from threadlens.operators import features as feat
from threadlens.operators import hazard, logit, models, sampling, threads
from threadlens.operators.features import FEATURES, PREDICTIVE, REDUCED, flag
from threadlens.plans import leaning, sentiment
from threadlens.plans.common import features_sql, versions
from threadlens.plans.reports import feature_versions, retention_features
from threadlens.session import new_work_dir, reliable_checkpoint

LABEL = "multi_post"
# 2010-07-01 00:00 UTC in epoch seconds.
CUTOFF = 1277942400


def _table(spark: SparkSession, folder: str) -> DataFrame:
    return reliable_checkpoint(retention_features(spark, folder))


def retention_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Logit of returning on the reduced features: coefficients to odds ratios."""
    fit = models.fit_logit(_table(spark, folder), LABEL, REDUCED)
    return fit.table(spark)


def retention_logit_by_community(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """The reduced return model fitted within every community, each with its own first posts.

    A community needs ``least`` authors in every combination of the return
    label with each 0/1 feature; its statistics are null otherwise.
    """
    t = reliable_checkpoint(feat.retention_features(feat.community_author_base(feature_versions(spark, folder)), keep=["subreddit"]))
    flags = [f for f in REDUCED if f != "date"]
    cells = [F.count_if((F.col(f) == v) & (F.col(LABEL) == F.lit(y))) for f in flags for v in (0, 1) for y in (False, True)]
    sizes = t.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors"), (F.least(*cells) >= least).alias("_enough"))
    enough = t.join(sizes.filter("_enough").select("subreddit"), "subreddit", "left_semi")
    fits = logit.fit_logits(reliable_checkpoint(enough.select("subreddit", LABEL, *REDUCED)), "subreddit", LABEL, REDUCED)
    return models.logit_terms(sizes.join(fits, "subreddit", "left"), REDUCED, keep=["subreddit", "authors"]).select(
        "subreddit", "term", "authors", "coefficient", "std_error", "z", "p_value", "ci_low", "ci_high", "odds_ratio"
    )


def _stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every comment with its text and word count, kept as a table in a fresh folder."""
    path = new_work_dir(spark, "latest_comments")
    v = versions(spark, folder, ["author", "subreddit", "parent_id", "ups", "body"]).withColumn("words", word_count("body"))
    v.drop("created_secs", "created_ts").write.parquet(path)
    return threads.with_times(spark.read.parquet(path))


def sentiment_leaning_logit(spark: SparkSession, folder: str) -> DataFrame:
    """Logit of returning on the reduced features, the tone of the first comment and its replies, and the author's leaning.

    All four parts read the current comments, so these are found once and stored, and one tone model scores both kinds of text.
    """
    leanings = ["Liberal", "Libertarian", "Green"]
    latest = _stored_versions(spark, folder)
    model = sentiment.fit_model(spark, folder)
    tone = sentiment.first_post_sentiment(spark, folder, model, latest).select("author", flag(F.col("positive")).alias("sentiment"))
    replies = sentiment.reply_sentiment(spark, folder, model, latest).select("author", F.coalesce("pos_share", F.lit(0.0)).alias("responses_sentiment"))
    side = leaning.political_leaning(spark, folder, latest=latest).select("author", *[flag(F.col("leaning") == n).alias(f"is_{n.lower()}") for n in leanings])
    t = feat.retention_features(feat.author_base(latest)).select("author", LABEL, *REDUCED)
    for more in (tone, replies, side):
        t = t.join(more, "author", "left")
    added = ["sentiment", "responses_sentiment", *[f"is_{n.lower()}" for n in leanings]]
    return models.fit_logit(reliable_checkpoint(t.fillna(0, added)), LABEL, [*REDUCED, *added]).table(spark)


def reply_hazard_model(spark: SparkSession, folder: str) -> DataFrame:
    """How replies to the first comment change the chance to post again, each from the moment it arrived.

    Authors who haven't returned count for the time they were watched, so recent joiners don't look lost.
    """
    return hazard.hazard_terms(hazard.return_spells(feature_versions(spark, folder)))


def newcomer_return_scores(spark: SparkSession, folder: str, cutoff: int = CUTOFF, model_path: str | None = None) -> DataFrame:
    """Probability to post again for authors who appeared after a cutoff, from a model of those known before it.

    The training table is built from the crawls made before ``cutoff`` (epoch
    seconds) alone, so later posts, replies and votes can't leak in. The fitted
    model is saved to ``model_path`` (a fresh folder under the checkpoint root
    by default), and the newcomers are scored by the saved model. Without both
    classes to learn from, the probability is null.
    """
    known = reliable_checkpoint(retention_features(spark, folder, before=cutoff).select("author", LABEL, *PREDICTIVE))
    newcomers = retention_features(spark, folder).join(known.select("author"), "author", "left_anti")
    if known.select(LABEL).distinct().count() < 2:
        return newcomers.select("author", F.lit(None).cast("double").alias("prob_return"), LABEL)
    model_path = model_path or new_work_dir(spark, "return_model")
    models.penalised_logit(known, LABEL, PREDICTIVE, c=1.0).save(model_path)
    scored = models.predict_proba(LogisticRegressionModel.load(model_path), newcomers, ["author", LABEL], LABEL, PREDICTIVE)
    return scored.select("author", F.col("prob").alias("prob_return"), LABEL)


def logit_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood and AIC of the full, reduced and predictive feature sets."""
    t = _table(spark, folder)
    rows = []
    for name, feats in [("full", FEATURES), ("reduced", REDUCED), ("predictive", PREDICTIVE)]:
        fit = models.fit_logit(t, LABEL, feats)
        rows.append((name, len(feats), fit.log_likelihood, fit.aic))
    return spark.createDataFrame(rows, "model string, features int, log_likelihood double, aic double")


def contrast_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratio of any reply (mean of the two reply effects) and of ten more words."""
    t = _table(spark, folder)
    reduced = models.fit_logit(t, LABEL, REDUCED)
    full = models.fit_logit(t, LABEL, FEATURES)
    short, long = reduced.coefficients["has_short_response"], reduced.coefficients["has_long_response"]
    words = full.coefficients["word_count"]
    rows = [
        ("any_response", None if short is None else math.exp((short + long) / 2.0)),
        ("per_10_words", None if words is None else math.exp(10.0 * words)),
    ]
    return spark.createDataFrame(rows, "contrast string, odds_ratio double")


def reply_odds_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Odds of returning with any reply against none, in closed form."""
    t = retention_features(spark, folder).select((F.col("responses_total") > 0).alias("x"), F.col(LABEL).alias("y"))
    return models.odds_2x2(t, "x", "y")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of first-comment upvotes as a score for returning."""
    t = retention_features(spark, folder).select("ups", LABEL).persist()
    try:
        pos, neg = t.agg(F.count_if(F.col(LABEL)), F.count_if(~F.col(LABEL))).first()
        auc = models.exact_auc(t, "ups", LABEL)
    finally:
        t.unpersist()
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")


def _folded(spark: SparkSession, folder: str, k: int) -> DataFrame:
    t = retention_features(spark, folder)
    return reliable_checkpoint(sampling.stratified_folds(t, "author", LABEL, k, salt="fold"))


def retention_classifier_cv(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five-fold accuracy, precision, recall and AUC of the penalised return classifier."""
    t = _folded(spark, folder, k)
    folds = models.cross_validate(
        t, LABEL, PREDICTIVE, lambda train: models.penalised_logit(train, LABEL, PREDICTIVE, c=1.0), k, keep=["author"]
    )
    metrics = ["accuracy", "precision", "recall", "roc_auc"]
    rows = [(str(r["fold"]), *[float(r[m]) for m in metrics]) for r in folds]
    rows.append(("mean", *[sum(r[m] for r in folds) / k for m in metrics]))
    return spark.createDataFrame(rows, "fold string, accuracy double, precision double, recall double, roc_auc double")


def dummy_baseline(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Random guessing at the training folds' class prior, scored per fold."""
    t = _folded(spark, folder, k)
    sizes = {(r["fold"], r[LABEL]): r["n"] for r in t.groupBy("fold", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    priors = {}
    for f in range(k):
        pos = sum(n for (g, y), n in sizes.items() if g != f and y)
        total = sum(n for (g, _), n in sizes.items() if g != f)
        priors[f] = pos / total if total else 0.0
    prior = F.create_map(*[x for f, p in priors.items() for x in (F.lit(f), F.lit(float(p)))])[F.col("fold")]
    pred = t.select("fold", "author", LABEL, prior.alias("prior")).withColumn(
        "predicted", unit_hash("dummy", "author") < F.col("prior")
    )
    m = models.classification_metrics(pred, LABEL, "predicted", by=["fold"])
    fp = F.col("_pp") - F.col("_tp")
    negatives = F.col("rows") - F.col("_ap")
    tpr = F.col("recall")
    fpr = F.try_divide(fp.cast("double"), negatives)
    auc = F.when((F.col("_ap") > 0) & (negatives > 0), (tpr - fpr + 1) / 2).otherwise(F.lit(0.0))
    priors_df = spark.createDataFrame([(f, float(p)) for f, p in priors.items()], "fold int, prior double")
    return m.join(F.broadcast(priors_df), "fold").select(
        "fold", "prior", "accuracy", "precision", "recall", auc.alias("roc_auc")
    )


def random_forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Feature importances of a small random forest over all 19 features."""
    t = _table(spark, folder)
    model = models.random_forest(t, LABEL, FEATURES)
    return models.importances(model, FEATURES, spark)


def random_forest_cv(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three-fold accuracy of the random forest return model."""
    t = _folded(spark, folder, k)
    folds = models.cross_validate(
        t, LABEL, FEATURES, lambda train: models.random_forest(train, LABEL, FEATURES), k, keep=["author"],
        with_auc=False,
    )
    rows = [(r["fold"], r["rows"], float(r["accuracy"])) for r in folds]
    return spark.createDataFrame(rows, "fold int, test_rows bigint, accuracy double")


# ---------------------------------------------------------------- SQL checks



REPLY_ODDS_RATIO_SQL = features_sql(
    """, cells AS (
  SELECT count(*) FILTER (WHERE responses_total = 0 AND NOT multi_post)::DOUBLE AS a,
         count(*) FILTER (WHERE responses_total = 0 AND multi_post)::DOUBLE AS b,
         count(*) FILTER (WHERE responses_total > 0 AND NOT multi_post)::DOUBLE AS c,
         count(*) FILTER (WHERE responses_total > 0 AND multi_post)::DOUBLE AS d
  FROM feat
)
SELECT CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN ln(b / a) END AS intercept,
       CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN ln(a * d / (b * c)) END AS slope,
       CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN sqrt(1 / a + 1 / b + 1 / c + 1 / d) END AS std_error,
       CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN a * d / (b * c) END AS odds_ratio,
       CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN
         4 - 2 * (a * ln(a / (a + b)) + b * ln(b / (a + b)) + c * ln(c / (c + d)) + d * ln(d / (c + d))) END AS aic
FROM cells"""
).replace("\n, cells AS", ",\ncells AS")

ROC_AUC_SQL = features_sql(
    """, g AS (
  SELECT ups, count(*) FILTER (WHERE multi_post) AS pos, count(*) FILTER (WHERE NOT multi_post) AS neg
  FROM feat GROUP BY ups
),
c AS (
  SELECT pos, neg,
         coalesce(sum(neg) OVER (ORDER BY ups ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
),
t AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (below + 0.5 * neg)) AS s FROM c)
SELECT CASE WHEN p > 0 AND n > 0 THEN s / (p * n) END AS auc, CAST(p AS BIGINT) AS positives,
       CAST(n AS BIGINT) AS negatives
FROM t"""
).replace("\n, g AS", ",\ng AS")
