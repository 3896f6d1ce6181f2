"""Retention models on the per-author model table.

Rows stay distributed: gradients and information matrices are added up
over the executors, and only coefficients, metrics and importances (one row
per feature or fold) reach the driver. Inputs read several times by an
iterative fit are persisted first and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import logit
from threadlens.operators.logit import Z_95



def _assembled(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    cast = df.select(
        F.col(label).cast("double").alias("label"), *[F.col(f).cast("double").alias(f) for f in features]
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(cast).select("label", "features")


def logit_terms(fits: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per term: coefficient, error, z, p-value, 95% interval and odds ratio.

    ``fits`` holds one regression per row, as :func:`fit_logits` returns them.
    """
    terms = F.array(*[F.lit(t) for t in [*features, "intercept"]])
    one = fits.select(*keep, F.posexplode(terms).alias("_i", "term"), "coefficients", "std_errors", "p_values")
    one = one.select(*keep, "term", *[F.get(c, F.col("_i")).alias(n) for c, n in [("coefficients", "coefficient"), ("std_errors", "std_error"), ("p_values", "p_value")]])
    b, se = F.col("coefficient"), F.col("std_error")
    return one.select(
        *keep, "term", "coefficient", "std_error", (b / se).alias("z"), "p_value",
        (b - Z_95 * se).alias("ci_low"), (b + Z_95 * se).alias("ci_high"), F.exp(b).alias("odds_ratio"),
    )


class LogitFit:
    """An unpenalised maximum-likelihood logistic regression with an intercept.

    Every statistic is ``None`` when the data has no unique finite optimum.
    """

    def __init__(self, features: Sequence[str], found):
        self.features = list(features)
        terms = [*self.features, "intercept"]
        empty = [None] * len(terms)
        self.coefficients, self.std_errors, self.p_values = (
            dict(zip(terms, empty if found is None else found[c])) for c in ("coefficients", "std_errors", "p_values")
        )
        self.log_likelihood = None if found is None else float(found["log_likelihood"])

    @property
    def aic(self) -> float | None:
        return None if self.log_likelihood is None else 2.0 * (len(self.features) + 1) - 2.0 * self.log_likelihood

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per term, see :func:`logit_terms`."""
        columns = [list(x.values()) for x in (self.coefficients, self.std_errors, self.p_values)]
        fits = spark.createDataFrame([columns], "coefficients array<double>, std_errors array<double>, p_values array<double>")
        return logit_terms(fits, self.features)


def fit_logit(df: DataFrame, label: str, features: Sequence[str]) -> LogitFit:
    """Fit by Newton's method; standard errors come from the inverse information matrix at the optimum."""
    data = df.select(label, *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return LogitFit(features, logit.fit_one(data, label, features))
    finally:
        data.unpersist()


def odds_2x2(df: DataFrame, x: str, y: str) -> DataFrame:
    """Logit of ``y`` on one binary ``x`` in closed form from the 2x2 counts.

    intercept = ln(b/a), slope = ln(ad/bc), error sqrt(1/a+1/b+1/c+1/d),
    and the AIC of the two-parameter fit; a zero cell makes all null.
    """
    c = df.agg(
        F.count_if(~F.col(x) & ~F.col(y)).alias("a"),
        F.count_if(~F.col(x) & F.col(y)).alias("b"),
        F.count_if(F.col(x) & ~F.col(y)).alias("c"),
        F.count_if(F.col(x) & F.col(y)).alias("d"),
    )
    a, b, cc, d = (F.col(n).cast("double") for n in "abcd")
    ok = (a > 0) & (b > 0) & (cc > 0) & (d > 0)
    loglik = a * F.log(a / (a + b)) + b * F.log(b / (a + b)) + cc * F.log(cc / (cc + d)) + d * F.log(d / (cc + d))
    return c.select(
        F.when(ok, F.log(b / a)).alias("intercept"),
        F.when(ok, F.log(a * d / (b * cc))).alias("slope"),
        F.when(ok, F.sqrt(1 / a + 1 / b + 1 / cc + 1 / d)).alias("std_error"),
        F.when(ok, a * d / (b * cc)).alias("odds_ratio"),
        F.when(ok, F.lit(4.0) - 2 * loglik).alias("aic"),
    )


def exact_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Area under the ROC curve without binning; equal scores count one half.

    MLlib's evaluator with ``numBins=0`` sorts the distinct scores across the
    cluster and integrates the exact curve; ``None`` if a class is empty.
    """
    d = df.select(F.col(score).cast("double").alias("raw"), F.col(label).cast("double").alias("label"))
    pos, neg = d.agg(F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)).first()
    if not pos or not neg:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(d))


def classification_metrics(pred: DataFrame, label: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy; precision and recall of the positive class; an undefined ratio is 0."""
    y, p = F.col(label), F.col(predicted)
    g = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(y == p).alias("_ok"),
        F.count_if(y & p).alias("_tp"),
        F.count_if(p).alias("_pp"),
        F.count_if(y).alias("_ap"),
    )

    def ratio(a: str, b: str):
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))

    return g.select(
        *by,
        F.col("_n").alias("rows"),
        ratio("_ok", "_n").alias("accuracy"),
        ratio("_tp", "_pp").alias("precision"),
        ratio("_tp", "_ap").alias("recall"),
        "_tp",
        "_pp",
        "_ap",
    )


def penalised_logit(train: DataFrame, label: str, features: Sequence[str], c: float = 1.0):
    """L2-penalised logistic regression: summed log-loss + |beta|^2 / (2c), intercept free.

    MLlib minimises the mean loss plus ``regParam * |beta|^2 / 2``, so the
    summed objective corresponds to ``regParam = 1 / (c * n)``; features are
    used unscaled.
    """
    return penalised_fit(_assembled(train, label, features), c)


def penalised_fit(rows: DataFrame, c: float = 1.0):
    """:func:`penalised_logit` over rows of ``label`` and a vector ``features``."""
    data = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        lr = LogisticRegression(
            regParam=1.0 / (c * max(n, 1)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=1000,
            tol=1e-12,
        )
        return lr.fit(data)
    finally:
        data.unpersist()


def predict_proba(model, df: DataFrame, keep: Sequence[str], label: str, features: Sequence[str]) -> DataFrame:
    """Add ``prob`` (probability of the positive class) and ``predicted`` (prob > 0.5)."""
    cast = df.select(
        *keep, *[F.col(f).cast("double").alias(f) for f in features if f not in keep]
    )
    a = VectorAssembler(inputCols=list(features), outputCol="features").transform(cast)
    out = model.transform(a)
    prob = vector_to_array("probability")[1]
    return out.select(*keep, prob.alias("prob"), (prob > 0.5).alias("predicted"))


def random_forest(train: DataFrame, label: str, features: Sequence[str], seed: int = 42):
    """10 trees of depth at most 5, 3 candidate features per split, bootstrap rows."""
    data = _assembled(train, label, features)
    rf = RandomForestClassifier(
        numTrees=10, maxDepth=5, featureSubsetStrategy="3", bootstrap=True, seed=seed, labelCol="label"
    )
    return rf.fit(data)


def importances(model, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """Named feature importances (non-negative, summing to 1), ranked descending."""
    vals = model.featureImportances.toArray().tolist()
    rows = sorted(zip(features, vals), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(f, float(v), i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int"
    )


def cross_validate(
    folded: DataFrame,
    label: str,
    features: Sequence[str],
    fit,
    k: int,
    keep: Sequence[str] = (),
    with_auc: bool = True,
) -> list[dict]:
    """Fit on all folds but one and score the held-out fold, for each fold.

    ``folded`` carries an integer ``fold`` column (see
    :func:`threadlens.operators.sampling.stratified_folds`), so a fold's
    training rows never include its test rows. ``fit`` takes the training
    rows and returns an MLlib model. Returns one dict per fold with its size,
    accuracy, precision, recall and (optionally) exact AUC.
    """
    out = []
    for f in range(k):
        model = fit(folded.filter(F.col("fold") != f))
        test = folded.filter(F.col("fold") == f)
        pred = predict_proba(model, test, [*keep, label], label, features).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            m = classification_metrics(pred, label, "predicted").first()
            auc = exact_auc(pred, "prob", label) if with_auc else None
        finally:
            pred.unpersist()
        out.append(
            {
                "fold": f,
                "rows": m["rows"] if m else 0,
                "accuracy": m["accuracy"] if m else 0.0,
                "precision": m["precision"] if m else 0.0,
                "recall": m["recall"] if m else 0.0,
                "roc_auc": auc if auc is not None else 0.0,
            }
        )
    return out
