"""Text polarity: cleaning, unit-length term weights, chi-squared selection and
multinomial naive Bayes, all as grouped aggregates over long tables.

A fitted model is three small tables: the selected terms with their log
probabilities per class, the class log priors, and the stem lookup of the
text path. Scoring a text is a join of its term weights with the selected
terms and one grouped sum, so it runs where the texts are.
"""

from __future__ import annotations

import json
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text
from threadlens.operators import text

SELECTED_TERMS = 800


def polarity_label(corpus: DataFrame, positive: int = 4) -> DataFrame:
    """Add ``pos``: the polarity marks a positive text."""
    return corpus.withColumn("pos", F.col("polarity") == F.lit(positive))


def cleaned(corpus: DataFrame, key: str = "id", column: str = "text") -> DataFrame:
    """``(key, cleaned)``: the text with mentions, tags, links and punctuation tokens removed."""
    return corpus.select(key, clean_text(column).alias("cleaned"))


def unit_term_weights(docs: DataFrame, key: str, column: str, stems: DataFrame | None) -> DataFrame:
    """``(key, term, weight)``: cleaned, stemmed term counts scaled to unit length.

    No stop words are removed and there is no vocabulary cap.
    """
    rows = text.term_rows(cleaned(docs, key, column), key, "cleaned", stems, None)
    return text.unit_weights(text.counts(rows, key), key)


def select_terms(weights: DataFrame, labels: DataFrame, key: str, label: str, k: int = SELECTED_TERMS) -> DataFrame:
    """The k terms with the highest chi-squared score against ``label``: ``(rank, term, chi2)``."""
    s = text.chi2_scores(weights, labels, key, label, "weight")
    return text.ranked(s, "chi2", k)


class NaiveBayesText:
    """Multinomial naive Bayes over unit-length term weights, alpha = 1."""

    def __init__(self, log_theta: DataFrame, log_prior: dict[bool, float], stems: DataFrame | None):
        self.log_theta = log_theta
        self.log_prior = log_prior
        self.stems = stems

    @staticmethod
    def fit(
        train: DataFrame, key: str, column: str, label: str, stems: DataFrame | None, k: int = SELECTED_TERMS
    ) -> NaiveBayesText:
        """Select k terms on the training rows, then estimate priors and term probabilities.

        prior_c = (n_c + 1) / (n + 2); theta_ct = (S_ct + 1) / (S_c + V), with
        S_ct the summed weight of selected term t in class c and V the number
        of selected terms. Weights are not renormalised after selection.
        """
        spark = train.sparkSession
        labels = train.select(key, label).persist(StorageLevel.MEMORY_AND_DISK)
        weights = unit_term_weights(train, key, column, stems).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            chosen_rows = select_terms(weights, labels, key, label, k).select("term").collect()
            # At most k terms: a literal table, broadcast below.
            chosen = spark.createDataFrame(chosen_rows, "term string")
            v = len(chosen_rows)
            kept = weights.join(F.broadcast(chosen), "term", "left_semi").join(labels, key)
            sums = kept.groupBy("term").agg(
                F.sum(F.when(~F.col(label), F.col("weight")).otherwise(0.0)).alias("s0"),
                F.sum(F.when(F.col(label), F.col("weight")).otherwise(0.0)).alias("s1"),
            )
            grid = chosen.join(sums, "term", "left").fillna(0.0, ["s0", "s1"]).collect()
            n0, n1 = labels.agg(F.count_if(~F.col(label)), F.count_if(F.col(label))).first()
        finally:
            weights.unpersist()
            labels.unpersist()
        t0 = sum(r["s0"] for r in grid)
        t1 = sum(r["s1"] for r in grid)
        theta = [
            (r["term"], math.log((r["s0"] + 1.0) / (t0 + v)), math.log((r["s1"] + 1.0) / (t1 + v))) for r in grid
        ]
        log_theta = spark.createDataFrame(theta, "term string, lt0 double, lt1 double")
        n = n0 + n1
        prior = {False: math.log((n0 + 1) / (n + 2)), True: math.log((n1 + 1) / (n + 2))}
        return NaiveBayesText(log_theta, prior, stems)

    def predict(self, docs: DataFrame, key: str, column: str) -> DataFrame:
        """``(key, predicted, prob_pos, known)`` for every document; one without a selected term isn't ``known`` and gets the priors."""
        w = unit_term_weights(docs, key, column, self.stems)
        scored = w.join(self.log_theta, "term")
        sums = scored.groupBy(key).agg(
            F.sum(F.col("weight") * F.col("lt0")).alias("_a0"), F.sum(F.col("weight") * F.col("lt1")).alias("_a1")
        )
        out = docs.select(key).join(sums, key, "left")
        s0 = F.lit(self.log_prior[False]) + F.coalesce("_a0", F.lit(0.0))
        s1 = F.lit(self.log_prior[True]) + F.coalesce("_a1", F.lit(0.0))
        return out.select(key, (s1 > s0).alias("predicted"), (1.0 / (1.0 + F.exp(s0 - s1))).alias("prob_pos"), F.col("_a0").isNotNull().alias("known"))

    def save(self, path: str) -> None:
        """Write the model as Parquet tables and a small JSON of priors under ``path``."""
        spark = self.log_theta.sparkSession
        self.log_theta.write.mode("errorifexists").parquet(f"{path}/log_theta")
        if self.stems is not None:
            text.stem_lookup(self.stems).write.mode("errorifexists").parquet(f"{path}/stems")
        meta = {"log_prior_neg": self.log_prior[False], "log_prior_pos": self.log_prior[True], "stems": self.stems is not None}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{path}/meta"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> NaiveBayesText:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        stems = None
        if meta["stems"]:
            stems = spark.read.parquet(f"{path}/stems").select(F.col("piece").alias("token"), "stem")
        prior = {False: meta["log_prior_neg"], True: meta["log_prior_pos"]}
        return NaiveBayesText(spark.read.parquet(f"{path}/log_theta"), prior, stems)


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete saved model is at ``path`` (its metadata is written last)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/meta/_SUCCESS")
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def train_or_load(spark: SparkSession, path: str | None, fit) -> NaiveBayesText:
    """Reuse the model saved at ``path`` if there is one, else fit it and save it there."""
    if path is not None and model_exists(spark, path):
        return NaiveBayesText.load(spark, path)
    model = fit()
    if path is not None:
        model.save(path)
        return NaiveBayesText.load(spark, path)
    return model
