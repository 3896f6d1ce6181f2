"""Text polarity jobs over the labelled short-text corpus, and scoring of comments.

The corpus is split 70/30 by a hash of each id; every fitted choice (term
selection, class probabilities) uses the training rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import sampling, sentiment, threads
from threadlens.plans.common import THREAD_COLUMNS, versions
from threadlens.session import new_work_dir, read_table, reliable_checkpoint, use_utc
from threadlens.sources.files import read_labelled_csv

TEST_SHARE = 0.3


def corpus(spark: SparkSession, folder: str, csv_paths: str | None = None) -> DataFrame:
    """The labelled corpus, exact repeats counted once, with ``pos`` and ``is_test``.

    Reads the Parquet table by default, or the headerless CSV export when
    ``csv_paths`` is given.
    """
    use_utc(spark)
    raw = read_labelled_csv(spark, csv_paths) if csv_paths else read_table(spark, folder, "sentiment_corpus")
    c = raw.dropDuplicates(["id"])
    c = sentiment.polarity_label(c)
    return sampling.hash_split(c, "id", TEST_SHARE, salt="split")


def _stems(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stems")


def cleaned_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled text without mentions, tags, links and punctuation tokens."""
    return sentiment.cleaned(corpus(spark, folder))


def normalized_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length term frequencies of each labelled text (no inverse document weight)."""
    return sentiment.unit_term_weights(corpus(spark, folder), "id", "text", _stems(spark, folder))


def select_terms(spark: SparkSession, folder: str, k: int = sentiment.SELECTED_TERMS) -> DataFrame:
    """The k terms most associated with polarity on the training rows."""
    train = corpus(spark, folder).filter(~F.col("is_test"))
    w = sentiment.unit_term_weights(train, "id", "text", _stems(spark, folder))
    return sentiment.select_terms(w, train.select("id", "pos"), "id", "pos", k).select("rank", "term", "chi2")


def fit_model(
    spark: SparkSession, folder: str, model_path: str | None = None, csv_paths: str | None = None
) -> sentiment.NaiveBayesText:
    """The polarity model fitted on the training split, reused from ``model_path`` if saved there."""
    train = corpus(spark, folder, csv_paths).filter(~F.col("is_test"))
    stems = _stems(spark, folder)
    return sentiment.train_or_load(
        spark, model_path, lambda: sentiment.NaiveBayesText.fit(train, "id", "text", "pos", stems)
    )


def _test_predictions(spark, folder, model_path=None, csv_paths=None) -> DataFrame:
    model = fit_model(spark, folder, model_path, csv_paths)
    test = corpus(spark, folder, csv_paths).filter(F.col("is_test"))
    pred = model.predict(test.select("id", "text"), "id", "text")
    return test.select("id", "pos").join(pred, "id")


def naive_bayes_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted polarity and positive probability of every held-out text."""
    return _test_predictions(spark, folder).select("id", "pos", "predicted", "prob_pos")


def sentiment_classifier(
    spark: SparkSession, folder: str, model_path: str | None = None, csv_paths: str | None = None
) -> DataFrame:
    """Held-out accuracy, precision and recall of the polarity model.

    With ``model_path`` the fitted model is saved there, or reused if a
    model is already saved; with ``csv_paths`` the corpus is read from its
    CSV export.
    """
    from threadlens.operators.models import classification_metrics

    pred = _test_predictions(spark, folder, model_path, csv_paths)
    m = classification_metrics(pred, "pos", "predicted")
    return m.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
                F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")),
                F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def sentiment_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out counts of every (actual, predicted) polarity pair, zeros included."""
    pred = _test_predictions(spark, folder)
    g = pred.agg(
        *[
            F.count_if((F.col("pos") == F.lit(a)) & (F.col("predicted") == F.lit(p))).alias(f"c{int(a)}{int(p)}")
            for a in (False, True)
            for p in (False, True)
        ]
    )
    cells = [
        F.struct(F.lit(a).alias("pos"), F.lit(p).alias("predicted"), F.col(f"c{int(a)}{int(p)}").alias("rows"))
        for a in (False, True)
        for p in (False, True)
    ]
    return g.select(F.explode(F.array(*cells)).alias("c")).select("c.pos", "c.predicted", "c.rows")


def first_post_sentiment(
    spark: SparkSession, folder: str, model: sentiment.NaiveBayesText | None = None, latest: DataFrame | None = None
) -> DataFrame:
    """Polarity of each author's first comment by the corpus-trained model.

    Reports that need more than this hand in the fitted ``model`` and the ``latest`` comment versions they share.
    """
    model = fit_model(spark, folder) if model is None else model
    p = threads.posts(versions(spark, folder, ["author", "body"]) if latest is None else latest)
    firsts = threads.author_summary(p, fields=["body"]).select(
        "author", F.coalesce("first_post_body", F.lit("")).alias("body")
    )
    pred = model.predict(firsts, "author", "body")
    return pred.select("author", F.col("predicted").alias("positive"), F.col("prob_pos").alias("prob_positive"))


def community_tone(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """How positive each community sounds from month to month, over every comment with a valid time.

    The fitted model is saved with its whole text path to ``model_path`` (a
    fresh folder under the checkpoint root by default) and the saved one
    scores. Comments without any of its terms are counted but have no tone.
    """
    model = fit_model(spark, folder, model_path or new_work_dir(spark, "tone_model"))
    v = versions(spark, folder, ["subreddit", "body"]).filter(F.col("created_secs").isNotNull())
    v = reliable_checkpoint(v.select("id", "subreddit", F.date_format("created_ts", "yyyy-MM").alias("month"), F.coalesce("body", F.lit("")).alias("body")))
    scored = v.select("id", "subreddit", "month").join(model.predict(v, "id", "body"), "id")
    g = scored.groupBy("subreddit", "month").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("known").alias("scored"), F.count_if(F.col("known") & F.col("predicted")).alias("positive")
    )
    return g.withColumn("positive_share", F.try_divide(F.col("positive"), F.col("scored")))


def reply_sentiment(
    spark: SparkSession, folder: str, model: sentiment.NaiveBayesText | None = None, latest: DataFrame | None = None
) -> DataFrame:
    """Positive and negative replies to each author's first comment, and the positive share.

    ``model`` and ``latest`` are as in :func:`first_post_sentiment`.
    """
    model = fit_model(spark, folder) if model is None else model
    v = versions(spark, folder, THREAD_COLUMNS) if latest is None else latest
    firsts = threads.author_summary(threads.posts(v), fields=[]).select("author", "first_post_id")
    r = threads.replies(v).select("id", "reply_to", F.coalesce("body", F.lit("")).alias("body"))
    r = r.join(firsts.select(F.col("first_post_id").alias("reply_to")), "reply_to", "left_semi")
    scored = r.select("id", "reply_to").join(model.predict(r.select("id", "body"), "id", "body"), "id")
    counts = scored.groupBy("reply_to").agg(
        F.count_if(F.col("predicted")).alias("pos_replies"), F.count_if(~F.col("predicted")).alias("neg_replies")
    )
    out = firsts.join(counts, firsts["first_post_id"] == counts["reply_to"], "left")
    pos = F.coalesce("pos_replies", F.lit(0)).cast("long")
    neg = F.coalesce("neg_replies", F.lit(0)).cast("long")
    share = F.when(pos + neg > 0, pos / (pos + neg)).otherwise(F.lit(0.0))
    return out.select("author", pos.alias("pos_replies"), neg.alias("neg_replies"), share.alias("pos_share"))


# ---------------------------------------------------------------- SQL checks

_PUNCT = "[!-/:-@\\[-`{-~]"
_WS = "[^\\t\\n\\x0b\\f\\r \\x{85}\\pZ\\x1c-\\x1f]+"
_TERM = "[\\pL\\pN_]{2,}"


def _u(salt: str, key: str) -> str:
    return f"(('0x' || substr(md5('{salt}:' || {key}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


_CORPUS = f"""corpus AS (
  SELECT id, any_value(polarity) AS polarity, any_value(text) AS text, any_value(polarity) = 4 AS pos,
         {_u('split', 'CAST(id AS VARCHAR)')} < 0.3 AS is_test
  FROM sentiment_corpus GROUP BY id
),
cleaned AS (
  SELECT id, CASE WHEN contains(text, '�') THEN ''
                  ELSE array_to_string(list_transform(
                         list_filter(regexp_extract_all(text, '{_WS}'),
                                     lambda p: NOT regexp_full_match(p[1], '{_PUNCT}') AND NOT starts_with(p, 'http')),
                         lambda p: regexp_replace(p, '{_PUNCT}$', '')), ' ') END AS cleaned
  FROM corpus
),
pieces AS (SELECT id, lower(unnest(regexp_extract_all(cleaned, '{_WS}'))) AS piece FROM cleaned),
stemmed AS (SELECT x.id, coalesce(s.stem, x.piece) AS piece FROM pieces x LEFT JOIN stems s ON s.token = x.piece),
tcounts AS (
  SELECT id, term, count(*) AS n FROM (SELECT id, unnest(regexp_extract_all(piece, '{_TERM}')) AS term FROM stemmed)
  GROUP BY id, term
),
weights AS (SELECT id, term, n / sqrt(sum(n * n) OVER (PARTITION BY id)) AS weight FROM tcounts),
train AS (SELECT * FROM corpus WHERE NOT is_test),
shares AS (
  SELECT (count(*) FILTER (WHERE NOT pos))::DOUBLE / count(*) AS p0,
         (count(*) FILTER (WHERE pos))::DOUBLE / count(*) AS p1 FROM train
),
o AS (
  SELECT w.term, coalesce(sum(CAST(w.weight AS DECIMAL(38,18))) FILTER (WHERE NOT t.pos), 0)::DOUBLE AS o0,
         coalesce(sum(CAST(w.weight AS DECIMAL(38,18))) FILTER (WHERE t.pos), 0)::DOUBLE AS o1
  FROM weights w JOIN train t USING (id) GROUP BY w.term
),
chi AS (
  SELECT term,
         CASE WHEN p0 > 0 THEN (o0 - (o0 + o1) * p0) ^ 2 / ((o0 + o1) * p0) ELSE 0 END
       + CASE WHEN p1 > 0 THEN (o1 - (o0 + o1) * p1) ^ 2 / ((o0 + o1) * p1) ELSE 0 END AS chi2
  FROM o, shares
),
selected AS (
  SELECT CAST(row_number() OVER (ORDER BY chi2 DESC, term) AS INTEGER) AS rank, term, chi2
  FROM chi ORDER BY chi2 DESC, term LIMIT 800
),
nb AS (
  SELECT s.term, coalesce(o.o0, 0) AS s0, coalesce(o.o1, 0) AS s1 FROM selected s LEFT JOIN o USING (term)
),
theta AS (
  SELECT term, ln((s0 + 1) / ((SELECT sum(s0) FROM nb) + (SELECT count(*) FROM nb))) AS lt0,
         ln((s1 + 1) / ((SELECT sum(s1) FROM nb) + (SELECT count(*) FROM nb))) AS lt1
  FROM nb
),
priors AS (
  SELECT ln((count(*) FILTER (WHERE NOT pos) + 1)::DOUBLE / (count(*) + 2)) AS lp0,
         ln((count(*) FILTER (WHERE pos) + 1)::DOUBLE / (count(*) + 2)) AS lp1 FROM train
),
scores AS (
  SELECT c.id, c.pos,
         (SELECT lp0 FROM priors) + coalesce(sum(w.weight * th.lt0), 0) AS s0,
         (SELECT lp1 FROM priors) + coalesce(sum(w.weight * th.lt1), 0) AS s1
  FROM corpus c LEFT JOIN weights w ON w.id = c.id LEFT JOIN theta th ON th.term = w.term
  WHERE c.is_test
  GROUP BY c.id, c.pos
),
preds AS (SELECT id, pos, s1 > s0 AS predicted, 1 / (1 + exp(s0 - s1)) AS prob_pos FROM scores)"""

CLEANED_BODIES_SQL = "WITH " + _CORPUS + "\nSELECT id, cleaned FROM cleaned"

NORMALIZED_TF_SQL = "WITH " + _CORPUS + "\nSELECT id, term, weight FROM weights"

SELECT_TERMS_SQL = "WITH " + _CORPUS + "\nSELECT rank, term, chi2 FROM selected"

NAIVE_BAYES_SENTIMENT_SQL = "WITH " + _CORPUS + "\nSELECT id, pos, predicted, prob_pos FROM preds"

SENTIMENT_CONFUSION_SQL = (
    "WITH "
    + _CORPUS
    + """
SELECT a.pos, b.predicted, (SELECT count(*) FROM preds p WHERE p.pos = a.pos AND p.predicted = b.predicted) AS rows
FROM (VALUES (false), (true)) a(pos), (VALUES (false), (true)) b(predicted)"""
)

SENTIMENT_CLASSIFIER_SQL = (
    "WITH "
    + _CORPUS
    + """,
m AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE pos = predicted) AS ok,
         count(*) FILTER (WHERE pos AND predicted) AS tp, count(*) FILTER (WHERE predicted) AS pp,
         count(*) FILTER (WHERE pos) AS ap
  FROM preds
)
SELECT 'accuracy' AS metric, coalesce(ok::DOUBLE / nullif(n, 0), 0) AS value FROM m
UNION ALL SELECT 'precision', coalesce(tp::DOUBLE / nullif(pp, 0), 0) FROM m
UNION ALL SELECT 'recall', coalesce(tp::DOUBLE / nullif(ap, 0), 0) FROM m"""
)
