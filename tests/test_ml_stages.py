"""Text stages inside an ML pipeline, and the stored author sketches and monthly tone."""

import oracle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.sql import functions as F

from threadlens.ml.stages import TextCleaner, WordStemmer
from threadlens.operators import reach, text
from threadlens.plans import sentiment
from threadlens.plans.common import comments
from threadlens.session import read_table
from threadlens.sources.tables import read_keyed


def test_reloaded_pipeline_predicts_the_same(spark, sf001, tmp_dir):
    corpus = sentiment.corpus(spark, sf001).withColumn("label", F.col("pos").cast("double"))
    stems = {r["token"]: r["stem"] for r in read_table(spark, sf001, "stems").collect()}
    stages = [
        TextCleaner(inputCol="text", outputCol="clean"), WordStemmer(inputCol="clean", outputCol="stemmed", stems=stems),
        RegexTokenizer(inputCol="stemmed", outputCol="terms", minTokenLength=2), CountVectorizer(inputCol="terms", outputCol="features"), NaiveBayes(),
    ]
    model = Pipeline(stages=stages).fit(corpus.filter("NOT is_test"))
    model.write().save(f"{tmp_dir}/pipeline")
    loaded = PipelineModel.load(f"{tmp_dir}/pipeline")
    got, again = ({r["id"]: (r["stemmed"], r["prediction"]) for r in m.transform(corpus).collect()} for m in (model, loaded))
    assert got == again and len({p for _, p in got.values()}) == 2
    clean = sentiment.cleaned_bodies(spark, sf001)
    plain = text.stemmed_text(clean, "id", "cleaned", read_table(spark, sf001, "stems")).collect()
    assert {r["id"]: r["stemmed"] for r in plain} == {i: s for i, (s, _) in got.items()}


def test_reach_is_near_the_exact_count_whatever_the_batches(spark, sf001, tmp_dir):
    exact = oracle.duck(sf001).execute("""
        WITH active AS (
          SELECT DISTINCT subreddit, author, date_trunc('month', make_timestamp(CAST(trim(created_utc) AS BIGINT) * 1000000)) AS month
          FROM comments WHERE author IS NOT NULL AND regexp_full_match(trim(created_utc), '[0-9]+')
        )
        SELECT m.subreddit, strftime(m.month, '%Y-%m'), count(DISTINCT a.author)
        FROM (SELECT DISTINCT subreddit, month FROM active) m
        JOIN active a ON a.subreddit = m.subreddit AND a.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY ALL""").fetchall()
    c = comments(spark, sf001)
    for part in (1, 0, 2, 0):
        reach.add_comments(spark, f"{tmp_dir}/reach", c.filter(F.pmod(F.xxhash64("id"), F.lit(3)) == part))
    got = {(r["subreddit"], r["month"]): r["authors_12m"] for r in reach.reach(read_keyed(spark, f"{tmp_dir}/reach")).collect()}
    assert set(got) == {(s, m) for s, m, _ in exact}
    for community, month, n in exact:
        assert abs(got[community, month] - n) <= (0 if n <= 100 else 0.05 * n)


def test_tone_counts_every_comment_with_a_time(spark, sf001):
    got = sentiment.community_tone(spark, sf001).collect()
    n = oracle.duck(sf001).execute("SELECT count(DISTINCT id) FROM comments WHERE regexp_full_match(trim(created_utc), '[0-9]+')").fetchone()[0]
    assert abs(sum(r["comments"] for r in got) - n) <= 0.01 * n
    assert all(0 <= r["positive"] <= r["scored"] <= r["comments"] for r in got) and any(r["positive"] for r in got)
    assert all((r["positive_share"] is None) == (r["scored"] == 0) for r in got)
