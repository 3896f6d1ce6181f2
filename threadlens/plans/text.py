"""Language of first comments: stemming, terms, vocabulary and class comparisons.

The documents are the authors' first comments (a null body is empty), with
the class ``multi_post``: did the author comment again. Terms are stemmed
with the supplied token-to-stem table and stop words are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import newcomer_language, text, threads
from threadlens.plans.common import base_sql, versions
from threadlens.session import read_table, reliable_checkpoint

VOCABULARY_SIZE = 3000
TOP_K = 30
LOOKUP_TERM = "café"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author: ``author``, ``body`` (null as ''), ``raw_body`` (null kept) and ``multi_post``."""
    p = threads.posts(versions(spark, folder, ["author", "body"]))
    s = threads.author_summary(p, fields=["body"])
    return s.select(
        "author",
        F.coalesce(F.col("first_post_body"), F.lit("")).alias("body"),
        F.col("first_post_body").alias("raw_body"),
        (F.col("total_posts") > 1).alias("multi_post"),
    )


def _number_of(docs: DataFrame) -> Column:
    """The number of documents, counted inside the query that uses it."""
    return docs.agg(F.count(F.lit(1))).scalar()


def _rows(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    stems = read_table(spark, folder, "stems")
    stop = read_table(spark, folder, "stop_words")
    return text.term_rows(docs, "author", "body", stems, stop)


def _vocab_counts(spark: SparkSession, folder: str):
    docs = documents(spark, folder)
    c = text.counts(_rows(spark, folder, docs), "author")
    vocab = text.vocabulary(c, VOCABULARY_SIZE)
    return docs, vocab, text.in_vocabulary(c, vocab)


def welcoming_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words in the replies to a newcomer's first comment, by how they go with the newcomer posting again."""
    greetings = newcomer_language.replies_to_newcomers(versions(spark, folder, ["author", "parent_id", "body"]))
    return newcomer_language.welcoming_terms(greetings, read_table(spark, folder, "stems"), read_table(spark, folder, "stop_words"), VOCABULARY_SIZE)


def newcomer_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects of first comments, learnt from their terms, and the share of authors who return for each."""
    # Both the terms and the return label come from these rows.
    docs = reliable_checkpoint(documents(spark, folder).select("author", "body", "multi_post"))
    return newcomer_language.topics(docs, _rows(spark, folder, docs), size=VOCABULARY_SIZE)


def stemmed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each first comment lower-cased and stemmed piece by piece."""
    docs = documents(spark, folder)
    return text.stemmed_text(docs, "author", "body", read_table(spark, folder, "stems"))


def body_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each first comment's terms in order, after stemming and stop-word removal."""
    docs = documents(spark, folder)
    return text.token_lists(docs, "author", _rows(spark, folder, docs))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 3000 most frequent terms, indexed alphabetically."""
    docs = documents(spark, folder)
    c = text.counts(_rows(spark, folder, docs), "author")
    return text.vocabulary(c, VOCABULARY_SIZE).select("term", "occurrences", "index")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Document-term counts over the vocabulary; zero counts have no row."""
    return _vocab_counts(spark, folder)[2].select("author", "term", "n")


def term_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per 1,000 in-vocabulary terms of each first comment."""
    return text.rates(_vocab_counts(spark, folder)[2], "author")


def term_presence(spark: SparkSession, folder: str) -> DataFrame:
    """1 for every vocabulary term a first comment uses."""
    return text.presence(_vocab_counts(spark, folder)[2], "author")


def _class_means(spark: SparkSession, folder: str) -> DataFrame:
    docs, vocab, vc = _vocab_counts(spark, folder)
    return text.class_means(text.presence(vc, "author"), docs, "author", "multi_post", vocab, "present")


def class_term_means(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each class's first comments that use each vocabulary term."""
    return _class_means(spark, folder)


def distinct_term_means(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct values the per-class term means take."""
    m = _class_means(spark, folder)
    return m.select("multi_post", F.round("mean", 12).alias("mean")).distinct()


def top_terms_by_class(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k terms used by the largest share of each class's first comments."""
    r = text.ranked(_class_means(spark, folder), "mean", k, by="multi_post")
    return r.select("multi_post", "rank", "term", "mean")


def distinctive_terms(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Terms with the largest difference of class means, k in each direction."""
    m = _class_means(spark, folder)
    d = m.groupBy("term").agg(
        (
            F.coalesce(F.sum(F.when(F.col("multi_post"), F.col("mean"))), F.lit(0.0))
            - F.coalesce(F.sum(F.when(~F.col("multi_post"), F.col("mean"))), F.lit(0.0))
        ).alias("diff")
    )
    up = text.ranked(d, "diff", k).select(F.lit("returning").alias("direction"), "rank", "term", "diff")
    down = text.ranked(d.withColumn("_neg", -F.col("diff")), "_neg", k).select(
        F.lit("one_time").alias("direction"), "rank", "term", "diff"
    )
    return up.unionByName(down)


def chi2_terms(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Vocabulary terms most associated with returning, by chi-squared of presence."""
    docs, vocab, vc = _vocab_counts(spark, folder)
    s = text.chi2_scores(text.presence(vc, "author"), docs, "author", "multi_post", "present")
    return text.ranked(s, "chi2", k).select("rank", "term", "chi2")


def top_terms(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k vocabulary terms used by the largest share of first comments."""
    docs, vocab, vc = _vocab_counts(spark, folder)
    docs_per_term = vc.groupBy("term").agg(F.count(F.lit(1)).alias("_d"))
    means = docs_per_term.select("term", (F.col("_d") / _number_of(docs)).alias("mean"))
    return text.ranked(means, "mean", k).select("rank", "term", "mean")


def term_doc_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary index and number of first comments using each vocabulary term."""
    docs, vocab, vc = _vocab_counts(spark, folder)
    d = vc.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    return vocab.join(d, "term", "left").select(
        "term", "index", F.coalesce("docs", F.lit(0)).cast("long").alias("docs")
    )


def docs_with_term(spark: SparkSession, folder: str, term: str = LOOKUP_TERM) -> DataFrame:
    """First comments whose terms include ``term``, with the body and its count."""
    docs = documents(spark, folder)
    hits = _rows(spark, folder, docs).filter(F.col("term") == F.lit(term))
    n = hits.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    return docs.join(n, "author").select("author", F.col("raw_body").alias("body"), "n")


def top_ngrams(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Most frequent terms and adjacent term pairs, by mean count per first comment."""
    docs = documents(spark, folder)
    tokens = text.token_lists(docs, "author", _rows(spark, folder, docs))
    uni = tokens.select("author", F.explode("tokens").alias("term"))
    grams = uni.unionByName(text.bigrams(tokens, "author"))
    # Only totals are asked for, so no task has to hold the counts of each comment.
    vocab = text.vocabulary(grams.select("term", F.lit(1).alias("n")), VOCABULARY_SIZE)
    means = vocab.select("term", (F.col("occurrences") / _number_of(docs)).alias("mean"))
    return text.ranked(means, "mean", k).select("rank", F.col("term").alias("ngram"), "mean")


# ---------------------------------------------------------------- SQL checks

_WS = "[^\\t\\n\\x0b\\f\\r \\x{85}\\pZ\\x1c-\\x1f]+"
_TERM = "[\\pL\\pN_]{2,}"

_DOCS = base_sql() + f""",
totals AS (SELECT author, count(*) AS total_posts FROM posts GROUP BY author),
docs AS (
  SELECT f.author, coalesce(f.body, '') AS body, t.total_posts > 1 AS multi_post, f.body AS raw_body
  FROM firsts f JOIN totals t USING (author)
),
plist AS (SELECT author, regexp_extract_all(body, '{_WS}') AS pl FROM docs),
pieces AS (
  SELECT author, unnest(range(1, len(pl) + 1)) AS p, lower(unnest(pl)) AS piece FROM plist
),
stemmed AS (
  SELECT x.author, x.p, coalesce(s.stem, x.piece) AS piece
  FROM pieces x LEFT JOIN stems s ON s.token = x.piece
),
tlist AS (SELECT author, p, regexp_extract_all(piece, '{_TERM}') AS tl FROM stemmed),
raw_terms AS (
  SELECT author, p, unnest(range(1, len(tl) + 1)) AS q, unnest(tl) AS term FROM tlist
),
terms AS (
  SELECT * FROM raw_terms WHERE term NOT IN (SELECT lower(trim(word)) FROM stop_words)
),
counts AS (SELECT author, term, count(*) AS n FROM terms GROUP BY author, term),
vocab AS (
  SELECT term, occurrences, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS index
  FROM (SELECT term, sum(n) AS occurrences FROM counts GROUP BY term ORDER BY occurrences DESC, term LIMIT 3000)
),
vc AS (SELECT c.* FROM counts c SEMI JOIN vocab v ON v.term = c.term),
classes AS (SELECT multi_post, count(*) AS docs FROM docs GROUP BY multi_post),
means AS (
  SELECT v.term, c.multi_post,
         (SELECT count(*) FROM vc JOIN docs d USING (author) WHERE vc.term = v.term AND d.multi_post = c.multi_post)
           / c.docs AS mean
  FROM vocab v, classes c
)
"""

STEMMED_BODIES_SQL = _DOCS + """
SELECT d.author, coalesce(string_agg(s.piece, ' ' ORDER BY s.p), '') AS stemmed
FROM docs d LEFT JOIN stemmed s USING (author) GROUP BY d.author
"""

BODY_TOKENS_SQL = _DOCS + """
SELECT d.author, coalesce(list(t.term ORDER BY t.p, t.q) FILTER (WHERE t.term IS NOT NULL), []) AS tokens
FROM docs d LEFT JOIN terms t USING (author) GROUP BY d.author
"""

VOCABULARY_SQL = _DOCS + "SELECT term, occurrences, index FROM vocab"

TERM_COUNTS_SQL = _DOCS + "SELECT author, term, n FROM vc"

TERM_RATES_SQL = _DOCS + """
SELECT author, term, 1000.0 * n / sum(n) OVER (PARTITION BY author) AS rate FROM vc
"""

TERM_PRESENCE_SQL = _DOCS + "SELECT author, term, 1 AS present FROM vc"

CLASS_TERM_MEANS_SQL = _DOCS + "SELECT term, multi_post, mean FROM means"

DISTINCT_TERM_MEANS_SQL = _DOCS + "SELECT DISTINCT multi_post, round(mean, 12) AS mean FROM means"

TOP_TERMS_BY_CLASS_SQL = _DOCS + """
SELECT multi_post, rank, term, mean FROM (
  SELECT multi_post, CAST(row_number() OVER (PARTITION BY multi_post ORDER BY mean DESC, term) AS INTEGER) AS rank,
         term, mean FROM means
) WHERE rank <= 30
"""

DISTINCTIVE_TERMS_SQL = _DOCS + """,
diffs AS (
  SELECT term, coalesce(sum(mean) FILTER (WHERE multi_post), 0) - coalesce(sum(mean) FILTER (WHERE NOT multi_post), 0)
         AS diff
  FROM means GROUP BY term
)
SELECT * FROM (
  SELECT 'returning' AS direction, CAST(row_number() OVER (ORDER BY diff DESC, term) AS INTEGER) AS rank, term, diff
  FROM diffs
) WHERE rank <= 30
UNION ALL
SELECT * FROM (
  SELECT 'one_time' AS direction, CAST(row_number() OVER (ORDER BY diff ASC, term) AS INTEGER) AS rank, term, diff
  FROM diffs
) WHERE rank <= 30
""".replace("\n,\ndiffs AS", ",\ndiffs AS")

CHI2_TERMS_SQL = _DOCS + """,
o AS (
  SELECT vc.term, count(*) FILTER (WHERE NOT d.multi_post) AS o0, count(*) FILTER (WHERE d.multi_post) AS o1
  FROM vc JOIN docs d USING (author) GROUP BY vc.term
),
p AS (
  SELECT (count(*) FILTER (WHERE NOT multi_post))::DOUBLE / count(*) AS p0,
         (count(*) FILTER (WHERE multi_post))::DOUBLE / count(*) AS p1 FROM docs
),
s AS (
  SELECT term,
         CASE WHEN p0 > 0 THEN (o0 - (o0 + o1) * p0) ^ 2 / ((o0 + o1) * p0) ELSE 0 END
       + CASE WHEN p1 > 0 THEN (o1 - (o0 + o1) * p1) ^ 2 / ((o0 + o1) * p1) ELSE 0 END AS chi2
  FROM o, p
)
SELECT CAST(row_number() OVER (ORDER BY chi2 DESC, term) AS INTEGER) AS rank, term, chi2
FROM s ORDER BY chi2 DESC, term LIMIT 30
"""

TOP_TERMS_SQL = _DOCS + """
SELECT CAST(row_number() OVER (ORDER BY mean DESC, term) AS INTEGER) AS rank, term, mean FROM (
  SELECT term, count(*) / (SELECT count(*) FROM docs) AS mean FROM vc GROUP BY term
) ORDER BY mean DESC, term LIMIT 30
"""

TERM_DOC_FREQUENCY_SQL = _DOCS + """
SELECT v.term, v.index, (SELECT count(*) FROM vc WHERE vc.term = v.term) AS docs FROM vocab v
"""

DOCS_WITH_TERM_SQL = _DOCS + f"""
SELECT d.author, d.raw_body AS body, count(*) AS n
FROM terms t JOIN docs d USING (author) WHERE t.term = '{LOOKUP_TERM}'
GROUP BY d.author, d.raw_body
"""

TOP_NGRAMS_SQL = _DOCS + """,
toks AS (SELECT author, list(term ORDER BY p, q) AS tl FROM terms GROUP BY author),
grams AS (
  SELECT author, unnest(tl) AS g FROM toks
  UNION ALL
  SELECT author, unnest(list_transform(range(1, len(tl)), lambda i: tl[i] || ' ' || tl[i + 1])) FROM toks
),
gv AS (SELECT g, count(*) AS occ FROM grams GROUP BY g ORDER BY occ DESC, g LIMIT 3000)
SELECT CAST(row_number() OVER (ORDER BY occ DESC, g) AS INTEGER) AS rank, g AS ngram,
       occ / (SELECT count(*) FROM docs) AS mean
FROM gv ORDER BY occ DESC, g LIMIT 30
"""
