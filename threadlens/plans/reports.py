"""Retention reports: who returns, by the feedback their first comment got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.columns import reply_key, word_count
from threadlens.operators import features as feat
from threadlens.operators import matching, reach, reports, threads
from threadlens.plans.common import base_sql, comments, features_sql, ts, versions
from threadlens.session import new_work_dir, read_table
from threadlens.sources.files import read_csv, write_csv
from threadlens.sources.tables import read_keyed

FEATURE_COLUMNS = ["author", "subreddit", "parent_id", "ups", "words"]


def feature_versions(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """Latest versions with the word count of each body, taken in the scan, instead of the body.

    ``before`` keeps only crawls made before that epoch second: the dump as it stood then.
    """
    c = comments(spark, folder).withColumn("words", word_count("body"))
    if before is not None:
        c = c.filter(F.col("retrieved_on") < before)
    return threads.comment_versions(c, FEATURE_COLUMNS)


def author_base(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: first post, post count and reply statistics (no lists)."""
    return feat.author_base(feature_versions(spark, folder))


def retention_features(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The model table: return label and 19 first-comment features per author, optionally as of an earlier time."""
    return feat.retention_features(feat.author_base(feature_versions(spark, folder, before)))


def retention_features_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The model table with self-replies and replies after the second post left out of the reply features."""
    return feat.retention_features(feat.author_base_strict(feature_versions(spark, folder)))


def retention_by_response(spark: SparkSession, folder: str) -> DataFrame:
    """Share of authors who post again, by the reply class of their first comment."""
    classified = feat.with_response_class(author_base(spark, folder))
    return reports.retention_by_response(classified).select(
        "response_class", "one_time", "returning", "authors", "return_rate"
    )


def retention_by_community(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report within every community, each with its own first posts.

    Grouping by (community, author) replaces one filtered pivot per community,
    so the whole dump is processed at once whatever the number of
    communities. Replies count only within the community. Reply statistics
    (count, longest reply) are aggregated per (community, parent) and joined
    to the first posts, so the first-post ids are never needed before the
    reply aggregation.
    """
    v = versions(spark, folder, ["author", "subreddit", "parent_id", "body"])
    p = threads.posts(v)
    g = p.groupBy("subreddit", "author").agg(
        F.min(F.struct("created_secs", "id")).alias("_first"), F.count(F.lit(1)).alias("total_posts")
    )
    firsts = g.select("subreddit", "author", F.col("_first.id").alias("first_post_id"), "total_posts")
    r = threads.replies(v).select("reply_to", "subreddit", "body")
    stats = r.groupBy("subreddit", "reply_to").agg(
        F.count(F.lit(1)).alias("_n"), F.max(word_count("body")).alias("_max_words")
    )
    joined = firsts.join(
        stats,
        (firsts["subreddit"] == stats["subreddit"]) & (firsts["first_post_id"] == stats["reply_to"]),
        "left",
    ).select(firsts["subreddit"], "author", "total_posts", "_n", "_max_words")
    classified = feat.with_response_class(joined)
    return reports.return_by_class(classified, ["subreddit", "response_class"]).select(
        "subreddit", "response_class", "one_time", "returning", "authors", "return_rate"
    )


def thread_depth_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate by how deep in its thread each author's first comment sits.

    ``top_level`` answers the thread, ``reply`` a top-level comment,
    ``reply_to_reply`` a reply, ``deeper`` anything further down; ``broken``
    when a parent on the way up is missing from the dump. Two parent hops are
    followed, each an equi-join of the first posts with (id, parent_id) of
    the current versions; a parent answered by many first posts is a hot key
    on one side only, which adaptive execution splits.
    """
    v = versions(spark, folder, ["author", "parent_id"])
    firsts = threads.author_summary(threads.posts(v), fields=["parent_id"]).select(
        "author", F.col("first_post_parent_id").alias("p0"), (F.col("total_posts") > 1).alias("returning")
    )
    up = v.select("id", "parent_id")
    hop1 = firsts.join(
        up.select(F.col("id").alias("_k1"), F.col("parent_id").alias("p1")), reply_key("p0") == F.col("_k1"), "left"
    )
    hop2 = hop1.join(
        up.select(F.col("id").alias("_k2"), F.col("parent_id").alias("p2")), reply_key("p1") == F.col("_k2"), "left"
    )
    depth = (
        F.when(~F.col("p0").startswith("t1_"), "top_level")
        .when(F.col("p1").isNull(), "broken")
        .when(~F.col("p1").startswith("t1_"), "reply")
        .when(F.col("p2").isNull(), "broken")
        .when(~F.col("p2").startswith("t1_"), "reply_to_reply")
        .otherwise("deeper")
    )
    g = reports.return_by_class(hop2.withColumn("depth", depth), ["depth"])
    return g.select("depth", "one_time", "returning", "authors", "return_rate")


def retention_by_first_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate by calendar month of the first comment and by reply class."""
    classified = feat.with_response_class(author_base(spark, folder))
    classified = classified.withColumn("cohort_month", F.date_format("first_post_datetime", "yyyy-MM"))
    g = reports.return_by_class(classified, ["cohort_month", "response_class"])
    return g.select("cohort_month", "response_class", "authors", "returning", "return_rate")


def flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of authors with each first-comment flag."""
    return reports.flag_rates(retention_features(spark, folder))


def response_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Reply class against returning: counts and row shares, empty cells included."""
    f = retention_features(spark, folder).withColumn(
        "response_class",
        F.when(F.col("responses_total") == 0, "none")
        .when(F.col("has_short_response") == 1, "short")
        .otherwise("long"),
    )
    return reports.label_crosstab(f, "response_class").withColumnRenamed("_share", "row_share")


def return_rate_by_word_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Returning and one-time shares within bins of first-comment length."""
    return reports.binned_label_share(retention_features(spark, folder), "word_count", reports.WORD_EDGES)


def return_rate_by_ups_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Returning and one-time shares within bins of first-comment upvotes."""
    return reports.binned_label_share(retention_features(spark, folder), "ups", reports.UPS_EDGES)


def reply_rate_by_ups_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Share of first comments with a reply within each upvote bin."""
    return reports.response_share_by_bin(retention_features(spark, folder), "ups", reports.UPS_EDGES)


UPVOTE_FLAGS = ["long_post", "has_responses", "has_long_response", "is_response"]


def upvote_rate_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Share of first comments with an upvote, split by four other flags."""
    f = retention_features(spark, folder).withColumn(
        "has_responses", F.when(F.col("responses_total") > 0, 1).otherwise(0)
    )
    return reports.upvote_rate_by_flag(f, UPVOTE_FLAGS)


def total_posts_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of comments per author."""
    counts = threads.posts(versions(spark, folder, ["author"])).groupBy("author").count()
    return reports.equal_width_histogram(counts.withColumnRenamed("count", "total_posts"), "total_posts", bins)


def vote_cohorts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Returned although the first comment got no upvote; left although it was upvoted.

    Each cohort is exported as CSV with the author key, one folder per
    cohort under ``output`` (a fresh folder under the checkpoint root by
    default); the result is read back from the export.
    """
    p = threads.posts(versions(spark, folder, ["author", "ups", "body"]))
    b = threads.author_summary(p, fields=["ups", "body"])
    cohort = (
        F.when((F.col("total_posts") > 1) & (F.col("first_post_ups") == 0), "returning_no_ups")
        .when((F.col("total_posts") == 1) & (F.col("first_post_ups") > 0), "one_time_with_ups")
    )
    rows = b.select("author", cohort.alias("cohort"), "first_post_body", "first_post_ups").filter(
        F.col("cohort").isNotNull()
    )
    output = output or new_work_dir(spark, "vote_cohorts")
    write_csv(rows, output, partition_by="cohort")
    back = read_csv(spark, output, "author string, first_post_body string, first_post_ups bigint, cohort string")
    return back.select("author", "cohort", "first_post_body", "first_post_ups")


def log_ups_vs_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Natural logs of first-comment upvotes and reply count, behind a scatter plot."""
    f = retention_features(spark, folder)
    return f.select(
        "author",
        F.when(F.col("ups") > 0, F.log(F.col("ups").cast("double"))).alias("log_ups"),
        F.when(F.col("responses_total") > 0, F.log(F.col("responses_total").cast("double"))).alias(
            "log_responses"
        ),
    )


def second_post_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of whole days between an author's first and second comment."""
    d = _days_to_second(spark, folder).filter(F.col("days").isNotNull())
    return d.groupBy("days").agg(F.count(F.lit(1)).alias("authors"))


def _days_to_second(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: whole days from the first to the second post (null with one post).

    Only the two earliest posts per author are kept, with ``row_number() <= 2``;
    Spark plans this as a group limit that already trims each map task to two
    rows per author before the shuffle, so a hot author costs two rows per
    task rather than its whole history.
    """
    p = threads.posts(versions(spark, folder, ["author"])).select("author", "created_secs", "id")
    w = Window.partitionBy("author").orderBy("created_secs", "id")
    two = p.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= 2)
    g = two.groupBy("author").agg(
        F.min("created_secs").alias("_first"),
        F.max(F.when(F.col("_k") == 2, F.col("created_secs"))).alias("_second"),
    )
    return g.select(
        "author",
        F.floor((F.col("_second") - F.col("_first")) / 86400).cast("long").alias("days"),
    )


def return_curve(spark: SparkSession, folder: str, max_days: int = 30) -> DataFrame:
    """Share of all authors whose second comment came within N whole days, N = 0..max_days.

    The cumulative curve behind :func:`second_post_days`. The running sum runs
    over the per-day counts (one row per day value, at most ``max_days + 1``
    after the cut), never over authors; the number of authors is counted inside
    the query.
    """
    d = _days_to_second(spark, folder)
    total = d.agg(F.count(F.lit(1))).scalar()
    per_day = d.filter(F.col("days") <= max_days).groupBy("days").agg(F.count(F.lit(1)).alias("_n"))
    grid = spark.range(0, max_days + 1).select(F.col("id").alias("days"))
    w = Window.partitionBy(F.lit(0)).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(per_day, "days", "left").select(
        "days", F.sum(F.coalesce("_n", F.lit(0))).over(w).alias("returned_within")
    )
    return cum.select(
        "days",
        F.col("returned_within").cast("long").alias("returned_within"),
        F.try_divide(F.col("returned_within"), total).alias("share"),
    )


def return_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier estimate, per reply class, of the share of authors who haven't posted again within N days.

    Authors who haven't returned are watched until the last post of the dump,
    so recent joiners only count for the days they could have returned on.
    The running sums and products go over one row per class and day value,
    never over authors.
    """
    v = feature_versions(spark, folder)
    end = threads.posts(v).agg(F.max("created_secs")).scalar()
    a = feat.with_response_class(feat.author_base(v)).join(_days_to_second(spark, folder), "author")
    watched = F.floor((end - F.col("first_post_secs")) / 86400).cast("long")
    a = a.select("response_class", F.coalesce("days", watched).alias("days"), "returning")
    rows = a.groupBy("response_class", "days").agg(
        F.count_if("returning").alias("returned"), F.count_if(~F.col("returning")).alias("censored")
    )
    by_day = Window.partitionBy("response_class").orderBy("days")
    rows = rows.withColumn("at_risk", F.sum(F.col("returned") + F.col("censored")).over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("response_class", "days", "at_risk", "returned", "censored", stay.alias("not_returned"))


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """For each month's newcomers: how many still comment 0, 1, 2, ... calendar months later.

    An author is reduced to the set of months they posted in, so authors of any
    size cost a few numbers, and one shuffle by author is enough.
    """
    p = threads.posts(versions(spark, folder, ["author"]))
    month = F.year("created_ts") * 12 + F.month("created_ts") - 1
    active = p.groupBy("author").agg(F.collect_set(month).alias("_months"))
    each = active.select(F.array_min("_months").alias("_cohort"), F.explode("_months").alias("_month"))
    counts = each.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max("active").over(Window.partitionBy("_cohort"))
    name = F.format_string("%04d-%02d", F.floor(F.col("_cohort") / 12), F.col("_cohort") % 12 + 1)
    return counts.select(name.alias("cohort_month"), "months_since", size.alias("cohort_size"), "active", (F.col("active") / size).alias("share"))


def dump_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per community and month: replies whose parent is missing and comments whose thread is missing.

    Comments are counted per parent and per thread before these are looked up,
    so a parent with very many replies costs one row.
    """
    v = versions(spark, folder, ["subreddit", "parent_id", "link_id"])
    v = v.withColumn("month", F.coalesce(F.date_format("created_ts", "yyyy-MM"), F.lit("unknown")))
    n = F.count(F.lit(1))
    ids = v.select(F.col("id").alias("_key"), F.lit(1).alias("_known"))
    parents = threads.replies(v).groupBy("subreddit", "month", F.col("reply_to").alias("_key")).agg(n.alias("replies")).join(ids, "_key", "left")
    links = read_table(spark, folder, "links").select(F.col("id").alias("_key")).distinct().withColumn("_known", F.lit(1))
    thread = F.regexp_replace("link_id", "^t3_", "")
    linked = v.groupBy("subreddit", "month", thread.alias("_key")).agg(n.alias("comments")).join(links, "_key", "left")
    missing = F.col("_known").isNull()
    both = linked.withColumn("threads_missing", F.when(missing, F.col("comments"))).unionByName(
        parents.withColumn("parents_missing", F.when(missing, F.col("replies"))), allowMissingColumns=True
    )
    measures = ["comments", "replies", "parents_missing", "threads_missing"]
    g = both.groupBy("subreddit", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    share = F.try_divide(F.col("parents_missing"), F.col("replies"))
    return g.select("subreddit", "month", "comments", "replies", "parents_missing", share.alias("missing_share"), "threads_missing")


def matched_upvote_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each newcomer whose first comment was upvoted, with the most similar one who got no upvote.

    Similar means equal in length class, replies, long replies and being a reply,
    and nearest in time. The shares that returned on both sides are reported
    to query listeners as the metrics ``matched_return_shares`` while the pairs are computed.
    """
    base = author_base(spark, folder)
    t = feat.retention_features(base, keep=["first_post_secs"]).withColumn("has_responses", feat.flag(F.col("responses_total") > 0))
    same = ["long_post", "has_responses", "has_long_response", "is_response"]
    found = matching.nearest_controls(t, "has_ups", same, "first_post_secs", ["author", "multi_post"])
    pairs = found.select(
        "author",
        F.col("multi_post").alias("returned"),
        F.col("match.author").alias("match_author"),
        F.col("match.multi_post").alias("match_returned"),
        (F.abs(F.col("first_post_secs") - F.col("match.first_post_secs")) / 86400).alias("days_apart"),
    )
    return pairs.observe("matched_return_shares", *_matched_shares())


def _matched_shares() -> list:
    matched = F.col("match_author").isNotNull()
    return [
        F.count_if(matched).alias("pairs"),
        F.avg(F.when(matched, F.col("returned").cast("int"))).alias("return_rate"),
        F.avg(F.col("match_returned").cast("int")).alias("match_return_rate"),
    ]


def matched_upvote_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Shares returning among upvoted newcomers and among their matches without upvotes, over all matched pairs."""
    g = matched_upvote_pairs(spark, folder).agg(*_matched_shares())
    return g.withColumn("difference", F.col("return_rate") - F.col("match_return_rate"))


def early_return_rate(spark: SparkSession, folder: str, days: int = 10) -> DataFrame:
    """Share of authors whose second comment came within ``days`` days, two ways."""
    d = _days_to_second(spark, folder)
    g = d.agg(
        F.count(F.lit(1)).alias("authors"),
        F.count("days").alias("returning"),
        F.count_if((F.col("days") > 0) & (F.col("days") <= days)).alias("_coded"),
        F.count_if(F.col("days") <= days).alias("_within"),
    )
    return g.select(
        "authors",
        "returning",
        F.try_divide(F.col("_coded").cast("double"), F.col("authors")).alias("rate_as_coded"),
        F.try_divide(F.col("_within").cast("double"), F.col("returning")).alias("rate_returning"),
    )


def approx_community_authors(
    spark: SparkSession, folder: str, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Approximate distinct authors per community and month (HyperLogLog++).

    ``approx_count_distinct`` keeps a fixed-size sketch per group and
    combines sketches map-side, so a hot community costs one sketch per task
    whatever its number of authors. Groups whose estimate is below
    ``exact_below`` are recounted exactly: they hold few distinct authors by
    construction, so the recount shuffles little.
    """
    p = threads.posts(versions(spark, folder, ["author", "subreddit"])).select(
        "subreddit", F.date_format("created_ts", "yyyy-MM").alias("month"), "author"
    )
    est = p.groupBy("subreddit", "month").agg(F.approx_count_distinct("author", rsd).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select("subreddit", "month")
    exact = (
        p.join(small, ["subreddit", "month"], "left_semi")
        .groupBy("subreddit", "month")
        .agg(F.count_distinct("author").alias("_exact"))
    )
    out = est.join(exact, ["subreddit", "month"], "left")
    return out.select("subreddit", "month", F.coalesce("_exact", "_est").cast("long").alias("authors"))


def community_reach(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Different people each community reached within twelve months, answered from stored monthly sketches.

    The sketches are kept at ``output`` (a fresh folder under the checkpoint
    root by default); later dumps are merged into those that are there.
    """
    output = output or new_work_dir(spark, "community_reach")
    reach.add_comments(spark, output, comments(spark, folder))
    return reach.reach(read_keyed(spark, output))


def approx_word_count_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment length per community."""
    v = versions(spark, folder, ["subreddit", "body"]).withColumn("_w", word_count("body"))
    g = v.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_w", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "subreddit",
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


# ---------------------------------------------------------------- SQL checks

RETENTION_BY_RESPONSE_SQL = features_sql(
    """SELECT response_class,
       count(*) FILTER (WHERE NOT multi_post) AS one_time,
       count(*) FILTER (WHERE multi_post) AS returning,
       count(*) AS authors,
       (count(*) FILTER (WHERE multi_post)) / count(*) AS return_rate
FROM feat GROUP BY response_class"""
)

RETENTION_FEATURES_SQL = features_sql(
    """SELECT author, multi_post, ups, has_ups, date, tues, wed, thurs, fri, sat, sun,
       time_of_day, day_of_year, responses_total, responses_ups_avg, responses_avg_word_ct,
       has_short_response, has_long_response, word_count, long_post, is_response
FROM feat"""
)

RETENTION_BY_FIRST_MONTH_SQL = features_sql(
    """SELECT strftime(make_timestamp(first_secs * 1000000), '%Y-%m') AS cohort_month, response_class,
       count(*) AS authors, count(*) FILTER (WHERE multi_post) AS returning,
       (count(*) FILTER (WHERE multi_post)) / count(*) AS return_rate
FROM feat GROUP BY 1, 2"""
)

FLAG_RATES_SQL = features_sql(
    """SELECT avg(has_ups) AS has_ups,
       avg(CASE WHEN responses_total > 0 THEN 1 ELSE 0 END) AS has_responses,
       avg(has_short_response) AS has_short_response, avg(has_long_response) AS has_long_response,
       avg(has_short_response) + avg(has_long_response) AS any_response,
       avg(long_post) AS long_post, avg(is_response) AS is_response
FROM feat"""
)

RESPONSE_CROSSTAB_SQL = features_sql(
    """, cls AS (SELECT DISTINCT response_class FROM feat),
cells AS (SELECT c.response_class, m.multi_post FROM cls c, (VALUES (false), (true)) m(multi_post))
SELECT c.response_class, c.multi_post, count(f.author) AS authors,
       count(f.author) / sum(count(f.author)) OVER (PARTITION BY c.response_class) AS row_share
FROM cells c LEFT JOIN feat f ON f.response_class = c.response_class AND f.multi_post = c.multi_post
GROUP BY 1, 2"""
).replace("\n, cls AS", ",\ncls AS")


def _binned_sql(column: str, edges: list[float]) -> str:
    cases = " ".join(
        f"WHEN {column} > {edges[i - 1]} AND {column} <= {edges[i]} THEN {i}" for i in range(1, len(edges))
    )
    bounds = ", ".join(f"({i}, {float(edges[i - 1])}, {float(edges[i])})" for i in range(1, len(edges)))
    return features_sql(
        f""", binned AS (SELECT *, CASE {cases} END AS bin FROM feat),
bins AS (SELECT * FROM (VALUES {bounds}) b(bin, lo, hi)),
used AS (SELECT DISTINCT bin FROM binned WHERE bin IS NOT NULL),
cells AS (SELECT u.bin, m.multi_post FROM used u, (VALUES (false), (true)) m(multi_post))
SELECT c.bin, b.lo, b.hi, c.multi_post, count(f.author) AS authors,
       count(f.author) / sum(count(f.author)) OVER (PARTITION BY c.bin) AS share
FROM cells c JOIN bins b USING (bin)
LEFT JOIN binned f ON f.bin = c.bin AND f.multi_post = c.multi_post
GROUP BY 1, 2, 3, 4"""
    ).replace("\n, binned AS", ",\nbinned AS")


RETURN_RATE_BY_WORD_BIN_SQL = _binned_sql("word_count", reports.WORD_EDGES)
RETURN_RATE_BY_UPS_BIN_SQL = _binned_sql("ups", reports.UPS_EDGES)

_UPS_CASES = " ".join(
    f"WHEN ups > {reports.UPS_EDGES[i - 1]} AND ups <= {reports.UPS_EDGES[i]} THEN {i}"
    for i in range(1, len(reports.UPS_EDGES))
)
_UPS_BOUNDS = ", ".join(
    f"({i}, {float(reports.UPS_EDGES[i - 1])}, {float(reports.UPS_EDGES[i])})"
    for i in range(1, len(reports.UPS_EDGES))
)

REPLY_RATE_BY_UPS_BIN_SQL = features_sql(
    f""", binned AS (SELECT *, CASE {_UPS_CASES} END AS bin FROM feat)
SELECT bin, b.lo, b.hi, count(*) AS authors,
       count(*) FILTER (WHERE responses_total > 0) AS with_responses,
       (count(*) FILTER (WHERE responses_total > 0)) / count(*) AS response_share
FROM binned JOIN (VALUES {_UPS_BOUNDS}) b(bin, lo, hi) USING (bin)
GROUP BY 1, 2, 3"""
).replace("\n, binned AS", ",\nbinned AS")

UPVOTE_RATE_BY_FLAG_SQL = features_sql(
    """, stacked AS (
  SELECT 'long_post' AS flag, long_post AS flag_value, has_ups FROM feat
  UNION ALL SELECT 'has_responses', CASE WHEN responses_total > 0 THEN 1 ELSE 0 END, has_ups FROM feat
  UNION ALL SELECT 'has_long_response', has_long_response, has_ups FROM feat
  UNION ALL SELECT 'is_response', is_response, has_ups FROM feat
)
SELECT flag, flag_value, count(*) AS authors, avg(has_ups) AS has_ups_share
FROM stacked GROUP BY 1, 2"""
).replace("\n, stacked AS", ",\nstacked AS")

VOTE_COHORTS_SQL = features_sql(
    """SELECT author,
       CASE WHEN total_posts > 1 AND first_post_ups = 0 THEN 'returning_no_ups'
            ELSE 'one_time_with_ups' END AS cohort,
       first_post_body, first_post_ups
FROM feat
WHERE (total_posts > 1 AND first_post_ups = 0) OR (total_posts = 1 AND first_post_ups > 0)"""
)

LOG_UPS_VS_REPLIES_SQL = features_sql(
    """SELECT author, CASE WHEN ups > 0 THEN ln(ups) END AS log_ups,
       CASE WHEN responses_total > 0 THEN ln(responses_total) END AS log_responses
FROM feat"""
)

_SECOND = """two AS (
  SELECT author, secs, row_number() OVER (PARTITION BY author ORDER BY secs, id) AS k FROM posts
),
gaps AS (
  SELECT a.author, CAST(floor((b.secs - a.secs) / 86400) AS BIGINT) AS days
  FROM two a LEFT JOIN two b ON a.author = b.author AND b.k = 2
  WHERE a.k = 1
)"""

SECOND_POST_DAYS_SQL = features_sql(
    ", " + _SECOND + "\nSELECT days, count(*) AS authors FROM gaps WHERE days IS NOT NULL GROUP BY days"
).replace("\n, two AS", ",\ntwo AS")

EARLY_RETURN_RATE_SQL = features_sql(
    ", "
    + _SECOND
    + """
SELECT count(*) AS authors, count(days) AS returning,
       (count(*) FILTER (WHERE days > 0 AND days <= 10))::DOUBLE / nullif(count(*), 0) AS rate_as_coded,
       (count(*) FILTER (WHERE days <= 10))::DOUBLE / nullif(count(days), 0) AS rate_returning
FROM gaps"""
).replace("\n, two AS", ",\ntwo AS")

RETENTION_BY_COMMUNITY_SQL = features_sql(
    """, cfirst AS (
  SELECT subreddit, author, id, count(*) OVER (PARTITION BY subreddit, author) AS total_posts
  FROM posts QUALIFY row_number() OVER (PARTITION BY subreddit, author ORDER BY secs, id) = 1
),
cstats AS (
  SELECT subreddit, reply_to, count(*) AS n, max("""
    + "len(regexp_extract_all(coalesce(body, ''), '[^\\t\\n\\x0b\\f\\r \\x{85}\\pZ\\x1c-\\x1f]+'))"
    + """) AS max_words
  FROM reply GROUP BY 1, 2
),
ccls AS (
  SELECT f.subreddit, f.total_posts > 1 AS is_returning,
         CASE WHEN s.n IS NULL THEN 'none' WHEN s.max_words <= 20 THEN 'short' ELSE 'long' END AS response_class
  FROM cfirst f LEFT JOIN cstats s ON s.subreddit = f.subreddit AND s.reply_to = f.id
)
SELECT subreddit, response_class, count(*) FILTER (WHERE NOT is_returning) AS one_time,
       count(*) FILTER (WHERE is_returning) AS "returning", count(*) AS authors,
       (count(*) FILTER (WHERE is_returning)) / count(*) AS return_rate
FROM ccls GROUP BY 1, 2"""
).replace("\n, cfirst AS", ",\ncfirst AS")

TOTAL_POSTS_HISTOGRAM_SQL = features_sql(
    """, r AS (SELECT min(total_posts)::DOUBLE AS lo0, max(total_posts)::DOUBLE AS hi0 FROM feat),
e AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r
),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i)),
c AS (
  SELECT CAST(least(floor((f.total_posts - e.lo) / ((e.hi - e.lo) / 10)) + 1, 10) AS INTEGER) AS bin, count(*) AS n
  FROM feat f, e GROUP BY 1
)
SELECT b.bin, e.lo + (b.bin - 1) * (e.hi - e.lo) / 10 AS lo,
       CASE WHEN b.bin = 10 THEN e.hi ELSE e.lo + b.bin * (e.hi - e.lo) / 10 END AS hi,
       coalesce(c.n, 0) AS authors
FROM b, e LEFT JOIN c ON c.bin = b.bin"""
).replace("\n, r AS", ",\nr AS")

APPROX_COMMUNITY_AUTHORS_SQL = base_sql() + """
SELECT subreddit, strftime(make_timestamp(secs * 1000000), '%Y-%m') AS month, count(DISTINCT author) AS authors
FROM posts GROUP BY 1, 2
"""

RETURN_SURVIVAL_SQL = features_sql(
    """, second AS (
  SELECT author, secs FROM posts QUALIFY row_number() OVER (PARTITION BY author ORDER BY secs, id) = 2
),
days AS (
  SELECT response_class, multi_post,
         (coalesce(s.secs, (SELECT max(secs) FROM posts)) - first_secs) // 86400 AS days
  FROM feat LEFT JOIN second s USING (author)
),
counts AS (
  SELECT response_class, days, count(*) FILTER (WHERE multi_post) AS returned,
         count(*) FILTER (WHERE NOT multi_post) AS censored
  FROM days GROUP BY ALL
),
risk AS (
  SELECT *, CAST(sum(returned + censored) OVER (PARTITION BY response_class ORDER BY days DESC) AS BIGINT) AS at_risk
  FROM counts
)
SELECT response_class, days, at_risk, returned, censored,
       product(1 - returned / at_risk) OVER (PARTITION BY response_class ORDER BY days) AS not_returned
FROM risk"""
).replace("\n, second AS", ",\nsecond AS")

RETURN_CURVE_SQL = features_sql(
    ", "
    + _SECOND
    + """,
grid AS (SELECT range AS days FROM range(0, 31))
SELECT g.days, CAST(count(x.days) AS BIGINT) AS returned_within,
       count(x.days)::DOUBLE / nullif((SELECT count(*) FROM gaps), 0) AS share
FROM grid g LEFT JOIN gaps x ON x.days <= g.days
GROUP BY g.days"""
).replace("\n, two AS", ",\ntwo AS")

THREAD_DEPTH_RETENTION_SQL = features_sql(
    """, up AS (SELECT id, parent_id FROM timed),
d AS (
  SELECT f.multi_post,
         CASE WHEN NOT starts_with(p.parent_id, 't1_') THEN 'top_level'
              WHEN u1.id IS NULL THEN 'broken'
              WHEN NOT starts_with(u1.parent_id, 't1_') THEN 'reply'
              WHEN u2.id IS NULL THEN 'broken'
              WHEN NOT starts_with(u2.parent_id, 't1_') THEN 'reply_to_reply'
              ELSE 'deeper' END AS depth
  FROM feat f JOIN firsts p USING (author)
  LEFT JOIN up u1 ON starts_with(p.parent_id, 't1_') AND u1.id = substr(p.parent_id, 4)
  LEFT JOIN up u2 ON starts_with(u1.parent_id, 't1_') AND u2.id = substr(u1.parent_id, 4)
)
SELECT depth, count(*) FILTER (WHERE NOT multi_post) AS one_time, count(*) FILTER (WHERE multi_post) AS "returning",
       count(*) AS authors, (count(*) FILTER (WHERE multi_post)) / count(*) AS return_rate
FROM d GROUP BY depth"""
).replace("\n, up AS", ",\nup AS")

RETENTION_FEATURES_STRICT_SQL = RETENTION_FEATURES_SQL.replace(
    """  FROM (SELECT reply_to, ups, len(regexp_extract_all(coalesce(body, '')""",
    """  FROM (SELECT r.reply_to, r.ups, len(regexp_extract_all(coalesce(r.body, '')""",
).replace(
    """ AS w FROM reply) GROUP BY reply_to""",
    """ AS w FROM reply r
        JOIN firsts f0 ON f0.id = r.reply_to
        LEFT JOIN (SELECT author, secs AS second_secs FROM posts
                   QUALIFY row_number() OVER (PARTITION BY author ORDER BY secs, id) = 2) s0
          ON s0.author = f0.author
        WHERE (r.author IS NULL OR r.author <> f0.author)
          AND (s0.second_secs IS NULL OR r.secs <= s0.second_secs)) GROUP BY reply_to""",
)

COHORT_ACTIVITY_SQL = base_sql(
    """months AS (
  SELECT DISTINCT p.author, date_trunc('month', """ + ts("f.secs") + """) AS cohort, date_trunc('month', """ + ts("p.secs") + """) AS month
  FROM posts p JOIN firsts f ON f.author = p.author
),
sizes AS (SELECT cohort, count(DISTINCT author) AS cohort_size FROM months GROUP BY cohort)"""
) + """
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(*) AS active, count(*) / any_value(cohort_size) AS share
FROM months JOIN sizes USING (cohort) GROUP BY cohort, month"""

DUMP_GAPS_SQL = base_sql() + """
SELECT subreddit, coalesce(strftime(""" + ts("secs") + """, '%Y-%m'), 'unknown') AS month, count(*) AS comments,
       count(*) FILTER (WHERE starts_with(parent_id, 't1_')) AS replies,
       count(*) FILTER (WHERE starts_with(parent_id, 't1_') AND substr(parent_id, 4) NOT IN (SELECT id FROM latest)) AS parents_missing,
       parents_missing / nullif(replies, 0) AS missing_share,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM links WHERE 't3_' || links.id = timed.link_id)) AS threads_missing
FROM timed GROUP BY 1, 2"""

MATCHED_UPVOTE_PAIRS_SQL = features_sql(
    """SELECT a.author, a.multi_post AS returned, b.author AS match_author, b.multi_post AS match_returned,
       abs(a.first_secs - b.first_secs) / 86400.0 AS days_apart
FROM feat a LEFT JOIN feat b ON b.has_ups = 0 AND a.long_post = b.long_post AND (a.responses_total > 0) = (b.responses_total > 0)
  AND a.has_long_response = b.has_long_response AND a.is_response = b.is_response
WHERE a.has_ups = 1
QUALIFY row_number() OVER (PARTITION BY a.author ORDER BY abs(a.first_secs - b.first_secs), b.first_secs, b.author) = 1"""
)

MATCHED_UPVOTE_EFFECT_SQL = "SELECT count(match_author) AS pairs, avg(CAST(returned AS INTEGER)) FILTER (WHERE match_author IS NOT NULL) AS return_rate, avg(CAST(match_returned AS INTEGER)) AS match_return_rate, return_rate - match_return_rate AS difference FROM (" + MATCHED_UPVOTE_PAIRS_SQL + ")"
