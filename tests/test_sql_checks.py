"""Every job with a SQL statement of its result must match it in DuckDB."""

import importlib

import pytest

import oracle

MODULES = ["threads", "conversations", "reports", "sampling", "leaning", "text", "sentiment", "models", "io"]


def _cases():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"threadlens.plans.{mod}")
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(m, name, None)):
                    out.append((mod, name))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("mod,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_matches_sql(spark, sf001, con, mod, name):
    m = importlib.import_module(f"threadlens.plans.{mod}")
    oracle.assert_same(getattr(m, name)(spark, sf001), con, getattr(m, name.upper() + "_SQL"))


ODD_CASES = [
    ("threads", "user_pivot"),
    ("threads", "reply_rollup"),
    ("threads", "author_history"),
    ("threads", "user_timelines"),
    ("threads", "distinct_authors"),
    ("conversations", "conversation_trees"),
    ("conversations", "newcomer_greeters"),
    ("conversations", "newcomer_threads"),
    ("reports", "return_survival"),
    ("reports", "cohort_activity"),
    ("reports", "dump_gaps"),
    ("reports", "matched_upvote_pairs"),
    ("reports", "retention_by_response"),
    ("reports", "retention_features"),
    ("reports", "early_return_rate"),
    ("reports", "vote_cohorts"),
    ("sampling", "stratified_folds"),
    ("leaning", "leaning_winner"),
    ("leaning", "political_leaning"),
    ("text", "body_tokens"),
    ("text", "chi2_terms"),
    ("sentiment", "cleaned_bodies"),
    ("sentiment", "naive_bayes_sentiment"),
    ("io", "comments_latest_versions"),
]


@pytest.mark.parametrize("mod,name", ODD_CASES, ids=[f"{m}.{n}" for m, n in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, mod, name):
    m = importlib.import_module(f"threadlens.plans.{mod}")
    oracle.assert_same(getattr(m, name)(spark, odd), oracle.duck(odd), getattr(m, name.upper() + "_SQL"))


def test_results_are_utc_whatever_the_session_zone(spark, sf001, con):
    from threadlens.plans import reports, threads

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        oracle.assert_same(threads.first_posts(spark, sf001), con, threads.FIRST_POSTS_SQL)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        oracle.assert_same(reports.retention_features(spark, sf001), con, reports.RETENTION_FEATURES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
