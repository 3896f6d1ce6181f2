"""Physical plans: the work stays in the JVM, filters reach the scan, no all-pairs joins."""

import importlib
import re

import pytest

LAZY = {
    "threads": [
        "users", "community_users", "first_posts", "reply_rollup", "busy_parents", "author_activity",
        "author_history", "author_history_long", "community_breadth", "distinct_authors", "repeat_authors",
        "author_posts",
        "community_activity", "comments_with_replies", "author_corpus", "user_timelines",
    ],
    "reports": [
        "retention_by_response", "retention_features", "retention_features_strict", "retention_by_community", "retention_by_first_month",
        "flag_rates", "response_crosstab", "return_rate_by_word_bin", "return_rate_by_ups_bin",
        "reply_rate_by_ups_bin", "upvote_rate_by_flag", "log_ups_vs_replies", "second_post_days",
        "early_return_rate", "return_curve", "thread_depth_retention", "cohort_activity", "dump_gaps", "matched_upvote_pairs", "approx_community_authors", "approx_word_count_quantiles",
    ],
    "sampling": ["user_sample", "stratified_user_sample", "class_balance", "train_test_split", "stratified_folds"],
    "leaning": ["leaning_winner", "users_with_leaning", "leaning_dummies"],
    "text": [
        "stemmed_bodies", "body_tokens", "vocabulary", "term_counts", "term_rates", "term_presence",
        "class_term_means", "distinct_term_means", "top_terms_by_class", "distinctive_terms", "chi2_terms",
        "top_terms", "term_doc_frequency", "docs_with_term", "top_ngrams",
    ],
    "sentiment": ["cleaned_bodies", "normalized_tf", "select_terms"],
}
CASES = [(m, n) for m, names in LAZY.items() for n in names]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_no_python_and_no_all_pairs_join(spark, sf001, mod, name):
    df = getattr(importlib.import_module(f"threadlens.plans.{mod}"), name)(spark, sf001)
    plan = plan_of(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_community_filter_reaches_the_scan(spark, sf001):
    from threadlens.plans import threads

    df = threads.community_users(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(subreddit,townhall)" in plan


def test_flagship_reads_only_the_columns_it_needs(spark, sf001):
    from threadlens.plans import reports

    plan = plan_of(reports.retention_by_response(spark, sf001))
    for unused in ("score_hidden", "author_flair_text", "gilded", "distinguished", "subreddit_id"):
        assert unused not in plan


def test_no_text_is_shuffled_for_word_counts(spark, sf001):
    from threadlens.plans import reports

    for job in (reports.retention_by_response, reports.retention_features):
        steps = [x for x in plan_of(job(spark, sf001)).splitlines() if "Aggregate" in x or "Exchange" in x]
        assert steps and not any("body" in x for x in steps)


def test_batch_scorer_is_the_only_python_step(spark, sf001):
    from threadlens.plans import leaning

    plan = plan_of(leaning.hosted_leaning_scores(spark, sf001, lambda texts: [{"Green": 1.0}] * len(texts)))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ngrams_are_counted_over_all_comments_at_once(spark, sf0001):
    from threadlens.plans import text

    # Counts of each author's n-grams would have to be held in memory task by task.
    grouped = re.findall(r"keys=\[([^\]]*)\]", text.top_ngrams(spark, sf0001)._jdf.queryExecution().executedPlan().treeString())
    assert not [keys for keys in grouped if "author#" in keys and "term#" in keys]


def test_a_dump_is_parsed_once(spark, tmp_dir):
    from threadlens.sources.files import read_comments
    from threadlens.sources.ingest import RAW_LINE, validate_comments

    # Made-up dump with deliberately broken lines, which are kept one by one.
    with open(f"{tmp_dir}/a.json", "w") as f:
        f.write('{"id": "1", "created_utc": "5", "retrieved_on": 1}\n' * 2 + "broken\n" * 2)
    checked = validate_comments(read_comments(spark, tmp_dir, raw_line_column=RAW_LINE))
    assert plan_of(checked).count("FileScan json") == 1
    assert sorted(r["problem"] for r in checked.collect()) == ["malformed", "malformed", "no_author"]
