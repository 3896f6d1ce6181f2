"""Properties every run must keep, whatever the data."""

import pytest
from pyspark.sql import functions as F

from threadlens.operators import sampling, threads
from threadlens.plans import reports, sampling as sampling_jobs, threads as thread_jobs
from threadlens.session import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_users_add_up_to_the_valid_posts(spark, folder):
    users = thread_jobs.user_pivot(spark, folder)
    valid = threads.posts(threads.comment_versions(read_table(spark, folder, "comments"))).count()
    assert users.agg(F.sum("total_posts")).first()[0] == valid
    assert users.count() == users.select("author").distinct().count()


def test_history_arrays_are_aligned(spark, folder):
    users = thread_jobs.user_pivot(spark, folder)
    bad = users.filter(
        (F.size("post_ids") != F.col("total_posts"))
        | (F.size("post_datetimes") != F.col("total_posts"))
        | (F.size("subreddits") != F.col("total_posts"))
        | (F.size("first_post_responses") != F.size("first_post_response_ups"))
        | (F.size("first_post_responses") != F.col("first_post_total_responses"))
    )
    assert bad.count() == 0
    assert users.filter(F.col("post_ids")[0] != F.col("first_post_id")).count() == 0


def test_every_author_counts_once_in_the_flagship(spark, folder):
    r = reports.retention_by_response(spark, folder)
    authors = thread_jobs.author_activity(spark, folder).count()
    assert r.agg(F.sum("authors")).first()[0] == authors
    assert r.filter(F.col("one_time") + F.col("returning") != F.col("authors")).count() == 0


def test_row_shares_sum_to_one(spark, folder):
    for df, by, share in [
        (reports.response_crosstab(spark, folder), "response_class", "row_share"),
        (reports.return_rate_by_word_bin(spark, folder), "bin", "share"),
    ]:
        sums = [r[1] for r in df.groupBy(by).agg(F.sum(share)).collect()]
        assert all(s == pytest.approx(1.0) for s in sums)


def test_folds_partition_the_authors(spark, folder):
    folds = sampling_jobs.stratified_folds(spark, folder)
    authors = thread_jobs.author_activity(spark, folder).count()
    assert folds.count() == authors == folds.select("author").distinct().count()
    assert {r[0] for r in folds.select("fold").distinct().collect()} <= set(range(5))


def test_samples_do_not_depend_on_partitioning(spark, folder):
    totals = sampling_jobs.author_totals(spark, folder)
    a = sampling.bernoulli_sample(totals, "author", 0.1)
    b = sampling.bernoulli_sample(totals.repartition(5), "author", 0.1)
    assert sorted(r[0] for r in a.select("author").collect()) == sorted(r[0] for r in b.select("author").collect())
