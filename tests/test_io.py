"""Round trips through files and the keyed upsert table."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from threadlens.operators.threads import latest_versions
from threadlens.schemas import COMMENT_COLUMNS
from threadlens.session import read_table
from threadlens.sources import files, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent_and_order_free(spark, sf0001, tmp_dir):
    c = read_table(spark, sf0001, "comments").select(*COMMENT_COLUMNS)
    parts = c.randomSplit([1.0, 1.0, 1.0], seed=7)
    want = _rows(latest_versions(c))
    for order, name in [([0, 1, 2, 1], "a"), ([2, 0, 1, 0, 2], "b")]:
        path = f"{tmp_dir}/{name}"
        for i in order:
            tables.upsert_latest_versions(spark, parts[i], path, width=64)
        got = _rows(tables.read_keyed(spark, path).select(*COMMENT_COLUMNS))
        assert got == want


def test_id_ranges_follow_the_id_order(spark):
    df = spark.createDataFrame([("0",), ("zz",), ("10",), ("a-b",), ("ZZ",)], "id string")
    got = {r["id"]: r["b"] for r in df.select("id", tables.id_range_of("id", width=36).alias("b")).collect()}
    assert got["0"] == 0 and got["10"] == 1 and got["zz"] == 35
    assert got["a-b"] < 0 and got["ZZ"] < 0


def _one_file_per_bucket(path):
    return all(len(list(b.glob("*.parquet"))) == 1 for b in Path(path).glob("data/*/bucket=*"))


@pytest.mark.parametrize("stop", ["write_data", "after_data", "after_manifest"])
def test_an_update_that_is_cut_off_changes_nothing_and_can_be_repeated(spark, tmp_dir, monkeypatch, stop):
    """The job is stopped before the write, between data and manifest, or right after the update."""
    path = f"{tmp_dir}/t"
    # Made-up crawls over several id ranges.
    rows = [{"id": i, "author": "ann", "retrieved_on": 1} for i in ("1", "2", "zz", "zy")]
    tables.upsert_latest_versions(spark, _crawl(spark, rows).repartition(4), path, width=36)
    before = _rows(tables.read_keyed(spark, path))
    second = _crawl(spark, [{"id": "1", "author": "bob", "retrieved_on": 2}, {"id": "new", "author": "eve", "retrieved_on": 1}])
    write = tables.write_data

    def cut_off(df, to):
        if stop == "after_data":
            write(df, to)
        raise InterruptedError

    if stop != "after_manifest":
        with monkeypatch.context() as m:
            m.setattr(tables, "write_data", cut_off)
            with pytest.raises(InterruptedError):
                tables.upsert_latest_versions(spark, second, path, width=36, update="b")
        # An unfinished manifest doesn't count either.
        Path(f"{path}/manifests/{2:012d}-b").mkdir()
        assert _rows(tables.read_keyed(spark, path)) == before
    else:
        tables.upsert_latest_versions(spark, second, path, width=36, update="b")
    tables.upsert_latest_versions(spark, second, path, width=36, update="b")
    got = {r["id"]: r["author"] for r in tables.read_keyed(spark, path).collect()}
    assert got == {"1": "bob", "2": "ann", "zz": "ann", "zy": "ann", "new": "eve"}
    assert _rows(tables.snapshot(spark, path, before="b").read(spark)) == before
    assert _one_file_per_bucket(path)


def test_an_update_writes_its_own_rows_until_a_range_has_many_folders(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    # Made-up crawls: each update has a new comment and a later crawl of the comment "a".
    for i in range(tables.FOLDERS + 2):
        rows = [{"id": f"{i}", "author": "ann", "retrieved_on": i}, {"id": "a", "author": f"author {i}", "retrieved_on": i}]
        tables.upsert_latest_versions(spark, _crawl(spark, rows), path, update=f"u{i}")
        got = {r["id"]: r["author"] for r in tables.read_keyed(spark, path).collect()}
        assert got == {**{f"{j}": "ann" for j in range(i + 1)}, "a": f"author {i}"}
    # Of equally late crawls the first one stays.
    tables.upsert_latest_versions(spark, _crawl(spark, [{"id": "a", "author": "eve", "retrieved_on": i}]), path)
    assert tables.read_keyed(spark, path).filter("id = 'a'").first()["author"] == f"author {i}"
    written = sorted(spark.read.parquet(str(f)).count() for f in Path(path).glob("data/*"))
    assert written == [1] + [2] * (tables.FOLDERS + 1) + [tables.FOLDERS + 2]


@pytest.mark.parametrize("name", ["author_activity", "first_posts", "reply_rollup", "repliers"])
def test_rollups_are_updated_without_reading_texts(spark, tmp_dir, monkeypatch, name):
    from threadlens.streaming import comments as stream

    seen = []
    merge = stream.ROLLUPS[name]

    def watched(spark, path, removed, added, update, current):
        seen.extend({*removed.columns, *added.columns, *current.columns})
        merge(spark, path, removed, added, update, current)

    monkeypatch.setitem(stream.ROLLUPS, name, watched)
    # Made-up crawls: ann's first comment later turns out to be bob's.
    for i, author in enumerate(["ann", "bob"]):
        rows = [{"id": "1", "author": author, "created_utc": "5", "retrieved_on": i}, {"id": f"2{i}", "author": "ann", "created_utc": "9", "retrieved_on": i}]
        stream.merge_batch(spark, _crawl(spark, rows), tmp_dir, [name], i)
    assert seen and "body" not in seen
    want = {
        "author_activity": [("ann", 2), ("bob", 1)],
        "first_posts": [("ann", "20"), ("bob", "1")],
        "reply_rollup": [("t3_x", 3)],
        "repliers": [],
    }[name]
    columns = {"author_activity": ["author", "total_posts"], "first_posts": ["author", "first_post_id"]}.get(name, ["parent_id", "total" if name == "repliers" else "total_responses"])
    assert _rows(stream.rollup_table(spark, tmp_dir, name).select(*columns)) == want


def test_a_stream_may_begin_without_authors_and_be_stopped_between_tables(spark, tmp_dir, monkeypatch):
    from threadlens.streaming import comments as stream

    chosen = ["author_activity", "reply_rollup", "first_posts"]
    # Made-up comments; the first batch has no author at all.
    stream.merge_batch(spark, _crawl(spark, [{"id": "1", "author": None, "retrieved_on": 1}]), tmp_dir, chosen, 0)
    assert stream.rollup_table(spark, tmp_dir, "author_activity").count() == 0
    batch = _crawl(spark, [{"id": i, "author": "ann", "created_utc": "1230000000", "retrieved_on": 1} for i in "234"])

    def cut_off(*args):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setitem(stream.ROLLUPS, "reply_rollup", cut_off)
        with pytest.raises(InterruptedError):
            stream.merge_batch(spark, batch, tmp_dir, chosen, 1)
    stream.merge_batch(spark, batch, tmp_dir, chosen, 1)
    assert [r["total_posts"] for r in stream.rollup_table(spark, tmp_dir, "author_activity").collect()] == [3]
    assert [r["first_post_id"] for r in stream.rollup_table(spark, tmp_dir, "first_posts").collect()] == ["2"]
    assert [r["total_responses"] for r in stream.rollup_table(spark, tmp_dir, "reply_rollup").collect()] == [4]


def test_the_stream_keeps_lines_that_are_not_json(spark, tmp_dir):
    from threadlens.streaming import comments as stream

    Path(f"{tmp_dir}/in").mkdir()
    # Made-up dump with a deliberately broken line.
    Path(f"{tmp_dir}/in/a.json").write_text('{"id": "1", "author": "ann", "retrieved_on": 1}\n{"id": "2", "auth\n')
    stream.start_ingest(spark, f"{tmp_dir}/in", f"{tmp_dir}/t", f"{tmp_dir}/progress").awaitTermination()
    assert [r["id"] for r in stream.current_versions(spark, f"{tmp_dir}/t").collect()] == ["1"]
    kept = tables.read_keyed(spark, f"{tmp_dir}/t/quarantine").collect()
    assert [r["_raw_line"] for r in kept] == ['{"id": "2", "auth']


def test_one_range_of_ids_is_written_by_several_tasks(spark, tmp_dir):
    # Tasks of so few rows would be put together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for crawl in (1, 2):
            tables.upsert_latest_versions(spark, _crawl(spark, [{"id": f"a{i}", "author": "ann", "retrieved_on": crawl} for i in range(200)] * 2), tmp_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (folders,) = tables.snapshot(spark, tmp_dir).folders.values()
    assert all(len(spark.read.parquet(f"{tmp_dir}/{f}").inputFiles()) > 4 for f in folders.split(","))
    found = tables.read_keyed(spark, tmp_dir).select("id", "retrieved_on").collect()
    assert sorted(tuple(r) for r in found) == sorted((f"a{i}", 2) for i in range(200))


def test_replaced_crawls_are_gone_through_once(spark, tmp_dir, monkeypatch):
    from threadlens.streaming import comments as stream

    kept, changes = [], stream.changes
    monkeypatch.setattr(stream, "changes", lambda prior, new: kept.append(prior.is_cached) or changes(prior, new))
    for crawl in (1, 2):
        rows = [{"id": "b", "author": "ann", "parent_id": "t1_a", "ups": crawl, "retrieved_on": crawl}]
        stream.merge_batch(spark, _crawl(spark, rows), tmp_dir, ["reply_rollup"], crawl)
    assert kept == [True, True]
    assert [tuple(r)[:3] for r in stream.rollup_table(spark, tmp_dir, "reply_rollup").collect()] == [("t1_a", 1, 2.0)]


def test_labelled_csv_round_trip(spark, tmp_dir):
    # Made-up rows with commas, doubled quotes and the replacement character.
    rows = [
        (0, 1, "Sat Apr 18 06:15:11 PDT 2009", "NO_QUERY", "u1", 'he said "hi, there"'),
        (4, 2, "Sat Apr 18 06:15:12 PDT 2009", "NO_QUERY", "u2", "bad � byte, and ,commas,"),
        (4, 2, "Sat Apr 18 06:15:12 PDT 2009", "NO_QUERY", "u2", "bad � byte, and ,commas,"),
    ]
    df = spark.createDataFrame(rows, files.SENTIMENT_CORPUS)
    files.write_labelled_csv(df, f"{tmp_dir}/csv")
    back = files.read_labelled_csv(spark, f"{tmp_dir}/csv")
    assert _rows(back) == sorted(rows)


def test_users_tables_are_stored_as_json_lines(spark, sf0001, tmp_dir):
    from threadlens.plans import threads

    for job in (threads.user_pivot, threads.community_user_pivot):
        path = f"{tmp_dir}/{job.__name__}"
        count = job(spark, sf0001, output=path).count()
        assert count == spark.read.text(path).count() > 0


def test_users_json_omits_nulls_and_reads_back(spark, sf0001, tmp_dir):
    from threadlens.plans import io, threads

    users = threads.user_pivot(spark, sf0001)
    out = f"{tmp_dir}/users"
    back = io.users_json_roundtrip(spark, sf0001, out)
    assert _rows(back) == _rows(users)
    lines = spark.read.text(out).filter(~F.col("value").contains("first_post_responses")).limit(1).collect()
    assert lines and "null" not in lines[0][0]
    assert '.0"' in spark.read.text(out).first()[0]


def test_compressed_and_plain_dumps_read_alike(spark, sf0001, tmp_dir):
    c = read_table(spark, sf0001, "comments").select(*COMMENT_COLUMNS)
    c.write.json(f"{tmp_dir}/plain")
    c.write.option("compression", "bzip2").json(f"{tmp_dir}/bz2")
    a = files.read_comments(spark, f"{tmp_dir}/plain")
    b = files.read_comments(spark, f"{tmp_dir}/bz2")
    assert _rows(a) == _rows(b) == _rows(c)


@pytest.mark.parametrize("bad", ["", "unknown", "  12a ", None])
def test_bad_times_are_quarantined(spark, bad):
    from threadlens.sources.ingest import validate_comments

    df = spark.createDataFrame([("x", 1, "someone", bad)], "id string, retrieved_on long, author string, created_utc string")
    assert validate_comments(df).first()["problem"] == "bad_time"


def _crawl(spark, rows):
    from threadlens.schemas import COMMENTS

    full = [
        {**dict.fromkeys(COMMENT_COLUMNS), "subreddit": "s", "link_id": "t3_x", "parent_id": "t3_x", **r} for r in rows
    ]
    return spark.createDataFrame([tuple(r[c] for c in COMMENT_COLUMNS) for r in full], COMMENTS)


def test_stream_merge_moves_a_recrawled_comment_and_survives_replay(spark, tmp_dir):
    from threadlens.streaming import comments as stream

    # Made-up crawls: c1 by alice is later re-crawled with the author removed.
    first = _crawl(
        spark,
        [
            {"id": "c1", "author": "alice", "created_utc": "1230000000", "retrieved_on": 1},
            {"id": "c2", "author": "alice", "created_utc": "1230000500", "retrieved_on": 1},
        ],
    )
    second = _crawl(spark, [{"id": "c1", "author": "[deleted]", "created_utc": "1230000000", "retrieved_on": 2}])
    chosen = ["author_activity", "first_posts", "reply_rollup"]
    stream.merge_batch(spark, first, tmp_dir, chosen, epoch_id=0)
    stream.merge_batch(spark, second, tmp_dir, chosen, epoch_id=1)
    stream.merge_batch(spark, second, tmp_dir, chosen, epoch_id=1)
    got = {r["author"]: r["total_posts"] for r in stream.rollup_table(spark, tmp_dir, "author_activity").collect()}
    assert got == {"alice": 1, "[deleted]": 1}
    firsts = {r["author"]: r["first_post_id"] for r in stream.rollup_table(spark, tmp_dir, "first_posts").collect()}
    assert firsts == {"alice": "c2", "[deleted]": "c1"}
    replies = stream.rollup_table(spark, tmp_dir, "reply_rollup").collect()
    assert [(r["parent_id"], r["total_responses"]) for r in replies] == [("t3_x", 2)]
    assert stream.current_versions(spark, tmp_dir).count() == 2


def test_author_lookup_follows_the_latest_crawl(spark, tmp_dir):
    from threadlens.plans import threads

    # Made-up crawls: c1 loses its author on re-crawl, c2 gains it, c3 stays.
    crawls = _crawl(
        spark,
        [
            {"id": "c1", "author": "quotewrangler", "created_utc": "1230000000", "retrieved_on": 1, "body": "a"},
            {"id": "c1", "author": "[deleted]", "created_utc": "1230000000", "retrieved_on": 2, "body": "a"},
            {"id": "c2", "author": "[deleted]", "created_utc": "1230000100", "retrieved_on": 1, "body": "b"},
            {"id": "c2", "author": "quotewrangler", "created_utc": "1230000100", "retrieved_on": 2, "body": "b"},
            {"id": "c3", "author": "quotewrangler", "created_utc": " 1230000200 ", "retrieved_on": 1, "body": None},
        ],
    )
    crawls.write.parquet(f"{tmp_dir}/comments.parquet")
    got = sorted(r["id"] for r in threads.author_posts(spark, tmp_dir).collect())
    assert got == ["c2", "c3"]


def test_raw_lines_json_arrays_and_class_folders(spark, tmp_dir):
    import json
    import os

    # Made-up records for the test.
    records = [{"author": "a", "total_posts": 1}, {"author": "b", "total_posts": 5}]
    os.makedirs(f"{tmp_dir}/arr")
    with open(f"{tmp_dir}/arr/users.json", "w") as f:
        json.dump(records, f, indent=2)
    arr = files.read_json_array(spark, f"{tmp_dir}/arr", "author string, total_posts long")
    assert sorted(tuple(r) for r in arr.collect()) == [("a", 1), ("b", 5)]
    assert files.read_lines(spark, f"{tmp_dir}/arr").count() == len(json.dumps(records, indent=2).splitlines())

    labelled = arr.withColumn("multi_post", F.col("total_posts") > 1)
    files.write_by_class(labelled, "multi_post", f"{tmp_dir}/classes")
    assert os.path.isdir(f"{tmp_dir}/classes/multi_post=false") and os.path.isdir(f"{tmp_dir}/classes/multi_post=true")
    back = spark.read.schema("author string, total_posts long, multi_post boolean").json(f"{tmp_dir}/classes")
    assert sorted((r["author"], r["multi_post"]) for r in back.collect()) == [("a", False), ("b", True)]


def test_sql_over_named_tables(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "author string, n int")
    out = files.sql(spark, "SELECT author FROM users WHERE n > 1", users=a)
    assert [r[0] for r in out.collect()] == ["y"]


def test_malformed_dump_lines_are_quarantined_with_their_text(spark, sf0001, tmp_dir):
    import os

    from threadlens.sources.ingest import ingest_comments

    c = read_table(spark, sf0001, "comments").select(*COMMENT_COLUMNS)
    c.write.json(f"{tmp_dir}/dump")
    # Made-up broken lines for the test.
    with open(os.path.join(f"{tmp_dir}/dump", "broken.json"), "w") as f:
        f.write('{"id": "zz1", "author": \n')
        f.write("not json at all\n")
    got = ingest_comments(spark, f"{tmp_dir}/dump", f"{tmp_dir}/checked")
    assert got.count() == c.dropDuplicates(["id", "retrieved_on"]).count()
    bad = spark.read.parquet(f"{tmp_dir}/checked/usable=false").filter(F.col("problem") == "malformed")
    assert {r["_raw_line"].strip() for r in bad.collect()} == {'{"id": "zz1", "author":', "not json at all"}


def test_strict_features_leave_out_self_and_late_replies(spark, tmp_dir):
    from threadlens.plans import reports

    # Made-up thread: alice posts p1, then p2 at 2000 (her second post); replies to p1 come
    # from bob (kept), alice herself (left out), carol after alice's second post (left out),
    # dan at 1500 (kept) and erin with an invalid time (left out, as alice has a second post).
    rows = [
        {"id": "p1", "author": "alice", "created_utc": "1000", "retrieved_on": 1, "body": "first"},
        {"id": "p2", "author": "alice", "created_utc": "2000", "retrieved_on": 1, "body": "second"},
        {"id": "r1", "author": "bob", "created_utc": "1100", "parent_id": "t1_p1", "retrieved_on": 1, "body": "hi"},
        {"id": "r2", "author": "alice", "created_utc": "2100", "parent_id": "t1_p1", "retrieved_on": 1, "body": "me"},
        {"id": "r3", "author": "carol", "created_utc": "2500", "parent_id": "t1_p1", "retrieved_on": 1, "body": "x"},
        {"id": "r4", "author": "dan", "created_utc": "1500", "parent_id": "t1_p1", "retrieved_on": 1, "body": "y"},
        {"id": "r5", "author": "erin", "created_utc": "soon", "parent_id": "t1_p1", "retrieved_on": 1, "body": "z"},
    ]
    _crawl(spark, rows).write.parquet(f"{tmp_dir}/comments.parquet")
    strict = {r["author"]: r["responses_total"] for r in reports.retention_features_strict(spark, tmp_dir).collect()}
    plain = {r["author"]: r["responses_total"] for r in reports.retention_features(spark, tmp_dir).collect()}
    assert strict["alice"] == 2 and plain["alice"] == 5


def test_thread_depth_of_first_comments(spark, tmp_dir):
    from threadlens.plans import reports

    # Made-up thread: a0 top level, a1 replies to a0, a2 to a1, a3 to a2, a4 to a comment
    # missing from the dump. Each is its author's only post.
    rows = [
        {"id": "c0", "author": "a0", "created_utc": "100", "parent_id": "t3_x", "retrieved_on": 1},
        {"id": "c1", "author": "a1", "created_utc": "200", "parent_id": "t1_c0", "retrieved_on": 1},
        {"id": "c2", "author": "a2", "created_utc": "300", "parent_id": "t1_c1", "retrieved_on": 1},
        {"id": "c3", "author": "a3", "created_utc": "400", "parent_id": "t1_c2", "retrieved_on": 1},
        {"id": "c4", "author": "a4", "created_utc": "500", "parent_id": "t1_gone", "retrieved_on": 1},
    ]
    _crawl(spark, rows).write.parquet(f"{tmp_dir}/comments.parquet")
    got = {r["depth"]: r["authors"] for r in reports.thread_depth_retention(spark, tmp_dir).collect()}
    assert got == {"top_level": 1, "reply": 1, "reply_to_reply": 1, "deeper": 1, "broken": 1}


def test_approximate_authors_are_exact_when_small_and_close_when_large(spark, tmp_dir):
    from threadlens.plans import reports

    # Made-up posts: 3000 authors in one community, 50 in another, same month.
    rows = [{"id": f"b{i}", "author": f"u{i}", "created_utc": "1230000000", "retrieved_on": 1, "subreddit": "big"}
            for i in range(3000)]
    rows += [{"id": f"s{i}", "author": f"v{i}", "created_utc": "1230000000", "retrieved_on": 1, "subreddit": "small"}
             for i in range(50)]
    _crawl(spark, rows).write.parquet(f"{tmp_dir}/comments.parquet")
    got = {r["subreddit"]: r["authors"] for r in reports.approx_community_authors(spark, tmp_dir).collect()}
    assert got["small"] == 50
    assert abs(got["big"] - 3000) <= 0.05 * 3000


def test_csv_texts_come_back_unchanged(spark, tmp_dir):
    from threadlens.sources import files

    # Made-up texts that CSV readers like to change.
    texts = ["\\N", "", None, "x\ry", "a\r\nb", "c\nd", 'say "hi", then go', "  padded  ", "null"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").coalesce(1)
    files.write_csv(rows, tmp_dir + "/plain")
    files.write_labelled_csv(rows, tmp_dir + "/labelled")
    for back in (files.read_csv(spark, tmp_dir + "/plain", rows.schema), files.read_labelled_csv(spark, tmp_dir + "/labelled", rows.schema)):
        assert [r.text for r in back.orderBy("id").collect()] == texts


def test_times_beyond_the_year_9999_stay_valid(spark):
    from threadlens.functions.columns import epoch_seconds

    row = spark.createDataFrame([("1262304000000",)], "t string").select(epoch_seconds("t").alias("s")).first()
    assert row.s == 1262304000000
