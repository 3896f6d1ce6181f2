"""A stored index of earlier texts, against which later batches of documents are checked."""

import random

from threadlens.llm import exact_dedup


def _plain(batch, known):
    """Id that stays for every row of the batch, from plain dictionaries."""
    low = lambda t: (t or "").lower()
    new = {}
    for i, t in batch:
        if low(t) not in known:
            new[low(t)] = max(i, new.get(low(t), i))
    return sorted((i, known.get(low(t), new.get(low(t)))) for i, t in batch)


def test_later_batches_are_looked_up_in_a_stored_index(spark, tmp_dir):
    # Made-up texts: many repeat within a batch and between batches, in other cases as well.
    draw = random.Random(9)
    text = lambda: draw.choice([None, "", *[f"Text {k}" for k in range(300)], *[f"tEXT {k}" for k in range(300)]])
    first, later = [(i, text()) for i in range(400)], [(i, text()) for i in range(400, 900)]
    schema = "doc_id long, text string"
    history = exact_dedup.text_history(spark.createDataFrame(first, schema))
    exact_dedup.build_index(history).write.parquet(f"{tmp_dir}/index")
    index = spark.read.parquet(f"{tmp_dir}/index")

    known = {}
    for i, t in first:
        known[(t or "").lower()] = i
    found = exact_dedup.new_documents(spark.createDataFrame(later, schema), index).collect()
    assert sorted((r.doc_id, r.keep_id) for r in found) == _plain(later, known)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert {r.kept for r in found} == {True, False}


def test_an_empty_history_and_repeated_rows(spark):
    schema = "doc_id long, text string, known string, winner int"
    index = exact_dedup.build_index(exact_dedup.text_history(spark.createDataFrame([], schema)))
    batch = spark.createDataFrame([(1, "a", "x", 1), (1, "a", "x", 1), (None, "b", "x", 1), (2, None, "x", 1)], schema)
    found = exact_dedup.new_documents(batch, index).collect()
    assert sorted((r.text_sha256[:4], r.keep_id, r.kept) for r in found if r.doc_id == 1) == [("ca97", 1, False), ("ca97", 1, True)]
    assert all(r.kept for r in found if r.doc_id != 1) and len(found) == 4
    assert exact_dedup.new_documents(batch.limit(0), index).count() == 0
