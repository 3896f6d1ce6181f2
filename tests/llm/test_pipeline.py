"""The stages from raw documents to packed sequences, one by one and together, on made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = [f"{a}{b}{c}" for a in ("br", "st", "pl", "m", "t") for b in ("oo", "ea", "i", "u") for c in ("nd", "lt", "ck", "m")]
# "id", "digest", "kept" and "document" are also names that the stages use for themselves.
SCHEMA = "doc_id long, text string, n_chars long, id string, digest string, kept string, document int"


def _line(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def _docs(spark, texts):
    """Documents numbered from 0, or with the ids given as a dict."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, len(t or ""), "x", None, "no", 7) for i, t in rows], SCHEMA).repartition(3)


def _ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is not None, i))


def test_one_of_equal_texts_stays_with_its_columns(spark):
    docs = _docs(spark, ["one Two", "ONE two", None, "", "three", "straße", "STRASSE"])
    docs = docs.unionByName(docs.where("doc_id = 4")).unionByName(spark.createDataFrame([(None, "four", 4, "x", None, "no", 7), (None, "three", 5, "x", None, "no", 7)], SCHEMA))
    left = pipeline.keep_distinct(spark, docs, "")
    assert left.schema == docs.schema
    assert _ids(left) == [None, 1, 3, 4, 5, 6]
    assert {tuple(r)[3:] for r in left.collect()} == {("x", None, "no", 7)}


def test_one_of_near_duplicates_stays(spark):
    long = _line(1, 600)
    docs = _docs(spark, [_line(2, 50), long, long + " end", "", None, _line(3, 80), "two words"])
    left = pipeline.keep_dissimilar(spark, docs, "")
    assert left.schema == docs.schema
    # Texts without any word share the fingerprint zero.
    assert _ids(left) == [0, 1, 3, 5, 6]


def test_repeated_passages_go_and_lengths_follow(spark):
    passage = _line(4, 80)
    texts = [f"First. {passage} Ends é", f"Second {passage}", _line(5, 90), None, "", "short"]
    left = {r["doc_id"]: r for r in pipeline.cut_repeats(spark, _docs(spark, texts), "").collect()}
    assert len(left) == len(texts)
    # The space before the passage is part of what repeats.
    assert left[0]["text"] == "First. Ends é"
    assert left[1]["text"] == "Second" and left[2]["text"] == texts[2] and left[5]["text"] == "short"
    assert all(r["n_chars"] == len(r["text"] or "") and r["kept"] == "no" for r in left.values())


def test_stages_take_empty_tables(spark, tmp_dir):
    empty = _docs(spark, {0: "x"}).limit(0)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, tmp_dir).count() == 0


@pytest.fixture(scope="module")
def packed(spark, sf0001):
    return pipeline.run(spark, sf0001).toPandas()


def test_whole_run_packs_every_kept_document_once(spark, packed, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").toPandas()
    assert 0 < packed["doc_id"].nunique() < len(docs) and set(packed["doc_id"]) <= set(docs["doc_id"])
    assert not packed.duplicated(["doc_id", "piece"]).any()
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        ends = pieces["offset"] + pieces["length"]
        assert pieces["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
