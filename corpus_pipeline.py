"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns they came with; the last returns the packed pieces. ``run``
writes every stage's result to the shared work folder and reads it for the
next one, so a stage never repeats the work of those before it. Columns of
``documents`` beyond the id and text are carried along whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import exact_dedup, line_quality, packing, repeated_passages, simhash
from threadlens.llm.graph import written
from threadlens.llm.jobs import tokenizer_file
from threadlens.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    field = line_quality.train(docs, read_table(spark, sf_dir, "labels"))
    judged = line_quality.judge(docs.select(F.struct("*").alias("document"), "text"), field, id_col="document")
    return judged.where("kept").select("document.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts: the one with the largest id."""
    stays = exact_dedup.group_by_text(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), exact_dedup.text_digest(F.col("text")).alias("own_digest"))
    found = keyed.join(stays, F.expr("own_digest = digest and own_id <=> id"), "left_semi")
    # Rows that repeat with their id are one document.
    return found.dropDuplicates(["own_digest", "own_id"]).select("document.*")


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = simhash.near_duplicates(docs)
    stays = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("id"))
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"))
    return keyed.join(stays, F.expr("own_id <=> id"), "left_semi").select("document.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages of 200 bytes that occur more than once."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    cut = repeated_passages.remove_repeated(whole, carry=("document",), as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_dissimilar),
    ("repeated passages", cut_repeats),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
