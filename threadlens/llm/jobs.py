"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, folder)``, where ``folder`` holds
``documents.parquet``, ``labels.parquet`` and ``pages.parquet``, and returns a
DataFrame over the whole table. Tokenizer files are read on the driver from
the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import bpe, exact_dedup, language_model, line_quality, packing, page_text, repeated_passages, simhash, source_divergence, token_counts, token_store, toxicity
from threadlens.session import new_work_dir, read_table


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, among those with equal texts."""
    return exact_dedup.group_by_text(read_table(spark, folder, "documents"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to compressed files and read each document's place and checksum from them."""
    path = new_work_dir(spark, "token-files")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json").decode())
    return token_store.read_documents(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~toxicity.held_out()))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted", "offending")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    return line_quality.judge(docs, line_quality.train(docs, read_table(spark, folder, "labels")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    cut = repeated_passages.remove_repeated(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(read_table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return bpe.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each source apart."""
    return source_divergence.divergences(read_table(spark, folder, "documents"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
