"""Readers and writers at the edges of a job: JSON lines, CSV, raw text.

Every reader takes an explicit schema, so no job pays an extra pass for
inference and a quoted number never silently becomes null. Paths may be
files, directories or globs on any Hadoop file system; ``.bz2`` and ``.gz``
files are decompressed by extension (bzip2 splits, so a large dump still
reads in parallel).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from threadlens.schemas import COMMENTS, SENTIMENT_CORPUS, USERS

# Timestamps in the users files are written with one fractional digit.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_comments(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = COMMENTS,
    raw_line_column: str | None = None,
) -> DataFrame:
    """Comment dump as JSON lines, plain or compressed, under a fixed schema.

    ``created_utc`` is read as text, so both ``123`` and ``"123"`` survive and
    validation happens later. ``schema=None`` infers the schema instead. With
    ``raw_line_column``, a line that is not a JSON object keeps its text in
    that column (its fields are null) instead of passing as an empty record.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        if raw_line_column:
            schema = StructType([*schema.fields, StructField(raw_line_column, StringType())])
            reader = reader.option("columnNameOfCorruptRecord", raw_line_column)
        reader = reader.schema(schema)
    return reader.json(_paths(paths))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw text lines as a single ``value`` column."""
    return spark.read.text(_paths(paths))


def read_users(spark: SparkSession, paths: str | Sequence[str], schema: StructType = USERS) -> DataFrame:
    """Users table written by :func:`write_json_lines`; missing keys read as null."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(_paths(paths))


def read_json_array(spark: SparkSession, paths: str | Sequence[str], schema: StructType) -> DataFrame:
    """Whole-file JSON documents holding an array of records (one task per file)."""
    return spark.read.schema(schema).option("multiLine", True).json(_paths(paths))


# Marks a null field in CSV exports, so that an empty text stays empty. The two
# private-use characters keep it apart from any text people write.
CSV_NULL = "\ue000null\ue001"


def read_labelled_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType = SENTIMENT_CORPUS
) -> DataFrame:
    """Headerless CSV with the given column names and types.

    Quotes inside quoted fields are doubled, so the escape character is the
    quote itself; multi-line values are allowed.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .option("nullValue", CSV_NULL)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(_paths(paths))
    )


def write_labelled_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless CSV, every field quoted and embedded quotes doubled."""
    (
        df.write.mode(mode)
        .option("header", False)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_lines(
    df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None
) -> None:
    """One JSON object per line; null fields are omitted, timestamps like ``2009-01-05 00:00:00.0``."""
    w = df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).option("ignoreNullFields", True)
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def write_by_class(df: DataFrame, label: str, path: str, mode: str = "errorifexists") -> None:
    """JSON lines with one folder per class value (``label=value``)."""
    (
        df.write.mode(mode)
        .partitionBy(label)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", True)
        .json(path)
    )


def _csv_options(rw, header: bool):
    return (
        rw.option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True, partition_by: str | None = None
) -> None:
    """CSV export that always carries its key column; quotes doubled, nulls as ``CSV_NULL``."""
    w = _csv_options(df.write.mode(mode), header).option("emptyValue", '""')
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`."""
    return _csv_options(spark.read.schema(schema), header).option("multiLine", True).csv(path)


def sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with each keyword DataFrame visible under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def materialize(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Persist a table that several later steps read; optionally repartition first."""
    if partitions:
        df = df.repartition(partitions)
    return df.persist()
