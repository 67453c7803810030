"""Batch scans. Every reader takes its path from the caller and declares its schema, so no
scan pays for schema inference and Parquet scans get column pruning and filter pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.schemas import CORPUS_SCHEMA, ENVELOPE_SCHEMA, PROFILE_FIELDS, PROFILE_TEXT_SCHEMA


# Comma-separated files in which quotes are doubled inside quoted text, which may hold commas and
# line breaks. A quoted empty field is an empty text, a bare one is null. As lines can't be told from
# line breaks in texts without reading from the start, one task reads a file; split large tables over several.
CSV_OPTIONS = {"mode": "PERMISSIVE", "multiLine": True, "escape": '"', "nullValue": "\0null"}


def table_path(folder: str, name: str) -> str:
    """Location of one exported table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_comment_log(spark: SparkSession, path: str) -> DataFrame:
    """The message log exported as rows in the envelope layout (Parquet)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_user_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The users file with its eight columns bound by position under an all-text schema.

    ``fmt='csv'`` reads a users CSV with a header line, binding columns by position: short lines
    keep their missing trailing fields null and extra fields are dropped. Texts come through unchanged,
    see ``CSV_OPTIONS``.
    """
    if fmt == "csv":
        return spark.read.csv(path, header=True, schema=PROFILE_TEXT_SCHEMA, **CSV_OPTIONS)
    raw = spark.read.parquet(path)
    # Bind by position, whatever the stored column names are.
    cols = [F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(raw.columns, PROFILE_FIELDS)]
    cols += [F.lit(None).cast("string").alias(n) for n in PROFILE_FIELDS[len(cols):]]
    return raw.select(*cols)


def read_corpus(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The labelled corpus under the declared schema ``text string, label bigint``.

    ``fmt`` may be 'parquet', 'json' (JSON Lines) or 'csv' (with a header).
    """
    if fmt == "json":
        return spark.read.schema(CORPUS_SCHEMA).json(path)
    if fmt == "csv":
        return spark.read.csv(path, header=True, schema=CORPUS_SCHEMA, **CSV_OPTIONS)
    raw = spark.read.parquet(path)
    return raw.select(F.col("text").cast("string"), F.col("label").cast("bigint"))
