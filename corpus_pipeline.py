"""Turns a raw document table into packed training sequences.

Each stage takes (spark, docs, folder) and returns a table that is written as Parquet and read
again as the next stage's ``docs``. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.llm import decontaminate, language, packing, pii, queries, simhash
from feelstream.llm.tables import written


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any language, and names the language of those without a label."""
    found = language.identify(docs, language.learn_prototypes(docs), names=("\0lang", "\0score"))
    lang = F.coalesce("lang", "\0lang").alias("lang")
    return found.where(F.col("\0lang") != language.UNKNOWN).select(*(lang if c == "lang" else F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Of repeated rows one stays. Documents without an id can't be told apart by it and stay.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    copies = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return _without_repeated_rows(docs.join(copies, "doc_id", "left_anti").select(docs.columns))


def _same_row(docs: str, keys: str) -> Column:
    """Joins documents to ``doc_id`` and ``text_hash``; rows without an id are told apart by their text."""
    return F.col(f"{docs}.doc_id").eqNullSafe(F.col(f"{keys}.doc_id")) & (F.xxhash64(f"{docs}.text") == F.col(f"{keys}.text_hash"))


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Of rows with the same id and text one stays. Only such rows are compared as a whole."""
    counted = docs.groupBy("doc_id", F.xxhash64("text").alias("text_hash")).agg(F.count("*").alias("rows"))
    repeated = written(counted.where("rows > 1").drop("rows"), "repeated").alias("r")
    single = docs.alias("d").join(repeated, _same_row("d", "r"), "left_anti")
    return single.unionByName(docs.alias("d").join(repeated, _same_row("d", "r"), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat ten words of a benchmark item, also those without an id."""
    hits = decontaminate.find_windows(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    contaminated = written(hits.select("doc_id", "text_hash").distinct(), "contaminated")
    return docs.alias("d").join(contaminated.alias("c"), _same_row("d", "c"), "left_anti")


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Generalises identifiers and removes the terms that reveal them."""
    return pii.sanitized(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the tokens of all documents in sequences."""
    tokenizer = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack(packing.token_pieces(docs, tokenizer, queries.SEQUENCE_TOKENS), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data removal", remove_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, on the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
