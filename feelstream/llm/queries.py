"""The operators applied to whole tables of a data folder, with production parameters.

Each function takes (spark, folder) and returns one row per document, vector or piece. Where an
operator gives texts or spans, the function sums them up in counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.llm import alignment, covertree, credentials, decontaminate, divergence, language, licenses, packing, pii, simhash, tokens, windows
from feelstream.llm.spans import spans_text

PACKING_TOKENIZER, COUNTING_TOKENIZER, PIECE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
CONTEXT_TOKENS = 512
WINDOW_TOKENS = 2048


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names on all machines."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the given kinds, a digest of their spans, and the text of all spans."""
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(F.size(_of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(spans_text(_of_kind(spans, *kinds)), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned passwords and keys, access keys and long hex strings in each document."""
    return _span_digest(credentials.find_secrets(_documents(spark, folder)), ("assign", "access", "hex"))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, payment cards, phone numbers and words that reveal them."""
    kinds = tuple(k.kind for k in pii.IDENTIFIERS)
    return _span_digest(pii.personal_data(_documents(spark, folder)), kinds)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counted = tokens.count_tokens(_documents(spark, folder), tokenizer_path(COUNTING_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _held_out() -> Column:
    """A quarter of the documents, by their ids, never takes part in learning."""
    crc = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return F.pmod(crc, F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from those that aren't held out."""
    docs = _documents(spark, folder)
    prototypes = language.learn_prototypes(docs.where(~_held_out()))
    predicted = language.identify(docs.select("doc_id", "text"), prototypes)
    return predicted.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of benchmark items, and those items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.contamination(_documents(spark, folder), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of each embedding, within its label."""
    return covertree.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.98)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document quotes or names, and how closely the best one matches."""
    found = licenses.find_licenses(_documents(spark, folder))
    return found.select(
        "doc_id",
        F.size("passages").cast("long").alias("n_passages"),
        F.array_join(F.array_sort(F.array_distinct("passages.license")), ",").alias("licenses"),
        F.array_max("passages.dice").alias("best_dice"),
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in context windows of 2048 tokens."""
    packed = windows.pack_windows(_documents(spark, folder), tokenizer_path(COUNTING_TOKENIZER), WINDOW_TOKENS)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each language's sources differ from one another, and which terms set each apart."""
    return divergence.source_divergence(_documents(spark, folder), ranks=200, least_docs=3)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens correspond under two tokenizers, and how usual that is in the corpus."""
    paths = tokenizer_path(COUNTING_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    return alignment.link_agreement(_documents(spark, folder), *paths)
