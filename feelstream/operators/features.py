"""Text-feature operators in long form (one row per comment and token or term bucket).

Buckets come from the same ``HashingTF`` stage the model uses (MurmurHash3 x86 32-bit, seed 42,
over UTF-8, non-negative modulo the width); its sparse vectors are unpacked JVM-side.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unwrap_udt

from feelstream.functions.text import kept_tokens, tokens

def sparse_entries(vector: Column) -> Column:
    """array<struct<bucket:int, value:double>> of a vector column's stored entries."""
    stored = unwrap_udt(vector)
    return F.arrays_zip(stored["indices"].alias("bucket"), stored["values"].alias("value"))


def token_rows(df: DataFrame, keys: list[str], text_col: str = "text", drop_stop_words: bool = False) -> DataFrame:
    """keys + position + token, one row per (kept) token; positions are 0-based."""
    arr = tokens(F.col(text_col))
    if drop_stop_words:
        arr = kept_tokens(arr)
    return df.where(F.col(text_col).isNotNull()).select(*keys, F.posexplode(arr).alias("position", "token"))


def hashed_tf_vectors(df: DataFrame, text_col: str = "text", num_features: int = 10000) -> DataFrame:
    """Adds ``raw_features``: the hashed term counts of the kept tokens."""
    with_tokens = df.withColumn("_kept", kept_tokens(tokens(F.coalesce(F.col(text_col), F.lit("")))))
    return HashingTF(inputCol="_kept", outputCol="raw_features", numFeatures=num_features).transform(with_tokens).drop("_kept")


def hashing_tf_rows(df: DataFrame, keys: list[str], text_col: str = "text", num_features: int = 10000) -> DataFrame:
    """keys + bucket + tf, one row per comment and non-empty bucket."""
    vec = hashed_tf_vectors(df.where(F.col(text_col).isNotNull()), text_col, num_features)
    return vec.select(*keys, F.inline(sparse_entries(F.col("raw_features")))).withColumnRenamed("value", "tf")


def document_frequency(training: DataFrame, text_col: str = "text", num_features: int = 10000) -> DataFrame:
    """bucket, doc_freq, idf for every bucket 0..num_features-1: idf = ln((N + 1) / (df + 1)).

    N counts every training row, including rows without kept tokens. The per-bucket counts are a
    partial aggregate, so the shuffle carries at most ``num_features`` rows per task.
    """
    spark = training.sparkSession
    vec = hashed_tf_vectors(training, text_col, num_features)
    per_bucket = (
        vec.select(F.inline(sparse_entries(F.col("raw_features"))))
        .groupBy("bucket")
        .agg(F.count("*").alias("doc_freq"))
    )
    n_docs = training.select(F.count("*")).scalar()
    return (
        spark.range(num_features)
        .select(F.col("id").cast("int").alias("bucket"))
        .join(per_bucket, "bucket", "left")
        .select(
            "bucket",
            F.coalesce(F.col("doc_freq"), F.lit(0)).cast("bigint").alias("doc_freq"),
        )
        .withColumn("idf", F.log((n_docs + F.lit(1.0)) / (F.col("doc_freq") + F.lit(1.0))))
    )


def tf_idf_rows(tf_rows: DataFrame, idf: DataFrame) -> DataFrame:
    """Weight long-form term counts by a per-bucket idf table.

    The idf table has one row per bucket (its size is fixed by the feature width, not by the
    data), so it is broadcast and the comment side is never shuffled.
    """
    return tf_rows.join(F.broadcast(idf.select("bucket", "idf")), "bucket").withColumn(
        "weight", F.col("tf") * F.col("idf")
    ).drop("idf", "tf")
