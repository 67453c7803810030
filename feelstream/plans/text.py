"""Long-form text features of comments: tokens, kept tokens, hashed counts, TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feelstream.functions.text import kept_tokens, tokens
from feelstream.operators.classifier import training_rows
from feelstream.operators.features import document_frequency, hashing_tf_rows, tf_idf_rows, token_rows
from feelstream.plans import inputs
from feelstream.plans.reference_ctes import PARSED_COMMENTS_CTE

KEYS = ["partition", "offset"]


def tokenize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment's lower-cased whitespace tokens with their positions."""
    return token_rows(inputs.comments(spark, folder, "text"), KEYS).withColumn("position", F.col("position").cast("int"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment's tokens without English stop words, positions among the kept tokens."""
    return token_rows(inputs.comments(spark, folder, "text"), KEYS, drop_stop_words=True).withColumn(
        "position", F.col("position").cast("int")
    )


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's kept tokens counted into 10,000 hashed term buckets."""
    return hashing_tf_rows(inputs.comments(spark, folder, "text"), KEYS)


def tf_idf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment's hashed term counts weighted by the corpus-fitted inverse document frequency."""
    idf = document_frequency(training_rows(inputs.corpus(spark, folder)))
    return tf_idf_rows(hashing_tf(spark, folder), idf).select("partition", "offset", "bucket", "weight")


def trending_terms_by_day(spark: SparkSession, folder: str, top: int = 20, days: int = 7) -> DataFrame:
    """The terms whose share of a day's comments rose most above that of the ``days`` days before.

    A comment counts once for each of its kept tokens. Days without comments, or without any in
    the days before, aren't reported. Equal rises are ranked by term in code point order.
    """
    comments = inputs.comments(spark, folder, "text", "event_time").where(F.col("text").isNotNull() & F.col("event_time").isNotNull())
    return rising_terms(comments.select(inputs.utc_date(F.col("event_time")).alias("day"), "text"), top, days)


def rising_terms(texts: DataFrame, top: int, days: int) -> DataFrame:
    """``trending_terms_by_day`` for the columns ``day`` and ``text``."""
    # The null term counts the day's comments.
    terms = F.array_append(F.array_distinct(kept_tokens(tokens(F.col("text")))), F.lit(None).cast("string"))
    counts = texts.select("day", F.explode(terms).alias("term")).groupBy("day", "term").agg(F.count("*").alias("n"))
    # A term has one row per day at most, so no window partition is large.
    before = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counts = counts.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = counts.where("term is null and n_before > 0").select("day", F.col("n").alias("n_day"), F.col("n_before").alias("n_days_before"))
    shares = counts.where("term is not null").join(totals, "day").select(
        "day", "term", F.col("n").alias("n_comments"), (F.col("n") / F.col("n_day")).alias("share"), (F.col("n_before") / F.col("n_days_before")).alias("baseline")
    )
    rising = shares.withColumn("rise", F.round(F.col("share") - F.col("baseline"), 9)).where("rise > 0")
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "term")
    ranked = rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "term", "n_comments", "share", "baseline", "rise")


# Reference SQL (DuckDB) for the queries above.

TOKENS_SQL = f"""WITH {PARSED_COMMENTS_CTE},
pieces AS (SELECT "partition", "offset",
  list_filter(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS toks FROM parsed WHERE text IS NOT NULL)
SELECT "partition", "offset", CAST(i - 1 AS INT) AS position, toks[i] AS token
FROM (SELECT *, unnest(generate_series(1, len(toks))) AS i FROM pieces)"""
