"""Approximate dashboards with small, mergeable summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.functions.text import kept_tokens, tokens
from feelstream.operators.sketches import frequent_items, hll_estimate, hll_sketch
from feelstream.plans import inputs
from feelstream.session import new_scratch_path


def approx_distinct_authors_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct commenting authors per payload topic, estimated with an HLL sketch."""
    return (
        inputs.object_comments(spark, folder, "topic", "user_id")
        .groupBy("topic")
        .agg(F.count("*").alias("n_comments"), hll_estimate(hll_sketch(F.col("user_id"))).alias("approx_authors"))
    )


def daily_author_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: comments and an HLL sketch of its authors. Sketches of several days merge
    with ``hll_union_agg`` (see ``sketches.merged_estimate``) without rescanning comments."""
    return (
        inputs.comments(spark, folder, "event_time", "user_id")
        .where(F.col("event_time").isNotNull())
        .groupBy(inputs.utc_date(F.col("event_time")).alias("day"))
        .agg(F.count("*").alias("n_comments"), hll_sketch(F.col("user_id")).alias("authors_sketch"))
    )


def approx_daily_active_authors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct authors per UTC day of event time, estimated from mergeable sketches.

    The sketches are stored as a table in ``target``, for estimates over several days.
    """
    target = target or new_scratch_path(spark, "tables/daily_author_sketches")
    daily_author_sketches(spark, folder).write.parquet(target)
    return spark.read.parquet(target).select("day", "n_comments", hll_estimate(F.col("authors_sketch")).alias("approx_authors"))


def approx_text_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of comment length (code points) per platform."""
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], accuracy)
    return (
        inputs.comments(spark, folder, "platform", "text")
        .where(F.col("text").isNotNull())
        .groupBy("platform")
        .agg(F.count("*").alias("n_texts"), q.alias("q"))
        .select("platform", "n_texts", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_heavy_authors(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Authors writing at least one percent of all comments, estimated with bounded memory."""
    found = frequent_items(inputs.object_comments(spark, folder, "user_id"), "user_id", support)
    return found.select(F.col("item").alias("user_id"), F.col("approx_count").alias("approx_comments"))


def approx_frequent_tokens(spark: SparkSession, folder: str, support: float = 0.005) -> DataFrame:
    """Kept terms above half a percent of all kept-token occurrences, without a full exact count."""
    occurrences = inputs.comments(spark, folder, "text").select(F.explode(kept_tokens(tokens(F.col("text")))).alias("token"))
    found = frequent_items(occurrences, "token", support)
    return found.select(F.col("item").alias("token"), "approx_count")
