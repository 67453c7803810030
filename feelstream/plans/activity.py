"""Comment-activity dashboards over parsed comments (no model needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feelstream.operators.sessions import gap_sessions
from feelstream.plans import inputs
from feelstream.plans.reference_ctes import PARSED_COMMENTS_CTE


def comments_per_topic_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Comments and distinct authors per payload topic and platform, as written."""
    return (
        inputs.object_comments(spark, folder, "topic", "platform", "user_id")
        .groupBy("topic", "platform")
        .agg(F.count("*").alias("n_comments"), F.count_distinct("user_id").alias("n_authors"))
    )


def hourly_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per payload topic in one-hour tumbling windows of event time (late rows kept)."""
    return (
        inputs.comments(spark, folder, "event_time", "topic")
        .where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour").alias("w"), "topic")
        .agg(F.count("*").alias("n_comments"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic", "n_comments")
    )


def daily_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct commenting authors and comments per UTC day of event time."""
    return (
        inputs.comments(spark, folder, "event_time", "user_id")
        .where(F.col("event_time").isNotNull())
        .groupBy(inputs.utc_date(F.col("event_time")).alias("day"))
        .agg(F.count("*").alias("n_comments"), F.count_distinct("user_id").alias("n_authors"))
    )


def author_counts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(per-author comment counts, object comments)."""
    comments = inputs.object_comments(spark, folder, "user_id")
    counts = comments.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n_comments"))
    return counts, comments


def top_authors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most active authors with their share of all object comments.

    The top-k is a per-task top-k merged once (no global sort); the rank window then runs over
    at most k rows.
    """
    counts, comments = author_counts(spark, folder)
    total = comments.select(F.count("*")).scalar()
    top = counts.orderBy(F.desc("n_comments"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("n_comments"), F.asc("user_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "n_comments",
        (F.col("n_comments") / total).alias("share"),
    )


def user_comment_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each author's comments grouped into sessions split by more than thirty minutes of silence."""
    return gap_sessions(inputs.comments(spark, folder, "user_id", "event_time"), "user_id", "event_time", gap_seconds)


def comment_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Text length (code points) per platform, with counts of missing and blank texts."""
    length = F.char_length("text")
    return (
        inputs.object_comments(spark, folder, "platform", "text")
        .groupBy("platform")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_if(F.col("text").isNull()).alias("n_null_text"),
            F.count_if(F.col("text").rlike(r"^\s*$")).alias("n_blank_text"),
            F.min(length).cast("int").alias("min_len"),
            F.max(length).cast("int").alias("max_len"),
            F.avg(length).alias("avg_len"),
        )
    )


# Reference SQL (DuckDB) for the queries above.

TOPIC_PLATFORM_COUNTS_SQL = f"""WITH {PARSED_COMMENTS_CTE}
SELECT topic, platform, count(*) AS n_comments, count(DISTINCT user_id) AS n_authors
FROM parsed WHERE is_object GROUP BY topic, platform"""

HOURLY_TOPIC_COUNTS_SQL = f"""WITH {PARSED_COMMENTS_CTE}
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       topic, count(*) AS n_comments
FROM parsed WHERE event_time IS NOT NULL GROUP BY ALL"""

DAILY_AUTHORS_SQL = f"""WITH {PARSED_COMMENTS_CTE}
SELECT CAST(event_time AS DATE) AS day, count(*) AS n_comments, count(DISTINCT user_id) AS n_authors
FROM parsed WHERE event_time IS NOT NULL GROUP BY ALL"""

TOP_AUTHORS_SQL = f"""WITH {PARSED_COMMENTS_CTE},
objc AS (SELECT * FROM parsed WHERE is_object),
c AS (SELECT user_id, count(*) AS n_comments FROM objc WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_comments DESC, user_id) AS INT) AS rank, user_id, n_comments,
       n_comments / (SELECT count(*) FROM objc) AS share
FROM c ORDER BY n_comments DESC, user_id LIMIT 10"""

GAP_SESSIONS_SQL = f"""WITH {PARSED_COMMENTS_CTE},
c AS (SELECT user_id, event_time FROM parsed WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time, new_session DESC
                                         ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_comments
FROM s GROUP BY user_id, sid"""

TEXT_LENGTH_STATS_SQL = f"""WITH {PARSED_COMMENTS_CTE}
SELECT platform, count(*) AS n_comments, count(*) FILTER (WHERE text IS NULL) AS n_null_text,
  count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\n\\x0B\\f\\r]*')) AS n_blank_text,
  CAST(min(length(text)) AS INT) AS min_len, CAST(max(length(text)) AS INT) AS max_len, avg(length(text)) AS avg_len
FROM parsed WHERE is_object GROUP BY platform"""
