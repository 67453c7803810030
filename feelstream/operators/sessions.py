"""Gap sessions without a per-author sort of raw rows.

Rows are first reduced to (author, time bucket) summaries, where the bucket width equals the gap:
two consecutive events inside one bucket are always less than a gap apart, so a session can only
break between buckets. The ordered pass then runs over the summaries, whose number per author is
bounded by the covered time span divided by the gap, not by how many rows the author wrote. A
flooding author therefore never lands in one oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(df: DataFrame, key: str, time_col: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: key, session_start, session_end, n_comments.

    A row starts a new session when it is the key's first or follows the previous row by more
    than ``gap_seconds`` (exactly the gap stays in the session; equal times stay together).
    """
    gap_us = gap_seconds * 1_000_000
    buckets = (
        df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .withColumn("_us", F.unix_micros(time_col))
        .groupBy(key, F.floor(F.col("_us") / gap_us).alias("_bucket"))
        .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count("*").alias("_n"))
    )
    w = Window.partitionBy(key).orderBy("_bucket")
    starts = buckets.withColumn(
        "_new", (F.lag("_last").over(w).isNull() | ((F.col("_first") - F.lag("_last").over(w)) > gap_us)).cast("int")
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (
        starts.groupBy(key, "_sid")
        .agg(F.min("_first").alias("_s"), F.max("_last").alias("_e"), F.sum("_n").alias("n_comments"))
        .select(
            key,
            F.timestamp_micros("_s").alias("session_start"),
            F.timestamp_micros("_e").alias("session_end"),
            F.col("n_comments").cast("bigint"),
        )
    )
