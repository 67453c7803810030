"""Stream jobs run to completion over an exported log (each job reads the log file through the
file-stream source with ``availableNow``), returning the final contents of their output table.

Outputs, checkpoints and saved models live in fresh folders under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.plans import inputs
from feelstream.schemas import CHANGE_SCHEMA, ENRICHED_SCHEMA, ENRICHED_WITH_HISTORY_SCHEMA
from feelstream.session import new_scratch_path
from feelstream.sources.tables import table_path
from feelstream.sources.topics import table_as_stream
from feelstream.streaming import jobs
from feelstream.streaming.sinks import Snapshots, read_batches
from feelstream.streaming.waiting import start_enrich_waiting, waiting_sink


class StreamRun:
    """Fresh output, count-log and checkpoint locations for one run of a stream job."""

    def __init__(self, spark: SparkSession, name: str):
        root = new_scratch_path(spark, f"streams/{name}")
        self.table = f"{root}/table"
        self.quarantine = f"{root}/quarantine"
        self.count_log = f"{root}/batch_counts"
        self.checkpoint = f"{root}/checkpoint"


def _log_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return table_as_stream(spark, table_path(folder, "comment_log"), max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def enrich_comment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship stream: score, name, join to profiles and append the 14 columns per batch."""
    run = StreamRun(spark, "enrich")
    _, model = inputs.model(spark, folder)
    _run(jobs.start_enrich(_log_stream(spark, folder), model, inputs.profiles(spark, folder), run.table, run.checkpoint,
                           count_log=run.count_log, available_now=True))
    return read_batches(spark, run.table, ENRICHED_SCHEMA)


def count_rows_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows handed to the enriched-table sink in each micro-batch of the enrichment stream."""
    run = StreamRun(spark, "enrich_counts")
    _, model = inputs.model(spark, folder)
    _run(jobs.start_enrich(_log_stream(spark, folder), model, inputs.profiles(spark, folder), run.table, run.checkpoint,
                           count_log=run.count_log, available_now=True))
    return read_batches(spark, run.count_log, ("batch_id bigint, row_count bigint"), keep_batch_id=True).select(
        F.col("batch_id").cast("bigint"), F.col("row_count").cast("bigint")
    )


def stream_profile_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Enrichment stream that re-reads the users file at each micro-batch."""
    run = StreamRun(spark, "enrich_refresh")
    _, model = inputs.model(spark, folder)
    _run(jobs.start_enrich_refreshing(_log_stream(spark, folder), model, lambda s: inputs.profiles(s, folder), run.table,
                                      run.checkpoint, available_now=True))
    return read_batches(spark, run.table, ENRICHED_SCHEMA)


def enrich_with_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed comments with their authors' profiles as they were when the comments were written."""
    run = StreamRun(spark, "enrich_with_history")
    _, model = inputs.model(spark, folder)
    _run(jobs.start_enrich_with_history(_log_stream(spark, folder), model, lambda s: inputs.profile_changes(s, folder), run.table,
                                        run.checkpoint, available_now=True))
    return read_batches(spark, run.table, ENRICHED_WITH_HISTORY_SCHEMA)


def enrich_waiting_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments from before their author's first profile, enriched once it arrived."""
    run = StreamRun(spark, "enrich_waiting")
    _, model = inputs.model(spark, folder)
    changes = table_as_stream(spark, table_path(folder, "profile_changes"), schema=CHANGE_SCHEMA)
    _run(start_enrich_waiting(_log_stream(spark, folder), changes, model, run.table, run.checkpoint, available_now=True))
    return waiting_sink(model, run.table, run.checkpoint).read(spark)


def classify_comment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed comment with its predicted class and class probabilities."""
    run = StreamRun(spark, "classify")
    _, model = inputs.model(spark, folder)
    _run(jobs.start_classify(_log_stream(spark, folder), model, run.table, run.checkpoint, available_now=True))
    return read_batches(spark, run.table, ("partition int, offset bigint, text string, prediction double, probability array<double>"))


LANDED = (
    "partition int, offset bigint, log_time timestamp, user_id string, platform string, event_time timestamp, "
    "text string, post_id string, topic string"
)


def land_parsed_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed comments landed from the stream (unreadable messages go to a quarantine table)."""
    run = StreamRun(spark, "land")
    _run(jobs.start_landing(_log_stream(spark, folder), run.table, run.quarantine, run.checkpoint, available_now=True))
    return read_batches(spark, run.table, LANDED)


def dedupe_resent_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The comment stream with producer re-sends within ten minutes dropped."""
    run = StreamRun(spark, "dedupe")
    _run(jobs.start_dedupe_resends(_log_stream(spark, folder), run.table, run.checkpoint, available_now=True))
    return jobs.resend_sink(run.table, run.checkpoint).read(spark)


def stream_running_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running comment counts per payload topic and platform, after the last batch."""
    run = StreamRun(spark, "topic_counts")
    _run(jobs.start_running_topic_counts(_log_stream(spark, folder), run.table, run.checkpoint, available_now=True))
    return Snapshots(run.table, jobs.TOPIC_COUNTS).newest(spark)[1]


def stream_latest_comment_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's most recent comment, upserted batch by batch."""
    run = StreamRun(spark, "latest")
    _run(jobs.start_latest_comment_per_author(_log_stream(spark, folder), run.table, run.checkpoint, available_now=True))
    return Snapshots(run.table, jobs.LATEST_COMMENTS).newest(spark)[1]


def stream_windowed_emotion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final predicted-emotion counts per ten-minute window, emitted as the watermark passes."""
    run = StreamRun(spark, "emotion_windows")
    _, model = inputs.model(spark, folder)
    _run(jobs.start_windowed_emotion_counts(_log_stream(spark, folder), model, run.table, run.checkpoint, available_now=True))
    return read_batches(spark, run.table, ("window_start timestamp, window_end timestamp, emotion string, n_comments bigint"))


def stream_author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Finished thirty-minute-gap sessions per author, emitted once closed."""
    run = StreamRun(spark, "sessions")
    _run(jobs.start_author_sessions(_log_stream(spark, folder), run.table, run.checkpoint, available_now=True))
    return read_batches(spark, run.table, ("user_id string, session_start timestamp, session_end timestamp, n_comments bigint"))


ALERTS = ("user_id string, window_start timestamp, window_end timestamp, n_comments bigint")


def stream_comment_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Authors with more than ten comments in a five-minute window (latest count per window)."""
    run = StreamRun(spark, "rate_alerts")
    _run(jobs.start_rate_alerts(_log_stream(spark, folder), run.table, run.checkpoint, available_now=True))
    rows = read_batches(spark, run.table, ALERTS, keep_batch_id=True)
    return rows.groupBy("user_id", "window_start").agg(
        F.max_by(F.struct("window_end", "n_comments"), "batch_id").alias("r")
    ).select("user_id", "window_start", "r.window_end", "r.n_comments")
