"""Structured Streaming jobs over the message log.

Every job takes a streaming DataFrame in the envelope layout (Kafka topic or a folder of
exported envelope files), a checkpoint location and an output table, so the same job serves a
live topic and a replay of files. ``available_now=True`` processes what is there and stops;
otherwise a micro-batch starts every ``interval``. Jobs read the messages of ``topic``; ``copies``
says how exported copies of a message are removed (see ``distinct_messages``): ``"none"`` suits a
Kafka topic, which has none, and keeps no state for it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feelstream.operators import resends
from feelstream.operators.classifier import load_model, score
from feelstream.operators.enrich import enriched_batch
from feelstream.operators.messages import bad_messages, comment_messages, parse_comments
from feelstream.operators.model_versions import published_models
from feelstream.operators.profile_history import enriched_with_history, versions
from feelstream.schemas import COMMENT_TOPIC
from feelstream.streaming.sinks import BatchTableSink, Snapshots, UpsertSink, read_batches, write_batch

DEFAULT_INTERVAL = "5 seconds"
WATERMARK_DELAY = "10 minutes"
TASKS_PER_CORE = 4
TOPIC_COUNTS = "topic string, platform string, n_comments bigint"
LATEST_COMMENTS = "user_id string, partition int, offset bigint, event_time timestamp, text string, n_comments bigint"
SCORED_BY_VERSION = "partition int, offset bigint, log_time timestamp, model_day date, text string, emotion string"
# Messages as the re-send filter delivers them.
DELIVERED = "partition int, offset bigint, log_time timestamp, value_text string"


def start_batches(df: DataFrame, sink: Callable, checkpoint: str, available_now: bool, interval: str, mode: str = "append",
                  parts: int | None = None) -> StreamingQuery:
    """Run ``sink`` on every micro-batch of ``df``.

    The stream keeps its state and shuffles its batches in ``parts`` parts, by default as many as the session's
    ``spark.sql.shuffle.partitions``. Every batch writes files for each of them, so small batches want few.
    A restart keeps the number that the checkpoint began with.
    """
    writer = df.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    conf, usual = df.sparkSession.conf, df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", parts or usual)  # a stream takes a copy of the settings when it starts
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)


def scored_comment_stream(log: DataFrame, model: PipelineModel, topic: str = COMMENT_TOPIC, copies: str = "exact") -> DataFrame:
    """Distinct comment messages, parsed, scored and named; event-time watermark declared.

    The watermark bounds the state of stateful steps downstream; the enrichment itself is a
    stateless stream-static join, so late comments are still enriched and written.
    """
    comments = parse_comments(comment_messages(log, topic, copies))
    return score(model, comments).withWatermark("event_time", WATERMARK_DELAY)


def dated_comments(log: DataFrame, topic: str, copies: str) -> DataFrame:
    """Comments with a time, for windows that close by watermark.

    A comment dated over ten minutes after it was logged takes its log time. So a single wrong date
    can't move the watermark past the windows of all other comments.
    """
    comments = parse_comments(comment_messages(log, topic, copies)).where(F.col("event_time").isNotNull())
    possible = F.col("event_time") <= F.col("log_time") + F.expr(f"interval {WATERMARK_DELAY}")
    return comments.withColumn("event_time", F.when(possible, F.col("event_time")).otherwise(F.col("log_time"))).withWatermark(
        "event_time", WATERMARK_DELAY
    )


class EnrichingSink:
    """Joins the scored comments of each micro-batch to the profiles and hands the rows to ``sink``.

    ``load_profiles`` runs at every micro-batch; ``join`` takes the profiles and the comments. A batch comes
    in as many parts as de-duplication keeps state in, often hundreds for few rows: tasks take several each."""

    def __init__(self, sink: Callable, load_profiles: Callable[[SparkSession], DataFrame], join: Callable = enriched_batch):
        self.sink = sink
        self.load_profiles = load_profiles
        self.join = join

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.coalesce(TASKS_PER_CORE * batch.sparkSession.sparkContext.defaultParallelism).persist()
        try:
            self.sink(self.join(self.load_profiles(batch.sparkSession), batch), batch_id)
        finally:
            batch.unpersist()


def start_enrich(log: DataFrame, model: PipelineModel, profiles: DataFrame, table: str, checkpoint: str,
                 count_log: str | None = None, available_now: bool = False, interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact",
                 sink: Callable | None = None, parts: int | None = None) -> StreamingQuery:
    """Enrich streamed comments and append the 14 columns to the enriched-comments table.

    Each batch's row count is logged (and recorded in ``count_log``), empty batches write
    nothing, a failed write fails the batch, and the checkpoint makes a restart resume after
    the last committed batch. For ``parts`` see ``start_batches``.
    """
    sink = sink or BatchTableSink(table, count_log)
    scored = scored_comment_stream(log, model, topic, copies)
    return start_batches(scored, EnrichingSink(sink, lambda _: profiles), checkpoint, available_now, interval, parts=parts)


def start_enrich_refreshing(log: DataFrame, model: PipelineModel, load_profiles: Callable[[SparkSession], DataFrame],
                            table: str, checkpoint: str, available_now: bool = False,
                            interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Like ``start_enrich``, but reads the users file again at every micro-batch: profile changes
    written while the stream runs are joined from the next batch on."""
    sink = EnrichingSink(BatchTableSink(table), load_profiles)
    return start_batches(scored_comment_stream(log, model, topic, copies), sink, checkpoint, available_now, interval)


def start_enrich_with_history(log: DataFrame, model: PipelineModel, load_changes: Callable[[SparkSession], DataFrame],
                              table: str, checkpoint: str, available_now: bool = False, interval: str = DEFAULT_INTERVAL,
                              topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Enrich each comment with its author's profile as it was when the comment was written.

    The log of profile changes is read again at every micro-batch, so changes logged while the
    stream runs count from the next batch on. They never alter rows of comments written before them.
    """
    sink = EnrichingSink(BatchTableSink(table), lambda spark: versions(load_changes(spark)), enriched_with_history)
    return start_batches(scored_comment_stream(log, model, topic, copies), sink, checkpoint, available_now, interval)


def start_classify(log: DataFrame, model: PipelineModel, table: str, checkpoint: str, show_rows: int = 20,
                   available_now: bool = False, interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Score each comment of the topic and print class and probabilities per micro-batch."""
    comments = parse_comments(comment_messages(log, topic, copies)).select("partition", "offset", "text")
    scored = score(model, comments).select("partition", "offset", "text", "prediction", "probability")
    return start_batches(scored, BatchTableSink(table, show_rows=show_rows), checkpoint, available_now, interval)


class VersionedScoringSink:
    """Scores each message of a micro-batch with the model that holds at its log time.

    The registry is read at every micro-batch, so a model published meanwhile is taken up without
    a restart. Models are loaded once each.
    """

    def __init__(self, sink: Callable, registry: str):
        self.sink = sink
        self.registry = registry
        self.loaded: dict[str, PipelineModel] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.sink(self.scored(batch), batch_id)
        finally:
            batch.unpersist()

    def scored(self, batch: DataFrame) -> DataFrame:
        us = F.unix_micros("log_time")
        earliest, latest = batch.agg(F.min(us), F.max(us)).first()
        versions = published_models(batch.sparkSession, self.registry)
        parts = []
        for version, following in zip(versions, [*versions[1:], None]):
            begin, end = version.holds_from_us, following and following.holds_from_us
            if earliest is None or begin is not None and begin > latest or end is not None and end <= earliest:
                continue  # holds for no message of this batch
            if version.path not in self.loaded:
                self.loaded[version.path] = load_model(version.path, batch.sparkSession)
            holds = F.lit(True) if begin is None else us >= begin
            rows = batch.where(holds if end is None else holds & (us < end))
            parts.append(score(self.loaded[version.path], rows).withColumn("model_day", F.lit(version.day).cast("date")))
        empty = batch.sparkSession.createDataFrame([], SCORED_BY_VERSION)
        return reduce(DataFrame.unionByName, [p.select(*empty.columns) for p in parts], empty)


def start_score_with_versions(log: DataFrame, registry: str, table: str, checkpoint: str, available_now: bool = False,
                              interval: str = DEFAULT_INTERVAL, topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Score each comment with the model version that holds at its log time, whenever it is delivered.

    A new version (see ``operators.model_versions``) never changes rows of messages logged before it holds.
    """
    comments = parse_comments(comment_messages(log, topic, copies)).select("partition", "offset", "log_time", "text")
    return start_batches(comments, VersionedScoringSink(BatchTableSink(table), registry), checkpoint, available_now, interval)


class LandingSink:
    """Writes parsed object messages to the landed table and the rest to a quarantine table."""

    def __init__(self, landed: str, quarantine: str):
        self.landed = landed
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parsed = parse_comments(batch)
            write_batch(
                parsed.where("is_object").select(
                    "partition", "offset", "log_time", "user_id", "platform", "event_time", "text", "post_id", "topic"
                ),
                self.landed,
                batch_id,
            )
            write_batch(bad_messages(batch).select("partition", "offset", "raw", "reason"), self.quarantine, batch_id)
        finally:
            batch.unpersist()


def start_landing(log: DataFrame, landed: str, quarantine: str, checkpoint: str, available_now: bool = False,
                  interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Land typed comments and quarantine unreadable messages, once each across restarts."""
    return start_batches(comment_messages(log, topic, copies), LandingSink(landed, quarantine), checkpoint, available_now, interval)


def start_running_topic_counts(log: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                               interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Live comment counts per payload topic and platform. Each batch writes the whole table anew from
    the aggregation state kept in the checkpoint; readers take its newest snapshot."""
    counts = (
        parse_comments(comment_messages(log, topic, copies)).where("is_object").groupBy("topic", "platform").agg(F.count("*").alias("n_comments"))
    )
    return start_batches(counts, Snapshots(table, TOPIC_COUNTS).write, checkpoint, available_now, interval, mode="complete")


def start_latest_comment_per_author(log: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                                    interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Upsert each author's most recent comment (greatest event time, then log time, partition,
    offset) and number of comments. The aggregation emits the authors that changed; the table's newest
    snapshot has one row per author."""
    comments = parse_comments(comment_messages(log, topic, copies)).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    latest = comments.groupBy("user_id").agg(
        F.max(F.struct("event_time", "log_time", "partition", "offset", "text")).alias("c"),
        F.count("*").alias("n_comments"),
    ).select("user_id", "c.partition", "c.offset", "c.event_time", "c.text", "n_comments")
    return start_batches(latest, UpsertSink(table, "user_id", LATEST_COMMENTS), checkpoint, available_now, interval, mode="update")


def start_windowed_emotion_counts(log: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                                  window: str = "10 minutes", available_now: bool = False,
                                  interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Final emotion counts per event-time window, emitted once the watermark passes the window."""
    counts = (
        score(model, dated_comments(log, topic, copies).where(F.col("text").isNotNull()))
        .groupBy(F.window("event_time", window).alias("w"), "emotion")
        .agg(F.count("*").alias("n_comments"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "emotion", "n_comments")
    )
    return start_batches(counts, BatchTableSink(table), checkpoint, available_now, interval)


def start_author_sessions(log: DataFrame, table: str, checkpoint: str, gap: str = "30 minutes",
                          available_now: bool = False, interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Activity sessions per author, emitted once closed by the event-time watermark."""
    comments = dated_comments(log, topic, copies).where(F.col("user_id").isNotNull())
    sessions = (
        comments.groupBy("user_id", F.session_window("event_time", gap).alias("s"))
        .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("*").alias("n_comments"))
        .select("user_id", "session_start", "session_end", "n_comments")
    )
    return start_batches(sessions, BatchTableSink(table), checkpoint, available_now, interval)


def start_rate_alerts(log: DataFrame, table: str, checkpoint: str, window: str = "5 minutes", threshold: int = 10,
                      available_now: bool = False, interval: str = DEFAULT_INTERVAL, 
                 topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Per author and event-time window, counts above ``threshold``; a window may be emitted
    early and updated as more (even very late) comments arrive."""
    counts = (
        parse_comments(comment_messages(log, topic, copies))
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id", F.window("event_time", window).alias("w"))
        .agg(F.count("*").alias("n_comments"))
        .where(F.col("n_comments") > threshold)
        .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_comments")
    )
    return start_batches(counts, BatchTableSink(table), checkpoint, available_now, interval, mode="update")


class ResendDedupeSink:
    """foreachBatch step of the re-send filter.

    Batch N writes the rows that became final to its own folder of the table, then its state.
    Readers take the table up to the batch of the newest state.
    """

    def __init__(self, table: str, state_root: str, delay_seconds: int):
        self.table = table
        self.states = Snapshots(state_root, resends.STATE_DDL)
        self.delay_seconds = delay_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        delay, prior = self.delay_seconds, self.states.before(batch.sparkSession, batch_id)
        settled = resends.settled_before(prior, delay)
        merged = resends.merge_sends(batch.where(resends.in_time(settled)), prior, delay).persist()
        try:
            write_batch(resends.newly_final(merged, settled, delay).unionByName(resends.too_late(batch, settled)), self.table, batch_id)
            self.states.write(resends.recent(merged, delay), batch_id)
        finally:
            merged.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages so far without re-sends, including those whose decision is still open."""
        last, state = self.states.newest(spark)
        final = read_batches(spark, self.table, DELIVERED, keep_batch_id=True).where(F.col("batch_id") <= F.lit(last)).drop("batch_id")
        return final.unionByName(resends.still_open(state, self.delay_seconds))


def start_dedupe_resends(log: DataFrame, table: str, checkpoint: str, delay_seconds: int = 600,
                         available_now: bool = False, interval: str = DEFAULT_INTERVAL,
                         topic: str = COMMENT_TOPIC) -> StreamingQuery:
    """Drop producer re-sends: a message is dropped when an earlier message (by log time,
    partition, offset) carried the same non-empty value at most ``delay_seconds`` before it.

    Rows reach the table when their decision is final, ``delay_seconds`` of log time later;
    ``ResendDedupeSink.read`` adds the ones still open. The result is the same wherever batches are cut, as long as no
    message comes more than ``delay_seconds`` of log time after a newer one of an earlier batch. Messages that
    do are kept. The state, too, holds only values of twice that time.
    """
    # Exported copies of a message are merged like re-sends, so no state is kept for them.
    msgs = comment_messages(log, topic, copies="none")
    return start_batches(msgs, resend_sink(table, checkpoint, delay_seconds), checkpoint, available_now, interval)


def resend_sink(table: str, checkpoint: str, delay_seconds: int = 600) -> ResendDedupeSink:
    """The sink of ``start_dedupe_resends`` for the same arguments, to read its table with."""
    return ResendDedupeSink(table, f"{checkpoint}/resend_state", delay_seconds)
