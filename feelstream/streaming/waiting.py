"""Comments that were written before their author had a profile, enriched once it arrives.

Comments and profile changes are one stream. A comment waits in a table of its own until its author's first
profile version is known. Which version is the first can still change, since changes may be delivered in any order:
rows made with a later version are then made anew, and readers leave the outdated ones out.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feelstream.operators.classifier import score
from feelstream.operators.enrich import PROFILE_OUT, split_busy_authors
from feelstream.operators.messages import comment_messages, parse_comments
from feelstream.operators.profile_history import comment_time, versions
from feelstream.schemas import CHANGE_SCHEMA, COMMENT_TOPIC, ENRICHED_SCHEMA
from feelstream.streaming.jobs import DEFAULT_INTERVAL, start_batches
from feelstream.streaming.sinks import Snapshots, read_batches, write_batch

WAITING = (
    "partition int, offset bigint, log_time timestamp, user_id string, platform string, event_time timestamp, text string, "
    "post_id string, topic string"
)
FIRST_VERSIONS = (
    "User_id string, change_id bigint, valid_from timestamp, Name string, Email string, Gender string, Birthday date, "
    "Location string, Phone_number string, Registration_date date"
)
COLUMNS = ["partition", "offset", "change_id", "waited_seconds", *ENRICHED_SCHEMA.fieldNames()]
ENRICHED_LATER = "partition int, offset bigint, change_id bigint, waited_seconds bigint, log_time timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in ENRICHED_SCHEMA.fields
)


class WaitingSink:
    """foreachBatch step that holds comments back until their author's first profile version is known.

    Each batch writes the enriched comments, then those still waiting, then the first versions. All of
    it depends only on the batch and on what earlier batches wrote, so a repeated batch gives the same.
    """

    def __init__(self, model: PipelineModel, table: str, state_root: str):
        self.model = model
        self.table = table
        self.waiting = Snapshots(f"{state_root}/waiting", WAITING)
        self.first_versions = Snapshots(f"{state_root}/first_versions", FIRST_VERSIONS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        known = self.first_versions.before(spark, batch_id)
        firsts = _earliest(known.unionByName(_first_versions(batch.where("change is not null").select("change.*")))).persist()
        new = batch.where("comment is not null").select("comment.*").where("user_id is not null")
        comments = self.waiting.before(spark, batch_id).unionByName(new)
        replaced = known.join(firsts, ["User_id", "change_id"], "left_anti").select(F.col("User_id").alias("replaced_id"), F.col("change_id").alias("replaced_change"))
        if batch_id and not replaced.isEmpty():
            comments = comments.unionByName(self._made_with(spark, replaced, batch_id))
        comments = comments.persist()
        try:
            # A comment from after the first version needs no waiting: no later change can make it early again.
            early = _with_first_version(firsts, comments).where("change_id is null or written_at < valid_from").persist()
            write_batch(self._enriched(early.where("change_id is not null")), self.table, batch_id)
            self.waiting.write(early.where("change_id is null").select(*comments.columns), batch_id)
            self.first_versions.write(firsts, batch_id)
            early.unpersist()
        finally:
            for held in (comments, firsts, batch):
                held.unpersist()

    def _made_with(self, spark: SparkSession, replaced: DataFrame, batch_id: int) -> DataFrame:
        """The comments that earlier batches enriched with versions that aren't the first any more."""
        made = read_batches(spark, self.table, ENRICHED_LATER, through=batch_id - 1)
        made = made.join(replaced, (F.col("comment_user_id") == F.col("replaced_id")) & (F.col("change_id") == F.col("replaced_change")), "left_semi")
        renamed = made.withColumnsRenamed({"comment_user_id": "user_id", "timestamp": "event_time"})
        return renamed.select(*self.waiting.before(spark, 0).columns)

    def _enriched(self, early: DataFrame) -> DataFrame:
        waited = F.floor((F.unix_micros("valid_from") - F.unix_micros("written_at")) / F.lit(1_000_000)).cast("bigint")
        return score(self.model, early).select(
            "partition", "offset", "change_id", waited.alias("waited_seconds"), "log_time", *PROFILE_OUT, F.col("user_id").alias("comment_user_id"),
            "platform", "text", F.col("event_time").alias("timestamp"), "post_id", "topic", F.col("emotion").alias("label"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All comments enriched so far, once each."""
        last, firsts = self.first_versions.newest(spark)
        current = firsts.select(F.col("User_id").alias("comment_user_id"), "change_id")
        made = read_batches(spark, self.table, ENRICHED_LATER, through=-1 if last is None else last)
        return made.join(current, ["comment_user_id", "change_id"], "left_semi").select(*COLUMNS)

    def still_waiting(self, spark: SparkSession) -> DataFrame:
        """Comments whose author has no profile yet."""
        return self.waiting.newest(spark)[1]


def _first_versions(changes: DataFrame) -> DataFrame:
    return versions(changes).select("User_id", "change_id", "valid_from", *PROFILE_OUT)


def _earliest(candidates: DataFrame) -> DataFrame:
    """Each author's first version; of those from the same time, the one logged last."""
    others = [c for c in candidates.columns if c != "User_id"]
    order = F.struct(-F.unix_micros("valid_from"), "change_id")
    return candidates.groupBy("User_id").agg(F.max_by(F.struct(*others), order).alias("v")).select("User_id", "v.*")


def _with_first_version(firsts: DataFrame, comments: DataFrame) -> DataFrame:
    """``comments`` with their authors' first versions (nulls without any) and the time they were written."""
    profiles, spread = split_busy_authors(firsts.withColumnRenamed("User_id", "author"), comments, profile_id="author")
    profiles = profiles.withColumnRenamed("slice", "author_slice")
    same = (F.col("user_id") == F.col("author")) & (F.col("slice") == F.col("author_slice"))
    return spread.withColumn("written_at", comment_time()).join(profiles, same, "left").drop("author", "author_slice", "slice")


def start_enrich_waiting(log: DataFrame, changes: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                         available_now: bool = False, interval: str = DEFAULT_INTERVAL,
                         topic: str = COMMENT_TOPIC, copies: str = "exact") -> StreamingQuery:
    """Enrich comments from before their author's first profile version with that version, once it is known.

    ``log`` and ``changes`` are streams; it doesn't matter which of a comment and its profile is
    delivered first, nor how long the comment waits. ``start_enrich_with_history`` covers all other comments.
    Read the result with ``waiting_sink``.
    """
    comments = parse_comments(comment_messages(log, topic, copies))
    comment = F.struct("partition", "offset", "log_time", "user_id", "platform", "event_time", "text", "post_id", "topic")
    change = F.struct(*CHANGE_SCHEMA.fieldNames())
    both = comments.select(comment.alias("comment")).unionByName(changes.select(change.alias("change")), allowMissingColumns=True)
    return start_batches(both, waiting_sink(model, table, checkpoint), checkpoint, available_now, interval)


def waiting_sink(model: PipelineModel, table: str, checkpoint: str) -> WaitingSink:
    """The sink of ``start_enrich_waiting`` for the same arguments, to read its tables with."""
    return WaitingSink(model, table, f"{checkpoint}/waiting_state")
