"""Message-log operators: one row per message, decoded payloads, bad-message quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.functions.messages import decode_value, is_json_object, json_kind, object_flag, parse_event_time, payload_struct
from feelstream.schemas import COMMENT_FIELDS, COMMENT_TOPIC


def filter_topic(log: DataFrame, topic: str = COMMENT_TOPIC) -> DataFrame:
    """Keep one envelope topic (the payload's own topic field plays no part)."""
    return log.where(F.col("topic") == topic)


def distinct_messages(log: DataFrame, keys=("partition", "offset"), copies: str = "exact", log_time_delay: str = "10 minutes") -> DataFrame:
    """One row per message: exported copies share (topic, partition, offset) and every column.

    Batch input is de-duplicated on the key (a hash aggregate with map-side partial reduction).
    On a stream, ``copies`` chooses how:

    * ``"exact"``: streaming de-duplication on the key. Exact whatever the batching, but its
      state holds every key seen (use a RocksDB state store at scale).
    * ``"log_time"``: a watermark on the envelope time bounds the state; copies must arrive
      within ``log_time_delay`` of each other. The query then owns that watermark.
    * ``"none"``: no de-duplication, for sources whose keys are unique (a Kafka topic).
    """
    if not log.isStreaming:
        # Copies are identical in every column, so a distinct over the envelope columns is the
        # same as one row per key; it plans as a hash aggregate (a key-only dropDuplicates keeps
        # the wide value in a first() buffer and falls back to sort-based aggregation). Copies
        # are rare, so a map-side combine would not shrink the shuffle: hash-partition on the
        # key first and de-duplicate after the exchange.
        return log.repartition(*keys).distinct()
    if copies == "none":
        return log
    if copies == "log_time":
        return log.withWatermark("timestamp", log_time_delay).dropDuplicates([*keys, "timestamp"])
    return log.dropDuplicates(list(keys))


def comment_messages(log: DataFrame, topic: str = COMMENT_TOPIC, copies: str = "exact") -> DataFrame:
    # Filter before de-duplicating, so the topic predicate reaches the scan.
    """Distinct messages of the comment topic."""
    return distinct_messages(filter_topic(log.select("topic", "partition", "offset", "timestamp", "value"), topic), copies=copies)


def parse_comments(messages: DataFrame) -> DataFrame:
    """Decode each message into the six payload fields and a typed event time.

    Output: partition, offset, log_time, is_object, user_id, platform, timestamp (text),
    event_time, text, post_id, topic. Values that are not one JSON object give null fields.
    """
    # Spark moves filters on the fields below a projection, and would parse each value again for
    # them; it doesn't move them below a generator.
    value = F.col("value")
    checked = F.transform(F.array(payload_struct(value)), lambda p: F.struct(object_flag(value, p).alias("is_object"), p.alias("p")))
    parsed = messages.select("partition", "offset", F.col("timestamp").alias("log_time"), F.inline(checked))
    is_object = F.col("is_object")
    return (
        parsed.select(
            "partition",
            "offset",
            "log_time",
            "is_object",
            *[F.when(is_object, F.col(f"p.{f}")).alias(f) for f in COMMENT_FIELDS],
        )
        .withColumn("event_time", parse_event_time(F.col("timestamp")))
    )


def parsed_comments(log: DataFrame, topic: str = COMMENT_TOPIC) -> DataFrame:
    """Distinct comment messages, decoded (see ``parse_comments``)."""
    return parse_comments(comment_messages(log, topic))


def quarantine_reason(value) -> F.Column:
    """Why a value is not a readable JSON object, or null when it is one."""
    text = decode_value(value)
    kind = json_kind(value)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.is_valid_utf8(value) & (F.trim(text, F.lit(" \t\r\n")) == ""), F.lit("empty_value"))
        .when(kind == "invalid", F.lit("invalid_json"))
        .when(kind != "object", F.lit("not_object"))
    )


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object: partition, offset, log_time, raw, reason.

    These are exactly the messages for which ``parse_comments`` gives a false ``is_object``.
    """
    unread = F.coalesce(quarantine_reason(F.col("value")), F.lit("invalid_json"))
    return (
        messages.select(
            "partition",
            "offset",
            F.col("timestamp").alias("log_time"),
            decode_value(F.col("value")).alias("raw"),
            F.when(~is_json_object(F.col("value")), unread).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def replay_kinds(log: DataFrame) -> DataFrame:
    """Every message of every topic with its value text and JSON kind (no schema assumed)."""
    return distinct_messages(log.select("topic", "partition", "offset", "timestamp", "value"), ("topic", "partition", "offset")).select(
        "topic",
        "partition",
        "offset",
        decode_value(F.col("value")).alias("value_text"),
        json_kind(F.col("value")).alias("json_kind"),
    )


def resent_groups(messages: DataFrame) -> DataFrame:
    """Values held by two or more distinct messages, compared byte for byte (null/empty ignored)."""
    return (
        messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("timestamp").alias("first_log_time"),
            F.max("timestamp").alias("last_log_time"),
        )
        .where(F.col("n_messages") >= 2)
        .select(decode_value(F.col("value")).alias("value_text"), "n_messages", "first_log_time", "last_log_time")
    )


def late_comments(comments: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Comments whose event time trails the log append time by more than ``delay_seconds``."""
    lateness = (F.unix_micros("log_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
    return (
        comments.where(F.col("event_time").isNotNull())
        .withColumn("lateness_seconds", F.when(lateness >= 0, F.floor(lateness)).otherwise(F.ceil(lateness)).cast("bigint"))
        .where(F.col("lateness_seconds") > delay_seconds)
        .select("partition", "offset", "user_id", "event_time", "log_time", "lateness_seconds")
    )
