"""Producer re-send removal whose result doesn't depend on how the log is cut into batches.

A message is dropped when an earlier message (by log time, partition, offset) carried the same
non-empty value at most ``delay`` before it. Messages are grouped by (value, log-time bucket of
width ``delay``): within a bucket every message but the first has an earlier copy less than
``delay`` before it, so only the first needs a check, against the last of the previous bucket.

First and last message of a bucket can be merged from any pieces of the log. They are the state that
one batch hands to the next, and hold as much for a value sent once as for one sent a million times.
A decision is final once no earlier message can come any more, ``delay`` after it in log time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``first`` is the first message with the value in the bucket; its value is kept with it.
STATE_DDL = (
    "key string, bucket bigint, first struct<us: bigint, partition: int, offset: bigint, log_time: timestamp, value: binary>, last_us bigint"
)


def _micros(delay_seconds: int) -> int:
    return delay_seconds * 1_000_000


def send_buckets(messages: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """``STATE_DDL`` rows for messages with partition, offset, timestamp and value."""
    us = F.unix_micros("timestamp")
    # Nothing is a re-send of a null or empty value; only an exported copy of the message is equal to it.
    itself = F.concat_ws("/", "partition", "offset")
    key = F.when(F.length("value") > 0, F.sha2("value", 256)).otherwise(itself)
    first = F.struct(us.alias("us"), "partition", "offset", F.col("timestamp").alias("log_time"), "value")
    return _merged(messages.select(key.alias("key"), F.floor(us / _micros(delay_seconds)).alias("bucket"), first.alias("first"), us.alias("last_us")))


def _merged(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy("key", "bucket").agg(F.min("first").alias("first"), F.max("last_us").alias("last_us"))


def _kept(buckets: DataFrame, delay_seconds: int) -> DataFrame:
    """The first messages of those buckets that no earlier copy makes a re-send."""
    previous = buckets.select("key", (F.col("bucket") + 1).alias("bucket"), F.col("last_us").alias("previous_us"))
    checked = buckets.join(previous, ["key", "bucket"], "left")
    alone = F.col("previous_us").isNull() | (F.col("first.us") - F.col("previous_us") > _micros(delay_seconds))
    return checked.where(alone).select("first.*")


def _delivered(kept: DataFrame) -> DataFrame:
    return kept.select("partition", "offset", "log_time", F.col("value").cast("string").alias("value_text"))


def settled_before(state: DataFrame, delay_seconds: int = 600) -> Column:
    """The log time (in microseconds) before which all decisions are final; null for an empty state."""
    newest = state.agg(F.max("last_us")).first()[0]
    return F.lit(None if newest is None else newest - _micros(delay_seconds)).cast("bigint")


def in_time(settled: Column) -> Column:
    """Whether a message is new enough to be compared; ``settled`` is the last batch's ``settled_before``."""
    return F.coalesce(F.unix_micros("timestamp") >= settled, F.lit(True))


def merge_sends(messages: DataFrame, state: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """``state`` with a batch of messages added that are all ``in_time``."""
    return _merged(send_buckets(messages, delay_seconds).unionByName(state))


def newly_final(merged: DataFrame, settled: Column, delay_seconds: int = 600) -> DataFrame:
    """Kept messages whose decision became final with the last batch: partition, offset, log_time, value_text."""
    us = F.col("us")
    return _delivered(_kept(merged, delay_seconds).where((us < settled_before(merged, delay_seconds)) & F.coalesce(us >= settled, F.lit(True))))


def still_open(merged: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Kept messages that a copy from before them could still make a re-send."""
    return _delivered(_kept(merged, delay_seconds).where(F.col("us") >= settled_before(merged, delay_seconds)))


def too_late(messages: DataFrame, settled: Column) -> DataFrame:
    """Messages that come too late to be compared; they are kept."""
    return _delivered(messages.where(~in_time(settled)).withColumnRenamed("timestamp", "log_time"))


def recent(merged: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """The part of the state that later batches need: values of the last two delays."""
    return merged.where(F.col("last_us") >= settled_before(merged, delay_seconds) - _micros(delay_seconds))
