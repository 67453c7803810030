"""Streams take the topic they are given; re-sends are dropped and nothing else is."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feelstream.functions.messages import format_event_time, parse_event_time
from feelstream.functions.text import kept_tokens, tokens
from feelstream.operators.messages import bad_messages, parse_comments
from feelstream.schemas import COMMENT_TOPIC
from feelstream.sources.topics import file_stream
from feelstream.streaming import jobs
from feelstream.streaming.sinks import UpsertSink, read_batches

ENVELOPE = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
    "headers array<struct<key:string,value:binary>>"
)
NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _messages(spark, rows, topic=COMMENT_TOPIC):
    """rows: (offset, minutes after noon, value)."""
    data = [(None, v, topic, 0, o, NOON + dt.timedelta(minutes=m), 0, None) for o, m, v in rows]
    return spark.createDataFrame(data, ENVELOPE)


def test_landing_takes_messages_of_the_given_topic(spark, tmp_path):
    _messages(spark, [(0, 0, b'{"user_id":"1","text":"a"}')], "my-topic").write.parquet(str(tmp_path / "log"))
    log = file_stream(spark, str(tmp_path / "log"))
    table = str(tmp_path / "landed")
    jobs.start_landing(
        log, table, str(tmp_path / "bad"), str(tmp_path / "checkpoint"), available_now=True, topic="my-topic"
    ).awaitTermination()
    assert [r.text for r in read_batches(spark, table, "partition int, offset bigint, text string").collect()] == ["a"]


def _without_resends(rows):
    """Offsets kept by the rule itself, for distinct (offset, minute, value)."""
    rows = sorted(set(rows), key=lambda r: (r[1], r[0]))
    return sorted(
        o for i, (o, m, v) in enumerate(rows) if not v or not any(w == v and m - n <= 10 for _, n, w in rows[:i])
    )


@pytest.mark.parametrize("seed", range(4))
def test_dropped_resends_do_not_depend_on_batches(spark, tmp_path, seed):
    rnd = random.Random(seed)
    rows = [(o, rnd.randrange(60), rnd.choice([b"a", b"b", b"c", b"", None])) for o in range(60)]
    rows += rnd.sample(rows, 5)  # exported copies
    # Up to ten minutes out of order, with empty batches and replayed ones.
    rows.sort(key=lambda r: r[1] + rnd.uniform(0, 10))
    sink, at, number = jobs.ResendDedupeSink(str(tmp_path / "table"), str(tmp_path / "state"), 600), 0, 0
    while at < len(rows):
        size = rnd.choice([0, 5, 20])
        for _ in range(rnd.choice([1, 1, 2])):
            sink(_messages(spark, rows[at : at + size]), number)
        at, number = at + size, number + 1
    assert sorted(r.offset for r in sink.read(spark).collect()) == _without_resends(rows)


def test_state_holds_recent_values_and_late_messages_are_kept(spark, tmp_path):
    sink = jobs.ResendDedupeSink(str(tmp_path / "table"), str(tmp_path / "state"), 600)
    for number, rows in enumerate([[(0, 0, b"a"), (1, 100, b"b")], [(2, 101, b"b"), (3, 1, b"a")]]):
        sink(_messages(spark, rows), number)
    assert sorted(r.offset for r in sink.read(spark).collect()) == [0, 1, 3]
    state = spark.read.parquet(str(tmp_path / "state" / "slot=1"))
    assert [bytes(r.first.value) for r in state.collect()] == [b"b"]


def test_upserts_keep_one_row_per_key_also_when_a_batch_is_replayed(spark, tmp_path):
    sink = UpsertSink(str(tmp_path / "latest"), "k", "k string, v int")
    for number, rows in [(0, [("a", 1), ("b", 1)]), (1, [("a", 2)]), (1, [("a", 2)]), (2, []), (3, [("c", 3)])]:
        sink(spark.createDataFrame(rows, "k string, v int"), number)
    last, table = sink.snapshots.newest(spark)
    assert last == 3 and sorted(map(tuple, table.collect())) == [("a", 2), ("b", 1), ("c", 3)]


@pytest.mark.parametrize(
    ("value", "is_object"),
    [(b'{"text":"a"}', True), (b'{"text":"a"} x', False), (b'{"text":"a"}{"text":"b"}', False), (b'{"text":"a","text":"b"}', True), (b"[1]", False), (b"", False), (None, False)],
)
def test_each_message_is_landed_or_quarantined(spark, value, is_object):
    message = _messages(spark, [(0, 0, value)])
    assert parse_comments(message).first().is_object == is_object
    assert bad_messages(message).count() == (not is_object)


def test_times_and_letters(spark):
    row = spark.createDataFrame([("2024-03-31 02:30:00", "ΟΔΟΣ İx the THE")], "t string, s string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # its clocks jump in that hour
        assert row.select(format_event_time(parse_event_time(F.col("t")))).first()[0] == "2024-03-31 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.select(parse_event_time(F.concat("t", F.lit("\n")))).first()[0] is None
    assert row.select(kept_tokens(tokens(F.col("s")))).first()[0] == ["οδοσ", "ix"]
