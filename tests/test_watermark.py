"""A comment with a wrong date doesn't close the windows of all others."""

import datetime as dt
import json

from feelstream.schemas import COMMENT_TOPIC, ENVELOPE_SCHEMA
from feelstream.sources.topics import file_stream
from feelstream.streaming import jobs
from feelstream.streaming.sinks import read_batches

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_a_comment_dated_years_ahead_counts_when_it_was_logged(spark, tmp_path):
    log, table, checkpoint = (str(tmp_path / x) for x in ("log", "table", "checkpoint"))
    # (author, minute logged, minutes that the comment's own date is ahead), by delivery.
    deliveries = [[("a", 0, 0), ("b", 1, 3_000_000)], [("a", 5, 0), ("b", 6, 9)], [("c", 300, 0)], [("c", 600, 0)]]
    offset = 0
    for rows in deliveries:
        messages = []
        for author, minute, ahead in rows:
            logged = NOON + dt.timedelta(minutes=minute)
            value = {"user_id": author, "text": "x", "timestamp": f"{logged + dt.timedelta(minutes=ahead):%Y-%m-%d %H:%M:%S}"}
            messages.append((None, json.dumps(value).encode(), COMMENT_TOPIC, 0, offset, logged, 0, None))
            offset += 1
        spark.createDataFrame(messages, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        jobs.start_author_sessions(file_stream(spark, log), table, checkpoint, available_now=True, copies="none").awaitTermination()
    found = read_batches(spark, table, "user_id string, session_start timestamp, session_end timestamp, n_comments bigint").collect()
    at = lambda minute: (NOON + dt.timedelta(minutes=minute)).replace(tzinfo=None)
    assert {(r.user_id, r.session_start, r.session_end, r.n_comments) for r in found} >= {("a", at(0), at(5), 2), ("b", at(1), at(15), 2)}
