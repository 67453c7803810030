"""Comments get the profile of the time they were written, whatever is changed later."""

import datetime as dt
import json

from feelstream.operators.classifier import fit_classifier
from feelstream.schemas import CHANGE_SCHEMA, COMMENT_TOPIC, ENVELOPE_SCHEMA
from feelstream.sources.topics import file_stream
from feelstream.streaming import jobs
from feelstream.streaming.sinks import read_batches

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


def _changes(spark, rows):
    """rows: (change_id, minutes after noon, user id, name)."""
    return spark.createDataFrame([(c, _at(m), u, n, None, None, "1990", None, None, "") for c, m, u, n in rows], CHANGE_SCHEMA)


def _comments(spark, rows):
    """rows: (offset, minutes after noon, user id)."""
    value = lambda u, m: json.dumps({"user_id": u, "text": "happy", "timestamp": m and f"{_at(m):%Y-%m-%d %H:%M:%S}"}).encode()
    return spark.createDataFrame([(None, value(u, m), COMMENT_TOPIC, 0, o, _at(90), 0, None) for o, m, u in rows], ENVELOPE_SCHEMA)


def test_changes_between_batches_leave_earlier_comments_alone(spark, tmp_path):
    log, changes, table = (str(tmp_path / x) for x in ("log", "changes", "table"))
    model = fit_classifier(spark.createDataFrame([("happy", 1), ("sad", 0)], "text string, label bigint"))

    def run():
        load = lambda s: s.read.schema(CHANGE_SCHEMA).parquet(changes)
        jobs.start_enrich_with_history(file_stream(spark, log), model, load, table, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        return {r.offset: r.Name for r in read_batches(spark, table, "offset bigint, Name string").collect()}

    _changes(spark, [(1, 0, "7", "old")]).write.parquet(changes)
    # Offset 1 was written before the first profile, offset 3 doesn't say when.
    _comments(spark, [(0, 5, "7"), (1, -5, "7"), (2, 5, None), (3, None, "7"), (4, 5, "07")]).write.parquet(log)
    assert run() == {0: "old", 3: "old"}
    _changes(spark, [(2, 50, "7", "new")]).write.mode("append").parquet(changes)
    _comments(spark, [(5, 49, "7"), (6, 50, "7")]).write.mode("append").parquet(log)
    assert run() == {0: "old", 3: "old", 5: "old", 6: "new"}
