"""Comments from before their author's first profile are enriched with it, in whatever order both are delivered."""

import random

from feelstream.operators.classifier import fit_classifier
from feelstream.schemas import CHANGE_SCHEMA
from feelstream.sources.topics import file_stream
from feelstream.streaming.waiting import COLUMNS, start_enrich_waiting, waiting_sink
from tests.test_profile_history import _changes, _comments

# (offset, minute, author); a comment without a time counts from when it was logged, minute 90.
COMMENTS = [(0, 5, "1"), (1, 20, "1"), (2, 29, "1"), (3, 1, "2"), (4, 3, "3"), (5, None, "4"), (6, 1, None), (7, 50, "1"), (8, 2, "02")]
# (change, minute, author, name): two at the same time, and versions logged after later ones.
CHANGES = [(1, 30, "1", "later"), (2, 20, "1", "first"), (3, 20, "1", "first, corrected"), (4, 2, "2", "b"), (5, 95, "4", "d"), (6, 0, None, "x"), (7, 70, "2", "c")]
# What holds in the end: offset -> (change, seconds waited).
EXPECTED = {0: (3, 900), 3: (4, 60), 5: (5, 300)}


def test_order_of_delivery_does_not_matter(spark, tmp_path):
    model = fit_classifier(spark.createDataFrame([("happy", 1), ("sad", 0)], "text string, label bigint"))
    rnd = random.Random(4)
    for attempt in range(2):
        log, changes, table, checkpoint = (str(tmp_path / f"{attempt}" / x) for x in ("log", "changes", "table", "checkpoint"))
        parts = [("c", COMMENTS[:4]), ("c", COMMENTS[4:]), ("p", CHANGES[:1]), ("p", CHANGES[1:2]), ("p", CHANGES[2:])]
        if attempt:
            rnd.shuffle(parts)
        _comments(spark, []).write.parquet(log)
        _changes(spark, []).write.parquet(changes)
        for kind, rows in parts:
            (_comments if kind == "c" else _changes)(spark, rows).write.mode("append").parquet(log if kind == "c" else changes)
            start_enrich_waiting(
                file_stream(spark, log), file_stream(spark, changes, schema=CHANGE_SCHEMA), model, table, checkpoint, available_now=True
            ).awaitTermination()
        sink = waiting_sink(model, table, checkpoint)
        rows = sink.read(spark)
        assert rows.columns == COLUMNS
        found = rows.collect()
        assert len(found) == len(EXPECTED) and {r.offset: (r.change_id, r.waited_seconds) for r in found} == EXPECTED
        assert {r.label for r in found} == {"joy"} and {r.Name for r in found if r.comment_user_id == "1"} == {"first, corrected"}
        assert sorted(r.offset for r in sink.still_waiting(spark).collect()) == [4, 8]
