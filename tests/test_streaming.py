"""Stream jobs run over the exported log equal their batch counterparts."""

import datetime as dt

from pyspark.sql import functions as F

from feelstream.plans import activity, emotions, inputs
from feelstream.streaming import jobs, queries as streams


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_enrich_stream_equals_batch_table(spark, sf001):
    assert rows(streams.enrich_comment_stream(spark, sf001)) == rows(emotions.enrich_comment_table(spark, sf001))


def test_batch_counts_sum_to_output(spark, sf001):
    counts = streams.count_rows_per_batch(spark, sf001).collect()
    assert len({r.batch_id for r in counts}) == len(counts)
    assert sum(r.row_count for r in counts) == emotions.enrich_comment_table(spark, sf001).count()


def test_landed_comments_are_the_object_messages(spark, sf001):
    landed = streams.land_parsed_comments(spark, sf001)
    parsed = inputs.comments(spark, sf001).where("is_object")
    assert rows(landed.select("partition", "offset", "user_id", "event_time", "text")) == rows(
        parsed.select("partition", "offset", "user_id", "event_time", "text")
    )


def test_running_topic_counts_equal_batch(spark, sf001):
    s = streams.stream_running_topic_counts(spark, sf001)
    b = activity.comments_per_topic_platform(spark, sf001).select("topic", "platform", "n_comments")
    assert rows(s) == rows(b)


def test_latest_comment_per_author_matches_brute_force(spark, sf001):
    got = {r.user_id: r for r in streams.stream_latest_comment_per_author(spark, sf001).collect()}
    comments = inputs.comments(spark, sf001).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).collect()
    best, count = {}, {}
    for c in comments:
        key = (c.event_time, c.log_time, c.partition, c.offset)
        count[c.user_id] = count.get(c.user_id, 0) + 1
        if c.user_id not in best or key > best[c.user_id][0]:
            best[c.user_id] = (key, c)
    assert set(got) == set(best)
    for u, (_, c) in best.items():
        assert (got[u].partition, got[u].offset, got[u].n_comments) == (c.partition, c.offset, count[u])


def test_rate_alerts_equal_batch_window_counts(spark, sf001):
    s = streams.stream_comment_rate_alerts(spark, sf001)
    c = inputs.comments(spark, sf001).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    b = (
        c.groupBy("user_id", F.window("event_time", "5 minutes").alias("w")).count().where("count > 10")
        .select("user_id", "w.start", "w.end", F.col("count").alias("n_comments"))
    )
    assert rows(s) == rows(b)


def test_dedupe_resent_matches_brute_force(spark, sf001):
    got = {(r.partition, r.offset) for r in streams.dedupe_resent_comments(spark, sf001).collect()}
    msgs = inputs.messages(spark, sf001).collect()
    msgs.sort(key=lambda m: (m.timestamp, m.partition, m.offset))
    last, kept = {}, set()
    for m in msgs:
        v = bytes(m.value) if m.value is not None else None
        if not v:
            kept.add((m.partition, m.offset))
            continue
        if v not in last or m.timestamp - last[v] > dt.timedelta(minutes=10):
            kept.add((m.partition, m.offset))
        last[v] = m.timestamp
    assert got == kept


def test_a_stream_keeps_state_in_the_parts_it_was_started_with(spark, tmp_path):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(20).write.parquet(f"{tmp_path}/in")
    ids = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in").dropDuplicates(["id"])
    jobs.start_batches(ids, lambda batch, _: batch.count(), f"{tmp_path}/checkpoint", True, "", parts=3).awaitTermination()
    assert sorted(p.name for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual != "3"
