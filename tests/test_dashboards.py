"""Dashboards that reduce comments per author before the join, against a plain join of all rows."""

from collections import Counter

from pyspark.sql import functions as F

from feelstream.functions.profiles import age_band, age_in_years
from feelstream.operators.sketches import merged_estimate
from feelstream.plans import approx, emotions, inputs
from feelstream.session import new_scratch_path


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_emotions_by_location_and_age(spark, sf001):
    rows = emotions.enriched(spark, sf001).where(F.col("label").isNotNull()).cache()
    got = emotions.emotion_by_location(spark, sf001).collect()
    assert {(r.Location, r.emotion): r.n_rows for r in got} == counted(rows, "Location", "label")
    band = age_band(age_in_years(F.col("Birthday"), inputs.utc_date(F.col("timestamp"))))
    got = emotions.emotion_by_gender_age(spark, sf001).collect()
    assert {(r.Gender, r.age_band, r.emotion): r.n_rows for r in got} == counted(rows, "Gender", band, "label")


def test_emotion_shares_add_up(spark, sf001):
    scored = inputs.scored_comments(spark, sf001).where(F.col("emotion").isNotNull()).cache()
    got = emotions.emotion_share_by_topic(spark, sf001).collect()
    assert {(r.topic, r.emotion): r.n_comments for r in got} == counted(scored, "topic", "emotion")
    totals = counted(scored, "topic")
    assert all(abs(r.share - r.n_comments / totals[(r.topic,)]) < 1e-12 for r in got)


def test_low_confidence_and_dominant_emotion(spark, sf001):
    scored = inputs.scored_comments(spark, sf001).where(F.col("emotion").isNotNull()).collect()
    got = {(r.partition, r.offset): r.emotion for r in emotions.low_confidence_comments(spark, sf001).collect()}
    assert got == {(r.partition, r.offset): r.emotion for r in scored if max(r.probability) < 0.5}
    per_author = {}
    for r in scored:
        if r.user_id is not None:
            per_author.setdefault(r.user_id, Counter())[(r.prediction, r.emotion)] += 1
    expected = {}
    for author, counts in per_author.items():
        if counts.total() >= 5:
            (_, name), n = min(counts.items(), key=lambda c: (-c[1], c[0][0]))
            expected[author] = (counts.total(), name, n / counts.total())
    got = emotions.dominant_emotion_per_author(spark, sf001).collect()
    assert {r.user_id: (r.n_comments, r.emotion, r.share) for r in got} == expected


def test_stored_daily_sketches_merge(spark, sf001):
    target = new_scratch_path(spark, "tables/sketches")
    days = approx.approx_daily_active_authors(spark, sf001, target).collect()
    comments = inputs.comments(spark, sf001).where("event_time is not null and user_id is not null")
    per_day = comments.groupBy(inputs.utc_date(F.col("event_time")).alias("day")).agg(F.count_distinct("user_id").alias("n"))
    exact = {r.day: r.n for r in per_day.collect()}
    assert all(abs(r.approx_authors - exact.get(r.day, 0)) <= max(5, 0.05 * exact.get(r.day, 0)) for r in days)
    merged = spark.read.parquet(target).agg(merged_estimate(F.col("authors_sketch"))).first()[0]
    authors = comments.select("user_id").distinct().count()
    assert abs(merged - authors) <= 0.05 * authors


def test_each_value_is_parsed_once_and_not_shuffled(spark, sf001):
    from feelstream.plans.activity import comments_per_topic_platform

    plan = comments_per_topic_platform(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    shuffled = plan[plan.index("RepartitionByExpression") :].splitlines()[1]
    assert "value" not in shuffled
