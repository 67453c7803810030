"""Emotion tables against plain versions made from scored comments."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feelstream.operators.enrich import enriched_rows
from feelstream.plans import emotions, inputs
from feelstream.schemas import EMOTION_NAMES


def test_each_payload_is_enriched_once(spark, sf001):
    place = F.min(F.struct("partition", "offset")).alias("m")
    first = inputs.messages(spark, sf001).groupBy("value").agg(place).select("m.*")
    once = inputs.scored_comments(spark, sf001).join(first, ["partition", "offset"])
    expected = enriched_rows(inputs.profiles(spark, sf001), once)
    got = emotions.enrich_without_resends(spark, sf001)
    assert Counter(map(repr, got.collect())) == Counter(map(repr, expected.collect()))
    assert got.count() < emotions.enrich_comment_table(spark, sf001).count()


def test_drift_covers_every_day_and_emotion(spark, sf001):
    comments = inputs.scored_comments(spark, sf001, "event_time").where("text is not null and event_time is not null")
    counts = Counter((r.event_time.date(), r.emotion) for r in comments.select("event_time", "emotion").collect())
    labels = Counter(r.label for r in inputs.corpus(spark, sf001).collect() if r.text is not None and r.label in range(6))
    days = Counter(day for (day, _), n in counts.items() for _ in range(n))
    rows = {(r.day, r.emotion): r for r in emotions.emotion_drift_by_day(spark, sf001).collect()}
    assert set(rows) == {(d, e) for d in days for e in EMOTION_NAMES}
    for (day, emotion), r in rows.items():
        corpus_share = labels[EMOTION_NAMES.index(emotion)] / labels.total()
        assert (r.n_comments, r.n_day) == (counts[day, emotion], days[day])
        assert r.corpus_share == pytest.approx(corpus_share) and r.drift == pytest.approx(r.n_comments / r.n_day - corpus_share)


def test_low_confidence_runs_the_model_once_per_comment(spark, sf001):
    plan = emotions.low_confidence_comments(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("UDF(coalesce(") == 1


def test_counted_emotions_are_those_of_the_scored_comments(spark, sf001):
    columns = ["partition", "offset", "user_id", "emotion"]
    scored = inputs.scored_comments(spark, sf001, "user_id").where("text is not null").select(columns)
    counted = inputs.comment_emotions(spark, sf001, "user_id").select(columns)
    assert Counter(counted.collect()) == Counter(scored.collect())


def test_counting_emotions_shuffles_no_texts(spark, sf001):
    plan = emotions.emotion_by_gender_age(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any(re.search(r"\btext#", line) for line in grouped)
