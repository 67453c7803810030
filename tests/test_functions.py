"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from feelstream.functions.emotions import name_emotion
from feelstream.functions.messages import format_event_time, is_json_object, json_kind, parse_event_time, payload_fields
from feelstream.functions.profiles import age_band, age_in_years, canonical_id, profile_date
from feelstream.functions.text import english_stop_words, kept_tokens, tokens
from feelstream.operators.features import document_frequency, hashing_tf_rows
from feelstream.operators.messages import parse_comments


def _one(spark, value, expr, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_tokens_split_on_ascii_whitespace_and_keep_punctuation(spark):
    assert _one(spark, "  Red, BLUE\tred. ", tokens(F.col("s"))) == ["red,", "blue", "red."]
    assert _one(spark, "", tokens(F.col("s"))) == []
    assert _one(spark, "a b", tokens(F.col("s"))) == ["a b"]
    assert _one(spark, "a\u000bb", tokens(F.col("s"))) == ["a", "b"]


def test_stop_words_list_and_removal(spark):
    words = english_stop_words()
    assert len(words) == 181 and {"not", "no", "nor", "don't"} <= set(words) and "never" not in words
    kept = _one(spark, "I am NOT happy, the. the happy", kept_tokens(tokens(F.col("s"))))
    assert kept == ["happy,", "the.", "happy"]


def test_json_kinds(spark):
    cases = {
        b'{"a": 1}': "object", b"[1]": "array", b'"x"': "string", b"42": "number", b"-0.5": "number",
        b"true": "boolean", b"null": "null", b"{oops": "invalid", b"": "invalid", b"   ": "invalid", None: None,
        b'{"user_id": "1", "text": ': "invalid", b"\xff\xfe": "invalid",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v binary").select("v", json_kind(F.col("v")).alias("k"))
    got = {(bytes(r.v) if r.v is not None else None): r.k for r in df.collect()}
    assert got == cases


def test_payload_fields_by_exact_key(spark):
    # Made-up payloads for the test.
    values = [
        b'{"user_id": 42, "text": "caf\\u00e9 \\ud83d\\ude43", "post_id": 7.0, "topic": {"x": 1}, "extra": 1}',
        b'{"Text": "wrong case", "user_id": " 0042 "}',
        b"[{\"a\": 1}]",
        None,
    ]
    rows = [(0, i, None, b, "social-comments") for i, b in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary, topic string")
    out = {r.offset: r for r in parse_comments(df).collect()}
    assert out[0].is_object and out[0].user_id == "42" and out[0].text == "café 🙃" and out[0].post_id == "7.0"
    assert out[0].topic == '{"x":1}'
    assert out[1].is_object and out[1].text is None and out[1].user_id == " 0042 "
    assert not out[2].is_object and out[2].user_id is None
    assert not out[3].is_object and out[3].text is None


def test_event_time_layouts(spark):
    cases = {
        "2024-03-01 10:00:00": dt.datetime(2024, 3, 1, 10, 0),
        "2024-03-01T10:00:00+07:00": dt.datetime(2024, 3, 1, 3, 0),
        "2024-03-01 10:00:00.250": dt.datetime(2024, 3, 1, 10, 0, 0, 250000),
        "2024-3-1 1:2:3": dt.datetime(2024, 3, 1, 1, 2, 3),
        "2024-03-01": dt.datetime(2024, 3, 1),
        "03/01/2024 10:00:00": None,
        "2024-02-30 10:00:00": None,
        "2024": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_event_time(F.col("s")).alias("t"))
    assert {r.s: r.t for r in df.collect()} == cases


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        df = spark.createDataFrame([("2024-03-01 10:00:00",)], "s string")
        r = df.select(F.unix_seconds(parse_event_time(F.col("s"))).alias("u"), format_event_time(parse_event_time(F.col("s"))).alias("f")).first()
        assert r.u == int(dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())
        assert r.f == "2024-03-01 10:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_profile_dates(spark):
    cases = {
        "2024-03-01": dt.date(2024, 3, 1), " 2024-3-1 ": dt.date(2024, 3, 1), "2024": dt.date(2024, 1, 1),
        "2024-3": dt.date(2024, 3, 1), "2024-03-01T08:00": dt.date(2024, 3, 1), "03/01/2024": None,
        "2024-02-30": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", profile_date(F.col("s")).alias("d"))
    assert {r.s: r.d for r in df.collect()} == cases


def test_name_emotion_out_of_range_is_null(spark):
    df = spark.createDataFrame([(float(x) if x is not None else None,) for x in [0, 1, 2, 3, 4, 5, 6, -1, 0.5, None]], "p double")
    got = [r.e for r in df.select(name_emotion(F.col("p")).alias("e")).collect()]
    assert got == ["sadness", "joy", "love", "anger", "fear", "surprise", None, None, None, None]


def test_ids_and_ages(spark):
    assert _one(spark, " 0042\t", canonical_id(F.col("s"))) == "42"
    assert _one(spark, "000", canonical_id(F.col("s"))) == "0"
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2018, 2, 28)), (dt.date(2000, 2, 29), dt.date(2018, 3, 1)), (dt.date(2030, 1, 1), dt.date(2024, 1, 1))],
        "b date, d date",
    )
    ages = [r.a for r in df.select(age_in_years(F.col("b"), F.col("d")).alias("a")).collect()]
    assert ages == [17, 18, None]
    bands = [r.x for r in spark.createDataFrame([(a,) for a in [17, 18, 24, 25, 54, 55, None]], "a int").select(age_band(F.col("a")).alias("x")).collect()]
    assert bands == ["under_18", "18_24", "18_24", "25_34", "45_54", "55_plus", None]


def test_hashed_buckets_match_murmur3(spark):
    words = ["joy", "love", "fear", "anger", "sadness", "surprise", "é"]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "k int, text string")
    got = {r.k: r.bucket for r in hashing_tf_rows(df, ["k"]).collect()}
    assert [got[i] for i in range(len(words))] == [5645, 6240, 9513, 5956, 8423, 2933, 7903]


def test_document_frequency_counts_empty_documents(spark):
    df = spark.createDataFrame([("joy joy love",), ("joy fear",), ("",)], "text string")
    idf = {r.bucket: (r.doc_freq, r.idf) for r in document_frequency(df).collect()}
    assert len(idf) == 10000
    assert idf[5645] == (2, math.log(4 / 3)) and idf[6240][1] == math.log(2) and idf[0] == (0, math.log(4))


def test_numbers_keep_their_literal_text(spark):
    values = {
        '{"user_id":1e5,"text":"a: 1e5, \\"b\\": 2.50"}': ("1e5", 'a: 1e5, "b": 2.50'),
        '{"text":"x{[", "user_id" : -1.10E+3 }': ("-1.10E+3", "x{["),
        '{"user_id":0.10000000000000000000001,"text":-0}': ("0.10000000000000000000001", "-0"),
        '{"user_id":12345678901234567890123,"text":1.0}': ("12345678901234567890123", "1.0"),
        '{"user_id":01.5,"text":"x"}': None,
        '{"user_id":1.,"text":"x"}': None,
        '{1.5:1.5}': None,
    }
    df = spark.createDataFrame([(v.encode(),) for v in values], "v binary")
    got = df.select(payload_fields(F.col("v")).alias("p")).collect()
    assert [r.p and (r.p.user_id, r.p.text) for r in got] == list(values.values())


def test_objects_are_told_from_objects_with_text_after_them(spark):
    values = {
        '{"text": "a"}': True, ' {"text": "a"}\r\n': True, '{"text": "}"}': True, '{"text": {"a": 1}}': True,
        '{"text": "a"} x': False, '{"text": "a"} {"text": "b"}': False, '{"text": "a"}, 1': False, '{"text": "a"': False, "[1]}": False,
    }
    df = spark.createDataFrame([(v.encode(), v) for v in values], "value binary, text string")
    assert {r.text: r.is_object for r in df.select("text", is_json_object(F.col("value")).alias("is_object")).collect()} == values
