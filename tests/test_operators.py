"""Operators checked against brute-force Python on small built inputs with odd rows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from feelstream.operators import resends
from feelstream.operators.profiles import dedupe_profiles
from feelstream.operators.sessions import gap_sessions
from feelstream.operators.sketches import frequent_items


def brute_sessions(rows, gap):
    out = []
    by = {}
    for k, t in rows:
        if k is not None and t is not None:
            by.setdefault(k, []).append(t)
    for k, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


def test_gap_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 3, 1)
    gap = dt.timedelta(minutes=30)
    rows = [
        ("a", base), ("a", base + gap), ("a", base + 2 * gap + dt.timedelta(seconds=1)),  # exactly the gap, then over
        ("b", base), ("b", base), ("b", base + dt.timedelta(minutes=29, seconds=59)),  # equal times
        ("c", None), (None, base),  # ignored
    ]
    rng = random.Random(7)
    # A hot author with a burst, plus scattered ones.
    rows += [("hot", base + dt.timedelta(seconds=rng.randrange(0, 240))) for _ in range(400)]
    rows += [(f"u{rng.randrange(20)}", base + dt.timedelta(minutes=rng.randrange(0, 3000))) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "t", 1800).collect())
    assert got == brute_sessions(rows, gap)


def test_frequent_items_error_bounds(spark):
    rng = random.Random(3)
    items = ["hot"] * 3000 + ["warm"] * 400 + [f"x{rng.randrange(5000)}" for _ in range(6600)] + [None] * 100
    rng.shuffle(items)
    n = len(items)
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(4)
    exact = Counter(i for i in items if i is not None)
    got = {r.item: r.approx_count for r in frequent_items(df, "item", 0.01, 1000).collect()}
    for item, c in exact.items():
        if c > 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert exact[item] <= est <= exact[item] + n * 3.5 / 1000


def test_dedupe_profiles_takes_fields_from_one_row(spark):
    rows = [
        ("1", "A", "a@x", "f", None, "L1", "p", None),
        ("1", "A", "a@x", "f", None, "L2", "p", dt.date(2020, 1, 1)),
        ("1", "A", "a@x", "f", None, "L2", "p", dt.date(2020, 1, 1)),
        ("2", None, None, None, None, None, None, None),
        (None, "ignored", None, None, None, None, None, None),
    ]
    ddl = "User_id string, Name string, Email string, Gender string, Birthday date, Location string, Phone_number string, Registration_date date"
    out = {r.User_id: r for r in dedupe_profiles(spark.createDataFrame(rows, ddl)).collect()}
    assert set(out) == {"1", "2"} and out["1"].n_rows == 3 and out["2"].n_rows == 1
    one = out["1"]
    assert (one.Location, one.Registration_date) in {("L1", None), ("L2", dt.date(2020, 1, 1))}


def _resend_rows(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_resends_chain_and_split_batches(spark):
    nothing = spark.createDataFrame([], resends.STATE_DDL)

    def kept_of(merged):
        """All kept messages: decisions that are final and those still open."""
        return resends.newly_final(merged, F.lit(None).cast("long")).unionByName(resends.still_open(merged))

    t = dt.datetime(2024, 3, 1)
    m = dt.timedelta(minutes=1)
    # Made-up payloads: "a" re-sent every 8 minutes (a chain), "b" re-sent after 25 minutes,
    # "c" re-sent at exactly 10 minutes, plus null and empty values.
    rows = [
        (0, 0, t, b"a"), (0, 1, t + 8 * m, b"a"), (1, 0, t + 16 * m, b"a"),
        (0, 2, t, b"b"), (1, 1, t + 25 * m, b"b"),
        (0, 3, t + 2 * m, b"c"), (1, 2, t + 12 * m, b"c"),
        (0, 4, t, None), (0, 5, t, b""), (1, 3, t + m, None),
    ]
    kept = kept_of(resends.merge_sends(_resend_rows(spark, rows), nothing))
    expected = {(0, 0), (0, 2), (1, 1), (0, 3), (0, 4), (0, 5), (1, 3)}
    assert {(r.partition, r.offset) for r in kept.collect()} == expected
    first = [r for r in rows if r[2] < t + 10 * m]
    second = [r for r in rows if r[2] >= t + 10 * m]
    state = resends.recent(resends.merge_sends(_resend_rows(spark, first), nothing))
    kept = kept_of(resends.merge_sends(_resend_rows(spark, second), state))
    assert {(r.partition, r.offset) for r in kept.collect()} == expected
