"""The divergence audit against a plain version with unbounded whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from feelstream.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _plain(rows, ranks, least):
    docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
        sources[lang].add(source)
    out = []
    for lang, groups in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((uses[lang, s] for s in groups), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(uses[lang, s]) for s in groups}, shares(whole)
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in groups - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:ranks])):
                out += [(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def _rows(n, seed):
    rnd = random.Random(seed)
    words = ["the", "The", "x", "é", "É", "zebra", "１", "😀", "a_b", "don't", "ﬁ", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(rnd.choice(["en", "en", "de", None]), rnd.choice(["s1", "s2", "É", "", None, "z"]), " ".join(rnd.choices(words, k=rnd.randrange(30)))) for _ in range(n)]
    return [*rows, ("en", "silent", None), ("en", "s1", ""), ("xx", "a", "rare words"), ("xx", "b", "rare"), ("yy", "alone", None), rows[0], rows[0]]


def _docs(spark, rows):
    """Extra columns have names that the operator uses itself."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, uses int")


def test_audit_equals_plain_version(spark):
    rows = _rows(300, 1)
    for ranks in (5, 200):
        got = divergence.source_divergence(_docs(spark, rows).repartition(4), ranks, 3).collect()
        assert sorted(map(tuple, got)) == _plain(rows, ranks, 3)


def test_empty_table(spark):
    assert divergence.source_divergence(_docs(spark, _rows(1, 1)).where("false")).count() == 0


def test_shares_are_exact_beyond_64_bits(spark):
    uses, totals = [0, 7, 10**12, 3 * 10**14], [1, 9, 10**13 + 7, 10**15 - 1]
    expected = [1 + 10**9 * (u + 1) // t for u, t in zip(uses, totals)]
    assert divergence._shares(np.array(uses), np.array(totals)).tolist() == expected
    df = spark.createDataFrame(list(zip(uses, totals)), "uses long, total long")
    assert [r.p for r in df.select(F.col("uses"), divergence._share("uses", "total").alias("p")).orderBy("uses").collect()] == expected
