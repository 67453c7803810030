"""Document operators against brute-force versions, on made-up rows with odd cases."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from feelstream.llm import components, credentials, decontaminate, language, licenses, packing, pii, simhash, tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
# All values below are made up for the tests, credentials and card numbers too.
PARTS = [
    "password", "Token", "'", '"', " ", ":", "=", "api_key", "AKIA", "ABCDEFGHIJKL", "0123456789abcdef", "ab", "4111 1111 1111 1111",
    "+", "1", "255", ".", "256", "@", "a.b", "x-y.com", "(", "-", "é", "😀", "_", "\n", "+49 170 1234567", "1.2.3.4", "secret=", "12345678",
]


def _texts(n, parts=PARTS, longest=25):
    rnd = random.Random(5)
    return [None, "", "same", "same", *("".join(rnd.choice(parts) for _ in range(rnd.randrange(longest))) for _ in range(n))]


def _docs(spark, texts):
    """One row per text, with extra columns whose names the operators use themselves."""
    rows = [(None if i == 4 else i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, text_hash string")


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(match):
    return re.sub("[^0-9]", "", match[0])


SECRETS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
}


@pytest.mark.parametrize(("find", "kinds"), [(credentials.find_secrets, SECRETS), (pii.personal_data, PERSONAL)])
def test_spans_equal_plain_matching(spark, find, kinds):
    texts = _texts(1500)
    expected = sorted(
        (i if i != 4 else -1, kind, m.start(), m.end())
        for i, t in enumerate(texts) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, t or "") if valid(m)
    )
    rows = find(_docs(spark, texts)).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, s.kind, s.start, s.end) for r in rows for s in r.spans if s.kind in kinds)
    assert len(rows) == len(texts) and got == expected


def test_long_texts_are_searched_in_linear_time(spark):
    texts = ["1" * 100_000, "a" * 100_000 + "@b.c", "1 " * 50_000, "1.2.3.4 " * 5_000]
    assert sorted(len(r.spans) for r in pii.personal_data(_docs(spark, texts)).collect()) == [0, 0, 1, 5_000]


def test_names_next_to_an_address_are_removed(spark):
    rnd = random.Random(1)
    other = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = [" ".join(rnd.sample(other, 20)) for _ in range(200)]
    for i in range(0, 40, 8):
        texts[i] += " Zoltan zoltan@example.org"
    clean = {r.doc_id: r.text for r in pii.sanitized(_docs(spark, texts)).collect() if r.doc_id is not None}
    assert clean[0].endswith(" [TERM] [EMAIL]") and clean[1] == texts[1]


def test_names_in_different_texts_of_the_same_words_are_removed(spark):
    # Names and addresses are made up for the test.
    rnd = random.Random(3)
    common = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(300)]
    texts = [" ".join(rnd.sample(common, 300)) + " Zoltan zoltan@example.org" * (i < 3) for i in range(100)]
    clean = {r.doc_id: r.text for r in pii.sanitized(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(clean[i].endswith(" [TERM] [EMAIL]") for i in range(3)) and clean[3] == texts[3]


def test_short_names_are_removed(spark):
    # Names and addresses are made up for the test.
    rnd = random.Random(4)
    other = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = [" ".join(rnd.sample(other, 20)) for _ in range(200)]
    for k, name in enumerate(("Li", "Ng", "\u738b\u82b3", "\u738b")):
        for i in range(k, 40, 8):
            texts[i] += f" {name} person{k}@example.org"
    clean = {r.doc_id: r.text for r in pii.sanitized(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(clean[i].endswith(" [TERM] [EMAIL]") for i in range(4)) and clean[4] == texts[4]


def test_trigram_queries():
    assert credentials.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert credentials.trigram_query("(abc|xyz)d?e") == [frozenset({"abc", "bcd", "cde"}), frozenset({"abc", "bce"}), frozenset({"xyz", "yzd", "zde"}), frozenset({"xyz", "yze"})]
    assert credentials.trigram_query("[0-9a-f]{32,}") == []


def _overlap(texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    for text in texts:
        w, hit, found = words(text), set(), set()
        for k in range(len(w)):
            for size in range(1, 11):
                if k + size <= len(w) and (some := windows.get(tuple(w[k : k + size]))):
                    hit.update(range(k, k + size))
                    found |= some
        yield len(w), len(hit), sorted(found)


def test_benchmark_windows_equal_brute_force(spark):
    texts = _texts(400, ["a ", "B, ", "c\n", "É ", "é ", "d-"], 60)
    items = [(1, "a b c a b c a b c a b"), (2, "É d a"), (3, "d d"), (4, None), (5, "!"), (6, "é é é é é é é é é é"), (7, "a b c a b c a b c a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(_docs(spark, texts), benchmark).collect())
    assert got == sorted(_overlap(texts, items))
    assert decontaminate.contamination(_docs(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdefgh", k=4)) for _ in range(300)]
    base = [rnd.sample(words, 120) for _ in range(40)]
    texts = [None, "", " \n", *(" ".join(w if rnd.random() > 0.01 else "new" for w in b) for b in base for _ in range(6))]
    prints = [simhash.fingerprint(None if t is None else t.encode()) for t in texts]
    component = list(range(len(texts)))
    for _ in range(6):  # the groups have six documents at most
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(docs).orderBy("doc_id").collect()] == component


@needs_tokenizers
def test_fingerprint_chains_are_not_broadcast(spark, capsys):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    simhash.close_pairs(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_broadcast_no_side_that_grows(spark, capsys, monkeypatch):
    def explained(df, kind, write=components.written):
        df.explain()
        return write(df, kind)

    monkeypatch.setattr(simhash, "written", explained)
    monkeypatch.setattr(components, "written", explained)
    words = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(words[: 200 - i % 2])) for i in range(20)], "doc_id long, text string")
    simhash.near_duplicates(docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 6 and "Broadcast" not in plans


def test_components_of_a_busy_node_and_a_chain(spark):
    busy = [(5000, i) for i in range(1000, 2000)]
    chain = [(i, i + 1) for i in range(-40, -10)]
    found = components.connected_components(spark.createDataFrame(busy + chain + [(7, 7)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, -40) for i in range(-40, -9)] + [(i, 1000) for i in [*range(1000, 2000), 5000]]


def test_token_counts_and_packing_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = _texts(1500, list(" \n\t'sTaé́ß1<|>!.,\x1c\xa0") + ["<|endoftext|>", " a", "\0"])
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for frequent in (10, 10_000):  # with and without joining most pre-tokens
        rows = tokens.count_tokens(_docs(spark, texts), path, frequent).collect()
        assert sorted(r.n_tokens for r in rows) == sorted(expected)
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    rows = packing.pack(packing.token_pieces(_docs(spark, texts), path, 16), 16, pieces_per_task=500).collect()
    assert sum(r.length for r in rows) == sum(lengths)
    end = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0) and r.offset + r.length <= 16
        end[r.sequence_id] = r.offset + r.length
    assert len(end) < 1.05 * sum(lengths) / 16 + 5


@needs_tokenizers
def test_special_strings_in_capitals_are_ordinary_text():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ["One <|ENDOFTEXT|> Two.", "One <|endoftext|> Two.", "a<|EndOfText|>b <|endoftext|>", None]
    expected = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in packing.WordTokenizer(path).ids(pa.array(texts))] == expected


def test_licences(spark):
    mit = next(t for name, t in licenses.TEMPLATES if name == "MIT" and len(t) > 100)
    texts = ["words. Released under the MIT License. More words", "# " + mit.replace(" ", "\n# ", 30).replace("deal", "work"), "the License of the Software", None]
    found = [[p.license for p in r.passages] for r in licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["MIT"], [], []]


def test_licences_and_their_relatives(spark):
    notice = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    notices = {"GPL-2.0": ("program", "", "2"), "LGPL-2.1": ("library", "Lesser ", "2.1"), "LGPL-3.0": ("program", "Lesser ", "3"), "AGPL-3.0": ("program", "Affero ", "3")}
    expected = [(name, notice.format(*parts)) for name, parts in notices.items()] + list(licenses.TEXTS)
    docs = spark.createDataFrame([(k, f"Copyright 2020 A. Person\n{t}") for k, (_, t) in enumerate(expected)], "doc_id long, text string")
    found = [[p.license for p in r.passages] for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]
    assert found == [[name] for name, _ in expected]


def test_repeated_notices_count_each(spark):
    text = dict(licenses.TEXTS)
    texts = ["\nCopyright 2020 A. Person\n".join([text[k]] * n) for k, n in (("ISC", 2), ("MIT", 3), ("GPL-3.0", 2))]
    texts += [" ".join([text["MIT"]] * 3), text["MIT"].replace("copy", "clone") + text["MIT"], "Released under the MIT License. " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[p.license for p in r.passages] for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]
    assert found == [["ISC"] * 2, ["MIT"] * 3, ["GPL-3.0"] * 2, ["MIT"] * 3, ["MIT"] * 2, ["MIT"] * 50]


def test_few_shared_words_make_no_template_likely(spark):
    known = spark.createDataFrame([(k, b, 10, 10) for k, b in enumerate(range(10))], "template int, bigram long, size int, different int")
    docs = _docs(spark, ["the rights of the owner", None, "one"]).withColumn("text_hash", F.xxhash64("text"))
    assert licenses._likely(docs, known, 0.8).count() == 0


def test_held_out_languages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    prototypes = language.learn_prototypes(docs.where("doc_id % 4 <> 2"))
    held = language.identify(docs.where("doc_id % 4 = 2"), prototypes)
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    odd = language.identify(_docs(spark, [None, "", "12 !", "a"]), prototypes).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]


@pytest.mark.parametrize("find", [credentials.find_secrets, pii.personal_data, licenses.find_licenses, simhash.near_duplicates])
def test_empty_tables(spark, find):
    assert find(_docs(spark, ["a"]).limit(0)).count() == 0
