"""Window packing and tokenizer alignment against plain versions, on made-up texts with odd cases."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feelstream.llm import alignment, windows

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
BYTES, PIECES = (os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = ["the ", "Example", " of", "\n", "  ", "é", "世界", "😀", "1999", "<|endoftext|>", "</s>", "▁", "'s", ".", "ß ", "unbelievable ", "\t", "\0", "====="]


def _texts(n, seed):
    rnd = random.Random(seed)
    made = ["".join(rnd.choices(PARTS, k=rnd.choice([1, 5, 40, 300]))) for _ in range(n)]
    return [None, "", " ", "same words", "same words", "= " + "=" * 5000, " " * 3000 + "x", *made]


def _docs(spark, texts):
    """One row per text; extra columns have names that the operators use themselves."""
    rows = [(None if i == 4 else i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, row string").repartition(3)


def _byte_level(special):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = not special
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_windows_hold_every_token_once_without_padding(spark):
    texts = _texts(300, 1)
    ids_of = _byte_level(special=True)
    pieces = windows.pack_windows(_docs(spark, texts), BYTES, 256, tokens_at_once=5000).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length
    for i, text in enumerate(texts):
        found = sorted(by_doc.pop(None if i == 4 else i), key=lambda p: p.start)
        expected = b"".join(x.to_bytes(4, "little") for x in [*ids_of(text or ""), windows.END_ID])
        assert b"".join(p.ids for p in found) == expected, i
        assert {p.doc_tokens for p in found} == {len(expected) // 4}
        assert [p.start for p in found] == [sum(q.length for q in found[:k]) for k in range(len(found))]
    assert not by_doc
    for inside in by_window.values():
        inside.sort(key=lambda p: p.offset)
        used = sum(p.length for p in inside)
        assert [p.offset for p in inside] == [sum(q.length for q in inside[:k]) for k in range(len(inside))]
        assert used == 256 or used < 256 and used & (used - 1) == 0


def test_tightest_window_equals_a_plain_search():
    rnd = random.Random(2)
    tree, rooms = windows.RoomTree(100), Counter()
    for _ in range(2000):
        room = rnd.randint(1, 100)
        change = -1 if rooms[room] and rnd.random() < 0.6 else 1
        tree.add(room, change)
        rooms[room] += change
        size = rnd.randint(1, 100)
        assert tree.tightest(size) == min((r for r, n in rooms.items() if n and r >= size), default=0)


def test_pieces_are_cut_only_where_rooms_are_filled():
    rnd = random.Random(3)
    lengths = [rnd.randint(1, 3000) for _ in range(2000)]
    planned = windows.plan_windows(lengths, 2048)
    pieces = Counter(p.doc for w in planned for p in w)
    cut = sum(pieces[i] > 1 for i, n in enumerate(lengths) if n <= 2048)
    assert sum(p.length for w in planned for p in w) == sum(lengths)
    assert cut < 0.1 * len(lengths)


def _plain_alignment(text, a_ids_of, a_bytes, model):
    """Groups as lists of (A ids, B ids), found with sets of offsets."""
    if not text:
        return []
    a, b = a_ids_of(" " + text), model.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, model.id_to_piece(i)) for i in b)]
    a_bytes = [a_bytes[i] for i in a]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return []

    def ends(parts):
        at, found = 0, []
        for part in parts:
            at += len(part)
            found.append(at)
        return found

    a_ends, b_ends = ends(a_bytes), ends(b_bytes)
    groups, left = [], 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        groups.append(([i for i, e in zip(a, a_ends) if left < e <= cut], [i for i, e in zip(b, b_ends) if left < e <= cut]))
        left = cut
    return groups


@pytest.mark.parametrize("shared", [1_000_000, 50])
def test_alignment_equals_plain_search(spark, shared):
    from sentencepiece import SentencePieceProcessor

    texts = _texts(150, 4)
    model, a_bytes = SentencePieceProcessor(model_file=PIECES), alignment.byte_level_tokenizer(BYTES, special=False).token_bytes
    groups = [_plain_alignment(t, _byte_level(special=False), a_bytes, model) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    expected = [
        (
            -1 if i == 4 else i,
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            sum(found.values()),
            hashlib.sha256(";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g).encode()).hexdigest() if g else "",
            sum(n for pair, n in found.items() if docs[pair] == highest[pair[0]]),
            sum(n * docs[pair] for pair, n in found.items()),
        )
        for i, (g, found) in enumerate(zip(groups, links))
    ]
    got = alignment.link_agreement(_docs(spark, texts), BYTES, PIECES, shared=shared)
    fields = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert sorted(tuple(r) for r in got.select(F.coalesce("doc_id", F.lit(-1)), *fields).collect()) == sorted(expected)


def test_long_texts_are_merged_in_stretches():
    text = "Some words and 1234 numbers, repeated. " * 3000
    aligner = alignment.Aligner(BYTES, PIECES)
    a, b = aligner.a.ids(" " + text), aligner.b.ids([text])[0]
    a_ends, b_ends = aligner.lengths[0][a].cumsum(), aligner.lengths[1][b].cumsum()
    groups = alignment.merge_ends(a_ends, b_ends, alignment.np.array([0]))
    assert a_ends[groups.a_to - 1].tolist() == sorted(set(a_ends.tolist()) & set(b_ends.tolist()))


def test_an_empty_table_has_no_rows(spark):
    docs = _docs(spark, ["x"]).where("false")
    assert windows.pack_windows(docs, BYTES).count() == 0
    assert alignment.link_agreement(docs, BYTES, PIECES).count() == 0


def test_digest_of_ids_matches_the_pieces(spark):
    packed = windows.pack_windows(_docs(spark, ["Some words"]), BYTES)
    row = packed.select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(row.ids)
