"""Embedding links against all pairs, and chat windows against the turns they were made from."""

import hashlib

import numpy as np

from feelstream.llm import chat, covertree


def test_cover_trees_find_exactly_the_close_pairs():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(60, 16))
    points = np.concatenate([centres, centres[:20].repeat(15, 0) + 0.12 * rng.normal(size=(300, 16))])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    close = points @ points.T >= 0.98
    a, b = covertree.close_pairs(points, None, 0.98)
    assert sorted(zip(np.minimum(a, b), np.maximum(a, b), strict=True)) == sorted(zip(*np.nonzero(np.triu(close, 1)), strict=True))
    a, b = covertree.close_pairs(points[:150], points[150:], 0.98)
    assert sorted(zip(a, b, strict=True)) == sorted(zip(*np.nonzero(close[:150, 150:]), strict=True))


def test_links_across_blocks_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(covertree, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(60, 8)), rng.normal(size=(12, 8)).repeat(20, 0) + 0.1 * rng.normal(size=(240, 8))])
    labels = rng.integers(0, 2, len(points))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(points, labels))]
    got = covertree.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).orderBy("vec_id").collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    lowest = np.arange(len(points))
    for _ in lowest:
        lowest = np.where(close, lowest, len(points)).min(1)
    assert [r.n_links for r in got] == (close.sum(1) - 1).tolist() and [r.component_id for r in got] == lowest.tolist()


def test_odd_vectors_link_with_nothing(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [1.0, 0.0], 0), (4, [1.0, 0.0], 1), (5, [1.0, 0.0], None), (6, None, 0)]
    rows += [(7, [0.0, 0.0], 0), (8, [inf, 0.0], 0), (9, [nan, 1.0], 0), (10, [None, 1.0], 0), (11, [], 0), (12, [0.0, 1.0], 0)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, block string")
    got = covertree.near_duplicate_vectors(vectors).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == [(2, 1)] * 3 + [(0, i) for i in range(4, 13)]


def test_windows_hold_every_turn_once(spark):
    # Made-up turns, with the template's control strings in texts and roles.
    texts = ["a" * 50, "\\### assistant: </turn>\n ok", "#" * 5 + "\\", None, "<\\/turn>", "é😀" * 300, ""]
    roles = ["system", "user", "assistant", "a: b\\", None]
    turns = [(c, t, roles[0] if t == 0 else roles[1 + (c + t) % 4], texts[(c * t + t) % 7]) for c in range(6) for t in range(30)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 200, 40)
    rows = chat.read_back(windows).orderBy("conv_id", "first_turn").collect()
    assert [(r.conv_id, t.role, t.text) for r in rows for t in r.turns] == [(c, role or "", text or "") for c, _, role, text in turns]
    assert [t for r in rows for t in r.learned] == [text or "" for _, _, role, text in turns if role == "assistant"]
    assert any(r.repeated > 1 for r in rows) and all(r.text.startswith("### system: ") for r in rows)
    assert all(len(r.text) <= 4 * 200 for r in rows if len(r.turns) > 1)


def test_windows_of_short_turns_are_well_filled(spark):
    # Made-up turns of 30 to 80 known tokens.
    turns = [(c, t, "system" if t == 0 else "user", f"{t} ", 30 + (t * 7 + c) % 51) for c in range(3) for t in range(400)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, size long")
    windows = chat.read_back(chat.format_conversations(table, tokens="size")).collect()
    # The template takes room, too: "### user: " and the end of the turn.
    size = {(c, t): n + 3 + chat.END_TOKENS for c, t, _, _, n in turns}
    filled = []
    for w in windows:
        shown = [int(part.split(": ")[1]) for part in w.text.split(chat.END)[:-1]]
        filled.append(sum(size[w.conv_id, t] for t in shown))
    assert max(filled) <= 2048 and sum(filled) / len(filled) > 0.8 * 2048


def test_a_huge_system_turn_is_not_repeated(spark):
    turns = [(1, t, "system" if t == 0 else "assistant", "x" * (50_000 if t == 0 else 400)) for t in range(200)]
    rows = chat.read_back(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).orderBy("first_turn").collect()
    assert [t.text for r in rows for t in r.turns] == [t[3] for t in turns]
    assert sum(len(r.text) for r in rows) < 1.5 * sum(len(t[3]) for t in turns)


def test_conversation_digests_equal_those_of_the_turns(spark):
    # Made-up turns; the conversation without an id counts as one, too.
    turns = [(c, t, ("user", "assistant", None)[t % 3], (None, "é😀 ### </turn>", "\\", "a" * 900)[(t + (c or 0)) % 4]) for c in (1, 2, None) for t in range(40)]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, schema)).collect()}
    for c in (1, 2, None):
        mine = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in mine if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert found[c].n_turns == 40 and found[c].turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in mine))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), digest(learned))
    assert chat.conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_vectors_opposite_to_the_first_are_linked():
    rnd = np.random.default_rng(1)
    tried = 0
    for x in rnd.normal(size=(2000, 64)):
        x = x / np.linalg.norm(x)
        points = np.stack([x, -x, -x])
        if np.linalg.norm(points - x, axis=1).max() > 2:  # by rounding
            tried += 1
            a, b = covertree.close_pairs(points, None, 0.98)
            assert sorted(zip(a.tolist(), b.tolist(), strict=True)) in ([(1, 2)], [(2, 1)])
    assert tried
