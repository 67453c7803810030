"""Every pipeline stage on made-up documents with odd rows and clashing column names."""

import os

import pytest

import corpus_pipeline as pipeline

CLASHING = ["text_hash", "score", "lang_pred", "pattern", "rows"]
DDL = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
PASSAGE = "the quick brown fox jumps over the lazy dog near twelve green hills"
LETTERS = {"en": "when the people of this town were young they would often go down to the river and watch boats", "de": "als die leute dieser stadt noch jung waren gingen sie oft zum fluss und sahen den booten zu"}


def _docs(spark, rows):
    """rows: (doc_id, text, lang)."""
    return spark.createDataFrame([(i, t, k, "s", None if t is None else len(t), *(f"mine {c}" for c in CLASHING)) for i, t, k in rows], DDL)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("benchmark"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _run(spark, stage, rows, folder):
    kept = stage(spark, _docs(spark, rows), folder)
    assert kept.columns == _docs(spark, []).columns
    found = kept.collect()
    assert all(r[c] == f"mine {c}" for r in found for c in CLASHING)
    assert not stage(spark, _docs(spark, []), folder).collect()
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.lang) for r in found)


def test_language(spark, folder):
    rows = [(i, f"{LETTERS[k]} {i}", k) for i, k in enumerate(["en", "de"] * 10)]
    kept = _run(spark, pipeline.identify_language, [*rows, (90, LETTERS["de"], None), (91, "123 ...", "en"), (92, None, "en"), (None, LETTERS["en"], "en"), rows[0]], folder)
    assert kept == sorted([*rows, rows[0], (90, LETTERS["de"], "de"), (-1, LETTERS["en"], "en")])


def test_near_duplicates(spark, folder):
    one, two = (" ".join(f"{w}{i}" for i in range(80)) for w in ("one", "two"))
    rows = [(1, one, "en"), (2, one, "en"), (3, two, "en"), (3, two, "en"), (None, two, "en"), (None, two, "en"), (None, "x", "en")]
    assert _run(spark, pipeline.drop_near_duplicates, rows, folder) == [(-1, two, "en"), (-1, "x", "en"), (1, one, "en"), (3, two, "en")]


def test_contaminated(spark, folder):
    rows = [(1, f"so {PASSAGE}.", "en"), (None, PASSAGE.upper(), "en"), (2, "clean", "en"), (2, PASSAGE, "en"), (3, "", "en"), (4, "clean", "en"), (4, "clean", "en")]
    assert _run(spark, pipeline.drop_contaminated, rows, folder) == [(2, "clean", "en"), (3, "", "en"), (4, "clean", "en"), (4, "clean", "en")]


def test_personal_data(spark, folder):
    rows = [(1, "write to ann@example.org", "en"), (None, "call +49 170 1234567", "en"), (2, "", "en"), (3, "plain", "en"), (3, "plain", "en")]
    masked = {rows[0][1]: "write to [EMAIL]", rows[1][1]: "call [PHONE]"}
    assert _run(spark, pipeline.remove_personal_data, rows, folder) == sorted((-1 if i is None else i, masked.get(t, t), k) for i, t, k in rows)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing(spark, folder):
    rows = [(1, "some words", "en"), (None, None, "en"), (2, "", "en"), (2, "", "en")]
    packed = pipeline.pack_sequences(spark, _docs(spark, rows), folder).collect()
    assert sorted((-1 if p.doc_id is None else p.doc_id, p.length) for p in packed) == [(-1, 1), (1, 3), (2, 1), (2, 1)]
    assert not pipeline.pack_sequences(spark, _docs(spark, []), folder).collect()
