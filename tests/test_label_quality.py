"""Wrongly labelled rows are found by models that never saw them."""

from feelstream.operators.label_quality import label_ratios, split_by_label_quality


def test_ratios_by_hand(spark):
    rows = [("a", 0, [0.8, 0.2, 0.0]), ("b", 0, [0.4, 0.6, 0.0]), ("c", 1, [0.8, 0.2, 0.0]), ("d", 1, [0.0, 1.0, 0.0])]
    found = {r.text: (r.suggested, round(r.ratio, 6)) for r in label_ratios(
        spark.createDataFrame(rows, "text string, label bigint, probability array<double>")).collect()}
    # Both classes have a mean of 0.6; class 2 labels no row and is left out.
    assert found == {"a": (0, 1.0), "b": (1, 1.5), "c": (0, 4.0), "d": (1, 1.0)}


def test_planted_wrong_labels_are_suspect_and_all_rows_stay(spark):
    # Made-up texts whose first word tells the class; two of them carry the wrong label.
    words = {0: "gloomy", 1: "cheerful", 3: "furious"}
    rows = [(f"{word} " + "x" * (i % 11), label) for label, word in words.items() for i in range(40)]
    wrong = [("gloomy today", 1), ("furious again", 0)]
    suspect, clean = split_by_label_quality(spark.createDataFrame(rows + wrong, "text string, label bigint"))
    assert sorted((r.text, r.label, r.suggested) for r in suspect.collect()) == [("furious again", 0, 3), ("gloomy today", 1, 0)]
    assert sorted(map(tuple, clean.collect())) == sorted(rows)


def test_an_empty_corpus_has_no_suspects(spark):
    suspect, clean = split_by_label_quality(spark.createDataFrame([], "text string, label bigint"))
    assert suspect.count() == clean.count() == 0
