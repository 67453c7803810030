"""Penalties, weights, refits and model versions, on made-up posts."""

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from feelstream.operators import model_selection
from feelstream.operators.classifier import ClassifierSettings, fit_classifier, score
from feelstream.plans.text import rising_terms

WORDS = ["gloomy", "happy", "dear", "furious", "scared", "astonished"]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(f"{w} {'about ' * (i % 3)}news {WORDS[(k * i) % 6]}", k) for i in range(12) for k, w in enumerate(WORDS)]
    return spark.createDataFrame([*rows, ("", 1), ("the", 2)], "text string, label bigint").cache()


def test_fit_is_at_the_minimum_of_the_penalised_loss(corpus):
    settings = ClassifierSettings(num_features=40, max_iter=1000, tol=1e-12)
    model = fit_classifier(corpus, settings)
    rows = model.transform(corpus).select("features", "label", "probability").collect()
    x, y = np.array([r.features.toArray() for r in rows]), np.eye(6)[[int(r.label) for r in rows]]
    p = np.array([r.probability.toArray() for r in rows])
    fitted = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    # The penalty is on the weights of features scaled to unit deviation.
    slope = (p - y).T @ x / len(x) + settings.reg_param * fitted.coefficientMatrix.toArray() * x.var(axis=0, ddof=1)
    assert abs(slope).max() < 1e-6 and abs((p - y).mean(axis=0)).max() < 1e-6


def test_summed_weights_give_the_prediction(corpus):
    model = fit_classifier(corpus)
    weights = {}
    for r in model_selection.term_weights(model, corpus).collect():
        weights.setdefault(r.term, {})[r.emotion] = r.weight
    for r in score(model, corpus).collect():
        terms = [None, *(t for t in r.text.split() if t in weights)]
        margins = {e: sum(weights[t][e] for t in terms) for e in weights[None]}
        assert max(margins, key=margins.get) == r.emotion


def test_each_penalty_is_scored_like_a_fit_of_its_own(corpus):
    train, check = corpus.where("length(text) % 2 = 0"), corpus.where("length(text) % 2 = 1")
    scores = model_selection.score_penalties(train, check, [0.01, 50.0])
    for s in scores:
        model = fit_classifier(train, model_selection.with_penalty(ClassifierSettings(), s.penalty))
        rows = score(model, check).collect()
        assert (s.n_scored, s.accuracy) == (len(rows), pytest.approx(np.mean([r.prediction == r.label for r in rows])))
    same = [dict(penalty=p, accuracy=0.5) for p in (0.1, 1.0, 0.3)]
    assert model_selection.best_penalty(same) == 1.0


def test_rising_terms_equal_a_plain_count(spark):
    day = lambda n: dt.date(2024, 3, n)
    texts = [(1, "a b"), (1, "a a c"), (3, "b B d"), (3, "the d"), (3, ""), (11, "a"), (12, "a é"), (12, "z"), (12, "e")]
    found = [(r.day.day, r["rank"], r.term, r.n_comments, r.rise) for r in rising_terms(spark.createDataFrame([(day(d), t) for d, t in texts], "day date, text string"), 2, 7).collect()]
    expected = []
    for d in sorted({d for d, _ in texts}):
        now, before = ([set(t.lower().split()) - {"the", "a"} for n, t in texts if n in days] for days in ([d], range(d - 7, d)))
        if before:
            count, base = (Counter(t for c in part for t in c) for part in (now, before))
            rises = sorted((-round(n / len(now) - base[t] / len(before), 9), t, n) for t, n in count.items())
            expected += [(d, k, t, n, -r) for k, (r, t, n) in enumerate([x for x in rises if x[0] < 0][:2], 1)]
    assert sorted(found) == expected
