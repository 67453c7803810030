"""The emotion classifier: null handling, saved class names, round trip, quality bars."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import functions as F

from feelstream.operators.classifier import ClassifierSettings, class_names_of, fit_classifier, load_model, save_model, score, training_rows
from feelstream.plans import inputs
from feelstream.schemas import EMOTION_NAMES
from feelstream.session import new_scratch_path


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return fit_classifier(training_rows(inputs.corpus(spark, sf001)))


def test_null_empty_and_stop_word_texts(spark, fitted):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "the and of"), (4, "I feel so gloomy today")], "k int, text string")
    out = {r.k: r for r in score(fitted, df).collect()}
    assert out[1].prediction is None and out[1].emotion is None and out[1].probability is None
    for k in (2, 3, 4):
        assert out[k].prediction is not None and out[k].emotion in EMOTION_NAMES
        assert abs(sum(out[k].probability) - 1.0) < 1e-9
    assert out[2].prediction == out[3].prediction  # both have no kept tokens


def test_save_load_same_scores_and_names(spark, fitted, sf001):
    path = save_model(fitted, new_scratch_path(spark, "models"))
    with pytest.raises(Exception):
        save_model(fitted, path)
    reloaded = load_model(path)
    assert class_names_of(reloaded) == list(EMOTION_NAMES)
    comments = inputs.comments(spark, sf001).select("partition", "offset", "text")
    a = score(fitted, comments).select("partition", "offset", F.col("prediction").alias("a"))
    b = score(reloaded, comments).select("partition", "offset", F.col("prediction").alias("b"))
    assert a.join(b, ["partition", "offset"]).where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_fit_ends_where_the_penalised_loss_is_flat(spark):
    # Made-up texts of five words, none of them a stop word.
    words = ["gloomy", "cheerful", "adoring", "furious", "storm"]
    texts = [(" ".join(words[(i * k + k) % 5] for k in range(1, 4)), (i + i // 20) % 5 % 3) for i in range(60)]
    rows = spark.createDataFrame(texts, "text string, label bigint")
    model = fit_classifier(rows, ClassifierSettings(max_iter=1000, tol=1e-12))
    lr = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    data = rows
    for stage in model.stages[: model.stages.index(lr)]:
        data = stage.transform(data)
    found = data.select("features", "label").collect()
    x, y = np.array([r.features.toArray() for r in found]), np.array([r.label for r in found])
    used = x.any(axis=0)
    x, spread = x[:, used], x[:, used].std(axis=0, ddof=1)
    weights = lr.coefficientMatrix.toArray()[:, used]
    margins = x @ weights.T + lr.interceptVector.toArray()
    p = np.exp(margins - margins.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    # The penalty is on the weights of features scaled to a spread of one.
    error = p - np.eye(len(EMOTION_NAMES))[y]
    gradient = error.T @ (x / spread) / len(x) + 0.3 * weights * spread
    assert np.abs(gradient).max() < 1e-5 and np.abs(weights).max() > 0.01


def test_fitting_on_many_small_parts_takes_few_tasks_a_step(spark, monkeypatch):
    parts, fit = [], LogisticRegression.fit

    def counted(self, rows, *more):
        parts.append(rows._jdf.rdd().getNumPartitions())
        return fit(self, rows, *more)

    monkeypatch.setattr(LogisticRegression, "fit", counted)
    rows = spark.createDataFrame([("happy", 1), ("sad", 0)] * 50, "text string, label bigint").repartition(100)
    fit_classifier(rows)
    assert parts[0] <= 2 * spark.sparkContext.defaultParallelism
