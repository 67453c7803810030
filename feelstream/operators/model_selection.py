"""Choosing the classifier's penalty, and reading a fitted model's weights as a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDFModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feelstream.functions.text import kept_tokens, tokens
from feelstream.operators.classifier import ClassifierSettings, build_pipeline, class_names_of, labelled
from feelstream.operators.features import sparse_entries


def score_penalties(
    training: DataFrame, validation: DataFrame, penalties: Sequence[float], settings: ClassifierSettings = ClassifierSettings()
) -> list[Row]:
    """(penalty, n_scored, accuracy) of the classifier with each L2 penalty, on the validation rows.

    The text features don't depend on the penalty: they are computed once and shared by all fits.
    """
    *text_stages, classifier, _ = build_pipeline(settings).getStages()
    features = Pipeline(stages=text_stages).fit(labelled(training, settings))
    fit_on, scored_on = (
        features.transform(labelled(rows, settings)).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        for rows in (training, validation)
    )
    try:
        models = classifier.fit(fit_on, [{classifier.regParam: p} for p in map(float, penalties)])
        right = (F.col("prediction") == F.col("label")).cast("double")
        return [
            model.transform(scored_on).select(F.lit(float(p)).alias("penalty"), F.count("*").alias("n_scored"), F.avg(right).alias("accuracy")).first()
            for p, model in zip(penalties, models, strict=True)
        ]
    finally:
        fit_on.unpersist()
        scored_on.unpersist()


def best_penalty(scores: Sequence[Row]) -> float:
    """The penalty with the highest accuracy; of equal ones the largest, which gives the simplest model."""
    return max(scores, key=lambda s: (s["accuracy"] or 0.0, s["penalty"]))["penalty"]


def with_penalty(settings: ClassifierSettings, penalty: float) -> ClassifierSettings:
    return replace(settings, reg_param=penalty)


def bucket_weights(model: PipelineModel) -> DataFrame:
    """(bucket, weights): what one occurrence of a term in the bucket adds to each class's margin.

    The row with a null bucket holds the intercepts. The table has a row for each bucket of the
    model, whatever the size of the corpus.
    """
    idf = next(s for s in model.stages if isinstance(s, IDFModel)).idf.toArray()
    classifier = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    per_bucket = (classifier.coefficientMatrix.toArray() * idf).T
    rows = [(None, classifier.interceptVector.toArray().tolist()), *enumerate(per_bucket.tolist())]
    return SparkSession.active().createDataFrame(rows, "bucket int, weights array<double>")


def term_weights(model: PipelineModel, texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(emotion, term, weight) for every different kept token of ``texts``; a null term stands for
    the intercept. Terms that share a hash bucket share its weight."""
    hashing = next(s for s in model.stages if isinstance(s, HashingTF))
    terms = texts.select(F.explode(kept_tokens(tokens(F.col(text_col)))).alias("term")).distinct()
    one_term = HashingTF(inputCol="terms", outputCol="vector", numFeatures=hashing.getNumFeatures())
    hashed = one_term.transform(terms.withColumn("terms", F.array("term")))
    buckets = hashed.select("term", sparse_entries(F.col("vector"))[0]["bucket"].alias("bucket"))
    weights = F.broadcast(bucket_weights(model))
    weighted = buckets.join(weights, "bucket").select("term", "weights").unionByName(
        bucket_weights(model).where("bucket is null").select(F.lit(None).cast("string").alias("term"), "weights")
    )
    names = F.array(*map(F.lit, class_names_of(model)))
    return weighted.select("term", F.explode(F.arrays_zip(names.alias("emotion"), F.col("weights").alias("weight"))).alias("w")).select(
        "w.emotion", "term", "w.weight"
    )
