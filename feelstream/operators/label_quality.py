"""Training rows whose label the rest of the corpus contradicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.operators.classifier import ClassifierSettings, fit_classifier, score
from feelstream.operators.sinks import write_table
from feelstream.session import new_scratch_path


def judged_by_others(rows: DataFrame, settings: ClassifierSettings = ClassifierSettings(), folds: int = 5) -> DataFrame:
    """``text``, ``label`` and ``probability``: each row's class probabilities by a model that never saw its text.

    A row's fold is its text's length modulo ``folds``, so equal texts share one. Each fold is scored by a
    model fitted on the others; a fold whose rows are all there are can't be judged and is left out.
    """
    fold = F.char_length("text") % folds
    used = [r[0] for r in rows.select(fold).distinct().collect()]
    parts = [
        score(fit_classifier(rows.where(fold != k), settings), rows.where(fold == k)).select("text", "label", "probability")
        for k in sorted(used) if len(used) > 1
    ]
    return reduce(DataFrame.unionByName, parts, rows.select("text", "label", F.array().cast("array<double>").alias("probability")).limit(0))


def label_ratios(judged: DataFrame) -> DataFrame:
    """``judged`` rows with ``suggested``, the class that speaks most for the row, and ``ratio``, how much more than its label.

    A class's lift is its probability divided by the mean that it has over the rows labelled with it,
    since rare classes get low probabilities everywhere. Of equal lifts the lower class counts.
    """
    own_probability = F.get("probability", F.col("label").cast("int"))
    mean = dict(judged.groupBy("label").agg(F.avg(own_probability)).collect())  # one entry per class
    means = F.array(*(F.lit(mean.get(k)).cast("double") for k in range(max(mean, default=0) + 1)))
    lifts = F.transform("probability", lambda p, i: F.struct(F.try_divide(p, F.get(means, i)).alias("lift"), (-i).alias("order")))
    top = F.array_max(F.filter("lifts", lambda x: x["lift"].isNotNull()))
    compared = judged.withColumn("lifts", lifts).withColumn("top", top)
    own = F.get("lifts", F.col("label").cast("int"))["lift"]
    return compared.select("text", "label", (-F.col("top.order")).cast("bigint").alias("suggested"), F.try_divide("top.lift", own).alias("ratio"))


def split_by_label_quality(rows: DataFrame, threshold: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """(suspect rows with ``suggested`` and ``ratio``, the other rows): suspect above ``threshold``."""
    path = write_table(judged_by_others(rows), new_scratch_path(rows.sparkSession, "tables/judged_rows"))
    ratios = label_ratios(rows.sparkSession.read.parquet(path))
    # A label without any probability has no ratio: nothing contradicts a row more.
    suspect = F.coalesce(F.col("ratio") > threshold, F.lit(True))
    return ratios.where(suspect), ratios.where(~suspect).select("text", "label")
