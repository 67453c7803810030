"""The emotion classifier: an MLlib pipeline of tokenizer, stop-word remover, hashed term
frequencies, IDF and multinomial logistic regression, plus two SQL stages saved with it:

* a guard that feeds null text to the tokenizer as the empty string (so one null comment cannot
  fail a micro-batch), and
* a naming stage that maps the predicted class id to its emotion name, so the class names travel
  with the saved model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import JavaMLReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.functions.emotions import emotion_sql
from feelstream.functions.text import TOKEN_SEPARATOR
from feelstream.schemas import EMOTION_NAMES
from feelstream.session import new_scratch_path

MODEL_TEXT = "model_text"
# The optimizer runs a job over the training rows in every step, most of them far shorter than starting hundreds of tasks.
FIT_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class ClassifierSettings:
    """Model settings; the defaults are the standard training settings of the emotion model."""

    num_features: int = 10000
    reg_param: float = 0.3
    elastic_net: float = 0.0
    max_iter: int = 50
    tol: float = 1e-6
    class_names: Sequence[str] = EMOTION_NAMES
    token_pattern: str = TOKEN_SEPARATOR
    stop_words: Sequence[str] | None = None


def build_pipeline(settings: ClassifierSettings = ClassifierSettings(), text_col: str = "text") -> Pipeline:
    guard = SQLTransformer(statement=f"SELECT *, coalesce({text_col}, '') AS {MODEL_TEXT} FROM __THIS__")
    tokenizer = RegexTokenizer(inputCol=MODEL_TEXT, outputCol="tokenized", pattern=settings.token_pattern, toLowercase=True)
    remover = StopWordsRemover(inputCol="tokenized", outputCol="sw_rmv")
    if settings.stop_words is not None:
        remover.setStopWords(list(settings.stop_words))
    hashing = HashingTF(inputCol="sw_rmv", outputCol="raw_features", numFeatures=settings.num_features)
    idf = IDF(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="multinomial",
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
        maxIter=settings.max_iter,
        tol=settings.tol,
    )
    naming = SQLTransformer(
        statement=(
            f"SELECT *, CASE WHEN {text_col} IS NULL THEN NULL "
            f"ELSE {emotion_sql('prediction', settings.class_names)} END AS emotion FROM __THIS__"
        )
    )
    return Pipeline(stages=[guard, tokenizer, remover, hashing, idf, lr, naming])


def training_rows(corpus: DataFrame, n_classes: int = len(EMOTION_NAMES)) -> DataFrame:
    """Rows fit for training: non-null text and a label that is a class id."""
    return corpus.where(F.col("text").isNotNull() & F.col("label").isin(*range(n_classes)))


def labelled(rows: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> DataFrame:
    """``text`` and ``label``, whose metadata name the classes: a model knows those without rows, too."""
    classes = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(settings.class_names)}}
    return rows.select("text", F.col("label").alias("label", metadata=classes))


def fit_classifier(training: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> PipelineModel:
    """Fit the pipeline on every training row (repeats count each time).

    The texts are split and hashed once: IDF and the optimizer both read the persisted term counts.
    """
    *text_stages, idf, classifier, naming = build_pipeline(settings).getStages()
    hashed = PipelineModel(text_stages).transform(labelled(training, settings)).select("raw_features", "label")
    hashed = hashed.coalesce(FIT_TASKS_PER_CORE * training.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = idf.fit(hashed)
        return PipelineModel([*text_stages, weights, classifier.fit(weights.transform(hashed)), naming])
    finally:
        hashed.unpersist()


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save every stage, class names included. Refuses an existing path unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """The saved model, loaded by the given session or the active one."""
    reader = JavaMLReader(PipelineModel)
    return (reader.session(spark) if spark else reader).load(path)


def score(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``prediction`` (class id), ``probability`` (array, class-id order) and ``emotion``.

    One row out per row in. Null text is kept with null prediction, probability and emotion;
    empty and stop-word-only texts are scored.
    """
    scored = model.transform(df)
    present = F.col(text_col).isNotNull()
    out = scored.withColumn("prediction", F.when(present, F.col("prediction"))).withColumn(
        "probability", F.when(present, vector_to_array(F.col("probability")))
    )
    drop = [MODEL_TEXT, "tokenized", "sw_rmv", "raw_features", "features", "rawPrediction"]
    return out.drop(*[c for c in drop if c not in df.columns])


def class_names_of(model: PipelineModel) -> list[str]:
    """The class names saved in a model's naming stage."""
    statement = model.stages[-1].getStatement()
    inner = statement.split("array(", 1)[1].split(")", 1)[0]
    return [s.strip().strip("'") for s in inner.split(",")]


_MODELS: dict[tuple, tuple[str, PipelineModel]] = {}


def _version(spark: SparkSession, path: str) -> tuple:
    """When the newest file of a table was changed, and the size of all its files."""
    return tuple(spark.read.format("binaryFile").load(path).agg(F.max("modificationTime"), F.sum("length")).first())


def emotion_model(spark: SparkSession, corpus_path: str, settings: ClassifierSettings = ClassifierSettings()) -> tuple[str, PipelineModel]:
    """The saved model for a corpus: fitted and saved under the checkpoint root on first use,
    then shared by every scoring job of this application until the corpus changes. Returns (path, model)."""
    from feelstream.sources.tables import read_corpus

    key = (spark.sparkContext.applicationId, corpus_path, _version(spark, corpus_path), repr(settings))
    if key not in _MODELS:
        model = fit_classifier(training_rows(read_corpus(spark, corpus_path)), settings)
        path = save_model(model, new_scratch_path(spark, "models"))
        _MODELS[key] = (path, load_model(path))
    return _MODELS[key]
