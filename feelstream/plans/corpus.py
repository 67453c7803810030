"""Training-corpus queries: loading, quarantine, label names, label noise, top terms, IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feelstream.functions.emotions import name_emotion
from feelstream.functions.text import kept_tokens, tokens
from feelstream.operators.classifier import training_rows
from feelstream.operators.features import document_frequency
from feelstream.operators.sinks import write_table
from feelstream.plans import inputs
from feelstream.session import new_scratch_path


def corpus_rejects(corpus: DataFrame) -> DataFrame:
    """Rows training must not use, each with its first failing reason."""
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("label").isNull(), F.lit("null_label"))
        .when(~F.col("label").isin(0, 1, 2, 3, 4, 5), F.lit("label_out_of_range"))
    )
    return corpus.select("text", "label", reason.alias("reason")).where(F.col("reason").isNotNull())


def load_corpus_with_quarantine(spark: SparkSession, corpus_path: str, quarantine_path: str) -> DataFrame:
    """Read the corpus with its declared schema, write rejected rows to ``quarantine_path`` and
    return the rows fit for training."""
    from feelstream.sources.tables import read_corpus

    corpus = read_corpus(spark, corpus_path)
    write_table(corpus_rejects(corpus), quarantine_path)
    return training_rows(corpus)


def load_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus rows fit for training; rejected rows go to a quarantine table."""
    from feelstream.sources.tables import table_path

    return load_corpus_with_quarantine(spark, table_path(folder, "emotion_corpus"), new_scratch_path(spark, "quarantine/corpus"))


def quarantine_bad_corpus_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows training must not use, with the reason each is rejected."""
    return corpus_rejects(inputs.corpus(spark, folder))


def name_emotion_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus label value (null included) with its emotion name and row count."""
    return inputs.corpus(spark, folder).groupBy("label").agg(F.count("*").alias("n_rows")).select(
        "label", name_emotion(F.col("label")).alias("emotion"), "n_rows"
    )


def conflicting_corpus_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts that carry two or more distinct labels, with their majority label."""
    per_label = training_rows(inputs.corpus(spark, folder)).groupBy("text", "label").agg(F.count("*").alias("n"))
    return (
        per_label.groupBy("text")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.sort_array(F.collect_list("label")).alias("labels"),
            F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias("majority_label"),
        )
        .where(F.size("labels") >= 2)
    )


def top_terms_per_emotion(spark: SparkSession, folder: str, k: int = 20, spread: int = 32) -> DataFrame:
    """The k kept terms found in the most training rows of each label.

    Ranking runs in two rounds so no label's whole vocabulary sits in one window partition: a
    top-k within (label, token hash bucket), then a top-k over those few candidates per label.
    """
    rows = training_rows(inputs.corpus(spark, folder))
    doc_tokens = rows.select("label", F.explode(F.array_distinct(kept_tokens(tokens(F.col("text"))))).alias("token"))
    counts = doc_tokens.groupBy("label", "token").agg(F.count("*").alias("doc_count"))
    order = [F.desc("doc_count"), F.asc("token")]
    local = counts.withColumn("_b", F.pmod(F.xxhash64("token"), F.lit(spread))).withColumn(
        "_r", F.row_number().over(Window.partitionBy("label", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order))).where(
        F.col("rank") <= k
    )
    return ranked.select("label", name_emotion(F.col("label")).alias("emotion"), F.col("rank").cast("int"), "token", "doc_count")


def corpus_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and inverse document frequency of every term bucket."""
    return document_frequency(training_rows(inputs.corpus(spark, folder)))


# Reference SQL (DuckDB) for the queries above.
TRAINING_ROWS_SQL = "SELECT text, label FROM emotion_corpus WHERE text IS NOT NULL AND label IN (0, 1, 2, 3, 4, 5)"

CORPUS_REJECTS_SQL = """SELECT text, label, CASE WHEN text IS NULL THEN 'null_text' WHEN label IS NULL THEN 'null_label'
  ELSE 'label_out_of_range' END AS reason
FROM emotion_corpus WHERE text IS NULL OR label IS NULL OR label NOT IN (0, 1, 2, 3, 4, 5)"""

LABEL_NAMES_SQL = """SELECT label, CASE label WHEN 0 THEN 'sadness' WHEN 1 THEN 'joy' WHEN 2 THEN 'love' WHEN 3 THEN 'anger'
  WHEN 4 THEN 'fear' WHEN 5 THEN 'surprise' END AS emotion, count(*) AS n_rows FROM emotion_corpus GROUP BY label"""

CONFLICTING_LABELS_SQL = f"""WITH t AS ({TRAINING_ROWS_SQL}), c AS (SELECT text, label, count(*) AS n FROM t GROUP BY ALL)
SELECT text, CAST(sum(n) AS BIGINT) AS n_rows, list_sort(list(label)) AS labels, arg_max(label, (n, -label)) AS majority_label
FROM c GROUP BY text HAVING count(*) >= 2"""
