"""Shared inputs of the query plans, read from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feelstream.functions.messages import utc_date as utc_date
from feelstream.operators.classifier import emotion_model, score
from feelstream.operators.messages import comment_messages, distinct_messages, filter_topic, parse_comments
from feelstream.operators.profiles import type_profiles
from feelstream.schemas import ADDITION_SCHEMA, CHANGE_SCHEMA
from feelstream.sources.tables import read_comment_log, read_corpus, read_user_profiles, table_path


def comment_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_comment_log(spark, table_path(folder, "comment_log"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages of the comment topic (envelope columns)."""
    return comment_messages(comment_log(spark, folder))


def comments(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Parsed comment messages, one per (partition, offset), with the named columns or all.

    Exported copies are removed after parsing, so that only these columns are shuffled.
    """
    parsed = parse_comments(filter_topic(comment_log(spark, folder)))
    return distinct_messages(parsed.select(*dict.fromkeys(("partition", "offset", *(columns or parsed.columns)))))


def object_comments(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The ``comments`` whose value is a JSON object."""
    return comments(spark, folder, *(("is_object", *columns) if columns else ())).where(F.col("is_object"))


def raw_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_user_profiles(spark, table_path(folder, "user_profiles"))


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    return type_profiles(raw_profiles(spark, folder))


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(table_path(folder, "profile_changes"))


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, table_path(folder, "emotion_corpus"))


def corpus_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Judgements given after the corpus was made, once each."""
    return spark.read.schema(ADDITION_SCHEMA).parquet(table_path(folder, "corpus_additions")).distinct()


def model(spark: SparkSession, folder: str):
    """(path, fitted model) of the emotion classifier trained on the folder's corpus."""
    return emotion_model(spark, table_path(folder, "emotion_corpus"))


def scored_comments(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Parsed comments with prediction, probability and emotion from the saved model.

    Comments without text have none of the three. To leave them out, filter on the text: a filter
    on the emotion would run the model twice.
    """
    return score(model(spark, folder)[1], comments(spark, folder, *(("text", *columns) if columns else ())))


def comment_emotions(spark: SparkSession, folder: str, *columns: str, result: str = "emotion") -> DataFrame:
    """The predicted emotion of each comment that has a text, with the named columns of the comment.

    Gives the same rows as ``scored_comments``, for tables that count emotions and don't show texts. Comments are scored
    before exported copies are removed, so that only a digest of each text is shuffled.
    """
    parsed = parse_comments(filter_topic(comment_log(spark, folder))).where(F.col("text").isNotNull())
    scored = score(model(spark, folder)[1], parsed.select("partition", "offset", "text", *columns))
    return distinct_messages(scored.select("partition", "offset", F.xxhash64("text").alias("text_hash"), *columns, result)).drop("text_hash")
