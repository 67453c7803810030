"""Emotion dashboards and the enriched-comments table (scored comments, optionally joined)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feelstream.functions.emotions import name_emotion
from feelstream.functions.messages import encode_json, format_event_time
from feelstream.functions.profiles import age_band, age_in_years
from feelstream.operators.classifier import score, training_rows
from feelstream.operators.enrich import enriched_rows
from feelstream.operators.messages import filter_topic, parse_comments
from feelstream.operators.sinks import publish_files, write_table
from feelstream.plans import inputs

from feelstream.schemas import EMOTION_NAMES, ENRICHED_COLUMNS
from feelstream.session import new_scratch_path


def comments_to_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """The scored comments with all that the enriched table shows of them."""
    return inputs.scored_comments(spark, folder, "user_id", "platform", "event_time", "post_id", "topic")


def enriched(spark: SparkSession, folder: str, comments: DataFrame | None = None) -> DataFrame:
    return enriched_rows(inputs.profiles(spark, folder), comments_to_enrich(spark, folder) if comments is None else comments)


def enrich_comment_table(spark: SparkSession, folder: str, target: str | None = None, comments: DataFrame | None = None) -> DataFrame:
    """Batch backfill: the whole log enriched and written as a file table (an earlier run in the
    same place is replaced). ``comments`` are the log's ``comments_to_enrich`` if they are stored already."""
    path = target or new_scratch_path(spark, "tables/enriched_comments")
    write_table(enriched(spark, folder, comments), path, mode="overwrite")
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def enrich_without_resends(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The enriched-comments table with each payload once, however often and far apart it was sent.

    Payloads are the same if all their bytes are. The table replaces an earlier run in the same place.
    """
    nowhere = [F.lit(None).cast(kind).alias(c) for c, kind in (("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp"))]
    payloads = filter_topic(inputs.comment_log(spark, folder)).select("value").distinct()
    comments = parse_comments(payloads.select("value", *nowhere)).where(F.col("user_id").isNotNull())
    path = target or new_scratch_path(spark, "tables/enriched_payloads")
    write_table(enriched_rows(inputs.profiles(spark, folder), score(inputs.model(spark, folder)[1], comments)), path)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def emotion_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's predicted-emotion shares of comments beside the corpus's label shares.

    Every day has a row for each emotion, also for those that no comment has.
    """
    comments = inputs.comment_emotions(spark, folder, "event_time").where(F.col("event_time").isNotNull())
    counts = comments.groupBy(inputs.utc_date(F.col("event_time")).alias("day"), "emotion").agg(F.count("*").alias("n"))
    per_day = counts.groupBy("day").agg(F.sum("n").alias("n_day"), F.map_from_entries(F.collect_list(F.struct("emotion", "n"))).alias("n"))
    labels = training_rows(inputs.corpus(spark, folder)).groupBy("label").agg(F.count("*").alias("n_rows"))
    classes = spark.range(len(EMOTION_NAMES)).select(F.col("id").alias("label")).join(labels, "label", "left").na.fill(0, ["n_rows"])
    # Six rows, and at most one row per day: small whatever the input.
    shares = classes.select(name_emotion(F.col("label")).alias("emotion"), (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("corpus_share"))
    return (
        per_day.select("day", "n_day", "n", F.explode(F.array(*map(F.lit, EMOTION_NAMES))).alias("emotion"))
        .join(F.broadcast(shares), "emotion")
        .withColumn("n_comments", F.coalesce(F.try_element_at("n", F.col("emotion")), F.lit(0)))
        .withColumn("comment_share", F.col("n_comments") / F.col("n_day"))
        .select("day", "emotion", "n_comments", "n_day", "comment_share", "corpus_share", (F.col("comment_share") - F.col("corpus_share")).alias("drift"))
    )


def _with_share(df: DataFrame, group: str, count_col: str) -> DataFrame:
    # Each group holds at most one row per emotion, so this window partition is bounded.
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy(group)))


def emotion_share_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """How predicted emotions split within each payload topic."""
    counts = (
        inputs.comment_emotions(spark, folder, "topic")
        .groupBy("topic", "emotion")
        .agg(F.count("*").alias("n_comments"))
    )
    return _with_share(counts, "topic", "n_comments")


def emotion_by_platform_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily predicted-emotion counts per platform."""
    return (
        inputs.comment_emotions(spark, folder, "platform", "event_time")
        .where(F.col("event_time").isNotNull())
        .groupBy("platform", inputs.utc_date(F.col("event_time")).alias("day"), "emotion")
        .agg(F.count("*").alias("n_comments"))
    )


def emotion_trend_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted emotions per one-hour tumbling window of event time."""
    return (
        inputs.comment_emotions(spark, folder, "event_time")
        .where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", "1 hour").alias("w"), "emotion")
        .agg(F.count("*").alias("n_comments"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "emotion", "n_comments")
    )


def emotion_by_gender_age(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted emotions of enriched comments by author gender and age band."""
    comments = inputs.comment_emotions(spark, folder, "user_id", "event_time").where("user_id is not null")
    per_day = comments.groupBy(
        F.col("user_id").alias("_author"), inputs.utc_date(F.col("event_time")).alias("_day"), "emotion"
    ).agg(F.count("*").alias("_n"))
    age = age_in_years(F.col("Birthday"), F.col("_day"))
    return (
        inputs.profiles(spark, folder)
        .join(per_day, F.col("User_id") == F.col("_author"))
        .groupBy("Gender", age_band(age).alias("age_band"), "emotion")
        .agg(F.sum("_n").alias("n_rows"))
    )


def emotion_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted-emotion mix of enriched comments per author location."""
    comments = inputs.comment_emotions(spark, folder, "user_id").where("user_id is not null")
    per_author = comments.groupBy(F.col("user_id").alias("_author"), "emotion").agg(F.count("*").alias("_n"))
    counts = (
        inputs.profiles(spark, folder)
        .join(per_author, F.col("User_id") == F.col("_author"))
        .groupBy("Location", "emotion")
        .agg(F.sum("_n").alias("n_rows"))
    )
    return _with_share(counts, "Location", "n_rows")


def dominant_emotion_per_author(spark: SparkSession, folder: str, min_comments: int = 5) -> DataFrame:
    """Each author's most frequent predicted emotion (ties to the lower class id) and its share."""
    per = (
        inputs.comment_emotions(spark, folder, "user_id", result="prediction")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "prediction")
        .agg(F.count("*").alias("n"))
    )
    return (
        per.groupBy("user_id")
        .agg(
            F.sum("n").cast("bigint").alias("n_comments"),
            F.max(F.struct(F.col("n"), -F.col("prediction"))).alias("_top"),
        )
        .where(F.col("n_comments") >= min_comments)
        .select(
            "user_id",
            "n_comments",
            name_emotion(-F.col("_top.col2")).alias("emotion"),
            (F.col("_top.n") / F.col("n_comments")).alias("share"),
        )
    )


def low_confidence_comments(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Comments whose top predicted emotion has probability below one half."""
    top = F.array_max("probability")
    named = F.struct(name_emotion(F.array_position("probability", top) - 1).alias("emotion"), top.alias("top_probability"))
    # Spark would run the model again for a filter on its result, but doesn't move one below a generator.
    return (
        inputs.scored_comments(spark, folder, "text")
        .where(F.col("text").isNotNull())
        .select("partition", "offset", "text", F.inline(F.array(named)))
        .where(F.col("top_probability") < threshold)
    )


def emotion_mix_of_top_authors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Predicted-emotion counts of the ten most active authors (null emotion kept as a row)."""
    from feelstream.plans.activity import top_authors

    top = top_authors(spark, folder, k).select("rank", "user_id")
    scored = inputs.scored_comments(spark, folder, "is_object", "user_id").where(F.col("is_object") & F.col("user_id").isNotNull())
    # At most k rows: a bounded broadcast.
    return (
        scored.join(F.broadcast(top), "user_id")
        .groupBy("rank", "user_id", "emotion")
        .agg(F.count("*").alias("n_comments"))
    )


def validate_enriched_output(spark: SparkSession, folder: str) -> DataFrame:
    """Per enriched column: all rows and rows where it is null (14 rows)."""
    df = enriched(spark, folder)
    counts = df.agg(
        F.count("*").alias("n_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}") for i, c in enumerate(ENRICHED_COLUMNS)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n_null")) for i, c in enumerate(ENRICHED_COLUMNS)])
    )
    return counts.select("n_rows", stacked.alias("s")).select("s.column_name", "n_rows", "s.n_null")


def enriched_message_values(df: DataFrame) -> DataFrame:
    """Enriched rows as JSON messages: dates yyyy-MM-dd, time yyyy-MM-dd HH:mm:ss UTC, nulls kept."""
    cols = [
        format_event_time(F.col("timestamp")) if c == "timestamp"
        else F.date_format(c, "yyyy-MM-dd") if c in ("Birthday", "Registration_date")
        else F.col(c)
        for c in ENRICHED_COLUMNS
    ]
    return df.select(encode_json(*cols, names=list(ENRICHED_COLUMNS)).alias("value"))


def publish_enriched_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched comments delivered as JSON messages to an output topic (a topic folder here)."""
    msgs = enriched_message_values(enriched(spark, folder))
    target = new_scratch_path(spark, "topics/enriched")
    publish_files(msgs.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")), target)
    return spark.read.parquet(target).select(F.col("value").cast("string").alias("value"))


