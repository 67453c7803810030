"""Schemas and fixed vocabularies shared by all jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Emotion class names in class-id order (0 to 5): the order the training corpus is labelled in.
EMOTION_NAMES = ("sadness", "joy", "love", "anger", "fear", "surprise")

# Envelope topic that carries comment messages.
COMMENT_TOPIC = "social-comments"

# Message-log envelope, as a Kafka source row (headers requested).
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField(
            "headers",
            ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())])),
        ),
    ]
)

# The six comment payload fields, all read as text.
COMMENT_FIELDS = ("user_id", "platform", "timestamp", "text", "post_id", "topic")
COMMENT_PAYLOAD_SCHEMA = StructType([StructField(f, StringType()) for f in COMMENT_FIELDS])

# The users file: eight positional text columns.
PROFILE_FIELDS = (
    "User_id",
    "Name",
    "Email",
    "Gender",
    "Birthday",
    "Location",
    "Phone_number",
    "Registration_date",
)
PROFILE_TEXT_SCHEMA = StructType([StructField(f, StringType()) for f in PROFILE_FIELDS])

# The log of profile changes: each row holds the whole profile from then on.
CHANGE_SCHEMA = StructType([StructField("change_id", LongType()), StructField("changed_at", TimestampType()), *PROFILE_TEXT_SCHEMA.fields])

# Labelled training corpus.
CORPUS_SCHEMA = StructType([StructField("text", StringType()), StructField("label", LongType())])

# Texts labelled after the corpus was made, one row per judgement.
ADDITION_SCHEMA = StructType([StructField("addition_id", LongType()), StructField("labelled_at", TimestampType()), *CORPUS_SCHEMA.fields])

# The enriched-comments table: 14 nullable columns, no key.
ENRICHED_SCHEMA = StructType(
    [
        StructField("Name", StringType()),
        StructField("Email", StringType()),
        StructField("Gender", StringType()),
        StructField("Birthday", DateType()),
        StructField("Location", StringType()),
        StructField("Phone_number", StringType()),
        StructField("Registration_date", DateType()),
        StructField("comment_user_id", StringType()),
        StructField("platform", StringType()),
        StructField("text", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("post_id", StringType()),
        StructField("topic", StringType()),
        StructField("label", StringType()),
    ]
)
ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_SCHEMA.fields)

# The same for comments with the profile version that held when they were written: one row per comment.
ENRICHED_WITH_HISTORY_SCHEMA = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("change_id", LongType()), *ENRICHED_SCHEMA.fields]
)
