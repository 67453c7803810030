"""Message-log streams. Two transports share one envelope schema: a Kafka topic, and a folder
of exported envelope files (Parquet) that a producer drops new files into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feelstream.schemas import ENVELOPE_SCHEMA


def kafka_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    include_headers: bool = True,
) -> DataFrame:
    """Subscribe to one topic; rows carry the standard envelope columns."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", str(include_headers).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_replay(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """The whole topic from its earliest offset, as a bounded table."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: StructType = ENVELOPE_SCHEMA,
) -> DataFrame:
    """Parquet files in ``folder``, of envelopes or another ``schema``, read as a stream; each file is processed once.

    The checkpoint of the query that consumes this stream records which files were processed.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_as_stream(
    spark: SparkSession, table_file: str, max_files_per_trigger: int | None = None, schema: StructType = ENVELOPE_SCHEMA
) -> DataFrame:
    """One exported table file read through the file-stream source (its folder, filtered by name)."""
    folder, _, name = table_file.rstrip("/").rpartition("/")
    return file_stream(spark, folder, name, max_files_per_trigger, schema)
