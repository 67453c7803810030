"""foreachBatch sinks for file tables.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite, so a batch that is
replayed after a failure (Spark re-runs the last uncommitted batch with the same id and the same
offsets) replaces its own earlier partial output instead of adding a second copy. Readers see the
table as the union of the batch folders.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feelstream.sources import files

log = logging.getLogger("feelstream.streaming")


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))
    files.made_here(batch_folder(table, batch_id))


def manifest_folder(table: str) -> str:
    return f"{table.rstrip('/')}/_manifests"


def last_manifest(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and content of the newest manifest (see ``compaction``); 0 and an empty one without any."""
    numbers = [int(name) for name in files.names(spark, manifest_folder(table)) if name.isdigit()]
    if not numbers:
        return 0, {}
    return max(numbers), json.loads(files.read_text(spark, f"{manifest_folder(table)}/{max(numbers):09d}"))


def record_batch_count(spark: SparkSession, log_table: str, batch_id: int, row_count: int) -> None:
    spark.createDataFrame([(batch_id, row_count)], "batch_id bigint, row_count bigint").write.mode("overwrite").parquet(
        batch_folder(log_table, batch_id)
    )


def read_batches(spark: SparkSession, table: str, schema: StructType | str, keep_batch_id: bool = False, through: int | None = None) -> DataFrame:
    """All rows of a table that a stream wrote (none, with ``schema``, if there aren't any yet).

    ``schema`` is a StructType or a DDL string. Rows of a compacted table come from its merged files
    and the later batches; those from merged files have no ``batch_id``. ``through`` leaves out batches after it.
    """
    table = table.rstrip("/")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [f"`{c}`" for c in schema.fieldNames()]
    if keep_batch_id and "batch_id" not in schema.fieldNames():
        columns.append("batch_id")
    _, manifest = last_manifest(spark, table)
    parts = []
    if manifest:
        merged = spark.read.schema(schema).parquet(f"{table}/{manifest['folder']}")
        parts.append(merged.withColumn("batch_id", F.lit(None).cast("int")) if keep_batch_id else merged)
    batches = [n for n in files.names(spark, table) if n.startswith("batch_id=")]
    if batches:
        df = spark.read.option("basePath", table).parquet(f"{table}/batch_id=*")
        df = df.where(F.col("batch_id") > manifest["through"]) if manifest else df
        parts.append(df if through is None else df.where(F.col("batch_id") <= through))
    if not parts:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch_id", F.lit(None).cast("int")).select(*columns) if keep_batch_id else empty
    return reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])


class Snapshots:
    """A table that every micro-batch replaces as a whole.

    Batch N writes to the slot that batch N - 2 used. So a replayed batch finds the table of the one
    before it unchanged, and readers always find a complete table. ``ddl`` names its columns.
    """

    def __init__(self, root: str, ddl: str):
        self.root = root.rstrip("/")
        self.ddl = ddl

    def _slot(self, batch_id: int) -> str:
        return f"{self.root}/slot={batch_id % 2}"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batch before ``batch_id`` left it."""
        return spark.read.schema(self.ddl).parquet(self._slot(batch_id - 1)) if batch_id else spark.createDataFrame([], self.ddl)

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.withColumn("written_by", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(self._slot(batch_id))

    def newest(self, spark: SparkSession) -> tuple[int | None, DataFrame]:
        """The last batch that wrote, and its table."""
        if not files.names(spark, self.root):
            return None, spark.createDataFrame([], self.ddl)
        slots = spark.read.schema(f"{self.ddl}, written_by bigint").parquet(f"{self.root}/slot=*")
        last = slots.agg(F.max("written_by")).first()[0]
        return last, slots.where(F.col("written_by") == F.lit(last)).drop("written_by", "slot")


class UpsertSink:
    """Keeps one row per ``key``: rows of a micro-batch replace the stored ones with the same key."""

    def __init__(self, table: str, key: str, ddl: str):
        self.key = key
        self.snapshots = Snapshots(table, ddl)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.snapshots.before(batch.sparkSession, batch_id)
        batch = batch.select(*stored.columns).persist()
        try:
            unchanged = stored.join(batch.select(self.key), self.key, "left_anti").select(*stored.columns)
            self.snapshots.write(unchanged.unionByName(batch), batch_id)
        finally:
            batch.unpersist()


class BatchTableSink:
    """Callable for ``writeStream.foreachBatch``: count, log, skip empty batches, write.

    ``transform`` may reshape the batch before it is written. A failed write raises, so the
    query stops without committing the batch and a restart retries it.
    """

    def __init__(self, table: str, count_log: str | None = None, transform: Callable[[DataFrame], DataFrame] | None = None,
                 show_rows: int = 0):
        self.table = table
        self.count_log = count_log
        self.transform = transform
        self.show_rows = show_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.transform(batch) if self.transform else batch
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = batch.count()
            log.info("batch %d: %d rows, schema %s", batch_id, n, batch.schema.simpleString())
            if self.count_log:
                record_batch_count(batch.sparkSession, self.count_log, batch_id, n)
            if n == 0:
                return
            if self.show_rows:
                batch.show(self.show_rows, truncate=False)
            self.write(batch, batch_id)
        finally:
            batch.unpersist()

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.table, batch_id)


class JdbcAppendSink(BatchTableSink):
    """Appends each non-empty batch to a JDBC table (at-least-once: a replay appends again)."""

    def __init__(self, url: str, table: str, properties: dict[str, str], count_log: str | None = None):
        super().__init__(table, count_log)
        self.url = url
        self.properties = properties

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(self.url, self.table, mode="append", properties=self.properties)
