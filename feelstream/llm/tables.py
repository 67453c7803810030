"""Helpers shared by the operators: written intermediate tables and bounded broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelstream.session import new_scratch_path

# Small sides are broadcast up to this many rows and joined in several slices beyond it.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    This cuts the lineage: later steps reread the files, also after losing executors.
    """
    path = new_scratch_path(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_slices(df: DataFrame, key: str, rows: int = BROADCAST_ROWS) -> list[DataFrame]:
    """``df`` as slices of about ``rows`` rows at most, each marked for broadcasting."""
    n = -(-df.count() // rows)
    if n <= 1:
        return [F.broadcast(df)]
    return [F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def text_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts have ``size`` bytes or little more, so that memory is bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(batch):
        done = ends[at - 1] if at else 0
        stop = min(int(np.searchsorted(ends, done + size)) + 1, len(batch))
        yield batch.slice(at, stop - at)
        at = stop


def frequency_cut(df: DataFrame, column: str, rows: int) -> int:
    """A number such that at most ``rows`` rows of ``df`` have it or more in ``column``.

    ``column`` holds whole numbers from 1 on; 1 means that all rows fit. Only counts of a few
    hundred ranges of numbers reach the driver.
    """
    ranges = df.groupBy(F.floor(F.log2(column) * 8).alias("range")).agg(F.count("*").alias("n"), F.max(column).alias("most"))
    held = 0
    for r in sorted(ranges.collect(), key=lambda r: -r["range"]):
        held += r["n"]
        if held > rows:
            return r["most"] + 1
    return 1


def same_row(a: str, b: str) -> Column:
    """Joins the aliases ``a`` and ``b`` on equal ``doc_id`` (nulls too) and ``text_hash``."""
    ids = F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
    return ids & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
