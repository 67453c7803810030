"""Small-memory summaries.

* Distinct counts: DataSketches HLL sketches (``hll_sketch_agg``). Per-group sketches are kept
  as binary columns, so totals over several groups (days, topics) are a ``hll_union_agg`` of the
  stored sketches without rescanning the comments.
* Quantiles: ``percentile_approx`` (a mergeable GK summary per task).
* Frequent items: ``approx_top_k``, with a bounded number of counters per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def hll_sketch(col: Column, lg_k: int = 14) -> Column:
    """Aggregate: an HLL sketch of the distinct non-null values (relative error ~0.8% at lg_k=14)."""
    return F.hll_sketch_agg(col, lg_k)


def hll_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def merged_estimate(sketches: Column) -> Column:
    """Aggregate over stored sketches: the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches, True))


def frequent_items(items: DataFrame, item_col: str, support: float, tracked: int = 10_000) -> DataFrame:
    """(item, approx_count) of the items that make up more than ``support`` of all rows.

    Null items count in the total only. One sketch per task holds ``tracked`` items at most. Counts
    are never too low, and too high by at most 3.5 / ``tracked`` of all rows; every item above
    the support is there, and none below it by more than that error.
    """
    # One more than can be above the support, as nulls may take a place.
    most = math.ceil(1 / support) + 1
    top = F.call_function("approx_top_k", F.col(item_col).cast("string"), F.lit(most), F.lit(tracked))
    found = items.agg(F.count("*").alias("n"), top.alias("top")).select("n", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") > F.col("n") * support)).select(
        "item", F.col("count").alias("approx_count")
    )
