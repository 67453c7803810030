"""Connected components of a graph given as links, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feelstream.llm.tables import written

# The rows of one group are spread over this many tasks at most.
GROUP_SLICES = 256


def with_least(rows: DataFrame, group: str, spread: str, value: str, name: str) -> DataFrame:
    """``rows`` with the smallest ``value`` of their ``group`` as column ``name``; null groups are dropped.

    Each group is cut into slices by the hash of ``spread``, so that no task needs all rows of a
    very large one. The join sorts both sides: Spark judges them by their compressed files and
    would broadcast tables that take several times that size in the driver's memory.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(spread), F.lit(GROUP_SLICES)))
    least = sliced.groupBy(group, "slice").agg(F.min(value).alias(name))
    least = least.withColumn(name, F.min(name).over(Window.partitionBy(group)))
    return sliced.join(least.hint("merge"), [group, "slice"]).drop("slice")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (long columns ``a`` and ``b``); the component
    is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    node it sees. Links stay as many as nodes or fewer and turn into stars in a logarithmic
    number of rounds. No node's neighbours are gathered in one place.
    """
    stars = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == seen or not now[0]:
            break
        seen = now
        both = stars.union(stars.select("b", "a"))
        larger = with_least(both, "a", "b", "b", "low").where("b > a")
        up = larger.select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        # The node hangs under its smallest neighbour, and so do its other neighbours.
        hung = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
        down = with_least(up, "a", "b", "b", "low").select(hung.alias("a"), F.col("low").alias("b"))
        stars = written(down.distinct(), "links")
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
