"""Comment enrichment: attach each comment to its author's profile.

The join is an inner equi-join on exact id text. Nothing is broadcast by hand: the planner
broadcasts the profile side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a sort-merge join, whose hot author
partitions adaptive execution splits (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.schemas import ENRICHED_COLUMNS

PROFILE_OUT = ("Name", "Email", "Gender", "Birthday", "Location", "Phone_number", "Registration_date")
COMMENT_OUT = ("comment_user_id", "platform", "event_time", "text", "post_id", "topic")


def join_users(profiles: DataFrame, comments: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of typed profiles and parsed comments on ``User_id == user_id`` (exact text).

    Null or unknown ids give no row; an id on several profile rows gives one row per profile
    row. The comment's ``user_id`` is output as ``comment_user_id`` and the dimension's own
    ``User_id`` is dropped.
    """
    c = comments.withColumnRenamed("user_id", "comment_user_id")
    joined = profiles.join(c, F.col("User_id") == F.col("comment_user_id"), "inner")
    return joined.select(*extra, *PROFILE_OUT, *[x for x in COMMENT_OUT if x in c.columns],
                         *[x for x in c.columns if x not in COMMENT_OUT and x not in extra and x not in PROFILE_OUT])


def enriched_rows(profiles: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """The 14-column enriched-comments rows from typed profiles and scored, parsed comments."""
    return _enriched(profiles, scored_comments, [])


def _enriched(profiles: DataFrame, scored_comments: DataFrame, more_keys: list[str]) -> DataFrame:
    c = scored_comments.select(
        F.col("user_id").alias("comment_user_id"), "platform", "text", F.col("event_time").alias("timestamp"), "post_id", "topic",
        F.col("emotion").alias("label"), *(F.col(k).alias(f"comment_{k}") for k in more_keys),
    )
    same = F.col("User_id") == F.col("comment_user_id")
    for k in more_keys:
        same &= F.col(k) == F.col(f"comment_{k}")
    # Comments come first: the join of a micro-batch then follows the settings of its stream.
    return c.join(profiles, same, "inner").select(*ENRICHED_COLUMNS)


def split_busy_authors(profiles: DataFrame, comments: DataFrame, parts: int = 200, profile_id: str = "User_id") -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``slice`` that splits the comments of authors with over 1/``parts`` of them.

    For micro-batches, in which Spark doesn't split skewed joins by itself. At most ``parts``
    authors are that busy, so their list can be broadcast; only their profiles are repeated.
    """
    total = comments.count()
    busy = comments.groupBy(F.col("user_id").alias("busy_id")).agg(F.ceil(F.count("*") * parts / F.lit(max(total, 1))).alias("slices"))
    busy = F.broadcast(busy.where("busy_id is not null and slices > 1"))
    slices = F.coalesce("slices", F.lit(1))
    spread = comments.join(busy, F.col("user_id") == F.col("busy_id"), "left").withColumn(
        "slice", F.pmod(F.xxhash64("partition", "offset"), slices)
    )
    repeated = profiles.join(busy, F.col(profile_id) == F.col("busy_id"), "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))
    )
    return repeated.drop("busy_id", "slices"), spread.drop("busy_id", "slices")


def enriched_batch(profiles: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """``enriched_rows`` of a micro-batch, with the busiest authors spread over several tasks."""
    return _enriched(*split_busy_authors(profiles, scored_comments), ["slice"])
