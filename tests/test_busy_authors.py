"""The enrichment join of micro-batches with one author on half of the comments."""

from collections import Counter

from pyspark.sql import functions as F

from feelstream.operators.enrich import enriched_batch, enriched_rows, split_busy_authors


def test_busy_author_is_split_and_no_row_lost(spark):
    # Made-up comments and profiles; "1" has two profile rows, some authors are null or unknown.
    comments = spark.range(4000).select(
        (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.when(F.col("id") % 2 == 0, "1").when(F.col("id") % 7 == 0, None).otherwise((F.col("id") % 900).cast("string")).alias("user_id"),
        F.lit("twitter").alias("platform"), F.col("id").cast("string").alias("text"), F.timestamp_seconds("id").alias("event_time"),
        F.lit("5").alias("post_id"), F.lit("music").alias("topic"), F.lit("joy").alias("emotion"),
    )
    fields = ("Name", "Email", "Gender", "Birthday", "Location", "Phone_number", "Registration_date")
    ids = [("1",), ("1",), (None,), *((str(k),) for k in range(2, 800))]
    profiles = spark.createDataFrame(ids, "User_id string").select("User_id", *(F.lit("x").alias(f) for f in fields))
    got = Counter(map(tuple, enriched_batch(profiles, comments).collect()))
    assert got == Counter(map(tuple, enriched_rows(profiles, comments).collect())) and got.total() > 4000
    repeated, spread = split_busy_authors(profiles, comments)
    sizes = spread.where("user_id = '1'").groupBy("slice").count().collect()
    assert len(sizes) == 101 and max(r["count"] for r in sizes) < 60
    assert repeated.where("User_id = '2'").count() == 1
    assert enriched_batch(profiles, comments.limit(0)).count() == 0
