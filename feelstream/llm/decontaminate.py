"""Benchmark decontamination: documents that repeat passages of benchmark items.

Items are cut into windows of ten words. A window is a set of word shingles; it can only occur
in a document that has the window's rarest shingle, so only that one, its prefix in the order of
rarity over the corpus, is joined to the documents. The shingle's place in the window then says
where the window would have to start; it must fit into the document, and its words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelstream.llm.tables import broadcast_slices, same_row, written

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What stands between words: all of ASCII but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, with an empty one before or after them where the text has other signs."""
    return F.split(F.coalesce(text, F.lit("")), _BETWEEN, -1)


def word_count(words: Column) -> Column:
    """Number of words in an array from ``words_of``."""
    first, last = F.element_at(words, 1) == "", F.element_at(words, -1) == ""
    return F.size(words).cast("long") - first.cast("int") - (last & (F.size(words) > 1)).cast("int")


def _same_case(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), _UPPER, _LOWER)


def _shingle(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from index ``at``; null where the array ends before."""
    return F.xxhash64(*(F.lower(F.get(words, at + k)) for k in range(size)))


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, words, size): the windows of ``benchmark`` (columns ``item_id`` and ``text``).

    An item with fewer words than ``window``, but at least one, is a single window.
    """
    words = F.filter(words_of(F.col("text")), lambda w: w != "")
    items = benchmark.select(F.col("item_id").cast("string"), words.alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    return (
        items.select("item_id", "all", F.explode(starts).alias("at"))
        .select("item_id", F.slice("all", F.col("at"), window).alias("words"))
        .withColumn("size", F.size("words"))
    )


def _with_shingles(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` (with an array ``words``) once for each word, with its place and shingle hash."""
    placed = docs.select("*", F.posexplode("words").alias("place", "word"))
    return placed.withColumn("shingle", _shingle(F.col("words"), F.col("place"), size)).drop("word")


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_hash, place, size, item_ids) of every benchmark window in ``docs``.

    ``place`` is the index of the window's first word in ``words_of`` the text.
    """
    windows = written(
        item_windows(benchmark, window)
        .groupBy(_same_case(F.col("words")).alias("content"), "size")
        .agg(F.first("words").alias("words"), F.collect_set("item_id").alias("item_ids")),
        "windows",
    )
    rows = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words")
    )
    found = []
    # Windows of fewer than three words have shingles of that many; usually there are none.
    for (size,) in windows.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect():
        own = windows.where(F.least("size", F.lit(SHINGLE_WORDS)) == size)
        inner = F.transform(
            F.sequence(F.lit(0), F.col("size") - size),
            lambda k: F.struct(_shingle(F.col("words"), k, size).alias("shingle"), k.alias("skip")),
        )
        shingles = own.select("content", "size", "item_ids", F.explode(inner).alias("s")).select(
            "content", "size", "item_ids", "s.shingle", "s.skip"
        )
        uses = [
            _with_shingles(rows.select("words"), size).select("shingle").join(some, "shingle").groupBy("shingle").count()
            for some in broadcast_slices(shingles.select("shingle").distinct(), "shingle")
        ]
        rarity = uses[0]
        for more in uses[1:]:
            rarity = rarity.union(more)
        # A shingle that no document has can't lead to a match: its window is left out.
        rarest = F.min_by(F.struct("shingle", "skip", "item_ids"), F.struct(F.coalesce("count", F.lit(0)), "skip"))
        anchors = (
            shingles.join(rarity, "shingle", "left")
            .groupBy("content", "size")
            .agg(rarest.alias("anchor"), F.count_if(F.col("count").isNull()).alias("absent"))
            .where("absent = 0")
            .select("content", "size", "anchor.*")
        )
        for some in broadcast_slices(written(anchors, "anchors"), "shingle"):
            start = F.col("place") - F.col("skip")
            found.append(
                _with_shingles(rows, size)
                .join(some, "shingle")
                .where((start >= 0) & (start + F.col("size") <= F.size("words")))
                .where(_same_case(F.slice("words", start + 1, F.col("size"))) == F.col("content"))
                .select("doc_id", "text_hash", start.alias("place"), "size", "item_ids")
            )
    if not found:
        return rows.select("doc_id", "text_hash").limit(0).selectExpr(
            "*", "0 as place", "0 as size", "cast(array() as array<string>) as item_ids"
        )
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each row of ``docs`` (``doc_id`` and ``text``).

    A word is hit if it lies in any occurrence of a benchmark window; ``item_ids`` are the items
    with occurring windows, as sorted strings. Letters A-Z match in either case. Null texts have no
    words; items without words match nothing; repeated rows give a row each. Other columns are
    ignored.
    """
    hits = written(find_windows(docs, benchmark, window), "hits")
    keys = ["doc_id", "text_hash"]
    covered = (
        hits.select(*keys, F.explode(F.sequence("place", F.col("place") + F.col("size") - 1)).alias("word"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("n_hit"))
    )
    items = hits.select(*keys, F.explode("item_ids").alias("item_id")).groupBy(*keys).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    found = covered.alias("c").join(items.alias("i"), same_row("c", "i")).select("c.*", "item_ids")
    rows = docs.select(
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        word_count(words_of(F.col("text"))).alias("n_words"),
    )
    return rows.alias("d").join(found.alias("f"), same_row("d", "f"), "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
