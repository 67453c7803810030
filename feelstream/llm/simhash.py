"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, cut into a ring of four 16-bit segments. If two fingerprints differ
in at most three bits, some segment starts a chain along the ring whose first k segments differ
in at most 3k/4 bits for every k: nothing in the first, one bit in two, two bits in three. The
first two segments of such a chain serve as join keys (one exact, one with at most a single
differing bit); the longer chains and the full distance are checked on the joined pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelstream.llm.components import connected_components, with_least
from feelstream.llm.tables import written

_HASHES_AT_ONCE = 100_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are runs of non-blank bytes with A-Z lower-cased, shingles are XXH64-hashed with seed
    42. A text with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = words[at : min(n, at + _HASHES_AT_ONCE) + shingle_words - 1]
        runs = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def _rotated(value: Column, segment: Column) -> Column:
    """The fingerprint turned so that ``segment`` comes lowest."""
    bits = segment * 16
    return F.call_function("shiftrightunsigned", value, bits).bitwiseOR(F.call_function("shiftleft", value, 64 - bits))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of the distinct long values in ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    A value has at most 43,744 others within three bits, so the pairs grow with the number of
    values, whatever their grouping.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("four segments support distances of 0 to 3 bits")
    ring = prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(4)))).alias("segment")).select(
        "segment", _rotated(F.col("fingerprint"), F.col("segment")).alias("turned"), "fingerprint"
    )
    chain = F.col("turned").bitwiseAND(F.lit(0xFFFFFFFF)) + F.col("segment").cast("long") * (1 << 32)
    exact = ring.select(chain.alias("chain"), "turned", "fingerprint")
    # Of two chains that differ in one bit of the second segment, one has that bit set: it alone
    # is also filed with the bit cleared.
    bits = [F.lit(1 << b) for b in range(16, 32)]
    cleared = F.filter(F.array(F.lit(0).cast("long"), *bits), lambda bit: F.col("turned").bitwiseAND(bit) == bit)
    filed = ring.select(F.explode(cleared).alias("bit"), chain.alias("full"), "turned", "fingerprint").select(
        (F.col("full") - F.col("bit")).alias("chain"),
        F.col("bit").alias("cleared"),
        F.col("turned").alias("other_turned"),
        F.col("fingerprint").alias("other"),
    )
    apart = F.col("turned").bitwiseXOR(F.col("other_turned"))
    # Spark estimates both sides without the rows that explode adds, and would broadcast a side
    # that fills the driver's memory.
    return (
        exact.hint("merge")
        .join(filed, "chain")
        .where((F.col("cleared") > 0) | (F.col("other") < F.col("fingerprint")))
        .where(F.bit_count(apart.bitwiseAND(F.lit((1 << 48) - 1))) <= 2)
        .where(F.bit_count(apart) <= max_bits)
        .select(F.greatest("fingerprint", "other").alias("a"), F.least("fingerprint", "other").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs`` (columns ``doc_id`` and ``text``).

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest ``doc_id`` reachable by links. Null and blank texts have fingerprint zero and
    link like any other; repeated rows each give a row; a null ``doc_id`` counts in its group but
    never names it. Other columns are ignored.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(values, max_bits)).withColumnRenamed("node", "fingerprint")
    # All sides grow with the documents, but their files are small enough to tempt Spark into broadcasts.
    rooted = values.join(groups.hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    ids = with_least(rooted, "component", "fingerprint", "first_id", "component_id").select("fingerprint", "component_id")
    return prints.join(ids.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
