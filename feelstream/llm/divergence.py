"""How far the sources of each language differ in the words they use.

Terms are the runs of letters that at least ``least_docs`` documents of a language hold. A group's share
of a term is 1 + floor(10^9 (n + 1) / (N + V)), for n uses of the term, N uses of all V terms. The
difference of share p from share q is floor((p - q)^2 / q).

Most terms are rare, and terms with the same counts have the same difference. So terms are grouped
by their counts first, each group ("cell") is computed once, and only the cells that reach the
wanted ranks are turned back into terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feelstream.llm.tables import text_slices, written

_SCALE = 1_000_000_000
# Text that a task counts at once.
_BYTES_AT_ONCE = 8_000_000
# ASCII letters in lower case; other ASCII signs separate terms; bytes of other letters stay.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def _terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text; there may be empty ones between them."""
    _, bounds, data = texts.buffers()
    letters = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TERM_BYTES))
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), bounds, letters, offset=texts.offset))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, uses, docs) of each batch of (lang, source, text)."""
    for batch in batches:
        yield from map(_count_slice, text_slices(batch, "text", _BYTES_AT_ONCE))


def _count_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
    lang, source = (c.dictionary_encode() for c in rows.columns[:2])
    group = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    found = _terms(rows.column("text"))
    coded = found.flatten().dictionary_encode()
    size = max(1, len(coded.dictionary))
    row = np.repeat(np.arange(len(rows)), np.diff(found.offsets.to_numpy()))
    in_row, uses = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
    row, term = np.divmod(in_row, size)
    cells, cell = np.unique(group[row] * size + term, return_inverse=True)
    group, term = np.divmod(cells, size)
    where = pa.array(first[group])
    counted = pa.RecordBatch.from_arrays(
        [
            *(c.take(where) for c in rows.columns[:2]),
            coded.dictionary.take(pa.array(term)),
            pa.array(np.bincount(cell, uses, len(cells)).astype(np.int64)),
            pa.array(np.bincount(cell, minlength=len(cells)).astype(np.int64)),
        ],
        ["lang", "source", "term", "uses", "docs"],
    )
    return counted.filter(pc.not_equal(counted.column("term"), ""))


def _share(uses: str, total: str) -> Column:
    """A group's share of a term, exact: the product may exceed 64 bits, the quotient doesn't."""
    return F.expr(f"1 + (cast({_SCALE} as decimal(10)) * cast({uses} + 1 as decimal(19))) div {total}")


def _shares(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``_share`` by long division, three digits at a time, so that nothing exceeds 64 bits."""
    whole, rest = np.divmod(uses + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def _difference_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, of, from, value): differences summed over a batch of (lang, uses, totals, terms)."""
    for batch in batches:
        rows = batch.to_pandas()
        sums = []
        for lang, cells in rows.groupby("lang"):
            shares = _shares(np.stack(cells["uses"]), np.stack(cells["totals"]))
            terms = cells["terms"].to_numpy()
            for k, q in enumerate(shares.T):
                value = terms @ ((shares - q[:, None]) ** 2 // q[:, None])
                sums += [(lang, i, k, int(v)) for i, v in enumerate(value)]
        columns = zip(*sums, strict=True) if sums else [[]] * 4
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["lang", "of", "from", "value"]
        )


def source_divergence(docs: DataFrame, ranks: int = 200, least_docs: int = 3) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` ranks the language's other sources by the sum of differences of this source's
    shares from theirs, over all terms. Part ``term`` ranks the terms this source uses more than the
    language does, by the difference from the language's share, up to rank ``ranks``. Equal values
    are ranked by item in UTF-8 order. Null ``text``, ``lang`` and ``source`` count as empty
    strings. A source without terms takes part with zero counts; if a language keeps no terms, its
    pairs have the value 0. Repeated rows count as documents of their own; an empty table gives
    no rows. The result has a row for each pair of sources, so their number per language is taken
    to be moderate, however many documents they hold.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, uses long, docs long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    terms = (
        by_source.groupBy("lang", "term")
        .agg(
            F.sum("uses").alias("lang_uses"),
            F.sum("docs").alias("docs"),
            F.map_from_entries(F.collect_list(F.struct("source", "uses"))).alias("uses"),
        )
        .where(F.col("docs") >= least_docs)
    )
    terms = written(terms.drop("docs"), "source_terms")
    used = terms.select("lang", "term", "lang_uses", F.explode("uses").alias("source", "uses"))

    # One row per group and per language, with N + V, the denominator of its shares.
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = written(
        groups.select(
            "lang",
            "source",
            (F.coalesce("total", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
            (F.col("lang_total") + F.col("terms")).alias("lang_total"),
        ),
        "source_groups",
    )
    return _pairs(terms, groups).unionByName(_terms_above(used, groups, ranks))


def _ranked(values: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair``. Terms used equally often by each source form a cell."""
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    sources = written(sources, "lang_sources")
    counts = F.transform("sources.source", lambda s: F.coalesce(F.try_element_at("uses", s), F.lit(0)))
    cells = (
        terms.join(sources, "lang")
        .groupBy("lang", counts.alias("uses"), F.col("sources.total").alias("totals"))
        .agg(F.count("*").alias("terms"))
    )
    sums = cells.mapInArrow(_difference_sums, "lang string, of int, from int, value long")
    sums = sums.groupBy("lang", "of", "from").agg(F.sum("value").alias("value"))
    numbered = sources.select("lang", F.posexplode("sources.source").alias("of", "source"), "sources")
    pairs = numbered.select("lang", "of", "source", F.posexplode("sources.source").alias("from", "item")).where("of <> from")
    values = pairs.join(sums, ["lang", "of", "from"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    return _ranked(values).select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")


def _terms_above(used: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """Part ``term``. Terms with equal counts in the source and in the language form a cell."""
    cells = used.groupBy("lang", "source", "uses", "lang_uses").agg(F.count("*").alias("terms"))
    shares = cells.join(groups, ["lang", "source"]).select(
        *cells.columns, _share("uses", "total").alias("p"), _share("lang_uses", "lang_total").alias("q")
    )
    valued = shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
    cells = written(valued.drop("p", "q"), "term_cells")
    # Equal values are merged. Each has a term at least, so the first ``ranks`` values suffice; of
    # these, the ones stay that begin within the wanted ranks.
    merged = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = merged.withColumn("place", F.row_number().over(order)).where(F.col("place") <= ranks)
    through = F.sum("terms").over(order.rowsBetween(Window.unboundedPreceding, 0))
    reached = first.withColumn("before", through - F.col("terms")).where(F.col("before") < ranks)
    wanted = cells.join(reached.select("lang", "source", "value"), ["lang", "source", "value"])
    items = used.join(wanted, ["lang", "source", "uses", "lang_uses"]).withColumnRenamed("term", "item")
    ranked = _ranked(items.select("lang", "source", "item", "value")).where(F.col("rank") <= ranks)
    return ranked.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
