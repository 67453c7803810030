"""Token counts of documents from a vocabulary of pre-tokens.

A byte-level tokenizer first cuts a text into pre-tokens and then each of these into pieces, so a
document has as many tokens as its pre-tokens have pieces. The pieces are counted once for every
different pre-token of the corpus. The most frequent pre-tokens go to all tasks as a table of
bounded size; the rest are joined to the documents' pre-token frequencies. No ids are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.llm.tables import frequency_cut, written

# How many of the most frequent pre-tokens every task receives, and how many bytes each has at most.
FREQUENT = 1_000_000
SHORT = 32

_CUT = "\0"
# Places where this kind of tokenizer always cuts: before a blank that a visible character
# follows, around a single line feed between visible characters, and before a stop or comma in a word.
_CUTS = (
    (r"( [\p{L}\p{N}\p{P}\p{S}])", _CUT + r"\1"),
    (r"([\p{L}\p{N}\p{P}\p{S}])\n", r"\1" + _CUT + "\n"),
    (_CUT + r"\n([\p{L}\p{N}\p{P}\p{S}])", _CUT + "\n" + _CUT + r"\1"),
    (r"(\p{L})([.,])", r"\1" + _CUT + r"\2"),
)


def pretokens(texts: pa.Array) -> pa.Array:
    """The pre-tokens of each text as a list; some may hold several that stand side by side."""
    for pattern, cut in _CUTS:
        texts = pc.replace_substring_regex(texts, pattern, cut)
    return pc.split_pattern(texts, _CUT)


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def _special(path: str) -> str:
    """Pattern of what makes a text be tokenized whole: special strings and the cut sign."""
    import re

    strings = [t.content for t in _tokenizer(path).get_added_tokens_decoder().values()]
    return "|".join(map(re.escape, [*strings, _CUT]))


def _lengths(tokenizer, texts: list[str]) -> list[int]:
    found: list[int] = []
    for at in range(0, len(texts), 10_000):
        found += map(len, tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False))
    return found


def vocabulary(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(pretoken, uses, pieces) for every different pre-token in ``docs.text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = _special(tokenizer_path)
        for batch in batches:
            texts = batch.column(0)
            found = pretokens(texts.filter(pc.invert(pc.match_substring_regex(texts, special)))).flatten()
            counted = found.value_counts()
            yield pa.RecordBatch.from_arrays([counted.field("values"), counted.field("counts")], ["pretoken", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            pieces = pa.array(_lengths(tokenizer, batch.column(0).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], ["pretoken", "uses", "pieces"])

    texts = docs.where("text is not null").select("text")
    uses = texts.mapInArrow(find, "pretoken string, uses long").groupBy("pretoken").agg(F.sum("uses").alias("uses"))
    return uses.mapInArrow(count, "pretoken string, uses long, pieces long")


def count_tokens(docs: DataFrame, tokenizer_path: str, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs`` (columns ``doc_id`` and ``text``).

    Counts are those of the whole text without added begin or end tokens; special strings inside
    a text count as the tokenizer takes them. A null text counts as empty; repeated rows give a
    row each. Other columns are ignored.
    """
    known = written(vocabulary(docs, tokenizer_path), "pretokens")
    short = known.where(F.octet_length("pretoken") <= SHORT)
    top = short.where(F.col("uses") >= frequency_cut(short, "uses", frequent)).select("pretoken", "pieces").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(top.combine_chunks())
    fields = ["doc_id", "text_hash", "n_bytes", "copies", "pretoken", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, special = _tokenizer(tokenizer_path), _special(tokenizer_path)
        words = shared.value.column("pretoken").combine_chunks()
        pieces = np.append(shared.value.column("pieces").to_numpy(), 0)
        for batch in batches:
            texts = batch.column(3)
            whole = pc.match_substring_regex(texts, special)
            found = pretokens(pc.if_else(whole, "", texts))
            coded = found.flatten().dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, words), len(words)).to_numpy()
            numbers = coded.indices.to_numpy()
            bounds = found.offsets.to_numpy() - found.offsets[0].as_py()
            totals = np.concatenate([[0], np.cumsum(pieces[place[numbers]])])
            sums = totals[bounds[1:]] - totals[bounds[:-1]]
            odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            sums[odd] = _lengths(tokenizer, texts.take(pa.array(odd)).to_pylist())
            size = len(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.ones(size, np.int64)), pa.nulls(size, pa.string()), pa.array(sums)], fields
            )
            # Pre-tokens outside the shared table: one row for each document and pre-token.
            rare = np.flatnonzero((place == len(words))[numbers])
            keys = (np.searchsorted(bounds, rare, "right") - 1) * len(coded.dictionary) + numbers[rare]
            keys, uses = np.unique(keys, return_counts=True)
            row, word = np.divmod(keys, max(1, len(coded.dictionary)))
            size, row = len(keys), pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.take(row) for c in batch.columns[:2]),
                    *(pa.array(np.zeros(size, np.int64)) for _ in range(2)),
                    coded.dictionary.take(pa.array(word)),
                    pa.array(uses.astype(np.int64)),
                ],
                fields,
            )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text), F.octet_length(text).cast("long"), text.alias("text")
    )
    counted = rows.mapInArrow(
        run, "doc_id long, text_hash long, n_bytes long, copies long, pretoken string, n long"
    )
    # A row without a pre-token carries a document's own total; it finds no partner.
    parts = counted.join(known.select("pretoken", "pieces"), "pretoken", "left").select(
        "doc_id", "text_hash", "n_bytes", "copies", (F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n")
    )
    return (
        parts.groupBy("doc_id", "text_hash")
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum("copies").alias("copies"), F.sum("n").alias("n"))
        .select("doc_id", "n_bytes", F.expr("n div copies").alias("n_tokens"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .drop("col")
    )
