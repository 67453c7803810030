"""How the tokens of two tokenizers correspond, document by document and over the whole corpus.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same bytes in different places. Where
tokens of both end together, a group ends; tokens of A and B are linked if they share a group.

The groups of many documents are found in lockstep: one state vector holds a pointer to an A token
and one to a B token for each stretch of text, and every step moves all of them on at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feelstream.llm.bytelevel import byte_level_tokenizer
from feelstream.llm.tables import BROADCAST_ROWS, frequency_cut, text_slices, written

# Text that a task tokenizes and aligns at once.
_BYTES_AT_ONCE = 2_000_000
# Long documents are dealt into stretches of about so many A tokens, to keep the steps few.
_STRETCH = 512
# Groups with more links than this have them counted by distinct ids, not one by one.
_LARGE_GROUP = 4096

_LINKS = "array<struct<a: int, b: int, n: long>>"
_ALIGNED = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links {_LINKS}"


class Groups(NamedTuple):
    """First A token, end of the A tokens, first B token and end of the B tokens of each group."""

    a_from: np.ndarray
    a_to: np.ndarray
    b_from: np.ndarray
    b_to: np.ndarray


class PieceTokenizer:
    """Whole texts to ids with a sentence-piece model, and the bytes of each id."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.uint32) for ids in self.model.encode(texts, num_threads=1)]


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return PieceTokenizer(path)


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> Groups:
    """The groups of texts that lie end to end, from the byte offsets where their tokens end.

    ``starts`` are the A tokens that begin a text. The texts, and stretches of long ones, are
    merged side by side; finished ones leave the state vector.
    """
    # A stretch may begin after any A token that ends together with a B token.
    a = np.union1d(starts, np.arange(0, len(a_ends), _STRETCH))
    ends = np.where(a > 0, a_ends[a - 1], 0)
    b = np.where(a > 0, np.searchsorted(b_ends, ends) + 1, 0)
    together = (a == 0) | (b_ends[b - 1] == ends)
    a, b = a[together], b[together]
    last = np.append(a[1:], len(a_ends))
    a_from, b_from = a, b
    found = []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        cut = np.flatnonzero(a_end == b_end)
        if len(cut):
            found.append((a_from[cut], a[cut], b_from[cut], b[cut]))
            a_from, b_from = a_from.copy(), b_from.copy()
            a_from[cut], b_from[cut] = a[cut], b[cut]
            going = a_from < last
            if not going.all():
                a, b, a_from, b_from, last = (x[going] for x in (a, b, a_from, b_from, last))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
    order = np.argsort(columns[0])
    return Groups(*(c[order] for c in columns))


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``sizes[i]`` items of each i: their i, and their number within it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _group_links(groups: Groups, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, A id, B id, links) of all groups."""
    a_size, b_size = groups.a_to - groups.a_from, groups.b_to - groups.b_from
    large = a_size * b_size > _LARGE_GROUP
    group, k = _spread(np.where(large, 0, a_size * b_size))
    a = a_ids[groups.a_from[group] + k // b_size[group]]
    b = b_ids[groups.b_from[group] + k % b_size[group]]
    parts = [(group, a, b, np.ones(len(group), np.int64))]
    for g in np.flatnonzero(large):  # long runs of one sign, for instance
        a, a_uses = np.unique(a_ids[groups.a_from[g] : groups.a_to[g]], return_counts=True)
        b, b_uses = np.unique(b_ids[groups.b_from[g] : groups.b_to[g]], return_counts=True)
        n = len(a) * len(b)
        parts.append((np.full(n, g), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(a_uses, b_uses).ravel()))
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True))


class Aligner:
    """Aligns batches of texts."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a, self.b = byte_level_tokenizer(a_path, special=False), piece_tokenizer(b_path)
        self.bytes = [pa.array(t.token_bytes, pa.binary()) for t in (self.a, self.b)]
        self.lengths = [np.array([len(x) for x in t.token_bytes]) for t in (self.a, self.b)]
        self.width = max(map(len, self.bytes))
        self.written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(self.width)])

    def _same_bytes(self, texts: list[str], ids: list[np.ndarray], which: int) -> list[bool]:
        """Whether the joined bytes of each text's tokens are a space and the text."""
        joined = self.bytes[which].take(pa.array(np.concatenate(ids)))
        ends = np.cumsum([0, *map(len, ids)])
        _, places, data = joined.buffers()
        places = np.frombuffer(places, np.int32)[ends]
        data = memoryview(data).cast("B")
        return [data[x:y] == b" " + t.encode() for t, x, y in zip(texts, places[:-1], places[1:], strict=True)]

    def _digests(self, groups: Groups, a_ids: np.ndarray, b_ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        # Before an A token stand all earlier A tokens and the B tokens of earlier groups.
        a_place = np.arange(len(a_ids)) + np.repeat(groups.b_from, groups.a_to - groups.a_from)
        b_place = np.arange(len(b_ids)) + np.repeat(groups.a_to, groups.b_to - groups.b_from)
        codes[a_place], codes[b_place] = a_ids, b_ids
        codes[a_place[groups.a_to - 1]] += self.width
        codes[b_place[groups.b_to - 1]] += 2 * self.width
        _, places, data = self.written.take(pa.array(codes)).buffers()
        places, data = np.frombuffer(places, np.int32)[bounds], memoryview(data)
        return [hashlib.sha256(data[x : y - 1]).hexdigest() for x, y in zip(places[:-1], places[1:], strict=True)]

    def align(self, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
        """One row per text, as described by ``_ALIGNED``."""
        rows = [i for i, t in enumerate(texts) if t]
        some = [texts[i] for i in rows]
        ids = [[self.a.ids(" " + t) for t in some], self.b.ids(some)] if some else [[], []]
        same = [x and y for x, y in zip(*(self._same_bytes(some, ids[k], k) for k in (0, 1)), strict=True)] if some else []
        rows = np.array([i for i, ok in zip(rows, same, strict=True) if ok], dtype=np.int64)
        per_text = np.zeros((4, len(texts)), dtype=np.int64)  # n_a, n_b, n_groups, n_links
        digests, links, sizes = [""] * len(texts), [np.zeros(0, np.int64)] * 3, np.zeros(len(texts), np.int64)
        if len(rows):
            ids = [[x for x, ok in zip(part, same, strict=True) if ok] for part in ids]
            counts = np.array([[len(x) for x in part] for part in ids])
            a_ids, b_ids = (np.concatenate(part).astype(np.int64) for part in ids)
            starts = np.cumsum(counts[0]) - counts[0]
            groups = merge_ends(np.cumsum(self.lengths[0][a_ids]), np.cumsum(self.lengths[1][b_ids]), starts)
            text = np.searchsorted(starts, groups.a_from, "right") - 1
            sizes_linked = (groups.a_to - groups.a_from) * (groups.b_to - groups.b_from)
            totals = np.zeros(len(rows), np.int64)
            np.add.at(totals, text, sizes_linked)
            per_text[:, rows] = [*counts, np.bincount(text, minlength=len(rows)), totals]
            bounds = np.concatenate([[0], np.cumsum(counts.sum(axis=0))])
            for i, digest in zip(rows, self._digests(groups, a_ids, b_ids, bounds), strict=True):
                digests[i] = digest
            group, a, b, n = _group_links(groups, a_ids, b_ids)
            keys, place = np.unique((text[group] * self.width + a) * self.width + b, return_inverse=True)
            n = np.bincount(place, n, len(keys)).astype(np.int64)
            rest, b = np.divmod(keys, self.width)
            text, a = np.divmod(rest, self.width)
            links, sizes[rows] = [a, b, n], np.bincount(text, minlength=len(rows))
        kinds = {"a": pa.int32(), "b": pa.int32(), "n": pa.int64()}
        linked = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(links, kinds.values(), strict=True)], list(kinds))
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        columns = [pa.array(doc_ids, pa.int64()), *map(pa.array, per_text), pa.array(digests), pa.ListArray.from_arrays(ends, linked)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each document's tokens, groups and distinct links (A id, B id, how often) under both tokenizers.

    Special strings in a text are ordinary text. A text that is null or empty, or that a tokenizer
    doesn't give back byte for byte, has no tokens: its numbers are 0, its digest and links empty.
    Repeated rows give a row each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            for rows in text_slices(batch, "text", _BYTES_AT_ONCE):
                yield aligner.align(*(c.to_pylist() for c in rows.columns))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED)


def link_agreement(docs: DataFrame, a_path: str, b_path: str, shared: int = BROADCAST_ROWS) -> DataFrame:
    """``align_documents`` without the links, but with how common they are in the whole corpus.

    A pair of ids counts once for each document that links it. ``count_sum`` adds up the counts of
    a document's links, ``n_best`` is the number of its links whose count is the highest of their A id. The
    ``shared`` most common pairs go to all tasks; links of rarer pairs are joined by shuffling them.
    """
    aligned = written(align_documents(docs, a_path, b_path).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline("links"))
    counted = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    best = F.col("docs") == F.max("docs").over(Window.partitionBy("a"))
    pairs = written(counted.withColumn("best", best.cast("long")), "linked_ids")
    cut = frequency_cut(pairs, "docs", shared)
    common = F.broadcast(pairs.where(F.col("docs") >= cut))
    scored = links.join(common, ["a", "b"])
    if cut > 1:
        rare = links.join(common, ["a", "b"], "left_anti").join(pairs.where(F.col("docs") < cut), ["a", "b"])
        scored = scored.unionByName(rare)
    sums = scored.groupBy("row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")
    )
    joined = aligned.drop("links").join(sums, "row", "left").drop("row")
    return joined.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")})
