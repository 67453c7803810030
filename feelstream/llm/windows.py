"""Packing tokenized documents into context windows by best-fit decreasing.

Documents longer than a window are first cut into full windows. What remains of each document is
placed, longest first, in the open window with the least room that still suffices; a segment tree
over the possible amounts of room finds it. Windows that keep some room are then filled with
tokens cut from the emptiest ones, so that padding is left nowhere.

Every task packs the documents it reads, some millions of tokens at a time: nothing is shuffled,
memory is bounded, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.llm.bytelevel import byte_level_tokenizer

END_ID = 1
# Tokens that a task holds and packs at once: 32 MB of ids.
TOKENS_AT_ONCE = 8_000_000
_ROWS_OUT = 5_000

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """``length`` tokens of document number ``doc``, from its token ``start`` on."""

    doc: int
    start: int
    length: int


class RoomTree:
    """Which amounts of room, from 1 to ``capacity``, some open window has."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)  # windows below each node; leaf r stands for room r

    def add(self, room: int, change: int = 1) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node //= 2

    def tightest(self, size: int) -> int:
        """The least room of at least ``size``, or 0 if no window has that much."""
        node = size + self.leaves
        if not self.count[node]:
            # Up to the first subtree on the right that has a window, then down on its left side.
            while node > 1 and (node % 2 or not self.count[node + 1]):
                node //= 2
            if node <= 1:
                return 0
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows of whole ``pieces``, none of which is longer than ``capacity``."""
    tree, windows = RoomTree(capacity), []
    open_windows: list[list[int]] = [[] for _ in range(capacity + 1)]
    for piece in sorted(pieces, key=lambda p: -p.length):
        room = tree.tightest(piece.length)
        if room:
            tree.add(room, -1)
            number = open_windows[room].pop()
            windows[number].append(piece)
        else:
            room, number = capacity, len(windows)
            windows.append([piece])
        if room > piece.length:
            tree.add(room - piece.length)
            open_windows[room - piece.length].append(number)
    return windows


def _used(window: list[Piece]) -> int:
    return sum(p.length for p in window)


def fill_rooms(windows: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """The same tokens in windows that are full, or hold a power of two of tokens.

    Such lengths need no padding. Tokens move from the emptiest windows to the fullest ones that
    have room; at most one piece is cut for each window filled. What the last window holds goes
    into windows of 1024, 512, ... tokens.
    """
    full = [w for w in windows if _used(w) == capacity]
    rest = sorted((w for w in windows if _used(w) < capacity), key=_used)
    low, high = 0, len(rest) - 1
    while low < high:
        source, target = rest[low], rest[high]
        room = capacity - _used(target)
        while room and source:
            piece = source.pop()
            moved = min(room, piece.length)
            target.append(Piece(piece.doc, piece.start + piece.length - moved, moved))
            if moved < piece.length:
                source.append(Piece(piece.doc, piece.start, piece.length - moved))
            room -= moved
        low += not source
        high -= not room
    full += rest[high + 1 :]
    last = rest[low] if low <= high else []
    while last:
        room = 1 << (_used(last).bit_length() - 1)
        window = []
        while room:
            piece = last.pop(0)
            moved = min(room, piece.length)
            window.append(Piece(piece.doc, piece.start, moved))
            if moved < piece.length:
                last.insert(0, Piece(piece.doc, piece.start + moved, piece.length - moved))
            room -= moved
        full.append(window)
    return full


def plan_windows(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Windows for documents of the given numbers of tokens."""
    whole = [[Piece(i, at, capacity)] for i, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    tails = [Piece(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    return whole + fill_rooms(best_fit_decreasing(tails, capacity), capacity)


def pack_windows(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, tokens_at_once: int = TOKENS_AT_ONCE
) -> DataFrame:
    """Every document's tokens, each followed by ``END_ID``, as pieces placed in windows.

    One row per piece: where it starts in its document, its length, the document's tokens, the
    window (``sequence_id``), the place there (``offset``) and the ids, 4 little-endian bytes each.
    Windows have no gaps and hold ``capacity`` tokens or a power of two. A null or empty text gives one
    piece with only ``END_ID``; repeated rows are packed like any others, null ids stay null, an
    empty table gives no rows, and columns other than ``doc_id`` and ``text`` are ignored. Numbers
    of windows depend on how the rows are split over tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(tokenizer_path)
        number = TaskContext.get().partitionId() << 40

        def packed(doc_ids: list[int | None], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = []
            for window in plan_windows([len(x) for x in ids], capacity):
                offset = 0
                for doc, start, length in window:
                    part = ids[doc][start : start + length].tobytes()
                    rows.append((doc_ids[doc], start, length, len(ids[doc]), number, offset, part))
                    offset += length
                number += 1
            for at in range(0, len(rows), _ROWS_OUT):
                *numbers, parts = zip(*rows[at : at + _ROWS_OUT], strict=True)
                columns = [*(pa.array(c, pa.int64()) for c in numbers), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(tokenizer.ids(text or ""), np.uint32(END_ID)))
                held += len(ids[-1])
                if held >= tokens_at_once:
                    yield from packed(doc_ids, ids)
                    doc_ids, ids, held = [], [], 0
        yield from packed(doc_ids, ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
