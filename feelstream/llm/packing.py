"""Packing tokenized documents into training sequences with the sum-of-squares rule.

Only a document's last piece can be shorter than a sequence, so at most one piece per document
needs a place. Each is put where the sum over all gaps of (open sequences with that gap)^2
becomes smallest, which keeps every size of gap rare and so finds most gaps a partner.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feelstream.llm.tables import text_slices, written

END_ID = 1
# A full stop or comma after a word is a piece of its own; cut off, it leaves fewer different words.
_WORD_END = r"([\p{L}\p{N}])([.,]+)(\s|$)"
_KNOWN_WORDS = 200_000
_TEXTS_AT_ONCE = 500
# Text that a task takes apart at once.
_BYTES_AT_ONCE = 8_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that drop white space before they look for pieces.

    Each different word of a batch is encoded once; the ids of recent words are kept.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content.lower()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(special) or r"[^\s\S]"
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _word_ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.recent.get, words))
        late = [k for k, ids in enumerate(found) if ids is None]
        for k in late:
            found[k] = self.older.get(words[k])
        new = [k for k in late if found[k] is None]
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            coded = self.tokenizer.encode_batch_fast([words[k] for k in some], add_special_tokens=False)
            for k, e in zip(some, coded, strict=True):
                found[k] = array("I", e.ids).tobytes()
        if len(self.recent) > _KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
        self.recent.update((words[k], found[k]) for k in late if len(words[k]) < 64)
        return found

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit numbers; null texts have none."""
        texts = pc.fill_null(texts, "")
        plain = pc.ascii_lower(texts)
        # Special strings are found before the tokenizer lowers case: capitals make them ordinary text.
        plain = pc.if_else(pc.match_substring_regex(plain, self.special), texts, plain)
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, _WORD_END, r"\1 \2\3"))
        coded = words.flatten().dictionary_encode()
        known = self._word_ids(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        places = np.cumsum(lengths) - lengths
        known = np.frombuffer(b"".join(known), dtype="<u4")
        numbers, bounds = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            some = bounds[at : at + _TEXTS_AT_ONCE + 1]
            here = numbers[some[0] : some[-1]]
            ends = np.concatenate([[0], np.cumsum(lengths[here])])
            ids = known[np.repeat(places[here] - ends[:-1], lengths[here]) + np.arange(ends[-1])]
            for first, last in zip(some[:-1] - some[0], some[1:] - some[0], strict=True):
                yield ids[ends[first] : ends[last]]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, so that a worker's later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096) -> DataFrame:
    """Each document's token ids, with ``END_ID`` after them, cut into pieces of ``capacity``.

    One row per piece: its place in the document, its length and the CRC-32 of its ids. A null
    text counts as empty and gives one piece that holds only ``END_ID``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in (some for batch in batches for some in text_slices(batch, "text", _BYTES_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.ids(batch.column(1)), strict=True):
                data = memoryview(ids.tobytes() + END_ID.to_bytes(4, "little"))
                for k, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for lengths from 1 to ``capacity``."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by gap
    count = np.zeros(capacity + 1, dtype=np.int64)  # how many there are of each gap
    opened = 0
    # Long pieces first: the short ones are then left to fill what remains.
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # What the sum of squares changes by, for each gap that is large enough: one sequence
        # less with that gap, one more with what remains of it.
        at_gap = count[size:]
        change = 2 * count[: capacity + 1 - size] + 1
        change[0] = 0  # a filled sequence has no gap
        if capacity > size:
            fresh = int(change[-1])  # a new sequence
            change = np.where(at_gap > 0, change - 2 * at_gap + 1, fresh + 1)
            best = int(np.argmin(change))
            reuse = change[best] <= fresh
        else:
            reuse = False
        if reuse:
            gap = best + size
            number = waiting[gap].pop()
            count[gap] -= 1
        else:
            gap, number, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            waiting[gap - size].append(number)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, pieces_per_task: int = 100_000) -> DataFrame:
    """``pieces`` (as from ``token_pieces``) with ``sequence_id`` and ``offset``.

    Pieces are dealt by hash into groups of about ``pieces_per_task`` that are packed apart, so
    the work spreads and only each group's last few sequences stay open. An empty table gives an
    empty result; repeated rows are packed like any others.
    """
    pieces = written(pieces, "pieces")
    groups = max(1, round(pieces.count() / pieces_per_task))
    schema = f"{PIECES}, sequence_id long, offset long"

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="group").sort_values(["doc_id", "piece"], ignore_index=True)
        number, offset = place(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=number * groups + int(key[0]), offset=offset)

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(run, schema)
