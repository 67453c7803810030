"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a fixed random vector of +1 and -1. A trigram's vector binds (multiplies) its
letters' vectors, each permuted by its place; a text's vector bundles (adds) those of all its
trigrams. A language's prototype bundles the vectors of sample texts. A text gets the language
whose prototype has the largest cosine with it, both taken relative to the mean of the
prototypes, which holds what all languages share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 1024
UNKNOWN = "und"
_LETTER_BITS = 20
_LETTERS_AT_ONCE = 4_000_000


@dataclass
class Encoder:
    """Turns texts into vectors; keeps the vectors of the letters it has met."""

    dimensions: int = DIMENSIONS
    letters: list[np.ndarray] = field(default_factory=list)
    number: np.ndarray = field(default_factory=lambda: np.full(0x110000, -1, dtype=np.int32))

    def __post_init__(self) -> None:
        self._add(0x20)  # all that isn't a letter

    def _add(self, code: int) -> None:
        signs = np.random.default_rng(code).integers(0, 2, self.dimensions, dtype=np.int8) * 2 - 1
        self.number[code] = len(self.letters)
        self.letters.append(np.stack([np.roll(signs, shift) for shift in (2, 1, 0)]).astype(np.int8))

    def _numbers(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        numbers = self.number[codes]
        if (numbers < 0).any():
            for code in np.unique(codes[numbers < 0]).tolist():
                if chr(code).isalpha():
                    self._add(code)
                else:
                    self.number[code] = 0
            numbers = self.number[codes]
        blank = numbers == 0
        return numbers[~(blank & np.concatenate([[False], blank[:-1]]))].astype(np.int64)

    def vector(self, text: str | None) -> np.ndarray | None:
        """The bundled trigrams of a whole text, or None if it has no letter."""
        total = np.zeros(self.dimensions)
        found = False
        for at in range(0, len(text or ""), _LETTERS_AT_ONCE):
            numbers = self._numbers(f" {text[at : at + _LETTERS_AT_ONCE]} ")
            if not numbers.any():
                continue
            found = True
            grams = (numbers[:-2] << 2 * _LETTER_BITS) | (numbers[1:-1] << _LETTER_BITS) | numbers[2:]
            grams, counts = np.unique(grams, return_counts=True)
            table = np.stack(self.letters)
            mask = (1 << _LETTER_BITS) - 1
            for k in range(0, len(grams), 4096):
                g = grams[k : k + 4096]
                bound = table[g >> 2 * _LETTER_BITS, 0] * table[(g >> _LETTER_BITS) & mask, 1] * table[g & mask, 2]
                total += counts[k : k + 4096].astype(np.float32) @ bound.astype(np.float32)
        return total if found else None


@dataclass(frozen=True)
class Prototypes:
    """Learned languages with their centred unit vectors."""

    languages: list[str]
    vectors: np.ndarray
    mean: np.ndarray

    def closest(self, vector: np.ndarray | None) -> tuple[str, float]:
        """The best language and its cosine, at least 0; ties go to the first in name order."""
        if vector is None or not self.languages:
            return UNKNOWN, 0.0
        centred = vector / np.linalg.norm(vector) - self.mean if vector.any() else -self.mean
        length = np.linalg.norm(centred)
        cosines = self.vectors @ centred / length if length else np.zeros(len(self.languages))
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best])))


def learn_prototypes(labelled: DataFrame, per_language: int = 3000) -> Prototypes:
    """Prototypes from the columns ``text`` and ``lang`` of ``labelled``.

    Of each language about ``per_language`` rows are used, drawn by a hash of the text; rows with
    null text or language, and texts without letters, are left out. The driver receives one
    vector per language and task.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = F.least(F.lit(1.0), F.lit(float(per_language)) / F.count("*"))
    shares = rows.groupBy("lang").agg(share.alias("share"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    tasks = 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                vector = encoder.vector(text.as_py())
                if vector is not None and vector.any():
                    sums[lang] = sums.get(lang, 0) + vector / np.linalg.norm(vector)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"],
        )

    # One row per language: the texts stay where they are until the sample is drawn.
    sample = rows.join(F.broadcast(shares), "lang").where(drawn).select("text", "lang").repartition(tasks)
    sums: dict[str, np.ndarray] = {}
    for lang, vector in sorted(map(tuple, sample.mapInArrow(run, "lang string, vector array<double>").collect())):
        sums[lang] = sums.get(lang, 0) + np.array(vector)
    if not sums:
        return Prototypes([], np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS))
    units = np.stack([v / np.linalg.norm(v) for v in sums.values()])
    mean = units.mean(0) if len(units) > 1 else np.zeros(DIMENSIONS)
    centred = units - mean
    return Prototypes(list(sums), centred / np.linalg.norm(centred, axis=1, keepdims=True), mean)


def identify(docs: DataFrame, prototypes: Prototypes, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the language of its column ``text`` and a score from 0 to 1, under ``names``.

    Null texts and texts without letters get ``und`` and 0. Columns of ``docs`` with these two
    names are replaced; all others stay.
    """
    kept = [c for c in docs.columns if c.lower() not in names]
    place = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder()
        for batch in batches:
            found = [prototypes.closest(encoder.vector(t.as_py())) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*kept, *names],
            )

    rows = docs.select(*kept)
    added = [T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))
