"""Class-id to emotion-name mapping as a native expression (no Python UDF)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feelstream.schemas import EMOTION_NAMES


def name_emotion(class_id: Column, names: Sequence[str] = EMOTION_NAMES) -> Column:
    """Name of an integral class id in 0..len(names)-1; null for anything else, never an error."""
    as_int = class_id.cast("int")
    return F.when(
        class_id.isNotNull() & (class_id.cast("double") == as_int.cast("double")),
        F.get(F.array(*[F.lit(n) for n in names]), as_int),
    )


def emotion_sql(prediction: str, names: Sequence[str] = EMOTION_NAMES) -> str:
    """The same mapping as a SQL expression, for stages saved with a model."""
    arr = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    return f"get(array({arr}), CAST({prediction} AS INT))"
