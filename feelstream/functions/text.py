"""Token expressions matching the classifier's text stages, as built-in array functions."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates tokens: space, tab, line feed, vertical tab, form feed, carriage return.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]+"


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 words)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def tokens(text: Column) -> Column:
    """Lower-cased whitespace tokens with punctuation attached; empty pieces dropped."""
    # Each letter by itself: lower() alone looks at a sigma's neighbours and splits a dotted I.
    lowered = F.lower(F.translate(text, "Σİ", "σi"))
    return F.filter(F.split(lowered, TOKEN_SEPARATOR), lambda t: t != "")


def kept_tokens(token_array: Column, stop_words: list[str] | None = None) -> Column:
    """Tokens that are not stop words (compared lower-cased), order and repeats kept."""
    words = english_stop_words() if stop_words is None else stop_words
    return F.filter(token_array, lambda t: ~F.lower(t).isin(words))
