"""Positions of regular-expression matches, with built-in functions only.

A text is cut at the matches: the pieces between them and the matches themselves alternate, so
running totals of their lengths give every match's place in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _scan(values: Column, start: Column) -> Column:
    """``start`` followed by its running totals over ``values``."""
    return F.aggregate(
        values, F.array(start), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x))
    )


def running_totals(values: Column) -> Column:
    """Inclusive running totals of an int array that isn't empty.

    Appending to an array copies it, so the totals are made in blocks: those of each block on
    top of the totals of all blocks before it.
    """

    def total(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x))
        before = F.slice(_scan(sums, F.lit(0)), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda b, at: F.slice(_scan(b, at), 2, _BLOCK)))

    def split(all_values: Column) -> Column:
        last = F.floor((F.size(all_values) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(all_values, b * _BLOCK + 1, _BLOCK))

    return let(let(values, split), total)


def matches_in(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """All leftmost non-overlapping matches of a pattern, or one of its groups."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def match_spans(text: Column, pattern: str | Column, matches: Column) -> Column:
    """Where ``matches``, which ``matches_in`` found with ``pattern``, lie in ``text``.

    An array of start, end (exclusive), match, and the text between the match and its neighbours,
    ``before`` and ``after``; null if there are no matches.
    """

    def spans(gaps: Column) -> Column:
        placed = F.zip_with(
            matches, gaps, lambda m, g: F.struct(m.alias("match"), g.alias("before"), (F.length(m) + F.length(g)).alias("size"))
        )
        # The last gap has no match.
        return let(F.slice(placed, 1, F.size(matches)), lambda some: F.zip_with(
            F.zip_with(some, running_totals(F.transform(some, lambda s: s["size"])), _ending_at),
            F.slice(gaps, 2, F.size(matches)),
            lambda s, after: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), s["before"].alias("before"), after.alias("after")),
        ))

    return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), spans))


def _ending_at(span: Column, end: Column) -> Column:
    start = end - F.length(span["match"])
    return F.struct(start.alias("start"), end.alias("end"), span["match"].alias("match"), span["before"].alias("before"))


def replaced(text: Column, pattern: str, matches: Column, becomes: Callable[[Column], Column]) -> Column:
    """``text`` with each of its ``matches`` of ``pattern`` turned into ``becomes(match)``."""
    # The gap after the last match has no match of its own.
    pieces = F.zip_with(
        F.split(text, pattern, -1), matches, lambda gap, m: F.when(m.isNull(), gap).otherwise(F.concat(gap, becomes(m)))
    )
    return F.when(F.size(matches) > 0, F.array_join(pieces, "")).otherwise(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order of the array."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
