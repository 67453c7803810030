"""Credentials in documents, found through a trigram index.

From each rule's regular expression follows which three-letter strings a matching text must have.
The index lists, for each of these trigrams, the documents that have it; intersecting the lists
leaves the candidates of a rule, and only they are searched. Rules from which no trigram follows
search every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelstream.llm.spans import match_spans, matches_in
from feelstream.llm.tables import same_row, written


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; of group ``group`` at least ``least`` characters must be there."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # Shorter runs would be dropped anyway, so they aren't matched at all.
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_MOST_STRINGS = 100
_NO_SPANS = "cast(array() as array<struct<start:int,rank:int,end:int,kind:string,size:int>>) as spans"


def _strings(parsed) -> set[str] | None:
    """All strings that a part of a pattern stands for, lower-cased, if they are few."""
    found = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            more = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            more = _strings(value[-1])
        elif kind is op.BRANCH:
            each = [_strings(b) for b in value[1]]
            more = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            more = _strings(value[2])
            more = more if more is None else more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams, one of which every matching text has in full.

    An empty list means that nothing follows from the pattern.
    """
    needs, run = {frozenset()}, {""}

    def take() -> set[frozenset[str]]:
        return {n | {s[k : k + 3] for k in range(len(s) - 2)} for n in needs for s in run}

    for part in _parser.parse(pattern):
        more = _strings([part])
        if more is None or len(run) * len(more) > _MOST_STRINGS:
            needs, run = take(), {""}
        else:
            run = {a + b for a, b in product(run, more)}
    needs = take()
    return [] if frozenset() in needs else sorted((n for n in needs if not any(o < n for o in needs)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id, text_hash): which documents have which of the given trigrams, in either case."""
    rows = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
    there = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return rows.select(F.explode(there).alias("trigram"), "doc_id", "text_hash")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, text_hash, kinds): documents in which the trigram lists of a query meet, and its kinds."""

    def has(needs: frozenset[str]) -> Column:
        return reduce(Column.__and__, (F.array_contains("trigrams", t) for t in sorted(needs)))

    kinds = [F.when(reduce(Column.__or__, map(has, query)), F.lit(kind)) for kind, query in queries.items()]
    return (
        index.groupBy("doc_id", "text_hash")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", "text_hash", F.array_compact(F.array(*kinds)).alias("kinds"))
        .where("size(kinds) > 0")
    )


def _rule_spans(rank: int, rule: Rule) -> Column:
    """Spans of a rule's long enough matches, which are in the column named after its kind."""
    text, found = F.col("text"), F.col(rule.kind)
    parts = matches_in(text, rule.pattern, rule.group) if rule.group else found
    spans = F.zip_with(
        match_spans(text, rule.pattern, found),
        parts,
        lambda s, part: F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.length(part).alias("size"),
        ),
    )
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: s["size"] >= rule.least))


def _search(rows: DataFrame, rules: list[tuple[int, Rule]], wanted: Callable[[Rule], Column]) -> DataFrame:
    """(doc_id, text_hash, spans) for rows with a ``text``; a rule is tried where ``wanted`` holds."""
    none = F.array().cast("array<string>")
    matches = [F.when(wanted(r), matches_in(F.col("text"), r.pattern)).otherwise(none).alias(r.kind) for _, r in rules]
    spans = F.array_compact(F.array(*(_rule_spans(rank, r) for rank, r in rules)))
    return rows.select("*", *matches).select("doc_id", "text_hash", F.flatten(spans).alias("spans"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (columns ``doc_id`` and ``text``).

    ``spans`` holds start, rank, end (exclusive, code points), kind and size, ordered by start and
    then by the rules' order. Matches of a rule are leftmost and don't overlap; those that are too
    short are dropped. Null texts have no spans; repeated rows give a row each; other columns are
    ignored.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    ranked = list(enumerate(rules))
    indexed = [(k, r) for k, r in ranked if queries[r.kind]]
    scanned = [(k, r) for k, r in ranked if not queries[r.kind]]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    result = _search(rows, scanned, lambda r: F.lit(True)) if scanned else rows.selectExpr("doc_id", "text_hash", _NO_SPANS)
    if indexed:
        used = {r.kind: queries[r.kind] for _, r in indexed}
        trigrams = sorted({t for query in used.values() for needs in query for t in needs})
        to_search = written(candidates(postings(docs, trigrams), used), "candidates")
        texts = rows.alias("d").join(to_search.alias("c"), same_row("d", "c")).select("d.*", "kinds")
        more = _search(texts, indexed, lambda r: F.array_contains("kinds", r.kind)).dropDuplicates(["doc_id", "text_hash"])
        both = F.when(F.col("m.spans").isNull(), F.col("r.spans")).otherwise(F.concat("r.spans", "m.spans"))
        result = result.alias("r").join(more.alias("m"), same_row("r", "m"), "left").select("r.doc_id", both.alias("spans"))
    return result.select("doc_id", F.array_sort("spans").alias("spans"))
