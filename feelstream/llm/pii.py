"""Personal data: finding it, and sanitising texts by how much their terms reveal.

Identifiers of a known form (e-mail and IP addresses, payment cards, phone numbers) are found by
patterns and checks. A word that keeps appearing next to one of them, such as its owner's name,
gives it away as well. How much is measured on the whole corpus: pointwise mutual information of
word and identifier, as a share of the identifier's own information content. Words above a share
are removed from the documents that hold the identifier; identifiers are generalised to their kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feelstream.llm.spans import match_spans, matches_in, replaced
from feelstream.llm.tables import broadcast_slices, same_row, written


@dataclass(frozen=True)
class Identifier:
    """A kind of identifier: its pattern, what else a match must fulfil, and a sign any text with one has."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    sign: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


# Repetitions are possessive, and a match may start inside a run of its characters only where the
# last match ended: nothing shorter could match there, and long runs are read once.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        "@",
    ),
    Identifier(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        ".",
    ),
    Identifier(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m)),
        "",
    ),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        "+",
    ),
)
TERM = "term"

_WORD = r"[\p{L}\p{N}]+"
_CONTEXT_CHARS, _CONTEXT_WORDS = 200, 5


def _found(text: Column, kind: Identifier) -> Column:
    return F.when(F.contains(text, F.lit(kind.sign)), matches_in(text, kind.pattern)).otherwise(
        F.array().cast("array<string>")
    )


def _words(text: Column) -> Column:
    return matches_in(F.lower(text), _WORD)


def _near(span: Column) -> Column:
    """The few words before and after a match."""
    before = F.reverse(_words(F.right(span["before"], F.lit(_CONTEXT_CHARS))))
    after = _words(F.left(span["after"], F.lit(_CONTEXT_CHARS)))
    return F.array_distinct(F.concat(F.slice(before, 1, _CONTEXT_WORDS), F.slice(after, 1, _CONTEXT_WORDS)))


def _with_kind(spans: Column, kind: str, rank: int) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            F.lit(rank).alias("rank"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            s["match"].alias("match"),
            _near(s).alias("near"),
        ),
    )


def _valid_spans(kind: Identifier, rank: int) -> Column:
    """Spans of the valid matches among those in the column named after the kind."""
    spans = match_spans(F.col("text"), kind.pattern, F.col(kind.kind))
    return _with_kind(F.filter(spans, lambda s: kind.valid(s["match"])), kind.kind, rank)


def identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans, content) of each row, as a written table.

    ``spans`` are ordered by kind, then start, and hold the words near each identifier.
    ``content`` is a hash of the smallest and the largest hash of three words in a row, in a text
    with spans: near copies mostly share it, different texts with the same common words don't.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *(_found(F.col("text"), k).alias(k.kind) for k in IDENTIFIERS))
    spans = F.flatten(F.array_compact(F.array(*(_valid_spans(k, rank) for rank, k in enumerate(IDENTIFIERS)))))
    rows = rows.select("doc_id", "text", spans.alias("spans"))
    rows = rows.withColumn("words", F.when(F.size("spans") > 0, _words(F.col("text"))))
    triples = F.transform("words", lambda w, k: F.xxhash64(w, F.get("words", k + 1), F.get("words", k + 2)))
    rows = rows.withColumn("triples", triples)
    content = F.xxhash64(F.array_min("triples"), F.array_max("triples"))
    return written(
        rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "spans", F.when(F.size("spans") > 0, content).alias("content")),
        "identifiers",
    )


def revealing_terms(
    docs: DataFrame, found: DataFrame, disclosure: float = 0.9, min_contexts: int = 3
) -> DataFrame:
    """(doc_id, text_hash, terms) of the documents with words that reveal one of their identifiers.

    ``found`` is ``identifiers(docs)``. A word counts as context of an identifier if it is one of
    the five words before or after it. It reveals the identifier if their mutual information is at
    least ``disclosure`` of the identifier's information content, seen in at least
    ``min_contexts`` documents that aren't copies of each other.
    """
    total = F.broadcast(docs.agg(F.count("*").alias("total")))  # one row
    held = found.select("doc_id", "text_hash", "content", F.explode("spans").alias("s")).select(
        "doc_id", "text_hash", "content", F.col("s.kind").alias("kind"), F.lower("s.match").alias("value"), "s.near"
    )
    row, entity = F.struct("doc_id", "text_hash"), ["kind", "value"]
    shared = (
        held.select(*entity, "content", row.alias("row"), F.explode("near").alias("term"))
        .where("not term rlike '^([0-9]+|[a-z])$'")
        .where(~F.col("term").isin(TERM, *(k.kind for k in IDENTIFIERS)))  # name a kind, not a person
        .groupBy(*entity, "term")
        .agg(F.count_distinct("content").alias("contexts"), F.count_distinct("row").alias("both"))
        .where(F.col("contexts") >= min_contexts)
    )
    of_entity = held.groupBy(*entity).agg(F.count_distinct(row).alias("with_entity"))
    near_any = held.select(row.alias("row"), F.explode("near").alias("term")).groupBy("term").agg(F.count_distinct("row").alias("with_term"))
    information = F.log(F.col("total") / F.col("with_entity"))
    mutual = F.log(F.col("both") * F.col("total") / (F.col("with_term") * F.col("with_entity")))
    reveals = F.try_divide(mutual, information) >= disclosure
    # A word is in at least as many documents as have it next to any identifier. Those that reveal
    # too little by that count alone, such as common words, needn't be counted in all texts.
    shared = shared.join(of_entity, entity).join(near_any, "term").crossJoin(total).where(reveals).drop("with_term")
    shared = written(shared, "contexts")
    every = docs.where("text is not null").select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    terms = shared.select("term").distinct()
    of_term = None
    for some in broadcast_slices(terms, "term"):
        counted = every.join(some, "term").groupBy("term").agg(F.count("*").alias("with_term"))
        of_term = counted if of_term is None else of_term.union(counted)
    revealing = shared.join(of_term, "term").where(reveals).select(*entity, "term")
    return held.join(revealing, entity).groupBy("doc_id", "text_hash").agg(F.collect_set("term").alias("terms"))


def _terms_pattern() -> Column:
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))


def personal_data(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (columns ``doc_id`` and ``text``).

    ``spans`` holds rank, start, end (exclusive, code points), kind, match and near, ordered by kind and
    start: the identifiers, then the terms that reveal them. ``terms`` defaults to those of
    ``docs`` itself. Null texts have no spans; repeated rows give a row each; other columns are
    ignored.
    """
    found = identifiers(docs)
    terms = written(revealing_terms(docs, found) if terms is None else terms, "terms")
    more = _with_kind(match_spans(F.col("text"), F.col("pattern"), F.col("matches")), TERM, len(IDENTIFIERS))
    told = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).alias("d")
        .join(terms.alias("t"), same_row("d", "t"))
        .select("d.doc_id", "d.text_hash", "text", _terms_pattern().alias("pattern"))
        .withColumn("matches", matches_in(F.col("text"), F.col("pattern")))
        .select("doc_id", "text_hash", more.alias("more"))
        .dropDuplicates(["doc_id", "text_hash"])
    )
    return (
        found.alias("d")
        .join(told.alias("t"), same_row("d", "t"), "left")
        .select("d.doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans"))
    )


def _masked(kind: Identifier) -> Column:
    """The text with the valid ones of its found matches replaced by their kind."""
    mask = F.lit(f"[{kind.kind.upper()}]")
    return replaced(F.col("text"), kind.pattern, F.col("\0found"), lambda m: F.when(kind.valid(m), mask).otherwise(m))


def sanitized(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """``docs`` with identifiers in ``text`` generalised to ``[KIND]`` and revealing terms removed.

    All columns and rows stay; null texts stay null.
    """
    terms = written(revealing_terms(docs, identifiers(docs)) if terms is None else terms, "terms")
    told = terms.select(F.col("doc_id"), F.col("text_hash"), _terms_pattern().alias("pattern"))
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.xxhash64("d.text") == F.col("t.text_hash"))
    rows = docs.alias("d").join(told.alias("t"), same, "left").select(*columns, F.col("t.pattern").alias("\0pattern"))
    for kind in IDENTIFIERS:
        rows = rows.withColumn("\0found", _found(F.col("text"), kind)).withColumn("text", _masked(kind))
    # Terms come last: an identifier may hold one, and must still be found.
    removed = F.regexp_replace("text", F.col("\0pattern"), F.lit(f"[{TERM.upper()}]"))
    rows = rows.withColumn("text", F.when(F.col("\0pattern").isNull(), F.col("text")).otherwise(removed))
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns))
