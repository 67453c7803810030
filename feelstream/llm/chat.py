"""Chat formatting: conversations as training windows within a token budget.

Prefix sums of the turns' tokens decide which turns make up a window; a window always holds whole
turns. It starts with the conversation's system turn and a few repeated turns of history, which
aren't trained on again: the loss mask covers every assistant text exactly once.

A turn is written as ``### role: text</turn>`` and a line feed. A backslash before a sign inside
roles and texts keeps these control strings from occurring there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feelstream.llm.spans import let, running_totals

END = "</turn>\n"
END_TOKENS = 4  # "</", "turn", ">" and the line feed


def _escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.regexp_replace(text, "(?<=#)#", r"\\#")


def unescaped(text: Column) -> Column:
    """A text or role as it was before formatting."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _estimated_tokens(text: Column) -> Column:
    return F.ceil(F.length(text) / 4) + F.octet_length(text) - F.length(text)


def format_conversations(
    turns: DataFrame, budget: int = 2048, history_tokens: int = 256, history_turns: int = 2, tokens: str | None = None
) -> DataFrame:
    """(conv_id, first_turn, text, repeated, loss): one row per window of a conversation.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by
    ``turn`` (nulls first), then role and text. Null roles and texts count as empty, a null
    ``conv_id`` is a conversation of its own, repeated rows are turns like any others, and other
    columns are ignored. ``tokens`` names a column with the number of tokens of each text. Without it
    four ASCII characters count as a token, and others nearly as many as they have bytes in UTF-8.

    ``first_turn`` is the place of the window's first new turn in the conversation, ``repeated``
    the number of turns before it in ``text``, ``loss`` the spans (start, end; code points) of the
    assistant texts to train on. Only a window with a turn of over half the budget left beside the
    system turn and history can exceed the budget; no text is cut. A system turn of over half the
    budget stands in the first window alone, since repeating it would leave no room for turns.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    up_to = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col(tokens) if tokens else F.lit(None).cast("long")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), known.alias("known")
    )
    head = F.concat(F.lit("### "), F.replace(_escaped(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    rows = rows.select(
        "conv_id", "turn", "role", "text", "known", head.alias("head"), _escaped(F.col("text")).alias("body"), F.row_number().over(in_order).alias("place")
    )
    size = _estimated_tokens(F.col("head")) + END_TOKENS + F.coalesce("known", _estimated_tokens(F.col("body")))
    is_system = (F.col("place") == 1) & (F.lower("role") == "system")
    rows = rows.withColumn("tokens", size)
    repeatable = is_system & (F.col("tokens") <= budget / 2)
    first = F.first(F.when(repeatable, F.struct("head", "body", "tokens")), ignorenulls=True).over(up_to)
    rows = rows.withColumn("total", F.sum("tokens").over(up_to)).withColumn("system", first)
    # Turns whose totals fall into the same step add up to less than the step and one more turn. So the
    # step is what a window has left beside the longest turn. Turns over half of that room get windows of their own.
    rows = rows.withColumn("room", F.greatest(F.lit(2), budget - history_tokens - F.coalesce("system.tokens", F.lit(0))))
    long_turn = F.col("tokens") > F.col("room") / 2
    longest = F.max(F.when(~long_turn, F.col("tokens"))).over(Window.partitionBy("conv_id"))
    rows = rows.withColumn("step", F.col("room") - F.coalesce(longest, F.lit(0))).withColumn("long_turns", F.count_if(long_turn).over(up_to))
    unit = F.struct(F.floor(F.col("total") / F.col("step")), "long_turns", long_turn)
    rows = rows.withColumn("unit", unit)
    starts = F.coalesce(F.lag("unit").over(in_order) != F.col("unit"), F.lit(True))
    rows = rows.withColumn("starts", starts).withColumn(
        "first_turn", F.last(F.when(F.col("starts"), F.col("place")), ignorenulls=True).over(up_to)
    )
    uses = [F.struct("first_turn", F.lit(False).alias("again"))]
    for ahead in range(1, history_turns + 1):
        later = F.lead(F.struct("starts", "place", "total", "tokens"), ahead).over(in_order)
        between = later["total"] - later["tokens"] - F.col("total") + F.col("tokens")
        uses.append(
            F.when(
                later["starts"] & (between <= history_tokens) & ~is_system,
                F.struct(later["place"].alias("first_turn"), F.lit(True).alias("again")),
            )
        )
    piece = F.struct(
        "place",
        "use.again",
        F.concat("head", "body", F.lit(END)).alias("text"),
        F.length("head").alias("skip"),
        F.length("body").alias("size"),
        (~F.col("use.again") & (F.lower("role") == "assistant")).alias("learn"),
    )
    # The window's first turn brings the system turn along, unless it is in the window itself.
    system = F.when(
        (F.col("place") == F.col("use.first_turn")) & (F.col("place") > 1) & F.col("system").isNotNull(),
        F.struct(
            F.lit(0).alias("place"),
            F.lit(True).alias("again"),
            F.concat("system.head", "system.body", F.lit(END)).alias("text"),
            F.lit(0).alias("skip"),
            F.lit(0).alias("size"),
            F.lit(False).alias("learn"),
        ),
    )
    placed = rows.withColumn("uses", F.array_compact(F.array(*uses))).select("*", F.explode("uses").alias("use"))
    windows = (
        placed.select("conv_id", "use.first_turn", F.explode(F.array_compact(F.array(piece, system))).alias("piece"))
        .groupBy("conv_id", "first_turn")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    )
    ends = running_totals(F.transform("pieces", lambda p: F.length(p["text"])))

    def span(p: Column, end: Column) -> Column:
        start = end - F.length(p["text"]) + p["skip"]
        return F.when(p["learn"], F.struct(start.alias("start"), (start + p["size"]).alias("end")))

    return windows.select(
        "conv_id",
        "first_turn",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        F.size(F.filter("pieces", lambda p: p["again"])).alias("repeated"),
        F.array_compact(F.zip_with("pieces", ends, span)).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns`` (role and text of the new turns) and ``learned`` (the texts under the loss mask)."""

    def turn(part: Column) -> Column:
        return let(
            F.regexp_extract_all(part, F.lit(r"(?s)^### ((?:[^\\:]|\\.)*+): "), F.lit(1)),
            lambda role: F.struct(
                unescaped(role[0]).alias("role"), unescaped(F.substring(part, F.length(role[0]) + 7, F.length(part))).alias("text")
            ),
        )

    parts = F.split("text", END)  # the last part is what follows the last turn: nothing
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))
    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("*", F.transform(new, turn).alias("turns"), learned.alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn; ``loss_sha256`` all
    text under the loss mask.
    """
    windows = read_back(format_conversations(turns))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = windows.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.struct("first_turn", F.size("turns").alias("n"), joined.alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id",
        F.aggregate("parts.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_turns"),
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
