"""Licence texts and notices in documents, by the Dice coefficient over word bigrams.

Texts are compared as lower-case words, whatever stands between them. A passage is a stretch of a
document whose bigrams nearly all occur in a template. Places are compared only for the templates
of which a document has enough different bigrams.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feelstream.llm.tables import same_row, written

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation{which}"
)
_GNU_NAMES = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_VERSIONS = ("; either version {v} of the License, or (at your option) any later version.", "; version {v} of the License.", ", version {v}.")
_CC_NAMES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
_SHORT_NAMES = (
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)

# Notices by SPDX identifier: one line, or the characteristic paragraphs of short licences. Versions
# and close relatives stand side by side, so that the best match decides between them.
NOTICES = (
    *((k, f"{how} under the {name}.") for k, name in _SHORT_NAMES for how in ("Released", "Licensed")),
    *((k, f"This work is licensed under the GNU {name}, version {v}.") for k, name, v in _GNU_NAMES),
    *((k, _GNU.format(name=name, which=which.format(v=v))) for k, name, v in _GNU_NAMES for which in _GNU_VERSIONS),
    *((f"CC-{k}-{v}", f"Licensed under CC {k} {v}.") for k, _ in _CC_NAMES for v, _ in _CC_VERSIONS),
    *(
        (f"CC-{k}-{v}", f"This work is licensed under a Creative Commons {name} {v} {where} License.")
        for k, name in _CC_NAMES for v, where in _CC_VERSIONS
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
# Full texts, one file for each SPDX identifier.
TEXTS = tuple((p.stem, p.read_text(encoding="utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))
TEMPLATES = NOTICES + TEXTS

_PASSAGES = "array<struct<license:string,dice:double,first_word:int,last_word:int>>"
_RANKED = "array<struct<order:bigint,license:string,first_word:int,last_word:int,dice:double>>"
# Lengths of the windows that are scored, as shares of the template's.
_STRETCH = (0.8, 0.9, 1.0, 1.1, 1.25)


def _words() -> Column:
    return F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")


def _bigrams(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``text``) once for each pair of neighbouring words, with its place and hash."""
    placed = rows.withColumn("words", _words()).drop("text").select("*", F.posexplode("words").alias("place", "word"))
    following = F.get("words", F.col("place") + 1)
    return placed.where(following.isNotNull()).withColumn("bigram", F.xxhash64("word", following)).drop("words", "word")


def _likely(rows: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """(doc_id, text_hash, likely): the templates of which a row has enough different bigrams for a passage."""
    words = rows.select("doc_id", "text_hash", _words().alias("words")).where(F.size("words") > 1)
    pairs = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1), lambda a, b: F.xxhash64(a, b))
    found = words.select("doc_id", "text_hash", F.explode(F.array_distinct(pairs)).alias("bigram")).join(known, "bigram")
    # A passage shares at least this part of the template; each different bigram it lacks costs one or more.
    needed = F.col("different") - F.col("size") * (1 - least / (2 - least)) - 1e-6
    return (
        found.groupBy("doc_id", "text_hash", "template", "size", "different")
        .agg(F.count("*").alias("here"))
        .where(F.col("here") >= needed)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("template").alias("likely"))
    )


def _runs(hits: DataFrame, row: list[str], least: float) -> DataFrame:
    """Shared bigrams close to each other, from the first to the last."""
    # Changed words leave gaps between a passage's shared bigrams, as many as the bound allows.
    gap = F.least(F.lit(10), F.floor(F.col("size") * (1 - least) + 1e-9)) + 1
    in_order = Window.partitionBy(*row).orderBy("place")
    hits = hits.withColumn("new", F.coalesce(F.col("place") - F.lag("place").over(in_order) > gap, F.lit(True)).cast("int"))
    hits = hits.withColumn("passage", F.sum("new").over(in_order))
    return (
        hits.groupBy(*row, "passage", "bigram", "uses")
        .agg(F.count("*").alias("here"), F.min("place").alias("first"), F.max("place").alias("last"))
        .groupBy(*row, "passage")
        .agg(F.sum(F.least("here", "uses")).alias("shared"), F.min("first").alias("first"), F.max("last").alias("last"))
        .select(*row, "shared", "first", "last")
    )


def _windows(hits: DataFrame, row: list[str]) -> DataFrame:
    """Windows of about the template's length, which tell repeated notices apart.

    A bigram that the template uses n times counts for a window if the n-th one before it lies
    outside. So each counts for one range of window starts, and a running sum over the ranges'
    ends gives the shared bigrams of every window.
    """
    same = hits.groupBy(*row, "bigram", "uses").agg(F.sort_array(F.collect_list("place")).alias("places"))
    before = F.transform("places", lambda p, k: F.struct(p.alias("place"), F.coalesce(F.get("places", k - F.col("uses").cast("int")), F.lit(-1)).alias("before")))
    lengths = F.array_distinct(F.array(*(F.greatest(F.round(F.col("size") * s), F.lit(1)).cast("int") for s in _STRETCH)))
    counted = same.select(*row, F.inline(before)).withColumn("length", F.explode(lengths))
    start = F.greatest("before", F.col("place") - F.col("length")) + 1
    ends = F.array(F.struct(start.alias("first"), F.lit(1).alias("change")), F.struct((F.col("place") + 1).alias("first"), F.lit(-1).alias("change")))
    changes = counted.select(*row, "length", F.inline(ends)).groupBy(*row, "length", "first").agg(F.sum("change").alias("change"))
    of_length = Window.partitionBy(*row, "length")
    shared = F.sum("change").over(of_length.orderBy("first"))
    last = F.least(F.col("first") + F.col("length"), F.max("first").over(of_length)) - 1  # nothing is shared after the last hit
    return changes.select(*row, shared.alias("shared"), "first", last.alias("last"))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """(doc_id, passages) for each row of ``docs`` (columns ``doc_id`` and ``text``).

    A passage has license, dice, first_word and last_word (counted from 0); of overlapping ones
    the one that explains the most words stays, so a whole text wins over a notice within it.
    Null texts have none; repeated rows give a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    known = _bigrams(spark.createDataFrame([(k, *t) for k, t in enumerate(templates)], "template int, license string, text string"))
    known = known.groupBy("template", "license", "bigram").agg(F.count("*").alias("uses"))
    sizes = known.groupBy("template").agg(F.sum("uses").alias("size"), F.count("*").alias("different"))
    known = F.broadcast(known.join(F.broadcast(sizes), "template"))  # as many rows as the templates have words

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    row = ["doc_id", "text_hash", "template", "license", "size"]
    likely = written(_likely(rows, known, least), "likely_licenses")  # its size tells whether the texts must be shuffled
    some = rows.alias("d").join(likely.alias("t"), same_row("d", "t")).select("d.*", "likely").dropDuplicates(["doc_id", "text_hash"])
    hits = _bigrams(some).join(known, "bigram").where(F.array_contains("likely", F.col("template"))).select(*row, "bigram", "uses", "place")
    hits = written(hits, "license_words")
    length = F.col("last") - F.col("first") + 1
    dice = 2 * F.col("shared") / (length + F.col("size"))
    # Words that match, less those of the passage and of the template that don't.
    order = length + F.col("size") - 3 * F.col("shared")
    passage = F.struct(
        order.alias("order"), "license", F.col("first").cast("int").alias("first_word"), (F.col("last") + 1).cast("int").alias("last_word"), dice.alias("dice")
    )
    close = _runs(hits, row, least).union(_windows(hits, row)).where(dice >= least)
    found = close.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(passage)).alias("passages"))
    found = found.withColumn("passages", _apart(F.col("passages")))
    return (
        rows.drop("text").alias("d")
        .join(found.alias("f"), same_row("d", "f"), "left")
        .select("d.doc_id", F.coalesce("passages", F.array().cast(_PASSAGES)).alias("passages"))
    )


def _apart(passages: Column) -> Column:
    """The passages, best first, without those that overlap a better one that stays; in text order."""

    def add(kept: Column, new: Column) -> Column:
        overlap = F.exists(kept, lambda k: (k["first_word"] <= new["last_word"]) & (new["first_word"] <= k["last_word"]))
        return F.when(overlap, kept).otherwise(F.concat(kept, F.array(new)))

    kept = F.aggregate(passages, F.array().cast(_RANKED), add)
    plain = F.transform(kept, lambda p: F.struct(p["license"].alias("license"), p["dice"].alias("dice"), p["first_word"].alias("first_word"), p["last_word"].alias("last_word")))
    return F.array_sort(plain, lambda a, b: a["first_word"] - b["first_word"])
