"""Finds licence texts by their likeness to templates.

A text's lines, and the text as a whole, are compared with each template by
the Dice coefficient of their sets of word bigrams: twice the common bigrams
over the sum of both sizes. Sets whose sizes differ too much can't be alike
enough, so each only meets the templates of a fitting size. A licence may
also be wrapped over several lines or stand within a longer one: wherever a
text has a word pair that is telling for a template, the words around it are
compared as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import free_name, written

MIN_DICE = 0.8

_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License, version 3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_NOTICES = ["Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
            "This software is distributed under the terms of the {}."]

_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
             "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")

#: The standard wording that grants each licence, paragraph by paragraph.
_PARAGRAPHS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        _WARRANTY],
}


def templates() -> list[tuple[str, str]]:
    """Pairs of licence and text: its short notices, its paragraphs, and the paragraphs together."""
    found = []
    for name, titles in _NAMES.items():
        for title in titles:  # "under CC BY 4.0", but "under the MIT License"
            found += [(name, n.format(title).replace("the CC", "CC")) for n in _NOTICES]
    for name, parts in _PARAGRAPHS.items():
        found += [(name, p) for p in parts]
        if len(parts) > 1:
            found.append((name, "\n".join(parts)))
    return found


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters a to z in lower case, digits, and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-/:-`{-\x7F]+"), "")


def pairs_of(words: Column, pair) -> Column:
    """``pair(a, b)`` for all neighbouring words, each result once."""
    after = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.array_distinct(F.array_compact(F.zip_with(words, after, lambda a, b: F.when(b.isNotNull(), pair(a, b)))))


def bigrams_of(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    return pairs_of(words, F.xxhash64)


def every_pair(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words, by position."""
    return F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, i: F.xxhash64(a, F.get(words, i + 1)))


def telling_bigrams(known: DataFrame, min_dice: float) -> DataFrame:
    """``known`` with a hash ``pair`` per row; every text that is like a template has at least one of its pairs.

    Such a text has at least ``min_dice / (2 - min_dice)`` of a template's
    bigrams, so it can't lack all of a larger rest; the longest ones are
    taken, as they are rare in other texts.
    """
    by_length = F.array_sort(pairs_of(words_of(F.col("text")), lambda a, b: F.struct(
        (-F.length(a) - F.length(b)).alias("length"), F.xxhash64(a, b).alias("pair"))))
    pairs = known.select("*", by_length.alias("pairs"))
    rest = F.size("pairs") - F.ceil(F.size("pairs") * (min_dice / (2 - min_dice)) - 1e-9)
    return pairs.select(*known.columns, F.explode(F.slice("pairs", F.lit(1), (rest + 1).cast("int"))["pair"]).alias("pair"))


def by_size(known: DataFrame, min_dice: float) -> DataFrame:
    """For each number of bigrams ``n`` of a passage, the ``templates`` whose own number is near enough."""
    known = known.select("license", bigrams_of(words_of(F.col("text"))).alias("bigrams")).filter(F.size("bigrams") > 1)
    least, n = min_dice / (2 - min_dice), F.size("bigrams")
    sizes = F.sequence(F.ceil(n * least - 1e-9).cast("int"), F.floor(n / least + 1e-9).cast("int"))
    return known.withColumn("n", F.explode(sizes)).groupBy("n").agg(F.collect_list(F.struct("license", "bigrams")).alias("templates"))


def passages_within(texts: DataFrame, known: DataFrame, min_dice: float) -> DataFrame:
    """The passages of ``texts`` (``row``, ``text``) that are like a template, wherever they start and end.

    Each telling pair shows where its template would start and end if nothing
    before or after it was changed; passages reach from any such start to any
    such end. Of those that overlap, the most similar stays, then the longest.
    It has ``row``, ``lines`` (those that it has words of), ``license`` and ``dice``.
    """
    words = words_of(F.col("text"))
    forms = known.select(F.xxhash64("license", "text").alias("form"), "license", F.size(words).alias("length"), bigrams_of(words).alias("bigrams"))
    forms = forms.filter(F.size("bigrams") > 1).dropDuplicates(["form"])
    anchors = telling_bigrams(known, min_dice).select(
        F.xxhash64("license", "text").alias("form"), "pair", (F.array_position(every_pair(words), F.col("pair")) - 1).cast("int").alias("offset")).distinct()

    placed = F.flatten(F.transform(F.split("text", "\n"), lambda x, i: F.transform(words_of(x), lambda w: F.struct(i.alias("line"), w.alias("word")))))
    texts = texts.select("row", F.explode_outer(F.array(placed)).alias("words"))
    plain = texts.select("row", F.explode_outer(F.array(F.col("words")["word"])).alias("plain"))
    hits = plain.select("row", F.posexplode(every_pair(F.col("plain"))).alias("at", "pair")).join(F.broadcast(anchors), "pair")
    starts = hits.groupBy("row", "form").agg(F.collect_set(F.col("at") - F.col("offset")).alias("starts")).join(F.broadcast(forms), "form")
    near = F.filter("starts", lambda x: F.abs(x - F.col("start")) <= F.col("length") / 2)
    spans = starts.withColumn("start", F.explode("starts")).withColumn("end", F.explode(near)).withColumn("end", F.col("end") + F.col("length")).drop("starts")
    spans = spans.join(texts, "row").withColumns({"start": F.greatest("start", F.lit(0)), "end": F.least("end", F.size("words"))}).filter("start < end")
    spans = spans.withColumn("words", F.slice("words", F.col("start") + 1, F.col("end") - F.col("start")))
    spans = spans.withColumn("mine", F.explode_outer(F.array(bigrams_of(F.col("words")["word"]))))
    dice = 2 * F.size(F.array_intersect("mine", "bigrams")) / (F.size("mine") + F.size("bigrams"))
    spans = spans.withColumn("dice", F.explode_outer(F.array(dice))).filter(F.col("dice") >= min_dice)
    found = F.struct((-F.col("dice")).alias("score"), (F.col("start") - F.col("end")).alias("length"), "start", "end", "license",
                     F.array_distinct(F.col("words")["line"]).alias("lines"))
    apart = lambda kept, x: F.forall(kept, lambda k: (k["end"] <= x["start"]) | (x["end"] <= k["start"]))
    best = spans.groupBy("row").agg(F.array_sort(F.collect_set(found)).alias("all"))
    best = best.select("row", F.explode(F.aggregate("all", F.slice("all", 1, 0), lambda kept, x: F.when(apart(kept, x), F.array_append(kept, x)).otherwise(kept))).alias("p"))
    return best.select("row", "p.lines", "p.license", (-F.col("p.score")).alias("dice"))


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE,
                  into: str = "match") -> DataFrame:
    """One row per passage of ``text`` that is like a licence, with the other columns of ``docs`` and a struct ``into``.

    Its ``line`` counts from 0 and is null for the whole of a text of several
    lines. A passage over several lines, or within one, has the first as
    ``line`` and the last as ``last_line``; it is left out if each of its lines, or
    the whole text, is found by itself. ``license`` and ``dice`` are those of the most similar template,
    by name among equals. Templates with fewer than two distinct bigrams
    match nothing, nor do null and empty texts.
    Repeated rows are found once each. ``known``: pairs of licence and text
    in place of the built-in ones. A column already named ``into`` is replaced.
    """
    rows = docs.sparkSession.createDataFrame(templates() if known is None else known, "license string, text string")
    telling = F.array(*(F.lit(r.pair) for r in telling_bigrams(rows, min_dice).select("pair").distinct().collect())).cast("array<bigint>")
    # Few texts have a telling pair; only those are looked at more closely.
    kept = F.struct(*(c for c in docs.columns if c not in ("text", into)), F.lit(0).alias(free_name(docs, "none"))).alias("doc")
    split = docs.select(kept, "text", F.explode_outer(F.array(words_of(F.col("text")))).alias("words"))
    likely = split.filter(F.arrays_overlap(every_pair(F.col("words")), telling))
    likely = written(likely.select(F.monotonically_increasing_id().alias("row"), "doc", "text"), "likely-licences")
    alone = written(alike_parts(likely.select("row", "text"), rows, telling, min_dice), "alike-parts")
    lines = alone.groupBy("row").agg(F.collect_set("line").alias("alone"), F.max(F.col("line").isNull()).alias("whole"))
    within = passages_within(likely.select("row", "text"), rows, min_dice).join(lines, "row", "left")
    within = within.filter(~F.coalesce("whole", F.lit(False)) & (F.size(F.array_except("lines", F.coalesce("alone", F.array().cast("array<int>")))) > 0))
    within = within.select("row", F.array_min("lines").alias("line"), F.array_max("lines").alias("last_line"), "license", "dice")
    every = alone.select("row", "line", F.col("line").alias("last_line"), "license", "dice").unionByName(within)
    match = F.struct("line", "last_line", "license", "dice").alias("match")
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", into)]
    return likely.select("row", "doc").join(every.select("row", match), "row").select(*others, F.col("match").alias(into))


def alike_parts(docs: DataFrame, rows: DataFrame, telling: Column, min_dice: float) -> DataFrame:
    """The lines of ``docs`` (``row``, ``text``), and whole texts with null as ``line``, that are like a template in ``rows``."""
    others = ["row"]
    lines, found, bigrams = (free_name(docs, name) for name in ("lines", "found", "bigrams"))
    # The templates come from a list in the driver, so they fit everywhere.
    fitting = by_size(rows, min_dice).select(F.col("n").alias(f"{found}_n"), F.col("templates").alias(f"{found}_t"))
    largest = fitting.agg(F.max(f"{found}_n")).first()[0] or 0
    # explode_outer(array(x)) has x computed once; otherwise each later use of the column, or a filter
    # that explode implies, would compute it again.
    split = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), words_of(x).alias("words")))
    texts = docs.select(*others, F.explode_outer(F.array(split)).alias(lines))
    whole = F.struct(F.lit(None).cast("int").alias("line"), F.flatten(F.col(lines)["words"]).alias("words"))
    # Every distinct word but one ends a bigram of its own, so a text with many words is too large for any template.
    small = (F.size(lines) > 1) & (F.size(F.array_distinct(whole["words"])) <= largest + 1)
    parts = texts.select(*others, F.explode_outer(F.when(small, F.array_append(lines, whole)).otherwise(F.col(lines))).alias(found))
    parts = parts.select(*others, F.col(found)["line"].alias(found), F.explode_outer(F.array(bigrams_of(F.col(found)["words"]))).alias(bigrams))
    parts = parts.filter(F.arrays_overlap(bigrams, telling)).join(F.broadcast(fitting), F.size(bigrams) == F.col(f"{found}_n"))
    common = lambda t: F.size(F.array_intersect(F.col(bigrams), t["bigrams"]))
    dice = lambda t: 2 * common(t) / (F.col(f"{found}_n") + F.size(t["bigrams"]))
    best = F.array_min(F.transform(f"{found}_t", lambda t: F.struct((-dice(t)).alias("score"), t["license"].alias("license"))))
    alike = parts.select(*others, found, F.explode_outer(F.array(best)).alias(f"{found}_b")).filter(F.col(f"{found}_b")["score"] <= -min_dice)
    b = F.col(f"{found}_b")
    return alike.select(*others, F.col(found).alias("line"), b["license"].alias("license"), (-b["score"]).alias("dice"))
