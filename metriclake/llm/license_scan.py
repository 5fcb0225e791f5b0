"""Licence texts and notices in documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Public licence texts, the headers that their authors ask for, and common short notices.
LICENSES = {
    "AGPL-3.0": [
        GNU.format("Affero General Public License", 3),
        "This work is licensed under the GNU Affero General Public License, version 3.",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
        "Licensed under the Apache License, Version 2.0.",
    ],
    "BSD-2-Clause": [BSD, "Released under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "Released under the BSD 3-Clause License.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "GPL-2.0": [GNU.format("General Public License", 2), "This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [GNU.format("General Public License", 3), "This work is licensed under the GNU General Public License, version 3."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-3.0": [
        GNU.format("Lesser General Public License", 3),
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, Version 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ],
}


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def bigrams(found: Column) -> Column:
    """Pairs of neighbouring words; none for fewer than two words."""
    pair = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.slice(pair, 1, F.greatest(F.size(found) - 1, F.lit(0)))


def scan_licenses(
    docs: DataFrame,
    licenses: Mapping[str, Sequence[str]] = LICENSES,
    min_dice: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every passage of ``docs`` that is a licence text or notice, on one line or many, alone or inside other text.

    ``licenses`` has the template texts of each licence, of two words or more.
    A passage has as many words as its template, and the Dice coefficient of
    their distinct word bigrams, with repeated ones of the passage counted as
    unmatched, is at least ``min_dice``.  It stays if no passage that shares a
    word with it is better: has a higher coefficient or, where equal, is longer,
    of an earlier licence in the alphabet or earlier in the text.

    Returns ``id_col``, ``first_word`` (from 0), ``n_words``, ``license`` and
    ``dice``.  Null and empty texts have no rows, repeated rows are scanned one
    by one, and other columns are ignored.

    Only bigrams that stand in a template leave the scan of the documents.  A
    template is compared with a document only if the document has enough of its
    bigrams for ``min_dice``.
    """
    texts = [(name, number, text) for name, several in sorted(licenses.items()) for number, text in enumerate(several)]
    templates = (
        docs.sparkSession.createDataFrame(texts, "license string, number int, template string")
        .select("license", "number", bigrams(words(F.col("template"))).alias("pairs"))
        .select("license", "number", F.size("pairs").alias("length"), F.array_distinct("pairs").alias("pairs"))
        .select("license", "number", "length", F.size("pairs").alias("distinct"), F.explode("pairs").alias("pair"))
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    pairs = rows.select("id", "row", F.posexplode(bigrams(words(F.col("text")))).alias("at", "pair"))
    # The templates are a few texts that the caller holds in memory.
    found = pairs.join(F.broadcast(templates), "pair").withColumn("pair", F.xxhash64("pair"))

    needed = F.col("length") + F.col("distinct")
    template = ["row", "license", "number"]
    whole = Window.partitionBy(*template)
    # In millionths of the template's length, every passage is just under a million long.
    passage = whole.orderBy(F.expr("at * 1000000L div length")).rangeBetween(0, 999_999)
    alike = (
        found.where(F.col("distinct") > 0)
        .withColumn("matched", F.size(F.collect_set("pair").over(whole)))
        .where(2 * F.col("matched") >= min_dice * needed)
        .withColumn("dice", 2 * F.size(F.collect_set("pair").over(passage)) / needed)
        .where(F.col("dice") >= min_dice)
    )
    # The same with a length of one word more reaches all passages that share a word.
    overlapping = whole.orderBy(F.expr("at * 1000000L div (length + 1)")).rangeBetween(-999_999, 999_999)
    own = F.struct("dice", (-F.col("at")).alias("back"))
    best = alike.withColumn("best", F.max(own).over(overlapping)).where(F.col("best") == own)
    one = F.struct(
        (-F.col("dice")).alias("worse"), (-F.col("length")).alias("shorter"), "license", F.col("at").alias("first"), "id"
    )
    rivals = best.groupBy("row").agg(F.collect_list(one).alias("all"))

    def stays(x: Column) -> Column:
        rank = ["worse", "shorter", "license", "first"]
        return ~F.exists("all", lambda y: (
            (F.struct(*(y[k].alias(k) for k in rank)) < F.struct(*(x[k].alias(k) for k in rank)))
            & (y["first"] <= x["first"] - x["shorter"]) & (x["first"] <= y["first"] - y["shorter"])
        ))

    return rivals.select(F.explode(F.filter("all", stays)).alias("x")).select(
        F.col("x.id").alias(id_col), F.col("x.first").alias("first_word"), (1 - F.col("x.shorter")).alias("n_words"),
        "x.license", (-F.col("x.worse")).alias("dice"),
    )
