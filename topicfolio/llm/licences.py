"""Find licence notices in documents and name the licence's family.

A notice can stand anywhere in a text, so each sentence is searched for the names
of licences and for passages of the licence texts.  A logistic regression on runs
of one to three words, trained on notices, licence texts and ordinary sentences,
judges the words around each find.  A family only counts if the find has one of
its names or shares enough word pairs with its templates; else it is unknown.
Everything runs as DataFrame functions and Spark's own machine-learning
transformers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from importlib import resources

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicfolio.session import stored

#: Known word pairs are looked up in so many groups, by checksum.
GROUPS = 1 << 13
#: Ordinary sentences that the model is trained on, at most.
TRAIN_PARAGRAPHS = 2000
#: A family needs at least this probability.
LEAST_PROBABILITY = 0.5
#: A passage without a name needs so many word pairs of the templates, and this share of its own pairs.
LEAST_PAIRS = 8
LEAST_SHARED = 0.75
#: Sentences end at a stop before a space, and at a line's end unless the next line goes on in lower case.
SENTENCE_END = r"(?<=[.!?;])\s+|\n(?![\s#*/]*\p{Ll})"
#: Words of a passage, and from one passage to the next.
PASSAGE, STEP = 12, 6
#: Words that are judged with a name, and how many of them come before it.
AROUND, BEFORE = 8, 3
NONE, UNKNOWN = "none", "unknown"

#: Word pairs that name a family, and those that notices of any licence have.
NAMES = {
    "MIT": ["mit license", "mit licence", "mit licensed", "expat license", "identifier mit"],
    "Apache": ["apache license", "apache licence", "apache 2", "apache licensed"],
    "BSD": ["bsd license", "bsd licence", "bsd licensed", "bsd 2", "bsd 3", "bsd style"],
    "GPL": ["gnu general", "gnu lesser", "gnu library", "gnu affero", "gnu gpl", "gnu lgpl", "gnu agpl", "the gpl", "the lgpl",
            "the agpl", "under gpl", "under lgpl", "under agpl", "identifier gpl", "identifier lgpl", "identifier agpl",
            "under gplv2", "under gplv3", "the gplv2", "the gplv3"],
    "Creative Commons": ["creative commons", "cc by", "cc0 1", "under cc0"],
    "all rights reserved": ["rights reserved", "be reproduced"],
    UNKNOWN: ["licensed under", "public license", "public licence", "license identifier"],
}

#: Short notices by which authors place a text or program under a licence.
NOTICES = {
    "MIT": """
MIT License
Released under the MIT License.
Licensed under the MIT license.
This project is licensed under the terms of the MIT license.
The code is available under the MIT license.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
SPDX-License-Identifier: MIT
""",
    "Apache": """
Apache License
Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
Released under the Apache 2.0 license.
SPDX-License-Identifier: Apache-2.0
""",
    "BSD": """
BSD License
Released under the BSD License.
Licensed under the BSD 3-Clause License.
Redistribution and use in source and binary forms, with or without modification, are permitted
SPDX-License-Identifier: BSD-3-Clause
""",
    "GPL": """
This work is licensed under the GNU General Public License, version 3.
Licensed under the GPL v3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
Released under the GNU Lesser General Public License.
SPDX-License-Identifier: GPL-3.0-or-later
""",
    "Creative Commons": """
Licensed under CC BY 4.0.
Licensed under CC BY-SA 4.0.
Licensed under CC BY-NC 4.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.
Released under the Creative Commons Attribution-NonCommercial license.
SPDX-License-Identifier: CC-BY-4.0
""",
    "all rights reserved": """
All rights reserved.
Copyright by the author. All rights reserved.
No part of this publication may be reproduced, stored in a retrieval system or transmitted in any form or by any means without the prior written permission of the publisher.
Copyright (c) by the author and contributors, all rights reserved.
""",
    UNKNOWN: """
Licensed under the Eclipse Public License 2.0.
This program is licensed under the terms of the Artistic License.
This data is licensed under the Open Database License, version 1.
Released under the European Union Public Licence.
""",
}
#: Files with the whole texts of licences.
TEXTS = {"Apache": ["Apache-2.0"], "BSD": ["BSD"], "Creative Commons": ["CC0-1.0"], "GPL": ["GPL-2", "GPL-3", "LGPL-3"]}
#: Ordinary sentences with words that notices also use.
OTHERS = """
He got his driving license last year.
The public version of the work was released under pressure.
This work is the general rule under which the project was made.
The license plate was reserved for all of the family.
You may use this file to modify the terms of the contract.
The results can be reproduced with the data in the table.
The pub is licensed under the law of the county to sell beer.
Under the terms of the treaty both sides were free to trade.
"""


def words_of(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _with_runs(df: DataFrame) -> DataFrame:
    """Add ``pairs`` and ``runs``: all pairs, and all runs of one to three of ``words``."""
    df = df.withColumn("pairs", word_pairs(F.col("words")))
    triples = F.zip_with("pairs", F.slice("words", 3, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    return df.withColumn("runs", F.array_compact(F.concat("words", "pairs", triples)))


def word_pairs(words: Column) -> Column:
    """All pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def templates(spark: SparkSession) -> DataFrame:
    """Rows (family, text) of all notices and licence texts, and of other sentences under the family ``none``."""
    rows = [(family, line) for family, text in (*NOTICES.items(), (NONE, OTHERS)) for line in text.strip().splitlines()]
    folder = resources.files("topicfolio.llm") / "licence_texts"
    rows += [(family, (folder / f"{name}.txt").read_text("utf-8")) for family, names in TEXTS.items() for name in names]
    return spark.createDataFrame(rows, "family string, text string")


def _sentences(text: str) -> Column:
    return F.transform(F.split(text, SENTENCE_END), words_of)


def _named(pairs: Column | str, *families: str) -> Column:
    """Whether one of the pairs names one of the families, or any licence if none is given."""
    names = [name for family in families or NAMES for name in NAMES[family]]
    return F.exists(pairs, lambda pair: pair.isin(names))


def _known(pairs: Column | str, among: Iterable[str]) -> Column:
    """Those of the pairs that are among the given ones.

    These are thousands, so they go into the plan as one text with a line for each
    checksum: as single literals they would slow down planning.
    """
    lines = ["|"] * GROUPS
    for pair in sorted(among):
        lines[zlib.crc32(pair.encode()) % GROUPS] += f"{pair}|"
    table = F.split(F.lit("\n".join(lines)), "\n")
    return F.filter(pairs, lambda pair: F.contains(
        F.get(table, (F.crc32(pair.cast("binary")) % GROUPS).cast("int")), F.concat(F.lit("|"), pair, F.lit("|"))))


def _shares(pairs: str, among: Iterable[str]) -> Column:
    """Whether enough of a passage's word pairs are among the given ones."""
    hits = F.size(_known(pairs, among))
    return (hits >= LEAST_PAIRS) & (hits >= F.size(pairs) * LEAST_SHARED)


def _passages(df: DataFrame) -> DataFrame:
    """Replace ``words``, a sentence, by the words around each licence's name and by overlapping passages."""
    names = [name for found in NAMES.values() for name in found]
    places = F.array_compact(F.transform(word_pairs(F.col("words")), lambda pair, k: F.when(pair.isin(names), k + 1)))
    named = F.transform(places, lambda k: F.slice("words", F.greatest(k - BEFORE, F.lit(1)), F.lit(AROUND)))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - STEP, F.lit(1)), F.lit(STEP))
    passages = F.transform(starts, lambda k: F.slice("words", k, F.lit(PASSAGE)))
    return df.withColumn("words", F.explode(F.array_distinct(F.concat(named, passages))))


def _family_pairs(known: DataFrame) -> dict[str, list[str]]:
    """The word pairs of each family's templates."""
    pairs = known.where(F.col("family") != NONE).select("family", F.explode(_sentences("text")).alias("words"))
    pairs = pairs.select("family", F.explode(word_pairs(F.col("words"))).alias("pair")).groupBy("family")
    return {r["family"]: r["pairs"] for r in pairs.agg(F.collect_set("pair").alias("pairs")).collect()}


def sampled_lines(docs: DataFrame, text: str) -> DataFrame:
    """Up to ``TRAIN_PARAGRAPHS`` different lines of the whole table, picked by hash whatever their order and number."""
    lines = docs.select(F.explode(F.split(text, "\n")).alias("text")).where(F.length("text") > 20)
    lines = lines.withColumn("hash", F.xxhash64("text"))
    least = lines.groupBy(F.pmod("hash", F.lit(TRAIN_PARAGRAPHS)).alias("group")).agg(F.min("hash").alias("hash"))
    return lines.join(F.broadcast(least.select("hash")), "hash", "left_semi").select("text").distinct()


def train(known: DataFrame, ordinary: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit the model on templates and on ordinary paragraphs, the one column of ``ordinary``.

    What names a licence or resembles a template isn't ordinary, so such parts of these paragraphs are left out.
    Returns the model and the families in the order of its classes.
    """
    families = [NONE, *sorted(r[0] for r in known.select("family").distinct().collect() if r[0] != NONE)]
    ordinary = ordinary.toDF("text").select(
        "text", F.lit(NONE).alias("family"), F.lit(False).alias("from_template"))
    rows = known.withColumn("from_template", F.lit(True)).unionByName(ordinary)
    rows = _with_runs(_passages(rows.select("family", "from_template", F.explode(_sentences("text")).alias("words")).where(F.size("words") > 1)))
    for family in NAMES.keys() - {UNKNOWN}:  # a licence's text can hold another family's notice
        rows = rows.where((F.col("family").isin(family, NONE)) | ~_named("pairs", family))
    every = {pair for found in _family_pairs(known).values() for pair in found}
    rows = rows.where(F.col("from_template") | ~(_named("pairs") | _shares("pairs", every)))
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = rows.select(label.alias("label"), "from_template", "runs").coalesce(2).cache()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weight = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, 1.0 / n)]), F.col("label"))
    # Only the templates' words tell something, so that names never seen before don't speak against a notice.
    counts = CountVectorizer(binary=True, inputCol="runs", outputCol="features").fit(rows.where("from_template"))
    fitted = LogisticRegression(regParam=0.001, maxIter=60, weightCol="weight").fit(
        counts.transform(rows.withColumn("weight", weight)))
    rows.unpersist()
    return PipelineModel([counts, fitted]), families


def licence_notices(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``licences``, the sorted families of its notices.

    A sentence that looks like a notice but whose family is unclear counts as
    ``unknown``.  NULL and empty texts have no notices; repeated rows get the
    same families.  ``known`` has the templates: ``family`` and ``text``.
    """
    model, families = train(known, sampled_lines(docs, text))
    by_family = _family_pairs(known)
    every = {pair for found in (*by_family.values(), *NAMES.values()) for pair in found}

    # Only sentences with a name or enough pairs of all templates together can have a notice.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    hits = F.transform(_sentences("text"), lambda words: F.struct(
        words.alias("words"), _known(word_pairs(words), every).alias("hits")))
    some = F.filter(hits, lambda one: (F.size(one["hits"]) >= LEAST_PAIRS) | _named(one["hits"]))
    rows = stored(rows.select("row", "key", F.transform(some, lambda one: one["words"]).alias("found")), "possible-notices")
    found = _with_runs(_passages(rows.select("row", F.posexplode("found").alias("sentence", "words"))))
    found = found.where(_named("pairs") | _shares("pairs", every))
    found = model.transform(found).withColumn("p", vector_to_array("probability"))
    found = found.withColumn("family", F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1))
    confirmed = F.lit(False)
    for name, among in by_family.items():
        own = _shares("pairs", among) | (_named("pairs", name) if name in NAMES else F.lit(False))
        confirmed = F.when(F.col("family") == name, own).otherwise(confirmed)
    clear = confirmed & (F.array_max("p") >= LEAST_PROBABILITY)
    found = found.where(F.col("family") != NONE).where(clear | _named("pairs")).withColumn(
        "family", F.when(clear, F.col("family")).otherwise(UNKNOWN))
    found = found.groupBy("row", "sentence").agg(F.collect_set("family").alias("own"))
    found = found.withColumn("own", F.when(F.size("own") > 1, F.array_remove("own", UNKNOWN)).otherwise(F.col("own")))
    found = found.groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("own")))).alias("licences"))
    none = F.array().cast("array<string>")
    return rows.join(found, "row", "left").select(F.col("key").alias(key), F.coalesce("licences", none).alias("licences"))
