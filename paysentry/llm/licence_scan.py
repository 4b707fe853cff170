"""Licence notices in documents, on one line or wrapped over several.

A logistic regression over sparse word n-grams names the licence family of a paragraph or
calls it unknown.  It learns from the notices below with words left out, and from paragraphs
of the corpus.  How sure it must be is set on paragraphs it has not seen, so that hardly any
of them passes.  A family is reported only if the paragraph also repeats most of one of its
notices.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Usual notices of each licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "gpl": [
        "Released under GPLv3.",
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "lgpl": [
        "Released under LGPLv3.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ],
    "agpl": [
        "Released under AGPLv3.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
    "epl": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this work may be reproduced without written permission.",
    ],
}
#: Word pairs that turn a notice into its opposite.
DENIALS = ["not licensed", "not released", "not available", "never licensed", "never released", "no longer"]
#: Sentences about licences and rights that grant nothing.
NO_NOTICES = [
    "You need a driving license to rent a car here.",
    "The station lost its license after a long dispute.",
    "She gave her permission to publish the letters.",
    "They discussed which license to choose for the project.",
    "All seats in the front rows are reserved for guests.",
    "Human rights groups criticised the new version of the law.",
    "The ministry will license the drug next year.",
    "A copy of the report was released on Monday.",
]
UNKNOWN = "unknown"
#: By notice: its words and word pairs, and those that only its family has.
Marks = dict[str, tuple[list[str], list[str]]]
_FAMILIES = [UNKNOWN, *NOTICES]
#: Paragraphs with one of these are no examples of ordinary text.
_LICENCE_WORDS = ("licen", "rights reserved", "permission", "permitted", "redistribut", "creative commons",
                  "gpl", "public domain", "rechte vorbehalten", "droits réservés", "derechos reservados")
#: Words of notices that many other texts have too.  They only decide what is looked at first.
_USUAL_WORDS = set("""a all and available be by charge domain except file for free general granted in international is made
    are code copy into materials may mit no not of or part program person public purpose released software source subject terms the this to under use version
    with without work written you""".split())
_NO_WORD = r"[^\p{L}\p{N}]+"
#: Where one sentence of a line ends and the next begins.
_SENTENCE_END = r"(?<=[.!?;])\s+(?=\p{Lu})"


def _has_licence_word(text: Column) -> Column:
    return reduce(Column.__or__, [F.contains(F.lower(text), F.lit(word)) for word in _LICENCE_WORDS])


def word_grams(text: Column) -> Column:
    """The distinct words and word pairs of a text, in lower case without punctuation."""
    words = F.filter(F.split(F.lower(text), _NO_WORD), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph, text)``: the non-blank lines of each text, numbered from 0."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.where(F.trim("text") != "")


def _agreement(grams: Column, text: str, marks: Marks, least: float) -> Column:
    """The share of a notice's words and word pairs among ``grams``; null if they hold too few
    of those that only its family has."""
    every, own = marks[text]
    share = lambda known: F.size(F.array_intersect(grams, F.lit(known))) / len(known)
    return F.when(share(own) >= least, share(every)) if own else share(every)


def _needed_words(marks: Marks, least: float) -> list[str]:
    """Words of which every text that repeats enough of a notice has one, rare and long ones
    rather than others."""
    needed = set()
    for every, own in marks.values():
        left = [gram.split() for gram in own or every]
        enough = least * len(left)
        for word in sorted({word for gram in left for word in gram}, key=lambda word: (word in _USUAL_WORDS, -len(word), word)):
            if len(left) < enough:
                break
            needed.add(word)
            left = [gram for gram in left if word not in gram]
    return sorted(needed)


def _repeats_a_notice(text: Column, marks: Marks, least: float) -> Column:
    """Whether a text has enough words and word pairs of any notice.  If a text has not, no part
    of it has."""
    known = F.array_intersect(word_grams(text), F.lit(sorted({gram for every, _ in marks.values() for gram in every})))
    agrees = lambda grams: reduce(Column.__or__, [F.coalesce(_agreement(grams, t, marks, least) >= least, F.lit(False)) for t in marks])
    possible = F.arrays_overlap(F.split(F.lower(text), _NO_WORD), F.lit(_needed_words(marks, least)))
    return possible & F.exists(F.array(known), agrees)  # so the words are looked up once, not for every notice


def passages(docs: DataFrame, marks: Marks, least: float) -> DataFrame:
    """``(row, doc_id, first, last, paragraph, text)``: what repeats enough of a notice, with its
    first and last sentence and the line where it begins.

    These are sentences, or parts of one on a line of their own, and all runs of them between
    blank lines.  A run ends where the sentences inside it have twice the words of the longest
    notice.  ``row`` tells repeated rows of ``docs`` apart.
    """
    limit = 2 * max(len(re.findall(r"\w+", text)) for text in marks)
    lines = docs.where(_repeats_a_notice(F.col("text"), marks, least)).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.split("text", "\n").alias("lines")
    )
    lines = lines.select("row", "doc_id", F.posexplode("lines").alias("line", "text"))
    parts = lines.select("row", "doc_id", "line", F.posexplode(F.split("text", _SENTENCE_END)).alias("part", "text"))
    order = Window.partitionBy("row").orderBy("line", "part")
    parts = parts.withColumn("words", F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+"))).select(
        "*",
        F.row_number().over(order).alias("at"),
        F.count_if(F.col("words") == 0).over(order).alias("block"),
        F.sum("words").over(order).alias("end"),
    )
    # Every part has a word, so a run has at most ``limit`` parts between its first and last one.
    ahead = Window.partitionBy("row", "block").orderBy("at").rowsBetween(0, limit + 1)
    runs = parts.where("words > 0").select(
        "row", "doc_id", F.col("at").alias("first"), F.col("line").alias("paragraph"), "end", F.collect_list(F.struct("text", "words", "end")).over(ahead).alias("run")
    )
    inside = F.filter("run", lambda part: part["end"] - part["words"] - F.col("end") <= limit)
    runs = runs.select("row", "doc_id", "first", "paragraph", F.transform(inside, lambda part: part["text"]).alias("run"))
    runs = runs.where(_repeats_a_notice(F.array_join("run", " "), marks, least))
    found = runs.select("*", F.explode(F.sequence(F.lit(1), F.size("run"))).alias("size"))
    text = F.array_join(F.slice("run", F.lit(1), F.col("size")), " ")
    found = found.select("row", "doc_id", "first", (F.col("first") + F.col("size") - 1).alias("last"), "paragraph", text.alias("text"))
    return found.where(_repeats_a_notice(F.col("text"), marks, least))


def _apart(found: DataFrame) -> DataFrame:
    """Of notices that overlap the one that agrees best, then the shortest."""
    order = F.struct(
        (-F.col("agreement")).alias("rank"), (F.col("last") - F.col("first")).alias("length"), "first", "last", "paragraph", "family", "probability", "agreement"
    )
    every = found.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(order)).alias("notices"))
    overlap = lambda taken, n: F.exists(taken, lambda t: (t["first"] <= n["last"]) & (n["first"] <= t["last"]))
    chosen = F.aggregate(
        "notices", F.slice("notices", 1, 0), lambda taken, n: F.when(overlap(taken, n), taken).otherwise(F.concat(taken, F.array(n)))
    )
    return every.select("doc_id", F.explode(chosen).alias("n")).select(
        "doc_id", "n.paragraph", "n.family", "n.probability", "n.agreement"
    )


def notice_marks(spark: SparkSession) -> Marks:
    """For each notice its words and word pairs, and those of them that tell its family from
    all others.  Pairs with a number do not count as such, for versions differ."""
    rows = spark.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts], "family string, text string")
    found = rows.select("family", "text", word_grams(F.col("text")).alias("grams")).collect()
    marks = {}
    for row in found:
        others = {gram for other in found if other.family != row.family for gram in other.grams}
        marks[row.text] = row.grams, [g for g in row.grams if g not in others and not any(w.isdigit() for w in g.split())]
    return marks


def licence_model(spark: SparkSession, docs: DataFrame, sample: int = 400, variants: int = 40) -> tuple[PipelineModel, float]:
    """The classifier, and the probability from which its answer counts.

    The corpus takes part with the paragraphs of ``sample`` documents, chosen by a hash of
    their ids, that hold no licence word; a third of them only sets the probability.
    """
    marks = notice_marks(spark)
    known = [(float(i), text, marks.get(text, ([], []))[1]) for i, family in enumerate(_FAMILIES) for text in NOTICES.get(family, NO_NOTICES)]
    notices = spark.createDataFrame(known, "label double, text string, own array<string>")
    copies = notices.withColumn("variant", F.explode(F.sequence(F.lit(1), F.lit(variants))))
    keep = lambda word, at: (F.pmod(F.xxhash64(word, at, F.col("variant"), F.col("text")), F.lit(100)) >= 15) | (F.col("variant") == 1) | F.arrays_overlap(word_grams(word), F.col("own"))
    copies = copies.select("label", F.array_join(F.filter(F.split("text", " "), keep), " ").alias("text"))
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    usual = paragraphs(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).where(~_has_licence_word(F.col("text")))
    usual = usual.select(F.lit(0.0).alias("label"), "text", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).alias("unseen")).cache()
    rows = copies.unionByName(usual.where("not unseen").drop("unseen")).select("label", word_grams(F.col("text")).alias("grams"))
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 13, binary=True),
        LogisticRegression(family="multinomial", regParam=0.003, maxIter=40),
    ]
    rows = rows.coalesce(4).cache()  # a bounded sample, wherever its documents were stored
    model = Pipeline(stages=steps).fit(rows)
    decoys = copies.where("label = 0").select("text").unionByName(usual.where("unseen").select("text"))
    judged = model.transform(decoys.select(word_grams(F.col("text")).alias("grams")))
    sure = F.array_max(F.slice(vector_to_array("probability"), 2, len(_FAMILIES)))
    cut = judged.agg(F.percentile(sure, F.lit(0.999))).first()[0]
    rows.unpersist()
    usual.unpersist()
    return model, min(max(cut or 0.0, 0.5), 0.9)


def scan_licences(spark: SparkSession, docs: DataFrame, agreement: float = 0.6) -> DataFrame:
    """``(doc_id, paragraph, family, probability, agreement)`` for each licence notice in
    ``docs`` (``doc_id``, ``text``); ``paragraph`` is the number of its first line, from 0.
    Several notices on one line are told apart if they are sentences of their own.

    ``agreement`` is the share of a notice's words and word pairs that the paragraph repeats,
    for the family's best notice; the argument is the least that counts.  It also holds for
    the words that only this family's notice has, so that a licence that is not listed does not
    get a similar one's name.  Passages that deny a licence are no notices.  Null and blank texts
    have no notices; repeated rows give repeated results.
    """
    model, cut = licence_model(spark, docs)
    marks = notice_marks(spark)
    place = ["row", "doc_id", "first", "last", "paragraph"]
    judged = model.transform(passages(docs, marks, agreement).select(*place, word_grams(F.col("text")).alias("grams")))
    judged = judged.select(*place, "grams", vector_to_array("probability").alias("chances"))
    best_class = F.array_position("chances", F.array_max("chances")).cast("int")
    named = judged.withColumn("probability", F.array_max("chances")).withColumn(
        "family", F.element_at(F.array(*map(F.lit, _FAMILIES)), best_class)
    )

    confirmed = lambda text: _agreement(F.col("grams"), text, marks, agreement)
    best = reduce(
        lambda rest, family: F.when(F.col("family") == family, F.greatest(F.lit(0.0), *map(confirmed, NOTICES[family]))).otherwise(rest),
        NOTICES,
        F.lit(0.0),
    )
    named = named.where(~F.arrays_overlap("grams", F.lit(DENIALS)))
    found = named.where((F.col("family") != UNKNOWN) & (F.col("probability") >= cut)).withColumn("agreement", best)
    return _apart(found.where(F.col("agreement") >= agreement))
