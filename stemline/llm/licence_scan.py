"""Find licence notices, paragraph by paragraph, with a trained classifier that a template comparison confirms.

A notice may stand among other text, so every paragraph is judged in stretches:
as a whole, by sentence, and in short overlapping windows. A sparse multinomial
logistic regression over single words and word pairs names the licence family of
each stretch, or ``unknown``. It is trained on fragments
of the templates below and, for ``unknown``, on paragraphs of the corpus that
share no three words in a row with them. The probability from which a family is
believed is calibrated on held-out paragraphs without a licence. A believed
stretch counts only if enough of its word sequences stand in a template of that
family. The stretch with the most of them decides for its paragraph.

All steps are DataFrame and ``pyspark.ml`` operations inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
FEATURES = 1 << 13
SMALL_WORDS = {"as", "is", "or", "of", "any", "kind"}
WINDOW, STEP = 8, 4  # terms

# Sentences end here. Names and years often run into the short notice without a sign between them.
ENDS = r"(?i)[.!?;:]+\s+|\W+(?=all rights reserved\b)|(?<=\ball rights reserved)\W+"

# Notices as the licences' stewards recommend them, and common short forms.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "This project is released under the Apache 2.0 license."),
    "mit": (
        "Released under the MIT License.", "MIT License", "MIT licensed",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "Released under the GNU GPL v2 or later.", "GPLv3", "GPLv2"),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL."),
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Released under the AGPL."),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the 3-clause BSD License.", "BSD 2-Clause License", "BSD 3-Clause License"),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0."),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "CC BY 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0."),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0."),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work under CC0 1.0 Universal."),
    "proprietary": (
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced, distributed or transmitted in any form without the prior "
        "written permission of the publisher."),
}

# Paragraphs about licences and versions that grant nothing.
NO_NOTICES = (
    "The driver had to show a license and registration.", "Version 2.0 of the report was released on Monday.",
    "She works for the general public as a free consultant.", "A fishing license costs more this year.",
    "The new version of the software is faster.", "The public library is free and open to all.",
    "They were granted permission to build a house.", "Students met at the Massachusetts institute to compare notes.",
    "The helicopter, an Apache, landed under cover of darkness.", "All rights come with duties.",
)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)?"), F.lit(0))


def _runs(terms: Column, n: int = 3) -> Column:
    """Distinct runs of n terms; a shorter text is one run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - n + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda k: F.array_join(F.slice(terms, k, n), " ")))


def _stretches(paragraph: Column, terms: Column) -> Column:
    """The terms of the whole paragraph, of each sentence and of each window."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - STEP, F.lit(1)), F.lit(STEP))
    windows = F.transform(starts, lambda k: F.slice(terms, k, WINDOW))
    return F.array_distinct(F.concat(F.array(terms), F.transform(F.split(paragraph, ENDS), _terms), windows))


def _telling_words() -> Column:
    """Template words that are more than the small words of any text: long ones, acronyms and versions.

    Capitals alone make no acronym: a word that templates also write small, such as "AS IS", is none.
    """
    words = {w for texts in TEMPLATES.values() for text in texts for w in re.findall(r"\w+(?:\.\d+)?", text)}
    return F.array(*map(F.lit, sorted({w.lower() for w in words if len(w) > 4 or w[-1].isdigit() and len(w) > 1
                                       or w.isupper() and len(w) > 1 and w.lower() not in words | SMALL_WORDS})))


def _cues() -> Column:
    """Words of which every template has one: its long ones, else its acronyms and versions.

    Short words such as "MIT" are also words of other languages, so they do not single out a paragraph.
    """
    cues = set()
    for text in (text for texts in TEMPLATES.values() for text in texts):
        words = re.findall(r"\w+(?:\.\d+)?", text)
        cues |= {w for w in words if len(w) > 4} or {w for w in words if w.lower() not in SMALL_WORDS | {"by"}}
    return F.array(*map(F.lit, sorted({w.lower() for w in cues})))


def _with_features(df: DataFrame) -> DataFrame:
    paired = NGram(n=2, inputCol="terms", outputCol="pairs").transform(df)
    grams = paired.withColumn("grams", F.concat("terms", "pairs")).drop("pairs")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def _literals(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    structs = [F.struct(F.lit(a).alias("family"), F.lit(b).alias("paragraph")) for a, b in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("place", "paragraph"))
    return lines.withColumn("terms", _terms(F.col("paragraph"))).where(F.size("terms") > 0)


@dataclass
class LicenceClassifier:
    """The trained model, its families by class number, and the least probability from which one is believed."""

    model: LogisticRegressionModel
    families: list[str]
    least: float


def fit_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = 1000,
                 false_alarms: float = 0.001) -> LicenceClassifier:
    """Train on the templates and on the paragraphs of about ``max_docs`` documents, chosen by a hash of their text.

    ``false_alarms`` is the share of held-out paragraphs without a licence that may be taken for one before the
    template comparison.
    """
    spark, families = docs.sparkSession, [UNKNOWN, *TEMPLATES]
    known = _literals(spark, [(f, t) for f, texts in TEMPLATES.items() for t in texts]).withColumn("terms", _terms(F.col("paragraph")))
    # Fragments: the first, middle and last stretches of each notice, in three lengths.
    size = F.size("terms")
    cuts = [F.struct(F.greatest(F.lit(1), (part * (size - n)).cast("int") + 1).alias("start"), n.cast("int").alias("n"))
            for n in (size, F.ceil(size * 0.7), F.greatest(F.ceil(size * 0.4), F.lit(4))) for part in (0.0, 0.5, 1.0)]
    fragments = (known.select("family", "terms", F.explode(F.array_distinct(F.array(*cuts))).alias("cut"))
                 .select("family", F.slice("terms", F.col("cut.start"), F.col("cut.n")).alias("terms")))

    sample = docs.select(id_col, text_col).where(F.col(text_col).isNotNull())
    n = sample.count()
    if n > max_docs:  # hashes are spread evenly over all 64-bit integers
        sample = sample.where(F.xxhash64(text_col) < int(-2**63 + 2**64 * max_docs / n))
    template_runs = known.agg(F.array_distinct(F.flatten(F.collect_list(_runs(F.col("terms")))))).first()[0]
    prose = (_paragraphs(sample, id_col, text_col)
             .where(~F.arrays_overlap(_runs(F.col("terms")), F.array(*map(F.lit, sorted(template_runs)))))
             .select(F.lit(UNKNOWN).alias("family"), "terms"))
    others = _literals(spark, [(UNKNOWN, t) for t in NO_NOTICES]).select("family", _terms(F.col("paragraph")).alias("terms"))

    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    # The fit passes over these few rows some forty times; fewer partitions make each pass shorter.
    rows = _with_features(fragments.union(others).union(prose).withColumn("label", number)).repartition(6).persist()
    try:
        held_out = (F.col("label") == 0) & (F.pmod(F.xxhash64("terms"), F.lit(4)) == 0)
        weighted = rows.where(~held_out).withColumn("weight", F.when(F.col("label") == 0, 1.0).otherwise(5.0))
        model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=25, weightCol="weight").fit(weighted.drop("terms"))
        doubt = (model.transform(rows.where(held_out)).select((1 - vector_to_array("probability")[0]).alias("p"))
                 .agg(F.percentile("p", F.lit(1 - false_alarms))).first()[0])
    finally:
        rows.unpersist()
    return LicenceClassifier(model, families, max(0.5, doubt or 0.0))


def find_licences(docs: DataFrame, classifier: LicenceClassifier, least_share: float = 0.6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per paragraph that holds a licence notice.

    Columns: the id, ``paragraph`` (its number in the text, from 0), ``family``, ``probability`` of any licence, and
    ``template_share``, the part of three-word runs that stands in a template of the family (``least_share`` or more).
    Both are those of the stretch with the most such runs. Paragraphs are lines; null and empty texts have none.
    """
    spark, model = docs.sparkSession, classifier.model
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("probability")
    # Runs of small words prove nothing.
    telling = _telling_words()
    templates = (_literals(spark, [(f, t) for f, texts in TEMPLATES.items() for t in texts])
                 .select("family", F.explode(_runs(_terms(F.col("paragraph")))).alias("run"))
                 .where(F.arrays_overlap(F.split("run", " "), telling))
                 .groupBy("family").agg(F.collect_set("run").alias("template")))
    known_runs = F.array(*map(F.lit, sorted({run for row in templates.collect() for run in row.template})))
    # A stretch with too few runs of all templates together has too few of any, so its class is not asked for.
    lines = (_paragraphs(docs, id_col, text_col).where(F.arrays_overlap("terms", _cues()))
             .where(F.arrays_overlap(_runs(F.col("terms")), known_runs)).withColumn("line", F.monotonically_increasing_id()))
    possible = (lines.select("line", "id", "place", F.explode(_stretches(F.col("paragraph"), F.col("terms"))).alias("terms"))
                .withColumn("runs", _runs(F.col("terms")))
                .where(F.size(F.array_intersect("runs", known_runs)) >= F.greatest(F.lit(1), least_share * F.size("runs"))))
    scored = model.transform(_with_features(possible)).withColumn("p", vector_to_array("probability"))
    families = F.array(*map(F.lit, classifier.families))
    known = F.slice("p", 2, len(classifier.families) - 1)
    believed = scored.where(1 - F.col("p")[0] >= classifier.least).select(
        "line", "id", "place", (1 - F.col("p")[0]).alias("probability"), "runs", F.array_max(known).alias("certainty"),
        F.element_at(families, F.array_position(known, F.array_max(known)).cast("int") + 1).alias("family"))
    matched = F.size(F.array_intersect("runs", "template"))
    return (believed.join(F.broadcast(templates), "family").withColumn("matched", matched)
            .withColumn("template_share", F.col("matched") / F.size("runs")).where(F.col("template_share") >= least_share)
            .groupBy("line").agg(F.max(F.struct("matched", "certainty", "id", "place", "family", "probability", "template_share")).alias("best"))
            .select(F.col("best.id").alias(id_col), F.col("best.place").alias("paragraph"), "best.family", "best.probability",
                    "best.template_share"))
