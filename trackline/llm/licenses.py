"""Licence notices in text, by family.

A logistic regression over word n-grams is trained on common notices and on
ordinary paragraphs of the corpus, which make up the class "unknown". How likely a
notice must be before it counts is set on paragraphs kept from training. A
prediction stands only if the paragraph also shares its wording with a notice of
that family.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.tables import read_texts, whole_text

# Usual notices of each family. Numbers stand for any number.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license",
        "This project is licensed under the terms of the MIT license.",
        "MIT License",
        "License: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license",
        "Apache License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GPL version 3 or later",
        "Released under the GNU GPL license",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the LGPL version 3",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Licensed under the BSD license",
        "BSD 2-Clause License",
        "BSD License",
        "License: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "reserved": [
        "Copyright 2020 by the author. All rights reserved.",
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without permission.",
    ],
}
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]
# A paragraph with one of these is no sure example of ordinary text.
LEAD = r"(?i)licen[cs]e|rights reserved|redistribution and use"

ORDINARY_DOCUMENTS = 1_000
ORDINARY_PARAGRAPHS = 5_000
FEATURES = 1 << 14
FALSE_SHARE = 0.002
LEAST_LIKENESS = 0.5


@dataclass(frozen=True)
class LicenseModel:
    classifier: LogisticRegressionModel
    # A notice must be at least so likely.
    least: float


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, also for functions of elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"\d+(\.\d+)*", "0")
    return F.array_remove(F.split(plain, r"[^\p{L}0]+"), "")


def _ngrams(words: Column, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - n + 1)
    runs = F.transform(starts, lambda at: F.array_join(F.slice(words, at, n), " "))
    return F.when(F.size(words) >= n, runs).otherwise(F.array().cast("array<string>"))


def _runs(words: Column) -> Column:
    """Runs of three words; fewer words are one run."""
    return _once(words, lambda w: F.when(F.size(w) < 3, F.array(F.array_join(w, " "))).otherwise(_ngrams(w, 3)))


def _plain_runs(notice: str) -> list[str]:
    """The same runs as _runs gives."""
    plain = re.sub(r"\d+(\.\d+)*", "0", notice.lower())
    words = re.findall(r"[^\W\d_]+|0", plain)
    return [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))]


NOTICE_RUNS = sorted({run for notices in NOTICES.values() for notice in notices for run in _plain_runs(notice)})
# Enough characters at either side of a line break to hold two words.
_EDGE = 60


def _with_features(paragraphs: DataFrame) -> DataFrame:
    """Hashed runs of one to three words of column ``paragraph``, as ``features``."""
    words = paragraphs.withColumn("_words", _words(F.col("paragraph")))
    terms = F.concat("_words", _ngrams(F.col("_words"), 2), _ngrams(F.col("_words"), 3))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="features")
    return hashing.transform(words.withColumn("_terms", terms)).drop("_terms", "_words")


def _paragraphs(text: Column) -> Column:
    """The lines of a text that are not empty. Lines over which the wording of a
    notice runs on are one paragraph, as notices are often wrapped."""

    def over_break(before: Column, after: Column) -> Column:
        words = F.concat(F.slice(before, F.greatest(F.size(before) - 1, F.lit(1)), 2), F.slice(after, 1, 2))
        runs = _once(words, lambda w: _ngrams(w, 3))
        return (F.size(before) > 0) & (F.size(after) > 0) & F.exists(runs, lambda run: run.isin(NOTICE_RUNS))

    def with_breaks(lines: Column) -> Column:
        def with_break(line: Column, at: Column) -> Column:
            following = F.left(F.coalesce(F.get(lines, at + 1), F.lit("")), F.lit(_EDGE))
            runs_on = over_break(_words(F.right(line, F.lit(_EDGE))), _words(following))
            return F.concat(line, F.when(runs_on, " ").otherwise("\n"))

        return F.array_join(F.transform(lines, with_break), "")

    return F.filter(F.split(_once(F.split(text, r"\n"), with_breaks), r"\s*\n\s*"), lambda p: p != "")


def _probabilities(model: LogisticRegressionModel, paragraphs: DataFrame) -> DataFrame:
    scored = model.transform(_with_features(paragraphs)).withColumn("_p", vector_to_array("probability"))
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def _cuttings(notice: str) -> list[str]:
    """A notice, whole and with a fifth to two fifths of its words cut off."""
    words = notice.split()
    sizes = {len(words), -(-4 * len(words) // 5), -(-3 * len(words) // 5)}
    return [" ".join(words[at : at + n]) for n in sizes for at in range(len(words) - n + 1)]


def train_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenseModel:
    """Train on NOTICES and on at most ORDINARY_PARAGRAPHS paragraphs of the
    ORDINARY_DOCUMENTS documents whose ids have the lowest hashes. Paragraphs with
    a word of LEAD are no sure examples of ordinary text and are left out."""
    spark = docs.sparkSession
    notices = [(FAMILIES.index(f), c) for f, texts in NOTICES.items() for text in texts for c in _cuttings(text)]
    chosen = docs.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(ORDINARY_DOCUMENTS)
    ordinary = docs.join(F.broadcast(chosen.distinct()), id_col).select(F.explode(_paragraphs(F.col(text_col))).alias("paragraph"))
    ordinary = ordinary.where(~F.col("paragraph").rlike(LEAD)).distinct()
    ordinary = ordinary.orderBy(F.xxhash64("paragraph")).limit(ORDINARY_PARAGRAPHS).select(F.lit(0).alias("label"), "paragraph")
    # Words of notices also stand in ordinary text.
    common = [(0, t) for t in ["", "the version", "this work is", "under the terms of", "driving license", "a license to print money"]]
    known = spark.createDataFrame(notices + common, "label int, paragraph string")

    kept_back = F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0
    rows = _with_features(ordinary.where(~kept_back).union(known)).select(F.col("label").cast("double"), "features")
    regression = LogisticRegression(family="multinomial", maxIter=40, regParam=0.001, elasticNetParam=0.5)
    rows = rows.coalesce(1).cache()  # a few thousand, read in every iteration
    model = regression.fit(rows)
    rows.unpersist()

    notice = 1 - F.col("_p")[0]
    highest = _probabilities(model, ordinary.where(kept_back)).agg(F.percentile(notice, 1 - FALSE_SHARE)).first()[0]
    return LicenseModel(model, max(0.5, highest or 0.0))


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every licence notice: (id_col, paragraph_no, paragraph, family, probability,
    likeness), with paragraphs counted from 0 among those that are not empty.

    ``likeness`` is the share of three-word runs that the paragraph has in common
    with the nearest notice of its family, out of those of the shorter of the two.
    One of fewer words must equal a notice. NULL and empty texts have no notices.
    """
    text = docs.select(F.col(id_col), F.posexplode(_paragraphs(F.col(text_col))).alias("paragraph_no", "paragraph"))
    # Without a run in common the likeness is 0.
    alike = F.exists(_runs(_words(F.col("paragraph"))), lambda run: run.isin(NOTICE_RUNS))
    scored = _probabilities(model.classifier, text.where(alike))
    best = F.array_max(F.slice("_p", 2, len(FAMILIES) - 1))
    family = F.element_at(F.array(*[F.lit(f) for f in FAMILIES[1:]]), F.array_position(F.slice("_p", 2, len(FAMILIES) - 1), best).cast("int"))
    predicted = scored.where(1 - F.col("_p")[0] >= model.least).select(
        id_col, "paragraph_no", "paragraph", family.alias("family"), (1 - F.col("_p")[0]).alias("probability")
    )
    rows = [(f, notice) for f, notices in NOTICES.items() for notice in notices]
    notices = docs.sparkSession.createDataFrame(rows, "family string, notice string")
    notices = notices.select("family", _runs(_words(F.col("notice"))).alias("runs"))
    notices = notices.groupBy("family").agg(F.collect_list("runs").alias("notices"))
    runs = F.array_distinct(_runs(_words(F.col("paragraph"))))
    compared = predicted.join(F.broadcast(notices), "family").withColumn("_runs", runs)

    def likeness(notice: Column) -> Column:
        shorter = F.greatest(F.least(F.size(notice), F.size("_runs")), F.lit(1))
        return F.size(F.array_intersect(notice, F.col("_runs"))) / shorter

    compared = compared.withColumn("likeness", F.array_max(F.transform("notices", likeness)))
    return compared.where(F.col("likeness") >= LEAST_LIKENESS).select(
        id_col, "paragraph_no", "paragraph", "family", "probability", "likeness"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per row of ``documents``: the number of licence notices and their families,
    sorted and joined by commas."""
    docs = read_texts(spark, sf_dir, "documents").select("doc_id", whole_text().alias("text"))
    found = find_licenses(docs, train_licenses(docs)).groupBy("doc_id").agg(
        F.count("*").alias("n_notices"), F.array_join(F.sort_array(F.collect_set("family")), ",").alias("families")
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_notices", F.lit(0)).alias("n_notices"), F.coalesce("families", F.lit("")).alias("families")
    )
