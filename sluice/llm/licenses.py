"""Licence notices in documents, by a trained paragraph classifier.

A multinomial logistic regression over word pairs names the licence family of a line. It is
trained on the notices below and on all lines of the corpus that resemble none of them, which form
the class ``unknown``. The probability a family must reach is set from all such lines, and a
prediction stands only if the line also shares enough word pairs with a notice of that family.
Lines that have the same words and word pairs of notices are alike to the classifier, so they are
trained on as one row that weighs as much as they do together.
Everything runs as Spark SQL and Spark ML expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

FREE = "free software: you can redistribute it and/or modify it under the terms of the GNU "
LATER = (" as published by the Free Software Foundation, either version 3 of the License, or (at "
         "your option) any later version.")
CC = "This work is licensed under a Creative Commons "

# Short notices, standard headers and opening paragraphs of each licence family, a sentence each;
# numbers are compared as 0.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             f"This program is {FREE}Affero General Public License{LATER}",
             "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "This project is licensed under the terms of the Apache License 2.0",
               'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
               "this file except in compliance with the License.",
               "Unless required by applicable law or agreed to in writing, software distributed "
               'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
               "CONDITIONS OF ANY KIND, either express or implied.",
               "SPDX-License-Identifier: Apache-2.0"],
    "boost": ["Distributed under the Boost Software License, Version 1.0.",
              "SPDX-License-Identifier: BSL-1.0"],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list "
            "of conditions and the following disclaimer in the documentation and/or other "
            "materials provided with the distribution.",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["Licensed under CC BY 4.0.", f"{CC}Attribution 4.0 International License",
              "SPDX-License-Identifier: CC-BY-4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 f"{CC}Attribution-NonCommercial 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.",
                    f"{CC}Attribution-NonCommercial-NoDerivatives 4.0 International License",
                    "SPDX-License-Identifier: CC-BY-NC-ND-4.0"],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.",
                    f"{CC}Attribution-NonCommercial-ShareAlike 4.0 International License",
                    "SPDX-License-Identifier: CC-BY-NC-SA-4.0"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.",
                 f"{CC}Attribution-NoDerivatives 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-ND-4.0"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 f"{CC}Attribution-ShareAlike 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "cc0": ["Released under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0"],
    "epl": ["This program and the accompanying materials are made available under the terms of "
            "the Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "Released under the GNU General Public License v2 or later",
            f"This program is {FREE}General Public License{LATER}",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies.", "SPDX-License-Identifier: ISC"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             f"This library is {FREE}Lesser General Public License{LATER}",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.", "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one at "
            "https://mozilla.org/MPL/2.0/.", "SPDX-License-Identifier: MPL-2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain.",
                  "SPDX-License-Identifier: Unlicense"],
}

# A line of at least so many characters that ends within a sentence goes on in the next line.
WRAPPED = 40

# Made-up sentences that use the notices' words without being a notice.
OTHER = ["The driver must carry a valid license.", "He was licensed to sell food in public.",
         "This work is new.", "The general public was invited.", "The version is 2.0.",
         "Released under the bridge.", "The terms of the contract", "The source of the river"]


# All lines of a corpus together weigh as much as this many, so that notices count in any corpus.
PLAIN_WEIGHT = 4000


def _words(line: Column) -> Column:
    """Words of a line, lower-cased, numbers as 0."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"),
                                    "[^\\p{L}0]+", " "))
    return F.split(plain, " ")


def _with_pairs(words: Column) -> Column:
    """Words and neighbouring pairs of them."""
    n = F.size(words) - 1
    return F.concat(words, F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n),
                                      lambda a, b: F.concat(a, F.lit(" "), b)))


def word_pairs(line: Column) -> Column:
    """Words and neighbouring word pairs of a line, lower-cased, numbers as 0."""
    return _with_pairs(_words(line))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that could be a notice: those with a letter. Wrapped lines are joined to one."""
    lines = F.col("lines")

    def ends_before(k: Column) -> Column:
        before = F.rtrim(F.get(lines, k - 1))
        return (F.length(before) < WRAPPED) | F.substring(before, -1, 1).isin(*".:!?")

    # the text is split once, in a generator of one row, and not again for each use
    split = (docs.where("text IS NOT NULL")
             .select("doc_id", F.explode(F.array(F.split("text", "\n"))).alias("lines")))
    n = F.size(lines)
    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda k: (k == 0) | ends_before(k))
    ends = F.filter(F.sequence(F.lit(1), n), lambda k: (k == n) | ends_before(k))
    joined = F.zip_with(starts, ends, lambda a, b: F.struct(
        a.alias("line"), F.array_join(F.slice(lines, a + 1, b - a), "\n").alias("text")))
    return split.select("doc_id", F.inline(joined)).where(F.col("text").rlike("\\p{L}"))


def _line_grams(docs: DataFrame) -> DataFrame:
    """Lines that could be a notice, with their ``grams``: words and word pairs."""
    # a generator of one row, so that a line is cut into words once and not again for each use
    return (_lines(docs).select("*", F.explode(F.array(_words(F.col("text")))).alias("words"))
            .withColumn("grams", _with_pairs(F.col("words"))).drop("words"))


class LicenseModel:
    """Classifier, notices and the calibrated least probability of a family."""

    def __init__(self, spark: SparkSession, docs: DataFrame):
        """Train on the notices and on all lines of ``docs``."""
        self.families = [UNKNOWN, *NOTICES]
        notices = spark.createDataFrame(
            [(float(self.families.index(f)), t) for f, texts in NOTICES.items() for t in texts]
            + [(0.0, t) for t in OTHER], "label double, text string").withColumn(
            "grams", word_pairs(F.col("text")))
        rows = notices.select("label", "grams").collect()
        self.notices = [(f, [sorted(set(r["grams"])) for r in rows if r["label"] == k])
                        for k, f in enumerate(self.families) if k]
        vocabulary = sorted({g for r in rows for g in r["grams"]})
        self.counter = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="grams", outputCol="features")
        self.counter.setBinary(True)
        # what the classifier sees of each line, and how many lines show the same
        seen = F.filter("grams", lambda gram: gram.isin(vocabulary))
        alike = (_line_grams(docs).select(F.sort_array(F.array_distinct(seen)).alias("grams"))
                 .groupBy("grams").agg(F.count("*").alias("n")))
        plain = (alike.where(self._overlap() < 0.3).select(F.lit(0.0).alias("label"), "grams", "n")
                 .repartition(spark.sparkContext.defaultParallelism))
        fit = self.counter.transform(
            notices.select("label", "grams", F.lit(1).alias("n")).union(plain)).drop("grams").cache()
        lines = fit.where("label = 0").agg(F.sum("n")).first()[0]
        weight = F.when(F.col("label") > 0, 20.0).otherwise(
            F.col("n") * min(1.0, PLAIN_WEIGHT / lines))
        self.model = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=60, standardization=False,
            weightCol="weight").fit(fit.withColumn("weight", weight))
        # rounded up, so that there are few values to sort
        known = F.ceil((1 - vector_to_array(F.col("probability"))[0]) * 1000) / 1000
        top = (self.model.transform(fit.where("label = 0")).groupBy(known.alias("known"))
               .agg(F.sum("n").alias("n")).agg(F.percentile("known", 0.999, F.col("n"))).first()[0])
        self.least = max(0.5, top)
        fit.unpersist()

    def _overlap(self, family: Column | None = None, grams: Column | str = "grams") -> Column:
        """Largest share of a notice's word pairs that the line has, of one family or of any."""
        shares = []
        for name, notices in self.notices:
            for pairs in notices:
                share = F.size(F.array_intersect(grams, F.lit(pairs))) / len(pairs)
                shares.append(share if family is None else F.when(family == name, share))
        return F.greatest(*shares)

    def _lines_before(self) -> Column:
        """How many lines of a joined one can be left out before the notice begins."""
        parts = F.split("text", "\n")
        later = F.filter(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: self._overlap(
            F.col("guess"), word_pairs(F.array_join(F.slice(parts, k + 1, F.size(parts)), " ")))
            >= F.col("overlap"))
        return F.when(F.contains("text", F.lit("\n")), F.coalesce(F.array_max(later), F.lit(0))
                      ).otherwise(0)

    def scan(self, docs: DataFrame, min_overlap: float = 0.6) -> DataFrame:
        """Lines of ``docs`` that the classifier takes for a licence notice.

        Returns ``doc_id``, ``line`` (counted from 0; the first one of a wrapped notice), ``family``, ``probability`` and
        ``overlap``. Notices that no known one confirms have the family ``unknown``. Null and
        empty texts have no notices; every input row is scanned by itself, also a repeated one.
        """
        scored = self.model.transform(self.counter.transform(_line_grams(docs)))
        chances = vector_to_array(F.col("probability"))
        named = F.array(*map(F.lit, self.families))
        found = (scored.select("doc_id", "line", "text", "grams", chances.alias("chances"))
                 .where(1 - F.col("chances")[0] >= self.least)
                 .withColumn("probability", F.array_max(F.slice("chances", 2, len(NOTICES))))
                 .withColumn("guess", F.element_at(
                     named, F.array_position("chances", F.col("probability")).cast("int"))))
        overlap = F.coalesce(self._overlap(F.col("guess")), F.lit(0.0))
        return (found.withColumn("overlap", overlap)
                .withColumn("line", F.col("line") + self._lines_before())
                .select("doc_id", "line", F.when(F.col("overlap") >= min_overlap, F.col("guess"))
                        .otherwise(UNKNOWN).alias("family"), "probability", "overlap"))


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return LicenseModel(spark, docs).scan(docs)
