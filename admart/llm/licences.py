"""Licence notices in documents.

Paragraphs that mention licensing are classified by a logistic regression over
hashed word n-grams into licence families or none. A prediction below a
calibrated probability, or one that no template of its family confirms, is
``unknown``, a licence notice of a family that is not known here, or none if
even that is unlikely. Only Spark
expressions and Spark's own estimators run over the documents.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"

#: Usual wordings of licence notices by family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "This project is released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Distributed under the GNU GPL v2 or later license",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "the author has waived all copyright and related rights to this work under CC0 1.0",
    ],
    "reserved": [
        "All rights reserved",
        "Copyright Example Ltd. All rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the copyright holder",
    ],
}
#: Notices of other licences, which teach the classifier that a notice need not belong to a family above.
OTHER_NOTICES = [
    "Licensed under the Foobar Community License, version 7",
    "This work is licensed under the terms of the Example Public License",
    "Released under the Open Widget License",
    "Distributed under a custom license, see the accompanying file",
]
#: Sentences that mention licensing words but are no notices.
OTHER_SENTENCES = [
    "You need a driving licence to rent a car in most countries",
    "The city council gave permission to build a bridge over the river",
    "The warranty of the washing machine ends after two years",
    "She has held a pilot license since last summer and flies every week",
    "The court ruled on copyright in a case between two publishers",
    "The restaurant lost its licence to sell wine",
    "He asked for permission to leave the room",
    "The museum shows paintings that are in the public domain",
    "Copyright law differs between countries and changes over time",
    "The bank received a license to operate abroad",
    "The Apache people lived on the southern plains for centuries",
    "He studied physics at MIT before he moved to Boston",
    "The gnu is a large antelope of the African savanna",
    "Entry to the museum is free of charge on Sundays",
    "Mozilla and Apache are well known makers of software",
]
#: Words about licensing.
WORDING = r"(?i)licen[cs]e|copyright|permission|redistribut|public domain|creative commons|rights reserved|\bCC[ -]?(BY|0)"
#: A paragraph without any of these is not looked at: words about licensing, names of licences, and phrases from the
#: middle of long notices. The usual wordings have one even when their ends are missing.
CUES = (
    WORDING + r"|\b(apache|bsd|gnu|[al]?gpl|mpl|mozilla)|(?-i:\bMIT\b)"
    r"|free of charge|unencumbered|source and binary forms|source code (is governed|form)"
)
#: Paragraphs end at line breaks and after sentences.
BREAKS = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
SLOTS = 1 << 14
#: Share of a template's word pairs, or of the paragraph's if it is shorter, that confirms a family.
CONFIRMED = 0.6
#: Share of unseen texts without a known family that the least probability turns away.
TURNED_AWAY = 0.75


def with_terms(rows: DataFrame) -> DataFrame:
    """Add ``words``, ``pairs`` of neighbouring words and ``terms``, both together."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("words", words).withColumn("pairs", pairs).withColumn("terms", F.concat("words", "pairs"))


def _literal_rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """(family, text) rows as constants of a plan."""
    values = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("text")) for f, t in rows])
    return spark.range(1).select(F.inline(values))


def examples(spark: SparkSession) -> DataFrame:
    """Training rows: every wording whole and without some of its first and last words."""
    rows = [(f, t) for f, texts in TEMPLATES.items() for t in texts]
    rows += [(UNKNOWN, t) for t in OTHER_NOTICES] + [(NONE, t) for t in OTHER_SENTENCES]
    cut = with_terms(_literal_rows(spark, rows)).select("family", F.col("text").alias("wording"), F.split("text", " ").alias("w"), F.explode(F.array(*map(F.lit, range(3)))).alias("a"))
    cut = cut.select("family", "wording", "w", "a", F.explode(F.array(*map(F.lit, range(3)))).alias("b"))
    kept = F.slice("w", F.col("a") + 1, F.greatest(F.size("w") - F.col("a") - F.col("b"), F.lit(2)))
    return with_terms(cut.select("family", "wording", F.concat_ws(" ", kept).alias("text")))


class Classifier:
    """A fitted regression, its families in order of their index, and the least probability of a known family."""

    def __init__(self, spark: SparkSession):
        self.families = [NONE, UNKNOWN, *TEMPLATES]
        index = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1
        known = F.col("family").isin(list(TEMPLATES))
        unseen = ~known & (F.pmod(F.hash("wording"), F.lit(2)) == 0)
        rows = self.hashed(examples(spark).withColumns({"label": index.cast("double"), "unseen": unseen})).select("label", "features", "unseen")
        regression = LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial")
        mistaken = self.scored(regression.fit(rows.where("not unseen")), rows.where("unseen")).where("best > 1")
        self.least = max(0.5, mistaken.agg(F.percentile_approx("probability", TURNED_AWAY)).first()[0] or 0.0)
        self.model = regression.fit(rows)

    @staticmethod
    def hashed(rows: DataFrame) -> DataFrame:
        return HashingTF(numFeatures=SLOTS, binary=True, inputCol="terms", outputCol="features").transform(rows)

    @staticmethod
    def scored(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
        """Add ``best``, the index of the likeliest family, and its ``probability``."""
        found = model.setProbabilityCol("_chances").setPredictionCol("best").setRawPredictionCol("_raw").transform(rows)
        return found.withColumn("probability", F.array_max(vector_to_array("_chances"))).drop("_chances", "_raw", "features")

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family``, ``probability`` and ``similarity`` to paragraphs with a ``text``; those of no licence are left out."""
        found = self.scored(self.model, self.hashed(with_terms(paragraphs))).withColumn(
            "predicted", F.get(F.array(*map(F.lit, self.families)), F.col("best").cast("int"))
        )
        spark = paragraphs.sparkSession
        templates = with_terms(_literal_rows(spark, [(f, t) for f, texts in TEMPLATES.items() for t in texts]))
        templates = templates.groupBy(F.col("family").alias("predicted")).agg(F.collect_list("pairs").alias("templates"))
        shared = lambda t: F.try_divide(F.size(F.array_intersect(t, "pairs")), F.least(F.size(F.array_distinct(t)), F.size(F.array_distinct("pairs"))))
        # One row per family above.
        found = found.where(F.col("predicted") != NONE).join(F.broadcast(templates), "predicted", "left")
        found = found.withColumn("similarity", F.coalesce(F.array_max(F.transform("templates", shared)), F.lit(0.0)))
        sure = (F.col("probability") >= self.least) & (F.col("similarity") >= CONFIRMED)
        # Where a licence is only named, a template has to match at least in part.
        notice = F.col("text").rlike(WORDING) | (F.col("similarity") >= CONFIRMED / 2)
        found = found.where(sure | (F.col("probability") >= 0.5) & notice)
        return found.select(*paragraphs.columns, F.when(sure, F.col("predicted")).otherwise(UNKNOWN).alias("family"), "probability", "similarity")


def notices(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text, family, probability, similarity): every licence notice of every document.

    ``paragraph`` counts the document's paragraphs from 0. Null and empty
    texts have no notices; repeated rows repeat theirs.
    """
    text = F.col("text").cast("string")
    mentioning = docs.select("doc_id", text.alias("text")).where(F.col("text").rlike(CUES))
    paragraphs = mentioning.select("doc_id", F.posexplode(F.split("text", BREAKS)).alias("paragraph", "text")).where(F.col("text").rlike(CUES))
    return Classifier(docs.sparkSession).classify(paragraphs)
