"""Licence notices in documents.

A logistic regression over word pairs tells which family of licences a
paragraph belongs to, or none.  It learns from the wordings below and from a
bounded sample of the corpus's own paragraphs, and its class of paragraphs that
are no notice is calibrated on others of them.  A prediction counts when the
paragraph also holds most of one of the family's wordings.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Wording that identifies each family.
TEMPLATES = {
    "AGPL": ["licensed under the GNU Affero General Public License", "GNU Affero General Public License version 3"],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
    ],
    "BSD": ["Released under the BSD License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC BY": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": [
        "licensed under the GNU General Public License",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "LGPL": ["licensed under the GNU Lesser General Public License", "under the terms of the GNU Lesser General Public License"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Public domain": ["dedicated to the public domain", "free and unencumbered software released into the public domain"],
}
#: Names that notices call a licence by.
NAMES = {
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL"],
    "Apache": ["the Apache License", "the Apache 2.0 License", "Apache 2.0"],
    "Artistic": ["the Artistic License"],
    "BSD": ["the BSD License", "a BSD style license", "the BSD 2 Clause", "the BSD 3 Clause", "the 2 Clause BSD License", "the 3 Clause BSD License"],
    "Boost": ["the Boost Software License"],
    "CC BY": ["CC BY", "a Creative Commons Attribution License", "the Creative Commons Attribution License"],
    "CC BY-NC": ["CC BY-NC", "a Creative Commons Attribution-NonCommercial", "the Creative Commons Attribution-NonCommercial"],
    "CC BY-ND": ["CC BY-ND", "a Creative Commons Attribution-NoDerivatives", "the Creative Commons Attribution-NoDerivatives"],
    "CC BY-SA": ["CC BY-SA", "a Creative Commons Attribution-ShareAlike", "the Creative Commons Attribution-ShareAlike"],
    "CDDL": ["the Common Development and Distribution License"],
    "EPL": ["the Eclipse Public License"],
    "EUPL": ["the European Union Public Licence"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "ISC": ["the ISC License"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "MIT": ["the MIT License", "an MIT License"],
    "MPL": ["the Mozilla Public License"],
    "OFL": ["the SIL Open Font License"],
    "Public domain": ["CC0", "the Unlicense"],
    "zlib": ["the zlib License"],
}
#: Sentences about licences, terms and permissions that grant nothing.
ORDINARY = [
    "All rights reserved",
    "The restaurant was licensed under the old rules of the city",
    "You need a driving license to rent a car from this office",
    "This offer is subject to the terms of the agreement",
    "The work is licensed to another company for a yearly fee",
    "The album was released under the name of the band",
    "Delivery is free of charge to any person in the city",
    "Permission is hereby refused",
    "The general public may visit the garden on Sunday",
    "Version 2.0 of the program was released in May",
    "A copy of this letter is sent to the office",
]
UNKNOWN = "none"
WORDINGS = {
    family: TEMPLATES.get(family, []) + [f"under {start}{name}" for name in NAMES.get(family, []) for start in ("", "the terms of ")]
    for family in sorted({*TEMPLATES, *NAMES})
}
CONTAINED = 0.8


def word_pairs(text: Column | str) -> Column:
    """Distinct hashes of neighbouring words, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))


class Classifier(NamedTuple):
    families: list[str]
    #: One per family; that of ``UNKNOWN`` is calibrated.
    intercepts: list[float]
    #: Number of each word pair of the wordings (``pair``, ``number``).
    numbers: DataFrame
    #: One row: ``weights`` of each pair by family, and the pairs of each wording (``wordings``).
    weights: DataFrame
    #: Share of held-out paragraphs without a notice that are taken for one before they are compared with wordings.
    mistaken: float


def _units(docs: DataFrame, id_col: str, numbers: DataFrame) -> DataFrame:
    """Lines and whole paragraphs with the numbers of known word pairs (``has``):
    ``id_col``, ``paragraph`` (its number), ``unit`` (line, or -1 for the whole)
    and ``line`` (where the first known pair is).

    Paragraphs end at lines without letters and digits.  A line goes on to the
    first word of the next one."""
    paragraphs = docs.select(id_col, F.posexplode(F.split("text", r"\n(?:[^\p{L}\p{N}\n]*\n)+")).alias("paragraph", "text"))
    # Explodes are evaluated once a row, so no text is split again for each of its lines.
    lines = paragraphs.select(id_col, "paragraph", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    with_next = F.transform("lines", lambda x, i: F.concat_ws(" ", x, F.regexp_extract(F.coalesce(F.get("lines", i + 1), F.lit("")), r"[\p{L}\p{N}]+", 0)))
    lines = lines.select(id_col, "paragraph", F.posexplode(with_next).alias("line", "words"))
    pairs = lines.select(id_col, "paragraph", "line", F.explode(word_pairs("words")).alias("pair")).where("pair is not null")
    # One row for each word pair of the fixed wordings.
    seen = pairs.join(F.broadcast(numbers), "pair")
    units = seen.withColumn("unit", F.explode(F.array("line", F.lit(-1)))).groupBy(id_col, "paragraph", "unit")
    # Every wording has two pairs at least, and both are needed then.
    return units.agg(F.collect_set("number").alias("has"), F.min("line").alias("line")).where(F.size("has") > 1)


def calibrated(logits: np.ndarray, notices: np.ndarray, prior: float = 10.0) -> float:
    """What to add to the first class's logits so that its probabilities add up to
    the number of rows that are no ``notices``.

    A few rows say little about that: the result stays near 0 until there are
    many more than ``prior``."""
    others = np.log(np.exp(logits[:, 1:] - logits[:, 1:].max()).sum(axis=1)) + logits[:, 1:].max()
    low, high = -30.0, 30.0
    for _ in range(50):
        middle = (low + high) / 2
        expected = (1 / (1 + np.exp(np.clip(others - logits[:, 0] - middle, -700, 700)))).sum()
        low, high = (middle, high) if expected + prior * middle < (~notices).sum() else (low, middle)
    return middle


def train(spark: SparkSession, docs: DataFrame, paragraphs: int = 20_000) -> Classifier:
    """Fits the classifier.

    Examples of families are the wordings, whole and with words missing at
    either end.  Examples of other text are ordinary sentences and lines and
    paragraphs of ``docs`` that share word pairs with wordings without holding
    most of one.  About ``paragraphs`` different ones with the smallest hashes
    are taken, and every fourth is held out to calibrate the unknown class."""
    families = [UNKNOWN, *WORDINGS]
    examples = [(0, text) for text in ORDINARY]
    for label, texts in enumerate(WORDINGS.values(), 1):
        for words in map(str.split, texts):
            spare = len(words) // 5
            examples += [(label, " ".join(words[a : len(words) - b])) for a in range(spare + 1) for b in range(spare + 1)]
    rows = spark.createDataFrame(examples, "label int, text string").select("label", word_pairs("text").alias("pairs")).collect()
    whole = [(f, t) for f, texts in WORDINGS.items() for t in texts]
    made = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(whole)], "k int, text string")
    parts = {r.k: {p for p in r.pairs if p is not None} for r in made.select("k", word_pairs("text").alias("pairs")).collect()}
    vocabulary = {p: i for i, p in enumerate(sorted(set().union(*parts.values())))}
    wordings = [[vocabulary[p] for p in parts[k]] for k in range(len(whole))]
    numbers = spark.createDataFrame([*vocabulary.items()], "pair long, number int")

    # Documents are thinned out by hash to about as many as needed, equal ones count once.
    share = min(1.0, paragraphs / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select(F.xxhash64("text").alias("id"), "text")
    sample = _units(some, "id", numbers).select(F.array_sort("has").alias("has")).distinct()
    sample = [r.has for r in sample.orderBy(F.xxhash64("has"), "has").limit(paragraphs).collect()]
    notice = [any(len(set(w) & set(has)) >= CONTAINED * len(w) for w in wordings) for has in sample]
    learned = [has for k, has in enumerate(sample) if k % 4 and not notice[k]]

    schema = T.StructType([T.StructField("label", T.DoubleType()), T.StructField("features", VectorUDT()), T.StructField("weight", T.DoubleType())])
    data = [(float(r.label), tuple(sorted({vocabulary[p] for p in r.pairs if p in vocabulary}))) for r in rows]
    # Most paragraphs grant nothing: as many empty examples as there are others.
    data += [(0.0, tuple(has)) for has in learned] + [(0.0, ())] * len(rows)
    # Families with few wordings count as much as those with many.
    counts = Counter(label for label, _ in data)
    data = [(label, Vectors.sparse(len(vocabulary), dict.fromkeys(x, 1.0)), (len(WORDINGS) if label == 0 else 1) / counts[label]) for label, x in data]
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.0002, standardization=False, maxIter=60).fit(spark.createDataFrame(data, schema))
    table, intercepts = model.coefficientMatrix.toArray().T, model.interceptVector.toArray().copy()

    held_out, mistaken = [k for k in range(0, len(sample), 4)], 0.0
    if held_out:
        logits = np.array([intercepts + table[sample[k]].sum(axis=0) for k in held_out])
        real = np.array([notice[k] for k in held_out])
        shift = calibrated(logits, real)
        intercepts[0] += shift
        logits[:, 0] += shift
        mistaken = float((logits[~real].argmax(axis=1) > 0).mean()) if not real.all() else 0.0
    one_row = spark.createDataFrame([(table.tolist(), wordings)], "weights array<array<double>>, wordings array<array<int>>")
    return Classifier(families, intercepts.tolist(), numbers, one_row, mistaken)


def find_licenses(spark: SparkSession, docs: DataFrame, model: Classifier | None = None, id_col: str = "doc_id") -> DataFrame:
    """Licence notices: ``id_col``, ``paragraph`` (its number, from 0), ``line`` (of
    the paragraph, from 0, where the notice starts), ``family``, ``probability`` and
    ``contained`` (share of the closest wording's word pairs that are there).

    Single lines and whole paragraphs, which end at a line without words, are
    judged; a paragraph adds the families that none of its lines shows alone.
    One counts if a family is more likely than all else and if it holds
    ``CONTAINED`` of one of that family's wordings.  Null and empty texts have no
    notices.  Rows with equal ids and texts give one notice each time only if
    their ids differ; other columns are not read.  Without a ``model`` one is
    trained on ``docs``.
    """
    model = model or train(spark, docs)
    owners = [f for f, texts in WORDINGS.items() for _ in texts]
    start = F.array(*map(F.lit, model.intercepts))
    judged = _units(docs, id_col, model.numbers).crossJoin(F.broadcast(model.weights)).select(
        id_col, "paragraph", "unit", "line",
        F.aggregate("has", start, lambda sums, i: F.zip_with(sums, F.get("weights", i), lambda a, b: a + b)).alias("logits"),
        F.transform("wordings", lambda w: F.size(F.array_intersect(w, "has")) / F.size(w)).alias("shares"),
    )
    top = F.array_max("logits")
    odds = F.aggregate(F.transform("logits", lambda x: F.exp(x - top)), F.lit(0.0), lambda a, b: a + b)
    names, of = F.array(*map(F.lit, model.families)), F.array(*map(F.lit, owners))
    found = judged.withColumn("family", F.get(names, (F.array_position("logits", top) - 1).cast("int"))).withColumn("probability", 1 / odds)
    own = F.zip_with("shares", of, lambda share, owner: F.when(owner == F.col("family"), share).otherwise(0.0))
    found = found.withColumn("contained", F.array_max(own))
    good = (F.col("family") != UNKNOWN) & (F.col("contained") >= CONTAINED)
    alone = F.max(F.col("unit") >= 0).over(Window.partitionBy(id_col, "paragraph", "family"))
    found = found.where(good).withColumn("alone", alone).where((F.col("unit") >= 0) == F.col("alone"))
    return found.select(id_col, "paragraph", "line", "family", "probability", "contained")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
