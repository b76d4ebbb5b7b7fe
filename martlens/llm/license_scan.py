"""Licence notices in documents, found by a classifier and confirmed by templates.

Each line of a text is a paragraph. A logistic regression over hashed words and word pairs says which
licence family a paragraph belongs to, or that it is none. It learns from the wordings below, whole and
in part, and from ordinary lines of the corpus. Every paragraph is classified. A family is only believed if its probability
passes a level that held-back ordinary lines never pass, and if the paragraph shares enough word pairs with one of the
family's wordings. Words are hashed and weighed by numpy inside the tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.words import PUNCTUATION, mix, pieces, split_words

#: Usual wordings of notices by licence family.
WORDINGS: dict[str, list[str]] = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Distributed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "creative-commons-noncommercial": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "all-rights-reserved": [
        "Copyright (c) 2020 Example Corp. All rights reserved.",
        "All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without prior written permission.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "Alle Rechte vorbehalten.",
    ],
    "public-domain": [
        "Released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
#: Sentences that speak of licences, permission or releases without being a notice.
OTHER_SENTENCES = [
    "She renewed her driving licence last week.",
    "The pilot lost his license after the accident.",
    "The restaurant has no licence to sell alcohol.",
    "He asked for permission to leave the room early.",
    "The new permit and licence fees rise next year.",
    "Fishing without a licence is not allowed in the lake.",
    "The album was released under the Sony label.",
    "The film is distributed under another title.",
    "The young fish were released into the river.",
]
#: A paragraph with one of these speaks of licences; ordinary lines to learn from have none.
CUES = ("license", "licence", "copyright", "permission", "rights reserved", "redistribut")
#: Ordinary lines to learn from, at most, half of them held back to set the level.
ORDINARY = 2_000
NONE = "none"
LEAST_SHARED = 0.5
#: Hashed features: the first half for words, the second for pairs of neighbouring words.
FEATURES = 8192
#: Marks beyond ASCII that separate words.
MARKS = "“”„‘’«»–—…•©®™\u00a0"
FOUND = "array<struct<paragraph: int, text: string, family: string, probability: double, shared: double>>"


def word_pairs(text: str) -> frozenset[str]:
    """Distinct pairs of neighbouring words; of a single word, the word."""
    words = re.findall(r"[^\W_]+", text.lower())
    return frozenset(map(" ".join, pairwise(words)) if len(words) > 1 else words)


#: The word pairs of each wording, and those that only one family's wordings have.
PAIRS = {family: [word_pairs(t) for t in texts] for family, texts in WORDINGS.items()}
_USERS = Counter(p for known in (*PAIRS.values(), [word_pairs(t) for t in OTHER_SENTENCES]) for p in frozenset().union(*known))
OWN_PAIRS = {family: frozenset(p for p in frozenset().union(*known) if _USERS[p] == 1) for family, known in PAIRS.items()}


def shared_with(pairs: frozenset[str], family: str) -> float:
    """The part of the family's best wording's word pairs that ``pairs`` has."""
    return max(len(known & pairs) / len(known) for known in PAIRS[family])


@dataclass
class Lines:
    """The lines of some texts that have words: distinct ``features``, line after line from ``first`` on, the
    line's text and its number there, and whether it has one of the ``CUES``."""

    features: np.ndarray
    first: np.ndarray
    text: np.ndarray
    number: np.ndarray
    cue: np.ndarray


def _plain(text: str | None) -> str:
    if text and not text.isascii():
        for mark in MARKS:
            text = text.replace(mark, " ")
    return text or ""


def read_lines(texts: list[str | None]) -> Lines:
    words = split_words([_plain(t) for t in texts], PUNCTUATION)
    breaks = np.flatnonzero(words.data == 10)
    line, half = np.searchsorted(breaks, words.start), np.uint64(FEATURES // 2)
    follows = np.flatnonzero(line[1:] == line[:-1]) + 1
    pairs = mix(mix(words.hashes[follows - 1]) + words.hashes[follows]) % half + half
    keys = np.sort(np.concatenate([line * FEATURES + (words.hashes % half).astype(np.int64), line[follows] * FEATURES + pairs.astype(np.int64)]))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    first = np.flatnonzero(np.diff(keys // FEATURES, prepend=-1))
    found = keys[first] // FEATURES
    before = np.searchsorted(breaks, words.offsets)
    text = np.searchsorted(before, found, side="right") - 1
    data = words.data.tobytes()
    at = [m.start() for cue in CUES for m in re.finditer(cue.encode(), data)]
    return Lines(keys % FEATURES, first, text, found - before[text], np.isin(found, np.searchsorted(breaks, at)))


@dataclass
class FamilyModel:
    """Weights of the features for no family and each of ``families``, and the ``level`` that a believed family's probability passes."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    level: float

    def chances(self, lines: Lines) -> np.ndarray:
        """The probability of each family, by line."""
        if not len(lines.first):
            return np.zeros((0, len(self.families)))
        odds = np.add.reduceat(self.weights[lines.features], lines.first, axis=0) + self.bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds[:, 1:] / odds.sum(axis=1, keepdims=True)

    def notices(self, texts: list[str | None]) -> list[list[dict]]:
        """The notices of each text."""
        lines, found = read_lines(texts), [[] for _ in texts]
        chances = self.chances(lines)
        highest = chances.max(axis=1, initial=0)
        for i in np.flatnonzero(lines.cue | (highest > self.level)):
            text = re.split(r"\r?\n", texts[lines.text[i]])[lines.number[i]]
            family, pairs = self.families[chances[i].argmax()], word_pairs(text)
            shared = shared_with(pairs, family)
            if not (shared or lines.cue[i]):
                continue
            sure = highest[i] > self.level and shared >= LEAST_SHARED and (lines.cue[i] or not pairs.isdisjoint(OWN_PAIRS[family]))
            found[lines.text[i]].append({"paragraph": int(lines.number[i]), "text": text, "family": family if sure else "unknown",
                                         "probability": float(highest[i]), "shared": shared})
        return found


def paragraphs(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``paragraph`` from 0, ``text``) for the lines of ``docs``."""
    return docs.select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("paragraph", "text"))


def examples(lines: DataFrame, most: int = ORDINARY) -> DataFrame:
    """(``text``, ``family``, ``held_back``): the wordings with parts of them, and ordinary lines."""
    spark: SparkSession = lines.sparkSession
    known = [(text, family) for family, texts in WORDINGS.items() for text in texts] + [(t, NONE) for t in OTHER_SENTENCES]
    whole = spark.createDataFrame(known, "text string, family string")
    words = F.split("text", " ")
    # A notice is often cut or follows other words: learn from its beginnings and ends too.
    parts = whole.filter(F.size(words) > 6).select(
        F.explode(F.array(F.array_join(F.slice(words, 1, F.ceil(F.size(words) * 0.7).cast("int")), " "),
                          F.array_join(F.slice(words, F.ceil(F.size(words) * 0.3).cast("int"), F.size(words)), " "))).alias("text"), "family")
    usual = lines.filter(~F.col("text").rlike("(?i)" + "|".join(CUES)) & F.length("text").between(20, 2_000)).select("text", F.xxhash64("text").alias("hash"))
    # One line per remainder of its hash: at most ``most`` hashes, however often a line is repeated.
    chosen = usual.groupBy(F.pmod("hash", F.lit(most))).agg(F.min("hash").alias("hash")).select("hash")
    # Notices without a usual word would teach the model the opposite. Were it deterministic, Spark would look for them
    # before the join, in every line.
    notice = F.udf(lambda text: any(shared_with(word_pairs(text), family) >= LEAST_SHARED for family in WORDINGS), "boolean").asNondeterministic()
    ordinary = (usual.join(F.broadcast(chosen), "hash").distinct().filter(~notice("text"))
                .select("text", F.lit(NONE).alias("family"), (F.col("hash") % 2 == 0).alias("held_back")))
    return whole.unionByName(parts).withColumn("held_back", F.lit(False)).unionByName(ordinary)


def fit_families(lines: DataFrame) -> FamilyModel:
    """Learn the families from the wordings and from ordinary ``lines``."""
    families = [NONE, *sorted(WORDINGS)]
    features = F.udf(lambda text: SparseVector(FEATURES, [(int(i), 1.0) for i in np.unique(read_lines([text]).features)]), VectorUDT())
    rows = examples(lines).withColumn("features", features("text")).withColumn(
        "label", (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double"))
    rows = rows.withColumn("weight", F.when(F.col("family") == NONE, 0.05).otherwise(1.0)).repartition(4).cache()
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40, weightCol="weight").fit(rows.filter("not held_back"))
    probable = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    highest = model.transform(rows.filter("held_back")).agg(F.max(probable)).first()[0]
    rows.unpersist()
    # The small addition covers the rounding of sums.
    return FamilyModel(families[1:], model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray(), max(0.5, (highest or 0.0) + 1e-9))


def notice_finder(model: FamilyModel) -> Callable[[Column], Column]:
    """A column function from text to its notices."""
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([n for p in pieces(texts) for n in model.notices(list(texts.iloc[p]))], dtype=object)
    return find


def license_notices(docs: DataFrame) -> DataFrame:
    """One row per paragraph that looks like a licence notice: ``doc_id``, ``paragraph``, ``text``,
    ``family``, ``probability``, ``shared``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every paragraph is classified. ``family`` is "unknown" where one
    speaks of licences, or is probably a notice and shares a word pair with one, but no family is both probable and confirmed; ``shared`` is the part of
    the best wording's word pairs found in the paragraph. Null and empty texts have no notices.
    Repeated rows give repeated notices."""
    find = notice_finder(fit_families(paragraphs(docs)))
    return docs.select("doc_id", F.inline(find(F.col("text"))))
