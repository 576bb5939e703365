"""Licence notices in documents, found by comparing lines with licence templates.

Lines and templates are normalised to lower-case words. Their likeness is the Dice coefficient of
their word bigrams: twice the shared bigrams over the sum of both counts. A line with too few or too many
bigrams cannot reach the threshold with a template, so such templates are passed over unseen.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtab.llm.tables import table

LEAST_DICE = 0.8
#: Usual wordings of licence and copyright notices, by licence.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all-rights-reserved": ["All rights reserved."],
}
WORDS = re.compile(r"[^\W_]+").findall


def bigrams(line: str) -> Counter:
    """Word bigrams with repeats; marks at both ends give a single word some too."""
    words = ["^", *WORDS(line.lower()), "$"]
    return Counter(zip(words, words[1:]))


def dice(a: Counter, b: Counter) -> float:
    return 2 * (a & b).total() / (a.total() + b.total())


class LicenceTemplates:
    """Templates in order of their number of bigrams."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        self.templates = sorted(((t.total(), name, t) for name, texts in templates.items() for t in map(bigrams, texts)),
                                key=lambda t: t[:2])
        self.sizes = [size for size, _, _ in self.templates]
        self.words = {word for _, _, t in self.templates for pair in t for word in pair}

    def best(self, line: str) -> tuple[str, float] | None:
        """The most similar template's licence and its coefficient, if it reaches the threshold."""
        size = len(WORDS(line)) + 1
        reach = self.least / (2 - self.least)  # of the smaller to the larger count
        low, high = bisect_left(self.sizes, size * reach - 1e-9), bisect_right(self.sizes, size / reach + 1e-9)
        if low == high or size < 2:
            return None
        own = bigrams(line)
        score, name = max((dice(own, t), name) for _, name, t in self.templates[low:high])
        return (name, score) if score >= self.least else None


@lru_cache(maxsize=4)
def usual_templates(least: float) -> LicenceTemplates:
    return LicenceTemplates(TEMPLATES, least)


def with_licences(docs: DataFrame, text: str = "text", least: float = LEAST_DICE) -> DataFrame:
    """``docs`` with ``licences``: line number, licence and coefficient of every notice, in order.

    Null and empty texts have none. Every line of the whole text is compared.
    """
    @F.pandas_udf("array<struct<line: int, licence: string, dice: double>>")
    def scan(texts: pd.Series) -> pd.Series:
        best = usual_templates(least).best
        return pd.Series([[{"line": k, "licence": hit[0], "dice": hit[1]} for k, line in enumerate((t or "").split("\n"))
                           if (hit := best(line))] for t in texts], dtype=object)

    return docs.withColumn("licences", scan(F.col(text)))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the licences it names and the number of notices, with the best likeness."""
    found = with_licences(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("licences.licence")).alias("licences"),
                        F.array_max("licences.dice").alias("best_dice"))
