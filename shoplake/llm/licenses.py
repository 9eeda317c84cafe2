"""Which licence covers each file of a repository?

Notices and licence files are compared with templates by the cosine of sparse TF-IDF vectors.
A file without a notice of its own inherits from the licence file in the nearest directory
above it, found by joining the directories of its path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import new_run_dir

CREATIVE_COMMONS = {
    "CC-BY": "Attribution", "CC-BY-SA": "Attribution-ShareAlike", "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial", "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
# Each with its kind, version and date.
GNU = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"), "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"), "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"), "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007")}
BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met")
BSD_CONDITIONS = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_END = "This software is provided by the copyright holders and contributors as is and any express or implied warranties"


def gnu_notices(name: str, kind: str, version: str, date: str) -> list[str]:
    terms = f"is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    return [f"Licensed under the GNU {kind} Public License, version {version}.",
            f"This work is licensed under the GNU {kind} Public License, version {version}.",
            f"Licensed under the {name.split('-')[0]} {version}.",
            f"GNU {kind} Public License, Version {version}, {date}",
            f"This program {terms} as published by the Free Software Foundation; either version {version} of the License",
            f"This program {terms} version {version} as published by the Free Software Foundation."]


# The usual notices of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD_START + BSD_CONDITIONS + BSD_END],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        BSD_START + BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission. " + BSD_END],
    **{f"{name}-{version}": [
        f"Licensed under {name.replace('-', ' ', 1)} {version}.",
        f"Licensed under the Creative Commons {terms} {version} {scope} License.",
        f"creativecommons.org/licenses/{name[3:]}/{version}"]
       for name, terms in CREATIVE_COMMONS.items() for version, scope in CREATIVE_COMMONS_VERSIONS.items()},
    **{name: gnu_notices(name, *rest) for name, rest in GNU.items()},
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Artistic-1.0": ["The \"Artistic License\" Preamble The intent of this document is to state the conditions under which a Package may be copied"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003", "Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."],
}
# Notices that keep all rights. They often stand beside a licence, so they count only without one.
RESERVED = "all-rights-reserved"
RESERVING = [
    "All rights reserved.",
    "Proprietary and confidential.",
    "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    "No part of this work may be reproduced or distributed without the prior written permission of the copyright owner."]
# The start that several licences share tells little, so it counts only where no whole notice is found.
SHARED = {"BSD-3-Clause": [BSD_START]}
UNKNOWN = "unknown"
MIN_COSINE, CLEAR_COSINE = 0.75, 0.85
# Version 2.0 is the same word as version 2.
WORD = re.compile(r"[a-z]+|(?<![0-9]\.)[0-9]+(?:\.0*[1-9][0-9]*)*")
SENTENCE_END = re.compile(r"(?<=[.!?;])\s+")
# The tag that names a file's licence outright, or several joined by operators.
TAG = re.compile(r"(?i:spdx-license-identifier):[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
# Lines from the top in which a tag is about the whole file.
HEADER_LINES = 30
SPELLINGS = [("share-alike", "sharealike"), ("share alike", "sharealike"), ("non-commercial", "noncommercial"),
             ("no-deriv", "noderiv"), ("no deriv", "noderiv"), ("noderivatives", "noderivs"), ("gplv", "gpl ")]
# Words that are frequent in any text: they weigh least, and are the last ones to search for.
FREQUENT = set("""a above an and any are as at be by can code copy copyright date deal either except file files following form
forms free from general in is it its may met must name names no not of or other part person prior program public published software source
that the this to under use used v version with without work works written""".split())
LICENSE_FILE = r"(?i)^(licen[sc]e|copying)([._-][a-z0-9._-]*)?$"
# Such a file may also be program code, as license.py is. These names are licence texts whatever they say.
LICENSE_TEXT = (r"^(?i:licen[sc]e|copying)([-_][A-Za-z0-9]+(\.[0-9]+)*)*"
                r"(\.(?i:txt|text|md|markdown|rst|adoc|html?|rtf)|\.[A-Z][A-Za-z0-9.-]*)?$")


def normal(text: str) -> str:
    """The text in lower case, with one spelling for each of the terms that licences are told apart by."""
    text = text.lower()
    for spelling, usual in SPELLINGS:
        text = text.replace(spelling, usual)
    return text


class Templates:
    """TF-IDF vectors of the templates' notices."""

    def __init__(self, templates: dict[str, list[str]], min_cosine: float):
        self.min_cosine = min_cosine
        ranked = [(3, templates), (2, SHARED if templates else {}), (0, {RESERVED: RESERVING})]
        texts = [(name, WORD.findall(normal(text))) for _, group in ranked for name, texts in group.items() for text in texts]
        notices = [(name, Counter(words)) for name, words in texts]
        self.ranks = [rank for rank, group in ranked for texts in group.values() for _ in texts]
        # The version in a licence's name, if the notice states it: close relatives differ in it alone.
        self.versions = [set(WORD.findall(re.sub("[^0-9.]+", " ", name))) & words.keys() for name, words in notices]
        spread = Counter(word for _, words in notices for word in words)
        self.weights = {word: 1.0 if word in FREQUENT else 1 + math.log(len(notices) / n) for word, n in spread.items()}
        # A word that no template has counts as if one had it.
        self.unknown = 1 + math.log(len(notices))
        self.by_word: dict[str, list[tuple[int, float]]] = {}
        self.names = [name for name, _ in notices]
        self.identifiers = {name.lower(): name for name in templates}
        for i, (_, words) in enumerate(notices):
            length = math.sqrt(sum((n * self.weights[w]) ** 2 for w, n in words.items()))
            for word, n in words.items():
                self.by_word.setdefault(word, []).append((i, n * self.weights[word] / length))
        # Words without which no text can reach the threshold: the other words of each notice
        # together weigh too little. Words that are rare elsewhere are taken first.
        # Each comes with its places in the notices and their lengths.
        self.anchors: dict[str, set[tuple[int, int]]] = {}
        self.longest = max(len(words) for _, words in texts)
        for i, (_, words) in enumerate(notices):
            rest = 1.0
            for word in sorted(words, key=lambda w: (w in FREQUENT or w[0].isdigit(), -self.weights[w], -len(w), w)):
                if rest < min_cosine ** 2:
                    break
                self.anchors.setdefault(word, set()).update(
                    (at, len(texts[i][1])) for at, w in enumerate(texts[i][1]) if w == word)
                rest -= dict(self.by_word[word])[i] ** 2

    def nearest(self, found: list[str]) -> tuple[int, float, str | None]:
        """Rank, cosine and licence of the best template for some words; the first in template
        order wins ties. The licence is ``unknown`` where only another version has a template."""
        words = Counter(found)
        length, products = 0.0, [0.0] * len(self.names)
        for word, n in words.items():
            weight = n * self.weights.get(word, self.unknown)
            length += weight * weight
            for i, part in self.by_word.get(word, ()):
                products[i] += weight * part
        length = math.sqrt(length)
        best = (-1, 0.0, None)
        for i, product in enumerate(products):
            if product and product >= self.min_cosine * length:
                stated = self.versions[i] <= words.keys()
                match = self.ranks[i] if stated else 1, product / length, self.names[i] if stated else UNKNOWN
                best = max(best, match, key=lambda b: b[:2])
        return best

    def tagged(self, text: str, top: bool) -> str | None:
        """The licence that the first tag in the text, or at its top, names, also one without a template. Whether later
        versions are allowed too is left out, as in the names of the templates."""
        tag = TAG.search(text)
        if not tag or top and text.count("\n", 0, tag.start()) >= HEADER_LINES:
            return None

        def usual(identifier: re.Match) -> str:
            plain = re.sub(r"(?i)(-only|-or-later|\+)$", "", identifier[0])
            return self.identifiers.get(plain.lower(), identifier[0])

        return re.sub(r"[\w.+-]+", usual, tag[1].rstrip("."))

    def parts(self, text: str, words: list[str]) -> Iterator[tuple[int, list[str]]]:
        """The places where a notice may stand, with their words: paragraphs, lines and sentences with
        an anchor, and around each anchor as many words as its notices have, or a few more. A
        place is told in words from the top, roughly so for paragraphs."""
        hits = self.anchors.keys() & set(words)
        end = 0
        for paragraph in text.split("\n\n") if hits else ():
            start, end = end, end + len(paragraph) + 2
            if any(hit in paragraph for hit in hits):
                for part in dict.fromkeys([paragraph, *paragraph.split("\n"), *SENTENCE_END.split(paragraph)]):
                    if any(hit in part for hit in hits):
                        found = WORD.findall(part)
                        if len(found) <= 2 * self.longest:  # in longer ones a notice would not stand out
                            yield text.find(part, start) * len(words) // len(text), found
        spans = set()
        for i, word in enumerate(words) if hits else ():
            if word in hits:
                for at, length in self.anchors[word]:
                    start = max(0, i - at)
                    spans |= {(start, start + length), (start, start + length + length // 4 + 1)}
        for start, end in sorted(spans):
            yield start, words[start:end]

    def of_text(self, text: str | None) -> dict | None:
        """The licence that a text names by a tag in its header, otherwise its best notice. A tag
        further down may be about a part only, so any whole notice comes before it. So does the
        first of several clear notices, because others follow it for parts that have their own."""
        if tagged := self.tagged(text or "", top=True):
            return {"license": tagged, "cosine": 1.0}
        tagged, text = self.tagged(text or "", top=False), normal(text or "")
        found = [(at, self.nearest(words)) for at, words in self.parts(text, WORD.findall(text))]
        first = min((at for at, match in found if match[0] == 3 and match[1] >= CLEAR_COSINE), default=None)
        best = max((match for at, match in found if first is None or at <= first + self.longest), default=(-1, 0.0, None),
                   key=lambda b: b[:2])
        if tagged and best[0] < 3:
            return {"license": tagged, "cosine": 1.0}
        return {"license": best[2], "cosine": best[1]} if best[2] else None


def notice(text: Column | str, templates: dict[str, list[str]] = TEMPLATES, min_cosine: float = MIN_COSINE) -> Column:
    """Struct column ``license, cosine`` of the nearest template, null below the threshold.
    Texts that only reserve all rights get the licence ``all-rights-reserved``."""

    @F.pandas_udf("license string, cosine double")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Templates(templates, min_cosine)
        for texts in batches:
            rows = [known.of_text(t) or {"license": None, "cosine": None} for t in texts]
            yield pd.DataFrame(rows, columns=["license", "cosine"])

    return found(text)


def file_licenses(files: DataFrame, repository_column: str = "repository", path_column: str = "path",
                  text_column: str = "text", templates: dict[str, list[str]] = TEMPLATES,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """The files without their text, with ``license``, ``cosine`` and ``inherited_from``.

    A file's own notice counts first; otherwise the licence file of the nearest directory at or
    above its own, whose path ``inherited_from`` names. Among several licence files of one
    directory the nearest to its template wins, then the first by name. A licence file that no
    template matches has and hands down the licence ``unknown``, because the licence of a
    directory further up does not hold below it. Files without either, and files without a path
    or repository and a notice, have a null licence. Repeated rows are treated alike. Columns with
    the names of the three new ones are replaced.
    """
    slash = F.lit("/")
    path = F.regexp_replace(F.col(path_column), "^/+", "")
    kept = [c for c in files.columns if c.lower() not in (text_column.lower(), "license", "cosine", "inherited_from")]
    own = files.select(*kept,
                       notice(F.col(text_column), templates, min_cosine).alias("_own"), F.split(path, slash).alias("_parts"))
    # The texts are scanned once; three steps below read the small table that this leaves.
    stored = new_run_dir(files.sparkSession, "license-notices")
    own.write.parquet(stored)
    own = files.sparkSession.read.schema(own.schema).parquet(stored)
    unlisted = F.col("_own.license").isNull() & F.element_at("_parts", -1).rlike(LICENSE_TEXT)
    own = own.withColumn("_own", F.struct(F.when(unlisted, UNKNOWN).otherwise(F.col("_own.license")).alias("license"),
                                          F.col("_own.cosine").alias("cosine")))
    depth = F.size("_parts") - 1
    folder = F.array_join(F.slice("_parts", F.lit(1), depth), "/")
    order = F.struct((-F.coalesce("_own.cosine", F.lit(0.0))).alias("far"), path.alias("path"), F.col("_own.license").alias("license"))
    granted = (own.where(F.element_at("_parts", -1).rlike(LICENSE_FILE) & F.col("_own.license").isNotNull())
               .groupBy(F.col(repository_column).alias("_repository"), folder.alias("_folder")).agg(F.min(order).alias("_grant")))
    # Licences are handed down to folders, not files: there are far fewer of them.
    folders = (own.where(F.col("_own.license").isNull() & F.col("_parts").isNotNull())
               .select(F.col(repository_column).alias("_repository"), folder.alias("_below")).distinct())
    parts = F.split("_below", slash)
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    handed = (folders.withColumn("_folder", F.explode(F.array_distinct(above))).join(granted, ["_repository", "_folder"])
              .groupBy("_repository", "_below").agg(F.max_by("_grant", F.length("_folder")).alias("_grant")))
    lacking = F.col("_own.license").isNull()
    inherits = lacking & (F.col(repository_column) == F.col("_repository")) & (F.col("_within") == F.col("_below"))
    return (own.withColumn("_within", folder).join(handed, inherits, "left")
            .select(*[own[c] for c in kept],
                    F.coalesce("_own.license", "_grant.license").alias("license"), F.col("_own.cosine").alias("cosine"),
                    F.col("_grant.path").alias("inherited_from")))
