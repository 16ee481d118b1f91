"""Find licence notices in documents.

All steps are built-in column functions.  A text that has none of the words which every
match of a template must contain is done after a plain substring search.  In the others,
overlapping windows as long as a template are hashed: sixteen minima of a window's word
shingles, each a band of its own, are joined with those of the templates and so name the few
that a window may hold.  A window that covers a template holds it with a similarity above one
half, so fewer than one in 50,000 is missed.  Only the named ones are then verified, by the
exact share of the template's shingles, and by the words that tell a licence or version from
its relatives, which must all be there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bombsight.functions.plan import fence

SHINGLE_WORDS = 5
BANDS = 16
LEAST_CONTAINED = 0.8

#: Notices as authors put them into texts, and the operative paragraphs of short licences.
#: What stands in square brackets, five words or more, must occur exactly.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0 notice": "This work is licensed under the [GNU General Public License, version 3].",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a [Creative Commons Attribution 4.0] International License",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "all rights reserved": "All rights reserved.",
    "MIT short notice": "Licensed under the MIT License.",
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission"
    ),
    "BSD-4-Clause": (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement"
    ),
    "Apache-1.1": "This product includes software developed by the Apache Software Foundation",
    "Apache-2.0": "[Apache License Version 2.0, January 2004]",
    "MPL-1.0 notice": "The contents of this file are subject to the [Mozilla Public License Version 1.0]",
    "MPL-1.1 notice": "The contents of this file are subject to the [Mozilla Public License Version 1.1]",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    "EPL-1.0 notice": "made available under the terms of the [Eclipse Public License v1.0]",
    "EPL-2.0 notice": "made available under the terms of the [Eclipse Public License 2.0]",
    "BSL-1.0 notice": "Distributed under the [Boost Software License, Version 1.0]",
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license"
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0 notice": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0 software notice": (
        "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"
    ),
    "CC0-1.0 short notice": "Licensed under CC0 1.0",
    "CC0-1.0": "The person who associated a work with this deed has dedicated the work to the public domain",
}

#: Name, full name, version and the date in the heading of the licences for free software.
_GNU_LICENSES = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
for _name, _full, _version, _date in _GNU_LICENSES:
    _terms = "is free software; you can redistribute it and/or modify it under the terms of the"
    _publisher = "published by the Free Software Foundation"
    TEMPLATES |= {
        _name: f"[{_full} Version {_version}, {_date}]",
        f"{_name} notice": f"This work is licensed under the [{_full}, version {_version}].",
        f"{_name} short notice": f"licensed under the [{_full} v{_version}]",
        f"{_name} header": f"{_terms} [{_full} as] {_publisher}; either [version {_version} of the License]",
        f"{_name} old header": f"{_terms} [{_full} as] {_publisher}; either [version {_version}, or (at your option)] any later version",
        f"{_name} fixed header": f"{_terms} [{_full} version {_version} as] {_publisher}",
    }
for _version in ("1.1", "1.2", "1.3"):
    TEMPLATES[f"GFDL-{_version} notice"] = (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the "
        f"[GNU Free Documentation License, Version {_version}]"
    )
for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
    _works = "NoDerivatives" if _version == "4.0" else "NoDerivs"
    for _name, _full in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": f"Attribution-{_works}",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": f"Attribution-NonCommercial-{_works}",
    }.items():
        if (_name, _version) != ("BY", "4.0"):
            TEMPLATES[f"CC-{_name}-{_version} full notice"] = f"This work is licensed under a [Creative Commons {_full} {_version}]"
        if (_name, _version) != ("BY-NC", "4.0"):
            TEMPLATES[f"CC-{_name}-{_version} short notice"] = f"Licensed under CC {_name} {_version}."


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column, size: int) -> Column:
    """Hashes of ``size`` consecutive words, in order; none for fewer words."""
    count = F.size(words) - size + 1
    places = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.slice(words, i, size)))


@dataclass
class Template:
    """A template with its words per shingle, distinct shingle hashes, band minima and the shingles that must occur."""

    name: str
    size: int
    shingles: list[int]
    minima: list[int]
    words: list[str]
    exact: list[int]

    @property
    def window(self) -> int:
        """The next power of two of its number of shingles."""
        return 1 << (len(self.shingles) - 1).bit_length()

    def anchors(self, least: float) -> set[str]:
        """Long, so rather rare words without which less than ``least`` of the shingles remain."""
        sets = {tuple(self.words[i : i + self.size]) for i in range(len(self.words) - self.size + 1)}
        left, chosen = sets, set()
        for word in sorted(set(self.words), key=lambda w: (-len(w), w)):
            if len(left) < least * len(sets):
                break
            chosen.add(word)
            left = {s for s in left if word not in s}
        return chosen


def _minima(shingles: Column) -> Column:
    """The smallest of the shingles' hashes for each band."""

    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))))

    return F.array(*[least(band) for band in range(BANDS)])


def load_templates(spark: SparkSession, templates: dict[str, str]) -> list[Template]:
    """Hash the templates with the same functions as the documents."""
    rows = spark.createDataFrame(list(templates.items()), "name string, text string").withColumn("words", words_of(F.col("text")))
    loaded = []
    for short in (True, False):
        part = rows.where((F.size("words") < SHINGLE_WORDS) if short else (F.size("words") >= SHINGLE_WORDS))
        sizes = range(1, SHINGLE_WORDS) if short else [SHINGLE_WORDS]
        for size in sizes:
            own = part.where(F.size("words") == size) if short else part
            hashed = own.withColumn("shingles", F.array_distinct(shingles_of(F.col("words"), size)))
            phrases = F.regexp_extract_all("text", F.lit(r"\[([^\]]*)\]"), F.lit(1))
            exact = F.flatten(F.transform(phrases, lambda phrase: shingles_of(words_of(phrase), size)))
            for r in hashed.select("name", "words", "shingles", _minima(F.col("shingles")).alias("minima"), exact.alias("exact")).collect():
                loaded.append(Template(r["name"], size, r["shingles"], r["minima"], r["words"], r["exact"]))
    return loaded


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = LEAST_CONTAINED) -> DataFrame:
    """doc_id, license, contained (share of the template's shingles) and first_word for every match.

    One row per document row and template; ``first_word`` is the place of the first window
    that holds the match, counted in words from 0.  Templates of fewer than five words match
    as one whole sequence.  Texts are read whole; null and empty ones match nothing, and
    repeated rows each give their matches.  ``templates`` is a parameter of a few texts, not a table.
    """
    spark = docs.sparkSession
    loaded = load_templates(spark, templates)
    anchors = sorted({word for t in loaded for word in t.anchors(least)})
    lowered = F.lower(F.col("text"))
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where(reduce(or_, [lowered.contains(word) for word in anchors], F.lit(False)))
    if not loaded:
        return docs.selectExpr("doc_id", "'' as license", "0d as contained", "0 as first_word").where("false")
    # fences keep the optimizer from splitting and hashing a text again for every use of the result
    words = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    words = fence(words, "license_words")
    sizes = sorted({t.size for t in loaded})
    hashed = words.select("row", "doc_id", *[shingles_of(F.col("words"), size).alias(f"shingles_{size}") for size in sizes])
    known = sorted({value for t in loaded for value in t.shingles})
    any_known = [F.exists(f"shingles_{size}", lambda x: x.isin(known)) for size in sizes]
    hashed = fence(hashed, "license_shingles").where(reduce(or_, any_known))
    lengths = sorted({(t.size, t.window) for t in loaded})
    windows = F.concat(*[_windows(f"shingles_{size}", length) for size, length in lengths])
    rows = hashed.select("row", "doc_id", F.inline(windows))

    near = rows.where(F.exists("window", lambda x: x.isin(known)))  # without a common shingle there is no common minimum
    minima = F.array_distinct(_minima(F.col("window")))
    banded = near.select("row", "doc_id", "first_word", "around", F.explode(minima).alias("minimum"))
    named = banded.join(F.broadcast(_band_table(spark, loaded)), "minimum")
    share = F.size(F.array_intersect("around", "shingles")) / F.size("shingles")
    verified = named.where(F.size(F.array_except("exact", "around")) == 0).withColumn("contained", share)
    matches = verified.where(F.col("contained") >= least)
    best = matches.groupBy("row", "doc_id", "license").agg(
        F.max("contained").alias("contained"), F.min("first_word").alias("first_word")
    )
    return best.drop("row")


def _band_table(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """One row for each template and band minimum, with what verifies a match: 16 for a template at most."""
    rows = [(minimum, t.name, t.shingles, t.exact) for t in templates for minimum in sorted(set(t.minima))]
    return spark.createDataFrame(rows, "minimum long, license string, shingles array<long>, exact array<long>")


def _windows(column: str, length: int) -> Column:
    """Windows of ``length`` shingles a quarter of that apart, with as much again on either side."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(column) - 1, F.lit(0)), F.lit(max(1, length // 4)))
    return F.transform(starts, lambda i: F.struct(
        i.alias("first_word"),
        F.slice(column, i + 1, length).alias("window"),
        F.slice(column, F.greatest(i - length, F.lit(0)) + 1, 3 * length).alias("around"),
    ))
