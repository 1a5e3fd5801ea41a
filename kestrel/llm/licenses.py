"""Find license notices in texts by the shingles that they share.

Texts and notices are read as words without case and punctuation, in
shingles of five words.  Every shingle of a text is looked up among those of
the notices.  A notice is there when a stretch of the text that is a few times
as long as the notice holds at least 75 % of its shingles.  Notices that share
wording compete for each shingle of the text, and one that wins none is dropped.
Notices of fewer than five words must be there word for word.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources
from typing import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 4
SHINGLE_WORDS = 5
LEAST_SHARE = 0.75
#: A notice's shingles count together when they lie within so many words, or within twice its length.
LEAST_STRETCH = 64
#: Size of the bitmap that sorts out most other shingles.
BITS = 1 << 20

_GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The headers of the GNU licenses; a notice without a version has the family's name."""
    for family, name, versions in _GNU:
        for start in ("licensed under the", "released under the", "distributed under the", "under the terms of the"):
            yield family, f"{start} {name}"
        for version in versions:
            spdx = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            yield spdx, f"licensed under the {name}, version {version}"
            yield spdx, f"{name} version {version}"
            yield spdx, f"{name} v{version}"
            yield spdx, f"version {version} of the {name}"
            yield spdx, f"{family} v{version}"
            yield spdx, f"{family}v{version}"
            yield spdx, f"under the terms of the {name} version {version} as published by the Free Software Foundation"
            for only in ("", "either "):
                yield spdx, f"under the terms of the {name} as published by the Free Software Foundation; {only}version {version} of the License"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, name in _CREATIVE_COMMONS:
        for version in ("2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{short}-{version}"
            yield spdx, f"Licensed under CC {short} {version}"
            yield spdx, f"CC {short} {version}"
            yield spdx, f"Creative Commons {name} {version}"
            yield spdx, f"creativecommons.org/licenses/{short}/{version}"


def _whole_texts() -> Iterator[tuple[str, str]]:
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        yield file.name.removesuffix(".txt"), text
        if file.name == "GPL-3.0.txt":  # the AGPL is this text with the two names exchanged, but for a few sentences
            swapped = re.sub(r"(?i)GNU (Affero )?General", lambda m: "GNU General" if m[1] else "GNU Affero General", text)
            yield "AGPL-3.0", swapped


#: Notices by SPDX identifier, or by the family's name where they leave the version open.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "MIT License"),
    ("MIT", "opensource.org/licenses/MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "BSD License"),
    ("BSD", "governed by a BSD-style license"),
    ("BSD-2-Clause", "BSD 2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Unlicense", "released under the Unlicense"),
    ("Unlicense", "unlicense.org"),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "eclipse.org/legal/epl-2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    *_gnu_notices(),
    *_creative_commons_notices(),
    *_whole_texts(),
)
_SPDX_TAG = r"(?<![\p{L}\p{N}])(?i:spdx[^\p{L}\p{N}]+license[^\p{L}\p{N}]+identifier)(?![\p{L}\p{N}])"
_SPDX_ID = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
_SPDX_EXPRESSION = rf"{_SPDX_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_SPDX_ID})*"


def words(text: str) -> Column:
    """The words; an empty one stands for punctuation at either end of the text."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[^\\p{L}\\p{N}]+")


def _shingle(array: str, first: Column, n_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of the ``n_words`` words from word ``first``; words beyond the end count as none."""
    return F.xxhash64(*[F.get(array, first + k) for k in range(n_words)])


def _shingles(array: str) -> Column:
    last = F.greatest(F.size(array) - SHINGLE_WORDS, F.lit(0))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: _shingle(array, i)))


def notices(spark: SparkSession, texts: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """A table ``license, notice`` of the given texts."""
    return spark.createDataFrame(list(texts), "license string, notice string")


def _lookup(keys: set[int]) -> Callable[[Column], Column]:
    """A test that every one of ``keys`` passes, and few others: two bits of each key in one constant bitmap."""
    bitmap = [0] * (BITS // 64)
    for key in keys:
        for bit in (key % BITS, (key >> 24) % BITS):
            bitmap[bit // 64] |= 1 << bit % 64
    signed = ",".join(str(word - (word >> 63 << 64)) for word in bitmap)
    constant = F.split(F.lit(signed), ",").cast("array<bigint>")

    def is_set(bit: Column) -> Column:
        return F.getbit(F.get(constant, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1

    return lambda key: is_set(F.pmod(key, F.lit(BITS))) & is_set(F.pmod(F.shiftright(key, 24), F.lit(BITS)))


def _matches(docs: DataFrame, templates: DataFrame, least_share: float) -> DataFrame:
    """``doc_id, license, share, _at``: every place where a shingle belongs to the notice that fits best there."""
    spark = docs.sparkSession
    known = templates.select("license", F.filter(words("notice"), lambda w: w != "").alias("_words"))
    known = known.where(F.size("_words") > 0)
    first = F.when(F.size("_words") < SHINGLE_WORDS, F.get("_words", F.lit(0))).alias("_first")
    known = known.select("license", F.size("_words").alias("_length"), first, _shingles("_words").alias("_wanted")).distinct().collect()
    rows = [(i, r["license"], max(LEAST_STRETCH, 2 * r["_length"]), r["_wanted"]) for i, r in enumerate(known)]
    table = spark.createDataFrame(rows, "_notice int, license string, _stretch int, _wanted array<bigint>")
    table = table.select("_notice", "license", "_stretch", F.size("_wanted").alias("_total"), F.explode("_wanted").alias("_key"))
    is_known = _lookup({h for r in known for h in r["_wanted"]})
    # A notice of fewer words than a shingle is one short shingle; its first word is a cheap test that few places pass.
    short = sorted({r["_length"] for r in known if r["_first"] is not None})
    firsts = sorted({r["_first"] for r in known if r["_first"] is not None})

    def found(at: Column) -> Column:
        brief = F.lit(False)
        for n in short:
            brief = brief | is_known(_shingle("_words", at, n))
        return is_known(_shingle("_words", at)) | (F.get("_words", at).isin(firsts) & brief)

    # Shingles are looked up inside the text's row; few but those of a notice become rows, and the join drops the others.
    split = docs.select("doc_id", F.xxhash64("text").alias("_text"), words("text").alias("_words"))
    places = F.filter(F.sequence(F.lit(0), F.size("_words") - 1), found)
    # The outer form keeps the optimizer from looking them up a second time in a filter below the split.
    hits = split.select("doc_id", "_text", "_words", F.explode_outer(places).alias("_at")).where("_at is not null")
    keys = F.array_distinct(F.array(*[_shingle("_words", F.col("_at"), n) for n in (*short, SHINGLE_WORDS)]))
    hits = hits.select("doc_id", "_text", "_at", F.explode(keys).alias("_key")).join(F.broadcast(table), "_key")

    # Each part of the text is twice a stretch long and begins a stretch after the one before, so every stretch lies in one.
    part = F.floor(F.col("_at") / F.col("_stretch"))
    together = (
        hits.withColumn("_part", F.explode(F.array(part - 1, part)))
        .groupBy("doc_id", "_text", "_notice", "license", "_total", "_part")
        .agg(F.size(F.collect_set("_key")).alias("_n"), F.collect_set("_at").alias("_places"))
        .withColumn("share", F.col("_n") / F.col("_total"))
        .where(F.col("share") >= least_share)
    )
    fit = F.struct("_n", "share")
    return (
        together.select("doc_id", "_text", "license", "share", fit.alias("_fit"), F.explode("_places").alias("_at"))
        .withColumn("_best", F.max("_fit").over(Window.partitionBy("doc_id", "_text", "_at")))
        .where("_fit = _best")
        .select("doc_id", "license", "share", "_at")
    )


def _spdx_tags(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id, license, share, _at`` of every license in the expression after an SPDX tag.

    Endings that say whether later versions are allowed are left out, and so are exceptions.
    """
    tagged = docs.where(F.lower("text").contains("spdx")).select("doc_id", "text", words("text").alias("_words"))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("_words") - 1),
        lambda i: (F.get("_words", i) == "spdx") & (F.get("_words", i + 1) == "license") & (F.get("_words", i + 2) == "identifier"),
    )
    expressions = F.regexp_extract_all("text", F.lit(rf"{_SPDX_TAG}(?:[ \t]*:[ \t(]*({_SPDX_EXPRESSION}))?"), F.lit(1))
    tags = tagged.select("doc_id", starts.alias("_starts"), F.posexplode(expressions).alias("_tag", "_expression"))
    plain = F.regexp_replace("_expression", rf"WITH[ \t(]+{_SPDX_ID}", "")
    ids = tags.select("doc_id", F.get("_starts", F.col("_tag")).alias("_at"), F.explode(F.split(plain, r"[ \t()]+")).alias("_id"))
    ids = ids.withColumn("_id", F.regexp_replace("_id", r"(?i)(\+|-only|-or-later)?[.-]*$", ""))
    ids = ids.where(~F.col("_id").isin("", "AND", "OR", "NONE", "NOASSERTION"))
    spelled = templates.select("license", F.lower("license").alias("_lower")).distinct()
    return ids.join(F.broadcast(spelled), F.lower("_id") == F.col("_lower"), "left").select(
        "doc_id", F.coalesce("license", "_id").alias("license"), F.lit(1.0).alias("share"), "_at"
    )


def license_notices(docs: DataFrame, templates: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The licenses that each document names.

    Returns a row for each document and license: ``doc_id, license, share``
    (the largest share of a notice's shingles found together), ``first_word`` (where the first
    window of ``WINDOW`` words with it begins) and ``n_windows``.  ``templates`` holds ``license, notice`` and is small: it
    is read by the driver and sent to all tasks.  Notices of fewer than five words
    are found by their exact words, and SPDX tags name all licenses of their expression.  Where several notices match the same shingles of a text, the one
    that matches most counts.  NULL and empty texts and notices name nothing; rows that share a ``doc_id`` are one document.
    """
    window = F.floor(F.col("_at") / WINDOW)
    return (
        _matches(docs, templates, least_share)
        .unionByName(_spdx_tags(docs, templates))
        .groupBy("doc_id", "license")
        .agg(F.max("share").alias("share"), (F.min(window) * WINDOW).cast("int").alias("first_word"), F.count_distinct(window).alias("n_windows"))
    )
