r"""Licence scans: MinHash bands over overlapping text windows, checked by exact containment.

Texts and licence templates are read as lower-case words of letters and digits,
and as shingles of five words.  A window is four shingles long (eight words) and
windows start two words apart, so every shingle lies in two of them.  Each of
``BANDS`` hash functions keeps a window's smallest shingle; a text window that
shares one of these with a window of a template makes the template a candidate
there.  Windows inside an unchanged passage equal a template window and always
collide.  The hardest template has a single shingle: it is smallest in one of its
two windows with probability 1/3 per function, so 24 functions miss it once in
17,000 times.

A candidate counts if the text around it holds at least 80% of the template's
distinct shingles, unless another template has a higher share of its own there
(or an equal share of more shingles): notices of two versions differ in a word
or two, and only the version that is stated is returned.

A null text has no words.  Templates of fewer than five words have no shingle
and are never found.  Repeated rows are one document, told by its doc_id.
An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecascade.llm.tables import read_table

SHINGLE = 5
WINDOW_SHINGLES = 4
STEP = 2
BANDS = 24
LEAST_CONTAINED = 0.8
# Template windows up to which their bands are sent to every executor (24 bands of some 50 bytes each).
MOST_BROADCAST_WINDOWS = 20_000

# Notices by which works state their licence, and the opening grants of common licence texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
                   "implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("EPL-1.0", "are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
]

# Names that follow "Licensed under the" or "Released under the".
NAMES = [
    ("Apache-2.0", "Apache License 2.0"), ("BSD", "BSD License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
    ("BSL-1.0", "Boost Software License 1.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
]
TEMPLATES += [(licence, f"{verb} under the {name}") for licence, name in NAMES for verb in ("Licensed", "Released")]

# The GNU licences with their versions; a notice without a version gets the name alone.
GNU = [("GPL", "General", "program", ("1", "2", "3")), ("LGPL", "Lesser General", "library", ("2.1", "3")),
       ("LGPL", "Library General", "library", ("2",)), ("AGPL", "Affero General", "program", ("3",))]
for short, kind, work, versions in GNU:
    name = f"GNU {kind} Public License"
    grants = [f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {name}"
              for subject in dict.fromkeys((work, "program"))]
    TEMPLATES += [(short, f"{grant} as published by the Free Software Foundation") for grant in grants]
    TEMPLATES += [(short, f"{verb} under the {name}") for verb in ("Licensed", "Released")]
    for version in versions:
        licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        written = dict.fromkeys((f"version {version}", f"v{version}", licence.replace(f"{short}-", "version "),
                                 licence.replace(f"{short}-", "v")))
        TEMPLATES += [(licence, f"{verb} under the {name} {v}") for verb in ("Licensed", "Released") for v in written]
        TEMPLATES += [(licence, f"{grant} as published by the Free Software Foundation, {which} {version} of the License")
                      for grant in grants for which in ("version", "either version")]
        TEMPLATES += [(licence, f"{grant} version {version} as published by the Free Software Foundation") for grant in grants]

# The Creative Commons licences: abbreviation and name of the terms, then the versions with their editions.
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
for version, edition in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
    for short, terms in CREATIVE_COMMONS:
        terms = terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
        TEMPLATES += [(f"CC-{short}-{version}", text) for text in (
            f"This work is licensed under a Creative Commons {terms} {version} {edition} License",
            f"Creative Commons {terms} {version}", f"Licensed under CC {short} {version}")]


def words_of(text: str | Column) -> Column:
    """Lower-case runs of letters and digits; what stands between them parts words."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def shingles_of(text: str | Column) -> Column:
    """The hashes of all shingles of a text in order; none if it has too few words."""
    def hashed(words: Column) -> Column:
        shingle = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                              lambda i: F.xxhash64(*[F.get(words, i + word) for word in range(SHINGLE)]))
        return F.when(F.size(words) >= SHINGLE, shingle).otherwise(F.array().cast("array<long>"))

    # The words are bound to a lambda's variable, so that they are split once and not for every shingle.
    return F.get(F.transform(F.array(words_of(text)), hashed), F.lit(0))


def places_of(shingles: str, step: int) -> Column:
    """A row for every ``step``-th place of an array; null for an empty one."""
    size = F.size(shingles)
    return F.explode_outer(F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(step))))


def with_windows(df: DataFrame, step: int) -> DataFrame:
    """A row for the ``start`` of each window of ``shingles``; the last windows may hold fewer."""
    return df.withColumn("start", places_of("shingles", step)).filter(F.col("start").isNotNull())


def windows_holding(df: DataFrame, few: DataFrame) -> DataFrame:
    """The windows of texts that hold one of a few shingles (_shingle); no other one can share a band with them.

    A window that holds several comes as often.
    """
    at = F.col("at")
    last = at - at % STEP
    first = F.greatest(last - (WINDOW_SHINGLES - STEP), F.lit(0))
    return (df.withColumn("at", places_of("shingles", 1))
            .withColumn("_shingle", F.get("shingles", at)).join(F.broadcast(few), "_shingle", "left_semi").drop("_shingle")
            .withColumn("start", F.explode(F.sequence(first, last, F.lit(STEP)))).drop("at"))


def band_keys(windows: DataFrame) -> DataFrame:
    """``windows`` with a row for the smallest shingle under each function."""
    # Hashed anew for every function, so that their orders are independent; least() passes over missing shingles.
    # A row per function first keeps the generated code short enough to be compiled to machine code.
    held = [F.get("shingles", F.col("start") + i) for i in range(WINDOW_SHINGLES)]
    key = F.least(*[F.when(s.isNotNull(), F.xxhash64(s, F.col("_function"))) for s in held])
    return (windows.withColumn("_function", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
            .withColumn("key", key).drop("_function"))


def find_licences(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, licence, containment, start_word) for every licence that a document states.

    ``templates`` has licence and text; of several places or templates of a
    licence, the best match counts, then the first.
    """
    known = templates.select(F.xxhash64("licence", "text").alias("template"), "licence", shingles_of("text").alias("shingles"))
    windows = with_windows(known.select("template", "shingles"), 1)
    bands = (band_keys(windows).select("key", F.col("template"), F.col("start").alias("offset"),
                                       F.size("shingles").alias("length")).distinct())
    known = known.filter(F.size("shingles") > 0).withColumn("shingles", F.array_distinct("shingles"))
    texts = docs.select("doc_id", shingles_of("text").alias("shingles"))
    if windows.count() <= MOST_BROADCAST_WINDOWS:
        few = known.select(F.explode("shingles").alias("_shingle")).distinct()
        hits = band_keys(windows_holding(texts, few)).join(F.broadcast(bands), "key")
    else:
        # Only places are shuffled to meet the templates; each text's shingles come back once for its candidates.
        keyed = band_keys(with_windows(texts, STEP))
        places = keyed.select(F.col("doc_id").alias("_doc_id"), "start", "key").join(bands, "key").drop("key").distinct()
        hits = texts.join(places, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_doc_id")
    # The passage would start where the template does; a fifth of its words is left for changes.
    slack = F.floor((F.col("length") + SHINGLE - 1) / 5).cast("int") + 1
    begin = F.greatest(F.col("start") - F.col("offset") - slack, F.lit(0))
    # The shared shingle may be the last of the text's window, and the passage begin that much later.
    later = F.greatest(slack, F.lit(WINDOW_SHINGLES - 1))
    end = F.least(F.col("start") - F.col("offset") + F.col("length") + later, F.size("shingles")) - 1
    places = (hits.withColumn("begin", begin.cast("int")).withColumn("end", end.cast("int"))
              .filter(F.col("end") >= F.col("begin"))
              .select("doc_id", "template", "begin", "end",
                      F.slice("shingles", F.col("begin") + 1, F.col("end") - F.col("begin") + 1).alias("around")).distinct())
    shared = F.size(F.array_intersect("around", "shingles"))
    matches = (places.join(known.select("template", "licence", "shingles"), "template")
               .withColumn("match", F.struct((shared / F.size("shingles")).alias("containment"), shared.alias("shared")))
               .filter(F.col("match.containment") >= LEAST_CONTAINED))
    # Matches compete where they count the same shingle of the text.
    own = known.select(F.col("template").alias("_template"), F.explode("shingles").alias("_shingle"))
    counted = (matches.select("doc_id", "template", "licence", "begin", "end", "match", F.posexplode("around").alias("at", "shingle"))
               .join(own, (F.col("template") == F.col("_template")) & (F.col("shingle") == F.col("_shingle"))))
    best_there = F.max("match").over(Window.partitionBy("doc_id", F.col("begin") + F.col("at")))
    return (counted.withColumn("beaten", F.col("match") < best_there)
            .groupBy("doc_id", "template", "licence", "begin", "end", "match").agg(F.max("beaten").alias("beaten"))
            .filter(~F.col("beaten")).groupBy("doc_id", "licence")
            .agg(F.max(F.struct("match.containment", (-F.col("begin")).alias("back"))).alias("best"))
            .select("doc_id", "licence", "best.containment", (-F.col("best.back")).alias("start_word")))


def known_templates(spark: SparkSession) -> DataFrame:
    """The built-in licence templates."""
    return spark.createDataFrame(TEMPLATES, "licence string, text string")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents state which licence."""
    return find_licences(read_table(spark, folder, "documents"), known_templates(spark))
