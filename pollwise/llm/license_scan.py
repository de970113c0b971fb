"""License notices in documents: MinHash retrieval, exact containment.

Overlapping windows a little longer than a notice are hashed in bands, and a
window that shares a band with a notice is compared with it exactly, together
with the words around it.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.sources.tables import table_path

#: Common license notices, by identifier.  Those of the GNU licenses differ in a
#: few words only, so of these the part that names license and version stands
#: here: less than 4/5 of it is in the notice of any other.  All BSD licenses begin
#: alike (``BSD``); one with two clauses goes on after the second with the
#: disclaimer, one with three with a clause on names.
NOTICES = {
    "AGPL-3.0": "terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "BSD-2-Clause": "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-4.0-text": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-NC-ND-4.0-text": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
                            "License.",
    "CC-BY-NC-SA-4.0-text": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
                            "License.",
    "CC-BY-ND-4.0-text": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-4.0-text": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-2.0": "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of "
               "the License, or",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-text": "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
                    "of the License, or",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.0": "terms of the GNU Library General Public License as published by the Free Software Foundation; either "
                "version 2 of the License, or",
    "LGPL-2.1": "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
                "version 2.1 of the License, or",
    "LGPL-3.0": "terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
SHINGLE = 5
#: A window holds 3/2 of a notice's shingles.  With 4/5 of the notice in it the
#: similarity is 0.47 or more, and 1 - (1 - 0.47 ** 2) ** 40 > 0.9999 of such
#: windows share a band.
BANDS, BAND_ROWS = 40, 2


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_hashes(words: Column) -> Column:
    """Hashes of every five consecutive words, in order."""
    def slide(w: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1))),
                          lambda i: i + SHINGLE - 1 <= F.size(w))
        return F.transform(places, lambda i: F.xxhash64(*[F.element_at(w, i + k) for k in range(SHINGLE)]))

    # As a lambda's argument the words are split once, not for every place.
    return F.element_at(F.transform(F.array(words), slide), 1)


def band_keys(hashes: Column) -> Column:
    """The MinHash band keys of an array of shingle hashes."""
    least = lambda k: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, k)))
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        band, *[least(band * BAND_ROWS + row) for row in range(BAND_ROWS)]))


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """The notices in each text: ``doc_id``, ``license``, ``containment`` and ``word``.

    ``containment`` is the largest share of a notice's distinct 5-word shingles
    in one window and the half notice before and after it, at least
    ``threshold``, and ``word`` the first such window's first word, from 0.  Texts without notices, empty and null texts give no
    row.  ``notices`` are a bounded list of texts of five words or more.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame(list((notices or NOTICES).items()), "license string, text string")
    rows = listed.select("license", shingle_hashes(word_hashes(F.col("text"))).alias("notice")).collect()
    known = spark.createDataFrame(rows, "license string, notice array<long>")
    if any(not r["notice"] for r in rows):
        raise ValueError(f"a notice needs {SHINGLE} words")
    listing = lambda hashes: F.array(*[F.lit(h) for h in sorted(hashes)])
    every = listing({h for r in rows for h in r["notice"]})
    sizes = F.array(*[F.struct(F.lit(n).alias("size"), listing({h for r in rows if len(r["notice"]) == n for h in r["notice"]})
                               .alias("known")) for n in sorted({len(r["notice"]) for r in rows})])

    # A window without a shingle of any notice of its size can't share a band
    # with one, so only windows around such shingles are hashed.
    hashes = F.filter(F.array(shingle_hashes(word_hashes(F.col("text")))), lambda h: F.arrays_overlap(h, every))
    sized = (docs.select(F.col("doc_id").cast("long"), F.explode(hashes).alias("hashes")).select("*", F.inline(sizes))
             .where(F.arrays_overlap("hashes", "known")).withColumn("step", F.ceil(F.col("size") / 2).cast("int"))
             .withColumn("hits", F.filter(F.transform("hashes", lambda h, i: F.when(F.array_contains("known", h), i)),
                                          lambda i: i.isNotNull())))
    length = F.col("size") + F.col("step")
    around = lambda i: F.sequence(F.greatest(F.lit(0), F.ceil((i - length + 1) / F.col("step")).cast("int")),
                                  F.floor(i / F.col("step")).cast("int"))
    windows = (sized.select("*", F.explode(F.array_distinct(F.flatten(F.transform("hits", around)))).alias("number"))
               .select("hashes", "size", "doc_id", "step", (F.col("number") * F.col("step")).alias("word")))
    # A window's edge can cut a notice with inserted words, so one more step on
    # both sides is compared.
    before = F.least("word", "step")
    keyed = windows.select(
        "doc_id", "size", "word", F.slice("hashes", F.col("word") - before + 1, before + length + F.col("step")).alias("window"),
        F.explode(band_keys(F.slice("hashes", F.col("word") + 1, length))).alias("band"))
    bands = known.select("license", "notice", F.size("notice").alias("size"), F.explode(band_keys(F.col("notice"))).alias("band"))
    wanted = F.array_distinct("notice")
    share = F.size(F.array_intersect(wanted, "window")) / F.size(wanted)
    return (keyed.join(F.broadcast(bands), ["size", "band"]).withColumn("containment", share)
            .where(F.col("containment") >= threshold).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("word").alias("word")))


def document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the ``documents`` table in ``folder``."""
    return find_notices(spark.read.parquet(table_path(folder, "documents")))
