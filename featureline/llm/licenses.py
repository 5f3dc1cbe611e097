"""Licence notices inside documents.

Documents and licence templates are cut into windows of a few words. Equal minima
of the windows' shingle hashes, taken in rising and in falling order, name the
templates that a window could belong to. Of these, a document has those whose
telling words, such as a licence's name and version, stand there unchanged and
whose other shingles mostly occur around them. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.sources.tables import read_table

# Notices and openings of common licences. Words in brackets tell a licence from others.
TEMPLATES = {
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0]",
    "MIT": "Released under [the MIT License]",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "GPL-3.0": "licensed under the [GNU General Public License, version 3]",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU "
                "General Public License]",
    "LGPL-text": "This library is free software: you can redistribute it and/or modify it under the terms of the [GNU "
                 "Lesser General Public License]",
    "AGPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU "
                 "Affero General Public License]",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                "hereby granted",
    "MPL-text": "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    "Unlicense-text": "This is free and unencumbered software released into the public domain",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0]",
    "CC-BY-4.0": "Licensed under [CC BY 4.0]",
    "CC-BY-SA-4.0": "Licensed under [CC BY-SA 4.0]",
}
# Licences by the start of their identifier: names and versions.
VERSIONED = {
    "Apache": (("Apache License", "Apache Software License", "Apache"), ("1.1", "2.0")),
    "GPL": (("GNU General Public License", "General Public License", "GNU GPL", "GPL"), ("2.0", "3.0")),
    "LGPL": (("GNU Lesser General Public License", "Lesser General Public License", "GNU LGPL", "LGPL"), ("2.1", "3.0")),
    "AGPL": (("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    "MPL": (("Mozilla Public License", "MPL"), ("1.1", "2.0")),
    "EPL": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    "EUPL": (("European Union Public License", "EUPL"), ("1.1", "1.2")),
    "CDDL": (("Common Development and Distribution License", "CDDL"), ("1.0", "1.1")),
    "Artistic": (("Artistic License",), ("1.0", "2.0")),
    "OFL": (("SIL Open Font License", "Open Font License"), ("1.0", "1.1")),
    "BSL": (("Boost Software License",), ("1.0",)),
    **{f"CC-{short}": ((f"CC {short}", f"Creative Commons {long}", f"Creative Commons {long} License"), ("2.0", "2.5", "3.0", "4.0"))
       for short, long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]},
}
NAMED = {
    "MIT": ("MIT License", "Expat License"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "BSD": ("BSD License",),
    "CC0-1.0": ("CC0", "Creative Commons Zero", "Creative Commons CC0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
    "WTFPL": ("WTFPL",),
}
WINDOW = 3
LEAST_CONTAINED = 0.85


def names() -> Iterator[tuple[str, str]]:
    """Each licence with the ways to write its name and version."""
    yield from ((license, name) for license, own in NAMED.items() for name in own)
    for start, (own, versions) in VERSIONED.items():
        for version in versions:
            major = version.split(".")[0]
            # "Version 2" is enough where it can't go on as 2.1.
            number = major if sum(v.split(".")[0] == major for v in versions) == 1 and version.endswith(".0") else version
            for name in own:
                for form in ("{0} {1}", "{0} v{1}", "{0}v{1}", "{0} version {1}", "version {1} of the {0}"):
                    yield f"{start}-{version}", form.format(name, number)
                if name.endswith(" License"):
                    yield f"{start}-{version}", f"{name.removesuffix(' License')} {number} License"


def notices() -> list[tuple[str, str]]:
    """Licences with their templates: the longer ones and every name after usual words."""
    found = {(license, f"{lead} {name}]") for license, name in names() for lead in ("[under", "[under the", "[under a", "terms [of the")}
    for license in {license for license, _ in found}:
        found |= {(license, f"[{lead} {license}]") for lead in ("licensed under", "released under", "distributed under",
                                                               "available under", "License-Identifier:")}
    found |= {(license, text.replace("License", "Licence")) for license, text in found if "License-" not in text}
    return [*TEMPLATES.items(), *sorted(found)]


def words_of(text: Column) -> Column:
    """Lower-case words; everything in ASCII but letters and digits separates them."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), " ")


def shingles_of(words: str) -> Column:
    """Hashes of all pairs of neighbouring words."""
    return F.expr(f"transform(sequence(1, greatest(size({words}) - 1, 1)), "
                  f"i -> xxhash64({words}[i - 1], coalesce(get({words}, i), '')))")


def window_bands(shingles: str) -> Column:
    """Each window's start with its band value: the least of its shingles' hashes in
    rising and in falling order."""
    own = ", ".join(f"get({shingles}, i + {j})" for j in range(WINDOW - 1))
    return F.expr(f"transform(sequence(0, greatest(size({shingles}) - {WINDOW - 1}, 0)), "
                  f"i -> struct(i AS start, xxhash64(least({own}), greatest({own})) AS band))")


def in_a_row(shingles: str) -> Column:
    """The shingles as a text in which any run of them is a part."""
    return F.concat(F.lit(" "), F.array_join(F.col(shingles).cast("array<string>"), " "), F.lit(" "))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence that a document names: ``key``, license, contained.

    ``contained`` is the greatest share of a template's shingles found in one place,
    at least ``LEAST_CONTAINED``; words that a template has in brackets must all be
    there in a row. Templates, and what they have in brackets, need ``WINDOW`` words
    or more. Null and empty texts name none; rows that repeat a key count as one;
    other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices() if templates is None else list(templates.items()), "license string, text string")
    known = known.withColumn("telling", F.regexp_extract("text", r"\[(.*)\]", 1)).select(
        "license", words_of(F.col("text")).alias("words"), words_of(F.col("telling")).alias("own"), (F.col("telling") != "").alias("told"))
    known = known.withColumn("shingles", shingles_of("words")).withColumn("telling", shingles_of("own"))
    # Telling words are there unchanged or not at all, so that one of their windows is enough.
    windows = F.when(F.col("told"), F.slice(window_bands("telling"), 1, 1)).otherwise(window_bands("shingles"))
    known = known.select("license", F.array_distinct("shingles").alias("template"),
                         F.when(F.col("told"), in_a_row("telling")).otherwise(" ").alias("telling"), F.explode(windows).alias("window"))
    known = known.select("license", "template", "telling", F.col("window.band").alias("band")).distinct().cache()
    bands = [r["band"] for r in known.select("band").distinct().collect()]
    reach = known.agg(F.max(F.size("template"))).first()[0] or 1

    # A one-element generator binds an array, which would else be built again at each use.
    split = docs.select(key, F.explode(F.array(words_of(F.col(text)))).alias("_words")).select(
        key, F.explode(F.array(shingles_of("_words"))).alias("_shingles"))
    matching = F.filter(window_bands("_shingles"), lambda w: w["band"].isin(bands))
    hits = split.select(key, "_shingles", F.explode(matching).alias("_hit"))
    around = F.slice("_shingles", F.greatest(F.col("_hit.start") - reach + 1, F.lit(1)), F.lit(2 * reach + WINDOW))
    near = hits.select(key, F.col("_hit.band").alias("band"), F.explode(F.array(around)).alias("_around"))
    near = near.select(key, "band", "_around", F.explode(F.array(in_a_row("_around"))).alias("_row")).join(F.broadcast(known), "band")
    share = F.size(F.array_intersect("template", "_around")) / F.size("template")
    return near.where(F.contains("_row", "telling")).select(key, "license", share.alias("contained")).where(
        F.col("contained") >= LEAST_CONTAINED).groupBy(key, "license").agg(F.max("contained").alias("contained"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in any document."""
    return find_licenses(read_table(spark, root, "documents"))
