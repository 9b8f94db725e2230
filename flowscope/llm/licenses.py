"""Finding the licence of every file in a tree.

Licence texts and notices are compared with templates by the cosine of their
TF-IDF weights, held as rows for the terms that occur. Licence files and the
comments that open a file are compared as a whole with the full licence texts;
paragraphs, lines and sentences with the notices that refer to a licence. Files
without a statement inherit from the nearest directory above them that has a
licence file. Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowscope.storage import stored

Templates = list[tuple[str, str]]

_GNU = {"GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")),
        "LGPL": ("GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
        "AGPL": ("GNU Affero General Public License", ("3.0",))}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_OTHERS = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", """Licensed under the Apache License, Version 2.0
        (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0"""),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal License",),
    "ISC": ("ISC License", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    "MIT": ("MIT License", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""),
    "MPL-1.1": ("Mozilla Public License, version 1.1", """The contents of this file are subject to the Mozilla Public License
        Version 1.1 (the "License"); you may not use this file except in compliance with the License"""),
    "MPL-2.0": ("Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
                """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
}


def notices() -> Templates:
    """Names of licences and the words that refer to them; one licence has several."""
    found = []
    for short, (name, versions) in _GNU.items():
        for version in versions:
            licence = f"{short}-{version}"
            names = [name, "GNU Library General Public License"] if licence == "LGPL-2.0" else [name]
            found += [(licence, text) for n in names for text in (
                f"{n}, version {version}", f"This work is licensed under the {n}, version {version}",
                f"""This program is free software; you can redistribute it and/or modify it under the terms of the {n} as
                published by the Free Software Foundation; either version {version} of the License, or (at your option)
                any later version.""")]
            found += [(licence, f"Licensed under the {short}v{version}")]
            found += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("", "-only", "-or-later")]
    for short, name in _CREATIVE_COMMONS.items():
        for version, region in (("3.0", "Unported"), ("4.0", "International")):
            licence = f"CC-{short}-{version}"
            found += [(licence, f"This work is licensed under a Creative Commons {name} {version} {region} License"),
                      (licence, f"Licensed under CC {short} {version}"), (licence, f"SPDX-License-Identifier: {licence}")]
    for licence, texts in _OTHERS.items():
        found += [(licence, text) for text in texts]
        found += [(licence, f"{verb} under the {texts[0]}") for verb in ("Licensed", "Released")]
        found += [(licence, f"SPDX-License-Identifier: {licence}")]
    return found


def full_texts() -> Templates:
    """Licences and their full texts.

    The texts of AGPL-3.0 and of the other Creative Commons licences are close to those
    of GPL-3.0 and CC-BY-SA-4.0. They are told apart by their names in these texts.
    """
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8")
             for f in package_files("flowscope.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
    gnu, shared = texts["GPL-3.0"], texts["CC-BY-SA-4.0"]
    texts["AGPL-3.0"] = gnu.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    for short, name in _CREATIVE_COMMONS.items():
        if short != "BY-SA":
            own = shared.replace("Attribution-ShareAlike", name)
            if "SA" not in short:
                own = "\n\n".join(p for p in own.split("\n\n") if "ShareAlike" not in p and "BY-SA" not in p)
            texts[f"CC-{short}-4.0"] = own + "\nNonCommercial" * (20 if "NC" in short else 0)
    return sorted(texts.items())


WORDS = "(?i:licen[sc]e|redistribution|copyright)"


def short_names(templates: Templates) -> list[str]:
    return sorted({licence.split("-")[0] for licence, _ in templates})


def statement_pattern(names: list[str]) -> str:
    """Matches texts that speak of a licence, in words or by a short name."""
    name = "|".join(names)
    return rf"{WORDS}|\bunder (?:the )?(?:{name})\b|\b(?:{name})(?:[- ]?v?\d|[- ]BY\b)"


LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
# Marks that open or close a line of a comment.
MARK = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--|\"\"\")[ \t]?|[ \t]*(?:\*+/|-->)[ \t]*$|\r$"
# The comment that opens a file.
HEADER = r"\A(?:[ \t]*(?:(?:#|//|/?\*|--|;|%)[^\n]*)?(?:\n|\z))++"
# Of several licences in an identifier line, the first counts.
SENTENCE = r"(?<=[.!?;]) +|(?<=Identifier: \(?[A-Za-z0-9.+-]{1,40}) +(?:OR|AND|WITH) .*"


def terms(text: Column) -> Column:
    """Lower-case words; a version is one term with its number, and 2.0 is 2."""
    text = F.regexp_replace(F.lower(text), r"(?<=\d)\.0(?![.\d])", "")
    text = F.regexp_replace(text, r"\b(?:version|v\.?)\s*(?=\d)", "version-")
    return F.filter(F.split(text, r"[^a-z0-9.-]+|\.(?=\s|$)"), lambda t: t != "")


def template_weights(docs: DataFrame, templates: Templates) -> DataFrame:
    """``licence``, ``template``, ``term``, its weight with the template's length as 1, and ``idf``."""
    rows = docs.sparkSession.createDataFrame(
        [(i, *t) for i, t in enumerate(templates)], "template int, licence string, text string").select(
        "template", "licence", F.explode(terms(F.col("text"))).alias("term")).groupBy("template", "licence", "term").count()
    known = len({licence for licence, _ in templates})
    idf = F.log(F.lit(1.0 + known) / F.size(F.collect_set("licence").over(W.partitionBy("term"))))
    rows = rows.withColumn("idf", idf).withColumn("weight", F.col("count") * F.col("idf"))
    return rows.select("licence", "template", "term", "idf", (F.col("weight") / F.sqrt(
        F.sum(F.col("weight") ** 2).over(W.partitionBy("template")))).alias("weight"))


def compare(units: DataFrame, texts: Templates, short: Templates) -> DataFrame:
    """``path``, ``notice``, ``licence`` and ``likeness`` of each ``unit`` of text and template with a common term.

    Units with ``notice`` are compared with the ``short`` templates, others with the
    full ``texts``. The units are dealt out by path once; all else happens there.
    """
    weights = template_weights(units, texts).withColumn("notice", F.lit(False)).unionByName(
        template_weights(units, short).withColumn("notice", F.lit(True)))
    known = weights.groupBy("notice", "term").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct("licence", "template", "weight")).alias("templates"))
    # The weight of a term that no template has.
    rare = F.when(F.col("notice"), F.log(F.lit(1.0 + len(dict(short))))).otherwise(F.log(F.lit(1.0 + len(dict(texts)))))
    unit = ["path", "notice", "key"]
    counted = units.repartition("path").select(
        "path", "notice", F.xxhash64("unit").alias("key"), F.explode(terms(F.col("unit"))).alias("term")).groupBy(*unit, "term").count()
    own = counted.join(F.broadcast(known), ["notice", "term"], "left").withColumn("own", F.col("count") * F.coalesce("idf", rare))
    length = F.sqrt(F.sum(F.col("own") ** 2).over(W.partitionBy(unit)))
    pairs = own.withColumn("length", length).select(*unit, "length", "own", F.inline("templates"))
    return pairs.groupBy(*unit, "length", "licence", "template").agg(F.sum(F.col("own") * F.col("weight")).alias("product")).select(
        "path", "notice", "licence", F.round(F.col("product") / F.col("length"), 6).alias("likeness"))


def find_licences(files: DataFrame, least: float = 0.6, least_whole: float = 0.8) -> DataFrame:
    """The licence of each file, its likeness to the template, and the file it comes from.

    Needs ``path`` (parts separated by ``/``) and ``text``. A full licence text
    counts from a cosine of ``least_whole`` and goes before notices, which count
    from ``least``, since licence texts name other licences too. The best template
    counts, and of equal ones the first by name. Returns ``path``, ``licence``,
    ``likeness`` and ``origin``; nulls where no licence is found.

    Only texts that speak of a licence state one: by a word such as "license" or
    "copyright", or by a licence's short name with a version or after "under".
    Null and empty texts state nothing. Rows with a null path are left out, and
    repeated paths are one file whose statements are taken together.
    """
    texts, short = full_texts(), notices()
    names = short_names(texts + short)
    speaks = statement_pattern(names)
    # Cheaper than the pattern, and true wherever that matches.
    may_speak = reduce(Column.__or__, (F.col("text").contains(n) for n in names), F.col("text").rlike(WORDS))
    speaking = lambda units: F.filter(units, lambda u: u.rlike(speaks))
    files = files.select("path", "text").filter("path is not null")
    header = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(F.regexp_extract("text", HEADER, 0))
    stating = files.filter(may_speak).select(
        "path", F.regexp_replace(header, MARK, "").alias("header"), F.regexp_replace("text", MARK, "").alias("text"))
    paragraphs = F.transform(F.split("text", r"\n\s*\n"), lambda p: F.regexp_replace(p, r"\s+", " "))
    blocks = speaking(F.concat(F.split("text", "\n"), paragraphs))
    # A long line may hold a statement among other sentences.
    sentences = speaking(F.flatten(F.transform("blocks", lambda b: F.split(b, SENTENCE))))
    split = stating.withColumn("blocks", blocks).select(
        "path", speaking(F.array("header")).alias("whole"), F.array_distinct(F.concat("blocks", sentences)).alias("parts"))
    marked = lambda units, notice: F.transform(units, lambda u: F.struct(F.lit(notice).alias("notice"), u.alias("unit")))
    units = split.select("path", F.inline(F.concat(marked("whole", False), marked("parts", True))))
    alike = compare(units, texts, short).filter(
        F.col("likeness") >= F.when(F.col("notice"), least).otherwise(least_whole))
    best = F.min(F.struct("notice", (-F.col("likeness")).alias("order"), "licence", "likeness"))
    stated = stored(alike.groupBy("path").agg(best.alias("best")).select("path", "best.licence", "best.likeness"), "licences")

    # A licence file speaks for its directory; of several, the one most like its template.
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    spoken = stated.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(
        F.min(F.struct((-F.col("likeness")).alias("order"), "licence", "path", "likeness")).alias("given"))
    paths = files.select("path").distinct()
    folders = paths.select(folder.alias("own_folder")).distinct()
    parts = F.split("own_folder", "/")
    above = folders.select("own_folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")).withColumn(
        "folder", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    inherited = above.join(spoken, "folder").groupBy("own_folder").agg(
        F.max(F.struct("depth", "given")).alias("nearest")).select("own_folder", "nearest.given")
    found = paths.join(stated, "path", "left").withColumn("own_folder", folder).join(inherited, "own_folder", "left")
    own = F.col("licence").isNotNull()
    return found.select(
        "path", F.coalesce("licence", "given.licence").alias("licence"),
        F.coalesce("likeness", "given.likeness").alias("likeness"),
        F.when(own, F.col("path")).otherwise(F.col("given.path")).alias("origin"))
