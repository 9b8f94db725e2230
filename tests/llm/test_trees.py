"""Fingerprint trees and licence inheritance on small made-up inputs."""

import hashlib
import random

from pyspark.sql import functions as F

from flowscope.llm.fingerprints import as_text, fingerprint_edits
from flowscope.llm.licenses import find_licences, full_texts


def test_edits_and_fingerprints(spark):
    texts = {5: "One. Two. Three.\nFour. Five. Six.\n\nSeven. Eight. é.", 7: "", 9: "One. Two. Three.\nFour.",
             12: None, 40: "One. Two. Three.\nFour.", 10**15: "x" * 5000}
    docs = spark.createDataFrame([*texts.items(), (7, ""), (None, "lost")], "doc_id long, text string")
    rows = fingerprint_edits(docs).withColumn("line", as_text(F.col("own"))).collect()
    assert len(rows) == len(texts)
    ids = sorted(texts)
    got = {r.doc_id: r for r in rows}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, tail = texts[i] or "", texts[after] or ""
        k = len(text) // 4
        assert got[i].edited == text[:len(text) - k] + tail[:k]
        assert got[i].n_chars == len(text)
        assert (got[i].near_edited == 1) == (got[i].edited == text)
        assert (got[i].near_next == 1) == (text == tail)
    assert got[9].line == got[40].line != got[5].line and got[7].line == got[12].line
    assert 0.5 < got[5].near_edited < 1
    assert got[7].own.leaves == [hashlib.sha256(b"").hexdigest()[:8]]
    assert fingerprint_edits(docs.limit(0)).count() == 0


def test_edits_of_texts_without_sentences_keep_most_leaves(spark):
    rng = random.Random(2)
    letters = "etaoinshrdlu"
    word = lambda: "".join(rng.choices(letters, k=rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(150)), "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(400)),
             "".join(rng.choices("0123456789ABCDEFxyz+/", k=900)), ", ".join(word() for _ in range(150))]
    rows = fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == 4
    for r in rows:
        assert 0.3 < r.near_edited < 0.95 and r.near_next < 0.2, r.doc_id


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/COPYING.txt", "long words\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/y.py", None), ("a/b/z.py", "Header. This work is licensed under the GNU General Public License, version 3. Code"),
        ("a/b/z.py", "repeated"), ("ab/q.py", "a driving license is no licence of ours"), (None, "Released under the MIT License.")],
        "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in find_licences(files).collect()}
    assert got == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.py": ("MIT", "LICENSE"), "a/b/COPYING.txt": ("Apache-2.0", "a/b/COPYING.txt"),
        "a/b/c/y.py": ("Apache-2.0", "a/b/COPYING.txt"), "a/b/z.py": ("GPL-3.0", "a/b/z.py"), "ab/q.py": ("MIT", "LICENSE")}
    assert find_licences(files.limit(0)).count() == 0


def test_headers_and_full_texts_name_their_own_licence(spark):
    gnu = ("/* Tool, a made-up program.\n * Copyright (C) 2001 A. Author\n *\n * This program is free software; you can redistribute it and/or modify\n"
           " * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n"
           " * (at your option) any later version.\n */\nint x;\n")
    texts = dict(full_texts())
    comment = lambda text: "".join(f"# {line}\n" for line in text.splitlines()) + "x = 1\n"
    cases = [
        ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0\n"),
        ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"), ("MIT", "# SPDX-License-Identifier: MIT OR Apache-2.0"),
        (None, "# SPDX-License-Identifier: Unheard-Of-1.0"), ("MPL-2.0", "Mozilla Public License Version 2.0"),
        ("GPL-2.0", gnu.format("", 2)), ("GPL-3.0", gnu.format("", 3)), ("LGPL-2.1", gnu.format("Lesser ", 2.1)),
        ("AGPL-3.0", gnu.format("Affero ", 3)), ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("GPL-3.0", "Released under GPL-3.0-or-later"), ("GPL-3.0", "Licensed under GPLv3."), ("MIT", "Released under MIT"),
        (None, "At MIT."), (None, "Version 2.0"), (None, "mit"),
        ("BSD-2-Clause", comment(texts["BSD-2-Clause"])), ("BSD-3-Clause", comment(texts["BSD-3-Clause"])), ("MIT", comment(texts["MIT"]))]
    rows = [(f"{i}/x.c", text) for i, (_, text) in enumerate(cases)] + [(f"{name}/LICENSE", text) for name, text in texts.items()]
    want = {f"{i}/x.c": name for i, (name, _) in enumerate(cases)} | {f"{name}/LICENSE": name for name in texts}
    got = {r.path: r.licence for r in find_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == want
