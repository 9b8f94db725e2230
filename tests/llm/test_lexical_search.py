"""Ranked search, against scoring every document for every item."""

import math
import os
import re
from collections import Counter

from flowscope.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_brute_force(docs, items, k):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    filled = [c for _, c in counts if c]
    words, holders = sum(sum(c.values()) for c in filled), Counter(t for c in filled for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            if c:
                m = 75 + 25 * sum(c.values()) * len(filled) // words
                score = sum(math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holders[t] + 1)))
                            * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
                scores.append((-score, doc))
        found |= {(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])}
    return found


def check(spark, docs, items, k):
    got = ls.search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"), k)
    assert {tuple(r) for r in got.collect()} == by_brute_force(docs, items, k)


def test_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = ls.benchmark_matches(spark, folder).collect()
    assert {tuple(r) for r in got} == by_brute_force(docs, items, 20)


def test_ties_nulls_and_blocks(spark, monkeypatch):
    docs = [(i, "the same words") for i in range(50)] + [(50, None), (51, ""), (52, "?!"), (53, "Same SAME other"), (54, "w " * 9000)]
    items = [(1, "same same words"), (2, None), (3, "nothing in common"), (4, "w"), (5, "THE")]
    check(spark, docs, items, 3)
    monkeypatch.setattr(ls.query_blocks, "__defaults__", (2,))
    check(spark, docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert ls.search_documents(docs, items).count() == 0
    assert ls.search_documents(docs, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
