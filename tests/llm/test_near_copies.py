"""Groups of near copies against a comparison of all pairs."""

import os
import random
import re

import pytest

from flowscope.llm.near_copies import grouped_documents, near_copy_groups


def groups_by_brute_force(texts, length, percent):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[p:p + length]) for p in range(max(len(words) - length, 0) + 1)} if words else set()
    root = {i: i for i in sets}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    """Made-up chains of edits, so that links lead through documents unlike the first."""
    rng = random.Random(seed)
    texts = ["", None, "One", "one", "two words", " \n"]
    for _ in range(6):
        words = [f"w{rng.randint(0, 999)}" for _ in range(rng.randint(20, 120))]
        for _ in range(12):
            texts.append(" ".join(words).replace("w1", rng.choice(["w1", "W1"])))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "edited"
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_copy_groups(docs, 3, 85).collect()}
    assert got == groups_by_brute_force(enumerate(texts), 3, 85)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (2, "a b c d"), (2, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_copy_groups(docs).collect())
    assert got == [(0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False)]
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_groups_of_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in grouped_documents(spark, folder).collect()}
    assert got == groups_by_brute_force(texts, 3, 85)
