"""Removal of repeated passages against a direct search over all windows."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from flowscope.llm.anchors import fold, settle
from flowscope.llm.byte_repeats import Suffixes, remove_repeated_bytes, repeated_bytes_removed
from flowscope.llm.word_repeats import remove_repeated_words, repeated_words_removed


def removed_by_brute_force(texts, window):
    """texts: (id, list of units); yields the id, the number of units and those left."""
    first = {}
    for i, units in sorted(texts, key=lambda t: t[0]):
        for p in range(len(units) - window + 1):
            first.setdefault(tuple(units[p:p + window]), i)
    for i, units in texts:
        drop = set()
        for p in range(len(units) - window + 1):
            if first[tuple(units[p:p + window])] < i:
                drop.update(range(p, p + window))
        yield i, len(units), [u for p, u in enumerate(units) if p not in drop]


def invented_documents(seed, count=60):
    """Made-up texts that share passages of many lengths, with copies, loops and odd white space."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "the", "The"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 60))] for _ in range(8)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else rng.choices(vocabulary, k=rng.randint(1, 30))
        if rng.random() < 0.1:
            words += ["loop"] * rng.randint(10, 40)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + [texts[0], texts[1], "", None, " \n "]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_words_match_brute_force(spark, seed):
    texts = list(enumerate(invented_documents(seed)))
    random.Random(seed).shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, spans string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(docs.repartition(5)).collect()}
    for i, n, left in removed_by_brute_force([(i, (t or "").split()) for i, t in texts], 13):
        assert got[i] == (n, n - len(left), " ".join(left))


def test_words_of_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_words(docs).collect())
    assert got == [(0, 0), (1, 0), (2, 20), (2, 20)]
    assert remove_repeated_words(docs.limit(0)).count() == 0


def test_words_of_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = [(r.doc_id, (r.text or "").encode().split()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {(i, n, n - len(left), hashlib.sha256(b" ".join(left)).hexdigest())
            for i, n, left in removed_by_brute_force(texts, 13)}
    assert {tuple(r) for r in repeated_words_removed(spark, folder).collect()} == want


@pytest.mark.parametrize("seed", [4, 5])
def test_bytes_match_brute_force(spark, seed):
    texts = list(enumerate(invented_documents(seed, 80)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, stretch string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(docs.repartition(5)).collect()}
    for i, n, left in removed_by_brute_force([(i, (t or "").encode()) for i, t in texts], 50):
        assert got[i] == (n, n - len(left), bytes(left)), i


def test_suffixes_sort_like_strings():
    rng = np.random.default_rng(1)
    data = np.frombuffer(bytes(rng.integers(97, 99, 3000).astype(np.uint8)) + b"ab" * 200, np.uint8)
    at, group = np.arange(len(data) - 50), np.zeros(len(data) - 50, np.int64)
    order = Suffixes(data, 50).sort(at, group)
    assert list(order) == sorted(at, key=lambda p: (bytes(data[p:p + 50]), p))


def test_byte_rows_without_id_and_empty(spark):
    text = "x1 y2 z3 " * 9
    docs = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text), (3, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.n_spans) for r in remove_repeated_bytes(docs).collect())
    assert got == [(0, 0, 0), (1, 0, 0), (2, 81, 1), (2, 81, 1), (3, 0, 0)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_bytes_of_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {(i, n, n - len(left), hashlib.sha256(bytes(left)).hexdigest())
            for i, n, left in removed_by_brute_force(texts, 50)}
    got = repeated_bytes_removed(spark, folder).drop("n_spans").collect()
    assert {tuple(r) for r in got} == want


def test_contexts_that_differ_in_one_bit_of_their_hash_stay_open(spark):
    hashes = [np.uint64(5), *(np.uint64(5 | 1 << bit) for bit in range(25, 64))]
    n = len(hashes)
    columns = np.full(n, 7, np.uint64), np.array(hashes), np.arange(n), np.full(n, 3), np.full(n, 60)
    together = pa.Table.from_batches(fold(*columns, 50))
    apart = pa.Table.from_batches(b for i in range(n) for b in fold(*(c[i:i + 1] for c in columns), 50))
    for rows in (together, apart):
        got = settle(spark.createDataFrame(rows), 50).collect()
        assert sorted((r.doc_id, r.start, r.stop, r.settled) for r in got) == [(i, 3, 60, False) for i in range(n)]
