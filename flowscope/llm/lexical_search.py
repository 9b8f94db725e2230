"""Ranking documents by the words they share with a set of queries.

Every document is folded into a sketch: each of its terms has a place, picked by
hash, and a place keeps the largest impact of its terms. What the sketch gives for
a query's terms is never less than the document's score. So the bounds of many
documents for all queries come from one matrix product, documents are scored
exactly in descending order of their bounds, and each query stops where the bounds
fall below its lowest score that still counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowscope.llm.arrays import Words, byte_class, runs, slices
from flowscope.llm.pieces import ragged
from flowscope.sources.tables import read_table

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# Places of a sketch, as a power of two.
PLACE_BITS = 12
# Queries that are searched for at once; more take several passes over the documents.
QUERIES = 512
# The product of 32-bit floats may round down by less than this share.
SLACK = np.float32(1.001)
# Parts that an item's results are first ranked in, so that no task gets all of them.
PARTS = 64


class Queries(NamedTuple):
    """A block of queries: sorted distinct terms, and each query's terms as one range of ``term``."""

    ids: list
    terms: np.ndarray
    begin: np.ndarray  # border of each query's share
    term: np.ndarray  # index into terms
    times: np.ndarray  # how often the query has it


class Statistics(NamedTuple):
    documents: int
    words: int
    weights: np.ndarray  # of each term of the queries


def term_hashes(text: str | None) -> np.ndarray:
    return Words(pa.array([text], pa.string()), TERM, lower=True).hash


def query_blocks(items: DataFrame, size: int = QUERIES) -> Iterator[Queries]:
    """Queries in blocks, read one after the other; texts of one id make one query."""
    rows = items.select("item_id", "text").filter("item_id is not null").distinct().orderBy("item_id", "text")
    held: dict = {}

    def block() -> Queries:
        counts = [sorted(c.items()) for c in held.values()]
        flat = np.array([t for c in counts for t, _ in c], np.uint64)
        terms, term = np.unique(flat, return_inverse=True)
        return Queries(list(held), terms, np.append(0, np.cumsum([len(c) for c in counts])), term,
                       np.array([n for c in counts for _, n in c], np.int64))

    for row in rows.toLocalIterator():
        if row.item_id not in held and len(held) == size:
            yield block()
            held = {}
        held.setdefault(row.item_id, Counter()).update(term_hashes(row.text).tolist())
    if held:
        yield block()


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and text, term and count of each distinct term; sorted by text and term."""
    words = Words(texts, TERM, lower=True)
    sizes = np.diff(words.offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((words.hash, doc))
    doc, term = doc[order], words.hash[order]
    first = np.flatnonzero(runs(doc, term))
    return sizes, doc[first], term[first], np.diff(np.append(first, len(doc)))


def _known(queries: Queries, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms the queries have, and their indexes."""
    if not len(queries.terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
    found = np.flatnonzero(queries.terms[at] == term)
    return found, at[found]


def _count(batches: Iterator[pa.RecordBatch], queries) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; term -1 counts documents with words, and -2 words."""
    queries = queries.value
    holders = np.zeros(len(queries.terms), np.int64)
    filled = words = 0
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, _, term, _ = _entries(part.column("text"))
            filled, words = filled + np.count_nonzero(sizes), words + int(sizes.sum())
            holders += np.bincount(_known(queries, term)[1], minlength=len(holders))
    held = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holders[held], [filled, words]))],
                                     ["term", "n"])


def statistics(docs: DataFrame, queries) -> Statistics:
    """Counts over all documents; what reaches the driver is one number for each term of the queries."""
    counts = {r.term: r.n for r in docs.select("text").mapInArrow(partial(_count, queries=queries), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n = counts.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(queries.value.terms))]
    return Statistics(n, counts.get(-2, 0), np.array(weights, np.int64))


def impacts(count: np.ndarray, size: np.ndarray, stats: Statistics) -> np.ndarray:
    """What a term that a document of ``size`` words has ``count`` times adds for each unit of weight."""
    spread = 100 - 25 + 25 * size * stats.documents // max(stats.words, 1)
    return 1_000_000_000 * count // (1000 * count + 12 * spread)


class Best:
    """The ``k`` best documents of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)  # lowest score that still counts

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.append(a, b[score > 0]) for a, b in
                             ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        first = np.flatnonzero(runs(query))
        rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
        keep = rank < self.k
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        self.query, self.doc, self.score = query[keep], doc[keep], score[keep]


def _search(batches: Iterator[pa.RecordBatch], queries, stats, k: int) -> Iterator[pa.RecordBatch]:
    queries, stats = queries.value, stats.value
    place = (queries.terms >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(queries.ids)), np.diff(queries.begin))
    lookups = np.zeros((1 << PLACE_BITS, len(queries.ids)), np.float32)
    np.add.at(lookups, (place[queries.term], owner), (queries.times * stats.weights[queries.term]).astype(np.float32))
    best = Best(len(queries.ids), k)
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, doc, term, count = _entries(part.column("text"))
            impact = impacts(count, sizes[doc], stats)
            sketches = np.zeros((len(sizes), 1 << PLACE_BITS), np.float32)
            np.maximum.at(sketches, (doc, (term >> np.uint64(64 - PLACE_BITS)).astype(np.int64)), impact.astype(np.float32))
            bounds = sketches @ lookups * SLACK
            found, known = _known(queries, term)
            keys, values = doc[found] * len(queries.terms) + known, np.append(impact[found], 0)
            ids = np.asarray(part.column("doc_id"))
            order = np.argsort(-bounds, axis=0)
            begin, step = 0, k
            while begin < len(order):
                rows = order[begin:begin + step]
                at, query = np.nonzero(np.take_along_axis(bounds, rows, 0) >= best.least)
                if not len(at):
                    break
                row = rows[at, query]
                best.add(query, ids[row], _scores(queries, stats, keys, values, row, query))
                begin, step = begin + step, 2 * step
    yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.doc), pa.array(best.score)],
                                     ["query", "doc_id", "score"])


def _scores(queries: Queries, stats: Statistics, keys, values, row, query) -> np.ndarray:
    """Exact scores of pairs of a document (row) and a query."""
    scores = np.zeros(len(row), np.int64)
    size = np.diff(queries.begin)[query]
    for part in np.array_split(np.arange(len(row)), int(size.sum()) // (1 << 20) + 1):
        some = part[size[part] > 0]
        if not len(some):
            continue
        entry = ragged(queries.begin[query[some]], size[some])
        term = queries.term[entry]
        key = np.repeat(row[some], size[some]) * len(queries.terms) + term
        at = np.searchsorted(keys, key)
        held = np.append(keys, -1)[at] == key
        gain = np.where(held, values[at], 0) * queries.times[entry] * stats.weights[term]
        scores[some] = np.add.reduceat(gain, np.cumsum(size[some]) - size[some])
    return scores


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item, among all documents.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id`` and
    ``text``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``;
    equal scores are in ascending order of ``doc_id``, and documents without a
    common term are left out.

    A rare term weighs more, repeats of a term in a document add less each time,
    and long documents need more of them. Repeats in an item count fully. Null and
    empty texts have no terms. Rows with a null id are left out, repeated rows of
    ``docs`` are documents of their own, and texts of one item are taken together.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    kind = items.schema["item_id"].dataType
    found = None
    for block in query_blocks(items):
        queries = spark.sparkContext.broadcast(block)
        stats = spark.sparkContext.broadcast(statistics(docs, queries))
        scored = docs.mapInArrow(partial(_search, queries=queries, stats=stats, k=k), "query long, doc_id long, score long")
        ids = F.array(*(F.lit(i) for i in block.ids))
        part = scored.select(F.get(ids, F.col("query").cast("int")).cast(kind).alias("item_id"), "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    order = F.desc("score"), F.asc("doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    few = found.withColumn("part", part).withColumn("rank", F.row_number().over(W.partitionBy("item_id", "part").orderBy(*order)))
    ranked = few.filter(F.col("rank") <= k).withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return search_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=20)
