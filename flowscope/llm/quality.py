"""Scoring the quality of texts with a small convolutional network over bytes.

A text is cut into blocks; two neighbouring blocks are a chunk, so chunks overlap
and cover the whole text. Learned filters slide over the bytes, the strongest
answer of each filter in a chunk is kept, the chunks' answers are averaged, and a
logistic unit turns them into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flowscope.llm.arrays import slices, text_buffers
from flowscope.sources.tables import read_table

BLOCK = 128
WIDTH = 4  # bytes that a filter sees
FILTERS = 12
# Labelled documents that a model is fitted on at most; the driver holds their texts.
SAMPLE = 1500
PASSES = 8


class Network(NamedTuple):
    filters: np.ndarray  # [WIDTH, 256, FILTERS]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def blocks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``BLOCK`` bytes and the few that follow, zero beyond the text; borders of each text."""
    size = np.diff(offsets)
    count = np.maximum(-(-size // BLOCK), 1)
    text = np.repeat(np.arange(len(size)), count)
    first = np.cumsum(count) - count
    start = offsets[text] + BLOCK * (np.arange(len(text)) - first[text])
    at = start[:, None] + np.arange(BLOCK + WIDTH - 1)
    inside = at < offsets[text + 1][:, None]
    padded = np.append(data, np.uint8(0))
    return np.where(inside, padded[np.where(inside, at, 0)], np.uint8(0)), np.append(first, len(text))


def _answers(network: Network, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest answer of each filter in each block, and where it was."""
    top = np.empty((len(blocks), FILTERS), np.float32)
    at = np.empty((len(blocks), FILTERS), np.int64)
    for i in range(0, len(blocks), 256):
        part = blocks[i:i + 256]
        answer = network.filters[0][part[:, :BLOCK]]
        for j in range(1, WIDTH):
            answer += network.filters[j][part[:, j:j + BLOCK]]
        at[i:i + 256] = answer.argmax(axis=1)
        top[i:i + 256] = answer.max(axis=1)
    return top, at


def _pooled(network: Network, top: np.ndarray, borders: np.ndarray):
    """Mean over chunks of the kept answers; also which block each chunk took them from."""
    last = np.zeros(len(top), bool)
    last[borders[1:] - 1] = True
    alone = np.diff(borders) == 1
    chunk = ~last
    chunk[borders[:-1][alone]] = True
    left = np.flatnonzero(chunk)
    right = np.minimum(left + ~last[left], len(top) - 1)
    source = np.where(top[right] > top[left], right[:, None], left[:, None])
    kept = np.maximum(np.take_along_axis(top, source, 0) + network.bias, 0)
    text = np.searchsorted(borders, left, "right") - 1
    count = np.bincount(text, minlength=len(borders) - 1)
    begin = np.cumsum(count) - count
    return np.add.reduceat(kept, begin) / count[:, None], kept, source, text, count


def score_texts(network: Network, texts: pa.Array) -> np.ndarray:
    blocks, borders = blocks_of(*text_buffers(texts))
    mean = _pooled(network, _answers(network, blocks)[0], borders)[0]
    return 1 / (1 + np.exp(-np.clip(mean @ network.weights + network.offset, -30, 30), dtype=np.float64))


def fit_network(texts: list[str], labels: np.ndarray, seed: int = 7) -> Network:
    """Fit by gradient descent (Adam) on batches of texts; without both labels, score their mean."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    network = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      np.zeros(FILTERS, np.float32), np.full(1, np.log(share / (1 - share)), np.float32))
    if len(set(labels.tolist())) < 2:
        return network
    network.weights[:] = rng.normal(0, 0.3, FILTERS)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network]
    step = 0
    for _ in range(PASSES):
        for part in np.array_split(rng.permutation(len(texts)), max(len(texts) // 32, 1)):
            step += 1
            blocks, borders = blocks_of(*text_buffers(pa.array([texts[i] for i in part])))
            top, at = _answers(network, blocks)
            mean, kept, source, text, count = _pooled(network, top, borders)
            guess = 1 / (1 + np.exp(-np.clip(mean @ network.weights + network.offset, -30, 30)))
            error = ((guess - labels[part]) / len(part)).astype(np.float32)
            back = (error / count)[text][:, None] * network.weights * (kept > 0)
            filters = np.zeros_like(network.filters)
            place = np.take_along_axis(at, source, 0)
            for j in range(WIDTH):
                np.add.at(filters[j], (blocks[source, place + j], np.arange(FILTERS)), back)
            slopes = (filters, back.sum(0), mean.T @ error, error.sum(keepdims=True))
            for value, slope, (first, second) in zip(network, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                value -= 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return network


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Fit on at most ``sample`` labelled documents that are not held out, chosen by a hash."""
    chosen = (labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").limit(sample).collect()
    return fit_network([r.text or "" for r in rows], np.array([r.quality for r in rows], np.float32))


def _score(batches: Iterator[pa.RecordBatch], network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(score_texts(network.value, part.column("text")))],
                [*part.schema.names, "score"])


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add ``score``, the probability of good quality, to the rows of ``docs``.

    Needs ``text``; a column that is already called ``score`` is replaced. Null
    and empty texts get the score of an empty text. Only the text is read.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return docs.mapInArrow(partial(_score, network=shared), StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, as labels that it was not fitted on mark it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
