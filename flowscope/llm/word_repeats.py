"""Removing passages of words that an earlier document already has.

Level-wise doubling: runs of half the asked length are compared first, at places
that their content picks. Only runs that repeat in another document are extended
to the full length, and only where their surroundings differ do single windows
need comparing. No level is a sample: equal windows pick equal places, so every
repeated window survives to the last level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm.anchors import ROWS, contexts, fold, settle, spans_by_document
from flowscope.llm.arrays import Rolling, Words, slices
from flowscope.sources.tables import read_table
from flowscope.storage import stored


def _half_length(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            anchor, context, doc, start, stop = contexts(words.hash, words.offsets, window, (window + 1) // 2)
            found.append((anchor, context, np.asarray(part.column("doc_id"))[doc], start, stop))
        if found:
            yield from fold(*(np.concatenate(x) for x in zip(*found)), window)


def _full_length(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the stretches that are still open."""
    for batch in batches:
        found = []
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            whole = Rolling(words.hash).every(window)
            check = Rolling(words.hash[::-1]).every(window)[::-1]
            spans = part.column("spans")
            doc = np.repeat(np.arange(part.num_rows), np.asarray(spans.value_lengths()))
            start, stop = (np.asarray(spans.flatten().field(i)).astype(np.int64) for i in (0, 1))
            count = stop - start - window + 1
            place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc = np.repeat(doc, count)
            at = words.offsets[doc] + place
            found.append((whole[at], check[at], np.asarray(part.column("doc_id"))[doc], place, place + window))
        if found:
            yield from fold(*(np.concatenate(x) for x in zip(*found)), window)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, removed, texts = [], [], []
            for text, spans in zip(part.column("text"), part.column("spans").to_pylist()):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if spans:
                    drop = np.zeros(len(words) + 1, np.int64)
                    np.add.at(drop, [s["start"] for s in spans], 1)
                    np.add.at(drop, [s["stop"] for s in spans], -1)
                    words = [w for w, d in zip(words, np.cumsum(drop)) if not d]
                removed.append(sizes[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by ``window`` words that also start in an earlier document.

    Needs ``doc_id`` (long; smaller is earlier) and ``text``; other columns are
    ignored. Words are separated by ASCII white space and compared unchanged.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left,
    joined by single spaces.

    A null text has no words. A document with fewer words than a window keeps
    them. A row with a null ``doc_id`` has no place in the order: it is returned
    whole and matches nothing. Repeated rows of one document each get its result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.filter("doc_id is not null")
    level = settle(named.mapInArrow(partial(_half_length, window=window), ROWS), window)
    level = stored(level.drop("anchor"), "word-repeats")
    still_open = spans_by_document(level.filter("not settled"))
    last = settle(named.join(still_open, "doc_id").mapInArrow(partial(_full_length, window=window), ROWS), window)
    settled = level.select("doc_id", "start", "stop", "settled").unionByName(
        last.select("doc_id", "start", "stop", "settled")).filter("settled")
    judged = named.join(spans_by_document(settled), "doc_id", "left")
    nameless = docs.filter("doc_id is null").withColumn("spans", F.lit(None).cast(judged.schema["spans"].dataType))
    return judged.unionByName(nameless).mapInArrow(_keep, "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the passages of 13 words removed that an earlier document has."""
    out = remove_repeated_words(read_table(spark, sf_dir, "documents"), window=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
